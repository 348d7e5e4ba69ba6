"""Reference SQL (DuckDB dialect) for the hierarchy jobs, by recursive walks.

These walk every chain step by step, which is fine for checking results
on small tables; the Spark jobs use pointer doubling instead.
"""

_GRAPH = """
WITH RECURSIVE n AS (SELECT employee_id AS id, min(manager_id) AS cand FROM employees_loaded
           WHERE employee_id IS NOT NULL GROUP BY employee_id),
g AS (SELECT id, CASE WHEN cand IN (SELECT id FROM n) THEN cand END AS mgr FROM n)
"""

# walk(start, cur, steps, path): every node reached from each start, with the
# ids visited so far, stopping when a node repeats.
_WALK = _GRAPH + """,
walk AS (
  SELECT id AS start, id AS cur, 0 AS steps, [id] AS path FROM g
  UNION ALL
  SELECT w.start, g.mgr, w.steps + 1, list_append(w.path, g.mgr)
  FROM walk w JOIN g ON g.id = w.cur
  WHERE g.mgr IS NOT NULL AND NOT list_contains(w.path, g.mgr))
"""

MANAGER_CHAIN_DEPTH_SQL = _WALK + """,
last AS (SELECT start, arg_max(cur, steps) AS cur, max(steps) AS steps FROM walk GROUP BY start)
SELECT l.start AS employee_id,
       CASE WHEN g.mgr IS NULL THEN l.steps::INTEGER END AS depth,
       CASE WHEN g.mgr IS NULL THEN l.cur END AS top_manager_id
FROM last l JOIN g ON g.id = l.cur
"""

MANAGER_CYCLES_SQL = _WALK + """
SELECT w.start AS employee_id, (w.steps + 1)::INTEGER AS cycle_length
FROM walk w JOIN g ON g.id = w.cur WHERE g.mgr = w.start
"""

REPORTING_TREE_SIZE_SQL = _WALK + """,
reach AS (SELECT DISTINCT start, cur FROM walk WHERE steps > 0 AND cur <> start),
total AS (SELECT cur AS id, count(*) AS t FROM reach GROUP BY cur),
direct AS (SELECT mgr AS id, count(*) AS d FROM g WHERE mgr IS NOT NULL AND mgr <> id GROUP BY mgr)
SELECT g.id AS employee_id, coalesce(d, 0) AS direct_reports, coalesce(t, 0) AS total_reports
FROM g LEFT JOIN total USING (id) LEFT JOIN direct USING (id)
"""

MANAGER_SPAN_BY_LEVEL_SQL = f"""
SELECT d.depth, count(*) AS employees, count(*) FILTER (WHERE r.direct_reports > 0) AS managers,
       sum(r.direct_reports)::BIGINT AS direct_reports,
       CASE WHEN count(*) FILTER (WHERE r.direct_reports > 0) > 0
            THEN sum(r.direct_reports)::DOUBLE / count(*) FILTER (WHERE r.direct_reports > 0) END
         AS avg_span
FROM ({MANAGER_CHAIN_DEPTH_SQL}) d JOIN ({REPORTING_TREE_SIZE_SQL}) r USING (employee_id)
GROUP BY d.depth
"""
