"""Reference SQL (DuckDB dialect) for the loading jobs whose results SQL can state."""

from tablewash import preset
from tablewash.plans.cleaning_sql import (
    _CLEANED,
    _AGE,
    _BAND,
    _DATE,
    _EMAIL,
    _INT,
    _ORDER,
    _TENURE,
    CLEAN_EMPLOYEES_SQL,
    rule,
)

_RAW = ("employee_id, first_name, last_name, email, hire_date, job_title, department, salary, "
        "manager_id, address, city, state, zip_code, birth_date, status")

QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT {_RAW}, reason FROM (
  SELECT *, CASE
      WHEN rn > 1 THEN 'duplicate'
      WHEN hire_date > '2026-01-01' THEN 'future_hire'
      WHEN {rule(_INT, 'employee_id')} IS NULL OR first_name IS NULL OR last_name IS NULL
           OR {rule(_DATE, 'hire_date')} IS NULL OR {rule(_EMAIL, 'email')} IS NULL
        THEN 'missing_required' END AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY {_ORDER}) AS rn
        FROM employees_raw))
WHERE reason IS NOT NULL
"""

REPLACE_TARGET_TABLE_SQL = CLEAN_EMPLOYEES_SQL

APPLY_DEFAULTS_SQL = f"""
SELECT *, TIMESTAMP '2026-01-01 00:00:00' AS created_at, TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM ({CLEAN_EMPLOYEES_SQL})
"""

ENSURE_TARGET_TABLE_SQL = APPLY_DEFAULTS_SQL

READ_TARGET_TABLE_SQL = "SELECT * FROM employees_loaded"

VERIFY_LOAD_COUNT_SQL = f"""
SELECT count(*) AS expected, count(*) AS loaded, true AS matches FROM ({CLEAN_EMPLOYEES_SQL})
"""

_CLEAN_COLS = ["employee_id", "first_name", "last_name", "full_name", "email", "email_domain",
               "hire_date", "job_title", "department", "salary", "salary_band", "manager_id",
               "address", "city", "state", "zip_code", "birth_date", "age", "tenure_years",
               "status"]

WRITE_EMPLOYEE_CSV_SQL = ("SELECT " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _CLEAN_COLS)
                          + f" FROM ({CLEAN_EMPLOYEES_SQL})")

_TARGET = ", ".join(_CLEAN_COLS + ["created_at", "updated_at"])

UPSERT_CLEAN_INTO_TARGET_SQL = f"""
WITH src AS ({CLEAN_EMPLOYEES_SQL}),
usable AS (SELECT * FROM src WHERE employee_id IN
           (SELECT employee_id FROM src GROUP BY employee_id HAVING count(*) = 1)),
old AS (SELECT employee_id, min(created_at) AS c FROM employees_loaded GROUP BY employee_id)
SELECT {_TARGET} FROM employees_loaded t
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.employee_id = t.employee_id)
UNION ALL
SELECT {", ".join("u." + c for c in _CLEAN_COLS)},
       coalesce(o.c, TIMESTAMP '2026-01-01 00:00:00'), TIMESTAMP '2026-01-01 00:00:00'
FROM usable u LEFT JOIN old o ON o.employee_id = u.employee_id
"""

CSV_FIELD_COUNT_REPORT_SQL = """
SELECT file_name, line_no, fields FROM (
  SELECT file_name, line_no,
         (length(regexp_replace(line, '"[^"]*"', '', 'g'))
          - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1)::INTEGER AS fields
  FROM employee_csv WHERE line_no <> 1 AND line <> '')
WHERE fields <> 15
"""

_COMPARED = [c for c in _CLEAN_COLS if c not in ("age", "tenure_years")]

TARGET_CHANGE_SUMMARY_SQL = f"""
WITH s AS (SELECT DISTINCT {", ".join(_COMPARED)} FROM ({CLEAN_EMPLOYEES_SQL})
           WHERE employee_id IS NOT NULL),
t AS (SELECT DISTINCT {", ".join(_COMPARED)} FROM employees_loaded WHERE employee_id IS NOT NULL),
r AS (SELECT *, 1 AS side FROM s UNION ALL SELECT *, 2 AS side FROM t),
g AS (SELECT {", ".join(_COMPARED)}, bit_or(side) AS mask FROM r GROUP BY ALL),
ids AS (SELECT employee_id, bit_or(mask) AS sides,
               count(*) FILTER (WHERE mask <> 3) AS one_sided FROM g GROUP BY employee_id)
SELECT count(*) FILTER (WHERE sides = 1) AS new_ids,
       count(*) FILTER (WHERE sides = 2) AS gone_ids,
       count(*) FILTER (WHERE sides = 3 AND one_sided > 0) AS changed_ids,
       count(*) FILTER (WHERE sides = 3 AND one_sided = 0) AS same_ids
FROM ids
"""


def _over_clean(sql: str) -> str:
    return sql.replace("FROM employees_loaded", f"FROM ({CLEAN_EMPLOYEES_SQL})")


def _gate_sql() -> str:
    from tablewash.plans import target_reports_sql as T
    parts = [T.CHECK_PRIMARY_KEY_SQL, T.CHECK_UNIQUE_EMAIL_SQL, T.CHECK_NOT_NULL_SQL,
             T.CHECK_WIDTHS_SQL]
    return "\nUNION ALL\n".join(f"SELECT * FROM ({_over_clean(p)})" for p in parts)


PRELOAD_CONSTRAINT_GATE_SQL = _gate_sql()

_DIFF_COLS = [c for c in _COMPARED if c != "employee_id"]
_PACK = "struct_pack(" + ", ".join(f"{c} := {c}" for c in _DIFF_COLS) + ")"

EMPLOYEE_SNAPSHOT_DIFF_SQL = f"""
WITH s AS (SELECT employee_id, count(*) AS n, first(r) AS r FROM (
             SELECT DISTINCT employee_id, {_PACK} AS r FROM ({CLEAN_EMPLOYEES_SQL})
             WHERE employee_id IS NOT NULL) GROUP BY employee_id),
t AS (SELECT employee_id, count(*) AS n, first(r) AS r FROM (
             SELECT DISTINCT employee_id, {_PACK} AS r FROM employees_loaded
             WHERE employee_id IS NOT NULL) GROUP BY employee_id),
d AS (SELECT s.employee_id, s.n > 1 OR t.n > 1 AS ambiguous,
             CASE WHEN s.n = 1 AND t.n = 1 THEN list_filter([{", ".join(
                 f"CASE WHEN s.r.{c} IS DISTINCT FROM t.r.{c} THEN '{c}' END" for c in _DIFF_COLS)}],
                 lambda x: x IS NOT NULL) END AS changed_columns,
             s.n AS source_versions, t.n AS target_versions
      FROM s JOIN t ON s.employee_id = t.employee_id)
SELECT * FROM d WHERE ambiguous OR len(changed_columns) > 0
"""

REFRESH_DERIVED_COLUMNS_SQL = f"""
WITH fresh AS (
  SELECT *, first_name || ' ' || last_name AS full_name_new,
    CASE WHEN contains(email, '@') THEN split_part(email, '@', 2) END AS email_domain_new,
    {rule(_BAND, 'salary')} AS salary_band_new, {rule(_AGE, 'birth_date')} AS age_new,
    {rule(_TENURE, 'hire_date')} AS tenure_years_new
  FROM employees_loaded)
SELECT employee_id, first_name, last_name, full_name_new, email, email_domain_new, hire_date, job_title, department,
  salary, salary_band_new, manager_id, address, city, state, zip_code, birth_date, age_new, tenure_years_new, status,
  created_at,
  CASE WHEN full_name IS DISTINCT FROM full_name_new OR email_domain IS DISTINCT FROM email_domain_new
         OR salary_band IS DISTINCT FROM salary_band_new OR age IS DISTINCT FROM age_new
         OR tenure_years IS DISTINCT FROM tenure_years_new
       THEN TIMESTAMP '2026-01-01 00:00:00' ELSE updated_at END
FROM fresh
"""

_OTHERS = [c for c in preset.CLEAN_COLUMNS if c != "employee_id"]

LOAD_ENFORCING_CONSTRAINTS_SQL = f"""
WITH fitting AS (
  SELECT * FROM ({CLEAN_EMPLOYEES_SQL})
  WHERE {' AND '.join(f"coalesce(length({c}) <= {n}, true)" for c, n in preset.WIDTH_LIMITS.items())}),
keyed AS (
  SELECT * FROM fitting
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY {', '.join(f"{c} NULLS LAST" for c in _OTHERS)}) = 1)
SELECT *, TIMESTAMP '2026-01-01 00:00:00' AS created_at, TIMESTAMP '2026-01-01 00:00:00' AS updated_at FROM keyed
QUALIFY row_number() OVER (PARTITION BY email ORDER BY employee_id) = 1
"""


def _drift_of(column):
    return f"""
SELECT '{column}' AS column_name, count(*) AS n_values, sum((p - q) * ln(p / q)) AS drift FROM (
  SELECT (a + 0.5) / (sum(a) OVER () + 0.5 * count(*) OVER ()) AS p, (b + 0.5) / (sum(b) OVER () + 0.5 * count(*) OVER ()) AS q
  FROM (SELECT v, count(*) FILTER (WHERE fresh) AS a, count(*) FILTER (WHERE NOT fresh) AS b
        FROM (SELECT {column} AS v, true AS fresh FROM clean UNION ALL SELECT {column}, false FROM employees_loaded) GROUP BY v))"""


_DRIFTS = " UNION ALL ".join(map(_drift_of, ["department", "job_title", "state", "email_domain", "salary_band", "status"]))

EXTRACT_DRIFT_GATE_SQL = f"""
WITH clean AS MATERIALIZED ({CLEAN_EMPLOYEES_SQL})
SELECT *, CASE WHEN drift < 0.1 THEN 'ok' WHEN drift < 0.25 THEN 'watch' ELSE 'stop' END AS verdict
FROM ({_DRIFTS})
"""

_FILLED = ["first_name", "last_name", "email", "hire_date", "job_title", "department", "salary", "address", "city", "state",
           "zip_code", "birth_date"]


# The column rules are the same for the feed's upserts as for the extract.
_UPSERTS = "SELECT changed_at, change_id," + _CLEANED.split("FROM (")[0].replace("SELECT", "", 1) \
    + " FROM employee_feed WHERE lower(op) = 'upsert'"


def _missing(column):
    return f"coalesce(trim({column}::VARCHAR, ' '), '') = ''"


_COMPLETED = f"""
SELECT r.* REPLACE ({', '.join(f"CASE WHEN {_missing('r.' + c)} THEN coalesce(h.{c}, r.{c}) ELSE r.{c} END AS {c}" for c in _FILLED)})
FROM ({_CLEANED}) r LEFT JOIN (
  SELECT employee_id, {', '.join(
      f"arg_max({c}, (changed_at, change_id)) FILTER (WHERE NOT {_missing(c)}"
      + (" AND hire_date <= DATE '2026-01-01'" if c == "hire_date" else "") + f") AS {c}" for c in _FILLED)}
  FROM ({_UPSERTS}) WHERE employee_id IS NOT NULL GROUP BY employee_id) h ON r.employee_id = h.employee_id
"""

CLEAN_EMPLOYEES_WITH_HISTORY_SQL = CLEAN_EMPLOYEES_SQL.replace(_CLEANED, _COMPLETED)
