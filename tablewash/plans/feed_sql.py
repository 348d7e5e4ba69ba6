"""Reference SQL (DuckDB dialect) for the jobs in ``feed``."""

from tablewash.plans.cleaning_sql import (
    _BAND,
    _DATE,
    _DEPT,
    _EMAIL,
    _INT,
    _MONEY,
    _PROPER,
    _STATUS,
    rule,
)

_DISTINCT = "(SELECT DISTINCT ON (change_id) * FROM employee_feed)"

_VALID = f"""
(SELECT *, {rule(_INT, 'employee_id')} AS eid, lower(op) AS kind FROM {_DISTINCT}
 WHERE {rule(_INT, 'employee_id')} IS NOT NULL AND lower(op) IN ('upsert', 'delete'))
"""

DEDUPE_FEED_REDELIVERIES_SQL = f"SELECT * FROM {_DISTINCT}"

_RECORD = ("first_name, last_name, email, hire_date, job_title, department, salary, manager_id, "
           "address, city, state, zip_code, birth_date, status")

LATEST_EMPLOYEE_STATE_SQL = f"""
SELECT eid AS employee_id, change_id, changed_at, {_RECORD} FROM (
  SELECT *, row_number() OVER (PARTITION BY eid ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM {_VALID}) WHERE rn = 1 AND kind = 'upsert'
"""

EMPLOYEE_HISTORY_VERSIONS_SQL = f"""
SELECT eid AS employee_id, change_id, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current, job_title, {rule(_DEPT, 'department')} AS department,
       {rule(_MONEY, 'salary')} AS salary, {rule(_BAND, rule(_MONEY, 'salary'))} AS salary_band,
       {rule(_STATUS, 'status')} AS status
FROM (SELECT *, lead(changed_at) OVER (PARTITION BY eid ORDER BY changed_at, change_id) AS valid_to
      FROM {_VALID}) WHERE kind = 'upsert'
"""

_PAIRS = f"""
(SELECT employee_id, change_id, valid_from, salary, status,
        lag(salary) OVER w AS old_salary, lag(status) OVER w AS old_status,
        lag(change_id) OVER w AS prev_id
 FROM ({EMPLOYEE_HISTORY_VERSIONS_SQL})
 WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from, change_id))
"""

STATUS_TRANSITIONS_SQL = f"""
SELECT old_status AS from_status, status AS to_status, count(*) AS transitions
FROM {_PAIRS} WHERE prev_id IS NOT NULL AND old_status IS DISTINCT FROM status GROUP BY 1, 2
"""

SALARY_CHANGE_EVENTS_SQL = f"""
SELECT employee_id, change_id, valid_from, old_salary, salary AS new_salary,
       CASE WHEN old_salary <> 0 THEN (salary - old_salary)::DOUBLE * 100 / old_salary::DOUBLE END
         AS pct_change
FROM {_PAIRS} WHERE old_salary IS NOT NULL AND salary IS NOT NULL AND old_salary <> salary
"""

HEADCOUNT_AT_TIME_SQL = f"""
SELECT department, count(DISTINCT employee_id) AS active FROM ({EMPLOYEE_HISTORY_VERSIONS_SQL})
WHERE valid_from <= TIMESTAMP '2025-07-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-07-01 00:00:00' < valid_to) AND status = 'Active'
GROUP BY department
"""

FEED_QUARANTINE_SQL = f"""
SELECT change_id, employee_id, reason FROM (
  SELECT change_id, employee_id,
    CASE WHEN {rule(_INT, 'employee_id')} IS NULL THEN 'bad_id'
         WHEN lower(op) NOT IN ('upsert', 'delete') THEN 'bad_op'
         WHEN lower(op) = 'upsert' AND hire_date > '2026-01-01' THEN 'future_hire'
         WHEN lower(op) = 'upsert' AND (first_name IS NULL OR last_name IS NULL
              OR {rule(_DATE, 'hire_date')} IS NULL OR {rule(_EMAIL, 'email')} IS NULL)
           THEN 'missing_required' END AS reason
  FROM {_DISTINCT}) WHERE reason IS NOT NULL
"""

FEED_DAILY_QUALITY_SQL = f"""
SELECT received_at::DATE AS received_date, count(*) AS changes,
       count(*) FILTER (WHERE lower(op) = 'delete') AS deletes,
       count(*) FILTER (WHERE received_at > changed_at + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (WHERE lower(op) = 'upsert' AND {rule(_EMAIL, 'email')} IS NULL) AS bad_emails,
       count(*) FILTER (WHERE lower(op) = 'upsert' AND hire_date > '2026-01-01') AS future_hires,
       count(*) FILTER (WHERE lower(op) = 'upsert' AND salary IS NOT NULL
                        AND {rule(_MONEY, 'salary')} IS NULL) AS bad_salaries
FROM {_DISTINCT} GROUP BY 1
"""

APPROX_CHANGED_EMPLOYEES_PER_DAY_EXACT_SQL = """
SELECT changed_at::DATE AS change_date, count(DISTINCT employee_id) AS employees
FROM employee_feed GROUP BY 1
"""

_KEEP = "CASE WHEN lower(op) = 'delete' THEN NULL ELSE {0} END"

CLEAN_FEED_CHANGES_SQL = f"""
SELECT change_id, lower(op) AS op, source, changed_at, received_at,
       {rule(_INT, 'employee_id')} AS employee_id,
       {_KEEP.format(rule(_PROPER, 'first_name'))} AS first_name,
       {_KEEP.format(rule(_PROPER, 'last_name'))} AS last_name,
       {_KEEP.format(rule(_EMAIL, 'email'))} AS email,
       {_KEEP.format(rule(_DATE, 'hire_date'))} AS hire_date,
       {_KEEP.format(rule(_MONEY, 'salary'))} AS salary,
       {_KEEP.format(rule(_BAND, rule(_MONEY, 'salary')))} AS salary_band,
       {_KEEP.format(rule(_DEPT, 'department'))} AS department,
       {_KEEP.format(rule(_STATUS, 'status'))} AS status,
       {_KEEP.format(rule(_INT, 'manager_id'))} AS manager_id
FROM {_DISTINCT}
"""

CHANGES_PER_HOUR_SQL = f"""
SELECT source, date_trunc('hour', changed_at) AS window_start,
       date_trunc('hour', changed_at) + INTERVAL 1 HOUR AS window_end, count(*) AS changes
FROM {_DISTINCT} GROUP BY 1, 2
"""

_CLEAN_TARGET = ["employee_id", "first_name", "last_name", "full_name", "email", "email_domain",
                 "hire_date", "job_title", "department", "salary", "salary_band", "manager_id",
                 "address", "city", "state", "zip_code", "birth_date", "age", "tenure_years",
                 "status"]

# The newest change per employee, cleaned like the extract, with its action.
_WINNERS = f"""
(SELECT *, CASE WHEN kind = 'delete' THEN 'delete'
                WHEN (hire_date_raw IS NOT NULL AND hire_date_raw > '2026-01-01')
                     OR first_name IS NULL OR last_name IS NULL OR hire_date IS NULL
                     OR email IS NULL THEN 'keep'
                ELSE 'replace' END AS action
 FROM (SELECT eid AS employee_id, kind, changed_at, hire_date AS hire_date_raw,
              {rule(_PROPER, 'first_name')} AS first_name, {rule(_PROPER, 'last_name')} AS last_name,
              {rule(_EMAIL, 'email')} AS email, {rule(_DATE, 'hire_date')} AS hire_date,
              job_title, {rule(_DEPT, 'department')} AS department,
              {rule(_MONEY, 'salary')} AS salary, {rule(_INT, 'manager_id')} AS manager_id,
              address, city, state, zip_code, {rule(_DATE, 'birth_date')} AS birth_date,
              {rule(_STATUS, 'status')} AS status
       FROM (SELECT *, row_number() OVER (PARTITION BY eid ORDER BY changed_at DESC,
                                          change_id DESC) AS rn FROM {_VALID})
       WHERE rn = 1))
"""

APPLY_FEED_TO_TARGET_SQL = f"""
WITH w AS {_WINNERS},
old AS (SELECT employee_id, min(created_at) AS c FROM employees_loaded GROUP BY employee_id)
SELECT t.* FROM employees_loaded t
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.employee_id = t.employee_id AND w.action <> 'keep')
UNION ALL
SELECT employee_id, first_name, last_name, concat_ws(' ', first_name, last_name),
       email, split_part(email, '@', 2), hire_date, job_title, department, salary,
       {rule(_BAND, 'salary')}, manager_id, address, city, state, zip_code, birth_date,
       CAST(floor(4 * (DATE '2026-01-01' - birth_date) / 1461.0) AS INTEGER),
       CASE WHEN abs((CASE WHEN (DATE '2026-01-01' - hire_date) < 0 THEN -1 ELSE 1 END)
                     * ((80 * abs(DATE '2026-01-01' - hire_date)::BIGINT + 1461) // 2922)) < 1000
            THEN CAST(CAST((CASE WHEN (DATE '2026-01-01' - hire_date) < 0 THEN -1 ELSE 1 END)
                     * ((80 * abs(DATE '2026-01-01' - hire_date)::BIGINT + 1461) // 2922)
                     AS DECIMAL(18,1)) / 10 AS DECIMAL(3,1)) END,
       status, coalesce(o.c, w.changed_at), w.changed_at
FROM w LEFT JOIN old o USING (employee_id) WHERE w.action = 'replace'
"""

HEADCOUNT_BY_DEPARTMENT_MONTHLY_SQL = f"""
WITH v AS ({EMPLOYEE_HISTORY_VERSIONS_SQL}),
h AS (SELECT date_trunc('month', max(valid_from))::DATE AS horizon FROM v),
m AS (SELECT v.*, h.horizon,
             CASE WHEN date_trunc('month', valid_from) < valid_from
                  THEN (date_trunc('month', valid_from) + INTERVAL 1 MONTH)::DATE
                  ELSE date_trunc('month', valid_from)::DATE END AS first_month
      FROM v, h WHERE status = 'Active'),
x AS (SELECT department, valid_to,
             unnest(generate_series(first_month, horizon, INTERVAL 1 MONTH))::DATE AS month
      FROM m WHERE first_month <= horizon)
SELECT month, department, count(*) AS active FROM x
WHERE valid_to IS NULL OR month::TIMESTAMP < valid_to
GROUP BY month, department
"""

# A replay of the feed for every cut-off.
HEADCOUNT_RESTATEMENT_SQL = f"""
WITH changes AS (
  SELECT eid, changed_at, change_id, received_at,
         kind = 'upsert' AND {rule(_STATUS, 'status')} = 'Active' AS active FROM {_VALID}),
cutoffs AS (
  SELECT unnest(generate_series(date_trunc('month', min(changed_at)) + INTERVAL 1 MONTH,
                                date_trunc('month', max(changed_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS cutoff
  FROM changes),
states AS (
  SELECT cutoff, eid,
         coalesce(arg_max(active, (changed_at, change_id)) FILTER (WHERE received_at < cutoff), false) AS reported,
         arg_max(active, (changed_at, change_id)) AS restated
  FROM changes JOIN cutoffs ON changed_at < cutoff GROUP BY cutoff, eid)
SELECT cutoff, count(*) FILTER (WHERE reported) AS reported, count(*) FILTER (WHERE restated) AS restated,
       count(*) FILTER (WHERE reported <> restated) AS revised
FROM states GROUP BY cutoff
"""

# Every employee's state at both ends of every quarter.
WORKFORCE_FLOW_BY_QUARTER_SQL = f"""
WITH changes AS (
  SELECT eid, changed_at, change_id, {rule(_DEPT, 'department')} AS department,
         kind = 'upsert' AND {rule(_STATUS, 'status')} = 'Active' AS active FROM {_VALID}),
moments AS (
  SELECT unnest(generate_series(date_trunc('quarter', min(changed_at)),
                                date_trunc('quarter', max(changed_at)) + INTERVAL 3 MONTH, INTERVAL 3 MONTH)) AS moment
  FROM changes),
loaded AS (
  SELECT employee_id AS eid, min({rule(_DEPT, 'department')}) AS department
  FROM employees_loaded WHERE status = 'Active' GROUP BY 1),
replayed AS (
  SELECT moment, eid, arg_max({{'a': active, 'd': department}}, (changed_at, change_id)) AS s
  FROM changes JOIN moments ON changed_at <= moment GROUP BY moment, eid),
states AS (
  SELECT moment, eid, s.d AS department FROM replayed WHERE s.a
  UNION ALL
  SELECT moment, eid, department FROM loaded, moments WHERE (moment, eid) NOT IN (SELECT (moment, eid) FROM replayed)),
pairs AS (
  SELECT coalesce(s.moment, e.moment - INTERVAL 3 MONTH)::DATE AS quarter_start, s.eid IS NOT NULL AS was, e.eid IS NOT NULL AS is_,
         s.department AS old, e.department AS new
  FROM states s FULL JOIN states e ON s.eid = e.eid AND e.moment = s.moment + INTERVAL 3 MONTH
  WHERE coalesce(s.moment, e.moment - INTERVAL 3 MONTH) >= (SELECT min(moment) FROM moments)
    AND coalesce(s.moment, e.moment - INTERVAL 3 MONTH) < (SELECT max(moment) FROM moments)),
sides AS (
  SELECT quarter_start, old AS department, 1 AS opening, 0 AS joined, 0 AS moved_in, (NOT is_)::INT AS departed,
         (is_ AND old IS DISTINCT FROM new)::INT AS moved_out, 0 AS closing FROM pairs WHERE was
  UNION ALL
  SELECT quarter_start, new, 0, (NOT was)::INT, (was AND old IS DISTINCT FROM new)::INT, 0, 0, 1 FROM pairs WHERE is_)
SELECT quarter_start, department, sum(opening)::BIGINT AS opening, sum(joined)::BIGINT AS joined,
       sum(moved_in)::BIGINT AS moved_in, sum(departed)::BIGINT AS departed, sum(moved_out)::BIGINT AS moved_out,
       sum(closing)::BIGINT AS closing
FROM sides GROUP BY 1, 2
"""

_CLEAN_RULES = {"first_name": _PROPER, "last_name": _PROPER, "email": _EMAIL, "hire_date": _DATE, "department": _DEPT,
                "salary": _MONEY, "manager_id": _INT, "birth_date": _DATE, "status": _STATUS}
_FIELDS = ", ".join(f"{{'c': '{c}', 'v': ({rule(_CLEAN_RULES.get(c, '{0}'), c)})::VARCHAR}}" for c in _RECORD.split(", "))

RECONCILE_SOURCE_SYSTEMS_SQL = f"""
WITH latest AS (SELECT DISTINCT ON (eid, source) * FROM {_VALID} ORDER BY eid, source, changed_at DESC, change_id DESC),
fields AS (SELECT eid, source, u.c, u.v FROM (SELECT eid, source, unnest([{_FIELDS}]) AS u FROM latest WHERE kind = 'upsert'))
SELECT a.source AS source_a, b.source AS source_b, a.c AS column_name, count(*) AS shared,
       count(*) FILTER (WHERE a.v <> b.v) AS differing, count(*) FILTER (WHERE a.v IS NOT NULL AND b.v IS NULL) AS only_a,
       count(*) FILTER (WHERE a.v IS NULL AND b.v IS NOT NULL) AS only_b
FROM fields a JOIN fields b ON a.eid = b.eid AND a.c = b.c AND a.source < b.source GROUP BY 1, 2, 3
"""
