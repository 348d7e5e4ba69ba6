"""Reference SQL (DuckDB dialect) for the jobs in ``target_reports``."""

LOADED_ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM employees_loaded"

UNIQUENESS_COUNTS_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT employee_id) AS unique_ids,
       count(DISTINCT email) AS unique_emails FROM employees_loaded
"""

REQUIRED_NULL_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE employee_id IS NULL) AS null_employee_id,
       count(*) FILTER (WHERE first_name IS NULL) AS null_first_name,
       count(*) FILTER (WHERE last_name IS NULL) AS null_last_name,
       count(*) FILTER (WHERE full_name IS NULL) AS null_full_name,
       count(*) FILTER (WHERE email IS NULL) AS null_email,
       count(*) FILTER (WHERE hire_date IS NULL) AS null_hire_date
FROM employees_loaded
"""

FUTURE_HIRE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE hire_date > DATE '2026-01-01') AS future_hire_dates
FROM employees_loaded
"""

SALARY_BAND_DISTRIBUTION_SQL = """
SELECT coalesce(salary_band, 'NULL') AS salary_band, count(*) AS count,
       round(count(*) * 100.0 / sum(count(*)) OVER (), 1)::DOUBLE AS pct
FROM employees_loaded GROUP BY 1
"""

DEPARTMENT_DISTRIBUTION_SQL = """
SELECT department, count(*) AS count FROM employees_loaded GROUP BY department
"""

STATUS_DISTRIBUTION_SQL = "SELECT status, count(*) AS count FROM employees_loaded GROUP BY status"

AGE_RANGE_STATS_SQL = """
SELECT min(age) AS min_age, max(age) AS max_age,
       round(sum(age)::DECIMAL(38,0) / count(age), 1)::DOUBLE AS avg_age
FROM employees_loaded
"""

TENURE_RANGE_STATS_SQL = """
SELECT min(tenure_years) AS min_tenure, max(tenure_years) AS max_tenure,
       round(sum(tenure_years * 10)::DECIMAL(38,0) / count(tenure_years) / 10, 1)::DOUBLE AS avg_tenure
FROM employees_loaded
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'primary_key' AS rule, 'employee_id' AS column_name,
       count(*) FILTER (WHERE employee_id IS NULL OR n > 1) AS violations
FROM (SELECT employee_id, count(*) AS n FROM employees_loaded GROUP BY employee_id)
"""

CHECK_UNIQUE_EMAIL_SQL = """
SELECT 'unique' AS rule, 'email' AS column_name, count(*) FILTER (WHERE n > 1) AS violations
FROM (SELECT email, count(*) AS n FROM employees_loaded WHERE email IS NOT NULL GROUP BY email)
"""

CHECK_NOT_NULL_SQL = """
SELECT 'not_null' AS rule, c AS column_name, v AS violations FROM (
  SELECT 'first_name' AS c, count(*) FILTER (WHERE first_name IS NULL) AS v FROM employees_loaded
  UNION ALL SELECT 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM employees_loaded
  UNION ALL SELECT 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM employees_loaded
  UNION ALL SELECT 'email', count(*) FILTER (WHERE email IS NULL) FROM employees_loaded
  UNION ALL SELECT 'hire_date', count(*) FILTER (WHERE hire_date IS NULL) FROM employees_loaded)
"""

_WIDTHS = [("first_name", 50), ("last_name", 50), ("full_name", 100), ("email", 100),
           ("email_domain", 50), ("job_title", 100), ("department", 50), ("salary_band", 20),
           ("city", 50), ("state", 2), ("zip_code", 10), ("status", 20)]

CHECK_WIDTHS_SQL = "\nUNION ALL ".join(
    f"SELECT 'max_width' AS rule, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM employees_loaded"
    for c, n in _WIDTHS)

DEPARTMENT_SALARY_STATS_SQL = """
SELECT department, count(*) AS employees, count(salary) AS paid, min(salary) AS min_salary,
       max(salary) AS max_salary, (sum(salary) / count(salary))::DOUBLE AS avg_salary
FROM employees_loaded GROUP BY department
"""

BAND_BY_DEPARTMENT_ROLLUP_SQL = """
SELECT CASE grouping(department, salary_band) WHEN 0 THEN 'cell' WHEN 1 THEN 'department'
       ELSE 'total' END AS grouping_level, department, salary_band, count(*) AS row_count
FROM employees_loaded GROUP BY ROLLUP (department, salary_band)
"""

HIRES_BY_YEAR_DEPARTMENT_SQL = """
SELECT year(hire_date)::INTEGER AS hire_year, department, count(*) AS hires
FROM employees_loaded WHERE hire_date IS NOT NULL GROUP BY 1, 2
"""

TOP_SALARIES_PER_DEPARTMENT_SQL = """
SELECT department, salary_rank, employee_id, full_name, salary FROM (
  SELECT *, row_number() OVER (PARTITION BY department
         ORDER BY salary DESC, employee_id ASC, email ASC)::INTEGER AS salary_rank
  FROM employees_loaded WHERE salary IS NOT NULL) WHERE salary_rank <= 3
"""

HEADCOUNT_BY_MONTH_SQL = """
SELECT hire_month, hires, sum(hires) OVER (ORDER BY hire_month) AS cumulative FROM (
  SELECT date_trunc('month', hire_date)::DATE AS hire_month, count(*) AS hires
  FROM employees_loaded WHERE hire_date IS NOT NULL GROUP BY 1)
"""

DIRECT_REPORT_COUNTS_SQL = """
SELECT manager_id, count(DISTINCT employee_id) AS direct_reports,
       manager_id IN (SELECT employee_id FROM employees_loaded WHERE employee_id IS NOT NULL)
         AS manager_present
FROM employees_loaded WHERE manager_id IS NOT NULL GROUP BY manager_id
"""

ORPHAN_MANAGER_REFS_SQL = """
SELECT DISTINCT employee_id, manager_id FROM employees_loaded
WHERE manager_id IS NOT NULL
  AND manager_id NOT IN (SELECT employee_id FROM employees_loaded WHERE employee_id IS NOT NULL)
"""

PREVIEW_ROWS_SQL = """
SELECT employee_id, full_name, email, department, salary, salary_band, age, tenure_years, status
FROM employees_loaded ORDER BY employee_id NULLS LAST LIMIT 5
"""


def _long(check: str, metrics: list[str], source: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{check}' AS check_name, NULL::VARCHAR AS grp, '{m}' AS metric, "
        f"{m}::DOUBLE AS metric_value FROM ({source})" for m in metrics)


VERIFICATION_REPORT_SQL = "\nUNION ALL\n".join([
    _long("loaded_row_count", ["total_rows"], LOADED_ROW_COUNT_SQL),
    _long("uniqueness_counts", ["total_rows", "unique_ids", "unique_emails"], UNIQUENESS_COUNTS_SQL),
    _long("required_null_counts", ["null_employee_id", "null_first_name", "null_last_name",
                                   "null_full_name", "null_email", "null_hire_date"],
          REQUIRED_NULL_COUNTS_SQL),
    _long("future_hire_count", ["future_hire_dates"], FUTURE_HIRE_COUNT_SQL),
    _long("age_range_stats", ["min_age", "max_age", "avg_age"], AGE_RANGE_STATS_SQL),
    _long("tenure_range_stats", ["min_tenure", "max_tenure", "avg_tenure"], TENURE_RANGE_STATS_SQL),
    "SELECT 'salary_band_distribution', salary_band, 'count', count::DOUBLE FROM ("
    + SALARY_BAND_DISTRIBUTION_SQL + ")",
    "SELECT 'salary_band_distribution', salary_band, 'pct', pct FROM ("
    + SALARY_BAND_DISTRIBUTION_SQL + ")",
    "SELECT 'department_distribution', department, 'count', count::DOUBLE FROM ("
    + DEPARTMENT_DISTRIBUTION_SQL + ")",
    "SELECT 'status_distribution', status, 'count', count::DOUBLE FROM ("
    + STATUS_DISTRIBUTION_SQL + ")",
])
