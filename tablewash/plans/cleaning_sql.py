"""Reference SQL (DuckDB dialect) for the jobs in ``cleaning``.

Each constant states in plain SQL what one job returns, over views named
after the input tables.  The test-suite runs both and compares the rows.
"""

# Proper case: trim spaces, lower-case, capitalise after each space.
_PROPER = ("array_to_string(list_transform(string_split(lower(trim({0}, ' ')), ' '), "
           "lambda w: concat(upper(w[1]), w[2:])), ' ')")
_EMAIL = ("CASE WHEN regexp_full_match(lower(trim({0}, ' ')), "
          "'[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{{2,}}') THEN lower(trim({0}, ' ')) END")
_MONEY = "try_cast(translate({0}, '$,\"', '') AS DECIMAL(10,2))"
_DATE = ("CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN try_strptime({0}, '%Y-%m-%d')::DATE END")
_INT = ("try_cast(nullif(regexp_extract({0}, '^\\s*([+-]?[0-9]+)(\\.[0-9]+)?\\s*$', 1), '') "
        "AS INTEGER)")
_STATUS = ("CASE upper({0}) WHEN 'ACTIVE' THEN 'Active' WHEN 'INACTIVE' THEN 'Inactive' "
           "WHEN 'TERMINATED' THEN 'Terminated' ELSE 'Active' END")
_DEPT = ("CASE WHEN {0} IS NULL THEN NULL WHEN upper(trim({0}, ' ')) IN ('IT', 'HR') "
         "THEN upper(trim({0}, ' ')) ELSE " + _PROPER + " END")
_BAND = ("CASE WHEN {0} IS NULL THEN NULL WHEN {0} < 50000 THEN 'Junior' "
         "WHEN {0} <= 80000 THEN 'Mid' ELSE 'Senior' END")
_DAYS = "(DATE '2026-01-01' - {0})"
_AGE = "CAST(floor(4 * " + _DAYS + " / 1461.0) AS INTEGER)"
_TENTHS = ("(CASE WHEN " + _DAYS + " < 0 THEN -1 ELSE 1 END) * "
           "((80 * abs(" + _DAYS + ")::BIGINT + 1461) // 2922)")
_TENURE = ("CASE WHEN abs(" + _TENTHS + ") < 1000 THEN CAST(CAST(" + _TENTHS +
           " AS DECIMAL(18,1)) / 10 AS DECIMAL(3,1)) END")


def rule(template: str, col: str) -> str:
    return template.format(col)


PROPER_CASE_NAMES_SQL = f"""
SELECT t AS name_raw, {rule(_PROPER, 't')} AS name
FROM (SELECT first_name AS t FROM employees_raw UNION SELECT last_name FROM employees_raw)
"""

NORMALIZE_EMAILS_SQL = f"""
SELECT t AS email_raw, {rule(_EMAIL, 't')} AS email
FROM (SELECT DISTINCT email AS t FROM employees_raw)
"""

EMAIL_DOMAINS_SQL = f"""
SELECT t AS email_raw, split_part({rule(_EMAIL, 't')}, '@', 2) AS email_domain
FROM (SELECT DISTINCT email AS t FROM employees_raw)
"""

PARSE_SALARIES_SQL = f"""
SELECT t AS salary_raw, {rule(_MONEY, 't')} AS salary
FROM (SELECT DISTINCT salary AS t FROM employees_raw)
"""

SALARY_BANDS_SQL = f"""
SELECT salary_raw, salary, {rule(_BAND, 'salary')} AS salary_band
FROM (SELECT t AS salary_raw, {rule(_MONEY, 't')} AS salary
      FROM (SELECT DISTINCT salary AS t FROM employees_raw))
"""

PARSE_DATES_SQL = f"""
SELECT t AS date_raw, {rule(_DATE, 't')} AS parsed_date
FROM (SELECT hire_date AS t FROM employees_raw UNION SELECT birth_date FROM employees_raw)
"""

CANONICAL_STATUS_SQL = f"""
SELECT t AS status_raw, {rule(_STATUS, 't')} AS status
FROM (SELECT DISTINCT status AS t FROM employees_raw)
"""

STANDARDIZE_DEPARTMENTS_SQL = f"""
SELECT t AS department_raw, {rule(_DEPT, 't')} AS department
FROM (SELECT DISTINCT department AS t FROM employees_raw)
"""

EMPLOYEE_AGE_SQL = f"""
SELECT t AS birth_date_raw, {rule(_AGE, rule(_DATE, 't'))} AS age
FROM (SELECT DISTINCT birth_date AS t FROM employees_raw)
"""

EMPLOYEE_TENURE_SQL = f"""
SELECT t AS hire_date_raw, {rule(_TENURE, rule(_DATE, 't'))} AS tenure_years
FROM (SELECT DISTINCT hire_date AS t FROM employees_raw)
"""

FULL_NAMES_SQL = f"""
SELECT first_name AS first_name_raw, last_name AS last_name_raw,
       concat_ws(' ', {rule(_PROPER, 'first_name')}, {rule(_PROPER, 'last_name')}) AS full_name
FROM (SELECT DISTINCT first_name, last_name FROM employees_raw)
"""

CONFORM_COLUMNS_SQL = f"""
SELECT employee_id AS employee_id_text, {rule(_INT, 'employee_id')} AS employee_id,
       manager_id AS manager_id_text, {rule(_INT, 'manager_id')} AS manager_id
FROM employees_raw
"""

_OTHERS = ("first_name, last_name, email, hire_date, job_title, department, salary, "
           "manager_id, address, city, state, zip_code, birth_date, status")
_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _OTHERS.split(", "))

DEDUPE_RAW_IDS_SQL = f"""
SELECT employee_id, {_OTHERS} FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY {_ORDER}) AS rn
  FROM employees_raw) WHERE rn = 1
"""

DROP_FUTURE_HIRES_SQL = """
SELECT * FROM employees_raw WHERE hire_date IS NULL OR hire_date <= '2026-01-01'
"""

REQUIRE_FIELDS_SQL = """
SELECT * FROM employees_raw
WHERE employee_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND hire_date IS NOT NULL AND email IS NOT NULL
"""

_CLEANED = f"""
SELECT {rule(_INT, 'employee_id')} AS employee_id,
       {rule(_PROPER, 'first_name')} AS first_name,
       {rule(_PROPER, 'last_name')} AS last_name,
       {rule(_EMAIL, 'email')} AS email,
       {rule(_DATE, 'hire_date')} AS hire_date,
       job_title,
       {rule(_DEPT, 'department')} AS department,
       {rule(_MONEY, 'salary')} AS salary,
       {rule(_INT, 'manager_id')} AS manager_id,
       address, city, state, zip_code,
       {rule(_DATE, 'birth_date')} AS birth_date,
       {rule(_STATUS, 'status')} AS status
FROM ({DEDUPE_RAW_IDS_SQL}) WHERE hire_date IS NULL OR hire_date <= '2026-01-01'
"""

CLEAN_EMPLOYEES_SQL = f"""
SELECT employee_id, first_name, last_name, concat_ws(' ', first_name, last_name) AS full_name,
       email, split_part(email, '@', 2) AS email_domain, hire_date, job_title, department,
       salary, {rule(_BAND, 'salary')} AS salary_band, manager_id, address, city, state,
       zip_code, birth_date, {rule(_AGE, 'birth_date')} AS age,
       {rule(_TENURE, 'hire_date')} AS tenure_years, status
FROM ({_CLEANED})
WHERE employee_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND hire_date IS NOT NULL AND email IS NOT NULL
"""

COUNT_INVALID_EMAILS_SQL = f"""
SELECT count(*) FILTER (WHERE email IS NULL OR NOT regexp_full_match(email,
       '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{{2,}}')) AS invalid_emails
FROM ({DEDUPE_RAW_IDS_SQL}) WHERE hire_date IS NULL OR hire_date <= '2026-01-01'
"""

STAGE_FUNNEL_SQL = f"""
WITH c AS (
  SELECT (SELECT count(*) FROM employees_raw) AS raw_rows,
         (SELECT count(*) FROM ({DEDUPE_RAW_IDS_SQL})) AS deduped,
         (SELECT count(*) FROM ({_CLEANED})) AS current,
         (SELECT count(*) FROM ({CLEAN_EMPLOYEES_SQL})) AS clean)
SELECT 1 AS step, 'raw' AS stage, 0::BIGINT AS removed, raw_rows AS remaining FROM c
UNION ALL SELECT 2, 'dedupe', raw_rows - deduped, deduped FROM c
UNION ALL SELECT 3, 'future_hire', deduped - current, current FROM c
UNION ALL SELECT 4, 'required', current - clean, clean FROM c
"""

DEFECT_CENSUS_SQL = """
SELECT count(*) AS total_rows,
       count(DISTINCT employee_id) + max(CASE WHEN employee_id IS NULL THEN 1 ELSE 0 END) AS unique_ids,
       count(*) - (count(DISTINCT employee_id) + max(CASE WHEN employee_id IS NULL THEN 1 ELSE 0 END)) AS duplicates,
       count(*) FILTER (WHERE hire_date > '2026-01-01') AS future_hires,
       count(*) FILTER (WHERE salary IS NULL) AS missing_salary,
       count(*) FILTER (WHERE contains(salary, '$')) AS currency_salary,
       count(*) FILTER (WHERE address IS NULL) AS missing_address,
       count(*) FILTER (WHERE email IS NULL OR NOT contains(email, '@')
                        OR NOT contains(string_split(email, '@')[-1], '.')) AS invalid_emails
FROM employees_raw
"""

EMAIL_DOMAIN_DISTRIBUTION_SQL = f"""
SELECT email_domain, count(*) AS employees FROM ({CLEAN_EMPLOYEES_SQL}) GROUP BY email_domain
"""

POSSIBLE_SAME_PERSON_SQL = f"""
SELECT first_name, last_name, birth_date, list_sort(list(DISTINCT employee_id)) AS employee_ids,
       count(DISTINCT employee_id)::INTEGER AS n_ids
FROM ({CLEAN_EMPLOYEES_SQL}) WHERE birth_date IS NOT NULL
GROUP BY first_name, last_name, birth_date HAVING count(DISTINCT employee_id) >= 2
"""

ID_COLLISIONS_AFTER_CAST_SQL = f"""
SELECT i AS employee_id, list_sort(list(t)) AS id_texts, count(*)::INTEGER AS n_texts
FROM (SELECT DISTINCT employee_id AS t, {rule(_INT, 'employee_id')} AS i
      FROM employees_raw WHERE employee_id IS NOT NULL)
WHERE i IS NOT NULL GROUP BY i HAVING count(*) >= 2
"""

_RAW_COLS = ["employee_id"] + _OTHERS.split(", ")


def _differs(c: str) -> str:
    return (f"CASE WHEN count(DISTINCT {c}) > 1 OR (count(DISTINCT {c}) = 1 AND "
            f"count(*) FILTER (WHERE {c} IS NULL) > 0) THEN '{c}' END")


CONFLICTING_DUPLICATES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM employees_raw),
n AS (SELECT employee_id, count(*) AS row_count FROM employees_raw GROUP BY employee_id)
SELECT g.employee_id, n.row_count, g.versions, g.differing_columns FROM (
  SELECT employee_id, count(*) AS versions,
         list_filter([{", ".join(_differs(c) for c in _OTHERS.split(", "))}], lambda x: x IS NOT NULL)
           AS differing_columns
  FROM d GROUP BY employee_id HAVING count(*) > 1) g
JOIN n ON g.employee_id IS NOT DISTINCT FROM n.employee_id
"""


def _profile_sql(source: str, text_cols: list[str], other_cols: list[str]) -> str:
    parts = []
    for c in text_cols + other_cols:
        miss = f"{c} IS NULL OR trim({c}, ' ') = ''" if c in text_cols else f"{c} IS NULL"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {miss}) AS missing, "
                     f"count(*) AS total FROM src")
    return (f"WITH src AS ({source}) SELECT column_name, missing, total, "
            f"round(missing * 100.0 / total, 1)::DOUBLE AS pct FROM ("
            + " UNION ALL ".join(parts) + ") WHERE missing > 0")


PROFILE_MISSING_RAW_SQL = _profile_sql("SELECT * FROM employees_raw", _RAW_COLS, [])

PROFILE_MISSING_CLEAN_SQL = _profile_sql(
    CLEAN_EMPLOYEES_SQL,
    ["first_name", "last_name", "full_name", "email", "email_domain", "job_title", "department",
     "salary_band", "address", "city", "state", "zip_code", "status"],
    ["employee_id", "hire_date", "salary", "manager_id", "birth_date", "age", "tenure_years"])
