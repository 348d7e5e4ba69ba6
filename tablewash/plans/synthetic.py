"""Generating dirty HR test data from a key table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewash import DEFAULT_AS_OF, preset
from tablewash.operators import synth
from tablewash.tables import read_table


def synthesize_dirty_employees(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    """Dirty raw employee rows, one per order (plus planted copies)."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey")
    return synth.synthesize_dirty_employees(orders, "o_orderkey", as_of)


def inject_employee_defects(spark, data_dir):
    """The loaded employees as dirty raw rows with known defects, to test the cleaning job on."""
    loaded = read_table(spark, data_dir, "employees_loaded")
    raw = loaded.select(*[F.col(c).cast("string").alias(c) for c in preset.RAW_COLUMNS])
    return synth.inject_defects(raw, "employee_id", synth.employee_defects())


# The generator's fixed recipe for the columns other jobs depend on, in
# DuckDB SQL over ``orders``: ids, dates, managers, zip codes and copies.
SYNTHESIZED_FIXED_COLUMNS_SQL = """
WITH k AS (
  SELECT o_orderkey AS k,
         ('0x' || substr(md5(o_orderkey::VARCHAR || ':dup'), 1, 8))::BIGINT % 100 AS p_dup,
         ('0x' || substr(md5(o_orderkey::VARCHAR || ':hire'), 1, 8))::BIGINT % 100 AS p_hire,
         ('0x' || substr(md5(o_orderkey::VARCHAR || ':hire_day'), 1, 8))::BIGINT AS h_hire_day,
         ('0x' || substr(md5(o_orderkey::VARCHAR || ':birth'), 1, 8))::BIGINT AS h_birth,
         ('0x' || substr(md5(o_orderkey::VARCHAR || ':mgr'), 1, 8))::BIGINT % 100 AS p_mgr,
         ('0x' || substr(md5(o_orderkey::VARCHAR || ':mgr_id'), 1, 8))::BIGINT AS h_mgr_id,
         ('0x' || substr(md5(o_orderkey::VARCHAR || ':zip'), 1, 8))::BIGINT AS h_zip
  FROM orders),
r AS (
  SELECT (1001 + k)::VARCHAR AS employee_id,
         strftime(CASE WHEN p_hire < 5 THEN DATE '2026-01-01' + (30 + h_hire_day % 871)::INTEGER
                       ELSE DATE '2026-01-01' - (h_hire_day % 5479)::INTEGER END, '%Y-%m-%d') AS hire_date,
         CASE WHEN k = 0 OR p_mgr < 10 THEN NULL ELSE (1001 + h_mgr_id % k)::VARCHAR END AS manager_id,
         lpad((h_zip % 100000)::VARCHAR, 5, '0') AS zip_code,
         strftime(DATE '2026-01-01' - (8036 + h_birth % 15706)::INTEGER, '%Y-%m-%d') AS birth_date,
         p_dup
  FROM k)
SELECT employee_id, hire_date, manager_id, zip_code, birth_date FROM r
UNION ALL
SELECT employee_id, hire_date, manager_id, zip_code, birth_date FROM r WHERE p_dup < 5
"""


_DRAW = "('0x' || substr(md5(employee_id::VARCHAR || ':{}'), 1, 8))::BIGINT"


def _p(tag: str) -> str:
    return _DRAW.format(tag) + " % 100"


# DuckDB upper-cases ß to ẞ, Spark to SS.
INJECT_EMPLOYEE_DEFECTS_SQL = f"""
SELECT employee_id::VARCHAR AS employee_id,
  CASE WHEN {_p("first_case")} < 30 THEN lower(first_name) WHEN {_p("first_case")} < 50 THEN replace(upper(first_name), 'ẞ', 'SS')
       ELSE first_name END AS first_name,
  CASE WHEN {_p("last_case")} < 30 THEN replace(upper(last_name), 'ẞ', 'SS') WHEN {_p("last_case")} < 50 THEN lower(last_name)
       ELSE last_name END AS last_name,
  CASE WHEN {_p("email")} < 5 THEN regexp_replace(email, '^([^@]*@[^.]*)[.].*$', '\\1', 's')
       WHEN {_p("email")} < 10 THEN replace(email, '@', '')
       WHEN {_p("email")} < 20 THEN replace(upper(regexp_extract(email, '^[^.@]*')), 'ẞ', 'SS')
            || substr(email, length(regexp_extract(email, '^[^.@]*')) + 1)
       ELSE email END AS email,
  CASE WHEN {_p("hire")} < 5 THEN (DATE '2026-01-01' + (30 + {_DRAW.format("hire_day")} % 871)::INT)::DATE::VARCHAR
       ELSE hire_date::VARCHAR END AS hire_date,
  job_title,
  CASE WHEN {_p("dept_case")} < 20 THEN lower(department) WHEN {_p("dept_case")} < 35 THEN replace(upper(department), 'ẞ', 'SS')
       ELSE department END AS department,
  CASE WHEN {_p("pay_fmt")} < 5 THEN NULL WHEN {_p("pay_fmt")} < 35 THEN '"$' || format('{{:,}}', salary::BIGINT
            - (salary::BIGINT > salary)::INT) || '.' || right(salary::VARCHAR, 2) || '"'
       ELSE salary::VARCHAR END AS salary,
  CASE WHEN {_p("mgr")} >= 10 OR employee_id IS NULL THEN manager_id::VARCHAR END AS manager_id,
  CASE WHEN {_p("addr")} >= 8 OR employee_id IS NULL THEN address END AS address,
  city, state, zip_code, birth_date::VARCHAR AS birth_date,
  CASE WHEN {_DRAW.format("status")} % 7 < 3 THEN lower(status) ELSE status END AS status
FROM employees_loaded
"""
