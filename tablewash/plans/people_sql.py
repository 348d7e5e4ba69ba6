"""Reference SQL (DuckDB dialect) for the jobs in ``people``."""

RELEASE_MASKED_EMPLOYEES_SQL = """
WITH people AS (SELECT *, (year(birth_date) // 10 * 10)::INT AS decade FROM employees_loaded),
first AS (
  SELECT *, count(DISTINCT employee_id) OVER (PARTITION BY decade, state, department) >= 5 AS whole FROM people),
second AS (
  SELECT *, whole OR count(DISTINCT employee_id) OVER (PARTITION BY whole, decade, department) >= 5 AS stateless FROM first),
third AS (
  SELECT *, stateless OR count(DISTINCT employee_id) OVER (PARTITION BY stateless, department) >= 5 AS released FROM second)
SELECT sha256('demo:' || employee_id) AS person, sha256('demo:' || manager_id) AS manager,
       CASE WHEN stateless THEN decade END AS birth_decade, CASE WHEN whole THEN state END AS state,
       department, salary_band, status
FROM third WHERE released
"""
