"""Workforce analytics over the loaded target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.operators.hierarchy import shuffled


def department_salary_stats(df: DataFrame) -> DataFrame:
    """Headcount, paid headcount and pay range / mean per department."""
    g = df.groupBy("department").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count("salary").alias("paid"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.sum("salary").alias("_sum"))
    avg = F.when(F.col("paid") > 0, F.col("_sum").cast("double") / F.col("paid"))
    return g.select("department", "employees", "paid", "min_salary", "max_salary",
                    avg.alias("avg_salary"))


def band_by_department_rollup(df: DataFrame) -> DataFrame:
    """Rows per (department, band), per department, and overall, via ROLLUP.

    ``grouping_id`` tells a subtotal row from a group whose value is NULL.
    """
    r = df.rollup("department", "salary_band").agg(
        F.count(F.lit(1)).alias("row_count"), F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "cell").when(F.col("gid") == 1, "department")
              .otherwise("total"))
    return r.select(level.alias("grouping_level"), "department", "salary_band", "row_count")


def hires_by_year_department(df: DataFrame) -> DataFrame:
    return (df.where(F.col("hire_date").isNotNull())
              .groupBy(F.year("hire_date").alias("hire_year"), "department")
              .agg(F.count(F.lit(1)).alias("hires")))


def top_salaries_per_department(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-paid rows of every department.

    ``row_number() <= k`` over a department window: Spark plans a
    ``WindowGroupLimit`` that keeps only ``k`` rows per department in each
    map task before the shuffle, so a huge department stays cheap.
    """
    w = Window.partitionBy("department").orderBy(
        F.col("salary").desc(), F.col("employee_id").asc_nulls_last(),
        F.col("email").asc_nulls_last())
    ranked = df.where(F.col("salary").isNotNull()).withColumn("salary_rank", F.row_number().over(w))
    return ranked.where(F.col("salary_rank") <= k).select(
        "department", "salary_rank", "employee_id", "full_name", "salary")


def headcount_by_month(df: DataFrame) -> DataFrame:
    """Hires per month and the running total; the window runs over months only."""
    m = (df.where(F.col("hire_date").isNotNull())
           .groupBy(F.trunc("hire_date", "month").alias("hire_month"))
           .agg(F.count(F.lit(1)).alias("hires")))
    w = Window.orderBy("hire_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.withColumn("cumulative", F.sum("hires").over(w))


def direct_report_counts(df: DataFrame) -> DataFrame:
    """Distinct employees naming each manager id, and whether it is an employee."""
    refs = (df.where(F.col("manager_id").isNotNull())
              .groupBy("manager_id")
              .agg(F.count_distinct("employee_id").alias("direct_reports")))
    ids = df.where(F.col("employee_id").isNotNull()).select(
        F.col("employee_id").alias("manager_id")).distinct().withColumn("present", F.lit(True))
    return refs.join(shuffled(ids), "manager_id", "left").select(
        "manager_id", F.col("direct_reports").cast("long"),
        F.coalesce(F.col("present"), F.lit(False)).alias("manager_present"))


def orphan_manager_refs(df: DataFrame) -> DataFrame:
    """Distinct (employee, manager) pairs whose manager id is no employee id."""
    ids = df.where(F.col("employee_id").isNotNull()).select(
        F.col("employee_id").alias("manager_id")).distinct()
    pairs = df.where(F.col("manager_id").isNotNull()).select("employee_id", "manager_id").distinct()
    return pairs.join(shuffled(ids), "manager_id", "left_anti").select("employee_id", "manager_id")
