"""Physical plans have the shape the design promises."""

import os

from tablewash.plans import cleaning, target_reports
from tablewash.operators import rows
from tests.conftest import data_root


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_employees_one_scan_one_keyed_shuffle_no_python(spark):
    plan = plan_of(cleaning.clean_employees(spark, os.path.join(data_root(), "sf0.1")))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan
    assert "Python" not in plan


def test_dedupe_aggregates_before_the_shuffle(spark):
    df = spark.read.parquet(os.path.join(data_root(), "sf0.01", "lineitem.parquet"))
    plan = plan_of(rows.dedupe(df, ["l_orderkey", "l_linenumber"]))
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning")


def test_top_salaries_limits_each_department_before_the_shuffle(spark):
    plan = plan_of(target_reports.top_salaries_per_department(spark, os.path.join(data_root(), "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_prune_columns_and_push_filters(spark):
    df = target_reports.approx_salary_quantiles(spark, os.path.join(data_root(), "sf0.01"))
    plan = plan_of(df)
    assert "ReadSchema: struct<department:string,salary:decimal(10,2)>" in plan
    assert "IsNotNull(salary)" in plan.split("PushedFilters:")[1]


def test_preview_is_a_top_k(spark):
    plan = plan_of(target_reports.preview_rows(spark, os.path.join(data_root(), "sf0.01")))
    assert "TakeOrderedAndProject" in plan
