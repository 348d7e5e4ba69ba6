"""Cases beyond ordinary tables: large totals, hot keys, odd quotes, empty streams."""

import os

import pytest
from pyspark.sql import functions as F

from tablewash import preset
from tablewash.operators import analytics, hierarchy, impute, profile, rows
from tablewash.plans import loading, loading_sql, synthetic
from tablewash.sources.csv import field_count
from tablewash.streaming import exports
from tests.compare import assert_same, duck
from tests.conftest import data_root


@pytest.mark.parametrize("part,whole,want", [
    (1000, 2_000_001, 0.0), (1000, 2_000_000, 0.1), (1001, 2_000_000, 0.1), (1, 3, 33.3), (0, 5, 0.0), (1, 0, None)])
def test_percentages_round_half_up_exactly(spark, part, whole, want):
    got = spark.range(1).select(profile.pct_half_up(F.lit(part), F.lit(whole)).alias("p")).first().p
    assert got == want


@pytest.mark.parametrize("line,want", [
    ('1,a"b,c"d,e', 4), ('1,"x,y', 2), ('"a,b",c', 2), ('"a ""q"", b",c,', 3), ("", 1), (",,", 3), ('"","",x', 3)])
def test_field_count_follows_the_parser(spark, line, want):
    assert spark.createDataFrame([(line,)], "l string").select(field_count(F.col("l")).alias("n")).first().n == want


def test_one_manager_of_most_rows_is_spread(spark):
    staff = spark.range(1, 500).select(F.col("id").cast("int").alias("employee_id"),
                                       F.when(F.col("id") % 10 < 8, 1).when(F.col("id") % 10 == 8, 9999)
                                       .cast("int").alias("manager_id"))
    graph = hierarchy.manager_graph(staff)
    assert "__salt" in graph._jdf.queryExecution().toString()
    assert {(r.id, r.mgr) for r in graph.collect()} == {(i, 1 if i % 10 < 8 else None) for i in range(1, 500)}
    orphans = analytics.orphan_manager_refs(staff).collect()
    assert {(r.employee_id, r.manager_id) for r in orphans} == {(i, 9999) for i in range(1, 500) if i % 10 == 8}


def test_imputation_takes_any_number_of_titles(spark):
    paid = spark.range(9000).select(F.concat(F.lit("title "), F.col("id") % 4500).alias("job_title"),
                                    F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("department"),
                                    F.lit("OH").alias("state"), (F.col("id") % 7).cast("double").alias("tenure_years"),
                                    F.when(F.col("id") % 2 == 0, 90_000).otherwise(40_000).alias("salary"))
    model = impute.fit_salary_model(paid)
    got = impute.predict_salary(model, paid.where("job_title in ('title 8', 'title 9')"))
    for r in got.collect():
        assert abs(float(r.predicted_salary) - r.salary) < 10_000


def test_dedupe_carries_each_value_once(spark):
    df = spark.createDataFrame([(1, "b", None), (1, "a", 2), (None, None, None)], "k int, s string, n int")
    got = rows.dedupe(df, ["k"])
    assert sorted(map(tuple, got.collect()), key=repr) == [(1, "a", 2), (None, None, None)]


def test_export_load_of_a_header_only_file(spark, scratch_dir):
    landing = scratch_dir + "/landing"
    header = spark.createDataFrame([(",".join(preset.RAW_COLUMNS),)], "value string")
    header.coalesce(1).write.text(landing)
    stream = exports.export_stream(spark, landing)
    exports.start_export_load(stream, scratch_dir + "/t", scratch_dir + "/done", scratch_dir + "/ck").awaitTermination()
    assert exports.read_loaded(spark, scratch_dir + "/t").count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_injected_defects_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(synthetic.inject_employee_defects(spark, data_dir), duck(data_dir),
                synthetic.INJECT_EMPLOYEE_DEFECTS_SQL)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_refreshed_target_matches_sql(spark, folder, scratch_dir):
    data_dir = os.path.join(data_root(), folder)
    got = loading.refresh_derived_columns(spark, data_dir, location=scratch_dir + "/t")
    assert_same(got, duck(data_dir), loading_sql.REFRESH_DERIVED_COLUMNS_SQL)


def test_many_rows_without_an_id_are_classified(spark, monkeypatch):
    from tablewash import preset
    from tablewash.operators import cleaning, lookup
    monkeypatch.setattr(lookup, "HOT", 3)
    rows = [(None, f"name{i % 90}", *[None] * 13) for i in range(200)] + [("7", "x", *[None] * 13), ("7", "y", *[None] * 13)]
    got = cleaning.classify_raw_rows(spark.createDataFrame(rows, preset.RAW_SCHEMA), "2026-01-01").collect()
    assert len(got) == len(rows)
    assert sorted(r.reason for r in got if r.employee_id is None) == ["duplicate"] * 199 + ["missing_required"]
    assert sorted((r.first_name, r.reason) for r in got if r.employee_id) == [("x", "missing_required"), ("y", "duplicate")]
