"""Loads that enforce rules, stop on drift or complete values, and the masked copy."""

import os
import random
from collections import Counter

import duckdb
import pytest

from tablewash import preset
from tablewash.operators import constraints, drift, lookup, masking
from tablewash.plans import cleaning, loading as J, loading_sql as S, people, people_sql
from tests.compare import assert_same, duck
from tests.conftest import data_root


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_enforcing_load(spark, data_dir, scratch_dir):
    loc, name = f"{scratch_dir}/t", "enforced_" + os.path.basename(data_dir).replace(".", "_")
    assert_same(J.load_enforcing_constraints(spark, data_dir, table=name, location=loc), duck(data_dir), S.LOAD_ENFORCING_CONSTRAINTS_SQL)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('owner_team' = 'hr')")
    again = J.load_enforcing_constraints(spark, data_dir, table=name, location=loc)
    accepted, rejected = rows_of(again.select(*preset.CLEAN_COLUMNS)), spark.read.parquet(loc + "_rejected")
    assert accepted + rows_of(rejected.drop("rule")) == rows_of(cleaning.clean_employees(spark, data_dir))
    assert {r.rule for r in rejected.collect()} <= {"max_width", "primary_key", "unique"} and rejected.count() > 0
    assert again.columns == preset.TARGET_COLUMNS
    assert "owner_team" in {r.key for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


@pytest.mark.parametrize("hot", [4, 10_000])
def test_rules_apply_in_turn(spark, monkeypatch, hot):
    monkeypatch.setattr(lookup, "HOT", hot)
    rnd = random.Random(8)
    rows = [(rnd.choice([None, *range(30)]), rnd.choice([None, "long text", *"abcdefghijklmnop"]), rnd.choice([None, 1, 2]))
            for _ in range(300)]
    want, fitting = Counter(), []
    for r in rows:
        if len(r[1] or "") > 5:
            want[(*r, "max_width")] += 1
        else:
            fitting.append(r)
    order = lambda r: (r[1] is None, r[1] or "", r[2] is None, r[2] or 0)
    keyed = []
    for key in {r[0] for r in fitting}:
        first, *others = sorted((r for r in fitting if r[0] == key), key=order)
        keyed.append(first)
        want.update((*r, "primary_key") for r in others)
    for r in keyed:
        rivals = [(x[0] is None, x[0] or 0) for x in keyed if x[1] == r[1]]
        want[(*r, "unique" if r[1] is not None and min(rivals) != (r[0] is None, r[0] or 0) else None)] += 1
    df = spark.createDataFrame(rows, "id int, mail string, pay int")
    assert rows_of(constraints.enforce(df, {"mail": 5}, "id", "mail")) == want
    assert constraints.enforce(df.where("false"), {"mail": 5}, "id", "mail").count() == 0


def test_drift_gate(spark, data_dir, scratch_dir, monkeypatch):
    loc = f"{scratch_dir}/t"
    report = J.extract_drift_gate(spark, data_dir, location=loc)
    assert_same(report, duck(data_dir), S.EXTRACT_DRIFT_GATE_SQL)
    stopped = any(r.verdict == "stop" for r in report.collect())
    assert os.path.exists(loc) != stopped
    spark.range(3).write.mode("overwrite").parquet(loc)
    monkeypatch.setattr(drift, "STOP", 0.0)
    monkeypatch.setattr(drift, "WATCH", 0.0)
    assert {r.verdict for r in J.extract_drift_gate(spark, data_dir, location=loc).collect()} == {"stop"}
    assert spark.read.parquet(loc).columns == ["id"]
    monkeypatch.setattr(drift, "STOP", 1e9)
    J.extract_drift_gate(spark, data_dir, location=loc)
    assert rows_of(spark.read.parquet(loc)) == rows_of(cleaning.clean_employees(spark, data_dir))


def test_drift_is_symmetric_and_zero_for_equal_sides(spark):
    a = spark.createDataFrame([("x", None), ("x", "p"), ("y", "p")], "c string, d string")
    b = spark.createDataFrame([("z", None), ("x", None)], "c string, d string")
    there, back = ({r.column_name: r.drift for r in drift.column_drift(*sides, ["c", "d"]).collect()} for sides in ((a, b), (b, a)))
    assert there == pytest.approx(back) and all(d > 0 for d in there.values())
    assert {r.drift for r in drift.column_drift(a, a, ["c", "d"]).collect()} == {0.0}
    assert rows_of(drift.column_drift(a.where("false"), b.where("false"), ["c"])) == Counter([("c", 0, 0.0, "ok")])


def test_masked_copy(spark, data_dir, scratch_dir):
    masked = people.release_masked_employees(spark, data_dir, location=f"{scratch_dir}/m")
    assert_same(masked, duck(data_dir), people_sql.RELEASE_MASKED_EMPLOYEES_SQL)
    groups = {}
    for r in masked.collect():
        groups.setdefault((r.birth_decade, r.state, r.department), set()).add(r.person)
    assert all(len(g) >= 5 for g in groups.values())
    counts = {r.level: r["rows"] for r in spark.read.parquet(f"{scratch_dir}/m_counts").collect()}
    assert sum(counts.values()) == spark.read.parquet(f"{data_dir}/employees_loaded.parquet").count()
    assert sum(n for level, n in counts.items() if level is not None) == masked.count()


def test_nothing_to_mask(spark):
    df = spark.createDataFrame([(1, "x", None)], "id int, a string, b string")
    assert [r.level for r in masking.coarsen(df, "id", [["a", "b"], ["a"]], 2).collect()] == [None]
    assert masking.coarsen(df.where("false"), "id", [["a", "b"], ["a"]], 2).count() == 0


def test_values_completed_from_the_feed(spark, data_dir, scratch_dir, monkeypatch):
    loc = f"{scratch_dir}/c"
    got = J.clean_employees_with_history(spark, data_dir, location=loc)
    assert_same(got, duck(data_dir), S.CLEAN_EMPLOYEES_WITH_HISTORY_SQL)
    before = cleaning.clean_employees(spark, data_dir)
    assert spark.read.parquet(loc + "_rescued").first()["rows"] == got.count() - before.count() > 0
    assert spark.read.parquet(loc + "_fills").where("value is null or change_id is null").count() == 0

    read = J.read_table
    monkeypatch.setattr(J, "read_table", lambda s, d, name: read(s, d, name).where("false" if name == "employee_feed" else "true"))
    assert rows_of(J.clean_employees_with_history(spark, data_dir, location=loc)) == rows_of(before)
