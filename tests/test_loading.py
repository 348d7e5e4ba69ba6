"""Loading jobs checked against brute-force versions and exact round trips."""

import csv
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewash import preset
from tablewash.operators import cleaning as clean_ops, constraints, merge
from tablewash.plans import cleaning, loading
from tablewash.sources import csv as csv_io, jdbc
from tests.conftest import data_root


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def _python_records(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/employee_csv.parquet").collect()
    out, counts = [], {}
    for r in lines:
        if r.line_no == 1 or r.line == "":
            continue
        fields = next(csv.reader([r.line], quotechar='"', doublequote=True))
        counts[(r.file_name, r.line_no)] = len(fields)
        fields = (fields + [None] * 15)[:15]
        out.append((r.file_name, *[f if f != "" else None for f in fields]))
    return out, counts


def test_read_employee_csv_matches_python_parser(spark, data_dir):
    want, _ = _python_records(spark, data_dir)
    got = loading.read_employee_csv(spark, data_dir)
    assert got.columns == ["file_name"] + preset.RAW_COLUMNS
    assert multiset(got) == Counter(want)


def test_field_count_report_matches_python_parser(spark, data_dir):
    _, counts = _python_records(spark, data_dir)
    want = {(f, n, c) for (f, n), c in counts.items() if c != 15}
    got = {tuple(r) for r in loading.csv_field_count_report(spark, data_dir).collect()}
    assert got == want


def test_replace_target_round_trip_and_rerun(spark, data_dir, scratch_dir):
    loc = os.path.join(scratch_dir, "target")
    clean = multiset(cleaning.clean_employees(spark, data_dir))
    first = loading.replace_target_table(spark, data_dir, location=loc)
    assert [f"{f.name}" for f in first.schema.fields] == preset.CLEAN_COLUMNS
    assert multiset(first) == clean
    again = loading.replace_target_table(spark, data_dir, location=loc)
    assert multiset(again) == clean


def test_verify_load_count(spark, data_dir, scratch_dir):
    row = loading.verify_load_count(spark, data_dir, location=os.path.join(scratch_dir, "t")).collect()[0]
    assert row.matches and row.expected == row.loaded == cleaning.clean_employees(spark, data_dir).count()


def test_write_csv_reads_back_every_value(spark, data_dir, scratch_dir):
    got = loading.write_employee_csv(spark, data_dir, location=os.path.join(scratch_dir, "csv"))
    want = cleaning.clean_employees(spark, data_dir)
    want = want.select(*[F.col(c).cast("string") for c in want.columns])
    assert multiset(got) == multiset(want)


def test_write_csv_keeps_awkward_text(spark, scratch_dir):
    # made-up values for the test: empty text, spaces, separators, quotes, a line break
    rows = [("", None, "  padded  "), ('say "hi"', "a,b", "two\nlines"), (None, "", " ")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = os.path.join(scratch_dir, "awkward")
    csv_io.write_csv(df, path)
    back = csv_io.read_written_csv(spark, path, ["a", "b", "c"])
    assert multiset(back) == Counter(rows)


def test_ensure_target_creates_once_then_inserts(spark, data_dir, scratch_dir):
    loc = os.path.join(scratch_dir, "ensure")
    name = "ensure_target_test_" + os.path.basename(data_dir).replace(".", "_")
    first = loading.ensure_target_table(spark, data_dir, table=name, location=loc)
    assert [(f.name, f.dataType.simpleString()) for f in first.schema.fields] == \
        [(c, t) for c, t in preset.TARGET_FIELDS]
    n = first.count()
    assert first.where(F.col("created_at") != F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")).count() == 0
    again = loading.ensure_target_table(spark, data_dir, table=name, location=loc)
    assert again.count() == 2 * n


def test_apply_defaults_only_fills_absent_columns(spark):
    df = spark.createDataFrame([(1, None)], "employee_id int, status string")
    out = constraints.apply_defaults(df, {"status": "Active", "created_at": "now"},
                                     "2026-01-01 00:00:00", {"created_at": "timestamp_ntz"})
    row = out.collect()[0]
    assert row.status is None and str(row.created_at) == "2026-01-01 00:00:00"
    out2 = constraints.apply_defaults(spark.createDataFrame([(1,)], "employee_id int"),
                                      {"status": "Active"}, "2026-01-01 00:00:00")
    assert out2.collect()[0].status == "Active"


def test_quarantine_law_and_reasons(spark, data_dir, scratch_dir):
    rejected = loading.quarantine_rejected_rows(spark, data_dir,
                                                location=os.path.join(scratch_dir, "q"))
    raw = cleaning.raw_employees(spark, data_dir)
    clean_n = cleaning.clean_employees(spark, data_dir).count()
    assert raw.count() == clean_n + rejected.count()
    by_reason = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    funnel = {r.stage: r.removed for r in cleaning.stage_funnel(spark, data_dir).collect()}
    assert by_reason.get("duplicate", 0) == funnel["dedupe"]
    assert by_reason.get("future_hire", 0) == funnel["future_hire"]
    assert by_reason.get("missing_required", 0) == funnel["required"]
    # kept rows plus rejected rows give back the raw multiset
    kept = clean_ops.classify_raw_rows(raw, "2026-01-01").where(F.col("reason").isNull()).drop("reason")
    assert multiset(kept.unionByName(rejected.drop("reason"))) == multiset(raw)


def test_preload_gate_reports_same_as_checks(spark, data_dir, scratch_dir):
    got = {(r.rule, r.column_name): r.violations for r in
           loading.preload_constraint_gate(spark, data_dir,
                                           location=os.path.join(scratch_dir, "g")).collect()}
    clean = cleaning.clean_employees(spark, data_dir).collect()
    ids = Counter(r.employee_id for r in clean)
    emails = Counter(r.email for r in clean if r.email is not None)
    assert got[("primary_key", "employee_id")] == sum(1 for k, n in ids.items() if k is None or n > 1)
    assert got[("unique", "email")] == sum(1 for n in emails.values() if n > 1)
    for c, limit in preset.WIDTH_LIMITS.items():
        assert got[("max_width", c)] == sum(1 for r in clean if r[c] is not None and len(r[c]) > limit)
    assert len(got) == 2 + len(preset.NOT_NULL_COLUMNS) + len(preset.WIDTH_LIMITS)


def test_upsert_is_idempotent_and_keeps_creation_times(spark, data_dir):
    target = spark.read.parquet(f"{data_dir}/employees_loaded.parquet")
    source = cleaning.clean_employees(spark, data_dir)
    once = merge.upsert_extract(target, source, "2026-01-01 00:00:00")
    twice = merge.upsert_extract(once, source, "2026-01-01 00:00:00")
    assert multiset(once) == multiset(twice)
    src_ids = Counter(r.employee_id for r in source.collect())
    old = {}
    for r in target.collect():
        if r.created_at is not None:
            old[r.employee_id] = min(old.get(r.employee_id, r.created_at), r.created_at)
    for r in once.collect():
        if src_ids.get(r.employee_id) == 1:
            assert str(r.updated_at) == "2026-01-01 00:00:00"
            if r.employee_id in old:
                assert r.created_at == old[r.employee_id]


def test_change_summary_matches_brute_force(spark, data_dir):
    source = cleaning.clean_employees(spark, data_dir)
    target = spark.read.parquet(f"{data_dir}/employees_loaded.parquet")
    cols = [c for c in preset.CLEAN_COLUMNS if c not in ("age", "tenure_years")]

    def sets(df):
        out = {}
        for r in df.select(*cols).collect():
            if r.employee_id is not None:
                out.setdefault(r.employee_id, set()).add(tuple(r))
        return out
    s, t = sets(source), sets(target)
    want = (len(s.keys() - t.keys()), len(t.keys() - s.keys()),
            sum(1 for k in s.keys() & t.keys() if s[k] != t[k]),
            sum(1 for k in s.keys() & t.keys() if s[k] == t[k]))
    got = tuple(loading.target_change_summary(spark, data_dir).collect()[0])
    assert got == want


@pytest.mark.parametrize("lower,upper,n", [(1000, 5000, 4), (0, 10, 3), (5, 5, 2), (1, 100, 1),
                                           (2000, 2100, 7)])
def test_range_predicates_cover_every_row_once(spark, data_dir, lower, upper, n):
    df = spark.read.parquet(f"{data_dir}/employees_loaded.parquet").select("employee_id")
    preds = jdbc.range_predicates("employee_id", lower, upper, n)
    flags = df.select(*[F.coalesce(F.expr(p), F.lit(False)).cast("int").alias(f"p{i}")
                        for i, p in enumerate(preds)])
    total = sum(F.col(f"p{i}") for i in range(len(preds)))
    assert flags.where(total != 1).count() == 0


def test_read_target_table_is_whole_table(spark, data_dir):
    got = loading.read_target_table(spark, data_dir)
    assert [f.name for f in got.schema.fields] == preset.TARGET_COLUMNS
    assert multiset(got) == multiset(spark.read.parquet(f"{data_dir}/employees_loaded.parquet")
                                     .select(*preset.TARGET_COLUMNS))


def test_snapshot_diff_matches_brute_force(spark, data_dir):
    out = {r.employee_id: r for r in loading.employee_snapshot_diff(spark, data_dir).collect()}
    cols = [c for c in preset.CLEAN_COLUMNS if c not in ("age", "tenure_years")]

    def sets(df):
        res = {}
        for r in df.select(*cols).collect():
            if r.employee_id is not None:
                res.setdefault(r.employee_id, set()).add(tuple(r))
        return res
    s = sets(cleaning.clean_employees(spark, data_dir))
    t = sets(spark.read.parquet(f"{data_dir}/employees_loaded.parquet"))
    want = {}
    for k in s.keys() & t.keys():
        if len(s[k]) > 1 or len(t[k]) > 1:
            want[k] = (True, None)
        else:
            a, b = next(iter(s[k])), next(iter(t[k]))
            diff = [c for c, x, y in zip(cols, a, b) if x != y and c != "employee_id"]
            if diff:
                want[k] = (False, diff)
    assert {k: (r.ambiguous, r.changed_columns) for k, r in out.items()} == want


def test_verify_load_counts_both_sides(spark):
    a = spark.range(5)
    row = loading.verify_load(a, a.where("id < 3")).collect()[0]
    assert (row.expected, row.loaded, row.matches) == (5, 3, False)
    row = loading.verify_load(a.where("id < 0"), a.where("id < 0")).collect()[0]
    assert (row.expected, row.loaded, row.matches) == (0, 0, True)


def test_load_side_reports_equal_the_standalone_reports(spark, data_dir, scratch_dir):
    from tablewash.operators import profile
    from tablewash.operators import rows as row_ops
    loc = os.path.join(scratch_dir, "target")
    back = loading.clean_and_load_employees(spark, data_dir, location=loc)
    records = loading.read_employee_csv(spark, data_dir).drop("file_name")
    clean = preset.clean_employees(records)
    assert multiset(back) == multiset(clean)

    def read(name):
        return multiset(spark.read.parquet(f"{loc}_report_{name}"))
    assert read("profile_raw") == multiset(profile.profile_missing(records))
    assert read("profile_clean") == multiset(profile.profile_missing(clean))
    assert read("funnel") == multiset(clean_ops.cleaning_funnel(records, "2026-01-01"))
    kept = row_ops.drop_future(row_ops.dedupe(records, ["employee_id"]), "hire_date", "2026-01-01")
    assert read("invalid_emails") == multiset(profile.count_invalid(kept, "email"))
    check = spark.read.parquet(f"{loc}_report_load_check").collect()[0]
    assert check.matches and check.loaded == back.count()
    funnel = {r.stage: r for r in spark.read.parquet(f"{loc}_report_funnel").collect()}
    assert funnel["raw"].remaining == sum(r.removed for r in funnel.values()) + back.count()


def test_gate_offenders_agree_with_report(spark, data_dir, scratch_dir):
    loc = os.path.join(scratch_dir, "gate")
    report = {(r.rule, r.column_name): r.violations for r in
              loading.preload_constraint_gate(spark, data_dir, location=loc).collect()}
    off = spark.read.parquet(loc)
    for (rule, col), n in report.items():
        mine = off.where((F.col("rule") == rule) & (F.col("column_name") == col))
        if rule == "primary_key":
            got = mine.select("employee_id").distinct().count()
        elif rule == "unique":
            got = mine.select("email").distinct().count()
        else:
            got = mine.count()
        assert got == n, (rule, col)
