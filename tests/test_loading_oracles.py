"""Loading jobs agree with their reference SQL."""

import os

import pytest

from tablewash.plans import loading, loading_sql as S
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    ("quarantine_rejected_rows", S.QUARANTINE_REJECTED_ROWS_SQL),
    ("replace_target_table", S.REPLACE_TARGET_TABLE_SQL),
    ("apply_defaults", S.APPLY_DEFAULTS_SQL),
    ("ensure_target_table", S.ENSURE_TARGET_TABLE_SQL),
    ("read_target_table", S.READ_TARGET_TABLE_SQL),
    ("verify_load_count", S.VERIFY_LOAD_COUNT_SQL),
    ("write_employee_csv", S.WRITE_EMPLOYEE_CSV_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_matches_reference_sql(spark, folder, name, sql, scratch_dir):
    data_dir = os.path.join(data_root(), folder)
    job = getattr(loading, name)
    kwargs = {} if name in ("apply_defaults", "read_target_table") else \
        {"location": os.path.join(scratch_dir, name)}
    assert_same(job(spark, data_dir, **kwargs), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merges_match_reference_sql(spark, folder, scratch_dir):
    from tablewash.plans import feed, feed_sql
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir)
    got = loading.upsert_clean_into_target(spark, data_dir, location=os.path.join(scratch_dir, "u"))
    assert_same(got, con, S.UPSERT_CLEAN_INTO_TARGET_SQL)
    got = feed.apply_feed_to_target(spark, data_dir, location=os.path.join(scratch_dir, "f"))
    assert_same(got, con, feed_sql.APPLY_FEED_TO_TARGET_SQL)


MORE = [
    ("csv_field_count_report", S.CSV_FIELD_COUNT_REPORT_SQL, False),
    ("target_change_summary", S.TARGET_CHANGE_SUMMARY_SQL, False),
    ("preload_constraint_gate", S.PRELOAD_CONSTRAINT_GATE_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,writes", MORE, ids=[n for n, _, _ in MORE])
def test_reports_match_reference_sql(spark, folder, name, sql, writes, scratch_dir):
    data_dir = os.path.join(data_root(), folder)
    kwargs = {"location": os.path.join(scratch_dir, name)} if writes else {}
    assert_same(getattr(loading, name)(spark, data_dir, **kwargs), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_diff_matches_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(loading.employee_snapshot_diff(spark, data_dir), duck(data_dir),
                S.EMPLOYEE_SNAPSHOT_DIFF_SQL)
