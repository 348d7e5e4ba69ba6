"""Change-feed jobs agree with their reference SQL."""

import os

import pytest

from tablewash.plans import feed as J, feed_sql as S
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (J.dedupe_feed_redeliveries, S.DEDUPE_FEED_REDELIVERIES_SQL),
    (J.latest_employee_state, S.LATEST_EMPLOYEE_STATE_SQL),
    (J.employee_history_versions, S.EMPLOYEE_HISTORY_VERSIONS_SQL),
    (J.status_transitions, S.STATUS_TRANSITIONS_SQL),
    (J.salary_change_events, S.SALARY_CHANGE_EVENTS_SQL),
    (J.headcount_at_time, S.HEADCOUNT_AT_TIME_SQL),
    (J.feed_quarantine, S.FEED_QUARANTINE_SQL),
    (J.feed_daily_quality, S.FEED_DAILY_QUALITY_SQL),
    (J.reconcile_source_systems, S.RECONCILE_SOURCE_SYSTEMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_feed_changes_match_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(J.clean_feed_changes(spark, data_dir), duck(data_dir), S.CLEAN_FEED_CHANGES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_counts_sql_states_the_batch_result(spark, folder):
    from pyspark.sql import functions as F
    data_dir = os.path.join(data_root(), folder)
    d = J.dedupe_feed_redeliveries(spark, data_dir)
    batch = (d.groupBy("source", F.window("changed_at", "1 hour").alias("w"))
              .agg(F.count("*").alias("changes"))
              .select("source", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"), "changes"))
    assert_same(batch, duck(data_dir), S.CHANGES_PER_HOUR_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_headcount_matches_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(J.headcount_by_department_monthly(spark, data_dir), duck(data_dir),
                S.HEADCOUNT_BY_DEPARTMENT_MONTHLY_SQL)


def test_failing_changes_are_filtered_before_redeliveries_are_removed(spark):
    data_dir = os.path.join(data_root(), "odd")
    plan = J.feed_quarantine(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")  # the plan's last step comes first
