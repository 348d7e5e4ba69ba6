"""Headcounts that late changes revise, and the quarterly statement, against replays of the feed."""

import datetime as dt
import os
import random

import duckdb
import pytest

from tablewash.operators import headcount
from tablewash.operators.history import RECORD_COLUMNS
from tablewash.plans import feed as J, feed_sql as S
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [(J.headcount_restatement, S.HEADCOUNT_RESTATEMENT_SQL), (J.workforce_flow_by_quarter, S.WORKFORCE_FLOW_BY_QUARTER_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def made_up_feed(spark, seed, n=300):
    """Few employees with many changes, on quarter starts and at equal times too."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        changed = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.choice([0, 91 * 24, rnd.randrange(16_000)]))
        received = changed + dt.timedelta(days=rnd.choice([0, 0, -1, 1, 40, 200]))
        record = {"status": rnd.choice(["Active", "INACTIVE", None, "terminated"]), "department": rnd.choice(["it", "Sales", None])}
        rows.append((i, str(rnd.randrange(25)), rnd.choice(["upsert", "Upsert", "delete", "refresh"]), changed, received,
                     *[record.get(c) for c in RECORD_COLUMNS]))
    rows += rows[:20]
    columns = ", ".join(f"{c} string" for c in RECORD_COLUMNS)
    return spark.createDataFrame(rows, "change_id long, employee_id string, op string, changed_at timestamp_ntz, "
                                       f"received_at timestamp_ntz, {columns}")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_made_up_changes(spark, seed):
    rnd = random.Random(seed)
    feed = made_up_feed(spark, seed)
    loaded = spark.createDataFrame([(rnd.randrange(40), rnd.choice(["Active", "Inactive", None]), rnd.choice(["hr", "Sales", None]))
                                    for _ in range(40)], "employee_id int, status string, department string")
    con = duckdb.connect()
    con.register("employee_feed", feed.toArrow())
    con.register("employees_loaded", loaded.toArrow())
    assert_same(headcount.restatement(feed), con, S.HEADCOUNT_RESTATEMENT_SQL)
    flow = headcount.workforce_flow(feed, loaded)
    assert_same(flow, con, S.WORKFORCE_FLOW_BY_QUARTER_SQL)
    rows = flow.collect()
    assert all(r.opening + r.joined + r.moved_in - r.departed - r.moved_out == r.closing for r in rows)
    assert any(r.moved_in for r in rows) and any(r.department is None for r in rows)


def test_empty_feed(spark):
    feed = made_up_feed(spark, 1).where("false")
    loaded = spark.createDataFrame([(1, "Active", "IT")], "employee_id int, status string, department string")
    assert headcount.restatement(feed).count() == 0
    assert headcount.workforce_flow(feed, loaded).count() == 0
