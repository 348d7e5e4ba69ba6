"""Profiles merged from daily parts, and repaired spellings, against plain Python versions."""

import datetime as dt
import math
import os
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewash.functions import parse_money
from tablewash.operators import spelling
from tablewash.operators.history import RECORD_COLUMNS
from tablewash.plans import feed as J, loading
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def check_profile(spark, data_dir, got, first=dt.date.min, last=dt.date.max):
    changes = spark.read.parquet(f"{data_dir}/employee_feed.parquet").dropDuplicates(["change_id"]) \
        .where("lower(op) = 'upsert'").withColumn("pay", parse_money("salary")).collect()
    changes = [r for r in changes if first <= r.received_at.date() <= last]
    assert [r.column_name for r in sorted(got, key=lambda r: RECORD_COLUMNS.index(r.column_name))] == (RECORD_COLUMNS if changes else [])
    for r in got:
        values = [x[r.column_name] for x in changes]
        present = [v for v in values if v is not None and v.strip(" ")]
        assert (r.total, r.missing) == (len(values), len(values) - len(present))
        assert (r.min_value, r.max_value) == ((min(present), max(present)) if present else (None, None))
        assert r.distinct_values == pytest.approx(len(set(present)), rel=0.05)
        pay = sorted(x.pay for x in changes if x.pay is not None) if r.column_name == "salary" else []
        for q, found in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            if not pay:
                assert found is None
                continue
            rank, slack = math.ceil(q * len(pay)), math.ceil(0.01 * len(pay))
            assert bisect_left(pay, found) + 1 <= rank + slack and bisect_right(pay, found) >= rank - slack
            assert found in pay


def test_profile_equals_one_pass(spark, data_dir, scratch_dir, monkeypatch):
    loc = f"{scratch_dir}/profiles"
    some = dt.date(2024, 6, 1), dt.date(2024, 8, 31)
    check_profile(spark, data_dir, J.incremental_feed_profile(spark, data_dir, *some, location=loc).collect(), *some)
    files = {f for _, _, names in os.walk(loc) for f in names if f.startswith("part")}
    check_profile(spark, data_dir, J.incremental_feed_profile(spark, data_dir, location=loc).collect())
    assert files <= {f for _, _, names in os.walk(loc) for f in names}  # stored days are left alone

    # a feed that has lost everything but its span still gives the profile of stored days
    feed = J.feed(spark, data_dir)
    ends = feed.agg(F.min("received_at"), F.max("received_at")).first()
    monkeypatch.setattr(J, "feed", lambda *a: feed.where(F.col("received_at").isin(*ends)))
    check_profile(spark, data_dir, J.incremental_feed_profile(spark, data_dir, *some, location=loc).collect(), *some)


def test_profile_without_changes(spark, data_dir, scratch_dir):
    long_ago = dt.date(1999, 1, 1)
    assert J.incremental_feed_profile(spark, data_dir, long_ago, long_ago, location=f"{scratch_dir}/p").count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, above = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(above[j] + (x != y), above[j + 1] + 1, row[j] + 1))
    return row[-1]


def plain_nearest(raw, known, cols):
    want = Counter()
    for c in cols:
        usual = [v for v, n in Counter(r[c] for r in known).items() if v is not None and 100 * n >= len(known)]
        for text, n in Counter(r[c] for r in raw if r[c] is not None).items():
            near = sorted((edits(text.strip(" ").upper(), v.strip(" ").upper()), v.encode(), v) for v in usual
                          if abs(len(text.strip(" ")) - len(v.strip(" "))) <= 4)
            near = [x for x in near if x[0] <= 2]
            want[(c, text, n, near[0][2] if near else None, near[0][0] if near else None,
                  len(near) > 1 and near[0][0] == near[1][0])] += 1
    return want


def test_spellings_of_the_extract(spark, data_dir, scratch_dir):
    loc = f"{scratch_dir}/r"
    nearest = loading.repair_category_spellings(spark, data_dir, location=loc).collect()
    raw = [r.asDict() for r in spark.read.parquet(f"{data_dir}/employees_raw.parquet").collect()]
    known = spark.read.parquet(f"{data_dir}/employees_loaded.parquet").collect()
    assert Counter(map(tuple, nearest)) == plain_nearest(raw, known, loading.CATEGORY_COLUMNS)
    right = {(r.column_name, r.raw_value): r.nearest for r in nearest if r.nearest is not None and not r.tied}
    want = Counter(tuple(right.get((c, v), v) for c, v in r.items()) for r in raw)
    assert Counter(map(tuple, spark.read.parquet(loc).collect())) == want
    assert len(right) + spark.read.parquet(loc + "_unrepaired").count() == len(nearest)


def test_made_up_spellings(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("abÄ漢 ") for _ in range(rnd.randrange(7)))
    known = [(rnd.choice(["ab", "abba", "Äb a", "", "漢ab", None, "B"]),) for _ in range(300)]
    raw = [(word(),) for _ in range(300)] + [(None,), ("a" * 500,), ("\tab",)]
    frames = [spark.createDataFrame(rows, "c string") for rows in (raw, known)]
    plain = [[{"c": v} for v, in rows] for rows in (raw, known)]
    assert Counter(map(tuple, spelling.nearest_values(*frames, ["c"]).collect())) == plain_nearest(*plain, ["c"])
    nothing = spelling.nearest_values(frames[0], frames[1].where("false"), ["c"]).collect()
    assert nothing and all(r.nearest is None and r.distance is None and not r.tied for r in nothing)
