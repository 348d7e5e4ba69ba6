"""Feed merge, approximate counts, generator and imputation checks."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewash import preset
from tablewash.operators import history, impute, merge
from tablewash.plans import feed, target_reports
from tests.conftest import data_root


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_apply_feed_matches_brute_force(spark, data_dir):
    target = spark.read.parquet(f"{data_dir}/employees_loaded.parquet")
    f = spark.read.parquet(f"{data_dir}/employee_feed.parquet")
    got = multiset(merge.target_columns(merge.apply_feed(target, f, "2026-01-01")))
    # brute force: pick winners in Python, clean them with the same column rules
    changes = history.applicable_changes(f).collect()
    best = {}
    for c in changes:
        k = (c.changed_at, c.change_id)
        if c.eid not in best or k > (best[c.eid].changed_at, best[c.eid].change_id):
            best[c.eid] = c
    rows = [tuple(c[x] for x in preset.RAW_COLUMNS) + (c.eid, c.kind, c.changed_at)
            for c in best.values()]
    schema = ", ".join(f"{x} string" for x in preset.RAW_COLUMNS) + \
        ", eid int, kind string, changed_at timestamp_ntz"
    cleaned = {r.eid: r for r in preset.clean_columns(
        spark.createDataFrame(rows, schema), "2026-01-01", keep=["eid", "kind", "changed_at"]
    ).collect()} if rows else {}
    old = {}
    for r in target.collect():
        old.setdefault(r.employee_id, []).append(r)
    result = []
    for eid, rs in old.items():
        w = best.get(eid)
        if w is None:
            result.extend(tuple(r) for r in rs)
    for eid, w in best.items():
        c = cleaned[eid]
        if w.kind == "delete":
            continue
        ok = not (w.hire_date is not None and w.hire_date > "2026-01-01") and all(
            c[x] is not None for x in preset.REQUIRED_COLUMNS)
        if not ok:
            result.extend(tuple(r) for r in old.get(eid, []))
            continue
        created = [r.created_at for r in old.get(eid, []) if r.created_at is not None]
        row = [c[x] for x in preset.CLEAN_COLUMNS]
        row[0] = eid
        result.append(tuple(row) + (min(created) if created else w.changed_at, w.changed_at))
    assert got == Counter(result)


def test_latest_state_ignores_arrival_order(spark, data_dir):
    f = spark.read.parquet(f"{data_dir}/employee_feed.parquet")
    a = multiset(history.latest_state(f))
    b = multiset(history.latest_state(f.orderBy(F.rand(7)).repartition(5)))
    assert a == b


def test_lead_within_key_equals_plain_window(spark):
    from pyspark.sql import Window
    rows = [(k % 3, t, i) for i, (k, t) in enumerate([(i * 7, (i * 37) % 50) for i in range(200)])]
    df = spark.createDataFrame(rows, "k int, t int, i int")
    got = history.lead_within_key(df, "k", ["t", "i"], F.floor(F.col("t") / 10), ["i"])
    want = df.withColumn("next_i", F.lead("i").over(Window.partitionBy("k").orderBy("t", "i")))
    assert multiset(got.select("k", "t", "i", "next_i")) == multiset(want)


def test_approx_distinct_within_tolerance(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    got = {r.change_date: r.employees for r in feed.approx_changed_employees_per_day(spark, data_dir).collect()}
    exact = {r.d: r.n for r in spark.read.parquet(f"{data_dir}/employee_feed.parquet")
             .groupBy(F.to_date("changed_at").alias("d")).agg(F.count_distinct("employee_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    got = {r.email_domain: r.distinct_emails
           for r in target_reports.approx_distinct_emails_by_domain(spark, data_dir).collect()}
    exact = {r.email_domain: r.n for r in spark.read.parquet(f"{data_dir}/employees_loaded.parquet")
             .where("email_domain IS NOT NULL").groupBy("email_domain")
             .agg(F.count_distinct("email").alias("n")).collect()}
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quartiles_within_rank_tolerance(spark):
    import math
    data_dir = os.path.join(data_root(), "sf0.01")
    got = {r.department: r for r in target_reports.approx_salary_quantiles(spark, data_dir).collect()}
    groups = {}
    for r in spark.read.parquet(f"{data_dir}/employees_loaded.parquet").where("salary IS NOT NULL") \
                  .select("department", "salary").collect():
        groups.setdefault(r.department, []).append(r.salary)
    for dept, vals in groups.items():
        vals.sort()
        n = len(vals)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = got[dept][name]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def test_imputation_beats_the_mean_on_held_out_rows(spark):
    # made-up rows for the test: pay depends on title and tenure plus noise
    import random
    rnd = random.Random(3)
    titles = {"Analyst": 50000, "Engineer": 90000, "Director": 140000}
    rows = []
    for i in range(3000):
        t = rnd.choice(list(titles))
        ten = rnd.uniform(0, 20)
        pay = titles[t] + 1500 * ten + rnd.gauss(0, 4000)
        rows.append((i, t, rnd.choice(["IT", "HR", None]), rnd.choice(["CA", "NY"]), round(ten, 1), pay))
    df = spark.createDataFrame(rows, "employee_id int, job_title string, department string, "
                                     "state string, tenure_years double, salary double")
    train, test = df.where("employee_id % 5 <> 0"), df.where("employee_id % 5 = 0")
    model = impute.fit_salary_model(train)
    scored = impute.predict_salary(model, test).collect()
    mean = sum(r.salary for r in train.collect()) / train.count()
    err = sum((float(r.predicted_salary) - r.salary) ** 2 for r in scored)
    base = sum((mean - r.salary) ** 2 for r in scored)
    assert err < 0.05 * base


def test_imputation_on_loaded_target_is_no_worse_than_mean(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    df = spark.read.parquet(f"{data_dir}/employees_loaded.parquet").where("salary IS NOT NULL")
    train = df.where(F.abs(F.hash("employee_id")) % 5 != 0)
    test = df.where(F.abs(F.hash("employee_id")) % 5 == 0)
    scored = impute.predict_salary(impute.fit_salary_model(train), test).collect()
    mean = float(train.agg(F.avg("salary")).collect()[0][0])
    err = sum((float(r.predicted_salary) - float(r.salary)) ** 2 for r in scored)
    base = sum((mean - float(r.salary)) ** 2 for r in scored)
    assert err <= 1.05 * base
    out = target_reports.impute_missing_salary(spark, data_dir)
    assert out.count() == spark.read.parquet(f"{data_dir}/employees_loaded.parquet") \
        .where("salary IS NULL").count()
    assert out.where("predicted_salary IS NULL").count() == 0


def test_arrival_lag_matches_exact_figures(spark):
    import math
    data_dir = os.path.join(data_root(), "sf0.01")
    got = {(r.source, r.received_date): r for r in feed.feed_arrival_lag(spark, data_dir).collect()}
    rows = spark.read.parquet(f"{data_dir}/employee_feed.parquet").dropDuplicates(["change_id"]).collect()
    groups = {}
    for r in rows:
        lag = (r.received_at - r.changed_at).total_seconds() / 60
        groups.setdefault((r.source, r.received_at.date()), []).append(lag)
    assert got.keys() == groups.keys()
    for k, lags in groups.items():
        g = got[k]
        lags.sort()
        n = len(lags)
        assert g.changes == n and g.late_changes == sum(1 for x in lags if x > 60)
        assert abs(g.max_lag_minutes - lags[-1]) < 1e-6
        for q, v in [(0.5, g.p50_lag_minutes), (0.95, g.p95_lag_minutes)]:
            ranks = [i + 1 for i, x in enumerate(lags) if abs(x - v) < 1e-6]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= math.ceil(0.01 * n) + 1


def test_monthly_headcount_equals_point_in_time_headcount(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    versions = history.history_versions(spark.read.parquet(f"{data_dir}/employee_feed.parquet"))
    monthly = history.monthly_headcount(versions)
    months = sorted({r.month for r in monthly.select("month").distinct().collect()})
    assert len(months) > 12
    for m in [months[0], months[len(months) // 2], months[-1]]:
        got = {r.department: r.active for r in monthly.where(F.col("month") == m).collect()}
        want = {r.department: r.active for r in
                history.headcount_at(versions, f"{m.isoformat()} 00:00:00").collect()}
        assert got == want, m
