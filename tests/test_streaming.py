"""Streaming jobs resume after a stop without losing or repeating input."""

import os
import shutil
from collections import Counter

from pyspark.sql import functions as F

from tablewash.operators import history
from tablewash.sources import csv as csv_io
from tablewash.streaming import exports, feed as feed_stream
from tablewash import preset
from tests.conftest import data_root


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _stage(spark, staging, files=6):
    """Write the feed as files in arrival order; returns the feed and the files."""
    f = spark.read.parquet(os.path.join(data_root(), "odd", "employee_feed.parquet"))
    f.repartitionByRange(files, "received_at").write.mode("overwrite").parquet(staging)
    names = sorted(n for n in os.listdir(staging) if n.endswith(".parquet"))
    return f, names


def _arrive(staging, landing, names):
    os.makedirs(landing, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(staging, n), os.path.join(landing, n))


def test_clean_feed_resumes_after_a_stop(spark, scratch_dir):
    staging, landing, out, ck = (os.path.join(scratch_dir, x) for x in ("stage", "land", "out", "ck"))
    f, names = _stage(spark, staging)
    _arrive(staging, landing, names[:3])
    first = feed_stream.feed_stream(spark, landing, max_files_per_trigger=1)
    feed_stream.start_clean_feed(first, out, ck).awaitTermination()
    partial = spark.read.parquet(out).count()
    _arrive(staging, landing, names[3:])
    again = feed_stream.feed_stream(spark, landing, max_files_per_trigger=2)
    feed_stream.start_clean_feed(again, out, ck).awaitTermination()
    got = feed_stream.read_clean_feed(spark, out)
    want = history.clean_changes(history.dedupe_redeliveries(f), "2026-01-01")
    assert 0 < partial < got.count()
    assert multiset(got) == multiset(want)


def test_hourly_counts_resume_after_a_stop(spark, scratch_dir):
    staging, landing, out, ck = (os.path.join(scratch_dir, x) for x in ("stage", "land", "out", "ck"))
    f, names = _stage(spark, staging)
    _arrive(staging, landing, names[:2])
    s = feed_stream.feed_stream(spark, landing, max_files_per_trigger=1)
    feed_stream.start_changes_per_hour(s, out, ck).awaitTermination()
    _arrive(staging, landing, names[2:])
    s = feed_stream.feed_stream(spark, landing, max_files_per_trigger=2)
    feed_stream.start_changes_per_hour(s, out, ck).awaitTermination()
    got = feed_stream.read_changes_per_hour(spark, out)
    d = f.dropDuplicates(["change_id"])
    want = (d.groupBy("source", F.window("changed_at", "1 hour").alias("w")).agg(F.count("*").alias("n"))
             .select("source", F.col("w.start").cast("timestamp_ntz"),
                     F.col("w.end").cast("timestamp_ntz"), "n"))
    assert multiset(got) == multiset(want)
    assert got.agg(F.sum("changes")).collect()[0][0] == d.count()


def test_export_files_load_each_file_once(spark, scratch_dir):
    landing, ck = os.path.join(scratch_dir, "land"), os.path.join(scratch_dir, "ck")
    done, out = (os.path.join(scratch_dir, x) for x in ("done", "out"))
    # made-up export files for the test, one with a copy of a record in another file
    header = ",".join(preset.RAW_COLUMNS)
    rec1 = '7,ada,LOVELACE, Ada@Example.org ,2020-01-05,Analyst,it,"""$61,000""",,1 Main St,Town,CA,01234,1990-06-15,active'
    rec2 = "8,bob,stone,bob@example.org,2030-01-01,Analyst,hr,50000,7,,Town,CA,99999,1980-01-01,Inactive"
    rec3 = "9,   ,smith,c@example.org,2019-01-01,Clerk,R&D,abc,7,,Town,CA,00001,1980-01-01,on leave"
    os.makedirs(landing)

    def land(name, lines):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    land("a.csv", [header, rec1, rec2])
    s = exports.export_stream(spark, landing, max_files_per_trigger=1)
    exports.start_export_load(s, out, done, ck).awaitTermination()
    assert [r.employee_id for r in exports.read_loaded(spark, out).collect()] == [7]
    land("b.csv", [header, rec1, rec3, ""])
    s = exports.export_stream(spark, landing, max_files_per_trigger=1)
    exports.start_export_load(s, out, done, ck).awaitTermination()
    got = exports.read_loaded(spark, out).collect()
    assert sorted(r.employee_id for r in got) == [7, 9]
    assert spark.read.parquet(done).count() == 2
    raw = csv_io.read_raw_csv(spark, landing, preset.RAW_SCHEMA)
    assert raw.where(F.col("salary") == '"$61,000"').count() == 2
    assert multiset(exports.read_loaded(spark, out)) == multiset(preset.clean_employees(raw))


def test_upsert_stream_any_order_and_emptied_bucket(spark, scratch_dir):
    import datetime as dt
    from tablewash.operators import merge
    # made-up target rows and change events for the test
    base_rows = [(1, "Ada", "Lane", "Ada Lane", "ada@x.org", "x.org", dt.date(2020, 1, 1), "Analyst",
                  "IT", None, None, None, None, None, None, None, None, None, None, "Active",
                  dt.datetime(2021, 1, 1), None)]
    schema = ", ".join(f"{c} {t}" for c, t in preset.TARGET_FIELDS)
    base = spark.createDataFrame(base_rows, schema)
    rec = ["bob", "stone", "bob@x.org", "2019-05-05", "Clerk", "hr", "50000", None, None, "Town",
           "CA", "01234", "1980-01-01", "active"]
    none = [None] * 14

    def ev(cid, emp, op, t, arrive, record):
        return (cid, emp, op, "hris", dt.datetime(2025, 1, t), dt.datetime(2025, 2, arrive), *record)
    events = [
        [ev(10, "1", "delete", 5, 1, none), ev(11, "2", "upsert", 9, 1, rec)],
        [ev(12, "2", "UPSERT", 3, 2, [*rec[:6], "90000", *rec[7:]]),   # older change, arrives late
         ev(11, "2", "upsert", 9, 1, rec)],                             # redelivery
    ]
    f_schema = feed_stream.FEED_SCHEMA
    landing, loc, ck = (os.path.join(scratch_dir, x) for x in ("land", "target", "ck"))
    for i, batch in enumerate(events):
        spark.createDataFrame(batch, f_schema).coalesce(1).write.mode("overwrite") \
             .parquet(os.path.join(landing, f"part{i}"))
    for i in range(len(events)):
        s = feed_stream.feed_stream(spark, os.path.join(landing, "part*"), max_files_per_trigger=1)
        feed_stream.start_upsert_target(spark, s, base, loc, ck, buckets=4).awaitTermination()
    got = feed_stream.read_target(spark, loc).collect()
    all_events = spark.createDataFrame([e for b in events for e in b], f_schema)
    want = merge.apply_feed(base, all_events, "2026-01-01").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    assert [r.employee_id for r in got] == [2] and got[0].salary == 50000


def test_upsert_stream_rewrites_the_target_rarely(spark, scratch_dir):
    from tablewash.operators import merge
    landing, loc, ck = (os.path.join(scratch_dir, x) for x in ("land", "target", "ck"))
    # made-up changes and target rows for the test: eight files, each with a change of employee 1 and of another one
    start = {"source": "'hris'", "received_at": "changed_at", "last_name": "'Lane'", "hire_date": "'2020-01-01'"}
    changes = spark.range(16).selectExpr(
        "id as change_id", "string(if(id % 2 = 0, 1, id)) as employee_id", "if(id = 9, 'delete', 'upsert') as op",
        "timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, int(id * 7 % 16)) as changed_at",
        "concat('name', id) as first_name", "concat('a', id, '@x.org') as email")
    names = feed_stream.FEED_SCHEMA.names
    for c in names:
        if c not in changes.columns:
            changes = changes.withColumn(c, F.expr(start.get(c, "string(null)")))
    f = changes.select(*[F.col(x.name).cast(x.dataType) for x in feed_stream.FEED_SCHEMA])
    for i in range(8):
        f.where(F.col("change_id").isin(2 * i, 2 * i + 1)).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    base = merge.apply_feed(spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in preset.TARGET_FIELDS)),
                            f.where("change_id in (0, 9, 11)").withColumn("op", F.lit("upsert")), "2026-01-01")
    s = feed_stream.feed_stream(spark, os.path.join(landing, "part*"), max_files_per_trigger=1)
    feed_stream.start_upsert_target(spark, s, base, loc, ck, buckets=2).awaitTermination()
    writes = [n for _, _, files in os.walk(os.path.join(loc, "current")) for n in files if n == "_SUCCESS"]
    assert len(writes) <= 4
    got = multiset(feed_stream.read_target(spark, loc))
    assert got == multiset(merge.apply_feed(base, f, "2026-01-01")) and len(got) == 7
