"""Jobs over the HR change feed (``employee_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash import DEFAULT_AS_OF, preset
from tablewash.operators import daily_profile, headcount, history, merge, reconcile
from tablewash.sources import target as target_io
from tablewash.tables import materialize, output_location, read_table


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_feed")


def dedupe_feed_redeliveries(spark, data_dir):
    return history.dedupe_redeliveries(feed(spark, data_dir))


def latest_employee_state(spark, data_dir):
    return history.latest_state(feed(spark, data_dir))


def employee_history_versions(spark, data_dir):
    return history.history_versions(feed(spark, data_dir))


def status_transitions(spark, data_dir):
    return history.status_transitions(history.history_versions(feed(spark, data_dir)))


def salary_change_events(spark, data_dir):
    return history.salary_change_events(history.history_versions(feed(spark, data_dir)))


def headcount_at_time(spark, data_dir, at: str = "2025-07-01 00:00:00"):
    return history.headcount_at(history.history_versions(feed(spark, data_dir)), at)


def feed_quarantine(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    return history.quarantine_reasons(feed(spark, data_dir), as_of)


def feed_daily_quality(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    return history.daily_quality(feed(spark, data_dir), as_of)


def clean_feed_changes(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    """Every distinct change, cleaned (batch form of the streaming job)."""
    return history.clean_changes(history.dedupe_redeliveries(feed(spark, data_dir)), as_of)


def apply_feed_to_target(spark, data_dir, as_of: str = DEFAULT_AS_OF,
                         location: str | None = None) -> DataFrame:
    """Merge the feed into the loaded target and write the new table.

    Changes that cannot be applied are written to a quarantine table next
    to it.  Returns the written table read back.
    """
    loc = location or output_location(spark, "employees_target_fed", data_dir)
    f = feed(spark, data_dir)
    new_table = merge.apply_feed(read_table(spark, data_dir, "employees_loaded"), f, as_of)
    target_io.replace_table(history.quarantine_reasons(f, as_of), loc + "_quarantine")
    target_io.replace_table(new_table, loc)
    return target_io.read_back(spark, loc, preset.TARGET_FIELDS)


def approx_changed_employees_per_day(spark, data_dir, lg_k: int = 14):
    """Distinct employee id texts changed per day, estimated with HLL sketches."""
    from tablewash.operators.sketches import approx_distinct
    return (feed(spark, data_dir)
            .groupBy(F.to_date("changed_at").alias("change_date"))
            .agg(approx_distinct("employee_id", lg_k).alias("employees")))


def feed_arrival_lag(spark, data_dir):
    """How late changes arrive, per source and day, to size stream lateness."""
    return history.arrival_lag(feed(spark, data_dir))


def headcount_by_department_monthly(spark, data_dir):
    """Active headcount per department at each month start, from the version history."""
    return history.monthly_headcount(history.history_versions(feed(spark, data_dir)))


def headcount_restatement(spark, data_dir):
    """Month-end headcounts as reported at the time and as known now."""
    return headcount.restatement(feed(spark, data_dir))


def workforce_flow_by_quarter(spark, data_dir):
    """Quarterly workforce statement per department, from the loaded target on."""
    return headcount.workforce_flow(feed(spark, data_dir), read_table(spark, data_dir, "employees_loaded"))


def incremental_feed_profile(spark, data_dir, from_day=None, to_day=None, location: str | None = None) -> DataFrame:
    """Profile of the records that upserts brought between two arrival days, both included.

    Days profiled before are read from ``location``; only changes of the others
    are read from the feed, and their profiles stored.  Without days the
    profile covers the whole feed.  Profile a day when it is over, as it isn't
    read again.
    """
    loc = location or output_location(spark, "feed_profiles", data_dir)
    changes = feed(spark, data_dir)
    span = changes.agg(F.min("received_at").cast("date").alias("first"), F.max("received_at").cast("date").alias("last")).first()
    first, last = from_day or span["first"], to_day or span["last"]
    parts = daily_profile.stored_parts(spark, loc)
    if first is None:
        return daily_profile.merged_profile(parts.where("false"))
    stored = {r.day for r in parts.select("day").distinct().collect()}
    arrived = F.lit(False)
    for start, end in daily_profile.missing_days(first, last, stored):
        until = F.date_add(F.lit(end), 1).cast("timestamp_ntz")
        arrived |= (F.col("received_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("received_at") < until)
    new = history.dedupe_redeliveries(changes.where(arrived)).where(history.op_kind() == "upsert") \
        .withColumn("day", F.to_date("received_at"))
    daily_profile.partial_profiles(new, "day", history.RECORD_COLUMNS, "salary") \
        .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(loc)
    return daily_profile.merged_profile(daily_profile.stored_parts(spark, loc).where(F.col("day").between(F.lit(first), F.lit(last))))


def reconcile_source_systems(spark, data_dir, as_of: str = DEFAULT_AS_OF, location: str | None = None) -> DataFrame:
    """On which fields the sending systems disagree about the same employees.

    Every disagreement is written to ``location`` with the employee, the column
    and both values.
    """
    compared = materialize(reconcile.compared_views(reconcile.source_views(feed(spark, data_dir), as_of)))
    target_io.replace_table(compared.where("not value_a <=> value_b"), location or output_location(spark, "feed_disagreements", data_dir))
    return reconcile.disagreements(compared)
