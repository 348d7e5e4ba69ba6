"""Change-feed operators: redeliveries, latest state, version history.

A feed row is a change event: ``change_id``, the employee id text, ``op``
(upsert or delete, any case), ``changed_at``/``received_at`` and the full
record as text after the change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash import preset
from tablewash.functions import lenient_int, normalize_email, parse_money

RECORD_COLUMNS = [c for c in preset.RAW_COLUMNS if c != "employee_id"]


def dedupe_redeliveries(feed: DataFrame, key: str = "change_id") -> DataFrame:
    """One row per change id; redeliveries are exact copies, so any copy is it.

    ``dropDuplicates`` plans a hash aggregate with map-side combine.
    """
    return feed.dropDuplicates([key])


def op_kind() -> Column:
    return F.lower(F.col("op"))


def applicable_changes(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct changes with a usable id and op, plus ``eid`` and ``kind``.

    ``eid`` is the id text converted leniently; ``kind`` is ``upsert`` or
    ``delete``.  Changes with an unconvertible id or an unknown op are left
    out (``feed_quarantine`` reports them).  ``distinct=False`` leaves
    redeliveries in, for uses where copies of a change make no difference.
    """
    d = (dedupe_redeliveries(feed) if distinct else feed).withColumns({"eid": lenient_int("employee_id"),
                                               "kind": op_kind()})
    return d.where(F.col("eid").isNotNull() & F.col("kind").isin("upsert", "delete"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per employee: latest ``changed_at``, then largest id.

    One aggregate of ``max(struct(changed_at, change_id, row))`` per
    employee; map-side partial aggregation means an employee with a tenth
    of all changes costs one row per map task in the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in changes.columns if c != "eid"])
    best = changes.groupBy("eid").agg(
        F.max(F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("i"),
                       payload.alias("p"))).alias("w"))
    return best.select("eid", "w.p.*")


def latest_state(feed: DataFrame) -> DataFrame:
    """Current record of every employee whose newest change is not a delete."""
    win = latest_changes(applicable_changes(feed, distinct=False)).where(F.col("kind") == "upsert")
    return win.select(F.col("eid").alias("employee_id"), "change_id", "changed_at",
                      *RECORD_COLUMNS)


def lead_within_key(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                    carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add the values of each row's successor within ``key`` by ``order``.

    A plain window over ``key`` sends every row of a key to one task; one
    employee can hold a large share of the feed.  Instead rows are windowed
    per (key, bucket), where ``bucket`` is monotone in ``order`` (e.g. the
    day of ``changed_at``), and the last row of a bucket takes the first row
    of the key's next non-empty bucket from a per-bucket table (one row per
    key and bucket, so a small window).  Result equals ``lead`` over
    ``key``; ``prefix + c`` columns are NULL for the last row of a key.
    """
    order = list(order)
    carry = list(carry)
    fields = list(dict.fromkeys(order + carry))
    val = F.struct(*[F.col(c).alias(c) for c in fields])
    b = df.withColumn("__bucket", bucket)
    w_in = Window.partitionBy(key, "__bucket").orderBy(*[F.col(c) for c in order])
    b = b.withColumn("__next", F.lead(val).over(w_in))
    firsts = b.groupBy(key, "__bucket").agg(F.min(F.struct(*[F.col(c) for c in order],
                                                           val.alias("v"))).alias("__f"))
    w_b = Window.partitionBy(key).orderBy("__bucket")
    firsts = firsts.select(key, "__bucket",
                           F.lead(F.col("__f.v")).over(w_b).alias("__next_bucket"))
    joined = b.join(firsts, [key, "__bucket"], "left")
    nxt = F.coalesce(F.col("__next"), F.col("__next_bucket"))
    return joined.withColumns({prefix + c: nxt.getField(c) for c in carry}) \
                 .drop("__bucket", "__next", "__next_bucket")


def _cleaned_version_columns() -> dict[str, Column]:
    from tablewash import functions as R
    return {
        "department": R.title_with_acronyms("department", preset.DEPARTMENT_ACRONYMS),
        "salary": parse_money("salary"),
        "status": R.canonicalize("status", preset.STATUS_VALUES, preset.STATUS_DEFAULT),
    }


def history_versions(feed: DataFrame) -> DataFrame:
    """Validity-dated versions: one per upsert, closed by the next change.

    ``valid_to`` is the ``changed_at`` of the employee's next change of any
    op in (changed_at, change_id) order; a delete opens no version.
    """
    from tablewash import functions as R
    from tablewash.tables import materialize
    # Both branches of the successor computation read these changes; keep
    # only the needed columns and compute the deduplication once.
    ch = materialize(applicable_changes(feed).select(
        "eid", "change_id", "changed_at", "kind", "job_title", "department", "salary", "status"))
    nxt = lead_within_key(ch, "eid", ["changed_at", "change_id"], F.to_date("changed_at"),
                          ["changed_at"])
    ups = nxt.where(F.col("kind") == "upsert").withColumns(_cleaned_version_columns())
    return ups.select(
        F.col("eid").alias("employee_id"), "change_id",
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        F.col("next_changed_at").isNull().alias("is_current"),
        "job_title", "department", "salary",
        R.band("salary", preset.SALARY_CUTS, preset.SALARY_LABELS).alias("salary_band"),
        "status")


def consecutive_versions(versions: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Each version with the next version of the same employee (``next_*``)."""
    return lead_within_key(versions, "employee_id", ["valid_from", "change_id"],
                           F.to_date("valid_from"), ["change_id", "valid_from", *carry])


def status_transitions(versions: DataFrame) -> DataFrame:
    pairs = consecutive_versions(versions, ["status"])
    moved = pairs.where(F.col("next_change_id").isNotNull()
                        & ~F.col("status").eqNullSafe(F.col("next_status")))
    return moved.groupBy(F.col("status").alias("from_status"),
                         F.col("next_status").alias("to_status")) \
                .agg(F.count(F.lit(1)).alias("transitions"))


def salary_change_events(versions: DataFrame) -> DataFrame:
    pairs = consecutive_versions(versions, ["salary"])
    changed = pairs.where(F.col("salary").isNotNull() & F.col("next_salary").isNotNull()
                          & (F.col("salary") != F.col("next_salary")))
    old, new = F.col("salary"), F.col("next_salary")
    pct = F.when(old != 0, (new - old).cast("double") * 100 / old.cast("double"))
    return changed.select("employee_id", F.col("next_change_id").alias("change_id"),
                          F.col("next_valid_from").alias("valid_from"),
                          old.alias("old_salary"), new.alias("new_salary"),
                          pct.alias("pct_change"))


def headcount_at(versions: DataFrame, at: str) -> DataFrame:
    """Active employees per department in the versions valid at ``at``."""
    t = F.lit(at).cast("timestamp_ntz")
    valid = versions.where((F.col("valid_from") <= t)
                           & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
                           & (F.col("status") == "Active"))
    return valid.groupBy("department").agg(F.count_distinct("employee_id").alias("active"))


def _missing_required_after_cleaning() -> Column:
    from tablewash import functions as R
    return (R.proper_case("first_name").isNull() | R.proper_case("last_name").isNull()
            | R.parse_date("hire_date").isNull() | R.normalize_email("email").isNull())


def quarantine_reasons(feed: DataFrame, as_of: str) -> DataFrame:
    """Every distinct change that cannot be applied, with its first reason.

    Redeliveries are equal in all columns, so they are removed last, from the
    few changes that are left.
    """
    kind = op_kind()
    reason = (F.when(lenient_int("employee_id").isNull(), "bad_id")
               .when(~kind.isin("upsert", "delete"), "bad_op")
               .when((kind == "upsert") & (F.col("hire_date") > F.lit(as_of)), "future_hire")
               .when((kind == "upsert") & _missing_required_after_cleaning(), "missing_required"))
    return dedupe_redeliveries(feed.select("change_id", "employee_id", reason.alias("reason"))
                               .where(F.col("reason").isNotNull()))


def daily_quality(feed: DataFrame, as_of: str) -> DataFrame:
    """Per arrival date: volume, deletes, late arrivals and defective upserts."""
    d = dedupe_redeliveries(feed)
    kind = op_kind()
    ups = kind == "upsert"
    late = F.col("received_at") > F.col("changed_at") + F.expr("INTERVAL 1 HOUR")
    return d.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(kind == "delete").alias("deletes"),
        F.count_if(late).alias("late"),
        F.count_if(ups & normalize_email("email").isNull()).alias("bad_emails"),
        F.count_if(ups & (F.col("hire_date") > F.lit(as_of))).alias("future_hires"),
        F.count_if(ups & F.col("salary").isNotNull() & parse_money("salary").isNull())
        .alias("bad_salaries"))


CLEAN_FEED_COLUMNS = ["change_id", "op", "source", "changed_at", "received_at", "employee_id",
                      "first_name", "last_name", "email", "hire_date", "salary", "salary_band",
                      "department", "status", "manager_id"]


def clean_changes(changes: DataFrame, as_of: str) -> DataFrame:
    """Clean every change row by the column rules; deletes carry NULL records.

    Row-wise only (no shuffle), so it runs unchanged on a stream.
    """
    events = ["change_id", "op", "source", "changed_at", "received_at"]
    cleaned = preset.clean_columns(changes, as_of, keep=events).withColumn("op", F.lower("op"))
    is_delete = F.col("op") == "delete"
    record = ["first_name", "last_name", "email", "hire_date", "salary", "salary_band",
              "department", "status", "manager_id"]
    out = cleaned.withColumns({c: F.when(~is_delete, F.col(c)) for c in record})
    return out.select(*CLEAN_FEED_COLUMNS)


def arrival_lag(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per source and arrival date: changes, late changes and lag quantiles.

    Lag is ``received_at - changed_at`` in minutes (negative when a change
    arrives stamped in the future).  Quantiles come from mergeable
    ``percentile_approx`` sketches, so a busy source costs one sketch per
    map task in the shuffle.
    """
    d = dedupe_redeliveries(feed)
    lag = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at")) \
        / F.lit(60_000_000.0)
    g = d.groupBy("source", F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(lag > 60).alias("late_changes"),
        F.percentile_approx(lag, [0.5, 0.95], accuracy).alias("q"),
        F.max(lag).alias("max_lag_minutes"))
    return g.select("source", "received_date", "changes", "late_changes",
                    F.col("q")[0].alias("p50_lag_minutes"), F.col("q")[1].alias("p95_lag_minutes"),
                    "max_lag_minutes")


def monthly_headcount(versions: DataFrame) -> DataFrame:
    """Active employees per department at the start of every month.

    Each Active version is expanded into the month starts it covers
    (``valid_from <= month < valid_to``), so the work is proportional to
    versions times months covered, never to pairs of rows.  Open versions
    run to the month of the latest change in the history, a one-row
    aggregate joined on a constant key.  Equals ``headcount_at`` at each
    month start.
    """
    horizon = versions.agg(F.trunc(F.max("valid_from").cast("date"), "month").alias("__end")) \
                      .withColumn("__one", F.lit(1))
    active = versions.where(F.col("status") == "Active").withColumn("__one", F.lit(1)) \
                     .join(F.broadcast(horizon), "__one")
    # first month start at or after valid_from; last one before valid_to
    first = F.trunc(F.col("valid_from").cast("date"), "month")
    first = F.when(first.cast("timestamp_ntz") < F.col("valid_from"), F.add_months(first, 1)) \
             .otherwise(first)
    last = F.least(F.col("__end"), F.coalesce(F.trunc(F.col("valid_to").cast("date"), "month"),
                                              F.col("__end")))
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))) \
              .otherwise(F.array().cast("array<date>"))
    covered = active.select("employee_id", "department", "valid_to",
                            F.explode(months).alias("month"))
    covered = covered.where(F.col("valid_to").isNull()
                            | (F.col("month").cast("timestamp_ntz") < F.col("valid_to")))
    return covered.groupBy("month", "department").agg(F.count(F.lit(1)).alias("active"))
