"""Headcounts at period ends, from changes that arrive late and out of order.

Only what holds at the ends of periods matters, so each employee's changes are
first reduced to the winning one per period.  That is a grouped aggregate with
map-side combine: an employee with a tenth of all changes costs a row per task
and period, and windows over an employee see a row per period at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash import preset
from tablewash import functions as R
from tablewash.operators.history import applicable_changes
from tablewash.tables import materialize


def _active() -> Column:
    return (F.col("kind") == "upsert") \
        & (R.canonicalize("status", preset.STATUS_VALUES, preset.STATUS_DEFAULT) == "Active")


def _month_after(moment: str) -> Column:
    """The first start of a month after ``moment``."""
    return F.add_months(F.trunc(F.col(moment).cast("date"), "month"), 1)


def restatement(feed: DataFrame) -> DataFrame:
    """Headcount at every month start as it was reported then and as it is known now.

    A change counts towards a cut-off if it happened before it, and towards
    the reported figure only if it had also arrived before it.  Of the
    changes that count, an employee's latest decides.  Columns ``cutoff``,
    ``reported``, ``restated`` and ``revised``, the employees that only one of
    the two counts.  Cut-offs run from the month after the earliest change to
    the month after the latest; without changes there are none.
    """
    changes = applicable_changes(feed, distinct=False).select(
        "eid", F.struct("changed_at", "change_id", _active().alias("active")).alias("change"),
        F.array(F.struct(_month_after("changed_at").alias("month"), F.lit(True).alias("restated")),
                F.struct(F.greatest(_month_after("changed_at"), _month_after("received_at")).alias("month"),
                         F.lit(False).alias("restated"))).alias("effects"))
    months = materialize(
        changes.select("eid", "change", F.explode("effects").alias("effect")).groupBy("eid", "effect.month")
        .agg(F.max(F.when(F.col("effect.restated"), F.col("change"))).alias("restated"),
             F.max(F.when(~F.col("effect.restated"), F.col("change"))).alias("reported")))

    # The latest change decides, even if an earlier one takes effect after it.
    so_far = Window.partitionBy("eid").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    states = months.select("eid", "month", *[F.coalesce(F.max(c).over(so_far)["active"], F.lit(False)).cast("int").alias(c)
                                             for c in ("reported", "restated")])
    states = states.withColumn("revised", F.abs(F.col("reported") - F.col("restated")))
    figures = ["reported", "restated", "revised"]
    before = Window.partitionBy("eid").orderBy("month")
    steps = states.select("month", *[(F.col(c) - F.lag(c, 1, 0).over(before)).alias(c) for c in figures]) \
        .groupBy("month").agg(*[F.sum(c).alias(c) for c in figures])

    cutoffs = months.where("restated is not null").agg(F.min("month").alias("first"), F.max("month").alias("last")) \
        .select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("cutoff"))
    running = Window.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, 0)  # a row per month
    return cutoffs.join(steps, F.col("cutoff") == F.col("month"), "left") \
        .select("cutoff", *[F.sum(F.coalesce(c, F.lit(0))).over(running).cast("long").alias(c) for c in figures])


def _quarter_end(moment: str) -> Column:
    """The first start of a quarter at or after ``moment``."""
    start = F.trunc(F.col(moment).cast("date"), "quarter")
    return F.when(start.cast("timestamp_ntz") == F.col(moment), start).otherwise(F.add_months(start, 3))


def workforce_flow(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Opening and closing headcount of every quarter and department, and what lies between.

    ``loaded`` says who was active, and where, before an employee's first
    change: any Active row counts, with the smallest department among them
    (NULL last).  Employees are compared at both ends of a quarter, changes at
    that instant included; what happens in between doesn't show.  Opening
    plus joined plus moved_in less departed less moved_out is closing.
    Departments without any figure in a quarter have no row for it.
    """
    department = R.title_with_acronyms("department", preset.DEPARTMENT_ACRONYMS)
    ends = materialize(
        applicable_changes(feed, distinct=False).groupBy("eid", _quarter_end("changed_at").alias("at"))
        .agg(F.max(F.struct("changed_at", "change_id", _active().alias("active"), department.alias("department"))).alias("w"),
             F.min("changed_at").alias("first")))
    span = ends.agg(F.trunc(F.min("first").cast("date"), "quarter").alias("start"),
                    F.add_months(F.trunc(F.max("w.changed_at").cast("date"), "quarter"), 3).alias("end")).first()
    start, end = F.lit(span["start"]).cast("date"), F.lit(span["end"]).cast("date")

    before = loaded.where("status = 'Active' and employee_id is not null").groupBy(F.col("employee_id").alias("eid")) \
        .agg(F.min(F.struct(department.isNull().alias("last"), department.alias("department"))).alias("d")) \
        .select("eid", F.lit(None).cast("date").alias("at"), F.lit(True).alias("active"), "d.department")
    states = ends.select("eid", "at", "w.active", "w.department").unionByName(before)
    by_time = Window.partitionBy("eid").orderBy(F.asc_nulls_first("at"))
    moves = states.withColumns({"was_active": F.lag("active", 1, False).over(by_time), "old": F.lag("department").over(by_time)})
    stayed = F.col("active") & F.col("was_active") & F.col("department").eqNullSafe(F.col("old"))
    flows = ["joined", "moved_in", "departed", "moved_out"]

    def flow(name, where):
        return F.struct(F.col(where).alias("department"), *[F.lit(int(f == name)).alias(f) for f in flows])

    counted = moves.where(~stayed).select(F.coalesce("at", start).alias("at"), F.explode(F.array_compact(F.array(
        F.when(F.col("active"), F.when(F.col("was_active"), flow("moved_in", "department")).otherwise(flow("joined", "department"))),
        F.when(F.col("was_active"), F.when(F.col("active"), flow("moved_out", "old")).otherwise(flow("departed", "old")))))).alias("f")) \
        .groupBy("at", "f.department").agg(*[F.sum(f"f.{f}").alias(f) for f in flows])

    counted = materialize(counted)
    quarters = counted.select("department").distinct() \
        .withColumn("at", F.explode(F.sequence(start, end, F.expr("interval 3 months"))))
    full = quarters.alias("q").join(counted.alias("c"), (F.col("q.at") == F.col("c.at"))
                                    & F.col("q.department").eqNullSafe(F.col("c.department")), "left") \
        .select("q.at", "q.department", *[F.coalesce(f, F.lit(0)).alias(f) for f in flows])
    gain = F.col("joined") + F.col("moved_in") - F.col("departed") - F.col("moved_out")
    to_date = Window.partitionBy("department").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    closing = full.withColumn("closing", F.sum(gain).over(to_date)).where(F.col("at") > start) \
        .withColumn("opening", F.col("closing") - gain)
    figures = ["opening", "joined", "moved_in", "departed", "moved_out", "closing"]
    return closing.where(F.greatest(*figures) > 0).select(
        F.add_months("at", -3).alias("quarter_start"), "department", *[F.col(c).cast("long").alias(c) for c in figures])
