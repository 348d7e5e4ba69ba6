"""How far the make-up of one table has moved from that of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WATCH, STOP = 0.1, 0.25


def column_drift(fresh: DataFrame, known: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population stability index of every column of ``cols``: ``n_values``, ``drift`` and ``verdict``.

    Every value found on either side, NULL included, has a share of half a row
    more than it has rows, so values missing on one side count too.  The sum
    of (p - q) ln(p / q) over all values is 0 for equal make-ups and the same
    in both directions.  Below WATCH it is ``ok``, below STOP ``watch``, else
    ``stop``.  One grouped pass over both tables covers all columns; two empty
    tables don't differ.
    """
    def side(df, fresh_rows):
        return df.select(F.lit(fresh_rows).alias("a"), F.lit(1 - fresh_rows).alias("b"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("v"))

    counts = side(fresh, 1).unionByName(side(known, 0)).groupBy("v.column_name", "v.value") \
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    totals = counts.groupBy("column_name").agg(F.count("*").alias("n_values"), F.sum("a").alias("rows_a"), F.sum("b").alias("rows_b"))
    p = (F.col("a") + 0.5) / (F.col("rows_a") + 0.5 * F.col("n_values"))
    q = (F.col("b") + 0.5) / (F.col("rows_b") + 0.5 * F.col("n_values"))
    found = counts.join(F.broadcast(totals), "column_name").groupBy("column_name") \
        .agg(F.first("n_values").alias("n"), F.sum((p - q) * F.log(p / q)).alias("d"))
    every = fresh.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    drift = F.coalesce("d", F.lit(0.0))
    return every.join(found, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n_values"), drift.alias("drift"),
        F.when(drift < WATCH, "ok").when(drift < STOP, "watch").otherwise("stop").alias("verdict"))
