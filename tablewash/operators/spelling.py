"""Finding the value that a misspelt text means, through an index of shortened texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.operators.lookup import lookup
from tablewash.tables import materialize

#: Characters to insert, delete or replace, at most.
MAX_DISTANCE = 2
#: Values that at least one row in so many holds are taken as right, so there are no more than that.
ROWS_PER_VALUE = 100


def _values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name``, ``value`` and ``n_rows`` of every distinct non-NULL text."""
    return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
                     .alias("v")).where("v.value is not null").groupBy("v.column_name", "v.value").agg(F.count("*").alias("n_rows"))


def _compared(value: str) -> Column:
    return F.upper(F.trim(value))


def _shortened(text: Column) -> Column:
    """The text without one of its characters, for each of them."""
    return F.when(F.length(text) > 0, F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))) \
        .otherwise(F.array().cast("array<string>"))


def _index_keys(text: Column) -> Column:
    """The text and what is left of it without one or two characters.

    Two texts at most two edits apart have one of these in common.
    """
    once = _shortened(text)
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _shortened))))


def nearest_values(df: DataFrame, known: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For every distinct text of ``cols`` in ``df`` the nearest usual value of ``known``.

    A value is usual if one row of ``known`` in ROWS_PER_VALUE or more holds
    it.  Case and outer spaces don't matter.  Columns ``column_name``,
    ``raw_value``, ``n_rows``, ``nearest`` (the first of several), ``distance``
    and ``tied``; without a value within MAX_DISTANCE the first two are NULL.
    """
    total = known.count()
    usual = _values(known, cols).where(F.col("n_rows") * ROWS_PER_VALUE >= total) \
        .select("column_name", F.col("value").alias("nearest"), _compared("value").alias("right"))
    usual = materialize(usual)
    longest = {r.column_name: r.n for r in usual.groupBy("column_name").agg(F.max(F.length("right")).alias("n")).collect()}
    texts = materialize(_values(df, cols).withColumn("text", _compared("value")))
    # Longer texts are too far from every value.
    limits = F.coalesce(*[F.when(F.col("column_name") == c, n + MAX_DISTANCE) for c, n in longest.items()], F.lit(-1))
    index = usual.withColumn("key", F.explode(_index_keys(F.col("right"))))
    found = texts.where(F.length("text") <= limits).withColumn("key", F.explode(_index_keys(F.col("text")))) \
        .join(F.broadcast(index), ["column_name", "key"]) \
        .select("column_name", "value", "nearest", F.levenshtein("text", "right").alias("distance")) \
        .where(F.col("distance") <= MAX_DISTANCE)
    best = found.groupBy("column_name", "value").agg(F.array_sort(F.collect_set(F.struct("distance", "nearest"))).alias("near"))
    first, second = F.get("near", F.lit(0)), F.get("near", F.lit(1))
    return texts.join(best, ["column_name", "value"], "left").select(
        "column_name", F.col("value").alias("raw_value"), "n_rows", first["nearest"].alias("nearest"),
        first["distance"].alias("distance"), F.coalesce(first["distance"] == second["distance"], F.lit(False)).alias("tied"))


def repaired(df: DataFrame, nearest: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` with the nearest value in place of every text that has just one."""
    out = df
    for c in cols:
        own = nearest.where((F.col("column_name") == c) & F.col("nearest").isNotNull() & ~F.col("tied")) \
            .select(F.col("raw_value").alias(c), F.col("nearest").alias("__right"), "n_rows")
        out = lookup(out, own, [c], "n_rows", "left").withColumn(c, F.coalesce("__right", c)).drop("__right")
    return out.select(*df.columns)
