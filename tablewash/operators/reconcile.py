"""Where sending systems disagree about the same employees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash import preset
from tablewash.operators.history import RECORD_COLUMNS, applicable_changes


def source_views(feed: DataFrame, as_of: str) -> DataFrame:
    """What each source last said of every employee it holds: ``eid``, ``source`` and the cleaned record as texts.

    A source holds an employee unless its own latest change is a delete.
    """
    record = F.struct(*[F.col(c) for c in ["employee_id", *RECORD_COLUMNS]])
    latest = applicable_changes(feed, distinct=False).groupBy("eid", "source") \
        .agg(F.max(F.struct("changed_at", "change_id", "kind", record.alias("record"))).alias("w")).where("w.kind = 'upsert'")
    cleaned = preset.clean_columns(latest.select("eid", "source", "w.record.*"), as_of, keep=["eid", "source"])
    return cleaned.select("eid", "source", *[F.col(c).cast("string").alias(c) for c in RECORD_COLUMNS])


def compared_views(views: DataFrame) -> DataFrame:
    """Every column of every employee that two sources hold: ``value_a`` and ``value_b``.

    An employee has one view per source, so there are few pairs for each, and
    employees are never compared with one another.
    """
    view = F.struct("source", F.array(*RECORD_COLUMNS).alias("record"))
    held = views.groupBy("eid").agg(F.array_sort(F.collect_list(view)).alias("v")).where(F.size("v") > 1)
    later = F.transform("v", lambda a, i: F.transform(F.slice("v", i + 2, F.size("v")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = held.select("eid", F.explode(F.flatten(later)).alias("p"))
    names = F.array(*map(F.lit, RECORD_COLUMNS))
    return pairs.select("eid", F.col("p.a.source").alias("source_a"), F.col("p.b.source").alias("source_b"),
                        F.explode(F.arrays_zip(names.alias("c"), F.col("p.a.record").alias("a"), F.col("p.b.record").alias("b"))).alias("x")) \
        .select("eid", "source_a", "source_b", F.col("x.c").alias("column_name"), F.col("x.a").alias("value_a"), F.col("x.b").alias("value_b"))


def disagreements(compared: DataFrame) -> DataFrame:
    """Per pair of sources and column: employees both hold, and those they describe differently."""
    a, b = F.col("value_a"), F.col("value_b")
    return compared.groupBy("source_a", "source_b", "column_name").agg(
        F.count("*").alias("shared"), F.count_if(a != b).alias("differing"),
        F.count_if(a.isNotNull() & b.isNull()).alias("only_a"), F.count_if(a.isNull() & b.isNotNull()).alias("only_b"))
