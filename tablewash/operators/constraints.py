"""Table constraints checked as Spark aggregations, reported or enforced.

Each check returns rows ``(rule, column_name, violations)``; the
``*_offenders`` functions return the rows that break a rule, so a load can
set them aside; ``enforce`` leaves rows that break none.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.operators.lookup import lookup
from tablewash.operators.rows import ordering_struct
from tablewash.tables import materialize


def _any_null(cols: Sequence[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def check_primary_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values (NULL equal to NULL) held by several rows or with a NULL part.

    One grouped aggregate with map-side combine, then a global count.
    """
    cols = list(cols)
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.count_if(_any_null(cols) | (F.col("n") > 1)).alias("violations")) \
        .select(F.lit("primary_key").alias("rule"), F.lit(",".join(cols)).alias("column_name"),
                F.col("violations").cast("long"))


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL values held by more than one row; NULLs never collide."""
    cols = list(cols)
    counts = df.where(~_any_null(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.count_if(F.col("n") > 1).alias("violations")) \
        .select(F.lit("unique").alias("rule"), F.lit(",".join(cols)).alias("column_name"),
                F.col("violations").cast("long"))


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: rows where it is NULL (zero counts included)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"v{i}") for i, c in enumerate(cols)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                 F.col(f"v{i}").cast("long").alias("violations"))
        for i, c in enumerate(cols)])).alias("r")).select("r.*")


def check_widths(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """One row per column: values longer than its limit in characters."""
    items = list(limits.items())
    wide = df.agg(*[F.count_if(F.char_length(F.col(c)) > n).alias(f"v{i}")
                    for i, (c, n) in enumerate(items)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit("max_width").alias("rule"), F.lit(c).alias("column_name"),
                 F.col(f"v{i}").cast("long").alias("violations"))
        for i, (c, _) in enumerate(items)])).alias("r")).select("r.*")


def primary_key_offenders(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose key repeats or has a NULL part, tagged with the rule."""
    cols = list(cols)
    bad_keys = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
                  .where(_any_null(cols) | (F.col("n") > 1)).select(*cols))
    cond = None
    for c in cols:
        e = df[c].eqNullSafe(bad_keys[c])
        cond = e if cond is None else cond & e
    return df.join(bad_keys, cond, "left_semi").withColumns(
        {"rule": F.lit("primary_key"), "column_name": F.lit(",".join(cols))})


def unique_offenders(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cols = list(cols)
    dup = (df.where(~_any_null(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).select(*cols))
    return df.join(dup, cols, "left_semi").withColumns(
        {"rule": F.lit("unique"), "column_name": F.lit(",".join(cols))})


def not_null_offenders(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per (row, column) that is NULL."""
    tagged = df.withColumn("__bad", F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in cols])))
    return (tagged.where(F.size("__bad") > 0)
                  .withColumn("column_name", F.explode("__bad"))
                  .withColumn("rule", F.lit("not_null")).drop("__bad"))


def width_offenders(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    tagged = df.withColumn("__bad", F.array_compact(F.array(*[
        F.when(F.char_length(F.col(c)) > n, F.lit(c)) for c, n in limits.items()])))
    return (tagged.where(F.size("__bad") > 0)
                  .withColumn("column_name", F.explode("__bad"))
                  .withColumn("rule", F.lit("max_width")).drop("__bad"))


def apply_defaults(df: DataFrame, defaults: Mapping[str, object], loaded_at: str,
                   types: Mapping[str, str] | None = None) -> DataFrame:
    """Add each defaulted column the frame lacks; present columns are untouched.

    A value of ``"now"`` stands for ``loaded_at`` (the load time).  Explicit
    NULLs in a present column stay NULL, as a database default would.
    """
    types = dict(types or {})
    add = {}
    for c, v in defaults.items():
        if c in df.columns:
            continue
        value = F.lit(loaded_at) if v == "now" else F.lit(v)
        add[c] = value.cast(types[c]) if c in types else value
    return df.withColumns(add) if add else df


def check_unique_text(df: DataFrame, col: str) -> DataFrame:
    """``check_unique`` for long texts.

    Texts are counted by SHA-256 digest and length, in one aggregation, so
    only those small keys cross the network.
    """
    texts = df.where(F.col(col).isNotNull())
    counts = texts.groupBy(F.sha2(F.col(col), 256), F.length(F.col(col))).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.count_if(F.col("n") > 1).alias("violations")).select(
        F.lit("unique").alias("rule"), F.lit(col).alias("column_name"),
        F.col("violations").cast("long"))


def constraint_gate(df: DataFrame, key: Sequence[str], unique: Sequence[str],
                    not_null: Sequence[str], limits: Mapping[str, int]):
    """All four rule checks with their offending rows, in few passes.

    Key and unique-value counts are computed once each (map-side combined)
    and serve both the report and the offender listing; the not-null and
    width checks share one aggregate for the report and one tagging pass
    for the offenders.  Returns ``(report, offenders)``; ``offenders`` has
    the input columns plus ``rule`` and ``column_name``.
    """
    key, unique = list(key), list(unique)
    key_counts = materialize(df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")))
    uniq_counts = materialize(df.where(~_any_null(unique)).groupBy(*unique)
                              .agg(F.count(F.lit(1)).alias("__n")))
    bad_key = key_counts.where(_any_null(key) | (F.col("__n") > 1)).select(*key)
    bad_uniq = uniq_counts.where(F.col("__n") > 1).select(*unique)
    cond = None
    for c in key:
        e = df[c].eqNullSafe(bad_key[c])
        cond = e if cond is None else cond & e
    pk_rows = df.join(bad_key, cond, "left_semi").withColumns(
        {"rule": F.lit("primary_key"), "column_name": F.lit(",".join(key))})
    uq_rows = df.join(bad_uniq, unique, "left_semi").withColumns(
        {"rule": F.lit("unique"), "column_name": F.lit(",".join(unique))})
    checks = ([("not_null", c, F.col(c).isNull()) for c in not_null]
              + [("max_width", c, F.char_length(F.col(c)) > n) for c, n in limits.items()])
    tags = F.array_compact(F.array(*[
        F.when(bad, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
        for rule, c, bad in checks]))
    cell_rows = (df.withColumn("__bad", tags).where(F.size("__bad") > 0)
                   .withColumn("__b", F.explode("__bad"))
                   .select(*df.columns, "__b.rule", "__b.column_name"))
    offenders = pk_rows.unionByName(uq_rows).unionByName(cell_rows)

    counts = df.agg(*[F.count_if(bad).alias(f"v{i}") for i, (_, _, bad) in enumerate(checks)])
    cell_report = counts.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"),
                 F.col(f"v{i}").cast("long").alias("violations"))
        for i, (rule, c, _) in enumerate(checks)])).alias("r")).select("r.*")
    pk_report = key_counts.agg(F.count_if(_any_null(key) | (F.col("__n") > 1)).alias("v")).select(
        F.lit("primary_key").alias("rule"), F.lit(",".join(key)).alias("column_name"),
        F.col("v").cast("long").alias("violations"))
    uq_report = uniq_counts.agg(F.count_if(F.col("__n") > 1).alias("v")).select(
        F.lit("unique").alias("rule"), F.lit(",".join(unique)).alias("column_name"),
        F.col("v").cast("long").alias("violations"))
    return pk_report.unionByName(uq_report).unionByName(cell_report), offenders


def enforce(df: DataFrame, limits: Mapping[str, int], key: str, unique: str) -> DataFrame:
    """Every row of ``df`` with the ``rule`` that rejects it, NULL for accepted ones.

    The rules apply in turn, each to the rows that earlier ones left:
    ``max_width`` rejects values longer than their limit, ``primary_key`` all
    but the first of the rows sharing a key (by the other columns in order,
    NULLs last; of exact copies one stays), and ``unique`` all but the row with
    the smallest key of those sharing a value of ``unique``.  A NULL key is a
    key like any other; NULLs in ``unique`` don't collide.

    Copies are counted, not listed, until the end, and rows of a frequent key
    stay where they are, so no task gathers the rows of one key.
    """
    cols, others = df.columns, [c for c in df.columns if c != key]
    too_wide = F.lit(False)
    for c, n in limits.items():
        too_wide = too_wide | F.coalesce(F.char_length(c) > n, F.lit(False))
    rows = materialize(df.withColumn("__wide", too_wide).groupBy(*cols, "__wide").agg(F.count("*").alias("__n")))

    fitting = rows.where("not __wide").withColumn("__order", ordering_struct(others))
    firsts = materialize(fitting.groupBy(key).agg(F.min("__order").alias("__first"), F.count("*").alias("__rows")))
    keyed = materialize(lookup(fitting, firsts, [key], "__rows")
                        .withColumn("__stays", F.col("__order") == F.col("__first")).drop("__order", "__first"))

    single = keyed.where("__stays")
    owners = materialize(single.where(F.col(unique).isNotNull()).groupBy(unique)
                         .agg(F.min(key).alias("__owner"), F.count("*").alias("__rows")))
    judged = lookup(single, owners, [unique], "__rows", "left")
    loses = F.col(unique).isNotNull() & ~F.col(key).eqNullSafe(F.col("__owner"))

    def copies(part, number, rule):
        return part.withColumn("rule", rule).withColumn("__copy", F.explode(F.sequence(F.lit(1), number))).select(*cols, "rule")

    extra = keyed.withColumn("__n", F.col("__n") - F.col("__stays").cast("int")).where("__n > 0")
    return copies(judged, F.lit(1), F.when(loses, "unique")) \
        .unionByName(copies(extra, F.col("__n").cast("int"), F.lit("primary_key"))) \
        .unionByName(copies(rows.where("__wide"), F.col("__n").cast("int"), F.lit("max_width")))
