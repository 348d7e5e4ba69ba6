"""Data-quality profiles: missing values, invalid values, funnels, census."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.text import EMAIL_PATTERN


def half_up_tenths(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to one decimal, as double.

    Integer arithmetic on the tenths count, so the result matches an exact
    decimal computation whatever the magnitudes: ``(20|n| + d) div 2d``.
    NULL when ``den`` is 0 or NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    mag = F.call_function("div", F.abs(n) * 20 + d, F.nullif(d * 2, F.lit(0)))
    signed = F.when(n < 0, -mag).otherwise(mag)
    return F.when(d > 0, signed.cast("double") / F.lit(10.0))


def pct_half_up(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded half up to one decimal."""
    return half_up_tenths(part.cast("decimal(38,0)") * 100, whole)


def is_missing(df: DataFrame, col: str) -> Column:
    """NULL, or for text columns empty after trimming spaces (U+0020)."""
    c = F.col(col)
    if dict(df.dtypes)[col] == "string":
        return c.isNull() | (F.trim(c) == "")
    return c.isNull()


def profile_missing(df: DataFrame, cols: Sequence[str] | None = None,
                    only_affected: bool = True) -> DataFrame:
    """Per column: missing values, total rows and percentage, in one pass.

    One global aggregate of ``count_if`` per column (partial aggregation on
    every executor), then an ``unpivot`` of that single row.  With
    ``only_affected`` columns without a missing value are left out, and an
    empty table gives no rows.
    """
    cols = list(cols) if cols is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    long = wide.select(
        F.col("__total").alias("total"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
            for i, c in enumerate(cols)
        ])).alias("x"))
    out = long.select(
        "x.column_name", "x.missing", "total",
        pct_half_up(F.col("x.missing"), F.col("total")).alias("pct"))
    if only_affected:
        out = out.where(F.col("missing") > 0)
    return out


def count_invalid(df: DataFrame, col: str, pattern: str = EMAIL_PATTERN,
                  name: str = "invalid_emails") -> DataFrame:
    """Rows whose value, as is, is NULL or does not wholly match ``pattern``."""
    c = F.col(col)
    return df.agg(F.count_if(~F.coalesce(c.rlike(pattern), F.lit(False))).alias(name))


def loose_email_invalid(col: str) -> Column:
    """The generator's looser email test: NULL, no '@', or no '.' after the last '@'."""
    c = F.col(col)
    return c.isNull() | ~c.contains("@") | ~F.substring_index(c, "@", -1).contains(".")


def defect_census(raw: DataFrame, as_of: str) -> DataFrame:
    """Eight counts over raw rows, copies included, in one aggregate.

    ``unique_ids`` counts distinct id texts with NULL as one value.
    """
    eid = F.col("employee_id")
    agg = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(eid).alias("_ids"),
        F.max(eid.isNull().cast("int")).alias("_null_id"),
        F.count_if(F.col("hire_date") > F.lit(as_of)).alias("future_hires"),
        F.count_if(F.col("salary").isNull()).alias("missing_salary"),
        F.count_if(F.col("salary").contains("$")).alias("currency_salary"),
        F.count_if(F.col("address").isNull()).alias("missing_address"),
        F.count_if(loose_email_invalid("email")).alias("invalid_emails"),
    )
    unique = (F.col("_ids") + F.coalesce(F.col("_null_id"), F.lit(0))).cast("long")
    return agg.select(
        "total_rows", unique.alias("unique_ids"),
        (F.col("total_rows") - unique).alias("duplicates"),
        "future_hires", "missing_salary", "currency_salary",
        "missing_address", "invalid_emails")


def funnel_rows(total: Column, removed: Sequence[tuple[str, Column]]) -> list[Column]:
    """The ``(step, stage, removed, remaining)`` rows of a funnel report.

    ``total`` is the raw row count and ``removed`` the ordered stages with
    the rows each removes; returns struct columns to explode over one row.
    """
    rows = [F.struct(F.lit(1).alias("step"), F.lit("raw").alias("stage"),
                     F.lit(0).cast("long").alias("removed"), total.cast("long").alias("remaining"))]
    remaining = total
    for i, (stage, rem) in enumerate(removed, start=2):
        remaining = remaining - rem
        rows.append(F.struct(F.lit(i).alias("step"), F.lit(stage).alias("stage"),
                             rem.cast("long").alias("removed"),
                             remaining.cast("long").alias("remaining")))
    return rows
