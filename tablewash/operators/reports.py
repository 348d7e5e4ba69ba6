"""Post-load verification reports over any employee-shaped DataFrame.

Each function returns a small DataFrame; ``verification_report`` runs the
whole suite as one global aggregate plus one grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.operators.profile import half_up_tenths, pct_half_up


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def uniqueness(df: DataFrame, id_col: str = "employee_id", email_col: str = "email") -> DataFrame:
    """Rows and exact distinct non-NULL ids and emails."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_distinct(id_col).alias("unique_ids"),
                  F.count_distinct(email_col).alias("unique_emails"))


def null_counts(df: DataFrame, cols: Sequence[str], prefix: str = "null_") -> DataFrame:
    """``null_<col>`` per column: rows where it is NULL (empty text is not)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(prefix + c) for c in cols])


def count_future(df: DataFrame, col: str, as_of: str, name: str = "future_hire_dates") -> DataFrame:
    """Rows whose date is after ``as_of``; NULL dates are not counted."""
    return df.agg(F.count_if(F.col(col) > F.lit(as_of).cast("date")).alias(name))


def distribution(df: DataFrame, col: str, null_label: str | None = None,
                 pct: bool = False) -> DataFrame:
    """Rows per value of ``col``, largest first, ties by value, NULL last.

    With ``null_label`` the NULL group is shown as that text.  With ``pct``
    the share of all rows is added, half up to one decimal; the total is a
    one-row sum over the grouped rows, broadcast to them, so no step
    gathers rows into one partition.
    """
    key = F.col(col) if null_label is None else F.coalesce(F.col(col), F.lit(null_label))
    grouped = df.groupBy(key.alias(col)).agg(F.count(F.lit(1)).alias("count"))
    if pct:
        # a single-row total, matched to every group on a constant key
        total = grouped.agg(F.sum("count").alias("__total")).withColumn("__one", F.lit(1))
        grouped = (grouped.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
                          .withColumn("pct", pct_half_up(F.col("count"), F.col("__total")))
                          .drop("__one", "__total"))
    return grouped.orderBy(F.col("count").desc(), F.col(col).asc_nulls_last())


def range_stats(df: DataFrame, col: str, names: tuple[str, str, str]) -> DataFrame:
    """Min, max and mean (half up to one decimal) over non-NULL values.

    The mean is rounded from an exact sum and count, so integer and
    decimal inputs give the same digits as exact arithmetic; an empty input
    gives one row of NULLs.
    """
    c = F.col(col)
    dtype = dict(df.dtypes)[col]
    if dtype.startswith("decimal"):
        scale = int(dtype.split(",")[1].rstrip(")"))
        units = (c * (10 ** scale)).cast("long")
        agg = df.agg(F.min(c).alias(names[0]), F.max(c).alias(names[1]),
                     F.sum(units).alias("_s"), F.count(c).alias("_n"))
        mean = half_up_tenths(F.col("_s"), F.col("_n") * (10 ** scale))
    else:
        agg = df.agg(F.min(c).alias(names[0]), F.max(c).alias(names[1]),
                     F.sum(c.cast("long")).alias("_s"), F.count(c).alias("_n"))
        mean = half_up_tenths(F.col("_s"), F.col("_n"))
    return agg.select(names[0], names[1], mean.alias(names[2]))


PREVIEW_COLUMNS = ["employee_id", "full_name", "email", "department", "salary",
                   "salary_band", "age", "tenure_years", "status"]


def preview(df: DataFrame, cols: Sequence[str] = PREVIEW_COLUMNS, n: int = 5,
            order_by: str | None = "employee_id") -> DataFrame:
    """``n`` rows of ``cols``; with ``order_by`` the lowest keys (NULLs last).

    A top-k: Spark runs it as ``TakeOrderedAndProject``, keeping only ``n``
    rows per partition before the final merge.
    """
    out = df.select(*cols)
    if order_by is not None:
        out = out.orderBy(F.col(order_by).asc_nulls_last())
    return out.limit(n)


_DIST_CHECKS = [("salary_band_distribution", "salary_band"),
                ("department_distribution", "department"),
                ("status_distribution", "status")]


def _metric(check: str, metric: str, value: Column) -> Column:
    return F.struct(F.lit(check).alias("check_name"),
                    F.lit(None).cast("string").alias("grp"),
                    F.lit(metric).alias("metric"),
                    value.cast("double").alias("metric_value"))


def verification_report(df: DataFrame, as_of: str) -> DataFrame:
    """The whole verification suite as one long table of values.

    Columns ``check_name``, ``grp``, ``metric``, ``metric_value``.  The
    scalar checks share one global aggregate; the three distributions share
    one grouped aggregate over an exploded (check, value) pair, which is
    what ``GROUPING SETS`` would plan.
    """
    def mean_tenths(s: Column, n: Column) -> Column:
        return half_up_tenths(s, n)

    agg = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("employee_id").alias("unique_ids"),
        F.count_distinct("email").alias("unique_emails"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in
          ["employee_id", "first_name", "last_name", "full_name", "email", "hire_date"]],
        F.count_if(F.col("hire_date") > F.lit(as_of).cast("date")).alias("future_hire_dates"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"),
        F.sum(F.col("age").cast("long")).alias("_age_s"), F.count("age").alias("_age_n"),
        F.min("tenure_years").alias("min_tenure"), F.max("tenure_years").alias("max_tenure"),
        F.sum((F.col("tenure_years") * 10).cast("long")).alias("_ten_s"),
        F.count("tenure_years").alias("_ten_n"),
    )
    metrics = [
        _metric("loaded_row_count", "total_rows", F.col("total_rows")),
        _metric("uniqueness_counts", "total_rows", F.col("total_rows")),
        _metric("uniqueness_counts", "unique_ids", F.col("unique_ids")),
        _metric("uniqueness_counts", "unique_emails", F.col("unique_emails")),
        *[_metric("required_null_counts", f"null_{c}", F.col(f"null_{c}")) for c in
          ["employee_id", "first_name", "last_name", "full_name", "email", "hire_date"]],
        _metric("future_hire_count", "future_hire_dates", F.col("future_hire_dates")),
        _metric("age_range_stats", "min_age", F.col("min_age")),
        _metric("age_range_stats", "max_age", F.col("max_age")),
        _metric("age_range_stats", "avg_age", mean_tenths(F.col("_age_s"), F.col("_age_n"))),
        _metric("tenure_range_stats", "min_tenure", F.col("min_tenure")),
        _metric("tenure_range_stats", "max_tenure", F.col("max_tenure")),
        _metric("tenure_range_stats", "avg_tenure",
                mean_tenths(F.col("_ten_s"), F.col("_ten_n") * 10)),
    ]
    scalars = agg.select(F.explode(F.array(*metrics)).alias("m")).select("m.*")

    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(check).alias("check_name"),
                 (F.coalesce(F.col(col), F.lit("NULL")) if col == "salary_band" else F.col(col))
                 .alias("grp"))
        for check, col in _DIST_CHECKS])).alias("p")).select("p.*")
    grouped = pairs.groupBy("check_name", "grp").agg(F.count(F.lit(1)).alias("count"))
    totals = grouped.groupBy("check_name").agg(F.sum("count").alias("__total"))
    grouped = grouped.join(F.broadcast(totals), "check_name").withColumn(
        "pct", pct_half_up(F.col("count"), F.col("__total"))).drop("__total")
    dist = grouped.select("check_name", "grp", F.explode(F.array(
        F.struct(F.lit("count").alias("metric"), F.col("count").cast("double").alias("metric_value")),
        F.struct(F.lit("pct").alias("metric"), F.col("pct").alias("metric_value")),
    )).alias("m")).where((F.col("check_name") == "salary_band_distribution")
                         | (F.col("m.metric") == "count"))
    dist = dist.select("check_name", "grp", "m.metric", "m.metric_value")
    return scalars.unionByName(dist)
