"""Data profiles that add up: one stored part per day, any range of days from the parts.

Counts, smallest and largest values merge exactly.  Distinct values and
quantiles are kept as sketches, whose errors don't grow when they are merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import parse_money

DISTINCT_LG_K = 14
#: Gives quantiles whose rank is off by about 0.3% of all values.
QUANTILE_K = 1000
QUANTILES = [0.25, 0.5, 0.75]
PARTS = ("column_name string, total long, missing long, min_value string, max_value string, "
         "distinct_sketch binary, amount_sketch binary, day date")


def partial_profiles(df: DataFrame, day: str, cols: list[str], amount: str) -> DataFrame:
    """One row per day (the column ``day``) and text column of ``df``; see PARTS.

    A value is missing if it is NULL or has nothing but spaces.  The column
    ``amount`` also gets a sketch of its amounts in hundredths.
    """
    values = df.select(F.col(day).alias("day"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("v")).select("day", "v.*")
    present = F.when(F.trim("value") != "", F.col("value"))
    cents = F.when(F.col("column_name") == amount, (parse_money("value") * 100).cast("long"))
    found = values.withColumns({"present": present, "cents": cents}).groupBy("day", "column_name").agg(
        F.count("*").alias("total"), F.count_if(F.col("present").isNull()).alias("missing"),
        F.min("present").alias("min_value"), F.max("present").alias("max_value"),
        F.hll_sketch_agg("present", DISTINCT_LG_K).alias("distinct_sketch"),
        F.when(F.count("cents") > 0, F.kll_sketch_agg_bigint("cents", QUANTILE_K)).alias("amount_sketch"))
    return found.select(*[part.split()[0] for part in PARTS.split(", ")])


def merged_profile(parts: DataFrame) -> DataFrame:
    """The profile of all days in ``parts``, one row per column."""
    merged = parts.groupBy("column_name").agg(
        F.sum("total").alias("total"), F.sum("missing").alias("missing"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        F.when(F.count("amount_sketch") > 0, F.kll_merge_agg_bigint("amount_sketch")).alias("amount_sketch"))
    amounts = {f"p{q * 100:.0f}": (F.kll_sketch_get_quantile_bigint("amount_sketch", F.lit(q)).cast("decimal(12,0)") / 100)
               .cast("decimal(10,2)") for q in QUANTILES}
    return merged.select("column_name", "total", "missing", "min_value", "max_value",
                         F.hll_sketch_estimate("distinct_sketch").cast("long").alias("distinct_values"),
                         *[value.alias(name) for name, value in amounts.items()])


def stored_parts(spark: SparkSession, location: str) -> DataFrame:
    """Parts written so far, none if there are none."""
    try:
        return spark.read.schema(PARTS).parquet(location)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PARTS)


def missing_days(first: dt.date, last: dt.date, stored: set[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Stretches of days from ``first`` to ``last`` that are not ``stored``."""
    stretches: list[tuple[dt.date, dt.date]] = []
    for day in (first + dt.timedelta(days=n) for n in range((last - first).days + 1)):
        if day in stored:
            continue
        if stretches and stretches[-1][1] == day - dt.timedelta(days=1):
            stretches[-1] = stretches[-1][0], day
        else:
            stretches.append((day, day))
    return stretches
