"""Releasing records in groups too large to point at a person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.operators.lookup import lookup
from tablewash.tables import materialize


def token(secret: str, c: str) -> Column:
    """The same token for the same id, which can't be turned back without the secret; NULL stays NULL."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), F.col(c).cast("string")), 256)


def coarsen(df: DataFrame, person: str, levels: Sequence[Sequence[str]], k: int) -> DataFrame:
    """Rows with ``level``, the first at which their group has ``k`` distinct persons; NULL if none has.

    Each of ``levels`` lists the columns that still tell groups apart, the
    finest first; it looks only at rows that finer ones left, and sets the
    other columns of the first level to NULL.  NULL groups with NULL.  Every
    combination released covers at least ``k`` persons.
    """
    left, released = materialize(df), []
    for level, cols in enumerate(levels):
        groups = left.groupBy(*cols).agg((F.count_distinct(person) >= k).alias("__enough"), F.count("*").alias("__n"))
        judged = materialize(lookup(left, materialize(groups), cols, "__n"))
        gone = {c: F.lit(None).cast(df.schema[c].dataType) for c in levels[0] if c not in cols}
        released.append(judged.where("__enough").drop("__enough").withColumns({**gone, "level": F.lit(level)}))
        left = judged.where("not __enough").drop("__enough")
    out = left.withColumn("level", F.lit(None).cast("int"))
    for part in released:
        out = out.unionByName(part)
    return out
