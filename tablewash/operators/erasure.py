"""Removing the personal data of people who left from tables that hold them under an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablewash.operators.lookup import lookup
from tablewash.tables import materialize

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"?[^,]*+|[^,]*+)'


def without_csv_field(line: Column, place: int) -> Column:
    """A CSV line with the field at ``place`` (from 0) empty and all else as it was."""
    return F.regexp_replace(line, f"^((?:{_FIELD},){{{place}}}){_FIELD}", "$1")


def _marked(df: DataFrame, ids: DataFrame, col: str, mark: str) -> DataFrame:
    """``df`` with the boolean ``mark``: whether the id in ``col`` is one of ``ids``."""
    held = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("__n"))
    found = materialize(held.join(ids.select(F.col("eid").alias(col)), col).withColumn("__found", F.lit(True)))
    return lookup(df, found, [col], "__n", "left").withColumn(mark, F.coalesce("__found", F.lit(False))).drop("__found")


def erase(df: DataFrame, ids: DataFrame, person: Column, manager: Column, cleared: dict[str, Column],
          keep: Column | None = None) -> tuple[DataFrame, Observation]:
    """Drop the rows of the people in ``ids`` (column ``eid``), and mentions of them as managers.

    ``person`` and ``manager`` are the ids a row holds; NULL is nobody.  Rows
    for which ``keep`` holds stay in any case.  Where the manager is erased,
    the columns in ``cleared`` get their new values.  The observation has
    ``rows_before``, ``removed`` and ``cleared`` once the result is written.
    """
    rows = df.select(*df.columns, person.alias("__person"), manager.alias("__manager"),
                     (F.lit(False) if keep is None else keep).alias("__keep"))
    marked = _marked(_marked(rows, ids, "__person", "__erased"), ids, "__manager", "__led")
    gone = F.col("__erased") & ~F.col("__keep")
    observed = Observation()
    left = marked.withColumns({"__gone": gone, "__clear": F.col("__led") & ~gone}) \
        .observe(observed, F.count(F.lit(1)).alias("rows_before"), F.count_if("__gone").alias("removed"),
                 F.count_if("__clear").alias("cleared")).where("not __gone")
    return left.select(*[F.when(F.col("__clear"), cleared[c]).otherwise(F.col(c)).alias(c) if c in cleared else F.col(c)
                         for c in df.columns]), observed
