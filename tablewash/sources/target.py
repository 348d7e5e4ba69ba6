"""The employee target table kept as a Parquet table in shared storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def typed(df: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in fields])


def replace_table(df: DataFrame, location: str) -> None:
    """Replace everything at ``location`` with the frame.

    Spark's file commit protocol publishes only the output of committed
    tasks, so a lost executor never leaves partial files; a run stopped
    part-way is made whole by running it again, and a second run leaves
    one copy, not two.
    """
    df.write.mode("overwrite").parquet(location)


def read_back(spark: SparkSession, location: str, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Read a table written by this module, in the declared column order."""
    return typed(spark.read.parquet(location), fields)


def ensure_table(spark: SparkSession, name: str, location: str,
                 fields: Sequence[tuple[str, str]]) -> bool:
    """Create the Parquet table ``name`` at ``location`` unless it exists.

    Returns True when it was created.  An existing table keeps its
    definition.
    """
    if spark.catalog.tableExists(name):
        return False
    cols = ", ".join(f"`{c}` {t.upper()}" for c, t in fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'")
    return True


def insert_rows(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append rows to an existing table, matching its columns by name."""
    table_cols = spark.table(name).columns
    df.select(*table_cols).write.insertInto(name, overwrite=False)


def replace_rows(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Replace all rows of an existing table; its columns, types and properties stay."""
    df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
