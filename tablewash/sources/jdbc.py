"""JDBC read and write with parallel, complete range splits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """WHERE clauses that split a table into ranges of ``column``.

    Every row matches exactly one clause: the first range also takes NULL
    and everything below ``lower``, the last everything from its start up,
    so no row is lost or repeated whatever bounds are chosen.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if upper <= lower or num_partitions == 1:
        return [f"{column} IS NULL OR {column} = {column}"]
    step = max(1, (upper - lower + num_partitions - 1) // num_partitions)
    starts = list(range(lower, upper, step))[:num_partitions]
    preds = []
    for i, s in enumerate(starts):
        lo = None if i == 0 else s
        hi = None if i == len(starts) - 1 else starts[i + 1]
        parts = []
        if lo is not None:
            parts.append(f"{column} >= {lo}")
        if hi is not None:
            parts.append(f"{column} < {hi}")
        cond = " AND ".join(parts) if parts else f"{column} = {column}"
        if i == 0:
            cond = f"{column} IS NULL OR ({cond})"
        preds.append(cond)
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 1) -> DataFrame:
    """Scan a database table, split into ``num_partitions`` ranges of ``column``."""
    props = dict(properties)
    if column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    preds = range_predicates(column, int(lower), int(upper), num_partitions)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
               mode: str = "overwrite", truncate: bool = True, batch_size: int = 10000,
               max_connections: int | None = None) -> None:
    """Replace (or append to) a database table with the frame.

    ``truncate`` keeps the table definition (keys, defaults, indexes) on
    overwrite instead of dropping and recreating it.  ``max_connections``
    caps the writing partitions so the database is not flooded.
    """
    out = df if max_connections is None else df.coalesce(max_connections)
    (out.write.mode(mode)
        .option("truncate", str(truncate).lower())
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=dict(properties)))
