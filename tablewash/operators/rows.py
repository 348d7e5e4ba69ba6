"""Row-level operators: deduplication, filters, conforming to a schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordering_struct(cols: Sequence[str]) -> Column:
    """A struct whose natural order sorts ``cols`` ascending, NULLs last.

    Spark orders struct fields with NULL first, so every column is preceded
    by its NULL flag (false < true puts values before NULLs).  Strings
    compare by UTF-8 bytes, i.e. by Unicode code point.
    """
    parts = []
    for i, c in enumerate(cols):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    return F.struct(*parts)


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``keys`` value (NULL keys form one group).

    The survivor is the group's smallest row by ``order_by`` (default: all
    other columns in table order, ascending, NULLs last), so the choice does
    not depend on partitioning or row order.  Runs as one aggregation of
    ``min(struct)``: map-side partial aggregation collapses a hot key before
    the shuffle, so a key holding a third of the rows costs no more than any
    other.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else others
    if set(order) >= set(others):  # the ordering holds every value already
        best = df.groupBy(*keys).agg(F.min(ordering_struct(order)).alias("w"))
        return best.select(*keys, *[F.col(f"w.v{order.index(c)}").alias(c) for c in others]).select(*df.columns)
    payload = F.struct(*[F.col(c) for c in others]).alias("p")
    best = (df.groupBy(*keys)
              .agg(F.min(F.struct(ordering_struct(order).alias("o"), payload)).alias("w")))
    return best.select(*keys, *[F.col(f"w.p.{c}").alias(c) for c in others]).select(*df.columns)


def drop_future(df: DataFrame, col: str, as_of: str) -> DataFrame:
    """Keep rows whose date is NULL or not after ``as_of``.

    For a text column the comparison is on the text itself in code-point
    order, as the original job does before parsing: ``2026-01-01`` stays,
    ``N/A`` and ``2026-01-02`` go, ``01/05/2030`` stays (and fails parsing
    later).  For date or timestamp columns it is a date comparison.
    """
    c = F.col(col)
    dtype = dict(df.dtypes)[col]
    bound = F.lit(as_of) if dtype == "string" else F.lit(as_of).cast("date")
    return df.where(c.isNull() | (c <= bound))


def require(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``; empty text passes."""
    return df.dropna(how="any", subset=list(cols))


def missing_any(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond
