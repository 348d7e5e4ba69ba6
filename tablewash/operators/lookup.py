"""Joining rows with a table that has one row per key, whatever the keys' shares."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than 1/HOT of all rows are broadcast; there are fewer than HOT of them.
HOT = 10_000


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str], n_rows: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``table``, which has every key once; NULL equals NULL.

    ``n_rows`` names the column of ``table`` that says how many rows have the
    key; it is dropped.  Keys with a large share of the rows are looked up in
    a broadcast of bounded size, so their rows stay where they are, and only
    the rows of all others are shuffled by key.  Both inputs are read more
    than once: materialise them if they are costly.  ``how`` is ``inner`` or
    ``left``.
    """
    total = table.agg(F.sum(n_rows)).first()[0] or 0
    added = [c for c in table.columns if c not in (*keys, n_rows)]
    renamed = table.select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], *added,
                           (F.col(n_rows) * HOT > total).alias("__hot"))
    match = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(F.col(f"__key{i}")) for i, k in enumerate(keys)])
    hot, rare = F.broadcast(renamed.where("__hot")), renamed.where("not __hot")
    found = rows.join(hot, match).select(*[rows[c] for c in rows.columns], *added)
    others = rows.join(hot, match, "left_anti")
    return found.unionByName(others.join(rare, match, how).select(*rows.columns, *added))
