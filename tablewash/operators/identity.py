"""Which ids belong together: connected components over shared values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.operators.lookup import lookup
from tablewash.tables import materialize


def _least_neighbours(links: DataFrame) -> DataFrame:
    """Every node ``u`` with ``least``, the smallest of it and its neighbours, and its number of links."""
    return materialize(links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"), F.count("*").alias("n")))


def _fingerprint(links: DataFrame):
    """Tells sets of distinct links apart."""
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    Links are moved to smaller nodes in turns: each node hands its larger
    neighbours to the smallest one (large star), then its smaller ones (small
    star), until every component is a star around its smallest node.  That
    takes a number of rounds that grows with the logarithm of the component's
    size, long chains included, and no round has more links than the first.
    NULL links nothing.
    """
    links = links.where((F.col(a) != F.col(b)) & F.col(a).isNotNull() & F.col(b).isNotNull())
    links = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = lookup(both.where("v > u"), _least_neighbours(both), ["u"], "n") \
            .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        large = materialize(large)
        least = _least_neighbours(large)
        moved = lookup(large, least, ["u"], "n").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        links = materialize(moved.unionByName(least.select("u", F.col("least").alias("v"))).distinct())
        after = _fingerprint(links)
        if after == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after


def resolve_identities(rows: DataFrame, id_col: str, values: Sequence[Column]) -> DataFrame:
    """One row per distinct id: the smallest id it belongs with, and how many belong together.

    Ids belong together if rows of theirs share one of ``values`` (columns of
    one type; NULL is shared by nobody), directly or through other ids.  Ids
    are linked to the smallest id with the same value, not to each other, so
    a value that a third of all rows share makes one link per id.  Output:
    the id column, ``person`` and ``n_ids``.  Rows with a NULL id are ignored.
    """
    held = materialize(rows.where(F.col(id_col).isNotNull())
                       .select(F.col(id_col).alias("id"), F.explode(F.array(F.lit(None), *values)).alias("value")).distinct())
    shared = held.where("value is not null")
    firsts = materialize(shared.groupBy("value").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    roots = materialize(connected_components(lookup(shared, firsts, ["value"], "n"), "id", "first"))
    sizes = materialize(roots.groupBy("root").agg((F.count("*") + 1).alias("n_ids"), F.count("*").alias("n")))
    found = held.where("value is null").join(roots, F.col("id") == F.col("node"), "left") \
        .select("id", F.coalesce("root", "id").alias("root"))
    return lookup(found, sizes, ["root"], "n", "left") \
        .select(F.col("id").alias(id_col), F.col("root").alias("person"), F.coalesce("n_ids", F.lit(1)).cast("long").alias("n_ids"))
