"""Mixing sources to target weights.

Every source gets a share of the words by its weight.  Its documents stand in
a fixed random order; whole passes over them and a last part of one add up to
the share.  The draws are cut into blocks, and a splitting tree deals the
exact number of blocks of every source out among the output shards by
multivariate hypergeometric draws.  Each shard takes its own stretch of each
source's order, so blocks are disjoint, and is shuffled on its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from tablewash.tables import materialize

#: Documents of a source that are put in order together.
ORDERED_TOGETHER = 5_000
#: Draws that stay together when they are dealt out to shards.
BLOCK_DRAWS = 16
MAX_PASSES = 3
#: Blocks that the splitting tree can count; larger mixes have larger blocks.
MAX_BLOCKS = 500_000_000


def source_targets(sizes: list[int], weights: list[float], limit: float = MAX_PASSES) -> np.ndarray:
    """Words to take from each source.

    All sizes together are shared by weight.  No source gives more than
    ``limit`` times its size; what it can't give is shared by weight again
    among the others until none is above.
    """
    cap, weight = limit * np.array(sizes, float), np.array(weights, float)
    open_, target = cap > 0, np.zeros(len(cap))
    left = float(sum(sizes))
    while open_.any():
        share = left * weight / max(weight[open_].sum(), 1e-300)
        over = open_ & (share > cap)
        if not over.any():
            target[open_] = share[open_]
            break
        target[over] = cap[over]
        left -= cap[over].sum()
        open_ &= ~over
    return target


def split_quotas(blocks: list[int], shards: int, seed: int = 0) -> np.ndarray:
    """Blocks of every source (columns) in every shard (rows).

    Halves the shards again and again; each half draws its blocks from what
    its parent holds, without replacement.  Columns add up to ``blocks``
    exactly, and rows differ by at most one block in all.
    """
    rng = np.random.default_rng(seed)
    total = int(sum(blocks))
    ends = [total * k // shards for k in range(shards + 1)]
    out = np.zeros((shards, len(blocks)), np.int64)
    todo = [(0, shards, np.array(blocks, np.int64))]
    while todo:
        first, last, held = todo.pop()
        if last - first == 1:
            out[first] = held
            continue
        middle = (first + last) // 2
        left, wanted, rest = np.zeros_like(held), ends[middle] - ends[first], int(held.sum())
        for i, n in enumerate(held.tolist()):
            rest -= n
            left[i] = rng.hypergeometric(n, rest, wanted) if wanted else 0
            wanted -= int(left[i])
        todo += [(first, middle, left), (middle, last, held - left)]
    return out


def source_shares(df: DataFrame, weights: list[float], source_col: str = "source",
                  size_col: str = "size") -> list[tuple]:
    """Source, its size and the words to take from it, for every source of ``df``.

    In code point order, null last, the sources weigh ``weights`` in turn.
    Sources are what a mix is configured by: one row each, kept on the driver.
    """
    sources = df.groupBy(df[source_col].alias("source")).agg(
        F.sum(F.coalesce(df[size_col], F.lit(0))).cast("long").alias("size")) \
        .orderBy(F.col("source").asc_nulls_last()).collect()
    targets = source_targets([s["size"] for s in sources], [weights[i % len(weights)] for i in range(len(sources))])
    return [(s.source, s["size"], float(t)) for s, t in zip(sources, targets)]


def mix_sources(df: DataFrame, shares: list[tuple], shards: int = 16, id_col: str = "doc_id",
                source_col: str = "source", size_col: str = "size", whole: bool = False, seed: int = 0) -> DataFrame:
    """Draw documents so that every source gives the words ``shares`` asks of it.

    Returns one row per draw: ``id``, ``source``, ``pass``, ``words`` (taken by
    this draw), ``shard`` and ``position``, a random number that orders the
    shard.  One draw per source is cut short to meet the target exactly, or
    with ``whole`` taken in full or left out, whichever comes nearer.

    Rows that share id and source are one document with their sizes added up;
    null ids and sources are values like any other, and documents without words
    are never drawn.  A source of any size is put in order in groups of about
    ORDERED_TOGETHER documents, so none of it has to fit one task.
    """
    spark = df.sparkSession
    docs = df.groupBy(df[id_col].alias("id"), df[source_col].alias("source")) \
        .agg(F.sum(F.coalesce(df[size_col], F.lit(0))).cast("long").alias("size")).where("size > 0")
    docs = materialize(docs)
    counts = {r.source: r["count"] for r in docs.groupBy("source").count().collect()}
    plan = [(k, source, round(target) // size, round(target) % size, -(-counts[source] // ORDERED_TOGETHER))
            for k, (source, size, target) in enumerate(shares) if size]
    kind = docs.schema["source"].dataType.simpleString()
    table = spark.createDataFrame(plan, f"k int, of {kind}, passes long, rest long, groups long")

    key = F.xxhash64(F.lit(seed), F.coalesce(F.col("id").cast("string"), F.lit("")), "source")
    docs = docs.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of"))).drop("of") \
        .withColumn("key", key).withColumn("group", F.pmod("key", "groups"))
    totals = docs.groupBy("k", "group").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    earlier = Window.partitionBy("k").orderBy("group")
    offsets = totals.select("k", "group", (F.sum("words").over(earlier) - F.col("words")).alias("words_before"),
                            (F.sum("n").over(earlier) - F.col("n")).alias("n_before"))
    inside = Window.partitionBy("k", "group").orderBy("key", "id")
    docs = docs.withColumns({
        "before": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
        "rank": F.row_number().over(inside) - 1}).join(offsets, ["k", "group"])
    room = F.col("rest") - F.col("before") - F.col("words_before")
    last = F.when(2 * room >= F.col("size"), F.col("size")).otherwise(0) if whole \
        else F.greatest(F.least(room, F.col("size")), F.lit(0))
    docs = materialize(docs.select("k", "id", "source", "size", "passes", last.cast("long").alias("last"),
                                   (F.col("rank") + F.col("n_before")).alias("rank")))

    partly = {r.k: r["count"] for r in docs.where("last > 0").groupBy("k").count().collect()}
    drawn = [passes * counts[source] + partly.get(k, 0) for k, source, passes, _, _ in plan]
    width = max(BLOCK_DRAWS, sum(drawn) // MAX_BLOCKS)
    quotas = split_quotas([-(-n // width) for n in drawn], shards, seed)
    dealt = spark.createDataFrame(
        [(k, counts[source], np.cumsum(quota).tolist()) for (k, source, *_), quota in zip(plan, quotas.T)],
        "k int, n long, upto array<long>")
    draws = docs.join(F.broadcast(dealt), "k").withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes")))) \
        .withColumn("words", F.when(F.col("pass") < F.col("passes"), F.col("size")).otherwise(F.col("last"))) \
        .where("words > 0")
    block = F.floor((F.col("pass") * F.col("n") + F.col("rank")) / width)
    return draws.withColumn("block", block).select(
        "id", "source", F.col("pass").cast("int").alias("pass"), "words",
        F.size(F.filter("upto", lambda end: end <= F.col("block"))).alias("shard"),
        F.xxhash64(F.lit(seed + 1), "pass", "rank", "k").alias("position"))
