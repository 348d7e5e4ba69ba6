"""Near-duplicate texts by consistent weighted sampling.

A text is a weighted set of five-word shingles: how often each occurs, times a
weight that is lower for shingles many documents share.  Improved consistent
weighted sampling draws shingles so that two texts agree in a draw with the
probability of their weighted Jaccard similarity.  Texts that agree in a whole
band of draws meet in a bucket.  There, texts that agree in enough of all draws
are compared on all their shingles, unless links already connect them.  Links
make up the classes.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablewash.operators.identity import connected_components
from tablewash.operators.lookup import lookup
from tablewash.tables import materialize

SHINGLE_WORDS = 5
SIMILAR = 0.8
BANDS, ROWS = 12, 4
#: Shingles are counted in this many counters, and those in a share of 1/COMMON of all documents weigh less.
COUNTERS, COMMON = 1 << 20, 256
#: Counters that are added up together.
PAGE = 1 << 12
RARE_WEIGHT = 1.5
POOL = 1 << 13
#: Draws in which two texts must agree to be compared; texts alike to SIMILAR miss this once in a million pairs.
MIN_AGREEING = 20
#: Texts of a bucket that one task holds at a time.
BLOCK = 2000


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of a text, ascending, and how often each occurs.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    words = np.fromiter(map(crc32, text.encode("utf-8", "surrogatepass").split()), np.uint64)
    n = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    mixed = np.full(n, len(words) if len(words) < SHINGLE_WORDS else SHINGLE_WORDS, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        mixed = (mixed ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed, return_counts=True)


class ShingleWeights:
    """Weights of shingles by the share of documents that hold them: 1 if all do, RARE_WEIGHT if few."""

    def __init__(self, counters: list[int], shares: list[float]):
        order = np.argsort(counters)
        self.counters = np.array(counters, np.int64)[order]
        self.weights = 1 - (RARE_WEIGHT - 1) * np.log(np.clip(np.array(shares, float)[order], 1 / COMMON, 1)) \
            / np.log(COMMON)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.counters):
            return np.full(len(hashes), RARE_WEIGHT)
        counter = (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)
        at = np.minimum(np.searchsorted(self.counters, counter), len(self.counters) - 1)
        return np.where(self.counters[at] == counter, self.weights[at], RARE_WEIGHT)


def count_shingles(df: DataFrame, text_col: str = "text") -> ShingleWeights:
    """Document frequency of the shingles that a share of 1/COMMON or more of all documents hold.

    Every task counts all its documents, and the counters of all tasks are added
    up page by page, so the result does not depend on how the table is split.
    """
    def count(batches):
        held, n = np.zeros(COUNTERS, np.int32), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held[np.unique(shingles(text)[0] & np.uint64(COUNTERS - 1))] += 1
                n += 1
        yield pa.record_batch([pa.array([-1]), pa.array([np.int32(n).tobytes()])], ["page", "held"])
        for page, part in enumerate(held.reshape(-1, PAGE)):
            if part.any():
                yield pa.record_batch([pa.array([page]), pa.array([part.tobytes()])], ["page", "held"])

    def add(batches):
        page, held = None, None
        for batch in batches:
            for at, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                if at != page:
                    if held is not None:
                        yield summed(page, held)
                    page, held = at, np.zeros(PAGE if at >= 0 else 1, np.int64)
                held += np.frombuffer(part.as_py(), np.int32)
        if held is not None:
            yield summed(page, held)

    def summed(page, held):
        at = np.flatnonzero(held >= (2 if page >= 0 else 0))
        return pa.record_batch([pa.array(at + page * PAGE, pa.int64()), pa.array(held[at], pa.int64())], ["counter", "n"])

    texts = df.select(df[text_col].cast("string").alias("text")).where("text is not null")
    pages = texts.mapInArrow(count, "page long, held binary").repartition("page").sortWithinPartitions("page")
    totals = materialize(pages.mapInArrow(add, "counter long, n long"))
    total = sum(r.n for r in totals.where("counter < 0").collect())
    common = totals.where((F.col("counter") >= 0) & (F.col("n") * COMMON >= total)).toPandas()
    return ShingleWeights(common["counter"].tolist(), (common["n"] / max(total, 1)).tolist())


@lru_cache(1)
def _draws() -> tuple[np.ndarray, ...]:
    """Fixed random numbers of the sampler, one row per pool entry: r, 1/r, beta and ln c."""
    rng = np.random.default_rng(11)
    shape = (POOL, BANDS * ROWS)
    r, c = (rng.gamma(2, 1, shape).astype(np.float32) for _ in range(2))
    return r, 1 / r, rng.random(shape, np.float32), np.log(c)


def draw(hashes: np.ndarray, times: np.ndarray, weights: ShingleWeights) -> np.ndarray:
    """The shingles that consistent weighted sampling draws, one 64-bit number per draw.

    For a shingle of weight w every draw has numbers r, c, beta of its own:
    t = floor(ln w / r + beta), and the shingle with the least
    c / exp(r (t - beta) + r) is drawn together with its t.
    """
    level = np.log(times * weights.of(hashes)).astype(np.float32)[:, None]
    pool = (hashes >> np.uint64(40)) & np.uint64(POOL - 1)
    best = np.full(BANDS * ROWS, np.inf, np.float32)
    drawn = np.zeros(BANDS * ROWS, np.uint64)
    column = np.arange(BANDS * ROWS)
    for i in range(0, len(hashes), 4096):  # bounds the memory for very long texts
        r, inverse, beta, log_c = (table[pool[i:i + 4096]] for table in _draws())
        t = np.floor(level[i:i + 4096] * inverse + beta)
        value = log_c - r * (t - beta + 1)
        at = value.argmin(0)
        least = value[at, column]
        better = least < best
        best[better] = least[better]
        found = hashes[i:i + 4096][at] ^ t[at, column].astype(np.int64).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        drawn[better] = found[better]
    return drawn


def band_keys(drawn: np.ndarray) -> list[int]:
    """One 64-bit key per band; texts agree in a band if they draw the same ROWS shingles there."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in drawn.reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64).tolist()


def similarity(a: tuple, b: tuple, weights: ShingleWeights) -> float:
    """Weighted Jaccard similarity of two shingle sets, or the plain one if that is higher."""
    (ha, na), (hb, nb) = a, b
    if not len(ha) or not len(hb):
        return float(len(ha) == len(hb))
    common, ia, ib = np.intersect1d(ha, hb, assume_unique=True, return_indices=True)
    wa, wb = na * weights.of(ha), nb * weights.of(hb)
    least = np.minimum(wa[ia], wb[ib]).sum()
    return float(max(least / (wa.sum() + wb.sum() - least), len(common) / (len(ha) + len(hb) - len(common))))


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Every text of every bucket that holds several: ``key``, ``digest``, ``draws``, ``n`` texts in it.

    Near-duplicates often meet in many buckets; of buckets that hold the same
    texts only one is used.
    """
    banded = texts.select("digest", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("digest")).alias("x"),
                                        F.bit_xor(F.xxhash64(F.lit(1), "digest")).alias("y")).where("n > 1")
    buckets = materialize(buckets.groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key", "n"))
    chosen = lookup(banded, buckets.withColumn("rows", F.col("n")), ["key"], "rows")
    return materialize(chosen.join(texts.select("digest", "draws", "holder"), "digest"))


def _shingle_sets(source: DataFrame, members: DataFrame) -> DataFrame:
    """``digest`` and ``shingles``, the 32-bit hashes of all shingles, of the texts that ``members`` lists."""
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([np.repeat(*shingles(t.as_py())).astype(np.uint32).tobytes() for t in texts], pa.binary())

    wanted = members.select(F.col("digest").alias("wanted"), "holder").distinct()
    held = source.where("text is not null").select("id", F.unhex(F.md5("text")).alias("digest"), "text") \
        .join(wanted, F.col("id").eqNullSafe(F.col("holder")) & (F.col("digest") == F.col("wanted")))
    return materialize(held.select("digest", packed("text").alias("shingles")))


def _links(rows: DataFrame, weights: ShingleWeights) -> DataFrame:
    """Links between the texts of each group, as far as needed to connect all that are alike.

    ``rows`` has a ``group``, whether a text is ``held`` for comparison with all
    that follow it, its ``digest``, ``root`` (texts of one root are connected
    already), ``draws`` and ``shingles``.
    """
    def unpack(shingles_):
        return np.unique(np.frombuffer(shingles_, np.uint32).astype(np.uint64), return_counts=True)

    def compare(batches):
        group, held, n, draws, parent, found = None, [], 0, None, {}, []

        def root(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for batch in batches:
            for row in batch.to_pylist():
                if row["group"] != group:
                    group, held, n, parent = row["group"], [], 0, {}
                    draws = np.zeros((16, BANDS * ROWS), np.uint32)
                own, counted = np.frombuffer(row["draws"], np.uint32), None
                agreeing = (draws[:n] == own).sum(1)
                near = np.flatnonzero(agreeing >= MIN_AGREEING)
                for i in near[np.argsort(-agreeing[near], kind="stable")].tolist():
                    if root(held[i][1]) != root(row["root"]):
                        counted = counted or unpack(row["shingles"])
                        if similarity(counted, unpack(held[i][2]), weights) >= SIMILAR:
                            parent[root(held[i][1])] = root(row["root"])
                            found.append((row["digest"], held[i][0]))
                if row["held"]:
                    if n == len(draws):
                        draws = np.concatenate([draws, np.zeros_like(draws)])
                    draws[n] = own
                    held.append((row["digest"], row["root"], row["shingles"]))
                    n += 1
            yield pa.record_batch([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.binary())],
                                  ["a", "b"])
            found = []

    groups = rows.select("group", "held", "digest", "root", "draws", "shingles") \
        .repartition("group").sortWithinPartitions("group", F.desc("held"))
    return groups.mapInArrow(compare, "a binary, b binary")


def link_texts(members: DataFrame, sets: DataFrame, weights: ShingleWeights) -> DataFrame:
    """Links that connect all alike texts that share a bucket.

    A bucket of over BLOCK texts is dealt out in blocks, and each is compared
    with the first block; that connects a large group of copies.  Texts not
    connected to most of their bucket are then compared with all of it, block
    by block.  Only buckets of very many unlike texts need more than a few
    copies of a text.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    full = members.join(sets, "digest").withColumn("blocks", blocks) \
        .withColumn("block", F.pmod(F.xxhash64("digest", "key"), F.col("blocks")).cast("int"))
    first = full.withColumns({
        "held": F.col("block") == 0, "root": F.col("digest"),
        "to": F.explode(F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block")))})
    links = materialize(_links(first.withColumn("group", F.struct("key", "to")), weights))
    large = members.where(F.col("n") > BLOCK)
    if large.isEmpty():
        return links

    roots = connected_components(links)
    rooted = materialize(full.where(F.col("n") > BLOCK).join(roots.withColumnRenamed("node", "digest"), "digest", "left")
                         .withColumn("root", F.coalesce("root", "digest")))
    most = rooted.groupBy("key", "root").agg(F.count("*").alias("size")).groupBy("key") \
        .agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.sum("size").alias("size"), F.max("size").alias("main_size"))
    parted = lookup(rooted, materialize(most.withColumn("rows", F.col("size"))), ["key"], "rows") \
        .withColumn("parts", F.ceil((F.col("size") - F.col("main_size")) / BLOCK).cast("int")).where("parts > 0")
    part = F.pmod(F.xxhash64("key", "digest", F.lit(1)), F.col("parts")).cast("int")
    left = parted.where("root != main").withColumn("part", part).withColumn("to", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    right = parted.withColumn("to", F.col("block")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rest = left.withColumn("held", F.lit(True)).unionByName(right.withColumn("held", F.lit(False)), allowMissingColumns=True)
    return links.unionByName(materialize(_links(rest.withColumn("group", F.struct("key", "part", "to")), weights)))


def near_duplicate_classes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of near-duplicates of every row of ``df``.

    Texts are linked if SIMILAR or more of their shingles agree, and classes
    are what links connect.  Returns one row per input row: ``id``,
    ``digest`` (MD5 of the text), ``class_id``, the smallest id of the class,
    and ``first``, true for the rows that hold its first text.  A null text is
    a class of its own; texts without words are near-duplicates of equal texts
    only.  Repeated ids are rows like any other, and null ids come last.
    """
    source = df.select(df[id_col].alias("id"), df[text_col].cast("string").alias("text"))
    weights = count_shingles(source)
    kind = source.schema["id"].dataType.simpleString()

    def sign(batches):
        for batch in batches:
            digests, bands, draws = [], [], []
            for text in batch.column(1).to_pylist():
                digests.append(None if text is None else hashlib.md5(text.encode()).digest())
                hashes, times = shingles(text or "")
                drawn = draw(hashes, times, weights) if len(hashes) else None
                bands.append([] if drawn is None else band_keys(drawn))
                draws.append(None if drawn is None else (drawn ^ (drawn >> np.uint64(32))).astype(np.uint32).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                                   pa.array(draws, pa.binary())], ["id", "digest", "bands", "draws"])

    rows = materialize(source.mapInArrow(sign, f"id {kind}, digest binary, bands array<long>, draws binary"))
    order = F.struct(F.col("id").isNull().alias("last"), "id", "digest")
    texts = materialize(rows.where("digest is not null").groupBy("digest")
                        .agg(F.min("id").alias("holder"), F.min(order).alias("head"), F.count("*").alias("copies"),
                             F.first("bands").alias("bands"), F.first("draws").alias("draws")))
    members = _shared_buckets(texts)
    links = link_texts(members, _shingle_sets(source, members), weights)

    roots = materialize(connected_components(links))
    heads = texts.select("digest", "head", "copies")
    rooted = materialize(heads.join(roots.withColumnRenamed("node", "digest"), "digest", "left")
                         .withColumn("root", F.coalesce("root", "digest")))
    shared = materialize(rooted.groupBy("root").agg(F.min("head").alias("first_head"), F.count("*").alias("n")))
    classed = materialize(lookup(rooted.select("digest", "root", "copies"), shared, ["root"], "n").drop("root"))
    found = lookup(rows.where("digest is not null").select("id", "digest"), classed, ["digest"], "copies")
    head = F.col("first_head")
    return found.select("id", "digest", head["id"].alias("class_id"),
                        (F.col("id").eqNullSafe(head["id"]) & (F.col("digest") == head["digest"])).alias("first")) \
        .union(rows.where("digest is null").select("id", "digest", F.col("id").alias("class_id"), F.lit(True)))
