"""Approximate nearest neighbours by inner product over neighbour graphs.

The vectors are dealt out to parts by hash, and every part gets a graph of its
own.  NN-descent starts from rough neighbours and improves them round by round
with the neighbours of neighbours, since they are likely to be neighbours too.
A search walks a part's graph greedily from a few entry vectors, always on to
the neighbours of the best vectors found so far, and the best of all parts
count.  Vectors are shuffled twice, whatever the number of links and rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: Neighbours kept per vector of a part of WIDENED_FROM vectors or fewer.  The number grows with this power of the
#: part's size, as a graph of fixed width loses more true neighbours the larger it is.
KEPT, WIDENED_FROM, WIDENING = 24, 10_000, 0.43
#: Links that lead to a vector and are followed backwards, besides as many as are kept.
MORE_LINKS = 0
#: NN-descent ends after so many rounds, or when a round changes less than this share of the neighbours.
DESCENT_ROUNDS, FEW_CHANGES = 2, 0.1
#: Vectors of a part.  A table gets up to MANY_PARTS small parts, then larger ones, then more of them.
SMALL_PART, MANY_PARTS, LARGE_PART = 10_000, 24, 100_000
#: A search remembers at least BEAM vectors, and more until so many of the true neighbours of TRIED queries are found.
BEAM, RECALL, TRIED = 64, 0.96, 64
#: Vectors that a search moves on from at once.
STEP = 32
ENTRIES = 256
BLOCK = 256
CODES = 3


def usable_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` (floats if they are such, else doubles) of the rows that can be compared.

    Left out are null ids and vectors, and vectors that are zero or hold a null
    or non-finite component.
    """
    vector = df[vector_col]
    if dict(df.dtypes)[vector_col] != "array<float>":
        vector = vector.cast("array<double>")
    rows = df.select(df[id_col].alias("id"), vector.alias("vector")).where("id is not null and vector is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def kept_neighbours(n: int) -> int:
    """Neighbours to keep per vector in a graph of ``n`` vectors."""
    return math.ceil(KEPT * max(n / WIDENED_FROM, 1) ** WIDENING)


def number_of_parts(n: int) -> int:
    """Parts to deal ``n`` vectors out to."""
    return max(min(math.ceil(n / SMALL_PART), MANY_PARTS), math.ceil(n / LARGE_PART), 1)


def _best(scores: np.ndarray, n: int, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``n`` highest scores of every row, in any order, and what the other arrays hold in their places."""
    if n >= scores.shape[1]:
        return scores, *others
    at = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    return tuple(np.take_along_axis(a, at, 1) for a in (scores, *others))


def _compared(wanted: np.ndarray, vectors: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the vectors marked for every wanted one, and their inner products; rows are filled up with -inf."""
    row, other = np.divmod(np.flatnonzero(marks), len(vectors))
    ends = np.searchsorted(row, np.arange(len(wanted) + 1))
    width = np.diff(ends).max(initial=0)
    near, scores = np.zeros((len(wanted), width), np.int32), np.full((len(wanted), width), -np.inf, np.float32)
    for i, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
        near[i, :end - start] = other[start:end]
        scores[i, :end - start] = vectors[other[start:end]] @ wanted[i]
    return near, scores


def _backwards(near: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` best vectors that name each one as a neighbour, filled up with the vector itself."""
    to, origin = near.ravel(), np.repeat(np.arange(len(near), dtype=np.int32), near.shape[1])
    order = np.lexsort((-scores.ravel(), to))
    to, origin = to[order], origin[order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    links = np.repeat(np.arange(len(near), dtype=np.int32)[:, None], n, 1)
    links[to[place < n], place[place < n]] = origin[place < n]
    return links


def neighbour_graph(vectors: np.ndarray, kept: int, more_links: int = 0) -> np.ndarray:
    """Links of every vector: about its ``kept`` nearest ones, and the nearest of those it is a neighbour of.

    Vectors next to each other in the order of a code, whose leading bits agree
    for similar vectors, are the first neighbours.
    """
    n, rng = len(vectors), np.random.default_rng(3)
    kept = min(kept, n - 1, BLOCK - 1)
    near, scores = np.zeros((n, 0), np.int32), np.zeros((n, 0), np.float32)
    for _ in range(CODES):
        bits = vectors @ rng.normal(size=(vectors.shape[1], 16)).astype(np.float32) > 0
        order = np.argsort(bits @ (1 << np.arange(16)), kind="stable").astype(np.int32)
        more, found = np.zeros((n, kept), np.int32), np.zeros((n, kept), np.float32)
        for i in range(0, n, BLOCK):
            block = order[max(min(i, n - BLOCK), 0):i + BLOCK]
            products = vectors[block] @ vectors[block].T
            np.fill_diagonal(products, -np.inf)
            found[block], more[block] = _best(products, kept, np.broadcast_to(block, products.shape))
        known = (more[:, :, None] == near[:, None, :]).any(2)
        found[known] = -np.inf
        scores, near = _best(np.hstack([scores, found]), kept, np.hstack([near, more]))
    for _ in range(DESCENT_ROUNDS):
        links, changes = np.hstack([near, _backwards(near, scores, kept)]), 0
        old, lines = near.copy(), max(2 ** 22 // n, 1)
        for i in range(0, n, lines):
            at = np.arange(i, min(i + lines, n))
            marks, row = np.zeros((len(at), n), bool), np.arange(len(at))[:, None]
            marks[row, links[old[at]].reshape(len(at), -1)] = True
            marks[row, old[at]] = marks[row, at[:, None]] = False
            more, found = _compared(vectors[at], vectors, marks)
            changes += np.minimum((found > scores[at].min(1, keepdims=True)).sum(1), kept).sum()
            scores[at], near[at] = _best(np.hstack([scores[at], found]), kept, np.hstack([near[at], more]))
        if changes < FEW_CHANGES * near.size:
            break
    return np.hstack([near, _backwards(near, scores, kept + more_links)])


def search_graph(vectors: np.ndarray, links: np.ndarray, asked: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and numbers of up to ``beam`` vectors near every asked one, found by a greedy search.

    It ends when every search has moved on from all of the best vectors it remembers.
    """
    n, found = len(vectors), []
    entries = np.linspace(0, n - 1, min(ENTRIES, n)).astype(np.int32)
    lines = max(2 ** 22 // n, 1)
    for i in range(0, len(asked), lines):
        wanted = asked[i:i + lines]
        seen = np.zeros((len(wanted), n), bool)
        seen[:, entries] = True
        near = np.broadcast_to(entries, (len(wanted), len(entries)))
        scores, near, ahead = _best(wanted @ vectors[entries].T, beam, near, np.ones(near.shape, bool))
        while ahead.any():
            step = np.argpartition(np.where(ahead, -scores, np.inf), min(STEP, near.shape[1]) - 1, axis=1)[:, :STEP]
            row, column = np.nonzero(np.take_along_axis(ahead, step, 1))
            column = step[row, column]
            ahead[row, column] = False
            marks = np.zeros(seen.shape, bool)
            marks[row[:, None], links[near[row, column]]] = True
            more, products = _compared(wanted, vectors, marks & ~seen)
            seen |= marks
            scores, near, ahead = _best(np.hstack([scores, products]), beam, np.hstack([near, more]),
                                        np.hstack([ahead, np.isfinite(products)]))
        found.append((scores, near))
    width = min(beam, min(s.shape[1] for s, _ in found))
    return tuple(np.vstack(part) for part in zip(*[_best(s, width, a) for s, a in found]))


def _wide_enough(vectors: np.ndarray, links: np.ndarray, asked: np.ndarray, n: int) -> int:
    """Vectors a search must remember for the ``n`` nearest, as the first asked ones find by looking at all vectors."""
    beam, tried = max(BEAM, 2 * n), asked[:TRIED]
    n = min(n, len(vectors))
    least = -np.partition(-(tried @ vectors.T), n - 1, axis=1)[:, n - 1] - 1e-6
    while beam < len(vectors):
        found = search_graph(vectors, links, tried, beam)[0]
        if np.minimum((found >= least[:, None]).sum(1), n).mean() >= RECALL * n:
            break
        beam = beam * 3 // 2
    return beam


class _Part:
    """The vectors of a part, equal ones once, with their graph."""

    def __init__(self, ids: np.ndarray, nodes: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, nodes))
        self.ids, nodes = ids[order], nodes[order]
        self.start = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        self.copies = np.diff(np.append(self.start, len(nodes)))
        self.exact = vectors[order[self.start]].astype(np.float64)
        squares = (self.exact ** 2).sum(1)
        longest = squares.max()
        # one more component gives all vectors one length, so that the largest inner product is the nearest
        whole = np.column_stack([self.exact, np.sqrt(longest - squares)]) / np.sqrt(longest)
        self.vectors = whole.astype(np.float32)
        self.links = neighbour_graph(self.vectors, kept_neighbours(len(whole)), MORE_LINKS)
        self.beam = None

    def nearest(self, queries: np.ndarray, asked: np.ndarray, k: int, share: int) -> pa.RecordBatch:
        """The best ``k`` rows for every query among the copies of the ``share`` nearest vectors."""
        asked = asked.astype(np.float64)
        wanted = np.column_stack([asked / np.sqrt((asked ** 2).sum(1, keepdims=True)), np.zeros(len(asked))]).astype(np.float32)
        if self.beam is None:
            self.beam = _wide_enough(self.vectors, self.links, wanted, share)
        scores, near = search_graph(self.vectors, self.links, wanted, self.beam)
        scores, near = _best(scores, share, near)
        row, column = np.nonzero(np.isfinite(scores))
        node = near[row, column]
        exact = np.einsum("ij,ij->i", self.exact[node], asked[row])
        copies = self.copies[node]
        place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        row, exact, ids = np.repeat(row, copies), np.repeat(exact, copies), self.ids[np.repeat(self.start[node], copies) + place]
        other = ids != queries[row]
        row, exact, ids = row[other], exact[other], ids[other]
        order = np.lexsort((ids, -exact, row))
        row, exact, ids = row[order], exact[order], ids[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        return pa.record_batch([pa.array(queries[row[first]]), pa.array(ids[first]), pa.array(exact[first])],
                               ["query_id", "vec_id", "score"])


def nearest(df: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``df`` with the largest inner product with each query.

    Both tables have the same columns and all vectors one length; a query never
    finds the row with its own id.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, which is exact for the rows found; equal scores
    rank by id.  Equal vectors are one node of a graph, so any number of copies
    is found through it.  Rows that ``usable_vectors`` leaves out take no part;
    of repeated ids with different vectors each is a row.
    """
    parts = number_of_parts(df.count())
    mean = (k + 1) / parts
    share = min(k + 1, math.ceil(mean + 6 * math.sqrt(mean)) + 2)  # a part hardly ever holds more of the nearest vectors

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = [], None
        for batch in batches:
            asks, node, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            vectors = batch.column(3).flatten().to_numpy().reshape(len(ids), -1)
            if not asks.all():
                held.append((ids[~asks], node[~asks], vectors[~asks]))
            if held and asks.any():
                part = part or _Part(*map(np.concatenate, zip(*held)))
                yield part.nearest(ids[asks], vectors[asks], k, share)

    node = F.xxhash64("vector")
    copies = Window.partitionBy("node").orderBy("id")
    rows = usable_vectors(df, id_col, vector_col).withColumn("node", node).withColumn("copy", F.row_number().over(copies)) \
        .where(F.col("copy") <= k + 1).select(F.pmod("node", F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("asks"),
                                              "node", F.col("id").cast("long").alias("id"), "vector")
    asked = usable_vectors(queries, id_col, vector_col).dropDuplicates(["id"]) \
        .select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"),
                F.lit(0).cast("long").alias("node"), F.col("id").cast("long").alias("id"), "vector")
    found = rows.union(asked).repartitionById(parts, "part").sortWithinPartitions("asks", "node", "id") \
        .select("asks", "node", "id", "vector").mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
