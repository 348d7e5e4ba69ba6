"""Graph search against brute force on small sets of vectors."""

import itertools
from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from tablewash.llm import neighbours
from tablewash.tables import ensure_checkpoint_dir

SCHEMA = "vec_id long, embedding array<float>, score int, node string"


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    vectors[200:260] = vectors[200]  # copies of one vector
    df = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)], SCHEMA)
    odd = spark.createDataFrame([(5000, None, 1, "x"), (5020, [0.0] * 16, 1, "x"), (5040, [float("nan")] * 16, 1, "x"),
                                 (None, [1.0] * 16, 1, "x"), (5060, [None] * 16, 1, "x")], SCHEMA)
    df = df.union(odd)
    got = {}
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20))
    exact, hits = vectors.astype(np.float64), 0
    for q, found in got.items():
        scores = exact @ exact[q]
        scores[q] = -np.inf
        want = np.lexsort((np.arange(1500), -scores))[:10]
        hits += len(set(want.tolist()) & {v for v, _ in found})
        assert np.allclose([s for _, s in found], scores[[v for v, _ in found]], rtol=1e-12)
        assert found == sorted(found, key=lambda f: (-f[1], f[0])) and len(found) == 10
    assert hits >= 0.95 * 10 * len(got)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [0.5, 1.0], 1, ""), (2, [0.5, 1.0], 1, "")], SCHEMA)
    got = neighbours.nearest(df, df.where("vec_id = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert neighbours.nearest(df.where("false"), df).count() == 0


def test_recall_holds_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "KEPT", 4)
    monkeypatch.setattr(neighbours, "MORE_LINKS", 4)
    monkeypatch.setattr(neighbours, "WIDENED_FROM", 190)
    vectors = np.random.default_rng(8).normal(size=(3000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    df = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)], SCHEMA)
    hits = 0
    for q, group in itertools.groupby(neighbours.nearest(df, df.where("vec_id % 20 = 0")).orderBy("query_id").collect(),
                                      lambda r: r.query_id):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & {r.vec_id for r in group})
    assert hits >= 0.95 * 20 * 150


def test_many_parts_leave_nothing_on_disk(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SMALL_PART", 300, raising=False)
    vectors = np.random.default_rng(4).normal(size=(2000, 24)).astype(np.float32)
    vectors[100:140] = vectors[100]  # more copies of one vector than are asked for
    df = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)], SCHEMA)
    ensure_checkpoint_dir(spark)
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(folder.rglob("part-*"))
    found = neighbours.nearest(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert set(folder.rglob("part-*")) == before
    hits = 0
    for q, group in itertools.groupby(found, lambda r: r.query_id):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        near = [r.vec_id for r in group]
        hits += len(set(np.argsort(-scores, kind="stable")[:20].tolist()) & set(near))
        if q == 120:
            assert near == list(range(100, 120))
    assert hits >= 0.95 * 20 * 100
