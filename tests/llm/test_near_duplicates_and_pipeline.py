"""Near-duplicate classes against brute force, and the pipeline from documents to tokens."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewash.llm import near_duplicates as nd
from tests.conftest import data_root
from tests.llm.data import DOCUMENTS, documents


def family(seed, copies, words=200, edits=4):
    """A made-up text and copies of it with a few words exchanged."""
    rnd = random.Random(seed)
    base = [f"w{rnd.randrange(5000)}" for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(rnd.randrange(edits + 1)):
            text[rnd.randrange(words)] = f"x{rnd.randrange(10 ** 6)}"
        yield " ".join(text)


def brute_classes(rows):
    """Smallest id of the component of every row, comparing all pairs by plain Jaccard similarity."""
    def grams(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}

    sets = [(i, grams(t)) for i, t in rows]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if len(a & b) >= 0.8 * len(a | b):
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    return {i: root(i) for i, _ in sets}


def test_classes_equal_brute_force(spark):
    texts = [t for seed in range(40) for t in family(seed, 1 + seed % 4)] + list(family(99, 60, edits=3))
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    got = nd.near_duplicate_classes(documents(spark, rows))
    assert {r.id: r.class_id for r in got.collect()} == brute_classes(rows)


@pytest.mark.parametrize("block", [2000, 7])
def test_every_pair_in_a_bucket_is_compared(spark, monkeypatch, block):
    """Made-up texts that share a long passage, every second one with a near copy, all in one bucket."""
    monkeypatch.setattr(nd, "band_keys", lambda drawn: [1])
    monkeypatch.setattr(nd, "BLOCK", block)
    passage = " ".join(f"p{i}" for i in range(120))
    texts = [f"{passage} {t}" for seed in range(20) for t in family(seed, 1 + seed % 2, words=60, edits=2)]
    rows = list(enumerate(texts))
    got = nd.near_duplicate_classes(documents(spark, rows))
    want = brute_classes(rows)
    assert len(set(want.values())) == 20
    assert {r.id: r.class_id for r in got.collect()} == want


def test_classes_of_odd_rows(spark):
    got = nd.near_duplicate_classes(documents(spark, DOCUMENTS)).collect()
    assert len(got) == len(DOCUMENTS)
    assert Counter((r.id, r.class_id) for r in got) == Counter(
        [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (7, 1), (None, None)])
    assert nd.near_duplicate_classes(documents(spark, [])).count() == 0


def test_draws_agree_as_often_as_texts_are_alike():
    weights = nd.ShingleWeights([], [])
    agreed, expected = [], []
    for seed in range(150):
        a, b = family(seed, 2, words=300, edits=20)
        keys = [nd.band_keys(nd.draw(*nd.shingles(t), weights)) for t in (a, b)]
        agreed.append(np.mean([x == y for x, y in zip(*keys)]))
        expected.append(nd.similarity(nd.shingles(a), nd.shingles(b), weights) ** nd.ROWS)
    assert np.mean(agreed) == pytest.approx(np.mean(expected), abs=0.04)


def test_common_shingles_weigh_less(spark):
    shared = "all rights reserved by the owner of this site"
    docs = documents(spark, [(i, f"{shared} {i} a{i} b{i} c{i} d{i} e{i}") for i in range(400)])
    weights = nd.count_shingles(docs)
    assert weights.of(nd.shingles(shared)[0]).max() < 1.05
    assert weights.of(nd.shingles("a1 b1 c1 d1 e1")[0]).tolist() == [nd.RARE_WEIGHT]


def test_shingle_weights_do_not_depend_on_the_split(spark):
    shared = "all rights reserved by the owner of this site"
    docs = documents(spark, [(i, f"{shared} {i} a{i} b{i} c{i} d{i} e{i}") for i in range(12)])
    one, many = (nd.count_shingles(d) for d in (docs.coalesce(1), docs.repartitionByRange(12, "doc_id")))
    assert one.of(nd.shingles(shared)[0]).tolist() == many.of(nd.shingles(shared)[0]).tolist() == [1] * 5


def test_stages_keep_columns_and_take_effect(spark):
    data_dir = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(data_dir + "/documents.parquet") \
        .withColumns({"id": F.lit("x"), "digest": F.lit(1), "kept": F.lit(None).cast("string")})
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir).cache()
        assert result.columns == docs.columns, name
        counts.append(result.count())
        docs = result
    assert counts[0] >= counts[1] > counts[2] > counts[3]


def test_stages_take_empty_tables(spark):
    data_dir = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(data_dir + "/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).count() == 0, name
