"""Mixing sources: targets, quotas and draws."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewash.llm import jobs, mixing
from tests.conftest import data_root


def test_targets_share_by_weight_up_to_the_limit():
    assert mixing.source_targets([100, 100, 100], [5, 2, 1]).tolist() == [187.5, 75, 37.5]
    capped = mixing.source_targets([10, 500, 490], [5, 2, 1])
    assert capped.tolist() == pytest.approx([30, 970 * 2 / 3, 970 / 3])
    assert mixing.source_targets([0, 0], [1, 2]).tolist() == [0, 0]
    assert mixing.source_targets([0, 7], [1, 2]).tolist() == [0, 7]
    assert mixing.source_targets([], []).tolist() == []


def test_quotas_deal_out_every_block():
    quotas = mixing.split_quotas([1000, 50, 0, 3], 7, seed=3)
    assert quotas.sum(0).tolist() == [1000, 50, 0, 3]
    assert np.ptp(quotas.sum(1)) <= 1 and (quotas >= 0).all()
    assert mixing.split_quotas([], 3).shape == (3, 0)


def rows(spark, data):
    return spark.createDataFrame([(*r, 1, "k", 2) for r in data],
                                 "doc_id long, source string, size long, passes int, k string, rank int")


@pytest.mark.parametrize("whole", [False, True])
def test_draws_meet_targets_with_disjoint_shards(spark, monkeypatch, whole):
    monkeypatch.setattr(mixing, "ORDERED_TOGETHER", 10)
    data = [(i, ["a", "b", None][i % 3 if i > 90 else 0], i % 17) for i in range(400)]
    df = rows(spark, data)
    shares = mixing.source_shares(df, [5, 2, 1])
    draws = mixing.mix_sources(df, shares, shards=5, whole=whole).collect()
    again = mixing.mix_sources(df.repartition(3), shares, shards=5, whole=whole).collect()
    assert Counter(draws) == Counter(again)
    taken, by_doc = Counter(), defaultdict(list)
    for d in draws:
        taken[d.source] += d.words
        by_doc[d.id].append(d)
    for source, _, target in shares:
        assert abs(taken[source] - target) <= (9 if whole else 0.5)
    sizes = {i: n for i, _, n in data}
    for i, ds in by_doc.items():
        assert len({d["pass"] for d in ds}) == len(ds) <= 3
        assert not whole or all(d.words == sizes[i] for d in ds)
    assert {d.shard for d in draws} == set(range(5))


def test_odd_rows_and_empty_tables(spark):
    df = rows(spark, [(1, "a", 5), (1, "a", 5), (None, "a", 4), (2, None, None), (3, None, 0), (4, "b", 100_000)])
    shares = mixing.source_shares(df, [1])
    assert [s[:2] for s in shares] == [("a", 14), ("b", 100_000), (None, 0)]
    draws = mixing.mix_sources(df, shares).collect()
    assert {d.id for d in draws} == {1, None, 4}
    assert sum(d.words for d in draws if d.source == "a") == 42
    assert mixing.mix_sources(df.where("false"), []).count() == 0


def test_documents_meet_their_targets(spark):
    got = jobs.mix_document_sources(spark, os.path.join(data_root(), "odd")).collect()
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    assert all(abs(taken[r.source] - r.target) <= 1 for r in got)
    assert sum(t for _, t in {(r.source, r.target) for r in got}) == pytest.approx(sum(r["size"] for r in got))
