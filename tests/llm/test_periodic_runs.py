"""Runs against a plain search over every period."""

import random

from pyspark.sql import functions as F

from tablewash.llm import periodic_runs as pr
from tests.llm.data import DOCUMENTS, documents


def plain_runs(words):
    """Every maximal stretch of every period, without those that have a shorter period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                stretch = words[start:start + length]
                if length >= max(24, 3 * period) and not any(
                        stretch[q:] == stretch[:-q] for q in range(1, period)):
                    found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(rnd):
    """Words with repeats of many periods, some broken or inside each other."""
    words, few = [], rnd.choice([2, 3, 50, 10 ** 6])
    for _ in range(rnd.randrange(6)):
        part = [f"w{rnd.randrange(few)}" for _ in range(rnd.choice([1, 2, 3, 7, 8, 9, 10, 13, 14, 20, 33, 70]))]
        if rnd.random() < 0.3:
            part = part * rnd.randrange(1, 4) + part[:2]
        words += part * rnd.randrange(1, 6) + part[:rnd.randrange(len(part))]
        if words and rnd.random() < 0.2:
            words[rnd.randrange(len(words))] = "odd"
    return words


def test_runs_equal_a_search_over_every_period():
    rnd = random.Random(5)
    texts = [made_up_text(rnd) for _ in range(600)] + [[], ["a"], ["a"] * 23, ["a"] * 24, list("ab") * 300]
    texts += [[rnd.choice("ab") for _ in range(400)] for _ in range(20)]
    got = pr.find_runs(texts)
    assert got == [plain_runs(t) for t in texts]
    assert sum(len(r) > 1 for r in got) > 50 and max(p for r in got for _, _, p in r) > 100


def test_long_period_in_a_long_text():
    rnd = random.Random(1)
    before, part = ([str(rnd.random()) for _ in range(n)] for n in (12_345, 40_000))
    assert pr.find_runs([["x"], before + part * 4 + part[:17], ["y"] * 30]) == [[], [(12_345, 160_017, 40_000)], [(0, 30, 1)]]


def test_column_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(pr, "BLOCK_WORDS", 10)
    rows = [*DOCUMENTS, (20, "so it\tgoes\n" * 9 + "on"), (21, "   " * 30)]
    got = documents(spark, rows).select("doc_id", "text", pr.periodic_runs(F.col("text")).alias("found")).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (r.text or "").encode().split()
        runs = [tuple(x) for x in r.found.runs]
        assert r.found.n_words == len(words)
        if len(words) < 1000:
            assert runs == plain_runs(words)
        assert r.found.collapsed.encode().split() == pr.collapse(words, runs)
    assert {r.doc_id: r.found.collapsed for r in got}[20] == "so it goes on"
    assert {r.found.collapsed for r in got if r.doc_id == 7 and r.text.startswith("long")} == {"long text"}
    assert documents(spark, []).select(pr.periodic_runs(F.col("text"))).count() == 0
