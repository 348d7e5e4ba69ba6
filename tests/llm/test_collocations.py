"""Collocations against plain counts of all word sequences."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewash.llm import collocations as co
from tests.conftest import data_root
from tests.llm.data import DOCUMENTS

FIELDS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_counts(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return counts


def plain_version(rows, top):
    result = []
    for lang, f in plain_counts(rows).items():
        n = sum(v for p, v in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 2 * b >= a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in frequent.items()):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return Counter(result)


def table(spark, rows):
    return spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, n int")


def found(df):
    return Counter(map(tuple, df.select(*FIELDS).collect()))


def made_up_rows(seed, n=300):
    rnd = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "city", "Ünder", "under", "\x1c", "a\u00a0b", "漢字", "x" * 50]
    sep = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " new york city "]
    return [(rnd.choice(["en", "en", "de", None]),
             "".join(rnd.choice(words) + rnd.choice(sep) for _ in range(rnd.randrange(60)))) for _ in range(n)]


@pytest.mark.parametrize("shard_words,pending", [(1 << 21, 1 << 18), (50, 10)])
def test_made_up_texts(spark, monkeypatch, shard_words, pending):
    monkeypatch.setattr(co, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(co, "PENDING", pending)
    rows = made_up_rows(3) + [(None, t) for _, t in DOCUMENTS]
    want = plain_version(rows, 40)
    assert found(co.find_collocations(table(spark, rows), 40)) == want
    assert len(want) > 60


def test_no_rows_and_no_frequent_phrases(spark):
    for rows in ([], [("en", None), (None, ""), ("de", "only once here")]):
        assert co.find_collocations(table(spark, rows), 5).count() == 0


def test_products_beyond_64_bits(spark):
    big = 3 * 10 ** 12
    counts = spark.createDataFrame([("en", None, 0, 2 * big), ("en", "a", 1, big), ("en", "b", 1, big + 7), ("en", "a b", 2, big - 1)],
                                   "lang string, phrase string, length int, n long")
    assert found(co.collocations(counts, 5)) == Counter(
        [("en", 1, "a b", big - 1, big, big + 7, 2 * big, 10 ** 6 * (big - 1) ** 2 // (big * (big + 7)))])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables(spark, folder):
    docs = spark.read.parquet(os.path.join(data_root(), folder, "documents.parquet"))
    assert found(co.find_collocations(docs, 100)) == plain_version([(r.lang, r.text) for r in docs.collect()], 100)


def test_waiting_automata_stay_as_small_as_they_came():
    automaton = co.Automaton.of_shard([b".", b"a", b"b", b"c"], np.tile(np.array([1, 2, 3, 1, 0]), 50))
    union = co.Union()
    for _, words, levels, sizes in automaton.slices(1):
        union.add(words, levels, sizes)
        held = sum(values.nbytes for level in union.waiting[0] for values in level)
        assert held == len(levels)
    assert {p: n for p, _, n in union.frequent(50)} == {
        b"a": 100, b"b": 50, b"c": 50, b"a b": 50, b"b c": 50, b"c a": 50, b"a b c": 50, b"b c a": 50, None: 200}
