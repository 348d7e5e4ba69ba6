"""Dropping shared lines against a plain Python version."""

import os
import re
from collections import Counter, defaultdict

import pytest

from tablewash.llm import line_dedup
from tests.conftest import data_root
from tests.llm.data import DOCUMENTS, documents


def plain_version(rows):
    """Kept text, lines and dropped lines of every (id, text)."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append((i is None, i or 0))
    result = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2
                or min(holders[key(x)]) == (i is None, i or 0)]
        result.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(result)


def kept_lines(df):
    return Counter(map(tuple, df.select("row.doc_id", "kept", "n_lines", "n_dropped").collect()))


ODD = [*DOCUMENTS, (10, "Shared line one\nown\n\tSHARED line ONE \r\nlast"), (11, "shared line one"),
       (12, "short\nSHARED LINE ONE\n\n"), (13, "short\nÀ LA CARTE menu\n"), (14, "à la carte menu\nÀ la carte menu"),
       (14, "shared line one\nunlike its namesake"), (None, "shared line one"), (15, "\n".join(["twice in one text"] * 2)),
       (16, "nine char\n" * 3), (17, "nine char"), (18, "\n" * 50 + "x" * 10 + "\n"), (19, "x" * 10)]


def test_odd_rows(spark):
    assert kept_lines(line_dedup.drop_shared_lines(documents(spark, ODD))) == plain_version(ODD)
    assert line_dedup.drop_shared_lines(documents(spark, [])).count() == 0


def test_hot_and_rare_lines_take_either_way(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT", 4)
    rows = [(i, f"the line of every text\nthe line of pair {i // 2}\nonly in number {i}") for i in range(40)]
    assert kept_lines(line_dedup.drop_shared_lines(documents(spark, rows))) == plain_version(rows)


def test_threshold_and_length(spark):
    rows = [(1, "ab\nabcdef"), (2, "ab\nabcdef"), (3, "ab")]
    got = line_dedup.drop_shared_lines(documents(spark, rows), min_chars=2, min_documents=3)
    assert sorted(r.kept for r in got.collect()) == ["", "ab\nabcdef", "abcdef"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables(spark, folder):
    docs = spark.read.parquet(os.path.join(data_root(), folder, "documents.parquet"))
    got = kept_lines(line_dedup.drop_shared_lines(docs))
    assert got == plain_version([(r.doc_id, r.text) for r in docs.collect()])
    assert any(n for _, _, _, n in got)
