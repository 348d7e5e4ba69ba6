"""Identities against union-find on made-up graphs and on the tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tablewash.operators import identity, lookup
from tablewash.plans import cleaning, loading, people
from tests.conftest import data_root


def plain_version(rows):
    """{id: (person, n_ids)} for rows of an id and the values it is known by."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for i, values in rows:
        root(i)
        for v in values:
            if v is not None:
                low, high = sorted((root(i), root(first.setdefault(v, i))))
                parent[high] = low
    members = {}
    for i in parent:
        members.setdefault(root(i), []).append(i)
    return {i: (r, len(own)) for r, own in members.items() for i in own}


def resolved(spark, rows):
    df = spark.createDataFrame([(i, *v, "x", 1) for i, v in rows], "id int, p string, q string, value string, n int")
    return {r[0]: (r[1], r[2]) for r in identity.resolve_identities(df, "id", [F.col("p"), F.col("q")]).collect()}


def test_long_chain_and_hot_value(spark, monkeypatch):
    monkeypatch.setattr(lookup, "HOT", 20)
    rnd = random.Random(4)
    chain = rnd.sample(range(1000, 2000), 300)
    rows = [(i, (f"c{k}", f"c{k + 1}")) for k, i in enumerate(chain)]
    rows += [(i, ("everybody", None)) for i in range(2000, 2300)] + [(5, (None, None)), (5, (None, None)), (6, ("own", "own"))]
    assert resolved(spark, rows) == plain_version(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.randrange(400), (f"v{rnd.randrange(350)}", rnd.choice([None, f"w{rnd.randrange(300)}"]))) for _ in range(300)]
    assert resolved(spark, rows) == plain_version(rows)


def test_no_rows(spark):
    assert resolved(spark, []) == {}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_employees(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = cleaning.clean_employees(spark, data_dir).collect() + loading.clean_and_load_employees(spark, data_dir).collect()
    want = plain_version([(r.employee_id, (("email", r.email), (r.first_name, r.last_name, r.birth_date)
                                           if r.first_name and r.last_name and r.birth_date else None)) for r in rows])
    got = {r.employee_id: (r.person_id, r.n_ids) for r in people.resolve_employee_identities(spark, data_dir).collect()}
    assert got == want and any(n > 1 for _, n in got.values())
