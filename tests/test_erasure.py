"""Erasure of departed employees against a plain Python version."""

import csv
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewash.operators import erasure
from tablewash.plans import people
from tests.conftest import data_root

TABLES = ["employees_raw", "employee_csv", "employee_feed", "employees_loaded"]


def as_id(text):
    found = re.fullmatch(r"\s*([+-]?[0-9]+)(\.[0-9]+)?\s*", "" if text is None else str(text), re.A)
    return int(found[1]) if found and -2 ** 31 <= int(found[1]) < 2 ** 31 else None


def plain_version(tables):
    latest = {}
    for r in tables["employee_feed"]:
        if r["op"].lower() in ("upsert", "delete") and (i := as_id(r["employee_id"])) is not None:
            latest[i] = max(latest.get(i, ()), (r["changed_at"], r["change_id"], r["op"].lower()))
    erased = {i for i, w in latest.items() if w[2] == "delete"}
    counts, left = set(), {}
    for name, rows in tables.items():
        kept, cleared = [], 0
        for r in rows:
            fields = r
            if name == "employee_csv":
                values = next(csv.reader([r["line"]])) if r["line_no"] != 1 and r["line"] else []
                fields = dict(zip(["employee_id", *"abcdefg", "manager_id"], values))
            if as_id(fields.get("employee_id")) in erased and not (name == "employee_feed" and r["op"].lower() == "delete"):
                continue
            if as_id(fields.get("manager_id")) in erased:
                cleared += 1
                if name == "employee_csv":
                    r = {**r, "line": [x if i != 8 else "" for i, x in enumerate(values)]}
                else:
                    r = {**r, "manager_id": None}
            kept.append(r)
        counts.add((name, len(rows), len(rows) - len(kept), cleared, len(kept)))
        left[name] = kept
    return counts, left


def comparable(name, rows):
    """Rows as a multiset; lines that lost their manager are compared field by field."""
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r.values()) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_erasure(spark, folder, scratch_dir):
    data_dir = os.path.join(data_root(), folder)
    read = lambda d: {t: [r.asDict() for r in spark.read.parquet(f"{d}/{t}.parquet").collect()] for t in TABLES}
    counts, left = plain_version(read(data_dir))
    assert {tuple(r) for r in people.erase_departed_employees(spark, data_dir, f"{scratch_dir}/a").collect()} == counts
    assert sum(c[2] for c in counts) > 0
    written = read(f"{scratch_dir}/a")
    touched = {(r["file_name"], r["line_no"]) for r in left["employee_csv"] if isinstance(r["line"], list)}
    for r in written["employee_csv"]:
        if (r["file_name"], r["line_no"]) in touched:
            r["line"] = next(csv.reader([r["line"]]))
    for t in TABLES:
        assert comparable(t, written[t]) == comparable(t, left[t]), t
    again = people.erase_departed_employees(spark, f"{scratch_dir}/a", f"{scratch_dir}/b").collect()
    assert all(r.removed == r.cleared == 0 for r in again)


def test_clearing_a_field_leaves_the_line_as_it_was(spark):
    lines = [('a,b,c', 1, 'a,,c'), ('"x, ""y""",b', 0, ',b'), ('"x, ""y""",b', 1, '"x, ""y""",'), ('a,,"1,2", d ', 2, 'a,,, d '),
             ('a', 2, 'a'), ('', 0, '')]
    for line, place, want in lines:
        got = spark.createDataFrame([(line,)], "l string").select(erasure.without_csv_field(F.col("l"), place)).first()[0]
        assert got == want
