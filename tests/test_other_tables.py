"""Generic operators on lineitem and documents agree with reference SQL."""

import os

import pytest
from pyspark.sql import functions as F

from tablewash.operators import constraints
from tablewash.plans import other_tables as J, other_tables_sql as S
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (J.check_lineitem_key, S.CHECK_LINEITEM_KEY_SQL),
    (J.dedupe_lineitem_by_key, S.DEDUPE_LINEITEM_BY_KEY_SQL),
    (J.check_documents_text_unique, S.CHECK_DOCUMENTS_TEXT_UNIQUE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_dedupe_survivor_orders_nan_above_numbers_and_null_last(spark):
    from tablewash.operators import rows
    df = spark.createDataFrame([(1, float("nan"), "b"), (1, 5.0, None), (1, None, "a"),
                                (2, None, "z"), (2, None, None), (None, 1.0, "x"), (None, 0.5, "y")],
                               "k int, x double, s string")
    got = sorted((tuple(r) for r in rows.dedupe(df, ["k"]).collect()), key=repr)
    assert got == sorted([(1, 5.0, None), (2, None, "z"), (None, 0.5, "y")], key=repr)


def test_unique_text_counts_exact_repeats(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), ("a ",), (None,), (None,), ("b",), ("b",),
                                ("b",)], "text string")
    assert constraints.check_unique_text(df, "text").collect()[0].violations == 2
    assert constraints.check_unique(df, ["text"]).collect()[0].violations == 2
    assert df.where(F.col("text").isNull()).count() == 2
