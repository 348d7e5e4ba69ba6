"""Properties of the cleaning job over generated raw rows with odd values."""

from collections import Counter

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tablewash import preset
from tablewash.operators import cleaning, rows

# made-up raw values for the test, including the defects the rules must survive
IDS = st.sampled_from(["7", "007", " 7 ", "8", "12.7", "E-9", None, "9"])
NAMES = st.sampled_from(["ada", " ADA ", "   ", "", None, "o'neil", "Strauß"])
EMAILS = st.sampled_from(["a@x.org", " A@X.ORG ", "a@x", "ax.org", None, "b@y.io"])
DATES = st.sampled_from(["2020-01-01", "2026-01-01", "2026-01-02", "N/A", "01/05/2030", None,
                         "2021-02-30"])
TEXT = st.sampled_from(["x", None, "", "Active", "terminated", "$1,000", "abc"])

ROW = st.tuples(IDS, NAMES, NAMES, EMAILS, DATES, TEXT, TEXT, TEXT, IDS, TEXT, TEXT, TEXT, TEXT,
                DATES, TEXT)


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=0, max_size=25))
def test_cleaning_properties(spark, data):
    raw = spark.createDataFrame(data, preset.RAW_SCHEMA)
    once = rows.dedupe(raw, ["employee_id"])
    assert multiset(rows.dedupe(once, ["employee_id"])) == multiset(once)
    clean = multiset(preset.clean_employees(raw))
    assert multiset(preset.clean_employees(raw.repartition(3))) == clean
    assert multiset(preset.clean_employees(raw.coalesce(1))) == clean
    funnel = {r.stage: r for r in cleaning.cleaning_funnel(raw, "2026-01-01").collect()}
    assert funnel["raw"].remaining == len(data)
    assert funnel["required"].remaining == sum(clean.values())
    rejected = cleaning.rejected_rows(raw, "2026-01-01").count()
    assert len(data) == sum(clean.values()) + rejected
    out = preset.clean_employees(raw)
    assert out.where(F.col("hire_date") > F.lit("2026-01-01").cast("date")).count() == 0
    assert out.where(F.col("email").isNull() | F.col("first_name").isNull()).count() == 0
