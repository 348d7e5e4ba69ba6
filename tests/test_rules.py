"""Column rules on literal edge cases, with ANSI mode on and off.

All names, addresses and amounts here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewash import functions as R, preset


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def apply(spark, rule, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(rule(F.col("v")).alias("r")).collect()]


def test_proper_case(ansi):
    got = apply(ansi, R.proper_case, [" aNNa ", "o'neil", "ann-marie", "McKAY", "van der holt",
                                      "   ", None, "\tx"])
    assert got == ["Anna", "O'neil", "Ann-marie", "Mckay", "Van Der Holt", "", None, "\tx"]
    assert apply(ansi, lambda c: R.proper_case(R.proper_case(c)), ["mIxEd cAsE"]) == ["Mixed Case"]


def test_normalize_email(ansi):
    got = apply(ansi, R.normalize_email, [" Ada@Example.ORG ", "ada@example", "ada.example.org",
                                          "a@b.c", "o'neil@example.org", "a+tag@x.io",
                                          "søren@x.io", "a@b.com\n", None])
    assert got == ["ada@example.org", None, None, None, None, "a+tag@x.io", None, None, None]


def test_email_domain(ansi):
    got = apply(ansi, lambda c: R.email_domain(R.normalize_email(c)),
                ["ada@mail.example.org", " Ada@Mail.Example.ORG ", None, "bad"])
    assert got == ["mail.example.org", "mail.example.org", None, None]


def test_parse_money(ansi):
    got = apply(ansi, R.parse_money, ['"$61,000"', "61000.0", "1e3", "12.345", "-5", "49999.995",
                                      "", "abc", "(500)", "123456789", "€52,000", " 61000 ",
                                      None])
    assert got == [Decimal("61000.00"), Decimal("61000.00"), Decimal("1000.00"),
                   Decimal("12.35"), Decimal("-5.00"), Decimal("50000.00"),
                   None, None, None, None, None, Decimal("61000.00"), None]


def test_parse_date(ansi):
    got = apply(ansi, R.parse_date, ["2020-02-29", "2021-02-30", "2020-1-5", "01/05/2020",
                                     " 2020-01-01", "2020-01-01 09:00", "N/A", None])
    assert got == [dt.date(2020, 2, 29)] + [None] * 7


def test_lenient_int(ansi):
    got = apply(ansi, R.lenient_int, [" 007 ", "12.7", "abc", "E-1234", "1e3", "", "-3",
                                      "2147483648", "1234.0", None])
    assert got == [7, 12, None, None, None, None, -3, None, 1234, None]


def test_canonical_status(ansi):
    def rule(c):
        return R.canonicalize(c, preset.STATUS_VALUES, preset.STATUS_DEFAULT)

    got = apply(ansi, rule, ["INACTIVE", "terminated", None, "on leave", " terminated",
                             "TERMINATED ", "active"])
    assert got == ["Inactive", "Terminated", "Active", "Active", "Active", "Active", "Active"]


def test_departments(ansi):
    def rule(c):
        return R.title_with_acronyms(c, preset.DEPARTMENT_ACRONYMS)

    got = apply(ansi, rule, [" it ", "hr", "it support", "r&d", None, "customer care"])
    assert got == ["IT", "HR", "It Support", "R&d", None, "Customer Care"]


def test_years(ansi):
    dates = [dt.date(1990, 6, 15), dt.date(2004, 1, 1), dt.date(2001, 1, 1), dt.date(2030, 1, 1),
             None]
    assert apply(ansi, lambda c: R.whole_years(c, "2026-01-01"), dates, "date") == [35, 22, 24, -4, None]
    hires = [dt.date(2026, 1, 1), dt.date(2025, 1, 1), dt.date(2020, 1, 1), dt.date(1920, 1, 1),
             dt.date(2026, 7, 1), None]
    got = apply(ansi, lambda c: R.fractional_years(c, "2026-01-01"), hires, "date")
    assert got == [Decimal("0.0"), Decimal("1.0"), Decimal("6.0"), None, Decimal("-0.5"), None]


def test_band(ansi):
    df = ansi.createDataFrame([(Decimal(v) if v is not None else None,) for v in
                               ["-5", "49999.99", "50000.00", "80000", "80000.01", None]],
                              "v decimal(10,2)")
    got = [r[0] for r in df.select(R.band("v", preset.SALARY_CUTS, preset.SALARY_LABELS)).collect()]
    assert got == ["Junior", "Junior", "Mid", "Mid", "Senior", None]


def test_join_parts(ansi):
    df = ansi.createDataFrame([("Ada", None), (None, None), ("", "Smith")], "a string, b string")
    got = [r[0] for r in df.select(R.join_parts("a", "b")).collect()]
    assert got == ["Ada", "", " Smith"]
