"""Column functions: LIKE without escape, calendar helpers, sentinels (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from erpflow.functions.dates import months_before, sunday_week_start, sunday_week_start_value, to_date_value, weeks_back_start
from erpflow.functions.exprs import like_any, like_pattern, nullify_sentinels


@pytest.mark.parametrize("pattern,value,expected", [
    ("A_1%", "A_1", True), ("A_1%", "AB1x", True), ("A_1%", "A1", False),
    ("a.b%", "a.bc", True), ("a.b%", "axbc", False),            # '.' is literal
    ("Z$(1)%", "Z$(1)9", True), ("x\\y", "x\\y", True),          # regex metacharacters and backslash
    ("x\\%", "x\\abc", True), ("ZAA_DS_000%", "zaa_ds_0001", False),  # no escape; case counts
    ("%", "", True), ("_", "", False), ("a%", "a\nb", True),
])
def test_like_without_escape(spark, pattern, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(like_pattern("v", pattern)).first()[0] is expected


def test_like_any_and_null(spark):
    df = spark.createDataFrame([("A1",), (None,), ("B2",)], "v string")
    got = [r[0] for r in df.select(like_any("v", ["A%", "C%"])).collect()]
    assert got == [True, None, False]


def test_sunday_weeks_and_windows(spark):
    days = [dt.date(2024, 3, 9), dt.date(2024, 3, 10), dt.date(2024, 3, 16), dt.date(2025, 6, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(sunday_week_start(F.col("d"))).collect()]
    assert got == [dt.date(2024, 3, 3), dt.date(2024, 3, 10), dt.date(2024, 3, 10), dt.date(2025, 6, 29)]
    assert [sunday_week_start_value(d) for d in days] == got
    assert weeks_back_start(dt.date(2025, 6, 30), 52) == dt.date(2024, 7, 1)
    assert months_before(dt.date(2025, 6, 30), 6) == dt.date(2024, 12, 30)
    assert months_before(dt.date(2025, 3, 31), 1) == dt.date(2025, 2, 28)


def test_sentinels_become_null_by_type(spark):
    df = spark.createDataFrame(
        [("", 0, dt.date(1970, 1, 1), " ", 1.5)], "s string, n int, d date, blank string, x double")
    row = nullify_sentinels(df, exclude=["x"]).first()
    assert (row.s, row.n, row.d, row.blank, row.x) == (None, None, None, " ", 1.5)


def test_years_of_report_dates():
    read = [to_date_value(text).year for text in ("13-Apr-25", "13-Apr-69", "13-Apr-70", "13-Apr-95", "13-apr-2025", "2025-04-13")]
    assert read == [2025, 2069, 1970, 1995, 2025, 2025]
