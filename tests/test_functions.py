"""Scalar parsers on small hand-made values, including dirty ones."""

import datetime as dt

from pyspark.sql import functions as F

from parcelflow.functions import (
    fill_category,
    full_name,
    is_missing_text,
    null_if_missing,
    parse_date,
    parse_money,
    parse_number,
    parse_yes_no,
    strip_text,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_money_accepts_currency_and_rejects_junk(spark):
    got = one_column(spark, ["$1,200", "1e3", "TBD", "(5)", "12d", " 7.5 ", ".5", "-2", "nan", "inf",
                             "1e999", "0x1p3", None, ""], parse_money)
    assert got == [1200.0, 1000.0, None, None, None, 7.5, 0.5, -2.0, None, None, None, None, None, None]


def test_plain_number_keeps_currency_null(spark):
    assert one_column(spark, ["$1,200", "1,650", "825000", "825000.0"], parse_number) == [
        None, None, 825000.0, 825000.0]


def test_dates_three_shapes_and_junk(spark):
    got = one_column(spark, ["2024-01-05", "1/6/2024", "12/31/2025", "2024-01-05T00:00:00.000Z",
                             "2025-02-30", "00/00/0000", "TBD", "2024", "2024-01-05 junk", None,
                             " 2024-03-01\t"], parse_date)
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2025, 12, 31), dt.date(2024, 1, 5),
                   None, None, None, None, None, None, dt.date(2024, 3, 1)]


def test_unicode_strip_and_missing_tokens(spark):
    values = ["　 Peña \t", " x ", "  ", "NA", " n/a ", "<NA>", "None", "Nonesuch", None]
    assert one_column(spark, values, strip_text) == ["Peña", "x", "", "NA", "n/a", "<NA>", "None", "Nonesuch", None]
    assert one_column(spark, values, is_missing_text) == [False, False, True, True, True, True, True, False, True]
    assert one_column(spark, values, null_if_missing)[:2] == ["　 Peña \t", " x "]


def test_category_fill_and_names(spark):
    assert one_column(spark, [" Irvine ", "", None, "\t"], fill_category) == ["Irvine", "Unknown", "Unknown", "Unknown"]
    df = spark.createDataFrame([(None, "Lee"), (None, None), (" Ann ", " Ho ")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Unknown Lee", "Unknown Unknown", "Ann Ho"]


def test_yes_no(spark):
    assert one_column(spark, ["True", " FALSE ", "yes", "", None], parse_yes_no) == [True, False, None, None, None]


def test_percentile_interpolates_like_the_profile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    row = df.agg(F.percentile("v", [0.01, 0.25, 0.5, 0.99])).first()[0]
    assert [round(x, 2) for x in row] == [1.03, 1.75, 2.5, 9.79]
