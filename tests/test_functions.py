"""Column functions on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewash.functions import (
    collapse_whitespace,
    format_decimal,
    format_money,
    is_number,
    map_flag,
    normalize_category,
    parse_double,
    parse_int,
    parse_iso_date,
    proper_case,
    remove_characters,
    strip_spaces,
    strip_whitespace,
)
from tablewash.functions.dates import date_in_name


def one(spark, value, fn, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(fn(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("3.7", 3), (" 12 ", 12), ("x", None), ("4.0", 4), ("1e3", 1000), ("-3.7", -3),
        ("3000000000", None), ("12a", None), ("NaN", None), ("Infinity", None), ("12d", None),
        ("0x1p3", None), ("\t5 ", 5), (None, None), ("", None), ("2147483647.9", 2147483647),
    ],
)
def test_parse_int(spark, text, expected):
    assert one(spark, text, parse_int) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("12,5", None), ("$5000", None), ("1.000", 1.0), ("1e6", 1e6), ("-0.01", -0.01), (".5", 0.5), ("abc", None)],
)
def test_parse_double(spark, text, expected):
    assert one(spark, text, parse_double) == expected


@pytest.mark.parametrize("text, ok", [("1", True), ("-15", True), ("2.5", True), ("NaN", False), (None, False), ("1,0", False)])
def test_is_number(spark, text, ok):
    assert one(spark, text, is_number) is ok


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-02-29", dt.date(2024, 2, 29)), ("2024-02-30", None), ("2024-1-5", None),
        ("05/01/2024", None), ("2024-01-05 10:00:00", None), (" 2024-02-29", None), ("2024-01-05\n", None),
    ],
)
def test_parse_iso_date(spark, text, expected):
    assert one(spark, text, parse_iso_date) == expected


def test_padded_date_after_strip(spark):
    assert one(spark, " 2024-02-29", lambda c: parse_iso_date(strip_spaces(c))) == dt.date(2024, 2, 29)


@pytest.mark.parametrize(
    "text, expected",
    [("  inés   maría ", "inés maría"), ("\ta", " a"), ("a\t\nb", "a b"), ("", "")],
)
def test_collapse_whitespace(spark, text, expected):
    assert one(spark, text, collapse_whitespace) == expected


def test_strip_variants(spark):
    assert one(spark, " a\t", strip_spaces) == "a\t"
    assert one(spark, " \ta \n", strip_whitespace) == "a"


@pytest.mark.parametrize(
    "text, expected",
    [("YES", "SI"), ("Y", "SI"), ("1", "SI"), (" SI ", "SI"), ("si", "NO"), ("N", "NO"), ("0", "NO"), ("maybe", "NO"), (None, "NO")],
)
def test_map_flag(spark, text, expected):
    assert one(spark, text, map_flag) == expected


@pytest.mark.parametrize("text, expected", [("si", "SI"), ("yes", "SI"), ("Sí", "NO"), (None, "NO")])
def test_map_flag_casefold(spark, text, expected):
    assert one(spark, text, lambda c: map_flag(c, casefold=True)) == expected


@pytest.mark.parametrize("text, expected", [("No Aplica", "no aplica"), (None, "No Aplica"), (" VEGANO ", "vegano"), ("Végano", "végano")])
def test_normalize_category(spark, text, expected):
    assert one(spark, text, lambda c: normalize_category(c, "No Aplica")) == expected


def test_identifier_and_proper_case(spark):
    # Made-up national ID for the test.
    assert one(spark, "1.234.567-k", lambda c: remove_characters(c, ".-")) == "1234567k"
    assert one(spark, "inés maría", proper_case) == "Inés María"
    assert one(spark, "o'telia", proper_case) == "O'telia"


def test_formatting(spark):
    assert one(spark, 493805.88, format_money, "v double") == "$493,806"
    assert one(spark, 35.248, lambda c: format_decimal(c, 1), "v double") == "35.2"
    assert one(spark, 2.5, format_money, "v double") == "$2"
    assert one(spark, 1234.25, lambda c: format_decimal(c, 1), "v double") == "1,234.2"


def test_date_in_name(spark):
    assert one(spark, "afiliados_20240930_000_00000.txt", date_in_name) == dt.date(2024, 9, 30)
    assert one(spark, "no_date.txt", date_in_name) is None
    assert one(spark, "x_20241332.txt", date_in_name) is None
