"""Scalar cleaning and parsing on hand-built values."""

import pytest
from pyspark.sql import functions as F

from pitchlake.functions import (
    clean_double, clean_int, csv_fields, encode_category, height_to_inches, int_or_null, parse_iso_date,
)
from pitchlake.schemas import BB_TYPE_CODES, PLAYER_BATS_CODES, STAND_CODES


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_double_treats_nan_text_and_null_as_missing(spark):
    assert one_col(spark, ["NaN", None, "94.3", "1e-05", "abc"], clean_double) == [None, None, 94.3, 0.00001, None]


def test_clean_int_rounds_half_away_from_zero(spark):
    assert one_col(spark, ["NaN", "123.0", "2.5", "-2.5", "7", None, "x"], clean_int) == [None, 123, 3, -3, 7, None, None]


def test_encodings_follow_code_tables(spark):
    assert one_col(spark, ["line_drive", "popup", "NaN", "fly_ball"], lambda c: encode_category(c, BB_TYPE_CODES)) == [2, 2, None, 0]
    assert one_col(spark, ["S", "R", None], lambda c: encode_category(c, STAND_CODES)) == [None, 0, None]
    assert one_col(spark, ["S", "L", None], lambda c: encode_category(c, PLAYER_BATS_CODES, 2)) == [2, 1, 2]


def test_height_in_inches(spark):
    heights = ["6' 2\"", "5\\' 11\"", None, "six feet", "6'2\""]
    assert one_col(spark, heights, height_to_inches) == [74, 71, None, None, None]


def test_position_codes(spark):
    assert one_col(spark, ["1", "10", "Y", "O", None], int_or_null) == [1, 10, None, None, None]


def test_iso_dates_only(spark):
    import datetime as dt

    got = one_col(spark, ["2008-04-21", "2008-4-21", "2008-02-30", "NaN", None], parse_iso_date)
    assert got == [dt.date(2008, 4, 21), None, None, None, None]


@pytest.mark.parametrize("line,fields", [
    ("a,,b", ["a", None, "b"]),
    (",a", [None, "a"]),
    ("a,", ["a", None]),
    ('4/28/2011,"Gri ""Ul"" Selbren","Calsel, Nav",10.0', ["4/28/2011", 'Gri "Ul" Selbren', "Calsel, Nav", "10.0"]),
    ('"x"', ["x"]),
])
def test_csv_fields(spark, line, fields):
    assert one_col(spark, [line], csv_fields) == [fields]


def test_long_quoted_fields(spark):
    long = "x" * 100_000
    doubled = '""' * 50_000
    assert one_col(spark, [f'a,"{long}",b', f'"{doubled}",', 'a,"b"'], csv_fields) == [["a", long, "b"], ['"' * 50_000, None], ["a", "b"]]


def test_integers_are_rounded_once_and_strict_text_ends_with_its_digits(spark):
    from pitchlake.functions.cleaning import strict_int_text

    assert one_col(spark, ["2.4999999999", "-2147483648", "2147483647.4"], clean_int) == [2, -2147483648, 2147483647]
    assert one_col(spark, ["12", "-12", "12\n", "1 2", None], strict_int_text) == [True, True, False, False, False]
