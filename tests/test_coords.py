"""Coordinate text parsing: the hand-worked valid and invalid cases."""

from decimal import Decimal

import pytest

from fenceline.functions.coords import clean_coordinates, coordinate_decimal, is_padded, with_point

# Made-up coordinate texts covering each parsing rule.
VALID = {" 1.5 ": 15000000, "1.210042E+02": 1210042000, "121.12345675": 1211234568,
         "-121.12345675": -1211234568, "4.9E-324": 0, "1e2": 1000000000, "0": 0,
         "\t121.5\n": 1215000000}
INVALID = ["", " ", "null", "NaN", "Infinity", "1.5d", "0x1p3", "121,4521", "1000", "--", "1_0",
           "n/a", "\\N", "-", "999.99999996", None]


def test_valid_texts(spark):
    df = spark.createDataFrame([(k, "31") for k in VALID], "lng string, lat string")
    got = {r["lng"]: r["lng_e7"] for r in clean_coordinates(df, "lng", "lat").collect()}
    assert got == VALID


def test_invalid_texts_keep_rows(spark):
    df = spark.createDataFrame([(k, "31.2") for k in INVALID], "lng string, lat string")
    out = clean_coordinates(df, "lng", "lat").collect()
    assert len(out) == len(INVALID)
    assert all(r["lng_e7"] is None and r["lat_e7"] == 312000000 and r["valid"] is False for r in out)


def test_point_needs_both_halves(spark):
    df = spark.createDataFrame([("121.5", None), ("121.5", "31.25"), ("bad", "31.25")], "a string, b string")
    rows = with_point(df, "a", "b").collect()
    assert [(r.px, r.py) for r in rows] == [(None, None), (1215000000, 312500000), (None, None)]


def test_rounding_half_up(spark):
    df = spark.createDataFrame([("0.00000005",), ("-0.00000005",), ("0.00000004",)], "t string")
    got = [r[0] for r in df.select(coordinate_decimal("t")).collect()]
    assert got == [Decimal("0.0000001"), Decimal("-0.0000001"), Decimal("0.0000000")]


@pytest.mark.parametrize("text,padded", [(" 1", True), ("1 ", True), ("1", False), (None, False)])
def test_padding(spark, text, padded):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_padded("t")).first()[0] is padded
