"""Column functions on hand-made values, including the boundary cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platewise.functions.metrics import (order_volume_tier, rating_tier, ratio_half_up, temperature_category,
                                         wind_category)
from platewise.functions.temporal import parse_iso_date, parse_placed_at, parse_utc_text
from platewise.functions.text import strip_ws


def _one(spark, expr, values, ddl):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    texts = ["\t Café\n", "　Bäckerei ", " in side ", "  x ", "", None, "x​y"]
    assert _one(spark, strip_ws, texts, "t string") == ["Café", "Bäckerei", "in side", "x", "", None, "x​y"]


@pytest.mark.parametrize("text,expected", [
    ("2024-01-15 12:30:45", dt.datetime(2024, 1, 15, 12, 30, 45)),
    ("2024-01-15T12:30:45", dt.datetime(2024, 1, 15, 12, 30, 45)),
    ("2024-01-15T12:30:45.123456Z", dt.datetime(2024, 1, 15, 12, 30, 45, 123456)),
    ("2024-01-15 23:30:00-05:00", dt.datetime(2024, 1, 16, 4, 30)),
    ("2024-01-16 01:00:00+02:00", dt.datetime(2024, 1, 15, 23, 0)),
    ("2024-01-15", dt.datetime(2024, 1, 15)),
    ("2024-01-15T12:30", dt.datetime(2024, 1, 15, 12, 30)),
    ("2024-02-29 00:00:00", dt.datetime(2024, 2, 29)),
    ("2024-02-30 10:00:00", None), ("2024-13-01 10:00:00", None), ("13/02/2024 19:45", None),
    ("10:00:00", None), ("2024", None), ("2024-01", None), ("2024-01-15 24:00:00", None),
    ("2024-01-15  12:00:00", None), ("  ", None), ("", None), ("N/A", None), (None, None),
])
def test_lenient_utc_parse(spark, text, expected):
    assert _one(spark, parse_utc_text, [text], "t string") == [expected]
    placed = _one(spark, parse_placed_at, [text], "t string")[0]
    assert placed == (expected if expected is not None else dt.datetime(1970, 1, 1))


def test_iso_date(spark):
    got = _one(spark, parse_iso_date, ["2024-03-31", "2024-02-30", "2024-3-1", "2024-03-31 00:00:00", None], "t string")
    assert got == [dt.date(2024, 3, 31), None, None, None, None]


def test_ratio_rounds_exact_halves_up(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (0, 5), (5, 0), (None, 4), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d")).collect()]
    assert got == [0.0713, 0.3333, 0.6667, 0.0, None, None, 0.125]


def test_tiers_at_their_boundaries(spark):
    assert _one(spark, rating_tier, [None, 3.49, 3.5, 4.19, 4.2], "x double") == ["Low", "Low", "Medium", "Medium",
                                                                                  "High"]
    assert _one(spark, order_volume_tier, [None, 0, 1, 9, 10, 49, 50], "x long") == [
        "No Orders", "No Orders", "Low Volume", "Low Volume", "Medium Volume", "Medium Volume", "High Volume"]
    assert _one(spark, temperature_category, [None, 9.99, 10.0, 24.99, 25.0], "x double") == [
        "No Data", "Cold", "Moderate", "Moderate", "Hot"]
    assert _one(spark, wind_category, [None, 9.99, 10.0, 29.99, 30.0], "x double") == [
        "No Data", "Calm", "Moderate Wind", "Moderate Wind", "Strong Wind"]
