"""Column helpers: list cleaning, integer casts, percentages, keys and missing tokens."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelflow.functions.columns import (
    MISSING_TOKENS,
    clean_list_text,
    concat_key,
    missing_to_null,
    round_to_long,
    safe_percent,
    split_pieces,
    upper_trim,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_clean_list_text(spark):
    assert one(spark, clean_list_text("v"), "['drama', 'crime']") == "DRAMA, CRIME"
    assert one(spark, clean_list_text("v"), '["children\'s", \'sci-fi\']') == "CHILDRENS, SCI-FI"
    assert one(spark, clean_list_text("v"), "[]") == ""
    assert one(spark, clean_list_text("v"), None) is None


@pytest.mark.parametrize("text,expected", [("3.0", 3), ("2.5", 3), ("-2.5", -3), ("2015.0", 2015), ("45", 45)])
def test_round_to_long(spark, text, expected):
    assert one(spark, round_to_long("v"), text) == expected


def test_round_to_long_rejects_junk(spark):
    with pytest.raises(PySparkException):
        spark.createDataFrame([("x",)], "v string").select(round_to_long("v")).collect()


@pytest.mark.parametrize("part,whole,expected", [(23, 80, 28.8), (1, 16, 6.3), (15, 16, 93.8),
                                                 (2, 3, 66.7), (1, 3, 33.3), (0, 5, 0.0), (5, 5, 100.0)])
def test_safe_percent_rounds_exact_quotient_half_away(spark, part, whole, expected):
    df = spark.createDataFrame([(part, whole)], "a long, b long")
    assert df.select(safe_percent("a", "b")).first()[0] == expected


def test_safe_percent_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(1, 0)], "a long, b long")
    assert df.select(safe_percent("a", "b")).first()[0] is None


def test_safe_percent_matches_decimal_rounding_for_small_counts(spark):
    rows = [(a, b) for b in range(1, 120) for a in range(0, b + 1)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select("a", "b", safe_percent("a", "b").alias("p")).collect()
    from decimal import ROUND_HALF_UP, Decimal

    for r in got:
        exact = (Decimal(100 * r["a"]) / Decimal(r["b"])).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert r["p"] == float(exact), (r["a"], r["b"])


def test_missing_tokens_are_exact(spark):
    values = list(MISSING_TOKENS) + [" NA", "na", "Null", "none", "0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = [r[0] for r in df.select(missing_to_null("v")).collect()]
    assert out[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert out[len(MISSING_TOKENS):] == [" NA", "na", "Null", "none", "0"]


def test_upper_trim_keeps_tabs(spark):
    assert one(spark, upper_trim("v"), "  ann lee ") == "ANN LEE"
    assert one(spark, upper_trim("v"), "\tann") == "\tANN"
    assert one(spark, upper_trim("v"), "   ") == ""


def test_concat_key_null_if_either_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    assert [r[0] for r in df.select(concat_key("x", "y")).collect()] == ["a|b", None]


def test_split_pieces_keeps_empty_and_repeats(spark):
    df = spark.createDataFrame([("A,,B",), ("",), (None,), ("A, A",)], "v string")
    counts = [r[0] for r in df.select(F.size(split_pieces("v"))).collect()]
    assert counts[0] == 3 and counts[1] == 1 and counts[3] == 2
    exploded = df.select(F.explode(split_pieces("v"))).count()
    assert exploded == 3 + 1 + 2
