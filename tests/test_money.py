"""Tests for exact decimal arithmetic and half-even rounding."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally.functions.money import cents, divide, cast_money, percent
from tests.results import collect_by_key

AMOUNTS = st.decimals(-10_000, 10_000, places=8)


def test_cents_round_half_to_even(spark):
    expected = {
        "0.125": "0.12",
        "0.135": "0.14",
        "-0.125": "-0.12",
        "0.12500001": "0.13",
    }
    amounts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    rounded_df = amounts_df.withColumn(
        "cents", cents(cast_money(F.col("text"))).cast("string")
    )
    assert collect_by_key(rounded_df, "text", "cents") == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=20, max_size=200))
@example(
    [
        (Decimal(1), Decimal(8)),
        (Decimal(3), Decimal(8)),
        (Decimal(-1), Decimal(8)),
        (Decimal(1), Decimal(0)),
    ]
)
@example([(Decimal("12500000000000.00000001"), Decimal("100000000000000"))])
def test_divide_matches_fraction_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "top decimal(23,8), bottom decimal(23,8)")
    for numerator, denominator, quotient in df.withColumn(
        "quotient", divide(F.col("top"), F.col("bottom"), 2)
    ).collect():
        assert quotient == (
            round(Fraction(numerator) / Fraction(denominator), 2)
            if denominator
            else None
        )


def test_percent_of_counts(spark):
    df = spark.createDataFrame(
        [(1, 3), (1, 800), (3, 800), (5, 0)], "part long, whole long"
    )
    assert collect_by_key(
        df.withColumn("pct", percent(F.col("part"), F.col("whole"))),
        ("part", "whole"),
        "pct",
    ) == {
        (1, 3): Decimal("33.33"),
        (1, 800): Decimal("0.12"),
        (3, 800): Decimal("0.38"),
        (5, 0): None,
    }
