"""Test the percentage and rounding functions."""

import math
from fractions import Fraction

from pyspark.sql import functions as F

from tests.builders import table, values
from vacancylens.functions.numbers import (
    finite_or_null,
    percent,
    meets_min_percent,
    round_to_euros,
)


def test_percent_rounds_exact_halves_up(spark):
    cases = [
        (part, total)
        for total in (*range(1, 50), 80, 400, 2000)
        for part in range(total + 1)
    ]
    cases.append((10**15 + 10**12 // 2 - 1, 10**15))
    counts_df = table(
        spark,
        {"part": "bigint", "whole": "bigint"},
        [{"part": a, "whole": b} for a, b in cases],
    )
    expected = [
        math.floor(Fraction(1000 * part, total) + Fraction(1, 2)) / 10
        for part, total in cases
    ]
    assert values(counts_df, percent("part", "whole")) == expected


def test_percent_with_zero_denominator_is_null_and_fails_threshold(spark):
    zero = F.lit(0)
    assert values(
        spark.range(1), percent(zero, zero), meets_min_percent(zero, zero, 20)
    ) == [(None, False)]


def test_round_to_euros_rounds_halves_away_from_zero_despite_float_error(spark):
    expected = {
        10.5: 11,
        -10.5: -11,
        2.4999999999999996: 3,
        2.49999: 2,
        1e300: None,
        None: None,
    }
    amounts_df = table(
        spark, {"amount": "double"}, [{"amount": amount} for amount in expected]
    )
    assert values(amounts_df, round_to_euros("amount")) == list(expected.values())


def test_non_finite_amounts_become_null(spark):
    amounts_df = table(
        spark,
        {"amount": "double"},
        [{"amount": x} for x in (0.0, -1.0, math.nan, math.inf, -math.inf)],
    )
    assert values(amounts_df, finite_or_null("amount")) == [0.0, -1.0, None, None, None]
