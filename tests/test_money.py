"""Tests that monetary conversions use exact arithmetic and round only once."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest

from ledgerspark.functions.money import (
    prorate,
    prorate_and_convert,
    sum_array,
    translate,
)

CENT = Fraction(1, 100)


def round_to_step(value: Fraction, step: Fraction = CENT) -> Fraction:
    steps = int(abs(value) / step + Fraction(1, 2))
    return steps * step * (1 if value >= 0 else -1)


def random_decimal(
    rng: random.Random, digits: int, scale: int, signed: bool = False
) -> Decimal:
    unscaled = rng.randrange(10 ** (digits - 1), 10**digits) * (
        rng.choice([1, -1]) if signed else 1
    )
    return Decimal(unscaled).scaleb(-scale)


def evaluate(spark, cases, schema, expression):
    decimal_rows = [
        [None if value is None else Decimal(value) for value in case] for case in cases
    ]
    return [
        row[0]
        for row in spark.createDataFrame(decimal_rows, schema)
        .select(expression)
        .collect()
    ]


def test_prorate_does_not_round_up_just_below_half_cent(spark):
    cases = [
        ("0.01", "1", "2.0000000001"),
        ("0.01", "1", "2"),
        ("-0.01", "1", "2"),
        ("0.01", "1", "-2"),
    ]
    schema = "amount decimal(18,2), times decimal(18,10), over decimal(18,10)"
    assert evaluate(spark, cases, schema, prorate("amount", "times", "over")) == [
        0,
        CENT,
        -CENT,
        -CENT,
    ]


@pytest.mark.parametrize("step", ["0.0001", "0.25", "1", "12"])
def test_prorate_with_rounding_step_matches_rational_arithmetic(spark, step):
    rng = random.Random(step)
    cases = [
        (
            random_decimal(rng, 14, 4, True),
            random_decimal(rng, 18, 10),
            random_decimal(rng, 16, 10),
            step,
        )
        for _ in range(200)
    ]
    cases += [
        (Decimal(step) * odd, "0.3333333333", "0.6666666666", step)
        for odd in (1, 3, -5)
    ]
    schema = "amount decimal(18,4), times decimal(18,10), over decimal(18,10), step decimal(18,4)"
    expected = [
        round_to_step(Fraction(a) * Fraction(num) / Fraction(den), Fraction(step))
        for a, num, den, _ in cases
    ]
    assert (
        evaluate(spark, cases, schema, prorate("amount", "times", "over", "step"))
        == expected
    )


@pytest.mark.parametrize("digits", [1, 3, 9, 16])
def test_prorate_and_convert_is_exact_across_magnitudes(spark, digits):
    rng = random.Random(digits)
    cases = [
        (
            *(random_decimal(rng, digits, 2, True) for _ in range(3)),
            *(random_decimal(rng, digits, 10) for _ in range(2)),
        )
        for _ in range(500)
    ]
    schema = "a decimal(18,2), b decimal(18,2), c decimal(18,2), target decimal(18,10), source decimal(18,10)"
    rational_cases = [map(Fraction, case) for case in cases]
    expected = [
        round_to_step(a * b / c * target / source)
        for a, b, c, target, source in rational_cases
    ]
    assert (
        evaluate(
            spark, cases, schema, prorate_and_convert("a", "b", "c", "target", "source")
        )
        == expected
    )


def test_translate_rounds_half_away_from_zero_and_defaults_null_rate_to_one(spark):
    cases = [("0.05", "0.5"), ("-0.05", "0.5"), ("7.77", None), ("7.77", "0")]
    translated = evaluate(
        spark,
        cases,
        "amount decimal(18,2), report_rate decimal(18,10)",
        translate("amount"),
    )
    assert translated == [Decimal("0.03"), Decimal("-0.03"), Decimal("7.77"), 0]


def test_sum_array_ignores_nulls(spark):
    df = spark.createDataFrame(
        [([Decimal(1), None, Decimal(2)],), ([],), (None,)],
        "amounts array<decimal(18,2)>",
    )
    assert [row[0] for row in df.select(sum_array("amounts")).collect()] == [3, 0, 0]
