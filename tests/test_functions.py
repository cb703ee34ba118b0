"""Edge-case tests for column expressions. The malformed strings are synthetic."""

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr, lit

from riskloom.functions import clock, numbers, p_values, risk
from riskloom.functions.literals import double_sql, text_sql
from riskloom.sources.tables import create_literal_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over the given values of column ``x``."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
        column = expr(expression) if isinstance(expression, str) else expression
        return [row[0] for row in df.select(column).collect()]

    return evaluate_expression


def test_hours_and_days_are_floored(evaluate):
    seconds = [0, -1, 3_599, 3_600, 86_400, -604_801, 2**63 - 1, -(2**63)]
    assert evaluate(clock.hour_of_day("x"), seconds, "bigint") == [
        second // 3_600 % 24 for second in seconds
    ]
    assert evaluate(clock.day_of_week("x"), seconds, "bigint") == [
        second // 86_400 % 7 for second in seconds
    ]
    assert evaluate(clock.period_number("x", clock.DAY), seconds, "bigint") == [
        second // 86_400 for second in seconds
    ]


def test_truncates_timestamps_in_session_timezone_dst_gap(evaluate):
    gap_timestamps = [datetime(2025, 3, 9, 2, 45)]
    assert evaluate(clock.hour_start("x"), gap_timestamps, "timestamp_ntz") == [
        datetime(2025, 3, 9, 2)
    ]
    assert evaluate(clock.week_start("x"), gap_timestamps, "timestamp_ntz") == [
        date(2025, 3, 3)
    ]


def test_parses_only_finite_decimals(evaluate):
    valid = ["1", "-1.", "+.5", "1e3", "2.5E-2", "007", "1e-999"]
    invalid = [
        "",
        " 1",
        "1 ",
        "1\n",
        "1d",
        "0x10",
        "1e",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "١",
        None,
    ]
    assert evaluate(numbers.number_sql("x"), valid + invalid) == [
        *map(float, valid),
        *[None] * len(invalid),
    ]


def test_parses_integers_without_precision_loss(evaluate):
    valid = {
        "315.0": 315,
        "3.15e2": 315,
        "-0": 0,
        "0e999": 0,
        "1200e-2": 12,
        "9223372036854775807": 2**63 - 1,
    }
    invalid = [
        "1.5",
        "1e-1",
        "9223372036854775808",
        "1e40",
        "1." + "0" * 40 + "1",
        "one",
    ]
    assert evaluate(numbers.whole_number_sql("x"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_sql_literals_round_trip(spark):
    strings = ["", "it's", "a\\", "${x}", "\U0001f4b3\n", "a-b.c"]
    doubles = [0.1, 5e-324, -1.7e308, None]
    assert spark.range(1).selectExpr(
        *map(text_sql, strings), *map(double_sql, doubles)
    ).first() == (*strings, *doubles)


def test_risk_level_lower_bounds_are_inclusive(evaluate):
    cases = {
        0.0: "LOW",
        0.2: "MEDIUM",
        0.49996: "MEDIUM",
        0.5: "HIGH",
        0.8: "CRITICAL",
        1.01: None,
        math.nan: None,
    }
    assert evaluate(risk.risk_level("x"), cases, "double") == list(cases.values())


def test_kolmogorov_p_value(evaluate):
    points = [0.05, 0.3, 0.99, 1.0, 1.36, 3.0, 9.0]
    series = [
        2
        * math.fsum(
            (-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 999)
        )
        for x in points
    ]
    actual = evaluate(p_values.kolmogorov_p_value(col("x")), [0.0, *points], "double")
    assert actual == pytest.approx(
        [1.0, *(max(value, 1e-12) for value in series)], rel=1e-10
    )


@pytest.mark.parametrize("degrees", [1, 2, 10, 2_000])
def test_chi_square_p_value(evaluate, degrees):
    def survival_function(x):
        if degrees == 1:
            return math.erfc(math.sqrt(x / 2))
        return math.fsum(
            math.exp(k * math.log(x / 2) - x / 2 - math.lgamma(k + 1))
            for k in range(degrees // 2)
        )

    points = [degrees * factor for factor in (0.01, 0.95, 1.0, 1.1, 3.0, 20.0)]
    actual = evaluate(
        p_values.chi_square_p_value(col("x"), lit(degrees)), points, "double"
    )
    assert actual == pytest.approx(
        [max(survival_function(x), 1e-12) for x in points], rel=1e-9
    )
