"""P-values for the test statistics used in drift detection."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

MIN_P_VALUE = 1e-12


def kolmogorov_p_value(x: Column) -> Column:
    """Compute the upper-tail probability of the Kolmogorov distribution.

    The alternating series converges slowly near 0, so the equivalent theta-function series is used below 1.
    """
    terms = sequence(lit(1), lit(8))
    tail = 2 * aggregate(
        terms,
        lit(0.0),
        lambda acc, k: acc + F.pow(-1.0, k - 1) * exp(-2 * (k * x) ** 2),
    )
    theta = aggregate(
        terms,
        lit(0.0),
        lambda acc, k: acc + exp(-(((2 * k - 1) * math.pi / x) ** 2) / 8),
    )
    return (
        when(x == 0, 1.0)
        .when(x < 1, 1 - math.sqrt(2 * math.pi) * theta / x)
        .when(x >= 1, _clamp_p_value(tail))
    )


def chi_square_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Compute the upper-tail probability of the chi-square distribution, or 1 for zero degrees of freedom.

    Evaluates the regularised incomplete gamma function Q(a, x) with a power series for x < a + 1 and Legendre's
    continued fraction otherwise. Both need O(sqrt(a)) terms and are evaluated from the last term to the first.
    """
    a, x = degrees_of_freedom / 2, statistic / 2
    terms = sequence((150 + 10 * sqrt(a)).cast("int"), lit(1))
    scale = exp(a * log(x) - x - _log_gamma(a))
    series = aggregate(terms, lit(1.0), lambda acc, k: 1 + acc * x / (a + k))
    fraction = aggregate(
        terms, lit(0.0), lambda acc, k: k * (k - a) / (x + 2 * k + 1 - a - acc)
    )
    return (
        when((a == 0) | (x == 0), 1.0)
        .when(x < a + 1, 1 - scale * series / a)
        .when(x >= a + 1, _clamp_p_value(scale / (x + 1 - a - fraction)))
    )


def _log_gamma(a: Column) -> Column:
    """Compute log-gamma by Stirling's series, shifting ``a`` up to reach double precision, then undoing the shift."""
    shift = 40
    z = a + shift
    stirling = (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + 1 / (12 * z)
        - 1 / (360 * z**3)
        + z**-5 / 1260
    )
    return aggregate(
        sequence(lit(0), lit(shift - 1)), stirling, lambda acc, k: acc - log(a + k)
    )


def _clamp_p_value(p_value: Column) -> Column:
    return greatest(p_value, lit(MIN_P_VALUE))
