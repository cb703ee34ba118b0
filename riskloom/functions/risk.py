"""Expressions that map fraud probabilities to decisions and risk levels."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, exp, expr, when

from riskloom.schema import LABEL, PROBABILITY

# Minimum probability (inclusive) for each risk level.
RISK_LEVELS = {"CRITICAL": 0.8, "HIGH": 0.5, "MEDIUM": 0.2, "LOW": 0.0}
RESPONSE_DECIMALS = 4
MAX_AMOUNT = 1_000_000


def is_labelled() -> Column:
    """Check whether the row has a label of 0 or 1."""
    return col(LABEL).isin(0, 1)


def is_valid_probability(probability_col: str = PROBABILITY) -> Column:
    """Check whether a logged probability is in [0, 1]. Failed calls log null or NaN."""
    return expr(f"({probability_col} BETWEEN 0 AND 1) IS TRUE")


def is_flagged(threshold: float, probability_col: str = PROBABILITY) -> Column:
    """Check whether the transaction is flagged as fraud. Returns null if the probability is invalid."""
    return when(
        is_valid_probability(probability_col), col(probability_col) >= threshold
    )


def risk_level(probability_col: str = PROBABILITY) -> Column:
    """Return the highest risk level the unrounded probability reaches, or null if the probability is invalid."""
    cases = " ".join(
        f"WHEN {probability_col} >= {cutoff}D THEN '{level}'"
        for level, cutoff in RISK_LEVELS.items()
    )
    return when(is_valid_probability(probability_col), expr(f"CASE {cases} END"))


def rounded_probability(probability_col: str = PROBABILITY) -> Column:
    """Round the probability for responses using half-even rounding."""
    return when(
        is_valid_probability(probability_col),
        bround(probability_col, RESPONSE_DECIMALS),
    )


def logistic(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + exp(-margin))
