"""Deterministic pseudo-random values.

Each value is a hash of the row key, so unlike ``rand`` it is unaffected by row order, partitioning or task retries.
``salt`` keeps the values used by different steps independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def random_sort_key(key_col: str, seed: int, salt: str) -> Column:
    """Return a pseudo-random sort key. The hash permutes 64-bit integers, so distinct bigint keys never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), key_col)


def uniform(key_col: str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_sort_key(key_col, seed, salt), 11) / float(2**53)


def uniform_index(key_col: str, seed: int, salt: str, size: int) -> Column:
    """Return a uniformly distributed integer in [0, ``size``)."""
    return pmod(random_sort_key(key_col, seed, salt), lit(size))
