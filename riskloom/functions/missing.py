"""Missing-value detection and normalisation.

The ``_sql`` helpers return SQL strings. They are applied to dozens of columns at a time, where chaining Column methods
would cost thousands of JVM calls.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Strings that represent missing values in source data. Only exact matches count.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_TOKEN_LIST = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def is_present_sql(col_name: str, data_type: str) -> str:
    """Build a SQL predicate that is true for non-missing values and false or null otherwise."""
    if data_type == "string":
        # Unlike IN, this compiles to one short loop, which keeps the generated code small for wide tables.
        return f"NOT array_contains(array({_TOKEN_LIST}), `{col_name}`)"
    if data_type in ("double", "float"):
        # Spark orders NaN above infinity, so one comparison rules out both.
        return f"abs(`{col_name}`) < double('inf')"
    return f"`{col_name}` IS NOT NULL"


def value_or_null_sql(col_name: str, data_type: str) -> str:
    """Build SQL that replaces all missing values in the column with null."""
    if data_type not in ("string", "double", "float"):
        return f"`{col_name}`"
    return f"IF({is_present_sql(col_name, data_type)}, `{col_name}`, NULL)"


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinity with null in a floating-point column."""
    return expr(value_or_null_sql(col_name, "double"))
