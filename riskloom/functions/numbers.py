"""Strict parsing of numeric strings.

A plain cast is unsuitable for source data: it accepts padding, ``1d`` and ``Infinity``, but rejects ``315.0`` as an
integer. The helpers return SQL strings, so they also work inside SQL lambdas. Invalid input yields null.
"""

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_PLAIN_INTEGER_PATTERN = r"\A-?[0-9]{1,18}+(?:\.0*+)?\z"


def number_sql(expr: str) -> str:
    """Build SQL that parses a finite decimal, with optional sign, fraction and exponent, as a double."""
    value = f"try_cast({expr} AS DOUBLE)"
    # Overflow requires an exponent or hundreds of digits, so most values are cast only once.
    cannot_overflow = rf"{expr} RLIKE r'\A-?[0-9]{{1,300}}+(?:\.[0-9]*+)?\z'"
    return f"IF({cannot_overflow} OR ({expr} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value}) < double('inf')), {value}, NULL)"


def whole_number_sql(expr: str) -> str:
    """Build SQL that parses an integer in bigint range from any decimal notation: ``315``, ``315.0`` or ``3.15e2``."""
    mantissa = f"regexp_extract({expr}, '[0-9.]+', 0)"
    exponent = f"coalesce(try_cast(nullif(regexp_extract({expr}, '[eE](.+)'), '') AS DOUBLE), 0)"
    significant_digits = f"length(trim(TRAILING '0' FROM replace({mantissa}, '.')))"
    digits_before_point = f"length(substring_index({mantissa}, '.', 1))"
    return f"""CASE
        WHEN {expr} RLIKE r'{_PLAIN_INTEGER_PATTERN}' THEN try_cast(substring_index({expr}, '.', 1) AS BIGINT)
        WHEN ({expr} RLIKE r'{_DECIMAL_PATTERN}') IS NOT TRUE THEN NULL
        WHEN {significant_digits} = 0 THEN 0L
        WHEN {significant_digits} <= {digits_before_point} + {exponent}
            THEN try_cast(try_cast({expr} AS DECIMAL(38, 0)) AS BIGINT)
    END"""


def cast_text_sql(expr: str, data_type: str) -> str:
    """Build SQL that strictly casts the string expression ``expr`` to a string, double or integer type."""
    if data_type == "string":
        return expr
    if data_type == "double":
        return number_sql(expr)
    return f"try_cast({whole_number_sql(expr)} AS {data_type})"
