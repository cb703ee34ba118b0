"""Render fitted values as SQL literals."""

import re
from collections.abc import Iterable


def text_sql(value: str) -> str:
    """Render a SQL string. Values may come from data, so any with special characters are hex-encoded, not escaped."""
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w ./-]*", value, re.ASCII)
        else f"string(X'{value.encode().hex()}')"
    )


def text_array_sql(values: Iterable[str]) -> str:
    """Render a SQL string array. ``lit`` would make several JVM calls per element."""
    return f"array({', '.join(map(text_sql, values))})"


def double_sql(value: float | None) -> str:
    """Render a SQL double without loss of precision."""
    return "double(NULL)" if value is None else f"double('{value!r}')"
