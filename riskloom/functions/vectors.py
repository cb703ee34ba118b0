"""Pack named columns into arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskloom.schema import AMOUNT, CARD, COLUMN_TYPES, FEATURES, ID, LABEL, TIME

VECTOR = "feature_vector"
KEY_COLUMNS = (ID, TIME, AMOUNT, "product_cd", CARD, LABEL)
PACKED_COLUMNS = {
    f"other_{dtype}s": [
        name
        for name, col_type in COLUMN_TYPES.items()
        if col_type == dtype and name not in KEY_COLUMNS
    ]
    for dtype in ("bigint", "double", "string")
}


def feature_vector(feature_cols: Sequence[str] = FEATURES) -> Column:
    """Assemble the given numeric columns into an array of doubles."""
    elements = ", ".join(f"double(`{name}`)" for name in feature_cols)
    return expr(f"CAST(array({elements}) AS ARRAY<DOUBLE>)")


def pack_transaction(condition: str = "true") -> list[Column]:
    """Return the key transaction columns, plus the remaining columns packed into one array per data type.

    The arrays are null where the SQL ``condition`` is not true.
    """
    arrays = (
        f"IF({condition}, array({', '.join(names)}), NULL) AS {alias}"
        for alias, names in PACKED_COLUMNS.items()
    )
    return [expr(column) for column in (*KEY_COLUMNS, *arrays)]
