"""Preprocess raw transactions into model features: feature derivation, imputation and categorical encoding."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    sort_array,
    when,
)

from riskloom.functions.literals import double_sql
from riskloom.functions.missing import is_present_sql
from riskloom.operators.card_features import (
    with_default_card_features,
    card_statistics,
    with_time_features,
)
from riskloom.operators.categories import UNKNOWN, CategoryEncoder
from riskloom.operators.lookup import Lookup
from riskloom.operators.quantiles import (
    OrderStatistics,
    column_values_at_ranks,
    middle_ranks,
)
from riskloom.operators.value_counts import COLUMN, group_columns_by_type
from riskloom.schema import (
    AMOUNT,
    CARD,
    CARD_FEATURES,
    COLUMN_TYPES,
    ID,
    LABEL,
    STORED_FEATURES,
    TIME_FEATURES,
)
from riskloom.session import run_concurrently
from riskloom.sources.store import Table
from riskloom.sources.tables import create_literal_df

MAX_CATEGORY_LIST_BYTES = 256 * 1024 * 1024

_FILL_SCHEMA = (
    "feature_slot int, feature_name string, median_value double, mode_value string"
)


def available_features(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the model features that can be built from ``columns``, in slot order."""
    stored_features = [name for name in STORED_FEATURES if name in columns]
    return (
        *stored_features,
        *TIME_FEATURES,
        *(CARD_FEATURES if AMOUNT in columns else ()),
    )


def compute_feature_medians(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, OrderStatistics], Lookup | None]:
    """Return median order statistics for stored and derived numeric ``columns``, and card statistics if available.

    Card feature medians are computed from the per-card statistics, weighted by each card's row count, to avoid joining
    them back to the transactions.
    """
    time_df = with_time_features(df)
    if not {CARD, AMOUNT} <= set(df.columns):
        return (
            column_values_at_ranks(
                (
                    with_default_card_features(time_df)
                    if AMOUNT in df.columns
                    else time_df
                ),
                columns,
                middle_ranks,
            ),
            None,
        )

    def compute_card_medians() -> tuple[dict[str, OrderStatistics], Lookup]:
        card_lookup = Lookup.of(card_statistics(df), [CARD])
        return (
            column_values_at_ranks(
                card_lookup.table, CARD_FEATURES, middle_ranks, weight="card_rows"
            ),
            card_lookup,
        )

    non_card_cols = [name for name in columns if name not in CARD_FEATURES]
    (card_median_stats, card_lookup), median_stats = run_concurrently(
        df.sparkSession,
        compute_card_medians,
        lambda: column_values_at_ranks(time_df, non_card_cols, middle_ranks),
    )
    return median_stats | card_median_stats, card_lookup


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing state. Each row is transformed independently of the other input rows."""

    features: tuple[str, ...]
    medians: dict[str, float]
    categories: CategoryEncoder
    cards: Lookup | None

    @classmethod
    def fit(cls, df: DataFrame) -> Preprocessor:
        """Fit card statistics, medians, modes and category codes. Features missing from ``df`` are skipped."""
        features = available_features(df.columns)
        cols_by_type = group_columns_by_type(
            df, [name for name in features if name in STORED_FEATURES]
        )
        text_cols = cols_by_type.get("text", [])
        numeric_cols = [name for name in features if name not in text_cols]
        (median_stats, card_lookup), encoder = run_concurrently(
            df.sparkSession,
            lambda: compute_feature_medians(df, numeric_cols),
            lambda: CategoryEncoder.fit(df, text_cols),
        )
        return cls(
            features,
            {name: stats.median() for name, stats in median_stats.items()},
            encoder,
            card_lookup,
        )

    def transform(
        self, df: DataFrame, passthrough_cols: Sequence[str] = (LABEL,)
    ) -> DataFrame:
        """Return the id, the preprocessed features and any ``passthrough_cols`` present in ``df``.

        A fitted feature with no column in ``df`` is treated as null.
        """
        passthrough_cols = [name for name in passthrough_cols if name in df.columns]
        missing_cols = [
            name
            for name in self.features
            if name in STORED_FEATURES and name not in df.columns
        ]
        df = with_time_features(
            df.selectExpr(
                "*", *(f"{COLUMN_TYPES[name]}(NULL) AS {name}" for name in missing_cols)
            )
        )
        df = (
            self.cards.attach(df, [ID])
            if self.cards
            else with_default_card_features(df)
        )

        dtypes = dict(df.dtypes)
        impute_exprs = (
            (
                name
                if name in self.categories.modes
                else f"IF({is_present_sql(name, dtypes[name])}, double({name}), {double_sql(self.medians.get(name))}) AS {name}"
            )
            for name in self.features
        )
        return self.categories.encode(
            df.selectExpr(ID, *impute_exprs, *passthrough_cols), [ID], fill_missing=True
        )

    def save(self, path: str) -> None:
        """Save the fitted state as tables under ``path``. The previous state is replaced only after all writes succeed."""
        spark = self.categories.counts.sparkSession
        fit_dir = f"fit.{uuid.uuid4().hex}"
        run_concurrently(
            spark,
            lambda: Table(spark, f"{path}/{fit_dir}/dictionary").replace(
                self.categories.dictionary()
            ),
            lambda: self.cards
            and Table(spark, f"{path}/{fit_dir}/cards").replace(self.cards.table),
        )
        modes = self.categories.modes
        fill_rows = [
            (slot, name, self.medians.get(name), modes.get(name))
            for slot, name in enumerate(self.features)
        ]
        # This final write commits the save: its tag points to the directory of the other two tables.
        Table(spark, f"{path}/fill_values").replace(
            create_literal_df(spark, fill_rows, _FILL_SCHEMA).coalesce(1), fit_dir
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a complete fitted state exists under ``path``."""
        return Table(spark, f"{path}/fill_values").exists()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load the latest fitted state saved under ``path``."""
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(f"No preprocessing state has been saved to {path}")
        fill_table = Table(spark, f"{path}/fill_values", _FILL_SCHEMA)
        fill_rows = sorted(fill_table.read().collect())
        dictionary, cards = (
            Table(spark, f"{path}/{fill_table.tags()[-1]}/{name}")
            for name in ("dictionary", "cards")
        )
        counts_df = dictionary.read().selectExpr(
            COLUMN, "category_value AS value", "value_count AS n"
        )
        return cls(
            tuple(row.feature_name for row in fill_rows),
            {
                row.feature_name: row.median_value
                for row in fill_rows
                if row.median_value is not None
            },
            CategoryEncoder.from_counts(
                counts_df,
                [row.feature_name for row in fill_rows if row.mode_value is not None],
            ),
            Lookup(cards.read(), [CARD]) if cards.exists() else None,
        )


def describe_features(df: DataFrame, category_counts_df: DataFrame) -> DataFrame:
    """Return each available feature's slot, kind and category list, with the dataset's row count and fraud rate.

    Each category list is a single array value, so this raises if their total size exceeds ``MAX_CATEGORY_LIST_BYTES``.
    """
    total_bytes = (
        category_counts_df.agg(F.sum(16 + octet_length("value"))).first()[0] or 0
    )
    if total_bytes > MAX_CATEGORY_LIST_BYTES:
        raise ValueError(
            f"Category lists of {total_bytes} bytes do not fit into one document; use category_dictionary"
        )
    dtypes = dict(df.dtypes)
    label_sql = LABEL if LABEL in dtypes else "double(NULL)"
    total_rows, fraud_rate = df.selectExpr("count(*)", f"avg({label_sql})").first()
    slots_df = create_literal_df(
        df.sparkSession,
        [
            (name, slot, "categorical" if dtypes.get(name) == "string" else "numeric")
            for slot, name in enumerate(available_features(df.columns))
        ],
        "feature_name string, feature_slot int, feature_kind string",
    )
    category_lists_df = category_counts_df.groupBy(
        col(COLUMN).alias("feature_name")
    ).agg(sort_array(collect_list("value")).alias("found"))
    categories = when(
        col("feature_kind") == "categorical", coalesce("found", lit([UNKNOWN]))
    )
    return slots_df.join(category_lists_df, "feature_name", "left").select(
        *slots_df.columns,
        categories.alias("category_values"),
        lit(LABEL).alias("target_column"),
        lit(total_rows).cast("bigint").alias("total_rows"),
        lit(fraud_rate).cast("double").alias("fraud_rate"),
    )
