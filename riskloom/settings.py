"""Configuration settings, grouped by pipeline stage."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the data quality checks."""

    min_fraud_rate: float = 0.005
    max_fraud_rate: float = 0.05
    min_rows: int = 10_000


@dataclass(frozen=True)
class PreprocessingSettings:
    """Preprocessing settings. The first ``baseline_rows`` processed rows are kept as the drift baseline."""

    baseline_rows: int = 10_000


@dataclass(frozen=True)
class SamplingSettings:
    """Settings for splits, folds and oversampling. A ``fraud_ratio`` of 0 disables oversampling.

    ``approximate_reach`` is the neighbour search radius for training and the approximate search, as a fraction of the
    exact search radius. It applies regardless of the number of fraud examples; 1 gives exact results.
    """

    seed: int = 42
    test_size: float = 0.2
    validation_size: float = 0.1
    folds: int = 5
    fraud_ratio: float = 0.1
    neighbours: int = 5
    approximate_reach: float = 0.4
    blend_categories: bool = True


@dataclass(frozen=True)
class BoostingSettings:
    """Settings for training gradient-boosted trees.

    Training runs for ``n_estimators`` rounds, stopping early after ``patience`` rounds without improvement in held-out
    average precision, and keeps the best round. Each training task holds about ``partition_rows`` rows, or up to ten
    times as many if there would otherwise be more than twelve tasks.
    """

    n_estimators: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    min_child_weight: int = 1
    scale_pos_weight: float = 10.0
    patience: int = 50
    max_bins: int = 32
    partition_rows: int = 20_000


@dataclass(frozen=True)
class SearchRange:
    """A hyperparameter range: integers if ``step`` is set, otherwise floats on a linear or logarithmic scale."""

    low: float
    high: float
    step: int | None = None
    log: bool = False


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter search settings. After each fold, trials are pruned by a factor of ``reduction``."""

    enabled: bool = False
    trials: int = 50
    reduction: int = 5
    n_estimators: SearchRange = SearchRange(100, 1000, step=100)
    max_depth: SearchRange = SearchRange(3, 10, step=1)
    learning_rate: SearchRange = SearchRange(0.01, 0.3, log=True)
    subsample: SearchRange = SearchRange(0.5, 1.0)
    colsample: SearchRange = SearchRange(0.5, 1.0)
    min_child_weight: SearchRange = SearchRange(1, 10, step=1)
    scale_pos_weight: SearchRange = SearchRange(1.0, 20.0)


@dataclass(frozen=True)
class EvaluationSettings:
    """The probability threshold for flagging a transaction, and parameters for the model reports."""

    threshold: float = 0.5
    patience_rounds: int = 50
    top_reasons: int = 3
    latency_target_ms: float = 50.0


@dataclass(frozen=True)
class DriftSettings:
    """Settings for column-level and dataset-level drift detection."""

    distance_threshold: float = 0.1
    p_value_threshold: float = 0.05
    z_threshold: float = 1.959964
    psi_threshold: float = 0.2
    max_discrete_values: int = 5
    small_reference_rows: int = 1_000
    alert_share: float = 0.05
    dataset_share: float = 0.5
    sample_rows: int = 10_000
    window_days: int = 7
    reliable_window_rows: int = 1_000
    tracked_columns: tuple[str, ...] = ("transaction_amt", "c1", "v1")


@dataclass(frozen=True)
class RegistrySettings:
    """The name under which models are registered and served."""

    model_name: str = "card_risk"


@dataclass(frozen=True)
class ServingSettings:
    """Settings for loading the Production model.

    By default, the model is read from the input tables and its preprocessor is refitted on the history. If
    ``model_dir`` points to a training job's output directory, both are loaded from there without reading the history.
    """

    model_dir: str | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level configuration containing the settings for every stage."""

    quality: QualitySettings = QualitySettings()
    preprocessing: PreprocessingSettings = PreprocessingSettings()
    sampling: SamplingSettings = SamplingSettings()
    boosting: BoostingSettings = BoostingSettings()
    search: SearchSettings = SearchSettings()
    evaluation: EvaluationSettings = EvaluationSettings()
    drift: DriftSettings = DriftSettings()
    registry: RegistrySettings = RegistrySettings()
    serving: ServingSettings = ServingSettings()

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with overrides such as ``{"boosting": {"max_depth": 4}}``. Unknown keys raise ValueError."""
        return _updated(self, overrides)


def _updated(current: Any, override: Any) -> Any:
    if not (is_dataclass(current) and isinstance(override, Mapping)):
        return tuple(override) if isinstance(override, list) else override
    unknown_keys = set(override) - {field.name for field in fields(current)}
    if unknown_keys:
        raise ValueError(
            f"{type(current).__name__} has no setting {', '.join(sorted(unknown_keys))}"
        )
    return replace(
        current,
        **{
            name: _updated(getattr(current, name), value)
            for name, value in override.items()
        },
    )


DEFAULTS = Settings()
