"""Job settings and TOML configuration parsing."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from riskloom.diabetes import TARGET

Params = Mapping[str, float | str]
Grid = Mapping[str, Sequence[float | str]]

# Hyperparameter grid for each model family. Order matters: ties between models go to the earlier family,
# and earlier parameters vary slowest when the combinations are enumerated.
DEFAULT_GRIDS: Mapping[str, Grid] = {
    "logistic_regression": {"c": (0.01, 0.1, 1.0)},
    "random_forest": {"trees": (500,), "max_depth": (5, 7), "min_leaf": (10, 20)},
    "decision_tree": {"max_depth": (5, 10), "min_leaf": (2,)},
    "boosted_trees": {
        "trees": (100,),
        "max_depth": (4, 6),
        "learning_rate": (0.05, 0.1),
    },
}

# Default hyperparameters for each model family; a search overrides only those listed in its grid.
# ``features_per_split`` is "sqrt", "log2", "all", a feature count or a fraction of the features.
DEFAULT_PARAMS: Mapping[str, Params] = {
    "logistic_regression": {"c": 0.1, "max_iterations": 500},
    "random_forest": {
        "trees": 500,
        "max_depth": 7,
        "min_leaf": 10,
        "features_per_split": "sqrt",
    },
    "decision_tree": {"max_depth": 5, "min_leaf": 2},
    "boosted_trees": {
        "trees": 100,
        "max_depth": 4,
        "learning_rate": 0.1,
        "row_share": 0.8,
        "column_share": 0.8,
    },
}


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for hyperparameter tuning and model selection.

    ``validation_share`` is the fraction of training rows held out to tune thresholds; at 0, the test set is used.
    ``search_budget`` caps the parameter combinations tried per family; larger grids use random search.
    ``forest_threshold`` fixes the random forest's decision threshold; with ``None`` it is tuned like the others.
    A ``neighbor_recall`` below 1 lets oversampling use the cheaper, approximate neighbor search.
    ``max_fit_rows`` limits each fit to a seeded, stratified sample of that size; by default all rows are used.
    ``target`` is the label column when training on encoded inputs. Families without a grid are disabled.
    """

    target: str = TARGET
    test_share: float = 0.2
    validation_share: float = 0.0
    seed: int = 42
    folds: int = 5
    oversample: bool = True
    neighbor_recall: float = 1.0
    search_budget: int = 20
    forest_threshold: float | None = 0.40
    overfitting_gap: float = 0.1
    parallel_fits: int = 8
    max_fit_rows: int | None = None
    grids: Mapping[str, Grid] = field(default_factory=lambda: dict(DEFAULT_GRIDS))
    params: Mapping[str, Params] = field(default_factory=lambda: dict(DEFAULT_PARAMS))

    def __post_init__(self) -> None:
        unknown = sorted(set(self.grids) - set(DEFAULT_GRIDS))
        if unknown:
            raise ValueError(f"unknown model families: {unknown}")
        if not (0 < self.test_share < 1 and 0 <= self.validation_share < 1):
            raise ValueError("test_share and validation_share must lie between 0 and 1")
        if self.max_fit_rows is not None and self.max_fit_rows < 1:
            raise ValueError("max_fit_rows must be positive")
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        if not self.grids or not all(
            values for grid in self.grids.values() for values in grid.values()
        ):
            raise ValueError(
                "enable a model family, and give each of its parameters at least one value"
            )
        if not isinstance(self.forest_threshold, int | float | None):
            raise ValueError('forest_threshold must be a number or "tuned"')


@dataclass(frozen=True)
class ServingSettings:
    """Serving settings, including the default model for requests and the at-risk probability threshold."""

    model_name: str = "diabetes_random_forest"
    model_version: str = "latest"
    threshold: float = 0.40
    sample_patient: int = 1


@dataclass(frozen=True)
class StoreSettings:
    """Online store load settings. ``delivered_until`` is the end time of the input store's last load."""

    delivered_until: datetime = datetime(2024, 7, 1)
    months_per_load: int = 2
    push_batch_rows: int = 5000


@dataclass(frozen=True)
class StreamSettings:
    """Streaming settings. Without ``trigger_seconds``, a stream processes the available data and then stops."""

    files_per_batch: int = 1000
    trigger_seconds: int | None = None


@dataclass(frozen=True)
class Settings:
    """Settings for a single job run. Timestamps are UTC.

    ``output_dir`` is the root for all job output; jobs with the same directory share their stored tables. If
    unset, each run uses a new directory under ``spark.checkpoint.dir``. ``tables`` maps table names to
    paths outside the data directory. ``now`` is the run's reference time; its default is fixed so that
    library calls are reproducible, while the CLI uses the current time.
    """

    output_dir: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    now: datetime = datetime(2025, 1, 1)
    strict_validation: bool = False
    training: TrainingSettings = field(default_factory=TrainingSettings)
    serving: ServingSettings = field(default_factory=ServingSettings)
    store: StoreSettings = field(default_factory=StoreSettings)
    streams: StreamSettings = field(default_factory=StreamSettings)


DEFAULTS = Settings()


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime, matching how the tables store timestamps."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def parse_settings(toml_text: str, default_now: datetime = DEFAULTS.now) -> Settings:
    """Parse settings from TOML. Unknown keys raise ``ValueError`` so typos do not silently fall back to defaults."""
    config = tomllib.loads(toml_text)
    training = config.pop("training", {})
    if training.get("forest_threshold") == "tuned":
        training["forest_threshold"] = None
    store = config.pop("store", {})
    if "delivered_until" in store:
        store["delivered_until"] = as_utc(store["delivered_until"])
    try:
        sections = {
            "now": as_utc(config.pop("now", default_now)),
            "training": TrainingSettings(
                **_parse_grids_and_params(config.pop("models", {})), **training
            ),
            "serving": ServingSettings(**config.pop("serving", {})),
            "store": StoreSettings(**store),
            "streams": StreamSettings(**config.pop("streams", {})),
        }
        return Settings(**sections, **config)
    except TypeError as error:
        raise ValueError(f"invalid settings: {error}") from error


def _parse_grids_and_params(sections: Mapping[str, dict]) -> dict[str, dict]:
    grids = dict(DEFAULT_GRIDS)
    params = dict(DEFAULT_PARAMS)
    for family, section in sections.items():
        if family not in grids:
            raise ValueError(f"unknown model family {family!r}")
        custom_grid = {
            name: tuple(values)
            for name, values in section.items()
            if name not in ("enabled", "standard")
        }
        params[family] = {**params[family], **section.get("standard", {})}
        unknown = sorted({*custom_grid, *params[family]} - set(DEFAULT_PARAMS[family]))
        if unknown:
            raise ValueError(f"{family} has no parameters {unknown}")
        if section.get("enabled", True):
            grids[family] = {**grids[family], **custom_grid}
        else:
            del grids[family]
    return {"grids": grids, "params": params}
