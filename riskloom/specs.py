"""Column and feature specifications that describe a dataset to the operators."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import timedelta


@dataclass(frozen=True)
class ColumnSpec:
    """A numeric column with an inclusive valid range and an optional placeholder for missing values."""

    name: str
    description: str = ""
    lower: float = 0
    upper: float = 1
    level: str = "nominal"
    placeholder: float | None = None


@dataclass(frozen=True)
class FeatureView:
    """Timestamped features of one entity. Each row is valid for ``lifetime`` (its TTL) after its event time.

    When two rows share a key and event time, the one with the greater ``tiebreak`` supersedes the other.
    """

    name: str
    key: str
    features: tuple[str, ...]
    lifetime: timedelta
    time: str = "event_timestamp"
    tiebreak: str = "write_id"
    feature_type: str = "float"

    @property
    def feature_ddl(self) -> str:
        return ", ".join(f"{feature} {self.feature_type}" for feature in self.features)

    def select(self, feature_refs: Iterable[str]) -> FeatureView:
        """Return a view limited to the ``view:feature`` references, in the order given."""
        selected_features = []
        for feature_ref in feature_refs:
            view_name, _, feature = feature_ref.partition(":")
            if view_name != self.name or feature not in self.features:
                raise ValueError(
                    f"feature view {self.name!r} does not declare {feature_ref!r}"
                )
            selected_features.append(feature)
        return replace(self, features=tuple(dict.fromkeys(selected_features)))


@dataclass(frozen=True)
class FeatureService:
    """A group of feature views consumed by one model."""

    name: str
    views: tuple[FeatureView, ...]

    def __post_init__(self) -> None:
        if len(set(self.features)) != len(self.features):
            raise ValueError(
                f"the views of feature service {self.name!r} share a feature name"
            )

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(feature for view in self.views for feature in view.features)
