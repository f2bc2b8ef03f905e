"""Labelled training data in the representations needed for model fitting."""

from __future__ import annotations

import logging
import math
import threading
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import typed_literal, double_sql, quoted
from riskloom.models.bins import BinnedRows, bin_rows
from riskloom.operators.scaling import FeatureScale, fit_scales
from riskloom.operators.splitting import class_sizes, stratified_sample
from riskloom.session import checkpoint, materialize
from riskloom.settings import DEFAULTS, TrainingSettings

log = logging.getLogger(__name__)

LABEL = "true_class"

# Small tables use up to this many partitions. More are added only once those reach their maximum size.
_TARGET_PARALLELISM = 8


def feature_vector(
    features: Sequence[str], scales: Sequence[FeatureScale] = ()
) -> Column:
    """Assemble the features into a Spark ML vector, standardized if ``scales`` are given."""
    scaled_exprs = [
        f"({quoted(s.feature)} - {double_sql(s.centre)}) * {double_sql(1 / s.spread)}"
        for s in scales
    ]
    feature_exprs = scaled_exprs or [f"double({quoted(name)})" for name in features]
    return array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))


class TrainingSet:
    """Training rows with finite ``features`` and a ``true_class`` below ``num_classes``, reusable across fits.

    Spark ML samples per partition, so rows are partitioned and sorted by their unique key, ``key_columns``, with
    a partition count that depends only on the row count. A seeded fit is then reproducible on any cluster,
    regardless of storage layout or task retries. ``settings.max_fit_rows`` limits the number of rows used.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        key_columns: Sequence[str],
        settings: TrainingSettings = DEFAULTS.training,
        num_classes: int = 2,
    ) -> None:
        if settings.max_fit_rows:
            fraction = min(1.0, settings.max_fit_rows / max(1, rows.count()))
            rows = materialize(
                stratified_sample(rows, LABEL, key_columns, fraction, settings.seed)
            )
        self.features = tuple(features)
        self.classes = num_classes
        self.class_sizes = class_sizes(rows, LABEL)
        self.has_every_class = len(self.class_sizes) == num_classes
        if not self.has_every_class:
            log.warning(
                "only the classes %s occur in the training rows",
                sorted(self.class_sizes),
            )
        if not self.class_sizes:
            rows = _build_placeholder_rows(rows, num_classes)
            self.class_sizes = dict.fromkeys(range(num_classes), 1)
        self.size = sum(self.class_sizes.values())
        self._rows = rows
        self._identity = key_columns
        self._scales: list[FeatureScale] = []
        self._layouts: dict[tuple[bool, int], DataFrame] = {}
        self._binned: BinnedRows | None = None
        self._lock = threading.RLock()

    @property
    def class_weights(self) -> list[float]:
        """Balanced class weights, so that every class has the same total weight."""
        weight_per_class = self.size / len(self.class_sizes)
        return [
            weight_per_class / self.class_sizes.get(label, 1)
            for label in range(self.classes)
        ]

    @property
    def binned(self) -> BinnedRows:
        with self._lock:
            self._binned = self._binned or bin_rows(
                self._rows, self.features, LABEL, self._identity, self.size
            )
            return self._binned

    @property
    def scales(self) -> list[FeatureScale]:
        with self._lock:
            self._scales = self._scales or fit_scales(self._rows, self.features)
            return self._scales

    def vectors(self, rows_per_task: range, standardized: bool = False) -> DataFrame:
        """Return ``features``, ``label`` and a class-balancing ``weight``, checkpointed for reuse."""
        min_partitions = min(
            _TARGET_PARALLELISM, math.ceil(self.size / rows_per_task.start)
        )
        cache_key = standardized, max(
            min_partitions, math.ceil(self.size / rows_per_task.stop)
        )
        with self._lock:
            if cache_key not in self._layouts:
                self._layouts[cache_key] = checkpoint(self._lay_out(*cache_key))
            return self._layouts[cache_key]

    def _lay_out(self, standardized: bool, num_partitions: int) -> DataFrame:
        vector = feature_vector(self.features, self.scales if standardized else ())
        # With two-class label metadata but only class 0 in the data, Spark's logistic regression would predict class 1.
        label_metadata = (
            {"ml_attr": {"type": "nominal", "num_vals": self.classes}}
            if self.classes > 2
            else {}
        )
        sorted_df = self._rows.repartition(
            num_partitions, *self._identity
        ).sortWithinPartitions(*self._identity)
        return sorted_df.select(
            vector.alias(
                "features", metadata={"ml_attr": {"num_attrs": len(self.features)}}
            ),
            F.col(LABEL).cast("double").alias("label", metadata=label_metadata),
            typed_literal(self.class_weights, "array<double>")[F.col(LABEL)].alias(
                "weight"
            ),
        )


def _build_placeholder_rows(rows: DataFrame, num_classes: int) -> DataFrame:
    """Build one zero-filled row per class, since Spark ML rejects empty input. The fitted model favours no class."""
    zero_exprs = (f"0 as {quoted(name)}" for name in rows.columns if name != LABEL)
    return rows.sparkSession.range(num_classes).selectExpr(
        f"int(id) as {LABEL}", *zero_exprs
    )
