"""Shared training utilities for this package's small models: bounded stratified sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize


@dataclass(frozen=True)
class LabelledSample:
    """Distinct rows of ``example`` (a hash), ``label`` and ``text``. ``class_weights`` correct for stratification."""

    rows: DataFrame
    class_weights: np.ndarray


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, key: str, text: str
) -> LabelledSample:
    """Sample up to ``max_rows`` labelled documents by id hash, with at most ``max_rows // 2`` per class.

    Labels other than 0 and 1 are ignored, as are labels with a null id or no matching document. Texts are
    deduplicated within each class.
    """
    max_per_class = max_rows // 2
    valid_labels = labels.select(
        labels[key].alias("id"), labels[label].cast("int").alias("label")
    )
    valid_labels = valid_labels.filter("id is not null and label in (0, 1)")
    class_counts = np.array(
        valid_labels.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("id"), 11) / 2**53

    def sample_class(value: int) -> DataFrame:
        # Pre-filter so that the final limit does not receive max_per_class rows from every task.
        candidates = valid_labels.filter(
            (F.col("label") == value)
            & (sample_key < 2 * max_per_class / max(1, int(class_counts[value])))
        )
        return candidates.orderBy(sample_key, "id").limit(max_per_class)

    texts = docs.select(
        docs[key].alias("id"), F.coalesce(docs[text], F.lit("")).alias("text")
    )
    joined = texts.join(F.broadcast(sample_class(0).union(sample_class(1))), "id")
    deduplicated = (
        joined.groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .select("label", "text")
        .distinct()
    )
    weights = np.maximum(1, class_counts / max_per_class)
    return LabelledSample(
        materialize(deduplicated.select(F.xxhash64("*").alias("example"), "*")),
        weights / weights.min(),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with a learning rate that decays linearly to zero, clipping parameters at ``lower_bound``."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = np.maximum(lower_bound, params - rate * (1 - step / steps) * update)
    return params
