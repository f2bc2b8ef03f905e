"""Standardization by mean and population stddev. Spark ML's scaler uses n - 1 and cannot handle missing values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.functions.literals import double_sql, quoted
from riskloom.functions.numeric import finite_sql

SCALE_DDL = "feature string, centre double, spread double"


class FeatureScale(NamedTuple):
    """A feature's scaling parameters. ``spread`` is 1 if it is constant; ``centre`` is None if no value is finite."""

    feature: str
    centre: float | None
    spread: float


def fit_scales(rows: DataFrame, features: Sequence[str]) -> list[FeatureScale]:
    """Fit scaling parameters on each feature's finite values in a single aggregation."""
    finite_values = rows.selectExpr(
        *(f"double({finite_sql(name)}) as {quoted(name)}" for name in features)
    )
    stats = finite_values.selectExpr(
        *(
            f"array(avg({name}), stddev_pop({name}), min({name}), max({name}))"
            for name in map(quoted, features)
        )
    )
    return [
        (
            FeatureScale(name, min_value, 1.0)
            if min_value == max_value
            else FeatureScale(name, mean, stddev or 1.0)
        )
        for name, (mean, stddev, min_value, max_value) in zip(features, stats.first())
    ]


def standardize(rows: DataFrame, scales: Sequence[FeatureScale]) -> DataFrame:
    """Replace each feature in ``scales`` with its z-score. Non-finite values become null."""
    scaled_exprs = {
        name: f"({finite_sql(name)} - {double_sql(mean)}) / {double_sql(stddev)} as {quoted(name)}"
        for name, mean, stddev in scales
    }
    return rows.selectExpr(
        *(scaled_exprs.get(name, quoted(name)) for name in rows.columns)
    )
