"""Pairwise-complete Pearson correlations: each column pair uses the rows where both values are finite.

Spark ML's ``Correlation`` cannot exclude missing values pairwise, and one SQL aggregate per pair creates thousands
of aggregation buffers. Instead, each partition is reduced to a few moment matrices, which Spark then merges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite_sql
from riskloom.operators.quantiles import melt_finite_values
from riskloom.session import create_small_df

_MOMENTS_DDL = (
    "column_a string, column_b string, n bigint, products double, "
    "mean_a double, squares_a double, min_a double, max_a double, "
    "mean_b double, squares_b double, min_b double, max_b double"
)


def compute_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_rows`` and ``correlation`` (null if either column is constant) for each ordered column pair."""
    pair_key = ["column_a", "column_b"]
    values_df = rows.selectExpr(
        *(f"double({finite_sql(name)}) as {name}" for name in columns)
    )
    moments_df = values_df.mapInPandas(_compute_partition_moments, _MOMENTS_DDL)

    pair_window = Window.partitionBy(*pair_key)
    mean_offsets = {
        f"offset_{side}": F.col(f"mean_{side}")
        - F.sum(F.expr(f"n * mean_{side}")).over(pair_window)
        / F.sum("n").over(pair_window)
        for side in "ab"
    }
    denominator_expr = " * ".join(
        f"sqrt(sum(squares_{side} + n * offset_{side} * offset_{side}))"
        for side in "ab"
    )
    correlations_df = (
        moments_df.withColumns(mean_offsets)
        .groupBy(*pair_key)
        .agg(
            F.expr("sum(n) as pair_rows"),
            F.expr("min(min_a) < max(max_a) and min(min_b) < max(max_b) as varies"),
            F.expr(
                f"nanvl(try_divide(sum(products + n * offset_a * offset_b), {denominator_expr}), null) as r"
            ),
        )
    )
    column_pairs = [(a, b) for a in columns for b in columns]
    pairs_df = create_small_df(
        rows.sparkSession, column_pairs, "column_a string, column_b string"
    )
    return pairs_df.join(F.broadcast(correlations_df), pair_key, "left").selectExpr(
        *pair_key,
        "coalesce(pair_rows, 0) as pair_rows",
        "if(varies, case when column_a = column_b then 1 when abs(r) > 1 then sign(r) else r end, null) "
        "as correlation",
    )


def compute_target_correlations(
    rows: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return each ``column_name`` and its ``correlation`` with ``target``. A plain aggregate suffices for so few pairs."""
    labelled_df = rows.selectExpr(f"{finite_sql(target)} as _target", *columns).where(
        "_target is not null"
    )
    has_variance = "min(value) < max(value) and min(_target) < max(_target)"
    per_column = melt_finite_values(labelled_df, columns, ["_target"]).groupBy(
        "column_name"
    )
    # Spark's built-in corr raises an error for a constant column.
    pearson_expr = (
        "try_divide(covar_pop(value, _target), stddev_pop(value) * stddev_pop(_target))"
    )
    per_column = per_column.agg(
        F.expr(f"if({has_variance}, nanvl({pearson_expr}, null), null) as r")
    )
    columns_df = create_small_df(
        rows.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return columns_df.join(F.broadcast(per_column), "column_name", "left").selectExpr(
        "column_name",
        f"if(abs(r) > 1 or column_name = '{target}', sign(r), r) as correlation",
    )


def _compute_partition_moments(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Aggregate a partition to one row per column pair. Matrix entry [a, b] describes column a where b is also non-null."""
    shift = None
    for batch in batches:
        if shift is None:
            # Shift by the first batch's median to preserve precision when values are large and close together.
            names = batch.columns.to_numpy()
            shift = batch.median().fillna(0).to_numpy()
            totals = np.zeros((4, len(names), len(names)))
            running_min, running_max = np.full((2, len(names), len(names)), np.nan)
        values = batch.to_numpy(float)
        not_null = ~np.isnan(values)
        indicators = not_null.astype(float)
        centred = np.where(not_null, values - shift, 0)
        totals += [
            indicators.T @ indicators,
            centred.T @ indicators,
            (centred**2).T @ indicators,
            centred.T @ centred,
        ]
        batch_min, batch_max = _pairwise_min_max(values, not_null)
        running_min = np.fmin(running_min, batch_min)
        running_max = np.fmax(running_max, batch_max)
    if shift is None:
        return

    n, sums, squares, products = totals
    means = sums / np.maximum(n, 1)
    stats_a = {
        "mean": means + shift[:, None],
        "squares": squares - sums * means,
        "min": running_min,
        "max": running_max,
    }
    moments = pd.DataFrame(
        {
            "column_a": np.repeat(names, len(names)),
            "column_b": np.tile(names, len(names)),
            "n": n.astype(np.int64).ravel(),
            "products": (products - sums * sums.T / np.maximum(n, 1)).ravel(),
            **{f"{name}_a": matrix.ravel() for name, matrix in stats_a.items()},
            **{f"{name}_b": matrix.T.ravel() for name, matrix in stats_a.items()},
        }
    )
    yield moments[moments["n"] > 0]


def _pairwise_min_max(
    values: np.ndarray, not_null: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max matrices for all column pairs. Complete rows apply to every pair, so are pre-aggregated."""
    is_complete = not_null.all(axis=1)
    extrema = []
    for ufunc in (np.fmin, np.fmax):
        candidates = np.vstack(
            [
                values[~is_complete],
                ufunc.reduce(values[is_complete], axis=0, initial=np.nan),
            ]
        )
        per_pair = [
            ufunc.reduce(candidates[~np.isnan(column)], axis=0, initial=np.nan)
            for column in candidates.T
        ]
        extrema.append(np.column_stack(per_pair))
    return extrema[0], extrema[1]
