"""Aggregates for exploratory plots: counts, histograms, density curves and class comparisons.

Every DataFrame broadcast here has at most one row per profiled column and class, or per histogram bin.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators import quantiles
from riskloom.session import create_small_df
from riskloom.specs import ColumnSpec

# Beyond this many bandwidths, a Gaussian kernel underflows to zero in double precision.
_KERNEL_CUTOFF = 39
_MIN_DENSITY = 1e-12


def build_data_dictionary(rows: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Return the description, data type, valid range and measurement level of each declared column."""
    dtypes = dict(rows.dtypes)
    return create_small_df(
        rows.sparkSession,
        [
            (s.name, s.description, dtypes.get(s.name), s.lower, s.upper, s.level)
            for s in specs
        ],
        "column_name string, description string, data_type string, lower_limit double, "
        "upper_limit double, measurement_level string",
    )


def profile_columns(rows: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Return the data dictionary with the total row count and exact statistics of each column's finite values."""
    summary = quantiles.describe_columns(rows, [spec.name for spec in specs])
    dictionary = build_data_dictionary(rows, specs).withColumn(
        "total_rows", rows.selectExpr("count(*)").scalar()
    )
    profile = dictionary.join(F.broadcast(summary), "column_name", "left")
    return profile.fillna(0, ["value_count", "distinct_values"])


def compute_value_frequencies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``row_count`` and relative frequency (``share``) of each non-null value per column."""
    melted = quantiles.melt(rows, columns).filter("value is not null")
    counts = melted.groupBy("column_name", "value").agg(F.expr("count(*) as row_count"))
    totals = counts.groupBy("column_name").agg(F.expr("sum(row_count) as total"))
    with_totals = counts.join(F.broadcast(totals), "column_name")
    return with_totals.selectExpr(
        "column_name", "value", "row_count", "row_count / total as share"
    )


def compute_histograms(
    rows: DataFrame, columns: Sequence[str], bins: int = 30
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    Bins are left-inclusive, and the last also includes its right edge. A constant column uses a range of width 1.
    """
    melted = quantiles.melt_finite_values(rows, columns)
    margin = "if(min(value) = max(value), 0.5d, 0d)"
    bounds = melted.groupBy("column_name").agg(
        F.expr(f"min(value) - {margin} as lo"), F.expr(f"max(value) + {margin} as hi")
    )
    bin_no = F.expr(
        f"int(least({bins - 1}, floor(try_divide((value - lo) * {bins}, hi - lo)))) as bin_no"
    )
    counts = (
        melted.join(F.broadcast(bounds), "column_name")
        .groupBy("column_name", bin_no)
        .count()
    )
    all_bins = bounds.selectExpr("*", f"explode(sequence(0, {bins - 1})) as bin_no")
    return all_bins.join(
        F.broadcast(counts), ["column_name", "bin_no"], "left"
    ).selectExpr(
        "column_name",
        "bin_no",
        f"lo + bin_no * (hi - lo) / {bins} as bin_start",
        f"lo + (bin_no + 1) * (hi - lo) / {bins} as bin_end",
        "coalesce(count, 0) as row_count",
    )


def estimate_kernel_densities(
    counts: DataFrame, by: Sequence[str], points: int = 200
) -> DataFrame:
    """Compute an exact Gaussian KDE per group of value counts, using Scott's rule for the bandwidth.

    The grid extends three bandwidths beyond the group's min and max; constant groups are omitted. Each
    distinct value contributes only to grid points within the kernel cutoff.
    """
    keys = list(by)
    means = counts.groupBy(*keys).agg(F.expr("sum(value * n) / sum(n) as mean"))
    stddev = "sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1))"
    kde_params = (
        counts.join(F.broadcast(means), keys)
        .groupBy(*keys)
        .agg(
            F.expr(f"{stddev} * pow(sum(n), -0.2d) as bandwidth"),
            F.expr("sum(n) as size"),
            F.expr("min(value) as lo"),
            F.expr("max(value) as hi"),
        )
        .filter("lo < hi and bandwidth > 0")
        .selectExpr(
            "*",
            "lo - 3 * bandwidth as start",
            f"(hi - lo + 6 * bandwidth) / {points - 1} as step",
        )
    )
    first_point = (
        f"greatest(0, floor((value - {_KERNEL_CUTOFF} * bandwidth - start) / step))"
    )
    last_point = f"least({points - 1}, ceil((value + {_KERNEL_CUTOFF} * bandwidth - start) / step))"
    kernel = "exp(-pow((start + point_no * step - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    densities = (
        counts.join(F.broadcast(kde_params), keys)
        .selectExpr(
            "*", f"explode(sequence(int({first_point}), int({last_point}))) as point_no"
        )
        .groupBy(*keys, "point_no")
        .agg(F.expr(f"sum(n / size * {kernel}) as density"))
    )
    grid = kde_params.selectExpr("*", f"explode(sequence(0, {points - 1})) as point_no")
    return grid.join(F.broadcast(densities), [*keys, "point_no"], "left").selectExpr(
        *keys,
        "point_no",
        "start + point_no * step as x",
        f"if(density >= {_MIN_DENSITY}, density, 0) as density",
        "bandwidth",
    )


def compute_rates_by_flag(
    rows: DataFrame, flags: Sequence[str], outcome: Column
) -> DataFrame:
    """Compute the row count and outcome rate (in percent) for the yes and no groups of each binary flag."""
    melted = quantiles.melt(rows.withColumn("outcome", outcome), flags, ["outcome"])
    agg_exprs = []
    for label, flag_value in (("yes", 1), ("no", 0)):
        row_count = f"count_if(value = {flag_value})"
        positives = f"count_if(value = {flag_value} and outcome)"
        agg_exprs += [
            f"{row_count} as {label}_rows",
            f"try_divide(100d * {positives}, {row_count}) as {label}_percent",
        ]
    rates = melted.groupBy("column_name").agg(*map(F.expr, agg_exprs))
    flag_names = create_small_df(
        rows.sparkSession, [(name,) for name in flags], "column_name string"
    )
    return flag_names.join(F.broadcast(rates), "column_name", "left").fillna(
        0, ["yes_rows", "no_rows"]
    )


def compute_crosstabs(
    rows: DataFrame, bands: Mapping[str, Column], target: str, classes: Sequence[int]
) -> DataFrame:
    """Cross-tabulate each band expression against the target, with per-class and total row counts."""
    banded = rows.select(target, *(band.alias(name) for name, band in bands.items()))
    class_counts = (
        F.count_if(F.col(target) == label).alias(f"class_{label}") for label in classes
    )
    melted = banded.unpivot([target], list(bands), "band_name", "band")
    return melted.groupBy("band_name", "band").agg(
        *class_counts, F.expr("count(*) as band_rows")
    )
