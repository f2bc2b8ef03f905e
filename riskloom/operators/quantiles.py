"""Exact and approximate quantiles of multiple columns at once.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module counts values
first and then ranks them slice by slice, so it scales to columns of any cardinality.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import double_sql, quoted
from riskloom.functions.numeric import finite_sql, is_finite
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.skew import group_by_input_partition
from riskloom.session import checkpoint, create_small_df

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# The relative rank error of approx_percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_KLL_SIZE = 8192


def melt(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format, returning ``id_columns``, ``column_name`` and ``value``."""
    return rows.unpivot(list(id_columns), list(columns), "column_name", "value")


def melt_finite_values(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    return melt(rows, columns, id_columns).filter(is_finite(F.col("value")))


def count_values(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each finite ``value`` in each column."""
    return (
        melt_finite_values(rows, columns, by)
        .groupBy(*by, "column_name", "value")
        .agg(F.expr("count(*) n"))
    )


def rank_values(
    counts: DataFrame, by: Sequence[str] = (), also_total: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_before`` (the number of smaller values in the group) and ``n_total`` to materialized counts."""
    return with_running_totals(counts, "value", ["n", *also_total], by)


def value_at(rank: Column) -> Column:
    """Aggregate ranked counts to the value at a 0-based rank, or null if the rank is out of range."""
    return F.max(
        F.when(
            (rank >= F.col("n_before")) & (rank < F.expr("n_before + n")),
            F.col("value"),
        )
    )


def interpolate_quantile(
    level: float, size: Column, get_value: Callable[[Column], Column] = value_at
) -> Column:
    """Aggregate ranked counts to the linearly interpolated quantile at position ``level * (size - 1)``."""
    position = (size - 1) * level
    lower = get_value(F.floor(position))
    upper = get_value(F.ceil(position))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def summarize_value_counts(
    counts: DataFrame, by: Sequence[str], levels: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and exact quantiles per group of materialized value counts."""
    ranked = rank_values(
        counts.withColumn("mass", F.expr("value * n")), by, also_total=["mass"]
    )
    sum_of_squares = "sum(n * pow(value - mass_total / n_total, 2))"
    return ranked.groupBy(*by).agg(
        F.expr("sum(n) as value_count"),
        F.expr("count(*) as distinct_values"),
        F.expr("max(mass_total / n_total) as mean_value"),
        F.expr(
            f"sqrt(try_divide(if(count(*) = 1, 0, {sum_of_squares}), sum(n) - 1)) as std_value"
        ),
        F.expr("min(value) as min_value"),
        *(
            interpolate_quantile(level, F.col("n_total")).alias(name)
            for name, level in levels.items()
        ),
        F.expr("max(value) as max_value"),
    )


def describe_columns(
    rows: DataFrame, columns: Sequence[str], levels: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Apply ``summarize_value_counts`` to each column that has at least one finite value."""
    return summarize_value_counts(
        checkpoint(count_values(rows, columns)), ["column_name"], levels
    )


def estimate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float],
    finite_only: bool = True,
) -> DataFrame:
    """Estimate each column's quantiles with KLL sketches in one scan. Only the sketches are shuffled."""
    levels_sql = f"array({', '.join(map(double_sql, levels))})"
    to_sql = finite_sql if finite_only else quoted
    sketches = (
        F.expr(f"kll_sketch_agg_double(double({to_sql(name)}), {_KLL_SIZE})").alias(
            name
        )
        for name in columns
    )
    partial_sketches = melt(
        group_by_input_partition(rows.select(*columns)).agg(*sketches), columns
    )
    # Ensure every column gets a row, even if the input is empty.
    placeholders = create_small_df(
        rows.sparkSession,
        [(name, None) for name in columns],
        "column_name string, value binary",
    )
    merged_sketch = F.expr(f"kll_merge_agg_double(value, {_KLL_SIZE}) as sketch")
    per_column = (
        partial_sketches.union(placeholders).groupBy("column_name").agg(merged_sketch)
    )
    return per_column.selectExpr(
        "*", f"explode({levels_sql}) as quantile_level"
    ).selectExpr(
        "column_name",
        "quantile_level",
        "kll_sketch_get_n_double(sketch) as value_count",
        f"if(value_count = 0, null, map_from_arrays({levels_sql}, "
        f"kll_sketch_get_quantile_double(sketch, {levels_sql}))[quantile_level]) as estimate",
    )
