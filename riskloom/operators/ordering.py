"""Exact ranks and running totals that never put a large group into one task.

A window over a group is computed by a single task. Here the ordering column is first cut into slices of
about equal size. Windows then run within a slice, and each slice starts from the total of those before
it, which comes from a pre-aggregated table with one row per group and slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.literals import quoted
from riskloom.operators import skew

SLICE_COL = "_slice"

ROWS_PER_SORT = 400_000


def compute_slice_boundaries(rows: DataFrame, column: str) -> list[float]:
    """Values of a numeric column that cut the table into even slices; none for a small table."""
    values = sorted(
        row[0]
        for row in skew.sample_for_skew(rows.select(column))
        if row[0] is not None
    )
    return values[skew.SAMPLE_ROWS_PER_SLICE :: skew.SAMPLE_ROWS_PER_SLICE]


def with_slice_id(rows: DataFrame, column: str, cuts: Sequence[float]) -> DataFrame:
    """Add ``SLICE``: how many of the distinct finite ``cuts`` lie at or below the column's value."""
    borders = sorted({float(cut) + 0.0 for cut in cuts if math.isfinite(cut)})
    if not borders:
        return rows.withColumn(SLICE_COL, F.when(F.col(column).isNotNull(), 0))
    # Adding zero turns -0.0 into 0.0, which Bucketizer would tell apart.
    numbers = rows.withColumn("_number", F.col(column) + 0.0)
    bucketizer = Bucketizer(
        splits=[-math.inf, *borders, math.inf], inputCol="_number", outputCol=SLICE_COL
    )
    return (
        bucketizer.transform(numbers)
        .withColumn(SLICE_COL, F.col(SLICE_COL).cast("int"))
        .drop("_number")
    )


def with_running_totals(
    rows: DataFrame, order: str, amounts: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<amount>_before``, summed over the group's earlier rows, and the group's ``<amount>_total``.

    ``order`` is numeric, and neither it nor ``by`` holds nulls. ``rows`` is read several times, so it
    should be a scan or a stored table.
    """
    cuts = compute_slice_boundaries(rows, order)
    sliced = with_slice_id(rows, order, cuts)
    in_slice = [*by, SLICE_COL]
    if not cuts:
        return _with_window_totals(sliced, in_slice, order, amounts).drop(SLICE_COL)

    sums = sliced.groupBy(*in_slice).agg(
        *(F.sum(amount).alias(f"_{amount}") for amount in amounts)
    )
    starts = _with_window_totals(
        sums, by, SLICE_COL, [f"_{amount}" for amount in amounts]
    )
    return (
        _with_window_totals(sliced, in_slice, order, amounts)
        .join(starts, in_slice)
        .selectExpr(
            *map(quoted, rows.columns),
            *(
                f"_{amount}_before + {amount}_before as {amount}_before"
                for amount in amounts
            ),
            *(f"_{amount}_total as {amount}_total" for amount in amounts),
        )
    )


def with_row_numbers(
    rows: DataFrame, order: str, output: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows 1..N as ``running_totals`` orders them, replacing any column ``output``."""
    totals = with_running_totals(
        rows.withColumn("_rows", F.lit(1)), order, ["_rows"], by
    )
    return totals.withColumn(output, F.col("_rows_before") + 1).drop(
        "_rows", "_rows_before", "_rows_total"
    )


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Each key's whole row that is greatest in ``order``, where null is least.

    This is an aggregate, so a hot key is reduced to one row per task before the shuffle.
    """
    others = ", ".join(quoted(name) for name in rows.columns if name not in keys)
    winner = F.expr(f"max_by(struct({others}), struct({', '.join(order)})) as _winner")
    return (
        rows.groupBy(*keys)
        .agg(winner)
        .selectExpr(
            *(
                quoted(name) if name in keys else f"_winner.{quoted(name)}"
                for name in rows.columns
            )
        )
    )


def latest_by_key_partitioned(
    rows: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """``latest_by`` for a table of any size. ``rows`` is read several times, so it should be a scan.

    On its own, ``latest_by`` sorts all that a task reads, and a split of well-compressed files holds millions of
    rows. Here they are first dealt out by key, about ``ROWS_PER_SORT`` to a task, and a hot key to several tasks.
    """
    tasks = math.ceil(rows.count() / ROWS_PER_SORT)
    if tasks <= 1:
        return latest_by_key(rows, [key], order)
    key_hash = F.xxhash64(key)
    if hot := skew.find_hot_keys(
        row[0] for row in skew.sample_for_skew(rows.select(key_hash.alias("key")))
    ):
        salted = rows.withColumn(
            "_salt", F.pmod(F.hash(*order), skew.salt_count(key_hash, hot))
        )
        rows = latest_by_key(
            salted.repartition(tasks, key, "_salt"), [key, "_salt"], order
        ).drop("_salt")
    return latest_by_key(rows.repartition(tasks, key), [key], order)


def _with_window_totals(
    rows: DataFrame, by: Sequence[str], order: str, amounts: Sequence[str]
) -> DataFrame:
    group = Window.partitionBy(*by).orderBy(order)
    earlier = group.rowsBetween(Window.unboundedPreceding, -1)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.select(
        "*",
        *(
            F.zeroifnull(F.sum(amount).over(earlier)).alias(f"{amount}_before")
            for amount in amounts
        ),
        *(F.sum(amount).over(whole).alias(f"{amount}_total") for amount in amounts),
    )
