"""Stratified splits with exact class counts, which ``sampleBy`` and ``randomSplit`` only approximate.

Each row is hashed on its ID columns. Narrow scans find the hash values at the split boundaries of
each class. A row's split then depends only on its own hash, so the table is never shuffled and
the result is independent of row order and file layout.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import seeded_hash, seeded_uniform
from riskloom.session import collect_bounded, create_small_df

MAX_CLASSES = 100

SplitBoundariesFn = Callable[[int], Sequence[int]]


def class_sizes(rows: DataFrame, label_col: str) -> dict[int, int]:
    """Return the row count of each class present in the data."""
    return dict(
        collect_bounded(
            rows.groupBy(label_col).count(), MAX_CLASSES, f"classes in {label_col}"
        )
    )


def holdout_size(class_size: int, test_fraction: float) -> int:
    """Return the number of test rows for a class, rounded half up."""
    return math.floor(class_size * test_fraction + 0.5)


def with_holdout_split(
    rows: DataFrame,
    label_col: str,
    id_cols: Sequence[str],
    test_fraction: float,
    seed: int,
) -> DataFrame:
    """Add ``data_split`` ('test' or 'train'). ``label_col`` must hold integers and ``id_cols`` form a unique key."""
    split_index = _assign_split_index(
        rows,
        label_col,
        id_cols,
        seed,
        "holdout",
        lambda size: [holdout_size(size, test_fraction)],
    )
    return rows.withColumn(
        "data_split", F.when(split_index == 0, "test").otherwise("train")
    )


def with_validation_split(
    split_df: DataFrame,
    label_col: str,
    id_cols: Sequence[str],
    fraction: float,
    seed: int,
) -> DataFrame:
    """Set ``data_split`` to 'validation' for a fraction of each class's 'train' rows."""
    is_train = F.col("data_split") == "train"
    train_df = split_df.filter(is_train)
    split_index = _assign_split_index(
        train_df,
        label_col,
        id_cols,
        seed,
        "validation",
        lambda size: [holdout_size(size, fraction)],
    )
    return split_df.withColumn(
        "data_split",
        F.when(is_train & (split_index == 0), "validation").otherwise(
            F.col("data_split")
        ),
    )


def with_folds(
    rows: DataFrame, label_col: str, id_cols: Sequence[str], num_folds: int, seed: int
) -> DataFrame:
    """Add a 0-based ``fold_no``. Within each class, fold sizes differ by at most one row."""

    def get_fold_boundaries(size: int) -> list[int]:
        return [size * fold // num_folds for fold in range(1, num_folds)]

    return rows.withColumn(
        "fold_no",
        _assign_split_index(
            rows, label_col, id_cols, seed, "folds", get_fold_boundaries
        ),
    )


def stratified_sample(
    rows: DataFrame, label_col: str, id_cols: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample ``fraction`` of each class, rounding down but keeping at least one row."""
    return rows.filter(
        _assign_split_index(
            rows,
            label_col,
            id_cols,
            seed,
            "sample",
            lambda size: [max(1, int(size * fraction))],
        )
        == 0
    )


def with_key_holdout(rows: DataFrame, key_col: str, modulus: int = 5) -> DataFrame:
    """Add ``data_split`` based only on the key, so an entity's split is stable across new and duplicate rows."""
    return rows.withColumn(
        "data_split", F.when(F.col(key_col) % modulus == 0, "test").otherwise("train")
    )


def _assign_split_index(
    rows: DataFrame,
    label_col: str,
    id_cols: Sequence[str],
    seed: int,
    namespace: str,
    boundaries_fn: SplitBoundariesFn,
) -> Column:
    """Return each row's split index. ``boundaries_fn`` maps a class size to the end rank of each split but the last."""
    spark = rows.sparkSession
    row_hash = seeded_hash(seed, namespace, *id_cols)
    # Using about sqrt(n) buckets keeps both the collected bucket counts and each per-bucket sort small.
    num_buckets = 1 + math.isqrt(sum(class_sizes(rows, label_col).values()))
    bucket = F.floor(seeded_uniform(seed, namespace, *id_cols) * num_buckets)
    hashed_df = rows.select(
        F.col(label_col).cast("bigint").alias("label"),
        bucket.alias("bucket"),
        row_hash.alias("draw"),
    )

    boundaries = _locate_split_boundaries(hashed_df, num_buckets, boundaries_fn)
    rank = F.row_number().over(Window.partitionBy("label", "bucket").orderBy("draw"))
    ranked_df = hashed_df.filter(
        F.col("bucket").isin([boundary[1] for boundary in boundaries])
    ).withColumn("place", rank)
    boundaries_df = create_small_df(
        spark, boundaries, "label bigint, bucket bigint, place bigint"
    )
    boundary_rows = ranked_df.join(
        F.broadcast(boundaries_df), boundaries_df.columns, "left_semi"
    ).collect()
    boundary_hashes = {
        (row.label, row.bucket, row.place): row.draw for row in boundary_rows
    }

    split_index = F.lit(0)
    for boundary in boundaries:
        # A boundary with no matching row ends an empty leading split, so every row falls after it.
        is_later_in_bucket = (
            row_hash > boundary_hashes[boundary]
            if boundary in boundary_hashes
            else F.lit(True)
        )
        is_past_boundary = (bucket > boundary[1]) | (
            (bucket == boundary[1]) & is_later_in_bucket
        )
        split_index += ((F.col(label_col) == boundary[0]) & is_past_boundary).cast(
            "int"
        )
    return split_index


def _locate_split_boundaries(
    hashed_df: DataFrame, num_buckets: int, boundaries_fn: SplitBoundariesFn
) -> list[tuple[int, int, int]]:
    """Return the (class, bucket, rank within bucket) of the last row before each split boundary."""
    max_strata = MAX_CLASSES * num_buckets
    sizes_by_class = defaultdict(dict)
    for label, bucket, size in sorted(
        collect_bounded(
            hashed_df.groupBy("label", "bucket").count(), max_strata, "strata"
        )
    ):
        sizes_by_class[label][bucket] = size

    boundaries = []
    for label, bucket_sizes in sizes_by_class.items():
        nonempty_buckets = list(bucket_sizes)
        offsets = [0, *accumulate(bucket_sizes.values())]
        for rank in boundaries_fn(offsets[-1]):
            index = bisect_left(offsets, rank, lo=1) - 1
            boundaries.append((label, nonempty_buckets[index], rank - offsets[index]))
    return boundaries
