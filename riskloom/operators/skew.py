"""Mitigate data skew, mainly by detecting hot keys and salting them across tasks.

Sampling only affects how rows are partitioned, never the results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.literals import quoted
from riskloom.session import parallelism

# Spark config key and default for the minimum number of rows that justifies a separate task.
MIN_SLICE_ROWS_OPTION = "spark.riskloom.minSliceRows"
MIN_SLICE_ROWS = 50_000

SAMPLE_ROWS_PER_SLICE = 32

_TASK_GROUPS = 1000


def max_slice_count(spark: SparkSession) -> int:
    """Return the number of slices to split a large table into to keep tasks balanced."""
    return min(16_384, max(32, 2 * parallelism(spark)))


def sample_for_skew(rows: DataFrame) -> list[tuple]:
    """Sample ``SAMPLE_ROWS_PER_SLICE`` random rows per slice, or none if the table is too small to split.

    Rows are randomly assigned to a fixed number of buckets. Each bucket yields a row count and one sampled row,
    so a single scan is enough.
    """
    spark = rows.sparkSession
    bucket_id = F.floor(F.rand(0) * SAMPLE_ROWS_PER_SLICE * max_slice_count(spark))
    grouped = rows.withColumns({"_slot": bucket_id, "_draw": F.rand(2**31)}).groupBy(
        "_slot"
    )
    buckets = grouped.agg(
        F.count("*"), *(F.min_by(quoted(name), "_draw") for name in rows.columns)
    ).collect()
    num_slices = sum(size for _, size, *_ in buckets) // int(
        spark.conf.get(MIN_SLICE_ROWS_OPTION, str(MIN_SLICE_ROWS))
    )
    if num_slices < 2:
        return []
    return [
        bucket[2:] for bucket in sorted(buckets)[: SAMPLE_ROWS_PER_SLICE * num_slices]
    ]


def find_hot_keys(sampled_keys: Iterable[Hashable]) -> dict[Hashable, int]:
    """Map each key that fills at least half a slice to its salt count, the number of half slices it needs."""
    threshold = SAMPLE_ROWS_PER_SLICE // 2
    return {
        key: 1 + count // threshold
        for key, count in Counter(sampled_keys).items()
        if count >= threshold
    }


def salt_count(key: Column, hot_keys: Mapping[int, int]) -> Column:
    """Return the number of salts for an integer key: its count from ``find_hot_keys``, or 1 if it is not hot."""
    if not hot_keys:
        return F.lit(1)
    salt_counts = F.expr(
        f"map({', '.join(f'{value}L, {count}' for value, count in hot_keys.items())})"
    )
    return F.when(key.isin(list(hot_keys)), salt_counts[key]).otherwise(1)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that handles skew in ``rows`` on any join key, including null.

    Hot keys are salted with a hash of ``salt_cols``, which should vary within a key, and only their ``lookup``
    rows are replicated. If ``rows`` is expensive to compute, pass a plain scan with a similar key distribution
    as ``sample_from``. Spark still broadcasts ``lookup`` if it is small enough.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in join_keys)
    )
    sample = sample_for_skew(
        (rows if sample_from is None else sample_from).select(key_hash.alias("key"))
    )
    hot_keys = find_hot_keys(row[0] for row in sample)
    if not hot_keys:
        return rows.join(lookup, list(join_keys), how)
    num_salts = salt_count(key_hash, hot_keys)
    salted = rows.withColumn("_salt", F.pmod(F.hash(*salt_cols), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def repartition_if_few_files(rows: DataFrame, id_col: str) -> DataFrame:
    """Repartition ahead of expensive per-row work, but only if there are fewer input files than cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, id_col)
        if len(rows.inputFiles()) < num_cores
        else rows
    )


def group_by_input_partition(
    rows: DataFrame, group_cols: Sequence[str] = ()
) -> GroupedData:
    """Group by ``group_cols`` and input partition, so per-partition sketches can be merged in two stages."""
    return rows.withColumn("_tasks", F.spark_partition_id() % _TASK_GROUPS).groupBy(
        *group_cols, "_tasks"
    )
