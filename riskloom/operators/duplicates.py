"""Duplicate detection over a set of numeric columns, using null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import quoted
from riskloom.operators.ordering import with_row_numbers
from riskloom.operators.skew import group_by_input_partition, salted_join
from riskloom.session import materialize

# 2**18 registers give a standard error of 0.2%, and near-exact counts for small tables.
_SKETCH_BITS = 18

# Spark's hash functions skip nulls, so substitute a sentinel to preserve the positions of the other values.
_NULL_SENTINEL = "double('nan')"


def deduplicate_with_counts(
    rows: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Deduplicate on ``columns``, returning each group's minimum ``row_id``, values and row count (``copies``)."""
    groups = rows.groupBy(*columns).agg(
        F.min(row_id).alias(row_id), F.expr("count(*) as copies")
    )
    return groups.selectExpr(row_id, *columns, "copies")


def merge_duplicate_groups(
    groups: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Merge the ``deduplicate_with_counts`` results of multiple batches."""
    merged = groups.groupBy(*columns).agg(
        F.min(row_id).alias(row_id), F.expr("sum(copies) as copies")
    )
    return merged.selectExpr(row_id, *columns, "copies")


def join_duplicate_groups(
    rows: DataFrame, groups: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Return the ``row_id`` of every row that matches one of ``groups``, with that group's other columns.

    The join key is a hash because Spark is several times slower on a key of many floats. The values are
    compared after the join, using a predicate that Catalyst does not rewrite into a join key.
    """
    columns_sql = ", ".join(map(quoted, columns))
    join_key = f"xxhash64(transform(array({columns_sql}), value -> coalesce(value, {_NULL_SENTINEL}))) as _hash"
    keyed = rows.selectExpr(row_id, join_key, f"array({columns_sql}) as _values")
    lookup = groups.selectExpr(
        f"* except ({columns_sql})", join_key, f"array({columns_sql}) as _set"
    )
    joined = salted_join(keyed, lookup, ["_hash"], [row_id], "inner")
    return joined.filter("_values >= _set and _values <= _set").drop(
        "_hash", "_values", "_set"
    )


def find_duplicate_rows(
    rows: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Return duplicates after the first occurrence, with ``first_<row_id>``, ``copy_no`` (1-based) and ``set_size``.

    Only the ids of duplicate rows are ranked, and ranking is done in slices, so groups can be of any size.
    """
    first_id = f"first_{row_id}"
    groups = materialize(
        deduplicate_with_counts(rows, columns, row_id).filter("copies > 1")
    )
    members = join_duplicate_groups(
        rows,
        groups.withColumnsRenamed({row_id: first_id, "copies": "set_size"}),
        columns,
        row_id,
    )
    duplicates = materialize(
        members.filter(f"{row_id} > {first_id}").select(row_id, first_id, "set_size")
    )
    return with_row_numbers(duplicates, row_id, "copy_no", by=[first_id]).select(
        row_id, first_id, "copy_no", "set_size"
    )


def estimate_duplicates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate duplicates over numeric columns with HyperLogLog, in one scan and without shuffling the rows."""
    hash_inputs = ", ".join(
        f"coalesce({quoted(name)}, {_NULL_SENTINEL})" for name in columns
    )
    sketches = group_by_input_partition(
        rows.selectExpr(f"xxhash64({hash_inputs}) as hash")
    ).agg(
        F.expr("count(*) as n"), F.hll_sketch_agg("hash", _SKETCH_BITS).alias("sketch")
    )
    counts = sketches.selectExpr(
        "coalesce(sum(n), 0) as total_rows",
        "least(sum(n), hll_sketch_estimate(hll_union_agg(sketch))) as distinct_estimate",
    )
    return counts.selectExpr(
        "*",
        "total_rows - distinct_estimate as duplicate_estimate",
        "coalesce(try_divide(100d * (total_rows - distinct_estimate), total_rows), 0) duplicate_percentage",
    )
