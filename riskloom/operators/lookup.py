"""Look up features in an online table (one row per entity) and audit it against the feature history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import all_null
from riskloom.operators.point_in_time import FEATURE_TIMESTAMP_COL
from riskloom.operators.skew import salted_join
from riskloom.sources.versioned import KeyedReader
from riskloom.specs import FeatureView


def is_valid_id_list(ids_col: str) -> Column:
    """Return whether an id array is non-null, non-empty and contains no nulls."""
    return F.expr(
        f"{ids_col} is not null and size({ids_col}) > 0 and not exists({ids_col}, id -> id is null)"
    )


def lookup_features(
    requests: DataFrame,
    ids_col: str,
    reader: KeyedReader,
    view: FeatureView,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Look up each entity in ``ids_col``, returning one row per ``request_id`` and 1-based ``slot``.

    ``feature_timestamp`` is null if the entity is not found. ``has_features`` is false if it is not found or
    all its features are null. A request without ids yields one row with a null slot. If ``requests`` has been
    shuffled since it was read, pass the original DataFrame as ``sample_from``.
    """
    entries = requests.selectExpr(
        f"* except ({ids_col})", f"posexplode_outer({ids_col}) as (slot, {view.key})"
    )
    lookup_keys = (requests if sample_from is None else sample_from).select(
        F.explode_outer(ids_col).alias(view.key)
    )
    stored = reader(lookup_keys).selectExpr(
        view.key, f"{view.time} as {FEATURE_TIMESTAMP_COL}", *view.features
    )
    stored = stored.withColumn("has_features", ~all_null(view.features))
    joined = salted_join(
        entries, stored, [view.key], ["request_id", "slot"], sample_from=lookup_keys
    )
    return joined.withColumns(
        {"slot": F.col("slot") + 1, "has_features": F.expr("has_features is true")}
    )


def collect_in_request_order(value: str, where: str = "true") -> Column:
    """Aggregate a request's values into an array ordered by slot. Its length is bounded by the request size."""
    return F.expr(
        f"sort_array(collect_list(struct(slot, {value} as value)) filter (where {where})).value"
    )


def audit_store(store: DataFrame, expected: DataFrame, view: FeatureView) -> DataFrame:
    """Return the entities whose stored row is empty or differs from ``expected``, with the most severe ``finding``."""

    def prepare_for_comparison(df: DataFrame, prefix: str) -> DataFrame:
        values = f"struct({', '.join(view.features)}) as {prefix}"
        flagged = df.withColumn("empty", all_null(view.features))
        return flagged.selectExpr(
            view.key,
            f"{view.time} as {prefix}_timestamp",
            f"empty as {prefix}_empty",
            values,
        )

    mismatch_count = " + ".join(
        f"int(not stored.{name} <=> due.{name})" for name in view.features
    )
    compared = (
        prepare_for_comparison(store, "stored")
        .join(prepare_for_comparison(expected, "due"), view.key, "full")
        .selectExpr(
            "*",
            f"if(stored_timestamp is null or due_timestamp is null, null, {mismatch_count}) as differing_features",
        )
    )
    findings = compared.selectExpr(
        view.key,
        """case when stored_timestamp is null then 'missing'
                when stored_empty then 'empty'
                when due_timestamp is null then 'orphan'
                when stored_timestamp < due_timestamp then 'stale'
                when stored_timestamp > due_timestamp then 'ahead'
                when stored != due then 'differs'
           end as finding""",
        "stored_timestamp",
        "due_timestamp",
        "differing_features",
    )
    return findings.filter("finding is not null")
