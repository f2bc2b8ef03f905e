"""Encode and decode the column-oriented JSON payloads that push features to an online store.

A payload contains its feature view name and, under ``df``, one list per column. The elements at index i
of these lists form one feature row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite_sql
from riskloom.functions.times import iso_text, parse_iso_timestamp
from riskloom.operators.ordering import with_row_numbers
from riskloom.session import materialize
from riskloom.specs import FeatureView

QUARANTINE_DDL = "push_id bigint, slot int, reason string, payload string"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode(history: DataFrame, view: FeatureView, batch_size: int) -> DataFrame:
    """Deduplicate writes and serialize them, in ascending order, into payloads of up to ``batch_size`` rows."""
    write_id = view.tiebreak
    row_numbers = with_row_numbers(
        materialize(history.select(write_id).distinct()), write_id, "place"
    )
    features_sql = ", ".join(f"{finite_sql(name)} as {name}" for name in view.features)
    writes = history.selectExpr(
        write_id, f"struct({write_id}, {view.key}, {view.time}, {features_sql}) as row"
    )
    numbered = writes.dropDuplicates([write_id]).join(row_numbers, write_id)
    rows = numbered.selectExpr(f"(place - 1) div {batch_size} + 1 as batch_no", "row")
    batches = rows.groupBy("batch_no").agg(
        F.expr("sort_array(collect_list(row)) as rows")
    )
    payload = F.struct(
        F.lit(view.name).alias("feature_view_name"),
        F.struct(
            F.col(f"rows.{view.key}").alias(view.key),
            F.transform(f"rows.{view.time}", iso_text).alias(view.time),
            *(F.col(f"rows.{name}").alias(name) for name in view.features),
        ).alias("df"),
        F.lit(True).alias("allow_registry_cache"),
        F.lit(False).alias("transform_on_write"),
    )
    return batches.select(
        "batch_no",
        F.size("rows").alias("row_count"),
        F.array_min(f"rows.{write_id}").alias(f"first_{write_id}"),
        F.array_max(f"rows.{write_id}").alias(f"last_{write_id}"),
        F.to_json(payload).alias("payload"),
    )


def decode(pushes: DataFrame, view: FeatureView) -> DataFrame:
    """Parse each distinct push into one row per entry (1-based ``slot``), or a single row if it is invalid.

    Invalid rows have a ``reason``. Split the result with ``select_valid_entries`` and ``select_rejected_entries``.
    """
    columns = [view.key, view.time, *view.features]
    lengths = F.array(*(F.array_size(f"push.df.{name}") for name in columns))
    times_are_strings = f"forall(push.df.{view.time}, t -> nvl(schema_of_variant(t), 'VOID') in ('STRING', 'VOID'))"
    payload_reason = (
        F.when(F.col("push").isNull(), "not_a_json_object")
        .when(
            ~F.col("push.feature_view_name").eqNullSafe(view.name), "other_feature_view"
        )
        .when(
            F.exists(lengths, F.isnull) | ~F.expr(times_are_strings),
            "absent_or_mistyped_list",
        )
        .when(F.size(F.array_distinct(lengths)) > 1, "uneven_lists")
    )
    deduplicated = pushes.select("push_id", "payload").dropDuplicates(["push_id"])
    zipped = F.arrays_zip(*(f"push.df.{name}" for name in columns))
    # Both uses of the lists must share one projection. Otherwise Catalyst aliases each list and infers a
    # constraint on the reason for every subset of those aliases, which hangs the optimizer.
    validated = deduplicated.withColumn(
        "push", _parse_payload(F.col("payload"), view)
    ).select(
        "push_id", "payload", payload_reason.alias("reason"), zipped.alias("entries")
    )
    entries = validated.withColumn(
        "payload", F.expr("nvl2(reason, payload, null)")
    ).selectExpr(
        "* except (entries)",
        "posexplode_outer(if(reason is null, entries, null)) as (place, entry)",
    )
    rows = entries.selectExpr(
        "push_id", "place + 1 as slot", "entry.*", "reason", "payload"
    )
    rows = rows.withColumn(
        view.time, parse_iso_timestamp(F.col(view.time).try_cast("string"))
    )
    entry_reason = (
        F.when(F.col("slot").isNull(), F.col("reason"))
        .when(F.col(view.key).isNull(), "no_key")
        .when(F.col(view.time).isNull(), "unreadable_time")
    )
    return rows.withColumn("reason", entry_reason)


def select_valid_entries(decoded: DataFrame) -> DataFrame:
    """Return the valid entries as typed feature rows."""
    return decoded.filter("reason is null and slot is not null").drop(
        "reason", "payload"
    )


def select_rejected_entries(decoded: DataFrame) -> DataFrame:
    """Return rejected entries with their slot, and rejected payloads with their raw text."""
    return decoded.filter("reason is not null").select(
        "push_id", "slot", "reason", "payload"
    )


def _parse_payload(payload: Column, view: FeatureView) -> Column:
    """Parse the payload into a struct, or null if it is not a JSON object. Lists of the wrong type become null.

    Timestamps are read as variants because a string field would also accept numbers. Spark ignores text after
    the first JSON value, so a sentinel is appended that the parser reaches only if the payload is well-formed.
    """
    features_ddl = ", ".join(
        f"{name} array<{view.feature_type}>" for name in view.features
    )
    columns_ddl = (
        f"{view.key} array<bigint>, {view.time} array<variant>, {features_ddl}"
    )
    schema = f"array<struct<feature_view_name string, df struct<{columns_ddl}>, payload_length int>>"
    length = F.octet_length(payload)
    with_sentinel = F.concat(
        F.lit("["), payload, F.lit(', {"payload_length": '), length, F.lit("}]")
    )
    parsed = F.array(F.from_json(with_sentinel, schema, _STRICT_JSON_OPTIONS))
    return F.transform(
        parsed,
        lambda values: F.when(F.get(values, 1).payload_length == length, values[0]),
    )[0]
