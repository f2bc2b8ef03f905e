"""Point-in-time joins: retrieve an entity's features as of a timestamp, without leaking future values.

Feature rows and observations are unioned into one sorted timeline per entity, and features are forward-filled
onto the observations. This takes one shuffle and avoids join fan-out. A hot key's timeline is split into
time slices, each seeded with the latest feature row from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.literals import quoted
from riskloom.functions.times import epoch_micros, moment
from riskloom.operators import skew
from riskloom.operators.ordering import SLICE_COL, with_slice_id
from riskloom.session import materialize
from riskloom.specs import FeatureService, FeatureView

FEATURE_TIMESTAMP_COL = "feature_timestamp"

_TIMELINE_PARTITION_COLS = ("_key", SLICE_COL, "_salt")

# Every integer below this limit is exactly representable as a double.
_MAX_EXACT_DOUBLE_INT = 2**53

# Caps the pruning index at this many rows of four numbers (32 MB), regardless of the observation count.
PRUNING_BUCKETS = 2**20


def prune_history(
    history: DataFrame,
    observations: DataFrame,
    view: FeatureView,
    num_buckets: int = PRUNING_BUCKETS,
) -> DataFrame:
    """Drop most ``history`` rows that ``join_features`` would shuffle unnecessarily. No match is lost.

    One scan of the observations builds an index with a key bitmap and a time range per hash bucket. A history
    row is kept if its key's bit is set and it is servable within that range. If the history is partitioned by
    its timestamp, only partitions within the overall time range are read.
    """
    key_type = (
        history.select(view.key).union(observations.select(view.key)).schema[0].dataType
    )
    key_hash = f"xxhash64(cast({view.key} as {key_type.simpleString()}))"
    bucket_exprs = (
        f"pmod(shiftright({key_hash}, 6), {num_buckets}) as _group",
        f"shiftleft(1L, int({key_hash} & 63)) as _bit",
    )
    time = F.col(view.time)
    time_bounds = (F.min(time) - F.lit(view.lifetime)).alias("_from"), F.max(
        time
    ).alias("_until")
    bucketed = observations.filter(
        F.col(view.key).isNotNull() & time.isNotNull()
    ).selectExpr(view.time, *bucket_exprs)
    index = materialize(
        bucketed.groupBy("_group").agg(F.bit_or("_bit").alias("_bits"), *time_bounds)
    )

    in_overall_range = time.between(
        index.select(F.min("_from")).scalar(), index.select(F.max("_until")).scalar()
    )
    candidates = (
        history.filter(in_overall_range)
        .selectExpr("*", *bucket_exprs)
        .join(F.broadcast(index), "_group")
    )
    pruned = candidates.filter(
        F.expr("_bits & _bit != 0") & time.between(F.col("_from"), F.col("_until"))
    )
    return pruned.select(*map(quoted, history.columns))


def join_as_of(
    observations: DataFrame,
    history: DataFrame,
    view: FeatureView,
    drop_copies: bool = False,
    by_key: bool = False,
) -> DataFrame:
    """Add a ``match`` struct with the entity's latest history row at or before the observation, ignoring TTL.

    ``match`` is null if there is no such row or the observation's key or timestamp is null. All observations are
    kept unless ``drop_copies`` is set, which deduplicates them. Set ``by_key`` only if there are no hot keys: it
    skips skew sampling and range-partitions by key, so the single shuffle also sorts the result.
    """
    sample = (
        []
        if by_key
        else skew.sample_for_skew(
            _build_timeline(observations, history, view).select("_key", "_position")
        )
    )
    hot_keys = skew.find_hot_keys(key for key, _ in sample)
    timeline = _build_timeline(
        observations.distinct() if drop_copies else observations, history, view
    )
    if hot_keys:
        timeline = _split_skewed_timelines(
            timeline, hot_keys, [pos for key, pos in sample if key in hot_keys]
        )
    if by_key:
        timeline = timeline.repartitionByRange("_key")
    fill_window = (
        Window.partitionBy(*(_TIMELINE_PARTITION_COLS if hot_keys else ["_key"]))
        .orderBy("_position", f"match.{view.tiebreak}")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = timeline.withColumn(
        "match", F.last("match", True).over(fill_window)
    ).filter("_row is not null")
    return matched.selectExpr("_row.*", "match")


def is_within_ttl(view: FeatureView, feature_time: Column, as_of: Column) -> Column:
    """Return whether a feature row's age at ``as_of`` is at most the view's TTL."""
    return feature_time >= as_of - F.lit(view.lifetime)


def join_features(
    observations: DataFrame,
    history: DataFrame,
    view: FeatureView,
    drop_copies: bool = False,
    by_key: bool = False,
) -> DataFrame:
    """Add the tiebreak, ``feature_timestamp`` and features of the latest unexpired row as of each observation."""
    within_ttl = is_within_ttl(
        view, F.col(f"match.{FEATURE_TIMESTAMP_COL}"), F.col(view.time)
    )
    matched = join_as_of(observations, history, view, drop_copies, by_key)
    # Unpacking with a generator evaluates the TTL check once; a projection would repeat it for every feature.
    unpacked = matched.select("*", F.inline_outer(F.when(within_ttl, F.array("match"))))
    return unpacked.selectExpr(
        *map(quoted, observations.columns),
        view.tiebreak,
        FEATURE_TIMESTAMP_COL,
        *view.features,
    )


def join_feature_service(
    observations: DataFrame,
    service: FeatureService,
    histories: Mapping[str, DataFrame],
    by_key: bool = False,
) -> DataFrame:
    """Join the features of every view in a feature service. ``histories`` is keyed by view name."""
    for view in service.views:
        joined = join_features(observations, histories[view.name], view, by_key=by_key)
        observations = joined.drop(view.tiebreak, FEATURE_TIMESTAMP_COL)
    return observations


def is_servable(view: FeatureView, as_of: datetime) -> Column:
    """Return whether a history row is neither expired nor future-dated at ``as_of``."""
    return F.col(view.time).between(moment(as_of - view.lifetime), moment(as_of))


def build_snapshots(
    history: DataFrame, view: FeatureView, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return every entity's features ``as_of`` each of a few fixed timestamps, using a single aggregation."""

    def build_snapshot(as_of: datetime) -> Column:
        latest = F.max(F.when(is_servable(view, as_of), _feature_struct(view)))
        return F.struct(moment(as_of).alias("as_of"), latest.alias("match"))

    per_entity = history.groupBy(view.key).agg(
        F.array(*map(build_snapshot, sorted(set(timestamps)))).alias("_all")
    )
    match_fields = (f"match.{name}" for name in (FEATURE_TIMESTAMP_COL, *view.features))
    return per_entity.select(view.key, F.inline("_all")).select(
        view.key, "as_of", *match_fields
    )


def _feature_struct(view: FeatureView) -> Column:
    """Pack a history row into a struct that sorts by timestamp, then tiebreak."""
    return F.expr(
        f"struct({view.time} as {FEATURE_TIMESTAMP_COL}, {view.tiebreak}, {', '.join(view.features)})"
    )


def _build_timeline(
    observations: DataFrame, history: DataFrame, view: FeatureView
) -> DataFrame:
    key, time = F.col(view.key), F.col(view.time)
    # Observations get odd positions so they sort just after feature rows from the same microsecond.
    position = epoch_micros(time) * 2
    valid_history = history.filter(key.isNotNull() & time.isNotNull())
    feature_rows = valid_history.select(
        key.alias("_key"),
        position.alias("_position"),
        _feature_struct(view).alias("match"),
    )
    observation_rows = observations.select(
        key.alias("_key"),
        (position + 1).alias("_position"),
        F.struct("*").alias("_row"),
    )
    return feature_rows.unionByName(observation_rows, allowMissingColumns=True)


def _split_skewed_timelines(
    timeline: DataFrame, hot_keys: Iterable, sampled_positions: Sequence[int | None]
) -> DataFrame:
    """Split hot keys' timelines into slices, seeding each with the latest feature row from preceding slices.

    A hot position gets its own slice, whose rows are independent of each other, as are observations that
    cannot match. Both are salted to spread them across partitions.
    """
    positions = sorted(
        pos
        for pos in sampled_positions
        if pos is not None and abs(pos) < _MAX_EXACT_DOUBLE_INT
    )
    hot_positions = skew.find_hot_keys(positions)
    boundaries = [
        *positions[:: skew.SAMPLE_ROWS_PER_SLICE // 2],
        *hot_positions,
        *(pos + 1 for pos in hot_positions),
    ]
    is_hot = F.col("_key").isin([key for key in hot_keys if key is not None])
    marked = timeline.withColumn("_hot_position", F.when(is_hot, F.col("_position")))

    cannot_match = F.expr("_key is null or _position is null")
    num_salts = skew.salt_count(F.col("_hot_position"), hot_positions)
    num_salts = F.when(
        cannot_match, skew.max_slice_count(timeline.sparkSession)
    ).otherwise(num_salts)
    sliced = with_slice_id(marked, "_hot_position", boundaries).withColumn(
        "_salt", F.pmod(F.hash("_row"), num_salts)
    )

    preceding_slices = (
        Window.partitionBy("_key")
        .orderBy(SLICE_COL)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    latest = (
        sliced.filter(is_hot)
        .groupBy(*_TIMELINE_PARTITION_COLS)
        .agg(F.max("match").alias("match"))
    )
    seed_rows = latest.withColumn("match", F.max("match").over(preceding_slices))
    # Feature rows at a hot position are only needed as seed rows, which have a null position and so sort first.
    return sliced.filter(F.col("_row").isNotNull() | (num_salts == 1)).unionByName(
        seed_rows, allowMissingColumns=True
    )
