"""Labelled metric time series: parsing pushed metrics, latest-sample lookups, and resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import parse_metric_value
from riskloom.functions.times import epoch_micros, moment
from riskloom.operators.ordering import latest_by_key
from riskloom.session import materialize

LABEL_COLS = ["job_name", "site", "model_name"]
SERIES_KEY_COLS = ["metric_name", *LABEL_COLS]

_METRIC_NAME_PATTERN = r"\A[A-Za-z_:][A-Za-z0-9_:]*\z"
_PATH_SAFE_LABEL_PATTERN = r"\A[A-Za-z0-9_-][A-Za-z0-9_.-]*\z"
_EPOCH = datetime(1970, 1, 1)

# Each time bucket (the "stretch" column) spans 2**16 scrapes.
_TIME_BUCKET_BITS = 16


def normalize_labels(rows: DataFrame) -> DataFrame:
    """Replace a null ``model_name`` with an empty string, so both identify the same series."""
    return rows.fillna("", ["model_name"])


def explode_pushed_metrics(pushes: DataFrame) -> DataFrame:
    """Explode ``metrics`` into one row per named numeric entry, with its 1-based position in ``slot``."""
    exploded = pushes.selectExpr(
        "* except (metrics)", "posexplode(metrics) as (place, entry)"
    )
    parsed = exploded.withColumns(
        {
            "slot": F.col("place") + 1,
            "metric_name": F.col("entry.metric_name"),
            "metric_value": parse_metric_value(F.col("entry.value_text")),
        }
    )
    return parsed.filter("metric_name is not null and metric_value is not null").drop(
        "place", "entry"
    )


def to_exposition_format(pushes: DataFrame) -> DataFrame:
    """Format each push for a metrics gateway: a ``path`` built from its labels and a ``body`` of name-value lines.

    The gateway rejects an entire push if any metric name is duplicated or malformed. Metrics are therefore
    deduplicated by name, keeping the last parseable value, and malformed names are moved to ``rejected_names``.
    """

    def format_line(entry: Column) -> Column:
        value_text = F.replace(
            entry.metric_value.cast("string"), F.lit("Infinity"), F.lit("Inf")
        )
        return F.concat(entry.metric_name, F.lit(" "), value_text, F.lit("\n"))

    model_segment = F.when(
        F.col("model_name") != "", _encode_path_segment("model", "model_name")
    )
    path = F.concat_ws(
        "/",
        F.lit("/metrics"),
        _encode_path_segment("job", "job_name"),
        _encode_path_segment("site", "site"),
        model_segment,
    )
    deduplicated = pushes.select(
        "push_id", path.alias("path"), _deduplicate_metrics().alias("entries")
    )
    valid_entries = F.filter(
        "entries", lambda entry: entry.metric_name.rlike(_METRIC_NAME_PATTERN)
    )
    return deduplicated.select(
        "push_id",
        "path",
        F.size(valid_entries).alias("line_count"),
        F.array_join(F.transform(valid_entries, format_line), "").alias("body"),
        F.filter(
            "entries.metric_name", lambda name: ~name.rlike(_METRIC_NAME_PATTERN)
        ).alias("rejected_names"),
    )


def compute_scrape_periods(
    pushes: DataFrame, interval: timedelta, until: datetime
) -> DataFrame:
    """Return the range of scrapes that observe each pushed metric, up to and including ``until``.

    Scrapes occur at every multiple of ``interval``, and a push is exposed until the next push with the same labels.
    The next push is looked up within the same time bucket, falling back to the first push of a later bucket,
    so each window sort covers at most one time bucket of a label set.
    """
    interval_micros = interval // timedelta(microseconds=1)
    last_scrape = (until - _EPOCH) // interval
    pushed_micros = epoch_micros(F.col("pushed_at"))
    indexed = pushes.withColumn(
        "first",
        F.call_function(
            "div",
            pushed_micros + F.pmod(-pushed_micros, F.lit(interval_micros)),
            F.lit(interval_micros),
        ),
    )
    scraped = latest_by_key(
        indexed.filter(F.col("first") <= last_scrape),
        [*LABEL_COLS, "first"],
        ["pushed_at", "push_id"],
    )
    scraped = materialize(
        scraped.withColumn("stretch", F.shiftright("first", _TIME_BUCKET_BITS))
    )

    bucket_starts = scraped.groupBy(*LABEL_COLS, "stretch").agg(
        F.min("first").alias("start")
    )
    next_bucket_start = (
        F.lead("start")
        .over(Window.partitionBy(*LABEL_COLS).orderBy("stretch"))
        .alias("following")
    )
    next_in_bucket = F.lead("first").over(
        Window.partitionBy(*LABEL_COLS, "stretch").orderBy("first")
    )
    periods = scraped.join(
        bucket_starts.select(*LABEL_COLS, "stretch", next_bucket_start),
        [*LABEL_COLS, "stretch"],
    )
    return periods.withColumn(
        "last", F.coalesce(next_in_bucket, "following", F.lit(last_scrape + 1)) - 1
    ).select(
        "push_id",
        *LABEL_COLS,
        F.inline(_deduplicate_metrics()),
        *(
            (moment(_EPOCH) + F.lit(interval) * F.col(bound)).alias(f"{bound}_scrape")
            for bound in ("first", "last")
        ),
        F.expr("last - first + 1 as scrape_count"),
    )


def select_series(samples: DataFrame, selector: Mapping[str, str]) -> DataFrame:
    """Return the non-null samples whose ``metric_name`` and labels match ``selector``."""
    unknown_labels = sorted(set(selector) - set(SERIES_KEY_COLS))
    if unknown_labels:
        raise ValueError(f"series have no labels {unknown_labels}")
    filtered = normalize_labels(samples).filter("metric_value is not null")
    for label, value in selector.items():
        filtered = filtered.filter(F.col(label) == value)
    return filtered


def get_latest_samples(
    samples: DataFrame, now: datetime, lookback: timedelta
) -> DataFrame:
    """Return the latest sample per series in the lookback window ending at ``now``, breaking ties by highest value."""
    return latest_by_key(
        _filter_time_range(samples, now - lookback, now),
        SERIES_KEY_COLS,
        ["sampled_at", "metric_value"],
    )


def resample(
    samples: DataFrame,
    start: datetime,
    end: datetime,
    step: timedelta,
    lookback: timedelta,
) -> DataFrame:
    """Resample each series onto a regular ``point_time`` grid, forward-filling values within ``lookback``.

    Points with no sample in range are omitted. Samples are reduced to the latest per series and step before any
    sort or explode, so the cost per series is bounded by the grid size regardless of the sampling rate.
    """
    last_index = (end - start) // step
    lookback_steps = math.ceil(lookback / step)
    grid_origin = moment(
        start - (lookback_steps + 1) * step + timedelta(microseconds=1)
    )

    def ceil_to_grid_index(timestamp: Column) -> Column:
        return (
            F.call_function("div", timestamp - grid_origin, F.lit(step))
            - lookback_steps
        )

    sampled_at = F.col("sampled_at")
    indexed = _filter_time_range(samples, start - lookback, end).withColumn(
        "first", ceil_to_grid_index(sampled_at)
    )
    latest = latest_by_key(
        indexed, [*SERIES_KEY_COLS, "first"], ["sampled_at", "metric_value"]
    )
    next_sample_index = F.lead("first").over(
        Window.partitionBy(*SERIES_KEY_COLS).orderBy("first")
    )
    stop_index = F.least(
        next_sample_index,
        ceil_to_grid_index(sampled_at + F.lit(lookback)),
        F.lit(last_index + 1),
    )
    fill_ranges = latest.withColumn("last", stop_index - 1).filter(
        "last >= greatest(first, 0)"
    )
    points = fill_ranges.selectExpr(
        "*", "explode(sequence(greatest(first, 0), last)) as point"
    )
    point_time = moment(start) + F.lit(step) * F.col("point")
    return points.select(
        *SERIES_KEY_COLS, point_time.alias("point_time"), "metric_value"
    )


def _deduplicate_metrics() -> Column:
    """Parse ``metrics`` into name-value structs, keeping the last parseable entry for each non-null name."""

    def parse_entry(entry: Column) -> Column:
        value = parse_metric_value(entry.value_text)
        return F.struct(
            entry.metric_name.alias("metric_name"), value.alias("metric_value")
        )

    def keep_first_per_name(entries: Column) -> Column:
        names = entries.metric_name
        return F.transform(
            F.array_distinct(names),
            lambda name: entries[F.array_position(names, name) - 1],
        )

    valid_entries = F.filter(
        F.transform("metrics", parse_entry),
        lambda entry: entry.metric_name.isNotNull() & entry.metric_value.isNotNull(),
    )
    # Bind the array to a lambda argument so the values are parsed once, rather than once per name.
    return F.reverse(
        F.transform(F.array(F.reverse(valid_entries)), keep_first_per_name)[0]
    )


def _encode_path_segment(label: str, col_name: str) -> Column:
    """Encode a label as a gateway path segment, using URL-safe Base64 for unsafe values and '=' for an empty one."""
    value = F.col(col_name)
    encoded = F.when(value == "", "=").otherwise(
        F.translate(F.base64(value.cast("binary")), "+/\r\n", "-_")
    )
    plain_segment = F.when(
        value.rlike(_PATH_SAFE_LABEL_PATTERN), F.concat(F.lit(f"{label}/"), value)
    )
    return plain_segment.otherwise(F.concat(F.lit(f"{label}@base64/"), encoded))


def _filter_time_range(
    samples: DataFrame, after: datetime, until: datetime
) -> DataFrame:
    return samples.filter(
        (F.col("sampled_at") > moment(after)) & (F.col("sampled_at") <= moment(until))
    )
