"""Maintain the current value of every metric from a stream of pushes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import series
from riskloom.operators.ordering import latest_by_key
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.workspace import Workspace
from riskloom.streaming.runner import run_stream


def stream_current_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the metrics from each label group's latest push, which replaces all earlier metrics for the group.

    Whole pushes are stored, including empty ones, so that a late-arriving older push cannot restore a cleared metric.
    """
    workspace = Workspace(spark, data_dir, settings)
    pushes_table = workspace.stored(
        "current_pushes",
        SCHEMAS["metric_pushes"],
        lambda df: latest_by_key(df, series.LABEL_COLS, ["pushed_at", "push_id"]),
    )
    pushes_df = series.normalize_labels(workspace.stream("metric_pushes"))
    run_stream(
        workspace,
        "current_metrics",
        pushes_df,
        lambda batch: batch.add_to(pushes_table, batch.rows),
    )
    current_df = latest_by_key(
        series.explode_pushed_metrics(pushes_table.read()),
        series.SERIES_KEY_COLS,
        ["slot"],
    )
    return current_df.select(
        *series.LABEL_COLS, "metric_name", "metric_value", "push_id", "pushed_at"
    )
