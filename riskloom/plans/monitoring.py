"""Metrics and time series for the operations dashboard."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import series
from riskloom.plans.prediction import build_responder
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.workspace import Workspace
from riskloom.stores import metrics

# Dashboard time range and step, and the lookback period after which a sample is stale.
DASHBOARD_WINDOW = timedelta(hours=6)
DASHBOARD_STEP = timedelta(minutes=1)
SAMPLE_LOOKBACK = timedelta(minutes=5)

# How often the metrics gateway is scraped.
SCRAPE_INTERVAL = timedelta(seconds=5)


def metric_push_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the numeric values of all new pushes to the metric table, and return that table."""
    workspace = Workspace(spark, data_dir, settings)
    pushes = series.normalize_labels(workspace.read("metric_pushes")).distinct()
    return metrics.add_pushed_metrics(workspace, series.explode_pushed_metrics(pushes))


def metric_push_payloads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each push's numeric values to an outbox in text exposition format. Nothing is sent to the gateway."""
    workspace = Workspace(spark, data_dir, settings)
    return workspace.write(
        series.to_exposition_format(workspace.read("metric_pushes").distinct()),
        "outbox/metric_payloads",
    )


def scraped_metric_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each pushed value with its first and last scrape times before the next push replaced it."""
    pushes = series.normalize_labels(
        Workspace(spark, data_dir, settings).read("metric_pushes")
    )
    periods = series.compute_scrape_periods(pushes, SCRAPE_INTERVAL, settings.now)
    return periods.select(
        "push_id",
        *series.SERIES_KEY_COLS,
        "metric_value",
        "first_scrape",
        "last_scrape",
        "scrape_count",
    )


def latest_job_durations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the duration of each job's latest run, if reported within the past 24 hours."""
    latest_samples = _read_latest_samples(
        Workspace(spark, data_dir, settings),
        "job_duration_seconds",
        timedelta(hours=24),
    )
    return latest_samples.withColumnRenamed("metric_value", "duration_seconds")


def last_successful_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each job's last success time in epoch milliseconds, if reported within the past seven days."""
    latest_samples = _read_latest_samples(
        Workspace(spark, data_dir, settings),
        "job_last_success_timestamp",
        timedelta(days=7),
    )
    return latest_samples.selectExpr(
        "* except (metric_value)", "metric_value * 1000 as last_success_ms"
    )


def dashboard_series(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    selection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Resample the last six hours of each series to one-minute steps, optionally filtering by name and labels."""
    samples = series.select_series(
        Workspace(spark, data_dir, settings).read("metric_samples"), selection or {}
    )
    return series.resample(
        samples,
        settings.now - DASHBOARD_WINDOW,
        settings.now,
        DASHBOARD_STEP,
        SAMPLE_LOOKBACK,
    )


def daily_inference_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily counts of requests, failed requests and scored patients, plus the predicted at-risk rate."""
    workspace = Workspace(spark, data_dir, settings)
    responses = build_responder(workspace).respond(workspace.read("score_requests"))
    at_risk_probabilities = F.filter(
        "probabilities", lambda probability: probability >= settings.serving.threshold
    )
    daily_counts = responses.groupBy(
        F.col("received_at").cast("date").alias("request_date")
    ).agg(
        F.expr("count(*) as request_count"),
        F.expr("count_if(status != 'ok') as failed_count"),
        F.zeroifnull(F.sum(F.array_size("probabilities"))).alias("infer_rows"),
        F.zeroifnull(F.sum(F.array_size(at_risk_probabilities))).alias("at_risk_rows"),
    )
    return daily_counts.withColumn(
        "at_risk_rate", F.try_divide("at_risk_rows", "infer_rows")
    )


def _read_latest_samples(
    workspace: Workspace, metric_name: str, lookback: timedelta
) -> DataFrame:
    samples = series.select_series(
        workspace.read("metric_samples"), {"metric_name": metric_name}
    )
    latest_samples = series.get_latest_samples(
        samples, workspace.settings.now, lookback
    )
    return latest_samples.select(*series.LABEL_COLS, "sampled_at", "metric_value")
