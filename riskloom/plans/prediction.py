"""Batch inference with registered models on logged requests, the online store and historical diagnoses."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.diabetes import FEATURE_VIEW, FEATURES
from riskloom.functions.numeric import all_null
from riskloom.functions.risk import prediction_columns
from riskloom.functions.times import format_month
from riskloom.models.serving import Responder, score_with_each
from riskloom.operators.lookup import (
    collect_in_request_order,
    is_valid_id_list,
    lookup_features,
)
from riskloom.operators.point_in_time import FEATURE_TIMESTAMP_COL
from riskloom.plans.datasets import with_binary_label
from riskloom.plans.retrieval import diagnoses_with_features
from riskloom.session import checkpoint, run_concurrently
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.workspace import Workspace
from riskloom.stores.online import OnlineStore
from riskloom.stores.registry import (
    REQUESTED_MODEL_COLS,
    ModelRegistry,
    build_model_aliases,
    with_requested_model,
)

log = logging.getLogger(__name__)


def score_patient_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the score stage: return one prediction per requested patient, or a status row (slot 0) per failed request."""
    workspace = Workspace(spark, data_dir, settings)
    threshold = settings.serving.threshold
    responses = checkpoint(
        build_responder(workspace).respond(workspace.read("score_requests"))
    )
    exploded = responses.filter("status = 'ok'").selectExpr(
        "*", "posexplode(patient_ids) as (place, patient_id)"
    )
    scored = exploded.selectExpr(
        "request_id",
        "place + 1 as slot",
        "status",
        "patient_id",
        "served_model",
        "served_version",
        "probabilities[place] as probability",
    ).withColumns(
        {
            **prediction_columns(F.col("probability"), threshold),
            "threshold": F.lit(threshold),
        }
    )
    failed_requests = responses.filter("status != 'ok'").select(
        "request_id", "status", "missing_ids"
    )
    predictions, failures = run_concurrently(
        spark,
        lambda: workspace.write(scored, "request_predictions"),
        lambda: workspace.write(failed_requests, "failed_requests"),
    )
    return predictions.unionByName(
        failures.selectExpr("request_id", "0 as slot", "status"), True
    )


def score_all_patients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every patient who has online features with the latest version of each registered model."""
    workspace = Workspace(spark, data_dir, settings)
    threshold = settings.serving.threshold
    store = OnlineStore(workspace, FEATURE_VIEW).read()
    models = checkpoint(ModelRegistry(workspace).latest())
    model_exprs = ("served_model as model_name", "served_version as model_version")
    scored = score_with_each(store.filter(~all_null(FEATURES)), models, FEATURES)
    predictions = scored.selectExpr(
        "patient_id", *model_exprs, "probability"
    ).withColumns(
        {
            "threshold": F.lit(threshold),
            **prediction_columns(F.col("probability"), threshold),
        }
    )
    coverage = store.select(
        F.expr("count(*) as patients"), F.count_if(all_null(FEATURES)).alias("skipped")
    )
    stored, counts = run_concurrently(
        spark,
        lambda: workspace.write(
            predictions, "patient_predictions", ["model_name", "model_version"]
        ),
        lambda: workspace.write(coverage, "reports/scored_patients").first(),
    )
    log.info(
        "skipped %d of %d patients for having no features",
        counts.skipped,
        counts.patients,
    )
    # Filter out stored predictions from older versions. Broadcasting is safe: scoring has checked the model count.
    latest_versions = F.broadcast(models.selectExpr(*model_exprs))
    return stored.join(latest_versions, latest_versions.columns, "left_semi").select(
        *stored.columns
    )


def backtest_registered_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly metrics for each model's latest version on past diagnoses, using point-in-time features."""
    workspace = Workspace(spark, data_dir, settings)
    labeled = with_binary_label(diagnoses_with_features(workspace)).filter(
        ~all_null(FEATURES)
    )
    scored = score_with_each(labeled, ModelRegistry(workspace).latest(), FEATURES)
    predictions = scored.withColumn(
        "flagged", F.col("probability") >= settings.serving.threshold
    )
    confusion_counts = predictions.groupBy(
        F.col("served_model").alias("model_name"),
        format_month(F.col("event_timestamp")).alias("diagnosis_month"),
        F.col("served_version").alias("model_version"),
    ).agg(
        F.expr("count_if(flagged and true_class = 1) as true_positives"),
        F.expr("count_if(flagged and true_class = 0) as false_positives"),
        F.expr("count_if(not flagged and true_class = 1) as false_negatives"),
        F.expr("count_if(not flagged and true_class = 0) as true_negatives"),
    )
    return confusion_counts.selectExpr(
        "*",
        "coalesce(try_divide(true_positives, true_positives + false_negatives), 0) as recall_value",
        "coalesce(try_divide(true_positives, true_positives + false_positives), 0) as precision_value",
    )


def online_feature_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each requested patient's online features, keyed by request ID and position in the request."""
    return _lookup_requested_features(
        Workspace(spark, data_dir, settings), F.size("patient_ids") > 0
    ).selectExpr(
        "request_id",
        "slot",
        "patient_id",
        "has_features",
        FEATURE_TIMESTAMP_COL,
        *FEATURES,
    )


def request_missing_patients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid requests that reference patients without online features, along with the missing IDs."""
    lookups = _lookup_requested_features(
        Workspace(spark, data_dir, settings), is_valid_id_list("patient_ids")
    )
    return (
        lookups.filter("not has_features")
        .groupBy("request_id", "requested_count")
        .agg(
            collect_in_request_order("patient_id").alias("missing_ids"),
            F.expr(f"int(count_if({FEATURE_TIMESTAMP_COL} is null)) as absent_count"),
            F.expr(f"int(count({FEATURE_TIMESTAMP_COL})) as empty_count"),
        )
    )


def resolve_model_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count requests per model and version, and resolve each pair against the registry."""
    workspace = Workspace(spark, data_dir, settings)
    requests = with_requested_model(workspace.read("score_requests"), settings.serving)
    counts = requests.groupBy(*REQUESTED_MODEL_COLS).agg(
        F.count_distinct("request_id").alias("request_count")
    )
    models = ModelRegistry(workspace).servable()
    names = models.selectExpr("served_model as asked_model", "true as known").distinct()
    return (
        counts.join(build_model_aliases(models), REQUESTED_MODEL_COLS, "left")
        .join(names, "asked_model", "left")
        .selectExpr(
            *REQUESTED_MODEL_COLS,
            "request_count",
            "if(known, nvl2(served_version, 'resolved', 'unknown_version'), 'unknown_model') as status",
            "served_version as resolved_version",
            "model_kind",
        )
    )


def build_responder(workspace: Workspace) -> Responder:
    """Build a ``Responder`` from the current state of the workspace's online store and model registry."""
    store = OnlineStore(workspace, FEATURE_VIEW).keyed_reader()
    return Responder(
        store,
        ModelRegistry(workspace).servable(),
        FEATURE_VIEW,
        workspace.settings.serving,
    )


def _lookup_requested_features(workspace: Workspace, predicate: Column) -> DataFrame:
    requests = (
        workspace.read("score_requests")
        .select("request_id", "patient_ids")
        .filter(predicate)
    )
    distinct_requests = requests.distinct().withColumn(
        "requested_count", F.size("patient_ids")
    )
    store = OnlineStore(workspace, FEATURE_VIEW).keyed_reader()
    return lookup_features(
        distinct_requests, "patient_ids", store, FEATURE_VIEW, sample_from=requests
    )
