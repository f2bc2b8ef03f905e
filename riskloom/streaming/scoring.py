"""Score streaming requests and features. The online store and registry are read once, when the stream starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.diabetes import FEATURE_VIEW, FEATURES
from riskloom.functions.numeric import all_null
from riskloom.functions.risk import prediction_columns
from riskloom.models.scoring import Scorer
from riskloom.operators.ordering import latest_by_key
from riskloom.plans.prediction import build_responder
from riskloom.session import cached, checkpoint
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.workspace import Workspace
from riskloom.stores.online import get_latest_features
from riskloom.stores.registry import ModelRegistry
from riskloom.streaming.runner import MicroBatch, run_stream

_RESPONSES_DDL = (
    "request_id bigint, status string, served_model string, served_version int, "
    "probabilities array<double>, predictions array<int>"
)
_RISKS_DDL = (
    "patient_id bigint, write_id bigint, event_timestamp timestamp_ntz, model_version int, "
    "probability double, prediction int, risk_label string"
)


def stream_score_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Respond to each incoming request exactly once, even if it is late or duplicated."""
    workspace = Workspace(spark, data_dir, settings)
    threshold = settings.serving.threshold
    responder = build_responder(workspace)
    responses_table = workspace.stored("responses", _RESPONSES_DDL, key="request_id")
    output_cols = {
        "predictions": F.transform(
            "probabilities",
            lambda prob: prediction_columns(prob, threshold)["prediction"],
        ),
        "probabilities": F.transform(
            "probabilities",
            lambda prob: prediction_columns(prob, threshold)["probability"],
        ),
    }

    def score_batch(batch: MicroBatch) -> None:
        processed_df = responses_table.keyed_reader()(batch.rows)
        with cached(
            batch.rows.distinct().join(processed_df, "request_id", "left_anti")
        ) as pending_df:
            batch.add_to(
                responses_table, responder.respond(pending_df).withColumns(output_cols)
            )

    run_stream(workspace, "requests", workspace.stream("score_requests"), score_batch)
    return responses_table.read()


def stream_rescore_patients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep each patient's risk up to date by scoring their latest features with the served model.

    If the model is not found, the stream is not started and the input is left for a later run.
    """
    workspace = Workspace(spark, data_dir, settings)
    serving = settings.serving
    risks_table = workspace.stored(
        "current_risks",
        _RISKS_DDL,
        lambda df: latest_by_key(df, ["patient_id"], ["event_timestamp", "write_id"]),
    )
    model_df = checkpoint(
        ModelRegistry(workspace).find(serving.model_name, serving.model_version)
    )
    served_model = model_df.select("served_model", "served_version").first()
    if served_model is None:
        return risks_table.read()
    scorer = Scorer(model_df, FEATURES)
    model_key_cols = {
        column: F.lit(value) for column, value in served_model.asDict().items()
    }
    output_cols = prediction_columns(
        F.when(~all_null(FEATURES), F.col("probability")), serving.threshold
    )

    def rescore_batch(batch: MicroBatch) -> None:
        scored_df = scorer.with_probability(
            get_latest_features(batch.rows, FEATURE_VIEW).withColumns(model_key_cols)
        )
        batch.add_to(
            risks_table,
            scored_df.withColumns(
                {**output_cols, "model_version": F.col("served_version")}
            ),
            merged=True,
        )

    run_stream(
        workspace, "current_risks", workspace.stream("feature_history"), rescore_batch
    )
    return risks_table.read()
