"""Evaluate binary classifiers from their scores: test metrics, baseline, overfitting and best model per run.

The input has one row per scored sample (``run_id``, ``model_name``, ``data_split``, ``true_class``, ``score``),
or one row per distinct sample with its count in ``copies``. The same code evaluates both newly trained runs
and scores logged by past runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import typed_literal
from riskloom.operators import auc, classification, thresholds
from riskloom.settings import DEFAULT_GRIDS, TrainingSettings

MODEL_KEY = ["run_id", "model_name"]

OVERFITTING_COLUMNS = (
    "train_accuracy",
    "test_accuracy",
    "accuracy_gap",
    "train_recall_macro",
    "test_recall_weighted",
    "test_recall_macro",
    "is_overfitting",
)

# Job label and metric names used to publish a model's test metrics to the dashboards.
TRAINING_JOB = "diabetes_train"
PUBLISHED_METRICS = {
    "best_test_accuracy": "test_accuracy",
    "best_test_auc_roc": "test_auc",
    "best_test_recall_macro": "test_recall_macro",
    "best_test_precision_class_0": "test_precision_class_0",
    "best_test_recall_class_0": "test_recall_class_0",
    "best_test_f1_class_0": "test_f1_class_0",
    "best_test_auc_roc_class_0": "test_auc",
    "best_test_precision_class_1": "test_precision_class_1",
    "best_test_recall_class_1": "test_recall_class_1",
    "best_test_f1_class_1": "test_f1_class_1",
    "best_test_auc_roc_class_1": "test_auc",
}


def compute_test_metrics(
    scores_df: DataFrame,
    settings: TrainingSettings,
    model_thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute each model's ``threshold`` and its test metrics at that threshold, prefixed with ``test_``.

    A threshold that is neither configured nor in ``model_thresholds`` (keyed by model name) is tuned on the test split.
    """
    fixed_thresholds = dict(model_thresholds or {})
    if settings.forest_threshold is not None:
        fixed_thresholds["random_forest"] = settings.forest_threshold
    threshold_col = typed_literal(fixed_thresholds, "map<string, double>")[
        F.col("model_name")
    ]
    counts_df = thresholds.operating_points(
        scores_df.filter("data_split = 'test'"), MODEL_KEY, threshold_col
    ).selectExpr(
        *MODEL_KEY,
        "threshold",
        "true_negatives + false_positives as support_0",
        "true_negatives + false_negatives as predicted_0",
        "true_negatives as hits_0",
        "true_positives + false_negatives as support_1",
        "true_positives + false_positives as predicted_1",
        "true_positives as hits_1",
    )
    return _prefix_metric_columns(classification.with_figures(counts_df), "test")


def with_auc(metrics_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Add the exact ``test_auc``."""
    auc_df = auc.exact_auc(scores_df.filter("data_split = 'test'"), MODEL_KEY)
    return metrics_df.join(
        auc_df.selectExpr(*MODEL_KEY, "auc as test_auc"), MODEL_KEY, "left"
    )


def with_training_metrics(
    metrics_df: DataFrame, scores_df: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Add the ``train_`` metrics, the overfitting check and the majority-class baseline.

    Training predictions use the most likely class. A model with no training rows gets null training metrics,
    and its baseline predicts class 0.
    """
    train_df = scores_df.filter("data_split = 'train'").withColumn(
        "predicted_class", most_likely_class()
    )
    train_metrics_df = _prefix_metric_columns(
        classification.with_figures(classification.tally(train_df, MODEL_KEY)), "train"
    )
    return metrics_df.join(train_metrics_df, MODEL_KEY, "left").selectExpr(
        "*",
        "train_accuracy - test_accuracy as accuracy_gap",
        f"accuracy_gap > {settings.overfitting_gap}d as is_overfitting",
        "if(train_support_1 > train_support_0, 1, 0) as baseline_class",
        "if(baseline_class = 1, test_support_1, test_support_0) / test_rows as baseline_accuracy",
        "if(baseline_class = 1 and test_support_1 > 0, 1d, 0d) as baseline_recall",
        "test_accuracy > baseline_accuracy as beats_accuracy",
        "test_recall_class_1 > baseline_recall as beats_recall",
    )


def build_evaluation_report(
    scores_df: DataFrame,
    settings: TrainingSettings,
    model_thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return all train and test metrics for each model that has test rows."""
    metrics_df = with_training_metrics(
        compute_test_metrics(scores_df, settings, model_thresholds), scores_df, settings
    )
    auc_by_model = auc.exact_auc(scores_df, [*MODEL_KEY, "data_split"]).groupBy(
        *MODEL_KEY
    )
    auc_exprs = (
        F.expr(f"max(auc) filter (where data_split = '{split}') as {split}_auc")
        for split in ("train", "test")
    )
    return metrics_df.join(auc_by_model.agg(*auc_exprs), MODEL_KEY)


def most_likely_class() -> Column:
    """Return the most likely class for ``score``. A score of exactly 0.5 maps to class 0."""
    return (F.col("score") > 0.5).cast("int")


def select_best_model_per_run(metrics_df: DataFrame) -> DataFrame:
    """Select the model with the highest class 1 test recall per run, breaking ties by family order, then by name."""
    families = F.lit(list(DEFAULT_GRIDS))
    family_order = F.array_position(
        F.array_append(families, F.col("model_name")), F.col("model_name")
    )
    sort_key = F.struct(-F.col("test_recall_class_1"), family_order, "model_name")
    best_model = F.min_by(
        F.struct("model_name", "threshold", "test_recall_class_1"), sort_key
    )
    return (
        metrics_df.groupBy("run_id")
        .agg(best_model.alias("best"))
        .select("run_id", "best.*")
    )


def unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    """Unpivot to one row per model and published metric, dropping nulls such as an undefined AUC."""
    stack_args = ", ".join(
        f"'{metric}', {column}" for metric, column in PUBLISHED_METRICS.items()
    )
    unpivoted_df = metrics_df.selectExpr(
        *MODEL_KEY,
        f"'{TRAINING_JOB}' as job_name",
        f"stack({len(PUBLISHED_METRICS)}, {stack_args}) as (metric_name, metric_value)",
    )
    return unpivoted_df.filter("metric_value is not null")


def _prefix_metric_columns(metrics_df: DataFrame, prefix: str) -> DataFrame:
    unprefixed_cols = (*MODEL_KEY, "threshold")
    return metrics_df.toDF(
        *(
            name if name in unprefixed_cols else f"{prefix}_{name}"
            for name in metrics_df.columns
        )
    )
