"""Evaluate and compare past training runs using their logged probabilities.

Rows without a valid class or probability are excluded; duplicate rows are all counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.diabetes import REGISTERED_MODEL_PREFIX, TARGET_CLASSES
from riskloom.functions.numeric import array_argmax
from riskloom.operators import assessment, auc, classification, thresholds
from riskloom.operators.assessment import MODEL_KEY
from riskloom.operators.skew import salted_join
from riskloom.session import checkpoint, materialize
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.workspace import Workspace
from riskloom.stores import metrics
from riskloom.stores.registry import ModelRegistry

_MODEL_SPLIT_COLS = [*MODEL_KEY, "data_split"]
_MINORITY_CLASSES = TARGET_CLASSES[1:]

_IS_TEST = "data_split = 'test'"
_IS_BINARY = "true_class in (0, 1) and score between 0 and 1"
_IS_MULTICLASS = (
    "true_class in (0, 1, 2) and size(class_probs) = 3 and "
    + " and ".join(f"get(class_probs, {k}) between 0 and 1" for k in TARGET_CLASSES)
)


def confusion_matrices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each binary model's train and test confusion matrices at the serving threshold."""
    scores = _read_binary_scores(Workspace(spark, data_dir, settings))
    predictions = scores.withColumn(
        "predicted_class", (F.col("score") >= settings.serving.threshold).cast("int")
    )
    return classification.confusion_matrices(predictions, _MODEL_SPLIT_COLS)


def classification_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report per-class and averaged precision, recall, F1 and support for argmax predictions."""
    argmax_class = F.when(F.expr(_IS_BINARY), assessment.most_likely_class()).otherwise(
        array_argmax(F.col("class_probs"))
    )
    scores = Workspace(spark, data_dir, settings).read("model_scores")
    predictions = scores.filter(f"{_IS_BINARY} or {_IS_MULTICLASS}").withColumn(
        "predicted_class", argmax_class
    )
    return classification.class_report(predictions, _MODEL_SPLIT_COLS, TARGET_CLASSES)


def roc_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each binary model's exact ROC AUC on the train and test splits."""
    return auc.exact_auc(
        _count_binary_scores(Workspace(spark, data_dir, settings)), _MODEL_SPLIT_COLS
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.0035 in a single scan, without ranking the scores."""
    auc_df = auc.estimate_auc(
        _read_binary_scores(Workspace(spark, data_dir, settings)), _MODEL_SPLIT_COLS
    )
    return auc_df.withColumnRenamed("auc", "auc_estimate")


def roc_auc_one_vs_rest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each three-class model's exact one-vs-rest AUC per class and the support-weighted mean."""
    scores = _read_multiclass_scores(Workspace(spark, data_dir, settings))
    one_vs_rest_scores = thresholds.one_against_rest(
        scores, _MODEL_SPLIT_COLS, TARGET_CLASSES
    )
    auc_df = auc.exact_auc(
        _materialize_counts(one_vs_rest_scores), [*_MODEL_SPLIT_COLS, "target_class"]
    )
    return auc_df.groupBy(*_MODEL_SPLIT_COLS).agg(
        F.expr("sum(positives) as used_rows"),
        *(
            F.expr(f"max(auc) filter (where target_class = {k}) as auc_class_{k}")
            for k in TARGET_CLASSES
        ),
        F.expr(
            "if(every(auc is not null), sum(auc * positives) / sum(positives), null) as auc_weighted"
        ),
    )


def tune_decision_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each binary model's test F1 at 80 thresholds and flag the best one."""
    scores = _read_binary_scores(Workspace(spark, data_dir, settings)).filter(_IS_TEST)
    return thresholds.mark_best(thresholds.sweep(scores, MODEL_KEY), MODEL_KEY).drop(
        "true_negatives"
    )


def tune_class_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each three-class model's best prediabetes and diabetes thresholds, subject to a minimum precision."""
    scores = _read_multiclass_scores(Workspace(spark, data_dir, settings)).filter(
        _IS_TEST
    )
    return thresholds.class_thresholds(scores, MODEL_KEY, _MINORITY_CLASSES)


def apply_class_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each three-class test row with and without the tuned thresholds, which favour minority classes."""
    scores = _read_multiclass_scores(Workspace(spark, data_dir, settings)).filter(
        _IS_TEST
    )
    thresholds_by_model = thresholds.class_thresholds(
        scores, MODEL_KEY, _MINORITY_CLASSES
    ).groupBy(*MODEL_KEY)
    tuned_thresholds = thresholds_by_model.agg(
        *(
            F.expr(f"max(threshold) filter (where target_class = {k}) as threshold_{k}")
            for k in _MINORITY_CLASSES
        )
    )
    threshold_cols = {k: F.col(f"threshold_{k}") for k in _MINORITY_CLASSES}
    probabilities = F.col("class_probs")
    # The score log has no row IDs, so only the input partition ID can distinguish duplicate rows for salting.
    with_partition_id = scores.withColumn("split_no", F.spark_partition_id())
    return salted_join(
        with_partition_id,
        materialize(tuned_thresholds),
        MODEL_KEY,
        ["split_no", "class_probs"],
        "inner",
    ).select(
        *MODEL_KEY,
        "patient_id",
        "true_class",
        *threshold_cols.values(),
        array_argmax(probabilities).alias("plain_class"),
        thresholds.predict_with_thresholds(
            probabilities, threshold_cols, len(TARGET_CLASSES)
        ).alias("predicted_class"),
    )


def model_assessment_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each binary model's test metrics at its own threshold, alongside the majority-class baseline."""
    workspace = Workspace(spark, data_dir, settings)
    scores = _count_binary_scores(workspace)
    test_metrics = assessment.with_auc(
        assessment.compute_test_metrics(scores, settings.training), scores
    )
    metric_names = (
        "accuracy",
        "precision_class_1",
        "recall_class_1",
        "f1_class_1",
        "f1_weighted",
        "auc",
    )
    report = assessment.with_training_metrics(
        test_metrics, scores, settings.training
    ).selectExpr(
        *MODEL_KEY,
        "threshold",
        *(f"test_{name} as {name}" for name in metric_names),
        "baseline_accuracy",
        "baseline_recall",
        "beats_accuracy",
        "beats_recall",
    )
    return _write_report(workspace, report, "reports/model_assessment")


def overfitting_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each model's train-test accuracy gap and flag large gaps."""
    workspace = Workspace(spark, data_dir, settings)
    scores = _count_binary_scores(workspace)
    test_metrics = assessment.compute_test_metrics(scores, settings.training)
    train_test_metrics = assessment.with_training_metrics(
        test_metrics, scores, settings.training
    ).filter("train_rows > 0")
    return _write_report(
        workspace,
        train_test_metrics.select(*MODEL_KEY, *assessment.OVERFITTING_COLUMNS),
        "reports/overfitting",
    )


def model_run_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the full report for each binary model, with train and test metrics side by side."""
    workspace = Workspace(spark, data_dir, settings)
    suffixes = ("class_0", "class_1", "weighted")
    metric_names = ["accuracy", "auc", "recall_macro"]
    metric_names += [
        f"{metric}_{suffix}"
        for metric in classification.MEASURES
        for suffix in suffixes
    ]
    report = assessment.build_evaluation_report(
        _count_binary_scores(workspace), settings.training
    ).selectExpr(
        *MODEL_KEY,
        "threshold",
        *(f"{split}_{name}" for name in metric_names for split in ("train", "test")),
    )
    return _write_report(workspace, report, "reports/model_runs")


def register_best_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Register each new run's highest-recall model as a new version and return the logged runs' registry entries."""
    workspace = Workspace(spark, data_dir, settings)
    test_metrics = assessment.compute_test_metrics(
        _read_binary_scores(workspace), settings.training
    )
    best_models = materialize(assessment.select_best_model_per_run(test_metrics))
    registry = ModelRegistry(workspace)
    registry.register(
        best_models.withColumn(
            "model_name", F.concat(F.lit(REGISTERED_MODEL_PREFIX), "model_name")
        )
    )
    return (
        registry.read()
        .join(best_models, "run_id", "left_semi")
        .selectExpr(
            "run_id",
            f"substring(model_name, {len(REGISTERED_MODEL_PREFIX) + 1}) as model_name",
            "threshold",
            "test_recall_class_1 as recall_class_1",
            "model_name as registered_name",
            "int(model_version) as new_version",
        )
    )


def publish_model_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add 11 test metrics per binary model to the metrics table and return the stored rows."""
    workspace = Workspace(spark, data_dir, settings)
    scores = _count_binary_scores(workspace)
    test_metrics = assessment.with_auc(
        assessment.compute_test_metrics(scores, settings.training), scores
    )
    return metrics.add_model_metrics(
        workspace, assessment.unpivot_metrics(test_metrics)
    )


def _read_binary_scores(workspace: Workspace) -> DataFrame:
    return workspace.read("model_scores", keep_nan=True).filter(_IS_BINARY)


def _count_binary_scores(workspace: Workspace) -> DataFrame:
    return _materialize_counts(
        _read_binary_scores(workspace).select(*_MODEL_SPLIT_COLS, "true_class", "score")
    )


def _materialize_counts(scores: DataFrame) -> DataFrame:
    """Materialize distinct rows with their counts in ``copies``, so all metrics share one scan of the score log."""
    return materialize(
        scores.groupBy(*scores.columns).agg(F.count("*").alias("copies"))
    )


def _read_multiclass_scores(workspace: Workspace) -> DataFrame:
    return workspace.read("model_scores", keep_nan=True).filter(_IS_MULTICLASS)


def _write_report(workspace: Workspace, report: DataFrame, name: str) -> DataFrame:
    report = checkpoint(report)
    workspace.write_csv(report, name)
    return report
