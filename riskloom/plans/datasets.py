"""Prepare the training set for modelling: encoding, splits, scaling, class balancing and the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.diabetes import FEATURES, TARGET
from riskloom.functions.numeric import all_finite
from riskloom.functions.risk import binarize_target
from riskloom.models.training_set import LABEL
from riskloom.operators import (
    classification,
    encoding,
    oversampling,
    scaling,
    splitting,
)
from riskloom.operators.neighbors import nearest_neighbors
from riskloom.session import run_concurrently, create_small_df
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.workspace import Workspace

# Target recall for the approximate nearest neighbor search.
NEIGHBOR_RECALL = 0.95


def encode_model_inputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Encode each labelled patient as a binary target and a feature array, one-hot encoding string columns."""
    workspace = Workspace(spark, data_dir, settings)
    rows = workspace.read("training_rows")
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    encoder, target = run_concurrently(
        spark,
        lambda: encoding.fit_one_hot(rows, string_cols),
        lambda: encoding.binary_target(rows, TARGET),
    )
    input_names = create_small_df(
        spark, enumerate([*FEATURES, *encoder.names]), "place int, input_name string"
    )
    workspace.write_csv(input_names.coalesce(1), "input_names")
    return rows.filter(all_finite([TARGET])).select(
        "patient_id",
        target.alias("target"),
        F.concat(F.array(*FEATURES), encoder.indicators()).alias("inputs"),
        encoder.set_names().alias("set_indicators"),
    )


def stratified_holdout_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split labelled patients into 'train' and 'test', holding out the exact test fraction of each class."""
    patients = with_binary_label(
        Workspace(spark, data_dir, settings).read("training_rows")
    ).select("patient_id", LABEL)
    training = settings.training
    return splitting.with_holdout_split(
        patients, LABEL, ["patient_id"], training.test_share, training.seed
    )


def stratified_cv_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Randomly assign labelled patients to stratified cross-validation folds."""
    patients = with_binary_label(
        Workspace(spark, data_dir, settings).read("training_rows")
    ).select("patient_id", LABEL)
    return splitting.with_folds(
        patients, LABEL, ["patient_id"], settings.training.folds, settings.training.seed
    )


def standardize_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and save feature means and standard deviations on the training split, then standardize all rows."""
    workspace = Workspace(spark, data_dir, settings)
    rows = splitting.with_key_holdout(
        workspace.read("training_rows", keep_nan=True), "patient_id"
    )
    scales = scaling.fit_scales(rows.filter("data_split = 'train'"), FEATURES)
    workspace.write(
        create_small_df(spark, scales, scaling.SCALE_DDL).coalesce(1), "feature_scales"
    )
    return scaling.standardize(
        rows.selectExpr("patient_id", "data_split", *FEATURES), scales
    )


def minority_nearest_neighbors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each minority-class patient's five nearest neighbors within that class, as used for oversampling."""
    return _find_minority_neighbors(Workspace(spark, data_dir, settings), recall=1.0)


def approx_minority_neighbors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate ``minority_nearest_neighbors`` with a cheaper search that targets 95% recall."""
    return _find_minority_neighbors(
        Workspace(spark, data_dir, settings), NEIGHBOR_RECALL
    )


def oversample_minority(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the valid examples plus synthetic ones that grow the minority class to half the majority's size."""
    examples = load_valid_examples(Workspace(spark, data_dir, settings))
    return oversampling.oversample(
        examples, "patient_id", LABEL, FEATURES, settings.training.seed
    )


def class_balance_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the row count, proportion and balanced weight of both classes at each preparation stage."""
    sizes_by_stage = _class_sizes_by_stage(Workspace(spark, data_dir, settings))
    counts = [
        (stage, k, sizes[k], sum(sizes.values()))
        for stage, sizes in sizes_by_stage.items()
        for k in sizes
    ]
    return create_small_df(
        spark, counts, f"stage string, {LABEL} int, row_count bigint, total bigint"
    ).selectExpr(
        "* except (total)",
        "try_divide(row_count, total) as share",
        "try_divide(total, 2 * row_count) as balanced_weight",
    )


def majority_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute test metrics for always predicting the majority training class, the baseline every model must beat."""
    sizes_by_stage = _class_sizes_by_stage(Workspace(spark, data_dir, settings))
    train_sizes = sizes_by_stage["train"]
    test_sizes = sizes_by_stage["test"]
    majority_class = 1 - oversampling.minority_class(train_sizes)
    counts = {"train_rows": sum(train_sizes.values())}
    for k in classification.TWO_CLASSES:
        num_predicted, true_positives = (
            (sum(test_sizes.values()), test_sizes[k]) if k == majority_class else (0, 0)
        )
        counts |= {
            f"support_{k}": test_sizes[k],
            f"predicted_{k}": num_predicted,
            f"hits_{k}": true_positives,
        }
    counts_df = create_small_df(
        spark, [list(counts.values())], ", ".join(f"{name} bigint" for name in counts)
    )
    return classification.with_figures(counts_df).selectExpr(
        "train_rows",
        "rows as test_rows",
        f"{majority_class} as predicted_class",
        "accuracy",
        "recall_class_1",
        "f1_macro",
    )


def with_binary_label(rows: DataFrame) -> DataFrame:
    """Keep rows that have a diagnosis and add ``true_class``, which is 1 for prediabetes or diabetes."""
    return rows.filter(all_finite([TARGET])).withColumn(
        LABEL, binarize_target(F.col(TARGET))
    )


def load_valid_examples(workspace: Workspace) -> DataFrame:
    """Load the labelled patients in the training set whose features are all finite."""
    valid_df = with_binary_label(workspace.read("training_rows", keep_nan=True)).filter(
        all_finite(FEATURES)
    )
    return valid_df.selectExpr("patient_id", LABEL, *FEATURES)


def _find_minority_neighbors(workspace: Workspace, recall: float) -> DataFrame:
    examples = load_valid_examples(workspace)
    minority_df = examples.filter(
        F.col(LABEL)
        == oversampling.minority_class(splitting.class_sizes(examples, LABEL))
    )
    return nearest_neighbors(
        minority_df, "patient_id", FEATURES, oversampling.NEIGHBORS, recall
    )


def _class_sizes_by_stage(workspace: Workspace) -> dict[str, dict[int, int]]:
    """Derive each stage's class sizes from a single count, since split and oversampling sizes are deterministic."""
    observed_sizes = splitting.class_sizes(load_valid_examples(workspace), LABEL)
    valid_sizes = {k: observed_sizes.get(k, 0) for k in classification.TWO_CLASSES}
    test_sizes = {
        k: splitting.holdout_size(
            valid_sizes[k], workspace.settings.training.test_share
        )
        for k in valid_sizes
    }
    train_sizes = {k: valid_sizes[k] - test_sizes[k] for k in valid_sizes}
    minority_class = oversampling.minority_class(train_sizes)
    oversampled_sizes = {
        **train_sizes,
        minority_class: train_sizes[minority_class]
        + oversampling.shortfall(train_sizes),
    }
    return {
        "usable": valid_sizes,
        "train": train_sizes,
        "test": test_sizes,
        "oversampled": oversampled_sizes,
    }
