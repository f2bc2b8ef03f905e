"""Point-in-time feature retrieval from the offline feature history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.diabetes import FEATURE_VIEW, FEATURES, TARGET
from riskloom.functions.numeric import all_null
from riskloom.functions.times import MICROS_PER_DAY, epoch_micros, moment, format_month
from riskloom.operators import point_in_time, quantiles
from riskloom.operators.point_in_time import FEATURE_TIMESTAMP_COL
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.workspace import Workspace

DIAGNOSIS_COLS = ("diagnosis_id", "patient_id", "event_timestamp", TARGET)
SNAPSHOT_FEATURES = (
    "diabetes_features:bmi",
    "diabetes_features:genhlth",
    "diabetes_features:healthriskscore",
)


def point_in_time_training_set(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each diagnosis with the patient's features as of the diagnosis time, to prevent data leakage."""
    workspace = Workspace(spark, data_dir, settings)
    training_set = diagnoses_with_features(workspace).orderBy(
        "patient_id", "diagnosis_id"
    )
    return workspace.write(training_set, "diagnosis_examples")


def point_in_time_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report diagnosis counts and feature age by month and point-in-time join outcome."""
    workspace = Workspace(spark, data_dir, settings)
    history = workspace.read("feature_history").withColumn("empty", all_null(FEATURES))
    diagnoses = workspace.read("diagnoses").select(
        "diagnosis_id", "patient_id", "event_timestamp"
    )
    view = replace(FEATURE_VIEW, features=("empty",))
    event_time = F.col(view.time)
    feature_time = F.col(f"match.{FEATURE_TIMESTAMP_COL}")
    outcomes = point_in_time.join_as_of(
        diagnoses, history, view, drop_copies=True
    ).select(
        "patient_id",
        F.coalesce(format_month(event_time), F.lit("unknown")).alias("diagnosis_month"),
        F.when(F.col("patient_id").isNull() | event_time.isNull(), "incomplete")
        .when(feature_time.isNull(), "too_early")
        .when(~point_in_time.is_within_ttl(view, feature_time, event_time), "expired")
        .when(F.col("match.empty"), "empty")
        .otherwise("matched")
        .alias("outcome"),
        (
            (epoch_micros(event_time) - epoch_micros(feature_time)) / MICROS_PER_DAY
        ).alias("age"),
    )
    # Pre-aggregate to one row per patient, month and outcome to avoid key skew in the join below.
    per_patient = outcomes.groupBy("patient_id", "diagnosis_month", "outcome").agg(
        F.expr("count(*) as diagnoses"),
        F.expr("sum(age) as total_age"),
        F.expr("max(age) as max_age"),
    )
    known_patients = history.selectExpr("patient_id", "true as known").distinct()
    outcome = F.expr(
        "if(outcome = 'too_early' and known is null, 'unknown_patient', outcome) as outcome"
    )
    return (
        per_patient.join(known_patients, "patient_id", "left")
        .groupBy("diagnosis_month", outcome)
        .agg(
            F.expr("sum(diagnoses) as diagnosis_count"),
            F.expr("count(patient_id) as patient_count"),
            F.expr("sum(total_age) / sum(diagnoses) as mean_age_days"),
            F.expr("max(max_age) as max_age_days"),
        )
    )


def feature_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    features: Sequence[str] = SNAPSHOT_FEATURES,
    times: Sequence[datetime] = (),
) -> DataFrame:
    """Backfill per-patient feature snapshots as of ``times``, by default the last four quarter start dates.

    Features are referenced as ``view:feature``. Output is partitioned by snapshot time, and only the
    requested partitions are overwritten.
    """
    workspace = Workspace(spark, data_dir, settings)
    view = FEATURE_VIEW.select(features)
    times = times or _quarter_starts(before=settings.now, count=4)
    snapshots = point_in_time.build_snapshots(
        workspace.read("feature_history"), view, times
    )
    stored = workspace.write(snapshots, "feature_snapshots", partition_by=["as_of"])
    return stored.filter(F.col("as_of").isin(*map(moment, times)))


def list_patients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, limit: int = 50
) -> DataFrame:
    """Return the lowest ``limit`` patient IDs in the feature history, with the total patient count."""
    patients = (
        Workspace(spark, data_dir, settings)
        .read("feature_history")
        .select("patient_id")
        .distinct()
    )
    first_patients = patients.orderBy("patient_id").limit(limit)
    return first_patients.select(
        F.row_number().over(Window.orderBy("patient_id")).alias("list_no"),
        "patient_id",
        patients.selectExpr("count(*)").scalar().alias("total_patients"),
    )


def approx_column_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each stored feature's quartiles and 99th percentile in one scan, within 0.1% rank error."""
    history = Workspace(spark, data_dir, settings).read("feature_history")
    estimates = quantiles.estimate_quantiles(history, FEATURES, (0.25, 0.5, 0.75, 0.99))
    return estimates.withColumnRenamed("column_name", "feature")


def diagnoses_with_features(workspace: Workspace) -> DataFrame:
    """Join each distinct diagnosis to the latest unexpired features as of its timestamp, or nulls if none match."""
    diagnoses = workspace.read("diagnoses").select(*DIAGNOSIS_COLS)
    history = point_in_time.prune_history(
        workspace.read("feature_history"), diagnoses, FEATURE_VIEW
    )
    return point_in_time.join_features(
        diagnoses, history, FEATURE_VIEW, drop_copies=True
    )


def _quarter_starts(before: datetime, count: int) -> list[datetime]:
    inclusive_end = before - timedelta(microseconds=1)
    latest = inclusive_end.year * 4 + (inclusive_end.month - 1) // 3
    return [
        datetime(quarter // 4, quarter % 4 * 3 + 1, 1)
        for quarter in range(latest - count + 1, latest + 1)
    ]
