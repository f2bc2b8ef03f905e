"""Unit tests for operators, using inputs small enough to verify by hand."""

from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.diabetes import FEATURE_VIEW
from riskloom.operators import (
    assessment,
    correlation,
    encoding,
    point_in_time,
    quantiles,
    series,
)
from riskloom.session import create_small_df
from riskloom.settings import TrainingSettings
from riskloom.specs import FeatureService, FeatureView
from riskloom.stores.online import pending_load_end_times
from tests.support import collect_sorted_tuples


def create_single_column_df(spark, ddl, values):
    return create_small_df(spark, [(value,) for value in values], ddl)


def test_quantiles_of_all_distinct_values_are_exact(spark, sliced):
    values = np.random.default_rng(0).lognormal(size=1001)
    summary = quantiles.describe_columns(
        create_single_column_df(spark, "x double", values),
        ["x"],
        {"low": 0.1234, "high": 0.99},
    ).first()
    assert [summary.low, summary.high] == pytest.approx(
        np.quantile(values, [0.1234, 0.99]), rel=1e-12
    )


def test_correlations_are_numerically_stable_with_large_offset(spark):
    df = spark.range(1000).selectExpr("1e9 + id % 7 as a", "1e9 + id % 7 + id % 3 as b")
    expected = df.toPandas().corr().a.b
    pair = (
        correlation.compute_correlations(df, ["a", "b"])
        .where("column_a < column_b")
        .first()
    )
    assert pair.correlation == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "classes, encoded", [([0, 1, 2], [0, 1, 1]), ([0, 1], [0, 1]), ([0, 2], [0, 2])]
)
def test_only_multiclass_targets_are_binarized(spark, classes, encoded):
    df = create_single_column_df(spark, "y double", classes)
    assert [
        value
        for (value,) in collect_sorted_tuples(
            df.select(encoding.binary_target(df, "y"))
        )
    ] == encoded


def test_one_hot_drops_first_category_and_ignores_unseen_categories(spark):
    encoder = encoding.fit_one_hot(
        create_single_column_df(spark, "c string", ["b", "a", "c", None]), ["c"]
    )
    encoded_df = create_single_column_df(
        spark, "c string", ["a", "c", "new", None]
    ).select(encoder.indicators(), encoder.set_names())
    assert encoder.names == ["c_b", "c_c"]
    assert encoded_df.collect() == [
        ([0, 0], []),
        ([0, 1], ["c_c"]),
        ([0, 0], []),
        ([0, 0], []),
    ]
    empty_encoder = encoding.fit_one_hot(encoded_df, [])
    assert encoded_df.select(
        empty_encoder.indicators(), empty_encoder.set_names()
    ).first() == ([], [])


@pytest.mark.parametrize(
    "train_hits, test_hits, overfits", [(95, 70, True), (85, 82, False)]
)
def test_overfitting_is_flagged_when_accuracy_gap_exceeds_threshold(
    spark, train_hits, test_hits, overfits
):
    scores_df = spark.range(100).selectExpr(
        "1 as run_id",
        "'random_forest' as model_name",
        "1 as true_class",
        f"stack(2, 'train', double(id < {train_hits}), 'test', double(id < {test_hits})) as (data_split, score)",
    )
    test_metrics_df = assessment.compute_test_metrics(scores_df, TrainingSettings())
    report = assessment.with_training_metrics(
        test_metrics_df, scores_df, TrainingSettings()
    ).first()
    assert (report.accuracy_gap, report.is_overfitting) == (
        pytest.approx((train_hits - test_hits) / 100),
        overfits,
    )


def test_feature_service_join_applies_ttl_per_view(spark):
    weight_view = FeatureView("weight", "id", ("kilos",), timedelta(days=30))
    pulse_view = replace(
        weight_view, name="pulse", features=("beats",), lifetime=timedelta(days=1)
    )
    history_df = spark.sql(
        "select 1 id, timestamp_ntz'2024-01-01' event_timestamp, 1 write_id, 80 kilos, 60 beats"
    )
    entity_rows = [
        (1, datetime(2024, 1, 1) + timedelta(days=offset))
        for offset in (-1, 0, 1, 1, 2, 31)
    ]
    entity_df = create_small_df(
        spark, entity_rows, "id int, event_timestamp timestamp_ntz"
    )
    joined_df = point_in_time.join_feature_service(
        entity_df,
        FeatureService("vitals", (weight_view, pulse_view)),
        {"weight": history_df, "pulse": history_df},
    )
    assert [row[2:] for row in collect_sorted_tuples(joined_df)] == [
        (None, None),
        (80, 60),
        (80, 60),
        (80, 60),
        (80, None),
        (None, None),
    ]


@pytest.mark.parametrize("name", ["diabetes_features:height", "other:bmi", "bmi"])
def test_undeclared_features_are_rejected(name):
    with pytest.raises(ValueError, match="does not declare"):
        FEATURE_VIEW.select([name])


def test_resample_forward_fills_when_lookback_is_not_multiple_of_step(spark):
    start = datetime(2024, 1, 1)
    samples_df = create_small_df(
        spark,
        [
            (start + timedelta(seconds=offset), float(offset))
            for offset in (-14, 25, 46)
        ],
        "sampled_at timestamp_ntz, metric_value double",
    ).withColumns({label: F.lit("x") for label in series.SERIES_KEY_COLS})
    points_df = series.resample(
        samples_df,
        start,
        start + timedelta(minutes=1),
        timedelta(seconds=10),
        timedelta(seconds=15),
    )
    resampled = {
        (ts - start).seconds: value
        for ts, value in collect_sorted_tuples(points_df, "point_time", "metric_value")
    }
    assert resampled == {0: -14, 30: 25, 50: 46, 60: 46}


def test_last_pending_load_ends_at_current_time():
    end_times = pending_load_end_times(
        datetime(2024, 10, 31, 12), datetime(2025, 2, 10), months=2
    )
    assert list(end_times) == [
        datetime(2024, 12, 1),
        datetime(2025, 2, 1),
        datetime(2025, 2, 10),
    ]
