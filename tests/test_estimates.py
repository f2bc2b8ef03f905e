"""Verify that approximate jobs match the exact results within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from riskloom.diabetes import SURVEY_COLUMNS, FEATURES
from riskloom.operators import duplicates, quantiles
from riskloom.plans import evaluation, evaluation_sql, retrieval, validation
from tests.support import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_all_and_distinct_answers(data_dir):
    survey_df = pd.read_parquet(f"{data_dir}/survey_rows.parquet").sort_values("row_no")
    return survey_df, survey_df.drop_duplicates(list(SURVEY_COLUMNS))


def assert_within_rank_error(estimate, values, quantile_level):
    assert (values < estimate).sum() <= (quantile_level + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile_level - 0.001) * len(values) - 1


def test_feature_quantiles(spark, data_dir):
    history_df = pd.read_parquet(f"{data_dir}/feature_history.parquet")
    estimates = retrieval.approx_column_quantiles(spark, data_dir).collect()
    assert len(estimates) == 4 * len(FEATURES)
    for row in estimates:
        finite_values = history_df[row.feature][
            np.isfinite(history_df[row.feature])
        ].astype(float)
        assert row.value_count == len(finite_values)
        if len(finite_values):
            assert_within_rank_error(row.estimate, finite_values, row.quantile_level)
        else:
            assert row.estimate is None


def test_quantiles_of_many_distinct_values(spark):
    df = spark.range(1_000_000).selectExpr("double(id) as x")
    for row in quantiles.estimate_quantiles(df, ["x"], [0.25, 0.99]).collect():
        assert row.estimate / 1_000_000 == pytest.approx(row.quantile_level, abs=0.0005)


def test_duplicate_rate(spark, data_dir):
    survey_df, deduplicated_df = load_all_and_distinct_answers(data_dir)
    estimate = validation.approx_duplicate_rate(spark, data_dir).first()
    assert (
        estimate.total_rows
        == len(survey_df)
        == estimate.distinct_estimate + estimate.duplicate_estimate
    )
    assert estimate.distinct_estimate == pytest.approx(len(deduplicated_df), rel=0.01)
    assert estimate.duplicate_percentage == pytest.approx(
        100 * estimate.duplicate_estimate / max(1, len(survey_df))
    )


def test_duplicate_estimate_distinguishes_nulls_in_different_columns(spark):
    df = spark.sql(
        "from values (1d, null), (null, 1d), (null, null), (0d, 0d), (-0d, 0d) as t(a, b)"
    )
    assert duplicates.estimate_duplicates(df, ["a", "b"]).first().distinct_estimate == 4


def test_auc(spark, data_dir):
    exact = {
        tuple(row.values())[:5]: row["auc"]
        for row in run_sql(evaluation_sql.ROC_AUC_SQL, data_dir).to_pylist()
    }
    estimated = {
        row[:5]: row.auc_estimate
        for row in evaluation.approx_roc_auc(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.0035)
