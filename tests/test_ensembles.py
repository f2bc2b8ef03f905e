"""Tests for random forests and boosted trees: parity with Spark ML, using few passes over compact rows."""

import time
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from riskloom.diabetes import SURVEY_COLUMNS, FEATURES, TARGET
from riskloom.models import estimators
from riskloom.models.training_set import TrainingSet, feature_vector
from riskloom.settings import DEFAULT_PARAMS, TrainingSettings
from tests.support import write_tables

COLUMNS = ("level", "dose", "flag", "grade")
SMALL_ENSEMBLE_PARAMS = {
    "random_forest": {"trees": 5, "max_depth": 3},
    "boosted_trees": {"trees": 3, "max_depth": 3},
}
FAST_TRAINING_SETTINGS = TrainingSettings(
    params={
        name: params | SMALL_ENSEMBLE_PARAMS.get(name, {})
        for name, params in DEFAULT_PARAMS.items()
    }
)


@pytest.fixture(scope="module")
def cases(spark):
    rng, num_rows = np.random.default_rng(0), 4000
    values = [
        rng.normal(size=num_rows),
        rng.random(num_rows),
        rng.integers(0, 2, num_rows),
        rng.integers(0, 9, num_rows),
    ]
    pdf = pd.DataFrame(dict(zip(COLUMNS, values))).assign(id=range(num_rows))
    risk = (
        pdf.level
        + 2 * pdf.dose * pdf.flag
        + pdf.grade / 4
        + rng.logistic(size=num_rows)
    )
    return (
        spark.createDataFrame(pdf.assign(true_class=(risk > 2.5).astype("int32")))
        .coalesce(1)
        .checkpoint()
    )


@pytest.fixture(scope="module")
def patients_dir(spark, tmp_path_factory):
    # All patient data is synthetic.
    columns = sorted({*SURVEY_COLUMNS, *FEATURES})
    pdf = pd.DataFrame(
        np.random.default_rng(1).integers(0, 2, (300, len(columns))).astype(float),
        columns=columns,
    )
    pdf[["genhlth", "age", "education", "income"]] += 1
    pdf[TARGET] = 2 * pdf.highbp * pdf.highchol
    ids = range(1, len(pdf) + 1)
    pdf = pdf.assign(
        bmi=pdf.bmi + 25,
        patient_id=ids,
        row_no=ids,
        event_timestamp=pd.Timestamp("2024-06-01"),
    )
    tables = dict.fromkeys(
        ("training_rows", "survey_rows", "online_store"), pdf.to_dict("records")
    )
    return write_tables(
        tmp_path_factory.mktemp("patients"), model_versions=[], **tables
    )


def collect_scores(model, df):
    return dict(model.with_probability(df).select("id", "probability").collect())


def collect_spark_ml_scores(model, df):
    predictions = model.transform(
        df.select("id", feature_vector(COLUMNS).alias("features"))
    ).collect()
    return {
        row.id: row.probability[1] if "probability" in row else row.prediction
        for row in predictions
    }


@pytest.fixture
def without_vectors(monkeypatch):
    monkeypatch.setattr(
        TrainingSet,
        "vectors",
        lambda *_: pytest.fail("stored a vector of doubles per row"),
    )


@contextmanager
def counting_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc, job_ids = spark.sparkContext, []

    def run_marker_job():
        spark.range(1).collect()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return max(sc.statusTracker().getJobIdsForGroup())

    start_job_id = run_marker_job()
    yield job_ids
    job_ids += range(start_job_id + 1, run_marker_job())


def test_logistic_regression_partitions_are_sized_by_rows_per_task(spark):
    df = spark.range(300_000).selectExpr(
        "id", "id % 7 as level", "int(id % 2) as true_class"
    )
    vectors_df = TrainingSet(df, ["level"], ["id"]).vectors(
        estimators.MODEL_FAMILIES["logistic_regression"].rows_per_task
    )
    assert (vectors_df.rdd.getNumPartitions(), vectors_df.count()) == (2, 300_000)
