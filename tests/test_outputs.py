"""Tests for job side outputs and idempotent reruns."""

import json
from base64 import urlsafe_b64decode
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskloom.diabetes import SURVEY_COLUMNS, FEATURES
from riskloom.plans import (
    datasets,
    evaluation,
    exploration,
    ingestion,
    monitoring,
    prediction,
    retrieval,
)
from riskloom.settings import Settings
from riskloom.sources import versioned
from riskloom.streaming.features import stream_feature_push_upsert
from tests.statements import BATCH_SQL
from tests.support import (
    assert_tables_equal,
    read_csv_files,
    read_stored_rows,
    run_sql,
    spark_options,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def raw_answers(small_dir):
    return pd.read_parquet(f"{small_dir}/survey_rows.parquet").sort_values("row_no")[
        list(SURVEY_COLUMNS)
    ]


def test_survey_export_is_idempotent(spark, odd_dir, settings):
    first_export = exploration.export_explored_survey(
        spark, odd_dir, settings
    ).toArrow()
    reexport_settings = Settings(
        tables={"survey_rows": f"{settings.output_dir}/explored_answers.csv"}
    )
    assert_tables_equal(
        exploration.export_explored_survey(spark, odd_dir, reexport_settings).toArrow(),
        first_export,
    )
    summary = read_csv_files(
        f"{settings.output_dir}/reports/explored_answers.csv"
    ).set_index("column_name")
    assert summary.loc["anyhealthcare"].tolist() == [400, len(first_export), 400]


def test_exploration_report_writes_all_sections(spark, odd_dir, settings):
    sections = exploration.exploration_report(spark, odd_dir, settings).collect()
    assert len(sections) == 15
    for section, row_count, headline in sections:
        assert (
            headline
            and len(
                read_csv_files(
                    f"{settings.output_dir}/reports/exploration/{section}.csv"
                )
            )
            == row_count
            > 0
        )


def test_invalid_lines_and_files_are_quarantined(spark, odd_dir, settings):
    for _ in range(2):
        ingestion.survey_csv_ingest(spark, odd_dir, settings)
        ingestion.survey_file_gate(spark, odd_dir, settings)
    overlong = pd.read_parquet(
        f"{settings.output_dir}/quarantine/overlong_lines.parquet"
    )
    rejected = pd.read_parquet(
        f"{settings.output_dir}/quarantine/rejected_files.parquet"
    ).set_index("file_id")
    assert sorted(overlong.file_id) == [0, 4, 7] and "1,2" in set(overlong.line_text)
    assert [list(rejected.failed_checks[file_id]) for file_id in (3, 4)] == [
        ["duplicate_rows"],
        ["overlong_lines"],
    ]
    assert read_stored_rows(
        f"{settings.output_dir}/accepted_answers"
    ).file_id.value_counts().to_dict() == {1: 20, 5: 1}


def test_folder_intake_validates_each_file_and_loads_valid_files_once(
    spark, tmp_path, settings
):
    def build_line(columns, **overrides):
        return ",".join(
            str(overrides.get(name, 25 if name == "bmi" else 1)) for name in columns
        )

    reversed_cols = SURVEY_COLUMNS[::-1]
    partial_cols = SURVEY_COLUMNS[:-1]
    bad_lines = [
        "",
        build_line(partial_cols),
        build_line(partial_cols, bmi=0, age="x"),
        build_line(partial_cols) + ",9",
        build_line(partial_cols, sex="1.0"),
    ]
    folder = tmp_path / "data" / "survey_files"
    folder.mkdir(parents=True)
    (folder / "good.csv").write_text(
        "\n".join(
            [
                ",".join(reversed_cols),
                build_line(reversed_cols),
                build_line(reversed_cols, bmi=31),
            ]
        )
    )
    (folder / "bad.csv").write_text("\n".join([",".join(partial_cols), *bad_lines]))
    for _ in range(2):
        report_df = ingestion.survey_folder_intake(spark, str(folder.parent), settings)

    assert collect_sorted_tuples(
        report_df.where("not accepted"),
        "check_name",
        "problem_count",
        "problem_columns",
        "first_line",
    ) == [
        ("duplicates", 1, [], 6),
        ("line_width", 1, [], 5),
        ("missing_values", 2, ["age", "bmi"], 4),
        ("null_values", 1, ["age"], 4),
        ("schema", 1, ["income"], 1),
        ("valid_ranges", 2, ["age", "bmi"], 4),
    ]
    assert (
        collect_sorted_tuples(
            report_df.where("accepted"), "file_name", "passed", "first_line"
        )
        == [("good.csv", True, None)] * 6
    )
    assert sorted(read_stored_rows(f"{settings.output_dir}/accepted_answers").bmi) == [
        25,
        31,
    ]
    assert (
        len(pd.read_parquet(f"{settings.output_dir}/reports/folder_intake.parquet"))
        == 12
    )
    assert collect_sorted_tuples(
        ingestion.survey_header_check(spark, str(folder.parent), settings), "body_lines"
    ) == [(2,), (5,)]


def test_lookup_in_multipart_bucketed_store_returns_latest_records(
    spark, odd_dir, settings, monkeypatch
):
    monkeypatch.setattr(versioned, "BUCKET_BYTES", 4000)
    stored_df = stream_feature_push_upsert(spark, odd_dir, settings)
    lookup_df = prediction.online_feature_lookup(spark, odd_dir, settings)
    latest_timestamps = dict(
        collect_sorted_tuples(stored_df, "patient_id", "event_timestamp")
    )
    actual = collect_sorted_tuples(lookup_df, "patient_id", "feature_timestamp")
    assert actual == [
        (patient_id, latest_timestamps.get(patient_id)) for patient_id, _ in actual
    ]
    assert any("bucket=" in path for path in lookup_df.inputFiles())


@pytest.mark.parametrize(
    "job, name",
    [
        (evaluation.model_assessment_report, "model_assessment"),
        (evaluation.overfitting_report, "overfitting"),
    ],
)
def test_written_evaluation_reports_match_returned_results(
    spark, odd_dir, settings, job, name
):
    returned = (
        job(spark, odd_dir, settings)
        .toPandas()
        .set_index(["run_id", "model_name"])
        .sort_index()
    )
    written = (
        read_csv_files(f"{settings.output_dir}/reports/{name}.csv")
        .set_index(["run_id", "model_name"])
        .sort_index()
    )
    pd.testing.assert_frame_equal(written, returned)


def test_score_all_patients_reports_skipped_count(spark, odd_dir, settings):
    prediction.score_all_patients(spark, odd_dir, settings)
    all_features_null = (
        pd.read_parquet(f"{odd_dir}/online_store.parquet")[list(FEATURES)]
        .isna()
        .all(axis=1)
    )
    report = pd.read_parquet(f"{settings.output_dir}/reports/scored_patients.parquet")
    assert (
        report.to_dict("records")
        == [{"patients": len(all_features_null), "skipped": all_features_null.sum()}]
        and all_features_null.any()
    )


def test_point_in_time_training_set_is_written_in_patient_order(
    spark, small_dir, settings
):
    with spark_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        retrieval.point_in_time_training_set(spark, small_dir, settings)
    part_files = sorted(
        Path(settings.output_dir).glob("diagnosis_examples.parquet/part-*")
    )
    keys = (
        pd.concat(map(pd.read_parquet, part_files))[["patient_id", "diagnosis_id"]]
        .dropna()
        .values.tolist()
    )
    assert len(part_files) > 1 and keys == sorted(keys)


def test_backfill_overwrites_only_requested_snapshot(spark, odd_dir, settings):
    total_count = retrieval.feature_snapshot_backfill(spark, odd_dir, settings).count()
    rerun_df = retrieval.feature_snapshot_backfill(
        spark, odd_dir, settings, times=[datetime(2024, 4, 1)]
    )
    assert rerun_df.count() == total_count / 4
    assert (
        spark.read.parquet(f"{settings.output_dir}/feature_snapshots.parquet").count()
        == total_count
    )


def test_model_versions_without_parameters_are_not_served(spark, odd_dir, settings):
    evaluation.register_best_model(spark, odd_dir, settings)
    job = prediction.score_patient_requests
    assert_tables_equal(
        job(spark, odd_dir, settings).toArrow(), run_sql(BATCH_SQL[job], odd_dir)
    )
    failed = pd.read_parquet(f"{settings.output_dir}/failed_requests.parquet")
    assert set(failed.status) == {"invalid", "no_model", "not_found"}
    assert list(failed.missing_ids.map(len) > 0) == list(failed.status == "not_found")


def test_encoding_and_scaling_persist_fitted_parameters(spark, odd_dir, settings):
    inputs = datasets.encode_model_inputs(spark, odd_dir, settings).first().inputs
    input_names = list(
        read_csv_files(f"{settings.output_dir}/input_names.csv").input_name
    )
    assert len(input_names) == len(inputs) and input_names[:23] == [
        *FEATURES,
        "bmi_cat_ Obese",
        "bmi_cat_Obese",
    ]
    datasets.standardize_features(spark, odd_dir, settings)
    scales = pd.read_parquet(f"{settings.output_dir}/feature_scales.parquet").set_index(
        "feature"
    )
    assert scales.loc["stroke"].tolist() == [0.1, 1]


def test_metric_payloads_round_trip_last_ingested_value_per_metric(spark, odd_dir):
    parsed_rows = []
    for push_id, path, line_count, body, _ in collect_sorted_tuples(
        monitoring.metric_push_payloads(spark, odd_dir)
    ):
        labels = dict(zip(path.split("/")[2::2], path.split("/")[3::2], strict=True))
        for label in [label for label in labels if label.endswith("@base64")]:
            labels[label.removesuffix("@base64")] = urlsafe_b64decode(
                labels[label]
            ).decode()
        assert body.count("\n") == line_count
        for name, value in map(str.split, body.splitlines()):
            parsed_rows.append(
                (
                    push_id,
                    labels["job"],
                    labels["site"],
                    labels.get("model", ""),
                    name,
                    float(value),
                )
            )
    ingested = run_sql(
        f"from ({BATCH_SQL[monitoring.metric_push_ingest]}) order by push_id, slot",
        odd_dir,
    )
    expected = ingested.drop_columns(["slot", "pushed_at"]).to_pandas()
    expected = expected.drop_duplicates(
        ["push_id", "metric_name"], keep="last", ignore_index=True
    )
    pd.testing.assert_frame_equal(
        pd.DataFrame(parsed_rows, columns=expected.columns), expected
    )


def test_metric_payloads_are_valid_for_pushgateway(spark, tmp_path):
    values = [
        ("rows", "1"),
        ("a b", "2"),
        ("loss", " -inf"),
        ("rows", "3"),
        ("rows", "oops"),
        ("9", "4"),
        (None, "5"),
    ]
    entries = [{"metric_name": name, "value_text": text} for name, text in values]
    pushes = [
        {
            "push_id": 1,
            "job_name": "a/b",
            "site": "",
            "model_name": "m 1",
            "metrics": entries,
        },
        {"push_id": 2, "job_name": "train", "site": "?" * 60, "metrics": []},
    ]
    first, second = collect_sorted_tuples(
        monitoring.metric_push_payloads(
            spark, write_tables(tmp_path, metric_pushes=pushes)
        )
    )
    assert first[1] == "/metrics/job@base64/YS9i/site@base64/=/model@base64/bSAx"
    assert first[2:] == (2, "loss -Inf\nrows 3.0\n", ["a b", "9"])
    assert second == (2, "/metrics/job/train/site@base64/" + "Pz8_" * 20, 0, "", [])


def test_dashboard_series_filters_by_name_and_label(spark, odd_dir):
    selected_df = monitoring.dashboard_series(
        spark, odd_dir, selection={"metric_name": "rows", "model_name": ""}
    )
    expected_sql = f"from ({BATCH_SQL[monitoring.dashboard_series]}) where metric_name = 'rows' and model_name = ''"
    assert_tables_equal(selected_df.toArrow(), run_sql(expected_sql, odd_dir))
