"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
import shutil
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.settings import StreamSettings
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming import answers, features, metrics, scoring
from tests.odd_tables import generate_edge_case_tables
from tests.statements import STREAM_SQL
from tests.support import assert_tables_equal, run_sql, write_parquet_file, write_tables

STREAMED_TABLES = {
    answers.stream_survey_dedupe: ["survey_rows"],
    answers.stream_survey_quality: ["survey_rows"],
    features.stream_online_materialize: ["feature_history"],
    features.stream_feature_push_upsert: ["feature_pushes"],
    features.stream_training_examples: ["diagnoses", "feature_history"],
    scoring.stream_score_requests: ["score_requests"],
    scoring.stream_rescore_patients: ["feature_history"],
    metrics.stream_current_metrics: ["metric_pushes"],
}


@pytest.mark.parametrize("job", STREAM_SQL)
@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_stream_matches_reference_sql(request, spark, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_tables_equal(
        job(spark, data_dir).toArrow(), run_sql(STREAM_SQL[job], data_dir)
    )


@pytest.mark.parametrize("job", STREAM_SQL)
def test_stream_handles_late_files_and_batch_replay(
    spark, job, tmp_path, settings, monkeypatch
):
    tables = generate_edge_case_tables()
    stream_sources = STREAMED_TABLES[job]
    data_dir = write_tables(
        tmp_path / "data",
        **{name: tables[name] for name in tables if name not in stream_sources},
    )
    settings = replace(settings, streams=StreamSettings(files_per_batch=1))

    def write_input_chunk(chunk_index, modified_at):
        for name in stream_sources:
            path = f"{data_dir}/{name}.parquet/{chunk_index}.parquet"
            write_parquet_file(path, name, tables[name][chunk_index::3])
            os.utime(path, (modified_at, modified_at))

    write_input_chunk(0, modified_at=1_700_000_000)
    assert_tables_equal(
        job(spark, data_dir, settings).toArrow(), run_sql(STREAM_SQL[job], data_dir)
    )

    write_input_chunk(1, modified_at=1_600_000_000)
    write_input_chunk(2, modified_at=1_600_000_001)
    original_publish = VersionedTable._publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise RuntimeError("stopped between the table's commit and the stream's")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped between"
    ):
        patched.setattr(VersionedTable, "_publish", publish_then_fail)
        job(spark, data_dir, settings)
    assert_tables_equal(
        job(spark, data_dir, settings).toArrow(), run_sql(STREAM_SQL[job], data_dir)
    )


@pytest.mark.parametrize("job", STREAM_SQL)
def test_stream_recovers_or_raises_after_checkpoint_loss(
    spark, job, tmp_path, settings
):
    tables = generate_edge_case_tables()
    stream_sources = STREAMED_TABLES[job]
    data_dir = write_tables(
        tmp_path / "data",
        **{name: tables[name] for name in tables if name not in stream_sources},
    )

    def write_input_chunk(chunk_index):
        for name in stream_sources:
            write_parquet_file(
                f"{data_dir}/{name}.parquet/{chunk_index}.parquet",
                name,
                tables[name][chunk_index::2],
            )

    write_input_chunk(0)
    job(spark, data_dir, settings)
    write_input_chunk(1)
    tables_only_dir = shutil.copytree(
        settings.output_dir,
        tmp_path / "kept",
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    restart_settings = replace(settings, output_dir=str(tables_only_dir))
    if job is answers.stream_survey_dedupe:
        with pytest.raises(StreamingQueryException, match="another checkpoint"):
            job(spark, data_dir, restart_settings)
    else:
        assert_tables_equal(
            job(spark, data_dir, restart_settings).toArrow(),
            run_sql(STREAM_SQL[job], data_dir),
        )
