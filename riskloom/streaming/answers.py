"""Streaming deduplication and data quality checks for survey rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.diabetes import SURVEY_COLUMN_SPECS, SURVEY_COLUMNS
from riskloom.operators import duplicates, quality
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.schemas import ANSWERS_DDL
from riskloom.sources.workspace import Workspace
from riskloom.streaming.runner import run_stream

_QUALITY_DDL = (
    "column_name string, rows_seen bigint, missing_count bigint, placeholder_count bigint, "
    "invalid_count bigint, actual_min double, actual_max double, passed boolean"
)


def stream_survey_dedupe(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate survey rows by their answers, tracking each group's first row number and running count."""
    workspace = Workspace(spark, data_dir, settings)
    table = workspace.stored(
        "distinct_answers",
        f"first_row_no bigint, {ANSWERS_DDL}, copies bigint",
        lambda df: duplicates.merge_duplicate_groups(
            df, SURVEY_COLUMNS, "first_row_no"
        ),
    )
    survey_df = workspace.stream("survey_rows").selectExpr(
        "row_no as first_row_no", *SURVEY_COLUMNS, "1L as copies"
    )
    run_stream(
        workspace,
        "distinct_answers",
        survey_df,
        lambda batch: batch.add_to(table, batch.rows, adds_up=True),
    )
    return table.read()


def stream_survey_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain running null, placeholder and range checks per survey column. The streaming state is a single row."""
    workspace = Workspace(spark, data_dir, settings)
    table = workspace.stored("reports/running_quality", _QUALITY_DDL)
    checks_df = quality.check_columns(
        workspace.stream("survey_rows"), SURVEY_COLUMN_SPECS
    )
    report_df = checks_df.selectExpr(
        "*", "total_rows as rows_seen", "invalid_count = 0 as passed"
    )
    run_stream(
        workspace,
        "running_quality",
        report_df,
        lambda batch: table.replace(batch.rows),
        "complete",
    )
    return table.read()
