"""Data quality reports for the ingested survey. None of them modifies the input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.diabetes import SURVEY_COLUMN_SPECS, SURVEY_COLUMNS
from riskloom.operators import duplicates, quality
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.files import ROW_NO
from riskloom.sources.workspace import Workspace


def validation_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check schema, nulls, placeholders, ranges and duplicates. Failed checks raise only under strict validation."""
    workspace = Workspace(spark, data_dir, settings)
    rows = workspace.read("survey_rows", allow_absent=True)
    return write_validation_report(workspace, rows, deduplicate_answers(rows)).drop(
        "details"
    )


def missing_value_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count null and placeholder values in each survey column."""
    rows = Workspace(spark, data_dir, settings).read("survey_rows")
    return quality.check_columns(rows, SURVEY_COLUMN_SPECS).selectExpr(
        "column_name",
        "total_rows",
        "missing_count",
        "placeholder_count",
        "missing_count + placeholder_count = 0 as passed",
        "columns_with_missing",
    )


def range_check_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report survey columns with missing or out-of-range values, along with their observed min and max."""
    rows = Workspace(spark, data_dir, settings).read("survey_rows")
    violations = quality.check_columns(rows, SURVEY_COLUMN_SPECS).filter(
        "invalid_count > 0"
    )
    return violations.select(
        "column_name",
        "lower_limit",
        "upper_limit",
        "actual_min",
        "actual_max",
        "invalid_count",
    )


def duplicate_survey_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the duplicate rows that cleaning will drop, each with the row number of its first occurrence."""
    return duplicates.find_duplicate_rows(
        Workspace(spark, data_dir, settings).read("survey_rows"), SURVEY_COLUMNS, ROW_NO
    )


def approx_duplicate_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the duplicate rate in one scan, as a quick check on a large dataset."""
    return duplicates.estimate_duplicates(
        Workspace(spark, data_dir, settings).read("survey_rows"), SURVEY_COLUMNS
    )


def deduplicate_answers(rows: DataFrame) -> DataFrame:
    """Deduplicate on the survey columns, keeping each group's first row and its row count in ``copies``."""
    return duplicates.deduplicate_with_counts(
        rows, [name for name in SURVEY_COLUMNS if name in rows.columns], ROW_NO
    )


def write_validation_report(
    workspace: Workspace, rows: DataFrame, deduped: DataFrame
) -> DataFrame:
    """Write and log the five validation checks for ``rows``. ``deduped`` is ``deduplicate_answers(rows)``."""
    extra_columns = set(rows.columns) - {ROW_NO, *SURVEY_COLUMNS}
    report = workspace.write(
        quality.validate(deduped, SURVEY_COLUMN_SPECS, sorted(extra_columns)),
        "reports/validation",
    )
    quality.announce(report, workspace.settings.strict_validation)
    return report
