"""Ingest and validate raw survey CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.diabetes import SURVEY_COLUMN_SPECS, SURVEY_COLUMNS
from riskloom.operators import deliveries
from riskloom.operators.skew import salted_join
from riskloom.session import materialize, run_concurrently
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import files, storage
from riskloom.sources.schemas import ANSWERS_DDL
from riskloom.sources.workspace import Workspace

DELIVERY_FOLDER = "survey_files"


def survey_header_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each file's header against the expected schema to catch renamed columns before loading."""
    lines = Workspace(spark, data_dir, settings).read("survey_lines")
    return deliveries.check_headers(deliveries.read_headers(lines), SURVEY_COLUMNS)


def survey_csv_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all files into one typed table, nulling unparseable values and quarantining lines with extra fields."""
    workspace = Workspace(spark, data_dir, settings)
    lines = workspace.read("survey_lines")
    parsed_df = deliveries.parse_lines(
        lines, materialize(deliveries.read_headers(lines)), SURVEY_COLUMNS
    )
    parsed_df = materialize(
        parsed_df.withColumn("line_text", F.expr("if(overlong, line_text, null)"))
    )
    typed_df = parsed_df.filter("not overlong").drop("overlong", "line_text")
    quarantined_df = parsed_df.filter("overlong").select(
        "file_id", "line_no", "line_text"
    )
    ingested_df, _ = run_concurrently(
        spark,
        lambda: workspace.write(typed_df, "ingested_answers"),
        lambda: workspace.write(quarantined_df, "quarantine/overlong_lines"),
    )
    return ingested_df


def survey_file_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Idempotently load the files that pass every check, and return the validation results for all files."""
    workspace = Workspace(spark, data_dir, settings)
    parsed_df, headers = _parse_lines(workspace.read("survey_lines"))
    validation_results = workspace.write(
        deliveries.check_files(parsed_df, headers, SURVEY_COLUMN_SPECS),
        "reports/file_gate",
    )

    failed_checks_sql = ", ".join(
        f"if({check} > 0, '{check}', null)" for check in deliveries.ACCEPTANCE_CHECKS
    )
    rejected_files = validation_results.filter("not accepted").selectExpr(
        "*", f"array_compact(array({failed_checks_sql})) as failed_checks"
    )
    run_concurrently(
        spark,
        lambda: _load_accepted_files(workspace, parsed_df, validation_results),
        lambda: workspace.write(rejected_files, "quarantine/rejected_files"),
    )
    return validation_results


def survey_folder_intake(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each CSV file in the ``survey_files`` folder, report error locations, and load the valid files.

    Each file is parsed using its own header. The numbered lines are written to ``survey_lines`` for the other
    ingestion jobs. Files are identified by name, so reruns skip those already loaded.
    """
    workspace = Workspace(spark, data_dir, settings)
    input_dir = storage.to_spark_path(
        settings.tables.get(DELIVERY_FOLDER, f"{workspace.data_dir}/{DELIVERY_FOLDER}")
    )
    raw_lines = files.read_lines(spark, input_dir)
    parsed_df, headers = _parse_lines(
        workspace.write(raw_lines.drop("file_name"), "survey_lines")
    )
    file_names = raw_lines.select("file_id", "file_name").distinct()
    validation_results = file_names.join(
        deliveries.locate_validation_errors(parsed_df, headers, SURVEY_COLUMN_SPECS),
        "file_id",
    )
    report = workspace.write(validation_results, "reports/folder_intake")
    _load_accepted_files(workspace, parsed_df, report)
    return report.drop("file_id")


def _parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed rows and the file headers, both materialized."""
    headers = materialize(deliveries.read_headers(lines))
    return (
        materialize(
            deliveries.parse_lines(lines, headers, SURVEY_COLUMNS).drop(
                "line_text", "unparsed"
            )
        ),
        headers,
    )


def _load_accepted_files(
    workspace: Workspace, parsed_df: DataFrame, validation_results: DataFrame
) -> None:
    target_table = workspace.stored(
        "accepted_answers", f"file_id bigint, line_no bigint, {ANSWERS_DDL}"
    )
    new_files = validation_results.filter("accepted").join(
        target_table.read().select("file_id").distinct(), "file_id", "left_anti"
    )
    target_table.append(
        salted_join(parsed_df, new_files, ["file_id"], ["line_no"], "left_semi")
    )
