"""Exploratory analysis of the survey data: the table behind each plot, plus a combined report."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.diabetes import (
    SURVEY_COLUMN_SPECS,
    SURVEY_COLUMNS,
    CONTINUOUS_COLUMNS,
    ORDINAL_COLUMNS,
    TARGET,
    TARGET_CLASSES,
)
from riskloom.functions.risk import bucketize_bmi_and_age
from riskloom.operators import correlation, distributions, outliers, quality, quantiles
from riskloom.plans.validation import deduplicate_answers
from riskloom.session import checkpoint, materialize, run_concurrently, create_small_df
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.files import ROW_NO
from riskloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Binary columns used for value counts, binary columns compared by diabetes rate, and columns
# checked for outliers.
COUNTED_FLAGS = (
    "highbp",
    "highchol",
    "smoker",
    "stroke",
    "physactivity",
    "fruits",
    "veggies",
)
COMPARED_FLAGS = (
    "highbp",
    "highchol",
    "smoker",
    "stroke",
    "heartdiseaseorattack",
    "physactivity",
    "fruits",
    "veggies",
    "diffwalk",
)
OUTLIER_COLUMNS = ("bmi", "age", "menthlth", "physhlth")

PREVIEW_ROWS = 5


def column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each column: measurement level, counts, mean, standard deviation, min, max and exact quartiles."""
    rows = Workspace(spark, data_dir, settings).read("survey_rows")
    return distributions.profile_columns(rows, SURVEY_COLUMN_SPECS).drop(
        "description", "data_type", "lower_limit", "upper_limit"
    )


def answer_value_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute value frequencies for the target, the selected binary columns and the ordinal columns."""
    rows = Workspace(spark, data_dir, settings).read("survey_rows")
    frequencies = distributions.compute_value_frequencies(
        rows, (TARGET, *COUNTED_FLAGS, *ORDINAL_COLUMNS)
    )
    return frequencies.withColumnRenamed("value", "answer_value")


def continuous_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute 30-bin histograms for BMI and for days of poor mental and physical health."""
    return distributions.compute_histograms(
        Workspace(spark, data_dir, settings).read("survey_rows"), CONTINUOUS_COLUMNS
    )


def class_density_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the kernel density of each numeric column per target class to show class separation.

    ``axis_limit`` is the 99th percentile of a continuous column, used to clip the long tail in plots.
    """
    rows = Workspace(spark, data_dir, settings).read("survey_rows")
    valid_target = F.when(F.col(TARGET).isin(*TARGET_CLASSES), F.col(TARGET))
    labeled_df = rows.withColumn("target_class", valid_target.cast("int"))
    counts = checkpoint(
        quantiles.count_values(
            labeled_df, (*CONTINUOUS_COLUMNS, *ORDINAL_COLUMNS), ["target_class"]
        )
    )
    curves = distributions.estimate_kernel_densities(
        counts.filter("target_class is not null"), ["column_name", "target_class"]
    )
    continuous_counts = counts.filter(F.col("column_name").isin(*CONTINUOUS_COLUMNS))
    axis_limits = quantiles.summarize_value_counts(
        continuous_counts, ["column_name"], {"axis_limit": 0.99}
    )
    return curves.join(
        F.broadcast(axis_limits.select("column_name", "axis_limit")),
        "column_name",
        "left",
    )


def diabetes_rate_by_flag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the diabetes rate, as a percentage, for the yes and no groups of nine binary columns."""
    rows = Workspace(spark, data_dir, settings).read("survey_rows")
    rates = distributions.compute_rates_by_flag(
        rows, COMPARED_FLAGS, F.col(TARGET) == 2
    )
    return rates.withColumnRenamed("column_name", "feature")


def correlation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise Pearson correlations between survey columns to identify redundant features."""
    return correlation.compute_correlations(
        Workspace(spark, data_dir, settings).read("survey_rows"), SURVEY_COLUMNS
    )


def target_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the survey columns by their correlation with the target."""
    rows = Workspace(spark, data_dir, settings).read("survey_rows")
    rank_window = Window.orderBy(F.desc_nulls_last("correlation"), "column_name")
    return correlation.compute_target_correlations(
        rows, SURVEY_COLUMNS, TARGET
    ).withColumn("rank_no", F.row_number().over(rank_window))


def box_plot_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for numeric columns, before and after deduplication."""
    rows = Workspace(spark, data_dir, settings).read("survey_rows")
    return _box_plots(rows, deduplicate_answers(rows))


def iqr_outlier_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute IQR bounds and outlier counts for BMI, age and poor-health days after deduplication."""
    rows = Workspace(spark, data_dir, settings).read("survey_rows")
    return outliers.count_outliers(deduplicate_answers(rows), OUTLIER_COLUMNS)


def outlier_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each outlier in the deduplicated rows with the bound it crosses, for review."""
    rows = Workspace(spark, data_dir, settings).read("survey_rows")
    deduped_df = materialize(deduplicate_answers(rows).select(ROW_NO, *OUTLIER_COLUMNS))
    return outliers.outlying_cells(
        deduped_df, OUTLIER_COLUMNS, ROW_NO
    ).withColumnRenamed("value", "answer_value")


def category_class_crosstab(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate the target class against BMI bucket and against age bucket after deduplication."""
    return _crosstabs(
        deduplicate_answers(Workspace(spark, data_dir, settings).read("survey_rows"))
    )


def export_explored_survey(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the deduplicated survey rows to CSV with BMI and age buckets added and no other cleaning."""
    workspace = Workspace(spark, data_dir, settings)
    deduped_df = materialize(deduplicate_answers(workspace.read("survey_rows")))
    export_df = deduped_df.drop("copies").withColumns(bucketize_bmi_and_age())
    summary = quality.check_columns(
        deduped_df, SURVEY_COLUMN_SPECS, "copies"
    ).selectExpr(
        "column_name",
        "total_rows as rows_before",
        "read_rows as rows_after",
        "missing_count",
    )
    run_concurrently(
        spark,
        lambda: workspace.write_csv(export_df, "explored_answers"),
        lambda: workspace.write_csv(summary, "reports/explored_answers"),
    )
    return export_df


def exploration_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every exploratory table to ``reports/exploration`` and return each table's row count and headline."""
    workspace = Workspace(spark, data_dir, settings)
    rows = workspace.read("survey_rows")
    deduped_df = materialize(deduplicate_answers(rows))
    job_args = spark, data_dir, replace(settings, output_dir=workspace.output_dir)
    sections = {
        "data_dictionary": lambda: distributions.build_data_dictionary(
            rows, SURVEY_COLUMN_SPECS
        ),
        "preview": lambda: rows.orderBy(ROW_NO).limit(PREVIEW_ROWS),
        "quality_checks": lambda: quality.validate(deduped_df, SURVEY_COLUMN_SPECS),
        "column_checks": lambda: quality.check_columns(
            deduped_df, SURVEY_COLUMN_SPECS, "copies"
        ),
        "repeated_answers": lambda: deduped_df.filter("copies > 1"),
        "column_profile": lambda: column_profile(*job_args),
        "value_counts": lambda: answer_value_counts(*job_args),
        "histograms": lambda: continuous_histograms(*job_args),
        "density_curves": lambda: class_density_curves(*job_args),
        "diabetes_rates": lambda: diabetes_rate_by_flag(*job_args),
        "correlations": lambda: correlation_matrix(*job_args),
        "target_correlations": lambda: target_correlations(*job_args),
        "box_plots": lambda: _box_plots(rows, deduped_df),
        "outliers": lambda: outliers.count_outliers(deduped_df, OUTLIER_COLUMNS),
        "bands_by_class": lambda: _crosstabs(deduped_df),
    }

    def write_section(name: str) -> tuple[str, int, str | None]:
        section_df = checkpoint(sections[name]())
        workspace.write_csv(section_df, f"reports/exploration/{name}")
        row_count, headline = section_df.selectExpr(
            "count(*)", _HEADLINES[name]
        ).collect()[0]
        log.info("%s: %s", name, headline)
        return name, row_count, headline

    section_summaries = run_concurrently(
        spark, *(partial(write_section, name) for name in sections)
    )
    contents = create_small_df(
        spark, section_summaries, "section string, row_count bigint, headline string"
    )
    workspace.write_csv(contents.coalesce(1), "reports/exploration/contents")
    return contents


def _box_plots(rows: DataFrame, deduped_df: DataFrame) -> DataFrame:
    raw_counts = quantiles.count_values(rows, CONTINUOUS_COLUMNS).withColumn(
        "stage", F.lit("raw")
    )
    deduped_counts = quantiles.count_values(deduped_df, OUTLIER_COLUMNS).withColumn(
        "stage", F.lit("deduplicated")
    )
    return outliers.box_plots(
        raw_counts.union(deduped_counts), ["stage", "column_name"]
    ).drop("value_count")


def _crosstabs(deduped_df: DataFrame) -> DataFrame:
    return distributions.compute_crosstabs(
        deduped_df, bucketize_bmi_and_age(), TARGET, TARGET_CLASSES
    )


def _format_top_row(order_expr: str, template: str, *value_exprs: str) -> str:
    """Build a SQL aggregate that formats ``template`` from the row with the highest ``order_expr``."""
    text_expr = f"format_string('{template}', {', '.join(value_exprs)})"
    return f"(max(struct({order_expr}, {text_expr} as text)) filter (where {order_expr} is not null)).text"


_HEADLINES = {
    "data_dictionary": "count(*) || ' questions, ' || count_if(measurement_level = 'nominal') || ' nominal'",
    "preview": f"'rows ' || min({ROW_NO}) || ' to ' || max({ROW_NO})",
    "quality_checks": "count_if(not passed) || ' of ' || count(*) || ' checks failed'",
    "column_checks": _format_top_row(
        "invalid_count",
        "%s has most invalid values: %d",
        "column_name",
        "invalid_count",
    ),
    "repeated_answers": _format_top_row(
        "copies", "the answers of row %d occur %d times", ROW_NO, "copies"
    ),
    "column_profile": _format_top_row(
        "std_value", "%s varies most: deviation %.2f", "column_name", "std_value"
    ),
    "value_counts": _format_top_row(
        f"if(column_name = '{TARGET}', share, null)",
        "class %.0f holds %.1f%%",
        "answer_value",
        "100 * share",
    ),
    "histograms": _format_top_row(
        "row_count", "the fullest bin is %s from %.1f", "column_name", "bin_start"
    ),
    "density_curves": "count(distinct column_name, target_class) || ' curves'",
    "diabetes_rates": _format_top_row(
        "abs(yes_percent - no_percent)",
        "%s: %.1f%% if yes, %.1f%% if no",
        "feature",
        "yes_percent",
        "no_percent",
    ),
    "correlations": _format_top_row(
        "if(column_a < column_b, abs(correlation), null)",
        "closest pair: %s and %s",
        "column_a",
        "column_b",
    ),
    "target_correlations": _format_top_row(
        f"if(column_name != '{TARGET}', abs(correlation), null)",
        "strongest: %s, %.3f",
        "column_name",
        "correlation",
    ),
    "box_plots": _format_top_row(
        "high_fliers", "%s (%s) has most high fliers", "column_name", "stage"
    ),
    "outliers": _format_top_row(
        "outlier_count", "%s has most outliers: %d", "column_name", "outlier_count"
    ),
    "bands_by_class": _format_top_row(
        "class_2 / band_rows", "diabetes is most common in %s %d", "band_name", "band"
    ),
}
