"""Parse and validate delivered CSV files with schema drift, line by line so that malformed lines cannot fail a load.

The input has one row per text line: ``file_id``, ``line_no`` and ``line_text``. A file's first line is its
header. Lines are split on every comma, even inside quotes, because these files contain only numeric data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import typed_literal, double_sql
from riskloom.operators.duplicates import join_duplicate_groups
from riskloom.session import materialize
from riskloom.specs import ColumnSpec

# Stripped from both ends of a field: space, double quote, carriage return and byte-order mark.
_PADDING_CHARS = ' "\r\N{BOM}'

ACCEPTANCE_CHECKS = (
    "overlong_lines",
    "absent_columns",
    "null_cells",
    "invalid_cells",
    "duplicate_rows",
)
FILE_CHECKS = (
    "schema",
    "line_width",
    "null_values",
    "missing_values",
    "valid_ranges",
    "duplicates",
)

# Join lines to their header in buckets of this size, spreading large files across tasks to avoid skew.
_LINE_BUCKET_EXPR = "line_no div 100000"


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header_line`` number, column ``names``, ``body_lines`` count and bucket IDs (``stretches``)."""
    files_df = lines_df.groupBy("file_id").agg(
        F.expr("min(line_no) as header_line"),
        F.expr("min_by(line_text, line_no) as names"),
        F.expr("count(*) - 1 as body_lines"),
        F.expr(f"collect_set({_LINE_BUCKET_EXPR}) as stretches"),
    )
    return files_df.withColumn(
        "names", F.transform(F.split("names", ","), _strip_padding)
    )


def check_headers(headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's missing and extra column names, sorted. Only missing columns fail the check."""
    expected_cols = typed_literal(list(columns), "array<string>")
    schema_diff_df = headers_df.select(
        "file_id",
        F.sort_array(F.array_except(expected_cols, "names")).alias("missing_columns"),
        F.sort_array(F.array_except(F.array_remove("names", ""), expected_cols)).alias(
            "extra_columns"
        ),
        "body_lines",
    )
    return schema_diff_df.selectExpr(
        "* except (body_lines)", "size(missing_columns) = 0 as passed", "body_lines"
    )


def parse_lines(
    lines_df: DataFrame, headers_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse non-blank data lines into ``columns`` as doubles, locating each column by its position in the file's header.

    ``unparsed`` counts the fields that are neither empty nor a finite number. A line with more fields than
    its header is flagged ``overlong``, since its values may be misaligned with the columns.
    """
    expected_cols = typed_literal(list(columns), "array<string>")
    layouts_df = headers_df.select(
        "file_id",
        "header_line",
        F.explode("stretches").alias("stretch"),
        F.size("names").alias("width"),
        F.transform(
            expected_cols, lambda name: F.array_position("names", name).cast("int") - 1
        ).alias("places"),
    )
    line_text = F.col("line_text")
    non_blank_df = lines_df.filter(
        line_text.contains(",") | (_strip_padding(line_text) != "")
    )
    joined_df = non_blank_df.withColumn("stretch", F.expr(_LINE_BUCKET_EXPR)).join(
        layouts_df, ["file_id", "stretch"]
    )
    split_df = joined_df.filter("line_no > header_line").withColumn(
        "fields", F.split(_sanitize_numeric_line(line_text), ",")
    )
    fields_df = split_df.selectExpr(
        "*",
        "transform(places, place -> nullif(get(fields, place), '')) as texts",
        "transform(try_cast(texts as array<double>), value -> if(abs(value) < double('inf'), value, null)) as numbers",
    )
    return fields_df.selectExpr(
        "file_id",
        "line_no",
        *(f"get(numbers, {index}) as {name}" for index, name in enumerate(columns)),
        "size(array_compact(texts)) - size(array_compact(numbers)) as unparsed",
        "octet_length(line_text) - octet_length(replace(line_text, ',', '')) >= width as overlong",
        "line_text",
    )


def check_files(
    parsed_df: DataFrame, headers_df: DataFrame, specs: Sequence[ColumnSpec]
) -> DataFrame:
    """Return each file's ``data_rows`` count, error counts for ``ACCEPTANCE_CHECKS`` and ``accepted`` flag.

    A column missing from the header is counted once in ``absent_columns``, not as a null in every row.
    """
    columns = [spec.name for spec in specs]
    null_count_expr = " + ".join(f"int({name} is null)" for name in columns)
    out_of_range_expr = " + ".join(
        f"if({spec.name} < {double_sql(spec.lower)} or {spec.name} > {double_sql(spec.upper)}, 1, 0)"
        for spec in specs
    )
    distinct_df = parsed_df.groupBy("file_id", "overlong", *columns).agg(
        F.expr("count(*) as copies")
    )
    distinct_df = distinct_df.selectExpr(
        "file_id",
        "overlong",
        "copies",
        f"{null_count_expr} as nulls",
        f"{out_of_range_expr} as outside",
    )
    counts_df = distinct_df.groupBy("file_id").agg(
        F.expr("sum(copies) filter (where overlong) as overlong_lines"),
        F.expr("sum(copies) filter (where not overlong) as data_rows"),
        F.expr("sum(copies * nulls) filter (where not overlong) as nulls"),
        F.expr("sum(copies * outside) filter (where not overlong) as outside"),
        F.expr("sum(copies - 1) filter (where not overlong) as duplicate_rows"),
    )
    files_df = (
        check_headers(headers_df, columns).join(counts_df, "file_id", "left").fillna(0)
    )
    return files_df.selectExpr(
        "file_id",
        "data_rows",
        "overlong_lines",
        "size(missing_columns) as absent_columns",
        "nulls - absent_columns * data_rows as null_cells",
        "null_cells + outside as invalid_cells",
        "duplicate_rows",
        f"greatest({', '.join(ACCEPTANCE_CHECKS)}) = 0 as accepted",
    )


def locate_validation_errors(
    parsed_df: DataFrame, headers_df: DataFrame, specs: Sequence[ColumnSpec]
) -> DataFrame:
    """Return the error count, affected columns and first failing line for each file and check in ``FILE_CHECKS``.

    A file is ``accepted`` if it has ``passed`` all checks. ``parsed_df`` is read twice, so it should be materialized.
    A column missing from the header fails only the 'schema' check.
    """
    columns = [spec.name for spec in specs]
    distinct_rows = parsed_df.groupBy("file_id", "overlong", *columns)
    distinct_rows = materialize(
        distinct_rows.agg(
            F.count("*").alias("copies"), F.min("line_no").alias("first_line")
        )
    )
    duplicate_groups_df = distinct_rows.filter("not overlong and copies > 1").select(
        "file_id", *columns, "first_line"
    )
    data_df = parsed_df.filter("not overlong").withColumn(
        "line", F.struct("file_id", "line_no")
    )
    duplicates_df = join_duplicate_groups(
        data_df, duplicate_groups_df, ["file_id", *columns], "line"
    ).filter("line.line_no > first_line")

    missing_cols_df = check_headers(headers_df, columns).select(
        "file_id", F.explode("missing_columns").alias("column_name")
    )
    cell_errors_df = distinct_rows.filter("not overlong").select(
        "file_id", F.inline(_cell_validation_errors(specs)), "copies", "first_line"
    )
    column_errors_df = cell_errors_df.groupBy(
        "file_id", "column_name", "check_name"
    ).agg(F.sum("copies"), F.min("first_line"))
    errors_df = (
        column_errors_df.join(missing_cols_df, missing_cols_df.columns, "left_anti")
        .union(missing_cols_df.selectExpr("*", "'schema'", "1", "1"))
        .union(
            distinct_rows.filter("overlong").selectExpr(
                "file_id", "null", "'line_width'", "copies", "first_line"
            )
        )
        .union(
            duplicates_df.selectExpr(
                "line.file_id", "null", "'duplicates'", "1", "line.line_no"
            )
        )
        .toDF("file_id", "name", "check_name", "problems", "line")
    )
    error_summary_df = errors_df.groupBy("file_id", "check_name").agg(
        F.sum("problems").alias("problems"),
        F.collect_set("name").alias("names"),
        F.min("line").alias("line"),
    )
    checks_df = headers_df.select(
        "file_id", F.explode(F.lit(list(FILE_CHECKS))).alias("check_name")
    )
    return checks_df.join(error_summary_df, checks_df.columns, "left").selectExpr(
        *checks_df.columns,
        "problems is null as passed",
        "coalesce(problems, 0) as problem_count",
        "sort_array(coalesce(names, array())) as problem_columns",
        "line as first_line",
        "count(problems) over (partition by file_id) = 0 as accepted",
    )


def _cell_validation_errors(specs: Sequence[ColumnSpec]) -> Column:
    """Build an array of (``check_name``, ``column_name``) structs, one per failed cell-level check in the row."""
    error_exprs = []
    for spec in specs:
        is_null = f"{spec.name} is null"
        conditions = {
            "null_values": is_null,
            "missing_values": f"{is_null} or {spec.name} = {double_sql(spec.placeholder)}",
            "valid_ranges": f"{is_null} or {spec.name} < {spec.lower}d or {spec.name} > {spec.upper}d",
        }
        error_exprs += [
            f"if({condition}, struct('{check}' as check_name, '{spec.name}' as column_name), null)"
            for check, condition in conditions.items()
        ]
    return F.expr(f"array_compact(array({', '.join(error_exprs)}))")


def _strip_padding(field: Column) -> Column:
    return F.btrim(field, F.lit(_PADDING_CHARS))


def _sanitize_numeric_line(line: Column) -> Column:
    """Strip padding from each field and replace fields containing non-numeric characters with 'NaN'.

    The remaining fields cast successfully only if they are valid decimal numbers. Most lines need no changes.
    """
    padding = f"[{_PADDING_CHARS}]"
    numeric_chars = r"0-9.eE+\-"
    stripped = F.regexp_replace(
        line, rf"(?<![^,]){padding}++|(?<!{padding}){padding}++(?![^,])", ""
    )
    sanitized = F.regexp_replace(
        stripped, rf"(?<![^,])[{numeric_chars}]*+[^,]++", "NaN"
    )
    return F.when(line.rlike(rf"\A[{numeric_chars},]*+\z"), line).otherwise(sanitized)
