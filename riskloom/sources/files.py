"""CSV and Parquet I/O, with declared schemas applied on read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions.literals import quoted
from riskloom.functions.numeric import nan_to_null
from riskloom.operators.ordering import with_running_totals
from riskloom.session import materialize
from riskloom.sources import storage

ROW_NO = "row_no"

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROWS_PER_TASK = 2**33

# Row numbers reserved per input byte: enough for a task that reads thousands of splits, while supporting 2 PB.
_NUMBERS_PER_BYTE = 2**12


def is_csv(path: str) -> bool:
    return path.endswith((".csv", ".csv.gz"))


def read_table(
    spark: SparkSession,
    path: str,
    ddl: str,
    allow_absent: bool = False,
    keep_nan: bool = False,
) -> DataFrame:
    """Read a file or directory as CSV with a header if the path ends in ``.csv`` or ``.csv.gz``, else as Parquet.

    Schema columns are matched by name, ignoring case and position, and get their declared name and type;
    extra columns pass through unchanged. Missing columns raise an error unless ``allow_absent`` is set.
    NaN is converted to null. Callers that filter out NaN themselves can set ``keep_nan`` to skip the
    conversion and allow predicate pushdown.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    schema = StructType.fromDDL(ddl)
    rows = (
        _read_csv(spark, path, schema)
        if is_csv(path)
        else _conform_to_schema(spark.read.parquet(path), schema)
    )
    missing_cols = sorted(set(schema.names) - set(rows.columns))
    if missing_cols and not allow_absent:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    return rows if keep_nan else nan_to_null(rows)


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's CSV files as lines: ``file_id``, ``line_no`` (1-based), ``line_text`` and ``file_name``.

    LF is the only line separator. Large files are read in parallel, with line numbers derived from per-split
    counts. ``file_id`` is the file's stem if that is an integer, otherwise a hash of the file name. Empty files
    produce no rows.
    """
    if not storage.exists(spark, directory):
        raise FileNotFoundError(f"no folder at {directory}")
    lines = spark.read.text(
        directory, lineSep="\n", pathGlobFilter="*.{csv,CSV,csv.gz}"
    )
    split_keys = ["file_name", "file_block_start"]
    indexed = materialize(
        lines.select(
            "value",
            *(f"_metadata.{key}" for key in split_keys),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    split_stats = indexed.groupBy(*split_keys).agg(
        F.max("place").alias("last_place"), F.count("*").alias("lines")
    )
    last_line = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    # Keep IDs below 2**53 so they are exactly representable as doubles.
    parsed_id = F.regexp_extract(
        "file_name", r"\A(0|-?[1-9][0-9]{0,14})\.csv\z", 1
    ).try_cast("bigint")
    file_id = F.coalesce(parsed_id, F.shiftrightunsigned(F.xxhash64("file_name"), 11))
    offsets = split_stats.select(
        *split_keys,
        file_id.alias("file_id"),
        (last_line - F.col("last_place")).alias("shift"),
    )
    with_offsets = indexed.join(materialize(offsets), split_keys)
    file_name_expr = "url_decode(replace(file_name, '+', '%2B')) as file_name"
    return with_offsets.selectExpr(
        "file_id", "place + shift as line_no", "value as line_text", file_name_expr
    )


def stream_table(
    spark: SparkSession, path: str, ddl: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files that arrive at ``path`` as a stream, converting NaN to null."""
    if is_csv(path):
        raise ValueError(f"streams read Parquet files, but {path} is CSV")
    if not storage.is_directory(spark, path):
        # The file source only accepts directories and globs, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(ddl).option("maxFilesPerTrigger", files_per_batch)
    # The default maxFileAge silently skips files more than a week older than the latest file.
    return nan_to_null(reader.option("maxFileAge", "36500d").parquet(path))


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` as CSV files with headers, overwriting the directory at ``path``."""
    writer = rows.write.options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.partitionBy(*partition_by).csv(path, mode="overwrite", escape='"')


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    target_types = {field.name: field.dataType.simpleString() for field in schema}

    def build_column_expr(name: str, dtype: str) -> str:
        if name.lower() not in target_types or target_types.get(name) == dtype:
            return quoted(name)
        return f"try_cast({quoted(name)} as {target_types[name.lower()]}) as {name.lower()}"

    return rows.selectExpr(
        *(build_column_expr(name, dtype) for name, dtype in rows.dtypes)
    )


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, converting malformed values to null. Inconsistent headers across files fail the read."""
    options = {"header": True, "escape": '"', "enforceSchema": False}
    fields = [
        (
            schema[name.lower()]
            if name.lower() in schema.names
            else StructField(name, StringType())
        )
        for name in spark.read.csv(path, **options).columns
    ]
    rows = spark.read.csv(path, StructType(fields), **options)
    return (
        _with_file_order_row_no(rows, path)
        if ROW_NO in schema.names and ROW_NO not in rows.columns
        else rows
    )


def _with_file_order_row_no(rows: DataFrame, path: str) -> DataFrame:
    """Add an increasing, non-consecutive row number ordered by file path and position within the file.

    Each split's numbering starts from its byte offset across all files. File offsets are computed from file
    sizes, so no extra scan of the contents is needed.
    """
    listing = rows.sparkSession.read.format("binaryFile").load(path)
    ranges = listing.selectExpr(
        "_metadata.file_path",
        f"length * {_NUMBERS_PER_BYTE} + {_ROWS_PER_TASK} as numbers",
    )
    ordered = materialize(
        ranges.orderBy("file_path").withColumn(
            "file_no", F.monotonically_increasing_id()
        )
    )
    offsets = with_running_totals(ordered, "file_no", ["numbers"]).selectExpr(
        "file_path _file", "numbers_before _start"
    )
    position = f"_metadata.file_block_start * {_NUMBERS_PER_BYTE} + monotonically_increasing_id() % {_ROWS_PER_TASK}"
    with_offsets = rows.selectExpr(
        "*", "_metadata.file_path as _file", f"{position} as _place"
    ).join(offsets, "_file")
    return with_offsets.selectExpr(
        f"_start + _place as {ROW_NO}", *map(quoted, rows.columns)
    )
