"""Write and read small tables, and compute expected results without Spark."""

import json
import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.diabetes import FEATURES, TARGET
from riskloom.operators.skew import MIN_SLICE_ROWS_OPTION
from riskloom.sources.schemas import SCHEMAS

_TEXT_COLUMNS = {"training_rows": ", bmi_cat string, age_cat string"}


def write_parquet_file(path, table, rows):
    """Write dict rows to a Parquet file using the table's schema. Missing columns are written as null."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS[table] + _TEXT_COLUMNS.get(table, ""))
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder, **tables):
    for table, rows in tables.items():
        write_parquet_file(Path(folder) / f"{table}.parquet", table, rows)
    return str(folder)


def read_csv_files(folder):
    """Read all CSV part files under a directory into one pandas DataFrame, in path order."""
    return pd.concat(
        map(pd.read_csv, sorted(Path(folder).rglob("part-*.csv"))), ignore_index=True
    )


def read_stored_rows(folder):
    """Read the unmerged rows from all parts in a table's latest commit."""
    commit = json.loads(max(Path(folder).glob("commits/*.json")).read_text())
    return pd.concat(
        pd.read_parquet(Path(folder) / part["folder"]) for part in commit["parts"]
    )


def load_valid_patients(data_dir):
    pdf = (
        pd.read_parquet(f"{data_dir}/training_rows.parquet")
        .set_index("patient_id")
        .sort_index()
    )
    valid_pdf = pdf[np.isfinite(pdf[[*FEATURES, TARGET]]).all(axis=1)]
    return valid_pdf.assign(true_class=(valid_pdf[TARGET] >= 1).astype(int))


def compute_pairwise_auc(y_true, scores):
    y_true = np.asarray(y_true, bool)
    scores = np.asarray(scores)
    return (np.sign(scores[y_true, None] - scores[~y_true]).mean() + 1) / 2


def find_best_threshold(y_true, scores, stride=1, min_precision=0):
    y_true, scores = np.asarray(y_true, bool), np.asarray(scores)

    def compute_f1(threshold):
        y_pred = scores >= threshold
        tp = (y_pred & y_true).sum()
        return (
            2 * tp / (y_pred.sum() + y_true.sum())
            if tp and tp / y_pred.sum() >= min_precision
            else 0
        )

    best_threshold = max((step / 100 for step in range(10, 90, stride)), key=compute_f1)
    return best_threshold if compute_f1(best_threshold) else 0.5


@contextmanager
def spark_options(spark, options):
    original_conf = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def force_large_table_paths(spark):
    """Force small tables through the large-table code paths: slicing, salting and shuffle joins."""
    return spark_options(
        spark,
        {MIN_SLICE_ROWS_OPTION: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


@contextmanager
def counting_scans(spark, table):
    """Yield a list that is populated on exit with the output row count of each scan of the table."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            status_store.executionsList()
        )

    spark.range(1).collect()
    executions_before = list_executions()
    last_id = executions_before[len(executions_before) - 1].executionId()
    row_counts = []
    yield row_counts
    executions_after = list_executions()
    for execution_id in range(
        last_id + 1, executions_after[len(executions_after) - 1].executionId() + 1
    ):
        plan_dot = status_store.planGraph(execution_id).makeDotFile(
            status_store.executionMetrics(execution_id)
        )
        matches = re.findall(
            rf"number of output rows: ([\d,]+).*FileScan.*/{table}\.parquet", plan_dot
        )
        row_counts += [int(count.replace(",", "")) for count in matches]


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.sql(
                    f"create view {table} as from '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and float rounding error."""
    assert _get_schema_string(actual) == _get_schema_string(
        expected
    ), f"{_get_schema_string(actual)} != {_get_schema_string(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(_get_sorted_rows(actual), _get_sorted_rows(expected)):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"found and expected: {mismatches} in {row}"


def collect_sorted_tuples(rows, *columns):
    """Collect a DataFrame as a sorted list of tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, rows.select(*columns or "*").collect()), key=_nulls_first_key
    )


def _get_schema_string(table):
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _get_sorted_rows(table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return sorted(
        table.to_pylist(),
        key=lambda row: [_nulls_first_key(row[field.name]) for field in sort_fields],
    )


def _nulls_first_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_nulls_first_key(element) for element in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(found, wanted):
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
