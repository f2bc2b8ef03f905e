"""SparkSession setup and helpers for checkpointing, caching and concurrent actions."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources import storage

Result = TypeVar("Result")

_folder_lock = threading.Lock()


def build_session(
    app_name: str = "riskloom", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for non-interactive jobs. Master and resources come from ``spark-submit`` or ``options``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording a Python call site for every column expression is slow on wide tables.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **object_store_options(os.environ),
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(options or {})})
        .getOrCreate()
    )


def object_store_options(environment: Mapping[str, str]) -> dict[str, str]:
    """Return Spark options for an S3-compatible store at ``AWS_ENDPOINT_URL``, falling back to ``S3_ENDPOINT``.

    Credentials are kept out of the Spark configuration: the S3A connector reads the standard AWS variables itself.
    """
    endpoint = environment.get("AWS_ENDPOINT_URL") or environment.get("S3_ENDPOINT")
    if not endpoint:
        return {}
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            storage.qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
        return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint narrow or aggregated ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet so downstream steps get column pruning and accurate size statistics."""
    path = new_shared_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a list of classes. Raise ``ValueError`` if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return collected


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame through Arrow so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def action_pool(spark: SparkSession, at_once: int) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark actions to a thread pool under the caller's job group."""
    pool = ThreadPoolExecutor(at_once)
    try:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with action_pool(spark, at_once=8) as submit:
        return [future.result() for future in [submit(action) for action in actions]]
