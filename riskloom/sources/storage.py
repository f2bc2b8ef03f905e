"""Small-file I/O and path metadata, using the same Hadoop file systems that store the tables."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def to_spark_path(path: str) -> str:
    """Normalize a path for Spark, mapping ``s3://`` locations to the ``s3a://`` connector."""
    path = str(path).rstrip("/")
    return "s3a://" + path.removeprefix("s3://") if path.startswith("s3://") else path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint_path(spark: SparkSession, path: str) -> int:
    """Return a hash of file metadata that changes when a file under ``path`` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)"
    ).first()[0]


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
