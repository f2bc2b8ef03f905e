"""Versioned Parquet tables with atomic commits.

Plain Parquet has no ``MERGE``, and overwriting a directory leaves nothing to read if the job fails midway.
Instead, every change is written to a new directory, a *part*, and becomes visible once a small numbered commit
file lists it. The commit also stores the writer's progress metadata (``marks``), so data and progress are
always consistent. A table supports a single writer and any number of readers. Files are never deleted.

Large parts of a keyed table are partitioned into hash buckets by key, so that a lookup of a few keys
scans only a few buckets.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.session import materialize, create_small_df
from riskloom.sources import storage

MergeFn = Callable[[DataFrame], DataFrame]
CommitMetadata = Mapping[str, Any]

# Takes a DataFrame with the table's key column and returns the rows matching those keys, possibly with others.
KeyedReader = Callable[[DataFrame], DataFrame]

MAX_PARTS = 12
BUCKET_BYTES = 2**27
MAX_BUCKETS = 2**16

# Target Parquet bytes per merge task. The rows are many times larger in memory.
MERGE_BYTES = 2**23


class VersionedTable:
    """An initially empty table whose update cost scales with the size of the change rather than the table.

    ``merge`` turns appends into upserts. It reduces each group of matching rows to one, and must be commutative
    and associative, like keeping the latest row or summing. ``key`` is the integer column used for lookups;
    rows that merge together must share the same key. ``unique_key`` declares that ``merge`` leaves one row
    per key, so that parts can be repartitioned evenly by key before they are merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        merge: MergeFn | None = None,
        key: str | None = None,
        unique_key: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self._ddl = ddl
        self._schema = StructType.fromDDL(ddl)
        self._merge = merge
        self._key = key
        self._unique_key = unique_key
        self._version = 0
        self._commit: dict = {"parts": [], "marks": {}}

    @property
    def version(self) -> int:
        """The number of commits so far; 0 for a table that was never written."""
        self._refresh()
        return self._version

    @property
    def marks(self) -> CommitMetadata:
        self._refresh()
        return self._commit["marks"]

    def read(self) -> DataFrame:
        """Return the current snapshot. Later commits do not change the returned DataFrame."""
        self._refresh()
        return self._read_parts(self._commit["parts"])

    def keyed_reader(self) -> KeyedReader:
        """Return a reader of the current snapshot that prunes buckets and shuffles only the requested keys."""
        self._refresh()
        return partial(self._read_keys, self._commit["parts"])

    def conform(self, rows: DataFrame) -> DataFrame:
        """Project and cast ``rows`` to the table schema, filling missing columns with null."""
        input_cols = set(rows.columns)
        return rows.selectExpr(
            *(
                f"cast({field.name if field.name in input_cols else 'null'} as {field.dataType.simpleString()}) "
                f"as {field.name}"
                for field in self._schema
            )
        )

    def replace(
        self, rows: DataFrame, marks: CommitMetadata | None = None, merged: bool = False
    ) -> None:
        """Overwrite the table with ``rows``. Set ``merged`` if keys are already unique, to avoid a shuffle."""
        self._refresh()
        self._publish([self._write_part(rows, merged)], marks)

    def append(
        self,
        rows: DataFrame,
        marks: CommitMetadata | None = None,
        merged: bool = False,
        rows_per_file: int = 0,
    ) -> DataFrame:
        """Append ``rows`` and return them as written."""
        self._refresh()
        part = self._write_part(rows, merged, rows_per_file)
        self._publish(self._fold_small_parts([*self._commit["parts"], part]), marks)
        return self._read_parts([part])

    def compact(self) -> None:
        """Rewrite the table as a single part to avoid merging on read."""
        self._refresh()
        if len(self._commit["parts"]) > 1:
            self._publish([self._fold(self._commit["parts"])], None)

    def live_folders(self) -> list[str]:
        """Return the directories of the current version. All others under ``parts`` are obsolete."""
        self._refresh()
        return self._folders(self._commit["parts"])

    def _fold_small_parts(self, parts: list[dict]) -> list[dict]:
        """Above ``MAX_PARTS``, compact the newest parts. Include an older part once they total half its size."""
        if len(parts) <= MAX_PARTS:
            return parts
        start = len(parts) - 2
        while start and parts[start - 1]["bytes"] <= 2 * sum(
            part["bytes"] for part in parts[start:]
        ):
            start -= 1
        return [*parts[:start], self._fold(parts[start:])]

    def _fold(self, parts: Sequence[dict]) -> dict:
        return self._write(
            self._read_parts(parts),
            self._buckets_for(sum(part["bytes"] for part in parts)),
        )

    def _folders(
        self, parts: Sequence[dict], bucket_ids: Sequence[int] = range(MAX_BUCKETS)
    ) -> list[str]:
        """Return the directories to scan for ``bucket_ids``, which are key hashes modulo ``MAX_BUCKETS``."""
        paths = []
        for part in parts:
            part_path, buckets = f"{self.path}/{part['folder']}", part.get("buckets")
            if buckets:
                buckets_to_scan = {
                    bucket_id % buckets for bucket_id in bucket_ids
                }.difference(part["empty_buckets"])
                paths += [
                    f"{part_path}/bucket={bucket}" for bucket in sorted(buckets_to_scan)
                ]
            else:
                paths.append(part_path)
        return paths

    def _read_keys(self, parts: Sequence[dict], lookup_df: DataFrame) -> DataFrame:
        is_bucketed = any("buckets" in part for part in parts)
        if not is_bucketed and not self._must_merge(parts):
            return self._read_parts(parts)
        # Materialize the keys so Spark knows their size and can broadcast them if they are small enough.
        keys_df = materialize(lookup_df.select(self._key).distinct())
        bucket_rows = (
            keys_df.select(self._bucket(MAX_BUCKETS)).distinct().collect()
            if is_bucketed
            else []
        )
        rows = self._scan(
            self._folders(parts, [bucket_id for (bucket_id,) in bucket_rows])
        )
        return (
            self._merged(rows.join(keys_df, self._key, "left_semi"))
            if self._must_merge(parts)
            else rows
        )

    def _read_parts(self, parts: Sequence[dict]) -> DataFrame:
        rows = self._scan(self._folders(parts))
        if not self._must_merge(parts):
            return rows
        num_tasks = math.ceil(sum(part["bytes"] for part in parts) / MERGE_BYTES)
        return self._merged(
            rows.repartition(num_tasks, self._key)
            if self._unique_key and num_tasks > 1
            else rows
        )

    def _must_merge(self, parts: Sequence[dict]) -> bool:
        return self._merge is not None and len(parts) > 1

    def _merged(self, rows: DataFrame) -> DataFrame:
        return (
            self._merge(rows).selectExpr(*self._schema.names) if self._merge else rows
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self._ddl)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self._key).cast("bigint")), F.lit(buckets))

    def _buckets_for(self, size: int) -> int:
        """Return a power-of-two bucket count, so a key's bucket can be derived from its hash modulo ``MAX_BUCKETS``."""
        return (
            min(MAX_BUCKETS, 1 << (size // BUCKET_BYTES).bit_length())
            if self._key
            else 1
        )

    def _write_part(
        self, rows: DataFrame, merged: bool, rows_per_file: int = 0
    ) -> dict:
        """Write a part, then rewrite it into buckets if it is large. Its size is only known after the first write."""
        rows = self.conform(rows)
        part = self._write(
            rows if merged else self._merged(rows), rows_per_file=rows_per_file
        )
        return self._fold([part]) if self._buckets_for(part["bytes"]) > 1 else part

    def _write(self, rows: DataFrame, buckets: int = 1, rows_per_file: int = 0) -> dict:
        part = {"folder": f"parts/{uuid.uuid4().hex}"}
        path = f"{self.path}/{part['folder']}"
        if buckets == 1:
            rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        else:
            # Rebalancing splits the bucket of a hot key across several tasks.
            bucketed_df = rows.withColumn("bucket", self._bucket(buckets)).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.partitionBy("bucket").parquet(path)
            entries = set(storage.list_directory(self.spark, path))
            part |= {
                "buckets": buckets,
                "empty_buckets": [
                    n for n in range(buckets) if f"bucket={n}" not in entries
                ],
            }
        return part | {"bytes": storage.size_in_bytes(self.spark, path)}

    def _publish(self, parts: list[dict], marks: CommitMetadata | None) -> None:
        commit = {"parts": parts, "marks": {**self._commit["marks"], **(marks or {})}}
        storage.create_json(self.spark, self._commit_path(self._version + 1), commit)
        self._version, self._commit = self._version + 1, commit

    def _refresh(self) -> None:
        """Load the latest commit, using exponential search to avoid listing a long commit log."""
        latest_version, step = self._version, 1
        while step:
            if storage.exists(self.spark, self._commit_path(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version != self._version:
            self._version, self._commit = latest_version, storage.read_json(
                self.spark, self._commit_path(latest_version)
            )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"
