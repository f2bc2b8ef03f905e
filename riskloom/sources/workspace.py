"""Input and output locations for a job run."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import new_shared_path
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import files, storage
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.versioned import MergeFn, VersionedTable

log = logging.getLogger(__name__)


class Workspace:
    """The delivered tables in ``data_dir``, which are only read, and the run's output folder."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.data_dir = storage.to_spark_path(data_dir)
        self.output_dir = storage.to_spark_path(
            settings.output_dir or new_shared_path(spark, "run")
        )
        if storage.qualify_path(spark, self.output_dir) == storage.qualify_path(
            spark, self.data_dir
        ):
            raise ValueError("the output folder must differ from the data folder")

    def find(self, table: str) -> str | None:
        """Resolve a table's path from the settings, then an earlier stage's output, then the data directory."""
        if table in self.settings.tables:
            return storage.to_spark_path(self.settings.tables[table])
        search_dirs = (self.output_dir, self.data_dir)
        paths = (
            f"{directory}/{table}.{suffix}"
            for directory in search_dirs
            for suffix in ("parquet", "csv")
        )
        return next((path for path in paths if storage.exists(self.spark, path)), None)

    def path_of(self, table: str) -> str:
        path = self.find(table)
        if path is None:
            raise FileNotFoundError(
                f"{self.data_dir} holds neither {table}.parquet nor {table}.csv"
            )
        log.info("reading %s from %s", table, path)
        return path

    def read(
        self, table: str, allow_absent: bool = False, keep_nan: bool = False
    ) -> DataFrame:
        return files.read_table(
            self.spark, self.path_of(table), SCHEMAS[table], allow_absent, keep_nan
        )

    def stream(self, table: str) -> DataFrame:
        path = self.path_of(table)
        return files.stream_table(
            self.spark, path, SCHEMAS[table], self.settings.streams.files_per_batch
        )

    def output(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def write(
        self,
        rows: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write ``<name>.parquet`` and read it back to avoid recomputation.

        Existing output is overwritten. For partitioned output, only the partitions present in ``rows`` are replaced.
        """
        path = self.output(f"{name}.parquet")
        writer = rows.write.mode("overwrite").options(**(options or {}))
        if partition_by:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                *partition_by
            )
        writer.parquet(path)
        written_df = self.spark.read.schema(rows.schema).parquet(path)
        return written_df.select(*rows.columns) if partition_by else written_df

    def write_csv(
        self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> str:
        """Overwrite ``<name>.csv`` and return its path."""
        path = self.output(f"{name}.csv")
        files.write_csv(rows, path, partition_by)
        return path

    def stored(
        self,
        name: str,
        ddl: str,
        merge: MergeFn | None = None,
        key: str | None = None,
        unique_key: bool = False,
    ) -> VersionedTable:
        """A table in the output folder that jobs keep up to date from run to run."""
        return VersionedTable(
            self.spark, self.output(name), ddl, merge, key, unique_key
        )
