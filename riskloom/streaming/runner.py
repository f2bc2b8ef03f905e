"""Run streaming queries with exactly-once writes, even when a restart replays a batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.sources import storage
from riskloom.sources.versioned import VersionedTable
from riskloom.sources.workspace import Workspace


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose batch ID (``number``) is committed with its rows, so that replays can be detected.

    Batch IDs restart at 0 with every new checkpoint, so they are stored with that checkpoint's ``query_id``.
    """

    rows: DataFrame
    stream: str
    query_id: str
    number: int

    def add_to(
        self,
        table: VersionedTable,
        rows: DataFrame,
        merged: bool = False,
        adds_up: bool = False,
    ) -> DataFrame:
        """Append and return rows derived from this batch, skipping the write if the batch is already committed.

        A new checkpoint reprocesses all input. Set ``adds_up`` for additive tables to raise instead of double counting.
        """
        metadata = table.marks
        query_id_key = f"{self.stream}:query"
        if metadata.get(query_id_key) == self.query_id:
            if metadata[self.stream] >= self.number:
                return rows
        elif adds_up and self.stream in metadata:
            raise ValueError(
                f"{table.path} was counted under another checkpoint; restore it or start a new table"
            )
        return table.append(
            rows, {self.stream: self.number, query_id_key: self.query_id}, merged
        )


def run_stream(
    workspace: Workspace,
    name: str,
    rows: DataFrame,
    handler: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each available micro-batch, and keep running if a trigger interval is configured."""
    trigger_seconds = workspace.settings.streams.trigger_seconds
    trigger = (
        {"processingTime": f"{trigger_seconds} seconds"}
        if trigger_seconds
        else {"availableNow": True}
    )
    checkpoint_dir = workspace.output(f"checkpoints/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = storage.read_json(workspace.spark, f"{checkpoint_dir}/metadata")[
            "id"
        ]
        handler(MicroBatch(batch_df, f"stream:{name}", query_id, batch_id))

    writer = (
        rows.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
