"""The online store: the latest feature row per entity, used to serve predictions."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import moment
from riskloom.operators.ordering import latest_by_key, latest_by_key_partitioned
from riskloom.operators.point_in_time import is_servable
from riskloom.sources.versioned import KeyedReader, CommitMetadata
from riskloom.sources.workspace import Workspace
from riskloom.specs import FeatureView

log = logging.getLogger(__name__)


def get_latest_features(history_df: DataFrame, view: FeatureView) -> DataFrame:
    """Return the latest history row for each entity, taking all feature values from that row."""
    rows = history_df.selectExpr(view.key, view.tiebreak, view.time, *view.features)
    return latest_by_key_partitioned(rows, view.key, [view.time, view.tiebreak])


def pending_load_end_times(
    watermark: datetime, end: datetime, months: int
) -> Iterator[datetime]:
    """Yield the end time of each pending load: the first day of every ``months``-th month, and finally ``end``."""
    while watermark < end:
        year, month = divmod(watermark.year * 12 + watermark.month - 1 + months, 12)
        watermark = min(datetime(year, month + 1, 1), end)
        yield watermark


class OnlineStore:
    """A feature store whose writers share one merge rule, making stream writes order-independent and idempotent.

    The latest event time wins. On a tie, a scheduled load or the push stage supersedes previously stored rows,
    because each starts a new write epoch (``turn``). Within an epoch, direct pushes take precedence (latest push
    first), then history rows (latest write first), then rows seeded from the source table.
    """

    def __init__(self, workspace: Workspace, view: FeatureView) -> None:
        self._workspace = workspace
        self._view = view
        lineage_ddl = f"{view.tiebreak} bigint, push_id bigint, slot int, loaded_at timestamp_ntz, turn bigint"
        self.table = workspace.stored(
            "online_store",
            f"{view.key} bigint, {view.time} timestamp_ntz, {view.feature_ddl}, {lineage_ddl}",
            lambda rows: latest_by_key(
                rows, [view.key], [view.time, "turn", "push_id", "slot", view.tiebreak]
            ),
            view.key,
            unique_key=True,
        )

    @property
    def loaded_until(self) -> datetime | None:
        """The load watermark: the end time of the last completed load."""
        watermark = self.table.marks.get("loaded_until")
        return datetime.fromisoformat(watermark) if watermark else None

    def read(self) -> DataFrame:
        """Read the versioned table, falling back to the source table if nothing has been committed yet."""
        if self.table.version:
            return self.table.read()
        return self.table.conform(self._workspace.read("online_store"))

    def keyed_reader(self) -> KeyedReader:
        """Return a reader that looks up entities in the current snapshot of the store."""
        if self.table.version:
            return self.table.keyed_reader()
        source_df = self.read()
        return lambda _: source_df

    def in_this_turn(self, rows: DataFrame) -> DataFrame:
        """Tag streaming rows with the current write epoch (``turn``) so they can be appended to the table."""
        return rows.withColumn("turn", F.lit(self.table.marks.get("turn")))

    def upsert(
        self, latest_df: DataFrame, metadata: CommitMetadata, rows_per_file: int = 0
    ) -> DataFrame:
        """Upsert ``latest_df`` (one row per entity) in a new write epoch and return the rows as written."""
        epoch = self.table.version + 1
        rows = latest_df.withColumn("turn", F.lit(epoch))
        return self.table.append(
            rows, {**metadata, "turn": epoch}, merged=True, rows_per_file=rows_per_file
        )

    def adopt_delivered(self) -> None:
        """Seed the versioned table from the source table, if there is one and nothing has been committed yet."""
        if not self.table.version and self._workspace.find("online_store"):
            source_watermark = self._workspace.settings.store.delivered_until
            self.table.replace(
                self.read(), _watermark_metadata(source_watermark), merged=True
            )

    def rebuild(self, history_df: DataFrame, end: datetime) -> None:
        """Overwrite the table with each entity's latest row that is servable at ``end``."""
        latest_df = get_latest_features(
            history_df.filter(is_servable(self._view, end)), self._view
        )
        self.table.replace(
            latest_df.withColumn("loaded_at", moment(end)),
            _watermark_metadata(end),
            merged=True,
        )

    def load(self, history_df: DataFrame, end: datetime) -> None:
        """Upsert events since the last load that had arrived by ``end``. The initial load takes all unexpired ones."""
        start = self.loaded_until
        event_ts = F.col(self._view.time)
        if start is not None and end <= start:
            return
        in_window = (
            is_servable(self._view, end)
            if start is None
            else (event_ts > moment(start)) & (event_ts <= moment(end))
        )
        latest_df = get_latest_features(
            history_df.filter(in_window & (F.col("written_at") <= moment(end))),
            self._view,
        )
        self.upsert(
            latest_df.withColumn("loaded_at", moment(end)), _watermark_metadata(end)
        )
        log.info("the online store is loaded until %s", end)


def _watermark_metadata(end: datetime) -> dict[str, str]:
    return {"loaded_until": end.isoformat()}
