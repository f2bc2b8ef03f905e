"""The model registry: named models with incrementing integer versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.functions.times import moment
from riskloom.operators.ordering import with_row_numbers
from riskloom.operators.skew import salted_join
from riskloom.session import checkpoint
from riskloom.settings import ServingSettings
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.workspace import Workspace

LATEST = "latest"
REQUESTED_MODEL_COLS = ["asked_model", "asked_version"]

_LINEAGE_DDL = (
    "run_id bigint, threshold double, test_recall_class_1 double, model_path string"
)


class ModelRegistry:
    """All registered model versions, seeded from the source table unless ``delivered`` is false."""

    def __init__(self, workspace: Workspace, delivered: bool = True) -> None:
        self._workspace = workspace
        self._delivered = delivered
        self._table = workspace.stored(
            "registry", f"{SCHEMAS['model_versions']}, {_LINEAGE_DDL}"
        )

    def read(self) -> DataFrame:
        if (
            not self._table.version
            and self._delivered
            and self._workspace.find("model_versions")
        ):
            return self._table.conform(self._workspace.read("model_versions"))
        return self._table.read()

    def servable(self) -> DataFrame:
        """Return the versions usable for scoring, adding ``served_model`` and ``served_version``.

        A version registered only from logged scores records the decision, but has no model parameters.
        """
        servable_df = self.read().filter("model_kind is not null")
        return servable_df.selectExpr(
            "model_name as served_model", "int(model_version) as served_version", "*"
        )

    def latest(self) -> DataFrame:
        """Return the highest servable version of each model."""
        return _with_is_latest(self.servable()).filter("is_latest").drop("is_latest")

    def find(self, name: str, version: str = LATEST) -> DataFrame:
        """Resolve a model name and version string to a servable version, returning at most one row."""
        if version.lower() in ("", LATEST):
            return self.latest().filter(F.col("served_model") == name)
        return self.servable().filter(
            (F.col("served_model") == name) & (F.col("model_version") == version)
        )

    def version_of(self, run_id: int) -> Row | None:
        """Return the model name and version registered for a run, or ``None`` if it is not registered."""
        return (
            self.read()
            .filter(F.col("run_id") == run_id)
            .selectExpr("model_name", "int(model_version)")
            .first()
        )

    def register(self, entries_df: DataFrame) -> None:
        """Register each entry as the next version of its ``model_name``, in ``run_id`` order.

        Runs that are already registered are skipped, so rerunning a job is idempotent.
        """
        existing_df = self.read()
        new_df = checkpoint(
            entries_df.join(existing_df.select("run_id"), "run_id", "left_anti")
        )
        max_versions_df = existing_df.groupBy("model_name").agg(
            F.expr("max(int(model_version)) as highest")
        )
        numbered_df = with_row_numbers(new_df, "run_id", "place", by=["model_name"])
        joined_df = salted_join(
            numbered_df, max_versions_df, ["model_name"], ["run_id"], sample_from=new_df
        )
        version = F.zeroifnull("highest") + F.col("place")
        now = moment(self._workspace.settings.now)
        versioned_df = self._table.conform(
            joined_df.withColumns({"model_version": version, "created_at": now})
        )
        self._table.append(
            versioned_df if self._table.version else versioned_df.union(existing_df)
        )


def with_requested_model(
    requests_df: DataFrame, settings: ServingSettings
) -> DataFrame:
    """Add ``asked_model`` and ``asked_version``, filling nulls from the settings and normalizing 'latest'."""
    version = F.coalesce("model_version", F.lit(settings.model_version))
    return requests_df.withColumns(
        {
            "asked_model": F.coalesce("model_name", F.lit(settings.model_name)),
            "asked_version": F.when(
                F.lower(version).isin("", LATEST), LATEST
            ).otherwise(version),
        }
    )


def build_model_aliases(servable_df: DataFrame) -> DataFrame:
    """Map each resolvable ``REQUESTED_MODEL_COLS`` pair to ``served_model``, ``served_version`` and ``model_kind``."""
    return _with_is_latest(servable_df).selectExpr(
        "served_model as asked_model",
        f"explode(if(is_latest, array(model_version, '{LATEST}'), array(model_version))) as asked_version",
        "served_model",
        "served_version",
        "model_kind",
    )


def _with_is_latest(servable_df: DataFrame) -> DataFrame:
    version_window = Window.partitionBy("served_model").orderBy(
        F.desc("served_version")
    )
    return servable_df.withColumn("is_latest", F.row_number().over(version_window) == 1)
