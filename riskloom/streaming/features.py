"""Streaming updates to the online store and the point-in-time training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.diabetes import FEATURE_VIEW, FEATURES, TARGET
from riskloom.operators import payloads
from riskloom.operators.ordering import latest_by_key
from riskloom.operators.point_in_time import FEATURE_TIMESTAMP_COL, join_features
from riskloom.operators.skew import salted_join
from riskloom.plans.retrieval import DIAGNOSIS_COLS
from riskloom.session import cached
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.workspace import Workspace
from riskloom.stores.online import OnlineStore
from riskloom.streaming.runner import MicroBatch, run_stream

_MATCH_ORDER_COLS = (FEATURE_TIMESTAMP_COL, "write_id")
_IS_FEATURE_ROW = "write_id is not null"
_ARRIVALS_DDL = f"{SCHEMAS['feature_history']}, diagnosis_id bigint, {TARGET} int"
_EXAMPLES_DDL = f"{SCHEMAS['diagnoses']}, write_id bigint, {FEATURE_TIMESTAMP_COL} timestamp_ntz, {FEATURE_VIEW.feature_ddl}"


def stream_online_materialize(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Materialize streaming feature writes into the online store. Late or replayed rows never overwrite newer ones."""
    workspace = Workspace(spark, data_dir, settings)
    store = OnlineStore(workspace, FEATURE_VIEW)
    writes_df = store.in_this_turn(workspace.stream("feature_history"))
    run_stream(
        workspace,
        "feature_writes",
        writes_df,
        lambda batch: batch.add_to(store.table, batch.rows),
    )
    return store.table.read().selectExpr(
        "patient_id", "write_id", "event_timestamp", *FEATURES
    )


def stream_feature_push_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert incoming JSON pushes into the existing online store and quarantine invalid entries."""
    workspace = Workspace(spark, data_dir, settings)
    store = OnlineStore(workspace, FEATURE_VIEW)
    store.adopt_delivered()
    quarantine_table = workspace.stored(
        "quarantine/streamed_pushes", payloads.QUARANTINE_DDL, DataFrame.distinct
    )

    def upsert_batch(batch: MicroBatch) -> None:
        with cached(payloads.decode(batch.rows, FEATURE_VIEW)) as decoded_df:
            batch.add_to(
                store.table,
                store.in_this_turn(payloads.select_valid_entries(decoded_df)),
            )
            batch.add_to(
                quarantine_table,
                payloads.select_rejected_entries(decoded_df),
                merged=True,
            )

    run_stream(
        workspace, "feature_pushes", workspace.stream("feature_pushes"), upsert_batch
    )
    return store.table.read().selectExpr(
        "patient_id", "event_timestamp", *FEATURES, "push_id"
    )


def stream_training_examples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Point-in-time join incoming diagnoses to features, updating examples when a better match arrives late.

    A stream-stream join cannot retract a match, so all input rows are persisted in a table.
    Each batch reads only the buckets, and shuffles only the rows, of the patients in that batch.
    """
    workspace = Workspace(spark, data_dir, settings)
    events_table = workspace.stored(
        "streamed_arrivals", _ARRIVALS_DDL, key="patient_id"
    )
    examples_table = workspace.stored(
        "streamed_examples",
        _EXAMPLES_DDL,
        lambda df: latest_by_key(df, ["diagnosis_id"], _MATCH_ORDER_COLS),
        "patient_id",
    )

    def update_examples(batch: MicroBatch) -> None:
        batch_df = batch.add_to(events_table, batch.rows)
        features_df = batch_df.filter(_IS_FEATURE_ROW)
        diagnoses_df = batch_df.filter("diagnosis_id is not null").select(
            *DIAGNOSIS_COLS
        )
        if not examples_table.version:
            batch.add_to(
                examples_table,
                join_features(
                    diagnoses_df, features_df, FEATURE_VIEW, drop_copies=True
                ),
                merged=True,
            )
            return
        stored_features_df = events_table.keyed_reader()(diagnoses_df).filter(
            _IS_FEATURE_ROW
        )
        with (
            cached(
                _filter_to_batch_patients(diagnoses_df, stored_features_df, "write_id")
            ) as history_df,
            cached(
                _filter_to_batch_patients(
                    features_df,
                    examples_table.keyed_reader()(features_df),
                    "diagnosis_id",
                )
            ) as affected_df,
        ):
            matched_df = join_features(
                diagnoses_df, history_df, FEATURE_VIEW, drop_copies=True
            )
            batch.add_to(
                examples_table,
                matched_df.unionByName(
                    _find_updated_examples(affected_df, features_df)
                ),
            )

    events_df = workspace.stream("diagnoses").unionByName(
        workspace.stream("feature_history"), True
    )
    run_stream(workspace, "training_examples", events_df, update_examples)
    return examples_table.read()


def _filter_to_batch_patients(
    batch_df: DataFrame, stored_df: DataFrame, id_col: str
) -> DataFrame:
    return salted_join(
        stored_df,
        batch_df.select("patient_id").distinct(),
        ["patient_id"],
        [id_col],
        "left_semi",
    )


def _find_updated_examples(
    examples_df: DataFrame, new_features_df: DataFrame
) -> DataFrame:
    """Rejoin examples to the new feature rows and return those whose new match supersedes the current one."""
    current_df = examples_df.select(
        *DIAGNOSIS_COLS, F.struct(*_MATCH_ORDER_COLS).alias("present")
    )
    rematched_df = join_features(current_df, new_features_df, FEATURE_VIEW)
    return rematched_df.filter(F.struct(*_MATCH_ORDER_COLS) > F.col("present")).drop(
        "present"
    )
