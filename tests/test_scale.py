"""Scalability tests for scan pruning and partition balance."""

from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.diabetes import FEATURE_VIEW, FEATURES
from riskloom.operators import ordering
from riskloom.operators.ordering import with_row_numbers
from riskloom.operators.point_in_time import join_features, prune_history
from riskloom.operators.skew import salted_join
from riskloom.plans import evaluation, ingestion, monitoring, retrieval
from riskloom.sources import versioned
from riskloom.sources.workspace import Workspace
from riskloom.stores.online import OnlineStore, get_latest_features
from tests.support import counting_scans, spark_options, collect_sorted_tuples

NUM_ROWS = 30_000
SHORT_TTL_FEATURE_VIEW = replace(
    FEATURE_VIEW, features=("bmi",), lifetime=timedelta(days=3)
)


@pytest.fixture
def many_tasks(spark, sliced):
    options = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_options(spark, options):
        yield


def get_max_partition_fraction(rows):
    partition_counts_df = rows.checkpoint().groupBy(F.spark_partition_id()).count()
    return partition_counts_df.selectExpr("max(count) / sum(count)").first()[0]


@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_salted_join_distributes_hot_key(spark, many_tasks, hot_key):
    skewed_df = spark.range(NUM_ROWS).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) as key"
    )
    joined_df = salted_join(
        skewed_df,
        spark.range(NUM_ROWS).selectExpr("int(id) as key", "-id as value"),
        ["key"],
        ["id"],
    )
    assert joined_df.filter("value <=> -key").count() == joined_df.count() == NUM_ROWS
    assert get_max_partition_fraction(joined_df) < 0.15


def test_row_numbering_distributes_single_large_group(spark, many_tasks):
    numbered_df = with_row_numbers(spark.range(NUM_ROWS), "id", "place")
    assert numbered_df.filter("place = id + 1").count() == NUM_ROWS
    assert get_max_partition_fraction(numbered_df) < 0.2


@pytest.mark.parametrize("second", ["id", "15000"], ids=["over time", "at one moment"])
def test_point_in_time_join_distributes_hot_key(spark, many_tasks, second):
    def build_timestamp_expr(offset_seconds):
        return f"timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, {offset_seconds}) as event_timestamp"

    key_expr = "if(id % 2 = 0, 0, id) as patient_id"
    history_df = spark.range(NUM_ROWS).selectExpr(
        key_expr,
        build_timestamp_expr("id"),
        "id as write_id",
        *(f"0f as {name}" for name in FEATURES),
    )
    offset_expr = f"if(id % 2 = 0, {second}, id)"
    joined_df = join_features(
        spark.range(NUM_ROWS).selectExpr(
            "id", key_expr, build_timestamp_expr(offset_expr)
        ),
        history_df,
        FEATURE_VIEW,
    )
    assert joined_df.filter(f"write_id = {offset_expr}").count() == NUM_ROWS
    assert get_max_partition_fraction(joined_df) < 0.2


def build_event_timestamp_expr(day):
    return (
        f"timestamp_ntz'2024-01-01' + make_dt_interval(int({day})) as event_timestamp"
    )


@pytest.fixture
def daily_history(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "id div 100 as patient_id",
        build_event_timestamp_expr("id % 100"),
        "id as write_id",
        "0f as bmi",
    )


def has_sort_before_first_shuffle(rows, capsys):
    rows.explain()
    return "Sort" in capsys.readouterr().out.rpartition("Exchange")[2]


@pytest.mark.parametrize("hot_key", ["patient_id", "0", "null"])
def test_get_latest_features_repartitions_before_sorting(
    spark, sliced, daily_history, monkeypatch, capsys, hot_key
):
    monkeypatch.setattr(ordering, "ROWS_PER_SORT", NUM_ROWS // 20)
    history_df = daily_history.withColumn(
        "patient_id", F.expr(f"if(write_id % 2 = 0, {hot_key}, patient_id)")
    )
    latest_df = get_latest_features(history_df, SHORT_TTL_FEATURE_VIEW)
    assert (
        not has_sort_before_first_shuffle(latest_df, capsys)
        and latest_df.rdd.getNumPartitions() == 20
    )
    expected_df = ordering.latest_by_key(
        history_df, ["patient_id"], ["event_timestamp", "write_id"]
    )
    assert collect_sorted_tuples(latest_df) == collect_sorted_tuples(
        expected_df, *latest_df.columns
    )


def test_online_store_repartitions_large_parts_before_merging(
    spark, daily_history, settings, monkeypatch, capsys
):
    store = OnlineStore(Workspace(spark, "unused", settings), SHORT_TTL_FEATURE_VIEW)
    for days in (50, 20):
        store.upsert(
            get_latest_features(
                daily_history.filter(f"write_id % 100 < {days}"), SHORT_TTL_FEATURE_VIEW
            ),
            {},
        )
    monkeypatch.setattr(versioned, "MERGE_BYTES", 1000)
    assert not has_sort_before_first_shuffle(store.read(), capsys)
    assert collect_sorted_tuples(store.read(), "write_id") == [
        (write_id,) for write_id in range(49, NUM_ROWS, 100)
    ]


@pytest.mark.parametrize(
    "groups, most_rows",
    [(2**20, 8), (1, 300)],
    ids=["a roomy outline", "a crowded outline"],
)
def test_prune_history_reduces_rows_without_changing_join_result(
    spark, daily_history, groups, most_rows
):
    patient_days_df = spark.sql(
        "from values (7, 10), (8, 20), (null, 50), (9, null), (-1, 15) as asked(patient_id, day)"
    )
    observations_df = patient_days_df.selectExpr(
        "patient_id", build_event_timestamp_expr("day")
    )
    pruned_df = prune_history(
        daily_history, observations_df, SHORT_TTL_FEATURE_VIEW, groups
    )
    write_ids = {
        write_id for (write_id,) in collect_sorted_tuples(pruned_df, "write_id")
    }
    assert (
        write_ids >= {*range(707, 711), *range(817, 821)}
        and len(write_ids) <= most_rows
    )
    actual, expected = (
        collect_sorted_tuples(
            join_features(observations_df, df, SHORT_TTL_FEATURE_VIEW)
        )
        for df in (pruned_df, daily_history)
    )
    assert actual == expected


def test_prune_history_skips_partitions_outside_time_range(
    spark, daily_history, tmp_path
):
    path = str(tmp_path / "history.parquet")
    daily_history.coalesce(1).write.partitionBy("event_timestamp").parquet(path)
    history_df = spark.read.schema(daily_history.schema).parquet(path)
    observations_df = spark.range(1).selectExpr(
        "7 as patient_id", build_event_timestamp_expr(15)
    )
    with spark_options(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), counting_scans(spark, "history") as rows_read:
        assert (
            len(
                prune_history(
                    history_df, observations_df, SHORT_TTL_FEATURE_VIEW
                ).collect()
            )
            == 4
        )
    assert sum(rows_read) == 4 * NUM_ROWS // 100


@pytest.mark.parametrize(
    "job, pushed, unread",
    [
        (
            monitoring.latest_job_durations,
            ["EqualTo(metric_name,job_duration_seconds)", "GreaterThan(sampled_at"],
            [],
        ),
        (
            evaluation.tune_decision_threshold,
            ["(data_split,test)", "(score,1.0)"],
            ["class_probs", "patient_id"],
        ),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, capsys, job, pushed, unread
):
    job(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert all(predicate in plan for predicate in pushed)
    assert not any(column in plan for column in unread)


@pytest.mark.parametrize(
    "job, table, most_reads",
    [
        (evaluation.roc_auc, "model_scores", 1),
        (evaluation.model_assessment_report, "model_scores", 1),
        (ingestion.survey_csv_ingest, "survey_lines", 2),
        # Three scans: keys and timestamps for sampling, all columns for the join, and a rescan for hot keys.
        (retrieval.point_in_time_training_set, "feature_history", 3),
    ],
)
def test_jobs_avoid_redundant_scans_of_large_tables(
    spark, sliced, small_dir, job, table, most_reads
):
    with counting_scans(spark, table) as rows_read:
        job(spark, small_dir).collect()
    assert (
        1
        <= sum(rows_read) / pq.read_metadata(f"{small_dir}/{table}.parquet").num_rows
        <= most_reads
    )
