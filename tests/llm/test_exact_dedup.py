import re
from collections import Counter, defaultdict

import duckdb

from riskloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from riskloom.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicate_groups
from riskloom.llm.sieve import BloomFilter
from tests.llm.support import (
    edge_case_rows,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, collect_sorted_tuples

SHARED_PREFIX = "p" * 100
ROWS = [
    *edge_case_rows(),
    *[
        (60, "a b"),
        (61, "a \n b"),
        (62, "a\t\tb "),
        (63, "A b"),
        (64, "a\N{NO-BREAK SPACE}b"),
    ],
    *[(70, SHARED_PREFIX + "x"), (71, SHARED_PREFIX + "y"), (72, SHARED_PREFIX + " x")],
    *[(doc_id, "the hot text") for doc_id in range(100, 400)],
]


def brute_force_groups():
    groups = defaultdict(list)
    for doc_id, text in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    return groups.values()


def test_groups_match_brute_force(spark, sliced):
    result_df = find_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, ROWS))
    )
    expected = [
        (doc_id, group[0][0], len(group), rank == 0)
        for group in brute_force_groups()
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert Counter(
        collect_sorted_tuples(result_df, "doc_id", "keep_id", "group_size", "kept")
    ) == Counter(expected)


def test_dedup_keeps_top_ranked_rows_and_preserves_schema(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        group[0] for group in brute_force_groups()
    )


def test_empty_input_returns_no_duplicates(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql_and_uses_no_python_udfs(spark, sample_dir):
    result_df = exact_duplicate_groups(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.sql(
            f"create view documents as from '{sample_dir}/documents.parquet'"
        )
        assert_tables_equal(
            result_df.toArrow(), connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
        )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_undersized_bloom_filter_splits_rows_without_false_negatives(spark):
    df = spark.range(1000)
    bloom_filter = BloomFilter(df.where("id < 100"), words=4)
    matched = collect_sorted_tuples(bloom_filter.caught(df, "id"))
    unmatched = collect_sorted_tuples(bloom_filter.passed(df, "id"))
    assert sorted(matched + unmatched) == collect_sorted_tuples(df)
    assert min(unmatched) >= (100,) and 100 < len(matched) < 600
