import pytest
from pyspark.sql import functions as F

from riskloom.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    estimate_corpus_containment,
    merge_sketches,
    sketch,
    with_sketch,
)
from riskloom.session import create_small_df
from tests.llm.support import (
    edge_case_rows,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def shingles(text):
    words = (text or "").lower().encode().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def compute_containment(spark, part, whole, **options):
    pair_df = create_small_df(spark, [(part, whole)], "part string, whole string")
    return pair_df.select(
        estimate_containment(
            sketch(F.col("part"), **options), sketch(F.col("whole"), **options)
        )
    ).first()[0]


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    docs_df = with_sketch(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows())),
        output="every",
        fraction=1,
    )
    for row in (
        with_sketch(docs_df)
        .withColumn("printed", sketch_to_hex(F.col("sketch")))
        .collect()
    ):
        assert len(row.every) == len(shingles(row.text))
        assert row.sketch == sorted(value for value in row.every if value < 2**57)
        assert row.printed == "".join(f"{value:015x}" for value in row.sketch)


def test_containment_is_exact_when_every_hash_is_retained(spark):
    part = f"{generate_text(1, 50)} {generate_text(2, 30)}"
    whole = f"{generate_text(3, 99)} {generate_text(1, 50).upper()}"
    assert compute_containment(spark, part, whole, fraction=1) == len(
        shingles(part) & shingles(whole)
    ) / len(shingles(part))


def test_estimates_containment_between_short_and_long_texts(spark):
    short_text = generate_text(1, 2000)
    long_text = f"{generate_text(2, 50_000)} {generate_text(1, 1000)} {generate_text(3, 50_000)}"
    assert compute_containment(spark, short_text, long_text) == pytest.approx(
        0.5, abs=0.1
    )
    assert compute_containment(spark, long_text, short_text) == pytest.approx(
        0.01, abs=0.004
    )


def test_empty_sketches_match_only_each_other(spark):
    pairs = [(None, " "), ("", generate_text(1, 200)), (generate_text(1, 200), None)]
    assert [compute_containment(spark, *pair) for pair in pairs] == [1, 0, 0]


def test_merged_sketches_detect_text_spanning_multiple_documents(spark, sliced):
    corpus_df = with_sketch(
        create_documents_df(
            spark, [(seed, generate_text(seed, 1000)) for seed in (1, 2, 3)]
        )
    )
    query_rows = [
        (1, f"{generate_text(1, 1000)} {generate_text(3, 1000)}"),
        (2, f"{generate_text(2, 1000)} {generate_text(9, 1000)}"),
        (3, None),
    ]
    containment_by_id = dict(
        collect_sorted_tuples(
            estimate_corpus_containment(
                with_sketch(create_documents_df(spark, query_rows)),
                merge_sketches(corpus_df),
            )
        )
    )
    assert containment_by_id == pytest.approx({1: 1, 2: 0.5, 3: 0}, abs=0.1)


def test_empty_input_returns_no_sketches(spark):
    assert merge_sketches(with_sketch(create_documents_df(spark, []))).isEmpty()
