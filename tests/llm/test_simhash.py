import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
import xxhash

from riskloom.llm.arrays import rebatch_by_key
from riskloom.llm.components import EDGE_DDL, connected_components
from riskloom.llm.queries import near_duplicate_groups
from riskloom.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicates,
)
from riskloom.session import create_small_df
from tests.llm.support import (
    edge_case_rows,
    brute_force_components,
    create_documents_df,
    generate_text,
    disable_partition_coalescing,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

ROWS = [
    *edge_case_rows(),
    *[
        (
            100 + variant,
            f"{generate_text(5, 900)} {generate_text(variant, variant % 9)}",
        )
        for variant in range(30)
    ],
    *[(doc_id, "the very hot text") for doc_id in range(200, 400)],
]


def reference_simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(1, len(words) - 2) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[start : start + 3]).encode(), seed=42).intdigest()
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(max_distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


def brute_force_groups(rows):
    """Return (doc_id, fingerprint, smallest doc_id in the connected component) for each row."""
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = brute_force_components(
        {fingerprint for _, fingerprint in fingerprints}, within_hamming_distance(3)
    )
    non_null_id_rows = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in fingerprints
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in non_null_id_rows
                    if other_fingerprint in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def test_groups_match_brute_force(spark, sliced):
    actual = collect_sorted_tuples(
        find_near_duplicates(with_conflicting_columns(create_documents_df(spark, ROWS)))
    )
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ]
    assert Counter(actual_unsigned) == Counter(brute_force_groups(ROWS))


def test_dedup_keeps_one_row_per_component_and_preserves_schema(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    groups = brute_force_groups(ROWS)
    components = brute_force_components(
        {fingerprint for _, fingerprint, _ in groups}, within_hamming_distance(3)
    )
    actual = [
        (doc_id, components[reference_simhash(text)])
        for doc_id, text in collect_sorted_tuples(deduplicated_df, "doc_id", "text")
    ]
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(actual) == Counter(
        {(min_doc_id, components[fingerprint]) for _, fingerprint, min_doc_id in groups}
    )


@pytest.mark.parametrize("distance, tile_side", [(3, 1024), (3, 8), (5, 64)])
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance, tile_side):
    rng = Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    for source in fingerprints + fingerprints[:1] * 150:
        fingerprints.append(
            source
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(-1, 1))
            )
        )
    fingerprints = {fingerprint - 2**63 for fingerprint in fingerprints}
    fingerprints_df = create_small_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    with disable_partition_coalescing(spark):
        edges = set(
            collect_sorted_tuples(
                build_hamming_edges(fingerprints_df, distance, tile_side)
            )
        )
    assert brute_force_components(
        fingerprints, lambda *edge: edge in edges
    ) == brute_force_components(fingerprints, within_hamming_distance(distance))


def test_connected_components_resolves_chain_and_star_graphs_across_partitions(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (5000, 5000),
    ]
    with disable_partition_coalescing(spark):
        actual = collect_sorted_tuples(
            connected_components(create_small_df(spark, edges, EDGE_DDL))
        )
    assert actual == [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 400), 999]),
    ]


def test_rebatching_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3], [4, 5], [6])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 2)
    ] == [[1, 2, 2, 2, 2], [3, 4, 5], [6]]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in brute_force_groups(rows)
    ]
    assert collect_sorted_tuples(near_duplicate_groups(spark, small_dir)) == expected
