"""Near-duplicate detection with SimHash, using a covering code to generate candidate pairs.

A covering code is a set of codewords (anchors) such that every bit string is within the covering radius of its
nearest anchor. If two strings differ in at most ``t`` bits, each is within radius plus ``t`` of the other's
nearest anchor. Each fingerprint is therefore indexed under its nearest anchor and probes all anchors within that
distance. Indexed fingerprints are then compared with the probes for the same anchor.

A code over all 64 bits would need about 10,000 probes per fingerprint. However, fingerprints within ``t`` bits
differ in at most ``t // 2`` bits of one half, so each half is covered separately by the Hamming code of length 31:
2**26 anchors with radius 1. A distance of three bits then takes 16 probes per half, with no false negatives.

Identical fingerprints are deduplicated first, skewed anchors are split into tiles of bounded size, and each tile
emits only a spanning forest of its matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import typed_literal
from riskloom.llm.arrays import (
    slice_by_size,
    expand_counts,
    chunked_udf,
    rebatch_by_key,
)
from riskloom.llm.components import EDGE_DDL, connected_components, build_star_edges
from riskloom.llm.sieve import BloomFilter
from riskloom.operators.skew import salted_join
from riskloom.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 1024

_HASH_SEED = 42
_CHECK_BITS = 5
_CODE_BITS = 2**_CHECK_BITS - 1
_COVERING_RADIUS = 1
_PROBES_PER_BATCH = 2**18
_PAIRS_PER_BATCH = 2**21


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Text shorter than ``shingle_words`` forms
    a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        raw_docs = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            [
                _compute_fingerprint(doc.lower().split(), shingle_words)
                for doc in raw_docs
            ],
            pa.int64(),
        )

    return chunked_udf(lambda: compute_fingerprints, "bigint")(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; blank texts get no special
    treatment. Duplicate rows are preserved. Rows with a null id still connect other rows, and a component with
    only null ids has a null ``component_id``.
    """
    members = _assign_components(
        docs.select(docs[key].alias("id"), docs[text].alias("text")),
        shingle_words,
        max_distance,
    )
    component_ids = materialize(
        members.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    joined = salted_join(members, component_ids, ["component"], ["id"], "inner")
    return joined.select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each ``find_near_duplicates`` component.

    Text is shuffled only for documents that have near duplicates.
    """
    rows = docs.select(
        F.struct("*").alias("row"), docs[key].alias("id"), docs[text].alias("text")
    )
    members = _assign_components(rows, shingle_words, max_distance)
    first_member = F.min(F.struct(F.col("id").isNull(), "id", "version")).alias("first")
    clusters = materialize(
        members.groupBy("component")
        .agg(first_member, F.count("*").alias("size"))
        .filter("size > 1")
    )
    cluster_members = materialize(
        salted_join(members, clusters, ["component"], ["id"], "inner")
    )
    keys_to_drop = (
        cluster_members.filter("version != first.version")
        .select("id", "version")
        .distinct()
    )

    versioned = rows.select("row", "id", _version())
    bloom_filter = BloomFilter(cluster_members.select("version"))
    candidates = bloom_filter.caught(versioned, "version").dropDuplicates(
        ["id", "version"]
    )
    join_condition = candidates["id"].eqNullSafe(keys_to_drop["id"]) & (
        candidates["version"] == keys_to_drop["version"]
    )
    return (
        bloom_filter.passed(versioned, "version")
        .union(candidates.join(keys_to_drop, join_condition, "anti"))
        .select("row.*")
    )


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build edges with the same connected components as the graph of ``fingerprint`` pairs within ``max_distance``."""
    if not 0 <= max_distance <= 7:
        raise ValueError(
            f"max_distance must lie between 0 and 7, not at {max_distance}"
        )
    probes = _generate_probes(
        fingerprints.select("fingerprint").distinct(), max_distance // 2
    )
    tiles = (
        _assign_tiles(probes, tile_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        partial(_compare_fingerprints, max_distance=max_distance), EDGE_DDL
    )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def _version() -> Column:
    """Hash the id and text to distinguish rows that have the same id, or a null id, but different text."""
    return F.xxhash64("id", "text").alias("version")


def _assign_components(
    rows: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``id``, ``version``, ``fingerprint`` and ``component`` (its component's minimum fingerprint)."""
    fingerprints = materialize(
        rows.select(
            "id", _version(), simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    roots = connected_components(
        build_hamming_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = salted_join(fingerprints, roots, ["fingerprint"], ["id"])
    return materialize(
        with_roots.select(
            *fingerprints.columns,
            F.coalesce("parent", "fingerprint").alias("component"),
        )
    )


def _generate_probes(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """For each fingerprint half, emit an index row (``resident``) at its nearest anchor and a probe per anchor in range."""
    halves = fingerprints.select(
        "fingerprint", F.explode(F.lit([0, 1])).alias("half")
    ).selectExpr(
        "fingerprint",
        "half",
        f"shiftright(fingerprint, 32 * half) & {2**_CODE_BITS - 1} as word",
    )
    parities = (
        f"shiftleft(bit_count(word & {mask}) & 1, {check})"
        for check, mask in enumerate(_parity_masks())
    )
    flip_masks = typed_literal(
        _flips_by_syndrome(_COVERING_RADIUS + threshold), "array<array<bigint>>"
    )
    return halves.select(
        "*",
        F.posexplode(flip_masks[F.expr(" + ".join(parities))]).alias("place", "flip"),
    ).selectExpr(
        "fingerprint", "(word ^ flip) * 2 + half as anchor", "place = 0 as resident"
    )


def _parity_masks() -> list[int]:
    """Return the Hamming parity-check masks. A word's syndrome is the XOR of the 1-based positions of its set bits."""
    return [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(_CHECK_BITS)
    ]


def _flips_by_syndrome(max_flips: int) -> list[list[int]]:
    """Return XOR masks per syndrome: first for the nearest anchor, then for every anchor within ``max_flips`` bits."""
    flip_masks: list[list[int]] = [[] for _ in range(2**_CHECK_BITS)]
    for num_flips in range(max_flips + 1):
        for bits in combinations(range(_CODE_BITS), num_flips):
            flip_masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return [[masks[0], *masks] for masks in flip_masks]


def _assign_tiles(probes: DataFrame, tile_size: int) -> DataFrame:
    """Split each anchor's index-by-probe grid into tiles of about ``tile_size`` per side. Most anchors need only one."""
    grid_sizes = probes.groupBy("anchor").agg(
        F.expr(f"greatest(1, ceil(count_if(resident) / {tile_size})) as height"),
        F.expr(f"ceil(count_if(not resident) / {tile_size}) as width"),
    )
    with_sizes = probes.join(
        materialize(grid_sizes.filter("width > 1")), "anchor", "left"
    ).fillna(1, ["height", "width"])
    bucket_expr = "pmod(xxhash64(fingerprint), if(resident, height, width)) as own"
    replicated = with_sizes.selectExpr(
        "*",
        bucket_expr,
        "explode(sequence(0, if(resident, width, height) - 1)) as other",
    )
    tile_expr = "anchor + shiftleft(if(resident, own * width + other, other * width + own), 32) as tile"
    return replicated.selectExpr(tile_expr, "resident", "fingerprint")


def _compare_fingerprints(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile", _PROBES_PER_BATCH):
        tile, is_indexed, fingerprint = (column.to_numpy() for column in batch.columns)
        indexed = fingerprint[is_indexed]
        probes = fingerprint[~is_indexed]
        starts, ends = (
            np.searchsorted(tile[~is_indexed], tile[is_indexed], side)
            for side in ("left", "right")
        )
        for chunk in slice_by_size(ends - starts, _PAIRS_PER_BATCH):
            left_idx, offsets = expand_counts(ends[chunk] - starts[chunk])
            left = indexed[chunk][left_idx]
            right = probes[starts[chunk][left_idx] + offsets]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield build_star_edges(left[is_match], right[is_match])
