"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines are within ``k`` edits only if deleting up to ``k`` characters from each can make them equal. Candidate
pairs are found by joining on the hashes of these deletion variants, then verified by edit distance.

Three optimisations keep the join small without losing matches. Exact duplicates are first reduced to their
earliest occurrence. Lines that share none of their ``k + 1`` segments with another line cannot match and are
skipped. Lines that produce a variant by deleting at the same positions all match the same lines, so only the
earliest is kept on the right side of the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import build_list_array, splitmix64
from riskloom.llm.sieve import BloomFilter
from riskloom.operators.skew import salted_join
from riskloom.session import materialize, parallelism

MAX_EDITS = 1
MIN_LENGTH = 20

_DOCUMENT_KEY = ["rank", "version"]
_MAX_RANK = 2**63 - 1
_VARIANTS_PER_BATCH = 2**16
_VARIANT_DDL = (
    "rank bigint, version bigint, line_no int, variant bigint, gaps array<int>"
)


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_length: int = MIN_LENGTH,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each row's text and record their zero-based indices in ``dropped_lines``.

    A line is dropped if it equals an earlier line (ordered by id, then line number), or if both have at least
    ``min_length`` characters and are within ``max_edits`` insertions, deletions and substitutions. This applies
    even if the earlier line is also dropped. A line of n characters has about n ** max_edits variants.

    Text is split on line feeds. Blank lines and null texts are preserved. Rows with the same id and text are
    treated as one document and get the same result. Null ids sort last, and ties on id are broken by text hash.
    """
    rows = docs.select(
        F.struct("*")
        .withField("dropped_lines", F.array().cast("array<int>"))
        .alias("row"),
        F.coalesce(docs[key].cast("bigint"), F.lit(_MAX_RANK)).alias("rank"),
        F.xxhash64(docs[text]).alias("version"),
    )
    content = F.col("row")[text]
    digest = F.unhex(F.md5("line")).alias("digest")
    segments = F.when(
        F.col("length") >= max(min_length, max_edits + 1), _segment_hashes(max_edits)
    )
    line_index = materialize(
        _explode_lines(rows, content).select(
            "place", digest, segments.alias("segments")
        )
    )

    duplicates = _find_exact_duplicate_lines(line_index)
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(
                _find_candidate_lines(line_index, rows, content), max_edits
            )
        )
    line_numbers = F.sort_array(F.collect_set("line_no")).alias("dropped")
    return _remove_lines(
        rows,
        text,
        materialize(
            duplicates.select("place.*").groupBy(*_DOCUMENT_KEY).agg(line_numbers)
        ),
    )


def _explode_lines(rows: DataFrame, content: Column) -> DataFrame:
    lines = rows.select(
        *_DOCUMENT_KEY, F.posexplode(F.split(content, "\n")).alias("line_no", "line")
    )
    line_key = F.struct(*_DOCUMENT_KEY, "line_no").alias("place")
    return lines.filter(F.col("line").rlike(r"\S")).select(
        line_key, "line", F.length("line").alias("length")
    )


def _segment_hashes(max_edits: int) -> Column:
    """Build blocking keys: segment hashes such that any two lines within ``max_edits`` share at least one.

    At least one segment of the shorter line is unedited and has no more edits than segments on either side of it.
    Each line therefore hashes every substring that could align with a segment of a line of equal or shorter length.
    """
    num_segments = max_edits + 1
    hashes = []
    for length_diff in range(num_segments):
        for segment_idx in range(num_segments):
            start, end = (
                f"((length - {length_diff}L) * {boundary} div {num_segments})"
                for boundary in (segment_idx, segment_idx + 1)
            )
            edits_after = max_edits - segment_idx
            for shift in range(
                max(-segment_idx, length_diff - edits_after),
                min(segment_idx, length_diff + edits_after) + 1,
            ):
                segment = (
                    f"substring(line, int({start} + {shift + 1}), int({end} - {start}))"
                )
                hashes.append(
                    f"xxhash64(length - {length_diff}, {segment_idx}, {segment})"
                )
    return F.expr(f"array({', '.join(hashes)})")


def _find_exact_duplicate_lines(line_index: DataFrame) -> DataFrame:
    digest_counts = line_index.groupBy("digest").agg(
        F.min("place").alias("earliest"), F.count("*").alias("copies")
    )
    duplicate_digests = materialize(digest_counts.filter("copies > 1"))
    matched = salted_join(
        line_index.select("place", "digest"),
        duplicate_digests,
        ["digest"],
        ["place"],
        "inner",
    )
    return matched.filter("place != earliest").select("place")


def _find_candidate_lines(
    line_index: DataFrame, rows: DataFrame, content: Column
) -> DataFrame:
    """Return each distinct ``line`` that shares a segment with a different line, along with its earliest ``place``."""
    segments = line_index.select(
        "place", "digest", F.explode("segments").alias("segment")
    )
    line_hash = F.xxhash64("digest")
    segment_flags = segments.groupBy("segment").agg(
        (F.min(line_hash) < F.max(line_hash)).alias("shared")
    )
    shared_segments = materialize(segment_flags.filter("shared").select("segment"))

    matched = salted_join(
        BloomFilter(shared_segments).caught(segments, "segment"),
        shared_segments,
        ["segment"],
        ["place"],
        "semi",
    )
    candidate_keys = materialize(
        matched.groupBy("digest").agg(F.min("place").alias("place")).drop("digest")
    )
    candidate_docs = BloomFilter(candidate_keys.select("place.version")).caught(
        rows, "version"
    )
    lines = _explode_lines(candidate_docs, content).select("place", "line").distinct()
    return materialize(lines.join(candidate_keys, "place", "semi"))


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each distinct line that is within ``max_edits`` of an earlier line."""
    repartitioned = lines.repartition(parallelism(lines.sparkSession), "place").select(
        "place.*", "line"
    )
    variants = repartitioned.mapInArrow(
        partial(_emit_variants, max_edits=max_edits), _VARIANT_DDL
    ).repartition("variant")
    variants = variants.select(
        "variant", "gaps", F.struct(*_DOCUMENT_KEY, "line_no").alias("place")
    )
    earliest = variants.groupBy("variant", F.col("gaps").alias("leader_gaps")).agg(
        F.min("place").alias("earlier")
    )
    # Deletions from both lines at the same gap count as one substitution; every other deletion is a separate edit.
    match_condition = (
        f"earlier < place and size(array_union(gaps, leader_gaps)) <= {max_edits}"
    )
    pairs = (
        variants.join(earliest, "variant")
        .filter(match_condition)
        .select("place", "earlier")
        .distinct()
    )
    line_pairs = pairs.join(lines, "place").join(
        lines.toDF("earlier", "earlier_line"), "earlier"
    )
    return line_pairs.filter(
        F.levenshtein("line", "earlier_line", max_edits) >= 0
    ).select("place")


def _emit_variants(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        line_keys = batch.drop_columns("line")
        buffer, num_buffered = [], 0
        for row_idx, line in enumerate(batch["line"].to_pylist()):
            for hashes, gaps in _hash_deletion_variants(line, max_edits):
                buffer.append((row_idx, hashes, gaps))
                num_buffered += len(hashes)
                if num_buffered >= _VARIANTS_PER_BATCH:
                    yield _build_variant_batch(line_keys, buffer)
                    buffer, num_buffered = [], 0
        if buffer:
            yield _build_variant_batch(line_keys, buffer)


def _build_variant_batch(
    line_keys: pa.RecordBatch, variants: list[tuple[int, np.ndarray, pa.ListArray]]
) -> pa.RecordBatch:
    row_indices, hashes, gaps = zip(*variants)
    repeated_keys = line_keys.take(np.repeat(row_indices, list(map(len, hashes))))
    with_hashes = repeated_keys.append_column(
        "variant", pa.array(np.concatenate(hashes))
    )
    return with_hashes.append_column("gaps", pa.concat_arrays(gaps))


def _hash_deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
    """Yield the hashes of a line's deletion variants along with their gaps (deletion positions in the variant).

    A hash is the sum of each character times a pseudorandom coefficient for its position. Prefix sums are
    precomputed for each possible left shift, so the cost of hashing a variant is independent of line length.
    """
    char_hashes = splitmix64(
        np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64)
    )
    coefficients = splitmix64(np.arange(len(line), dtype=np.uint64) << 32)
    prefix_sums = np.zeros((max_edits + 1, len(line) + 1), np.uint64)
    for shift in range(max_edits + 1):
        np.cumsum(
            char_hashes[shift:] * coefficients[: len(line) - shift],
            out=prefix_sums[shift, shift + 1 :],
        )

    yield prefix_sums[0, -1:].view(np.int64), pa.array([[]], pa.list_(pa.int32()))
    for count in range(1, max_edits + 1):
        combos = combinations(range(len(line)), count)
        shifts = np.arange(count)
        while (
            deleted := np.fromiter(
                chain(*islice(combos, _VARIANTS_PER_BATCH)), np.int32
            ).reshape(-1, count)
        ).size:
            hashes = (
                prefix_sums[shifts, deleted] - prefix_sums[shifts + 1, deleted + 1]
            ).sum(axis=1) + prefix_sums[count, -1]
            gaps = deleted - shifts
            # Give repeated deletions at the same gap distinct ids so that a set union counts each of them.
            occurrence_idx = np.tril(gaps[:, :, None] == gaps[:, None, :], -1).sum(
                axis=2
            )
            gap_ids = (gaps * max_edits + occurrence_idx).astype(np.int32).ravel()
            yield hashes.view(np.int64), build_list_array(
                np.arange(len(deleted) + 1) * count, gap_ids
            )


def _remove_lines(rows: DataFrame, text: str, dropped_lines: DataFrame) -> DataFrame:
    """Remove the given lines from each document, using a Bloom filter to avoid shuffling unaffected documents."""
    bloom_filter = BloomFilter(dropped_lines.select(*_DOCUMENT_KEY))
    row, line_numbers = F.col("row"), F.col("dropped")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda idx: lines[idx]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    cleaned_text = F.transform(F.array(F.split(row[text], "\n")), join_remaining_lines)[
        0
    ]
    cleaned_row = F.when(
        line_numbers.isNotNull(),
        row.withField(text, cleaned_text).withField("dropped_lines", line_numbers),
    )
    joined = bloom_filter.caught(rows, *_DOCUMENT_KEY).join(
        dropped_lines, _DOCUMENT_KEY, "left"
    )
    updated = joined.select(cleaned_row.otherwise(row).alias("row"))
    return (
        bloom_filter.passed(rows, *_DOCUMENT_KEY)
        .select("row.*")
        .union(updated.select("row.*"))
    )
