"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents are hash-partitioned into groups of a few megabytes, which also mixes sources and spreads duplicates.
Each group is tokenized and packed independently using first-fit decreasing. This needs one shuffle of the raw
text, which is smaller than its token ids, and per-task memory does not depend on corpus size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import vocabularies
from riskloom.llm.arrays import sizes_to_offsets, expand_counts
from riskloom.llm.byte_bpe import ByteBpeTokenizer
from riskloom.llm.sieve import BloomFilter

SEQUENCE_LENGTH = 1024
GROUP_BYTES = 2**23
VOCABULARY_FILE = "byte_bpe_50k.json"

_COPIES_PER_RUN = 10_000
_ID_TYPE = np.dtype("<u4")
_PIECE_DDL = "id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    vocabulary_path: str | None = None,
    group_bytes: int = GROUP_BYTES,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    The output columns are the id, ``start``, ``length``, ``token_ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset``. ``token_ids`` holds little-endian uint32 values.

    ``eos_id`` is appended to every document, so a null or empty text yields only that token. Only documents
    longer than ``sequence_length`` are split, into full-length pieces and a remainder. Pieces within a sequence
    are contiguous. Sequence ids are unique but not consecutive.

    Every row is packed, including duplicates and rows with a null id. Pieces of equal length are ordered by id
    and text, so the result is deterministic for the same rows and seed.
    """
    if sequence_length < 1:
        raise ValueError(
            f"a sequence must hold at least one token, not {sequence_length}"
        )
    rows = docs.select(docs[key].cast("bigint").alias("id"), docs[text].alias("text"))
    # Add a fixed per-row overhead so that groups of empty texts are also bounded in size.
    total_bytes = rows.select(
        F.zeroifnull(F.sum(F.zeroifnull(F.octet_length("text")) + 64))
    ).first()[0]
    num_groups = max(1, math.ceil(total_bytes / group_bytes))
    group_id = F.pmod(F.xxhash64(F.lit(seed), "id", "text", "copy"), F.lit(num_groups))
    vocabulary = vocabularies.broadcast_vocabulary(
        docs.sparkSession, vocabulary_path, VOCABULARY_FILE
    )
    tokenizer = None

    def tokenize_and_pack(group_key: tuple, group_docs: pa.Table) -> pa.Table:
        nonlocal tokenizer
        tokenizer = tokenizer or ByteBpeTokenizer(vocabulary.value)
        group_docs = group_docs.sort_by([("id", "ascending"), ("text", "ascending")])
        tokens = tokenizer.encode(group_docs["text"].combine_chunks())
        return _pack_group(
            group_key[0].as_py(), group_docs["id"], tokens, sequence_length, eos_id
        )

    pieces = (
        _add_copy_index(rows)
        .withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(tokenize_and_pack, _PIECE_DDL)
    )
    return pieces.withColumnRenamed("id", key)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, unpadded ``length`` and ``piece_offsets``.

    Sequences are padded to ``sequence_length``, except those whose length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = (
        F.when(F.bit_count("length") == 1, F.col("length"))
        .otherwise(sequence_length)
        .cast("int")
    )
    padded = F.rpad(
        concatenated,
        padded_length * _ID_TYPE.itemsize,
        F.lit(np.array(pad_id, _ID_TYPE).tobytes()),
    )
    offsets = F.col("pieces.offset").alias("piece_offsets")
    return sequences.select("sequence_id", padded.alias("token_ids"), "length", offsets)


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the first bin with enough space. Return each item's bin and offset.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree.
    Finding the first bin that fits and updating it each take O(log n) time.
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[item], offsets[item] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _add_copy_index(rows: DataFrame) -> DataFrame:
    """Add a ``copy`` index that salts duplicate rows so they can hash to different groups."""
    duplicate_filter = BloomFilter(
        rows.groupBy("id").count().filter("count > 1").select("id")
    )
    copy_counts = (
        duplicate_filter.caught(rows, "id")
        .groupBy("id", "text")
        .agg(F.count("*").alias("copies"))
    )
    runs = copy_counts.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_RUN})) as first"
    )
    indexed = runs.repartition("text", "first").selectExpr(
        "id",
        "text",
        f"explode(sequence(first, least(first + {_COPIES_PER_RUN}, copies) - 1))",
    )
    return (
        duplicate_filter.passed(rows, "id")
        .selectExpr("id", "text", "0L as copy")
        .union(indexed)
    )


def _pack_group(
    group_id: int,
    doc_ids: pa.ChunkedArray,
    tokens: pa.ListArray,
    capacity: int,
    eos_id: int,
) -> pa.Table:
    doc_offsets = tokens.offsets.to_numpy().astype(np.int64)
    flat_tokens = np.insert(tokens.values.to_numpy(), doc_offsets[1:], eos_id).astype(
        _ID_TYPE, copy=False
    )
    doc_lengths = np.diff(doc_offsets) + 1
    doc_indices, piece_indices = expand_counts(-(-doc_lengths // capacity))
    starts = piece_indices * capacity
    lengths = np.minimum(capacity, doc_lengths[doc_indices] - starts)
    bins, offsets = first_fit_decreasing(lengths, capacity)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * _ID_TYPE.itemsize),
        pa.py_buffer(flat_tokens),
    ]
    return pa.table(
        {
            "id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "token_ids": pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            ).cast(pa.binary()),
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": (group_id << 32) + bins,
            "offset": offsets,
        }
    )
