"""Process Arrow text columns as NumPy arrays, in chunks to limit Python worker memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20
BATCH_BYTES = 2**23

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ArrayFunction = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already configured.

    Spark's default suits narrow rows. Several copies of each text batch are held outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices, each smaller than ``target_size`` when its first item is excluded."""
    splits = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(sizes)])
        if stop > start
    )


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Iterate over strings or lists in chunks of about ``CHUNK_BYTES`` bytes or elements, never splitting a value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return (
        values[chunk_slice]
        for chunk_slice in slice_by_size(sizes.fill_null(0).to_numpy(), CHUNK_BYTES)
    )


def chunked_udf(
    transform_factory: Callable[[], ArrayFunction], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies a transform to each chunk. ``transform_factory`` runs once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            yield from map(transform, iter_chunks(batch))

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return each item's start offset, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand item ``i`` into ``counts[i]`` entries; return each entry's item index and zero-based position in it."""
    item_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        item_indices,
        np.arange(len(item_indices)) - sizes_to_offsets(counts)[item_indices],
    )


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def encode_by_word(
    data: np.ndarray,
    offsets: np.ndarray,
    is_word_start: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Tokenize each text, given the output of ``flatten_text_bytes`` and a mask of word starts that no token spans.

    Tokenizers spend most of their time on repeated words, so words are deduplicated before calling ``encode``.
    """
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    ).dictionary_encode()
    tokens = encode(words.dictionary).take(words.indices)
    return build_list_array(
        tokens.offsets.to_numpy()[np.searchsorted(splits, offsets)], tokens.values
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``rows`` rows, keeping each key in a single table."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, buffered)) >= rows:
            keys = batch[key].to_numpy()
            split_index = int(
                np.searchsorted(keys, buffered[-1][key][-1].as_py(), side="right")
            )
            if split_index < len(batch):
                yield pa.Table.from_batches([*buffered, batch[:split_index]])
                buffered, batch = [], batch[split_index:]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64, so that each output bit depends on every input bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
