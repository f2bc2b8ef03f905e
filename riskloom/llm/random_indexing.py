"""Learn word vectors by random indexing in a single pass over the corpus.

Each token has a sparse random index vector derived from its hash. A word's vector is the sum of the index vectors
of its adjacent tokens across the corpus. The sum is order-independent, so each task computes partial sums for its
partition and Spark aggregates them. Words are hashed into a fixed number of buckets to bound the table size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import build_list_array, iter_chunks, limit_arrow_batch_size
from riskloom.llm.tokens import Tokens

HASH_BUCKETS = 2**14
DIMENSIONS = 64

_NONZEROS = 2
_PRIOR_TOKENS = 20
_REPETITION_EXPONENT = 8
_TOKENS_PER_BATCH = 2**12


def learn_word_vectors(
    docs: DataFrame,
    text: str = "text",
    rows: int = HASH_BUCKETS,
    dimensions: int = DIMENSIONS,
) -> np.ndarray:
    """Return an embedding matrix of mean-centred, L2-normalised context vectors, one row per hash bucket.

    Tokenisation is case-sensitive and treats runs of punctuation as separate tokens. Unused buckets are all zeros.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sum_partition = partial(_sum_context_vectors, rows=rows, dimensions=dimensions)
    partial_sums_df = docs.select(docs[text]).mapInArrow(
        sum_partition, "row bigint, uses bigint, context array<bigint>"
    )
    context_sum = F.expr(
        f"array({', '.join(f'sum(context[{dim}])' for dim in range(dimensions))}) as context"
    )
    totals = (
        partial_sums_df.groupBy("row")
        .agg(F.sum("uses").alias("uses"), context_sum)
        .toArrow()
    )

    token_counts = totals["uses"].to_numpy()[:, None]
    sums = (
        totals["context"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    centred = sums / token_counts - sums.sum(axis=0) / max(1, token_counts.sum())
    vectors = np.zeros((rows, dimensions), np.float32)
    vectors[totals["row"].to_numpy()] = centred / np.maximum(
        1e-12, np.linalg.norm(centred, axis=1, keepdims=True)
    )
    return vectors


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector, adjacent-word similarities, mean vector norm and log token count.

    The similarities are the mean cosine similarity and the mean of a high power of it, which detects repeated
    words. Means are shrunk towards zero because they are noisy for short texts. A text with no tokens yields
    all zeros.
    """
    tokens = Tokens(texts, symbols=True)
    sums = np.zeros((len(texts), vectors.shape[1] + 1))
    repetition_sums = np.zeros(len(texts))
    for text_idx, buckets in enumerate(
        np.split(_rows(tokens.hashes(), len(vectors)), np.cumsum(tokens.counts)[:-1])
    ):
        for start in range(0, len(buckets), _TOKENS_PER_BATCH):
            token_vectors = vectors.take(
                buckets[start : start + _TOKENS_PER_BATCH + 1], axis=0
            )
            cosines = np.einsum("ij,ij->i", token_vectors[:-1], token_vectors[1:])
            sums[text_idx] += np.append(
                np.einsum("ij->j", token_vectors[:_TOKENS_PER_BATCH]), cosines.sum()
            )
            repetition_sums[text_idx] += (np.abs(cosines) ** _REPETITION_EXPONENT).sum()
    means = sums / (tokens.counts + _PRIOR_TOKENS)[:, None]
    norms = np.linalg.norm(means[:, :-1], axis=1)
    return np.column_stack(
        [
            means,
            repetition_sums / np.maximum(1, tokens.counts),
            norms,
            np.log1p(tokens.counts),
        ]
    )


def _rows(hashes: np.ndarray, rows: int) -> np.ndarray:
    return ((hashes >> 32) * rows >> 32).view(np.int64)


def _sum_context_vectors(
    batches: Iterator[pa.RecordBatch], rows: int, dimensions: int
) -> Iterator[pa.RecordBatch]:
    token_counts = np.zeros(rows, np.int64)
    sums = np.zeros(rows * dimensions, np.int64)
    for texts in (texts for batch in batches for texts in iter_chunks(batch[0])):
        tokens = Tokens(texts, symbols=True)
        hashes = tokens.hashes()
        buckets = _rows(hashes, rows)
        token_counts += np.bincount(buckets, minlength=rows)
        is_adjacent = tokens.places[1:] > 0
        for nonzero_idx in range(_NONZEROS):
            bits = (hashes >> 16 * nonzero_idx & 0xFFFF).view(np.int64)
            dim_indices = bits * dimensions >> 16
            signs = (bits & 1) * 2 - 1
            # Reverse the left neighbor's index vector to distinguish left context from right context.
            np.add.at(
                sums,
                buckets[:-1] * dimensions + dim_indices[1:],
                signs[1:] * is_adjacent,
            )
            np.add.at(
                sums,
                (buckets[1:] + 1) * dimensions - 1 - dim_indices[:-1],
                signs[:-1] * is_adjacent,
            )
    used_buckets = np.flatnonzero(token_counts)
    context = build_list_array(
        np.arange(len(used_buckets) + 1) * dimensions,
        sums.reshape(rows, dimensions)[used_buckets].ravel(),
    )
    yield pa.record_batch(
        {"row": used_buckets, "uses": token_counts[used_buckets], "context": context}
    )
