"""SentencePiece encoding and decoding, with token offsets into the original text.

Text is normalised by ``normaliser``, which records the source offset of every normalised byte, so the
SentencePiece library only segments the normalised words. Piece lengths give the boundaries in the normalised
text, and the alignment maps them back to the original. Rows are independent, so no shuffle is needed.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from riskloom.llm import vocabularies
from riskloom.llm.arrays import (
    sizes_to_offsets,
    encode_by_word,
    build_list_array,
    chunked_udf,
)
from riskloom.llm.normaliser import SPACE_MARK, Normaliser, disable_normalisation

MODEL_FILE = "piece_bpe_32k.model"

_PIECES_DDL = "ids array<int>, starts array<int>, ends array<int>"


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    text: str = "text",
    output: str = "pieces",
) -> DataFrame:
    """Add a ``pieces`` struct with the token ``ids`` and their UTF-8 byte offsets, ``starts`` and ``ends``.

    The ids match the SentencePiece library's, without BOS and EOS; null or empty text yields none. Spans are
    contiguous. If one character produces several pieces, the last gets its span and the others get empty spans.
    A model's user-defined symbols are normalised like any other text.
    """
    broadcast_model = vocabularies.broadcast_vocabulary(
        docs.sparkSession, model_path, MODEL_FILE
    )
    encode_udf = chunked_udf(
        lambda: SentencePieceCodec(broadcast_model.value).encode, _PIECES_DDL
    )
    return docs.withColumn(output, encode_udf(docs[text]))


def decode(
    rows: DataFrame,
    ids: str = "pieces.ids",
    model_path: str | None = None,
    output: str = "decoded",
) -> DataFrame:
    """Add the text decoded from token ids. Null or empty arrays decode to an empty string; null ids are skipped."""
    broadcast_model = vocabularies.broadcast_vocabulary(
        rows.sparkSession, model_path, MODEL_FILE
    )
    return rows.withColumn(
        output,
        chunked_udf(lambda: SentencePieceCodec(broadcast_model.value).decode, "string")(
            ids
        ),
    )


def encode_and_decode(
    docs: DataFrame,
    model_path: str | None = None,
    text: str = "text",
    output: str = "pieces",
) -> DataFrame:
    """Encode as in ``encode`` and add a ``decoded`` field to ``pieces`` with the text as a model would see it.

    Uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
    """
    broadcast_model = vocabularies.broadcast_vocabulary(
        docs.sparkSession, model_path, MODEL_FILE
    )
    round_trip_udf = chunked_udf(
        lambda: SentencePieceCodec(broadcast_model.value).encode_and_decode,
        f"{_PIECES_DDL}, decoded string",
    )
    return docs.withColumn(output, round_trip_udf(docs[text]))


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays with a serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._normaliser = Normaliser(model)
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(
            model_proto=disable_normalisation(model)
        )
        ids = list(range(self._segmenter.get_piece_size()))
        pieces = pa.array(self._segmenter.id_to_piece(ids))
        self._lengths = np.where(self._segmenter.is_byte(ids), 1, _byte_lengths(pieces))
        self._words_are_apart = not pc.any(
            pc.match_substring_regex(pieces, f"[^{SPACE_MARK}]{SPACE_MARK}")
        ).as_py()

    def encode(self, texts: pa.Array) -> pa.StructArray:
        raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        normalised, alignments = zip(*map(self._normaliser.normalise, raw_texts))
        data = np.concatenate(normalised)
        is_word_start = (
            (data == ord(" ")) & (np.roll(data, 1) != ord(" ")) & self._words_are_apart
        )
        pieces = encode_by_word(
            data,
            sizes_to_offsets(list(map(len, normalised))),
            is_word_start,
            self._segment,
        )

        list_offsets = pieces.offsets.to_numpy()
        lengths = pieces.values.field("length").to_numpy()
        # Each text's alignment has one extra entry for its end offset.
        ends = np.cumsum(lengths) + np.repeat(
            np.arange(len(texts)), np.diff(list_offsets)
        )
        source_offsets = np.concatenate(alignments)
        columns = (
            pieces.values.field("id"),
            source_offsets[ends - lengths],
            source_offsets[ends],
        )
        return pa.StructArray.from_arrays(
            [build_list_array(list_offsets, column) for column in columns],
            ["ids", "starts", "ends"],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        row_bounds = pairwise(ids.offsets.to_pylist())
        non_null_ids = (
            ids.values[start:end].drop_null().to_numpy().tolist()
            for start, end in row_bounds
        )
        return pa.array(
            [
                self._decoder.decode(row_ids) if row_ids else ""
                for row_ids in non_null_ids
            ],
            pa.string(),
        )

    def encode_and_decode(self, texts: pa.Array) -> pa.StructArray:
        pieces = self.encode(texts)
        columns = [*pieces.flatten(), self.decode(pieces.field("ids"))]
        return pa.StructArray.from_arrays(columns, [*pieces.type.names, "decoded"])

    def _segment(self, distinct_words: pa.Array) -> pa.ListArray:
        """Segment each word into pieces, returning each piece's ``id`` and ``length`` in normalised bytes."""
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(
            self._segmenter.encode(words, num_threads=1), pa.list_(pa.int32())
        )
        lengths = self._lengths[ids.values.to_numpy()]
        if self._segmenter.unk_id() in ids.values.to_numpy():
            # Only models without byte fallback emit the unknown token, which can cover any number of bytes.
            lengths = _byte_lengths(
                pa.array(
                    self._segmenter.encode(words, out_type=str, num_threads=1)
                ).values
            )
        return build_list_array(
            ids.offsets.to_numpy(),
            pa.StructArray.from_arrays([ids.values, lengths], ["id", "length"]),
        )


def _byte_lengths(pieces: pa.Array) -> np.ndarray:
    return pc.binary_length(pc.replace_substring(pieces, SPACE_MARK, " ")).to_numpy()
