import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.byte_bpe import ByteBpeTokenizer
from riskloom.llm.packing import (
    VOCABULARY_FILE,
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from riskloom.llm.queries import packed_pieces
from riskloom.session import create_small_df
from tests.llm.support import (
    edge_case_rows,
    create_documents_df,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\t", "'s", "the", "9", "<|endoftext|>", "\N{NO-BREAK SPACE}"]
)
TEXTS = st.lists(
    FRAGMENTS
    | st.text(max_size=3)
    | st.text(st.characters(max_codepoint=0x500), max_size=3)
).map("".join)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return ByteBpeTokenizer(Path(tokenizer_path(VOCABULARY_FILE)).read_bytes())


def assert_contiguous(pieces_pdf, capacity):
    sorted_pdf = pieces_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets - sorted_pdf["length"] == sorted_pdf["offset"]
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(st.none() | TEXTS, min_size=1, max_size=5))
def test_token_ids_match_tokenizers_library(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_rejects_vocabulary_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpeTokenizer(Path(tokenizer_path("word_bpe_49k.json")).read_bytes())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        target_bin = next(
            bin_index
            for bin_index, load in enumerate(bin_loads)
            if load + lengths[item] <= 20
        )
        expected[item] = target_bin, bin_loads[target_bin]
        bin_loads[target_bin] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 20))))
        == expected
    )


def test_every_token_is_packed_into_exactly_one_piece(spark, library_ids):
    docs_df = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    pieces_df = pack_documents(docs_df, sequence_length=100, group_bytes=100_000)
    expected = [
        (
            doc_id,
            start,
            len(token_ids),
            np.array(token_ids[start : start + 100], "<u4").tobytes(),
        )
        for doc_id, token_ids in (
            (doc_id, [*library_ids(text), 0]) for doc_id, text in edge_case_rows()
        )
        for start in range(0, len(token_ids), 100)
    ]
    assert Counter(
        collect_sorted_tuples(pieces_df, "doc_id", "start", "doc_tokens", "token_ids")
    ) == Counter(expected)
    assert_contiguous(pieces_df.toPandas(), 100)


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id % 7, 30)) for doc_id in range(200)]
    )
    baseline_df, reordered_df = (
        pack_documents(df, group_bytes=10_000)
        for df in (docs_df, docs_df.orderBy(-docs_df.doc_id).coalesce(1))
    )
    assert collect_sorted_tuples(baseline_df) == collect_sorted_tuples(reordered_df)


def test_identical_rows_do_not_skew_groups(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, [(None, "same")] * 25_000), group_bytes=200_000
    )
    group_sizes = [
        size
        for _, size in collect_sorted_tuples(
            pieces_df.selectExpr("sequence_id >> 32 as group").groupBy("group").count()
        )
    ]
    assert sum(group_sizes) == 25_000 and max(group_sizes) < 4000


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def serialize_ids(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    pieces = [
        (1, 2, 1, serialize_ids(3)),
        (1, 0, 2, serialize_ids(1, 2)),
        (2, 0, 4, serialize_ids(4, 5, 6, 7)),
    ]
    pieces_df = create_small_df(
        spark,
        pieces,
        "sequence_id bigint, offset bigint, length bigint, token_ids binary",
    )
    assert collect_sorted_tuples(
        assemble_sequences(pieces_df, sequence_length=6, pad_id=9)
    ) == [
        (1, serialize_ids(1, 2, 3, 9, 9, 9), 3, [0, 2]),
        (2, serialize_ids(4, 5, 6, 7), 4, [0]),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(create_documents_df(spark, [])).isEmpty()


def test_job_packs_efficiently_with_correct_checksums(
    spark, sample_dir, sample_docs, library_ids
):
    pieces_pdf = packed_pieces(spark, sample_dir).toPandas()
    token_ids_by_doc = {
        doc_id: np.array([*library_ids(text), 0], "<u4")
        for doc_id, text in sample_docs.items()
    }
    assert pieces_pdf.groupby("doc_id")["length"].sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    for piece in pieces_pdf.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    assert_contiguous(pieces_pdf, 1024)
    assert pieces_pdf["length"].sum() > 0.99 * 1024 * pieces_pdf.sequence_id.nunique()
