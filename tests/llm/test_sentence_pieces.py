from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from riskloom.llm.queries import sentence_piece_digests
from riskloom.llm.sentence_pieces import MODEL_FILE, SentencePieceCodec, decode, encode
from riskloom.session import create_small_df
from tests.llm.support import (
    edge_case_rows,
    create_documents_df,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

# Inputs that a normalizer's character map deletes, expands, composes or replaces with spaces.
FRAGMENTS = [
    " ",
    "  ",
    "\t",
    "\x01",
    "the",
    "A",
    "ﬁ",
    "㍿",
    "ｶﾞ",
    "¨",
    "e\N{COMBINING ACUTE ACCENT}",
    "▁",
    "🦄",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(MODEL_FILE))


@pytest.fixture(
    scope="module", params=[None, ("nmt_nfkc", True, True), ("nfkc_cf", False, False)]
)
def rivals(request):
    """Return our codec and the reference processor for the same model, optionally with a built-in normalization rule."""
    model_proto = Path(tokenizer_path(MODEL_FILE)).read_bytes()
    if request.param:
        rule_name, add_prefix, trim_whitespace = request.param
        normalizer_spec = SentencePieceNormalizer(
            rule_name=rule_name,
            add_dummy_prefix=add_prefix,
            remove_extra_whitespaces=trim_whitespace,
            escape_whitespaces=True,
        ).serialized_normalizer_spec()
        size = len(normalizer_spec)
        model_proto += (
            bytes([0x1A, size & 0x7F | 0x80, size >> 7 & 0x7F | 0x80, size >> 14])
            + normalizer_spec
        )
    return SentencePieceCodec(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


def reference_tokenize(processor, text):
    encoded = processor.encode((text or "").encode(), return_type="offset_mapping")
    spans = encoded["offsets"]
    return {
        "ids": list(encoded["ids"]),
        "starts": [span[0] for span in spans],
        "ends": [span[1] for span in spans],
    }


@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(st.none() | TEXTS, min_size=1, max_size=4))
def test_token_ids_and_byte_spans_match_sentencepiece(rivals, texts):
    codec, reference_processor = rivals
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference_tokenize(reference_processor, text) for text in texts
    ]


def test_edge_case_rows_round_trip(spark, library):
    rows = decode(
        encode(with_conflicting_columns(create_documents_df(spark, edge_case_rows())))
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        text = row.text or ""
        text_bytes = text.encode()
        assert row.pieces.ids == library.encode(text)
        assert (
            b"".join(
                text_bytes[start:end]
                for start, end in zip(row.pieces.starts, row.pieces.ends)
            )
            == text_bytes
        )
        assert row.decoded == text.replace("▁", " ")


def test_null_and_empty_ids_decode_to_empty_string(spark, library):
    ids_df = create_small_df(
        spark, [(None,), ([],), ([None, *library.encode("word")],)], "ids array<int>"
    )
    assert collect_sorted_tuples(decode(ids_df, "ids"), "decoded") == [
        ("",),
        ("",),
        ("word",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(create_documents_df(spark, []))).collect() == []


def test_job_matches_sentencepiece(spark, sample_dir, sample_docs, library):
    def build_digest_row(doc_id, token_ids):
        texts = ",".join(map(str, token_ids)), library.decode(token_ids)
        return (
            doc_id,
            len(token_ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = sorted(
        build_digest_row(doc_id, library.encode(text))
        for doc_id, text in sample_docs.items()
    )
    assert collect_sorted_tuples(sentence_piece_digests(spark, sample_dir)) == expected
