"""Fast byte-level BPE encoding that produces the same token ids as the tokenizers library."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from riskloom.llm.arrays import encode_by_word, flatten_text_bytes

# Regex the byte-level pre-tokenizer uses to split text before applying merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Short Latin, Greek or Cyrillic words, whose character categories are the same in every Unicode version.
_PLAIN_WORD_PATTERN = (
    r"^[\t\n\r -~\x{A1}-\x{24F}\x{386}-\x{3CE}\x{400}-\x{481}]{1,100}$"
)

# True for bytes that cannot start a UTF-8 whitespace character.
_NON_SPACE_BYTE_MASK = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


class ByteBpeTokenizer:
    """Equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, built from the tokenizer's JSON content.

    A space before a word is always a token boundary, so each distinct word is encoded once. Words matching
    ``_PLAIN_WORD_PATTERN`` use tiktoken with the same vocabulary, which is three times as fast. All other words,
    and any containing an added token, fall back to the tokenizers library.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        if not _supports_word_splitting(config):
            raise ValueError(
                "expected a byte-level BPE that neither normalises nor adds a prefix space"
            )
        self._general = Tokenizer.from_buffer(tokenizer_json)
        self._general.no_truncation()
        self._general.no_padding()
        vocabulary = {
            token: rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self._added
        }
        self._plain = tiktoken.Encoding(
            "byte_bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=_decode_vocabulary(vocabulary),
            special_tokens={},
        )
        self._ids_follow_merges = _ids_follow_merges(config["model"])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text, or an empty list for null."""
        data, offsets = flatten_text_bytes(texts)
        is_word_start = data == ord(" ")
        is_word_start[:-1] &= _NON_SPACE_BYTE_MASK[data[1:]]
        is_word_start[offsets[offsets > 0] - 1] = False
        return encode_by_word(data, offsets, is_word_start, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        fast_path_mask = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN),
            self._ids_follow_merges,
        )
        for token in self._added:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(words, token)
            )
        token_ids = [
            (
                self._plain.encode_ordinary(word)
                if use_fast
                else self._general.encode(word, add_special_tokens=False).ids
            )
            for word, use_fast in zip(
                words.to_numpy(zero_copy_only=False),
                fast_path_mask.to_numpy(zero_copy_only=False),
            )
        ]
        return pa.array(token_ids, pa.list_(pa.uint32()))


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (pre_tokenizer.get("type"), config["model"].get("type", "BPE"))
        == ("ByteLevel", "BPE")
        and config["normalizer"] is None
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _ids_follow_merges(model: dict) -> bool:
    """Check that token ids follow merge order, which tiktoken requires because it applies merges in id order."""
    token_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return token_ids == sorted(set(token_ids))


def _decode_vocabulary(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Invert the byte-to-Unicode mapping: printable bytes map to themselves, the rest to U+0100 onwards."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable)}
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
