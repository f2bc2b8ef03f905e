"""Vectorized tokenization and token hashing for the text classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import expand_counts, splitmix64, flatten_text_bytes

_SPACE, _SYMBOL, _LETTER = range(3)
_BYTE_CLASSES = np.uint8(
    [
        (
            _LETTER
            if byte > 127 or chr(byte).isalnum()
            else _SYMBOL if byte > 32 else _SPACE
        )
        for byte in range(256)
    ]
)
_HASH_BASE = 0x100000001B3


class Tokens:
    """A batch of texts tokenized into alphanumeric runs and, if ``symbols`` is set, runs of other visible characters.

    Non-ASCII characters count as letters. For each token, ``texts`` holds the index of its text, ``places`` its
    position within that text and ``lengths`` its size in bytes. ``counts`` holds the number of tokens per text.
    """

    def __init__(self, texts: pa.Array, symbols: bool) -> None:
        data, text_offsets = flatten_text_bytes(texts)
        byte_classes = _BYTE_CLASSES[data]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_token = byte_classes[boundaries[:-1]] >= (_SYMBOL if symbols else _LETTER)
        self._starts = boundaries[:-1][is_token]
        self.lengths = np.diff(boundaries)[is_token]
        self.counts = np.diff(np.searchsorted(self._starts, text_offsets))
        self.texts, self.places = expand_counts(self.counts)

        # Prefix sums of a polynomial hash give the hash of any span with one subtraction.
        self._sums = np.append(
            np.uint64(0), np.cumsum(data * _powers(_HASH_BASE, len(data)))
        )
        self._rewind = _powers(pow(_HASH_BASE, -1, 2**64), len(data))[self._starts]

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return an unsigned 64-bit hash of each token, using at most its first ``prefix_bytes`` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        return splitmix64(
            (self._sums[self._starts + lengths] - self._sums[self._starts])
            * self._rewind
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
