"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from __future__ import annotations

import numpy as np

# Protobuf field numbers of the model's normaliser spec and of the settings within it.
_NORMALISER_SPEC_FIELD = 3
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_TRIM_SPACES = 4

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_SPACE_BYTE = ord(" ")

# (start, end, replacement) for a range of source bytes.
Edit = tuple[int, int, bytes]


class Normaliser:
    """Applies the character map and whitespace rules of a serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        spec = _parse_protobuf_fields(
            _parse_protobuf_fields(model).get(_NORMALISER_SPEC_FIELD, b"")
        )
        self._add_prefix = spec.get(_ADD_PREFIX, True)
        self._trim_spaces = spec.get(_TRIM_SPACES, True)
        # Precompiled map layout: trie size, double-array trie, null-terminated replacement strings.
        charmap = spec.get(_CHARACTER_MAP, b"")
        trie_end = 4 + int.from_bytes(charmap[:4], "little")
        self._units = np.frombuffer(charmap[4:trie_end], "<u4").astype(np.int64)
        self._replacements = charmap[trie_end:]

    def normalise(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised UTF-8 bytes (spaces unescaped) and their source offsets, plus the end offset."""
        source = np.frombuffer(text, np.uint8)
        edits = self._edits(source)
        data, offsets = _apply_edits(edits, source)
        begin, end = 0, len(text)
        if self._trim_spaces:
            keep_mask = (data != _SPACE_BYTE) | np.append(False, data != _SPACE_BYTE)[
                :-1
            ]
            data = data[keep_mask]
            offsets = offsets[keep_mask]
            begin = min(
                [
                    end,
                    *offsets[:1],
                    *(start for start, _, replacement in edits if replacement != b" "),
                ]
            )
        data, offsets = _replace_space_marks(data, offsets)
        if self._add_prefix and begin < end:
            data = np.append(np.uint8(_SPACE_BYTE), data)
            offsets = np.append(np.int32(begin), offsets)
        size = len(data.tobytes().rstrip(b" ")) if self._trim_spaces else len(data)
        return data[:size], np.concatenate([offsets, [end]], dtype=np.int32)[: size + 1]

    def _edits(self, source: np.ndarray) -> list[Edit]:
        """Return non-overlapping edits for the leftmost-longest matches in the character map."""
        edits: list[Edit] = []
        if len(self._units):
            for start, end, offset in self._longest_matches(
                source, np.flatnonzero(_is_utf8_start_byte(source))
            ).tolist():
                if not edits or start >= edits[-1][1]:
                    edits.append(
                        (
                            start,
                            end,
                            self._replacements[
                                offset : self._replacements.index(0, offset)
                            ],
                        )
                    )
        return edits

    def _longest_matches(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a (start, end, replacement offset) row for the longest match, if any, at each start.

        The trie traversal is vectorised across all starts and advances one byte per step.
        """
        matches = np.column_stack([starts, starts, starts])
        active_rows = np.arange(len(starts))
        positions = starts
        nodes = np.full(len(starts), _child_offset(self._units[0]))
        while len(active_rows):
            byte = data[positions]
            units = self._units[nodes ^ byte]
            nodes = nodes ^ byte ^ _child_offset(units)
            positions = positions + 1
            has_transition = units & 0x800000FF == byte
            is_match = has_transition & (units & 0x100 != 0)
            matches[active_rows[is_match], 1] = positions[is_match]
            matches[active_rows[is_match], 2] = (
                self._units[nodes[is_match]] & 0x7FFFFFFF
            )
            is_active = has_transition & (positions < len(data))
            active_rows = active_rows[is_active]
            nodes = nodes[is_active]
            positions = positions[is_active]
        return matches[matches[:, 1] > starts]


def disable_normalisation(model: bytes) -> bytes:
    """Return the model with an empty character map and whitespace rules disabled.

    This relies on appended protobuf fields overriding earlier values.
    """
    spec = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _ADD_PREFIX << 3, 0, _TRIM_SPACES << 3, 0]
    )
    return model + bytes([_NORMALISER_SPEC_FIELD << 3 | 2, len(spec)]) + spec


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _apply_edits(
    edits: list[Edit], source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edited bytes and, for each byte, the source offset of the character or edit that produced it."""
    offsets = np.maximum.accumulate(
        np.arange(len(source), dtype=np.int32) * _is_utf8_start_byte(source)
    )
    parts, prev_end = [], 0
    for start, end, replacement in edits:
        parts.append((source[prev_end:start], offsets[prev_end:start]))
        parts.append(
            (
                np.frombuffer(replacement, np.uint8),
                np.full(len(replacement), start, np.int32),
            )
        )
        prev_end = end
    parts.append((source[prev_end:], offsets[prev_end:]))
    return tuple(map(np.concatenate, zip(*parts)))


def _child_offset(units: np.ndarray) -> np.ndarray:
    return units >> 10 << ((units & 0x200) >> 6)


def _replace_space_marks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each literal ``SPACE_MARK`` with a space, since SentencePiece uses that character to encode spaces."""
    mark = SPACE_MARK.encode()
    if mark not in data.tobytes():
        return data, offsets
    mark_starts = np.flatnonzero(
        (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
    )
    replaced = data.copy()
    continuation_indices = np.concatenate([mark_starts + 1, mark_starts + 2])
    replaced[mark_starts] = _SPACE_BYTE
    return np.delete(replaced, continuation_indices), np.delete(
        offsets, continuation_indices
    )


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Return the last value of each protobuf field. Only varint and length-delimited fields are supported."""
    fields, position = {}, 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        value, position = _read_varint(message, position)
        if tag & 7 == 2:
            value, position = message[position : position + value], position + value
        fields[tag >> 3] = value
    return fields


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value, shift = message[position] & 0x7F, 7
    while message[position] & 0x80:
        position += 1
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
    return value, position + 1
