"""Traverse the upper levels of decision trees for a batch of rows using bitsets, 64 rows per machine word.

A row's path is encoded as a byte in which bit ``level`` is set if the row satisfied the split at that level.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MAX_LEVELS = 8


def pack_bits(mask: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into a bitset of 64-bit words."""
    words = np.zeros((len(mask), -(-mask.shape[1] // 64)), np.uint64)
    packed = np.packbits(mask, axis=1)
    words.view(np.uint8)[:, : packed.shape[1]] = packed
    return words


def build_path_tables(
    children: np.ndarray, roots: np.ndarray, levels: int
) -> list[np.ndarray]:
    """Build a node lookup table, indexed by tree and path, for each depth from 0 to ``levels``.

    ``children`` holds each node's false and true branches. For a leaf, both point to the leaf itself.
    """
    tables = [roots[:, None]]
    for _ in range(levels):
        tables.append(np.hstack([children[tables[-1], 0], children[tables[-1], 1]]))
    return tables


def traverse_trees(
    split_bitsets: np.ndarray,
    splits_by_level: Sequence[np.ndarray],
    num_trees: int,
    rows: int,
) -> np.ndarray:
    """Return the encoded paths, indexed by tree and row.

    Each entry of ``splits_by_level`` maps a tree and path to an index into ``split_bitsets``.
    """
    path_codes = np.zeros((num_trees, rows), np.uint8)
    node_bitsets = np.empty(
        (2 ** max(0, len(splits_by_level) - 1), num_trees, split_bitsets.shape[1]),
        np.uint64,
    )
    node_bitsets[0] = ~np.uint64(0)
    for split_indices in splits_by_level:
        width = split_indices.shape[1]
        passed = split_bitsets.take(split_indices.T, axis=0)
        passed &= node_bitsets[:width]
        branch_bits = np.unpackbits(
            np.bitwise_or.reduce(passed).view(np.uint8), axis=1, count=rows
        )
        branch_bits *= width
        path_codes += branch_bits
        if width < len(node_bitsets):
            node_bitsets[:width] ^= passed
            node_bitsets[width : 2 * width] = passed
    return path_codes


class TreeRoute:
    """Routes rows to the target nodes ``ends`` on one tree level. A row that satisfies a split goes to ``low`` + 1."""

    def __init__(
        self, low: np.ndarray, split_indices: np.ndarray, ends: np.ndarray
    ) -> None:
        internal_nodes = np.flatnonzero(low)
        self._steps = []
        while ends[0]:
            parents = internal_nodes[(ends - 1) // 2]
            xor_masks = np.where(ends == low[parents], ~np.uint64(0), np.uint64(0))[
                :, None
            ]
            ends, parent_indices = np.unique(parents, return_inverse=True)
            self._steps.insert(0, (split_indices[parents], xor_masks, parent_indices))

    def find(
        self, split_bitsets: np.ndarray, row_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows in ``row_mask`` that reach a target node, and each row's index into ``ends``."""
        node_bitsets = pack_bits(row_mask[None])
        for split_indices, xor_masks, parent_indices in self._steps:
            passed = split_bitsets.take(split_indices, axis=0)
            passed ^= xor_masks
            passed &= (
                node_bitsets
                if len(node_bitsets) in (1, len(passed))
                else node_bitsets.take(parent_indices, axis=0)
            )
            node_bitsets = passed
        target_indices = np.zeros(len(row_mask), np.uint8)
        for bit in reversed(range((len(node_bitsets) - 1).bit_length())):
            node_bitsets, upper = node_bitsets[: 2**bit], node_bitsets[2**bit :]
            node_bitsets[: len(upper)] |= upper
            target_indices += target_indices
            target_indices += _union_bitsets(upper, len(row_mask))
        row_indices = np.flatnonzero(
            _union_bitsets(node_bitsets, len(row_mask)).view(bool)
        )
        return row_indices, target_indices.take(row_indices, mode="wrap").astype(
            np.intp
        )


def _union_bitsets(bitsets: np.ndarray, rows: int) -> np.ndarray:
    return np.unpackbits(np.bitwise_or.reduce(bitsets).view(np.uint8), count=rows)
