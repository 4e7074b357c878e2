"""Compact windows: a space-efficient encoding of the min-hashes of a text's long subsequences.

In the Cartesian tree of a text's token hashes, a node is the minimum of the range that its subtree
spans. Every subsequence within that range that includes the node has the node's hash as its
min-hash, so one window represents them all. Only about ``2 / length`` of the nodes span
``length`` tokens or more (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large
Language Model Memorization Evaluation", 2023).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from hushroute.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    concat_ranges,
    run_offsets,
    run_start_mask,
    sliding_min,
)

_POSITION_BITS = np.uint64(32)
_POSITION_MASK = np.uint64(2**32 - 1)


class CompactWindows(NamedTuple):
    """Windows ordered by text index. Subsequences starting in ``[start, end)`` share a signature.

    A signature identifies the hash function and the min-hash token, located at ``centre``.
    """

    text: np.ndarray
    signature: np.ndarray
    centre: np.ndarray
    start: np.ndarray
    end: np.ndarray


def build_compact_windows(
    tokens: RaggedArray, length: int, hash_count: int
) -> CompactWindows:
    """Build windows that cover each subsequence of ``length`` tokens once per hash function."""
    row_indices = tokens.owners()
    hash_ids, positions, hashes = _find_minimizers(tokens, length, hash_count)
    tree_ids = hash_ids * len(tokens.lengths) + row_indices[positions]

    # Merge minima that recur within ``length`` tokens, or repetitive text would create many nodes.
    has_gap = np.diff(positions, prepend=0) > length
    run_bounds = run_offsets(tree_ids, hashes, np.cumsum(has_gap))
    first_pos = positions[run_bounds[:-1]]
    last_pos = positions[run_bounds[1:] - 1]
    hash_ids = hash_ids[run_bounds[:-1]]
    tree_ids = tree_ids[run_bounds[:-1]]
    hashes = hashes[run_bounds[:-1]]

    left_ancestors, right_ancestors = _find_bounding_ancestors(hashes, tree_ids)
    text_indices = row_indices[first_pos]
    base = tokens.offsets[text_indices]
    left = np.where(left_ancestors >= 0, last_pos[left_ancestors] + 1, base)
    right = np.where(
        right_ancestors >= 0,
        first_pos[right_ancestors],
        tokens.offsets[text_indices + 1],
    )
    windows = CompactWindows(
        text=text_indices,
        signature=mix64(tokens.values[first_pos] + hash_ids.astype(np.uint64)),
        centre=first_pos - base,
        start=np.maximum(left, first_pos - length + 1) - base,
        end=np.minimum(last_pos, right - length) + 1 - base,
    )
    order = np.argsort(text_indices, kind="stable")
    return CompactWindows(*(column[order] for column in windows))


def _find_minimizers(
    tokens: RaggedArray, length: int, hash_count: int
) -> tuple[np.ndarray, ...]:
    """Return the hash function id, position and hash of each minimizer (a subsequence's minimum).

    Their ancestors are also minimizers, so they form the top of the tree without the other tokens.
    """
    starts = concat_ranges(
        tokens.offsets[:-1], np.maximum(tokens.lengths - length + 1, 0)
    )
    positions = np.arange(len(tokens.values), dtype=np.uint64)
    minimizers = []
    for multiplier in mix64(
        GOLDEN_RATIO_64 + np.arange(hash_count, dtype=np.uint64)
    ) | np.uint64(1):
        minima = sliding_min(
            tokens.values * multiplier & ~_POSITION_MASK | positions, length
        )[starts]
        minimizers.append(minima[run_start_mask(minima)])
    nodes = np.concatenate(minimizers)
    hash_ids = np.repeat(np.arange(hash_count), [len(part) for part in minimizers])
    return (
        hash_ids,
        (nodes & _POSITION_MASK).view(np.int64),
        (nodes >> _POSITION_BITS).view(np.int64),
    )


def _find_bounding_ancestors(
    values: np.ndarray, tree_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Cartesian tree ancestors just left and right of each node's subtree, or -1.

    They are the nearest smaller values on either side, and the larger of them is the parent.
    """
    reversed_indices = _find_previous_smaller(values[::-1], tree_ids[::-1])[::-1]
    return _find_previous_smaller(values, tree_ids), np.where(
        reversed_indices >= 0, len(values) - 1 - reversed_indices, -1
    )


def _find_previous_smaller(values: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
    """Find the index of the previous smaller value in the same tree, or -1, by pointer jumping."""
    unresolved = np.arange(len(values))
    nearest = np.where(run_start_mask(tree_ids), -1, unresolved - 1)
    values = np.append(values, -1)
    while len(
        unresolved := unresolved[values[nearest[unresolved]] >= values[unresolved]]
    ):
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest
