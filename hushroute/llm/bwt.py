"""Compute per-shard Burrows-Wheeler transforms (BWTs) and merge them by refining an interleave.

The merge follows Holt and McMillan (2014) and Egidi and Manzini's Gap algorithm (2017). Each
shard's rows are already sorted, so only the interleaving of the shards is unknown. Rows that
share their first ``h`` bytes form a block, and each iteration refines the unresolved blocks by
their rows' successors. The published algorithms add one byte to ``h`` per iteration; this one
doubles it by following the transform's successor links ``h`` at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hushroute.llm.arrays import lengths_to_offsets, run_start_mask

_SUFFIX_SAMPLE_INTERVAL = 32
_INITIAL_PREFIX_BYTES = 7


class BwtShard(NamedTuple):
    """The BWT's ``last`` column without the end marker, and the rows of evenly spaced suffixes."""

    last: np.ndarray
    sampled_rows: np.ndarray


class MergedSuffixArray(NamedTuple):
    """Sorted suffix positions, and each suffix's common prefix length (LCP) with the previous one.

    Positions index the concatenated shards, each followed by one position for its end marker.
    """

    positions: np.ndarray
    common_prefixes: np.ndarray


def compute_bwt(content: np.ndarray) -> BwtShard:
    """Compute the BWT of one shard's bytes, sorting the suffixes by prefix doubling."""
    size = len(content) + 1
    symbols = np.append(
        content.astype(np.int64) + 1, np.zeros(_INITIAL_PREFIX_BYTES, np.int64)
    )
    keys = np.zeros(size, np.int64)
    for shift in range(_INITIAL_PREFIX_BYTES):
        keys = keys << 9 | symbols[shift : shift + size]
    suffixes = np.argsort(keys)
    ranks = np.empty(size, np.int32)
    tied_indices = _label_blocks(ranks, suffixes, np.arange(size), keys[suffixes])
    depth = _INITIAL_PREFIX_BYTES
    while len(tied_indices):
        starts = suffixes[tied_indices]
        keys = _pack_sort_keys(ranks[starts], ranks[starts + depth])
        order = np.argsort(keys)
        suffixes[tied_indices] = starts = starts[order]
        tied_indices = _label_blocks(ranks, starts, tied_indices, keys[order])
        depth *= 2
    return BwtShard(
        content[suffixes[suffixes > 0] - 1], ranks[::_SUFFIX_SAMPLE_INTERVAL].copy()
    )


def merge_bwt_shards(shards: Sequence[BwtShard], depth: int) -> MergedSuffixArray:
    """Merge the shards' suffixes by their first ``depth`` bytes, capping LCPs at ``depth``."""
    first_symbols, successors, positions = _concatenate_shards(shards)
    interleave = _merge_sorted_runs(first_symbols)
    blocks = np.empty(len(first_symbols), np.int32)
    tied_indices = _label_blocks(
        blocks, interleave, np.arange(len(first_symbols)), first_symbols[interleave]
    )
    levels = []
    while len(tied_indices) and 2 ** len(levels) < depth:
        levels.append((blocks.copy(), successors))
        rows = interleave[tied_indices]
        keys = _pack_sort_keys(blocks.take(rows), blocks.take(successors.take(rows)))
        order = _merge_sorted_runs(keys)
        interleave[tied_indices] = rows = rows[order]
        tied_indices = _label_blocks(blocks, rows, tied_indices, keys[order])
        successors = successors.take(successors)

    # Adjacent suffixes match on 2**level more bytes if their pointers share a block at that level.
    prev_rows = interleave[:-1].copy()
    curr_rows = interleave[1:].copy()
    lcp = np.where(blocks[prev_rows] == blocks[curr_rows], depth, 0)
    while levels:
        blocks, successors = levels.pop()
        matches = np.flatnonzero(blocks.take(prev_rows) == blocks.take(curr_rows))
        lcp[matches] += 2 ** len(levels)
        prev_rows[matches], curr_rows[matches] = (
            successors[prev_rows[matches]],
            successors[curr_rows[matches]],
        )
    return MergedSuffixArray(
        positions[interleave], np.append(0, np.minimum(lcp, depth))
    )


def _concatenate_shards(
    shards: Sequence[BwtShard],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first symbol, successor row and suffix position of every row in all shards."""
    shard_offsets = lengths_to_offsets([len(shard.last) + 1 for shard in shards])
    first_symbols = np.empty(shard_offsets[-1], np.uint16)
    successors, positions = np.empty((2, shard_offsets[-1]), np.int32)
    for shard_index, (last_column, rows) in enumerate(shards):
        base, end = shard_offsets[shard_index : shard_index + 2]
        order = np.argsort(last_column, kind="stable")
        local_successors = np.append(rows[0], order + (order >= rows[0]))
        # Each shard has a unique end marker that sorts before every byte.
        first_symbols[base:end] = np.append(
            shard_index, last_column[order].astype(np.uint16) + len(shards)
        )
        successors[base:end] = base + local_successors
        starts = np.arange(len(rows)) * _SUFFIX_SAMPLE_INTERVAL
        for step in range(_SUFFIX_SAMPLE_INTERVAL):
            positions[base + rows] = base + (starts + step) % len(local_successors)
            rows = local_successors[rows]
    return first_symbols, successors, positions


def _merge_sorted_runs(keys: np.ndarray) -> np.ndarray:
    """Argsort with merge sort, which only has to merge: each block has one sorted run per shard."""
    return np.argsort(keys, kind="mergesort")


def _label_blocks(
    labels: np.ndarray, members: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Label members with the start index of their run of equal keys; return indices still tied."""
    is_run_start = run_start_mask(keys)
    labels[members] = np.maximum.accumulate(indices * is_run_start)
    return indices[~(is_run_start & np.append(is_run_start[1:], True))]


def _pack_sort_keys(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    return primary.astype(np.int64) << 32 | secondary
