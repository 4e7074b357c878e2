"""Document fingerprints from closed syncmers (Edgar, PeerJ, 2021).

A k-mer, here ``k`` consecutive bytes, is a closed syncmer if the minimum hash of its ``s``-byte
substrings is at the first or last position. This depends only on the k-mer, so a passage yields
the same anchors regardless of its position, and an edit affects only the anchors it overlaps.
Anchors are at most ``k - s`` bytes apart.

A fingerprint base64-encodes five bytes per anchor: the gap from the previous anchor, and the hash.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from hushroute.llm.arrays import (
    RaggedArray,
    as_ragged_bytes,
    mix64,
    cumulative_count,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    run_start_mask,
    slice_by_weight,
    sliding_min,
)
from hushroute.llm.corpus import limit_arrow_batch_bytes
from hushroute.llm.texts import BLOCK_BYTES, ByteRanges, TextBlock, iter_block_slices

_ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])


def with_fingerprints(docs: DataFrame, k: int = 32, s: int = 5) -> DataFrame:
    """Add a ``fingerprint`` column computed over each full text, without a shuffle.

    Identical texts have identical fingerprints. Null or empty text has an empty fingerprint. Any
    other text without a syncmer (always under ``2 * k`` bytes) uses its own hash as its only
    anchor. If substrings tie for the minimum hash, a k-mer qualifies when any of them is first or
    last. Duplicate rows and null IDs get no special handling, and empty input gives empty output.
    Other columns pass through, but an existing ``fingerprint`` column is overwritten.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    return docs.withColumn("fingerprint", fingerprint(col("text"), k, s))


def fingerprint(text: Column, k: int = 32, s: int = 5) -> Column:
    """Compute the fingerprint of a text column; see ``with_fingerprints``."""
    if not 0 < s < k < s + 256:
        raise ValueError("s must be positive, and k larger than s by 1 to 255")

    @arrow_udf("string")
    def syncmer_fingerprint(texts: pa.Array) -> pa.Array:
        blocks = (
            _extract_anchors(TextBlock(texts[rows]), k, s).to_binary()
            for rows in iter_block_slices(texts)
        )
        return pa.array(
            (b64encode(raw) for block in blocks for raw in block.to_pylist()),
            pa.string(),
        )

    return syncmer_fingerprint(text.cast("binary"))


def compare_fingerprints(left: Column, right: Column) -> Column:
    """Compare two fingerprints by position and return a struct of ``likeness`` and ``shift``.

    Anchors with the same hash are paired in order. A pair matches if its shift is zero or equals
    that of an adjacent pair, which excludes isolated chance matches. ``likeness`` is the number of
    matches divided by the number of distinct anchors, from 0 to 1, and is 1 for identical
    fingerprints. ``shift`` is the median byte offset of the matches (right minus left), or null
    if there are none. A null fingerprint is treated as empty.
    """

    @arrow_udf("likeness double, shift bigint")
    def match_anchors(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        sizes = (
            as_ragged_bytes(left_batch).lengths
            + as_ragged_bytes(right_batch).lengths
            + 1
        )
        blocks = slice_by_weight(sizes, BLOCK_BYTES)
        return pa.concat_arrays(
            [
                _compare_fingerprint_batch(
                    _decode_fingerprints(left_batch[r]),
                    _decode_fingerprints(right_batch[r]),
                )
                for r in blocks
            ]
        )

    return match_anchors(left, right)


def _extract_anchors(block: TextBlock, k: int, s: int) -> RaggedArray:
    smer_hashes = block.rolling_hashes(s).astype(np.uint32)
    min_hashes = sliding_min(smer_hashes, k - s + 1)
    starts = np.flatnonzero(
        (smer_hashes[: len(min_hashes)] == min_hashes)
        | (smer_hashes[k - s :] == min_hashes)
    )
    syncmers = RaggedArray(starts, np.searchsorted(starts, block.offsets))
    syncmers = syncmers.where(starts + k < block.offsets[1:][syncmers.owners()])

    needs_fallback = (syncmers.lengths == 0) & (block.sizes > 0)
    insert_idx = syncmers.offsets[:-1][needs_fallback]
    starts = np.insert(syncmers.values, insert_idx, block.offsets[:-1][needs_fallback])
    ends = np.insert(
        syncmers.values + k, insert_idx, block.offsets[1:][needs_fallback] - 1
    )
    hashes = block.hashes(
        ByteRanges(starts, ends, lengths_to_offsets(syncmers.lengths + needs_fallback))
    )

    anchors = np.empty(len(starts), _ANCHOR_DTYPE)
    anchors["gap"] = starts - np.maximum(
        np.append(0, starts)[:-1], block.offsets[hashes.owners()]
    )
    anchors["hash"] = hashes.values
    return RaggedArray(anchors, hashes.offsets)


class _DecodedFingerprints(NamedTuple):
    """Anchors in text order, each uniquely keyed by row, hash and occurrence number."""

    keys: RaggedArray
    positions: np.ndarray


def _decode_fingerprints(fingerprints: pa.Array) -> _DecodedFingerprints:
    raw = [b64decode(value or "") for value in fingerprints.to_pylist()]
    offsets = lengths_to_offsets(
        [len(value) // _ANCHOR_DTYPE.itemsize for value in raw]
    )
    anchors = np.frombuffer(b"".join(raw), _ANCHOR_DTYPE)
    rows = offsets_to_row_indices(offsets)
    cum_gaps = lengths_to_offsets(anchors["gap"].astype(np.int64))
    base_keys = mix64(rows.astype(np.uint64) << np.uint64(32) | anchors["hash"])
    keys = base_keys + cumulative_count(base_keys).astype(np.uint64)
    return _DecodedFingerprints(
        RaggedArray(keys, offsets), cum_gaps[1:] - cum_gaps[offsets[rows]]
    )


def _compare_fingerprint_batch(
    left: _DecodedFingerprints, right: _DecodedFingerprints
) -> pa.StructArray:
    num_left = len(left.positions)
    all_keys = np.concatenate([left.keys.values, right.keys.values])
    order = np.argsort(all_keys)
    ties = np.flatnonzero(~run_start_mask(all_keys[order]))
    left_to_right = np.full(num_left, -1)
    left_to_right[np.minimum(order[ties - 1], order[ties])] = np.maximum(
        order[ties - 1], order[ties]
    )
    paired_idx = np.flatnonzero(left_to_right >= 0)

    rows = left.keys.owners()[paired_idx]
    shifts = (
        right.positions[left_to_right[paired_idx] - num_left]
        - left.positions[paired_idx]
    )
    run_lengths = np.diff(run_offsets(rows, shifts))
    is_match = (np.repeat(run_lengths, run_lengths) > 1) | (shifts == 0)
    rows, shifts = rows[is_match], shifts[is_match]

    match_counts = np.bincount(rows, minlength=len(left.keys.lengths))
    union_sizes = left.keys.lengths + right.keys.lengths - match_counts
    similarity = np.where(
        union_sizes > 0, match_counts / np.maximum(union_sizes, 1), 1.0
    )
    sorted_shifts = np.append(shifts[np.lexsort((shifts, rows))], 0)
    medians = pa.array(
        sorted_shifts[lengths_to_offsets(match_counts)[:-1] + match_counts // 2],
        mask=match_counts == 0,
    )
    return pa.StructArray.from_arrays([similarity, medians], ["likeness", "shift"])
