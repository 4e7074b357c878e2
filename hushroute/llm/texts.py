"""Vectorised word, line and shingle extraction, as byte ranges and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hushroute.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    as_ragged_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)

# Small enough that a block's working arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 18

# Typical word length in prose, including the space. Only used to size partitions.
BYTES_PER_WORD = 6

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class ByteRanges(NamedTuple):
    """Byte ranges in a block. Ranges ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBlock:
    """A contiguous UTF-8 buffer of newline-terminated texts. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False) -> None:
        filled = texts.cast(pa.binary()).fill_null(b"")
        content, self.offsets = as_ragged_bytes(
            pc.binary_join_element_wise(filled, b"", b"\n")
        )
        padded = np.concatenate([content, np.zeros(8, np.uint8)])
        if lower_ascii:
            padded |= is_between(padded, "A", "Z").view(np.uint8) * np.uint8(32)
        self.data = padded[:-8]
        self.octets = sliding_uint64_view(padded)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets) - 1

    def words(self) -> ByteRanges:
        """Return the byte range of each word, splitting on ASCII whitespace."""
        is_whitespace = (self.data == ord(" ")) | is_between(self.data, "\t", "\r")
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return ByteRanges(starts, ends, np.searchsorted(starts, self.offsets))

    def lines(self) -> ByteRanges:
        """Return the byte range of each line. An empty text has one empty line."""
        ends = np.flatnonzero(self.data == ord("\n"))
        starts = np.append(0, ends + 1)[:-1]
        return ByteRanges(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, ranges: ByteRanges) -> RaggedArray:
        """Hash each byte range, reading eight bytes at a time."""
        starts = ranges.starts
        lengths = ranges.ends - ranges.starts
        heads = keep_low_bytes(self.octets[starts], lengths)
        hashes = mix64(heads - lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            counts = (lengths[long_idx] - 1) // 8
            range_idx = np.repeat(long_idx, counts)
            byte_offsets = 8 * concat_ranges(1, counts)
            tails = keep_low_bytes(
                self.octets[starts[range_idx] + byte_offsets],
                lengths[range_idx] - byte_offsets,
            )
            tails = mix64(tails + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
            hashes[long_idx] += np.add.reduceat(tails, lengths_to_offsets(counts)[:-1])
        return RaggedArray(hashes, ranges.offsets)

    def rolling_hashes(self, width: int) -> np.ndarray:
        """Hash every full sliding window of ``width`` bytes in the block."""
        hashed_width = min(width, 8)
        heads = keep_low_bytes(
            self.octets[: max(len(self.data) - hashed_width + 1, 0)], hashed_width
        )
        hashes = mix64(heads + GOLDEN_RATIO_64)
        while hashed_width < width:
            step = min(hashed_width, width - hashed_width)
            combined = hashes[:-step] * GOLDEN_RATIO_64
            combined ^= combined >> np.uint64(29)
            combined += hashes[step:]
            hashes = combined
            hashed_width = hashed_width + step
        return hashes


def sliding_uint64_view(padded: np.ndarray) -> np.ndarray:
    """Return a view with one uint64 starting at each byte offset, except the last eight."""
    return np.ndarray(len(padded) - 8, "<u8", padded, strides=(1,))


def keep_low_bytes(values: np.ndarray, byte_counts: np.ndarray | int) -> np.ndarray:
    """Mask each uint64 to its lowest ``byte_counts`` bytes."""
    return values & _LOW_BYTE_MASKS.take(byte_counts, mode="clip")


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive character range."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def iter_block_slices(
    texts: pa.Array, target_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` bytes each, without splitting any text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def hash_word_shingles(
    word_hashes: RaggedArray, width: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return the hash and starting word index of every ``width``-word shingle in each text."""
    counts = np.maximum(word_hashes.lengths - width + 1, 0)
    starts = concat_ranges(word_hashes.offsets[:-1], counts)
    num_windows = max(len(word_hashes.values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes.values[shift : shift + num_windows]
    return RaggedArray(mix64(hashes[starts]), lengths_to_offsets(counts)), starts
