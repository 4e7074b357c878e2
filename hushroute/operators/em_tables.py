"""Lookup-table implementation of the E-step, for fits with a large number of pairs.

A pair's evidence is a sum over routes. Splitting both bit strings into chunks of a few bits turns
it into a sum over pairs of chunks, where each term can be precomputed for all values of the two
chunks. A pair of 25-zone strings then takes 12 lookups instead of 625 multiplications, and 12
additions to accumulate its posterior. Only the summation order changes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from hushroute.operators.blocks import PairBlock

# Each bit string must fit in a signed 32-bit integer.
MAX_WIDTH = 31

# Chunk sizes, small enough that the lookup table for two chunks fits in the CPU cache.
_START_BITS, _END_BITS = 7, 9


class _OddsTable(NamedTuple):
    """Odds for the chunk at bit offset ``first``: a row per value, with 0 for zones outside it."""

    first: int
    odds: np.ndarray

    def of(self, bitmasks: np.ndarray) -> np.ndarray:
        return (bitmasks >> self.first) & (len(self.odds) - 1)


def encode_as_integers(row: dict) -> dict:
    """Encode the bit strings of a ``pack_histogram`` row as integers and downcast its counts."""
    block = PairBlock.from_row(row)
    bitmasks = [
        (bits << np.arange(len(bits), dtype=np.int32)[:, None]).sum(
            axis=0, dtype=np.int32
        )
        for bits in np.split(block.unpacked(), [block.start_width])
    ]
    counts = block.counts[0].astype(np.min_scalar_type(block.counts[0].max()))
    return {**row, "bits": np.stack(bitmasks).tobytes(), "counts": counts.tobytes()}


def compute_expected_reports(
    rows: Iterable[dict], theta: np.ndarray, odds_ratio: float
) -> tuple[np.ndarray, int]:
    """Return the expected reports per route under ``theta`` and the total report count.

    ``rows`` must be encoded with ``encode_as_integers``.
    """
    start_chunks = _build_odds_tables(theta.shape[0], _START_BITS, odds_ratio)
    end_chunks = _build_odds_tables(theta.shape[1], _END_BITS, odds_ratio)
    chunk_pairs = [(start, end) for start in start_chunks for end in end_chunks]
    tables = [(start.odds @ theta @ end.odds.T).ravel() for start, end in chunk_pairs]
    weight_sums = [np.zeros_like(table) for table in tables]
    num_reports = 0
    index_buffer = np.empty((len(chunk_pairs), 0), np.intp)
    for row in rows:
        start_masks, end_masks = np.frombuffer(row["bits"], np.int32).reshape(2, -1)
        counts = np.frombuffer(row["counts"], f"u{len(row['counts']) // row['pairs']}")
        if index_buffer.shape[1] < len(counts):
            index_buffer = np.empty((len(chunk_pairs), len(counts)), np.intp)
        table_indices = index_buffer[:, : len(counts)]
        evidence = np.zeros(len(counts))
        for (start, end), table, indices in zip(chunk_pairs, tables, table_indices):
            indices[:] = start.of(start_masks) * len(end.odds) + end.of(end_masks)
            evidence += table.take(indices, mode="wrap")
        weights = counts / evidence
        for sums, indices in zip(weight_sums, table_indices):
            np.add.at(sums, indices, weights)
        num_reports += int(counts.sum())
    gradient = sum(
        start.odds.T @ sums.reshape(len(start.odds), -1) @ end.odds
        for (start, end), sums in zip(chunk_pairs, weight_sums)
    )
    return theta * gradient, num_reports


def _build_odds_tables(
    width: int, max_bits: int, odds_ratio: float
) -> list[_OddsTable]:
    tables = []
    for zones in np.array_split(np.arange(width), math.ceil(width / max_bits)):
        is_set = (np.arange(1 << len(zones))[:, None] >> np.arange(len(zones))) & 1
        odds = np.zeros((len(is_set), width))
        odds[:, zones] = np.where(is_set, odds_ratio, 1.0)
        tables.append(_OddsTable(int(zones[0]), odds))
    return tables
