"""Pack histograms of noisy pairs into bit matrices for per-task matrix multiplication.

A pair of 25-zone bit strings and its count take 15 bytes in a block, versus about 100 as a row,
and load into NumPy without parsing. This matters for model fitting, which scans the data about a
hundred times.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from pyspark.sql.types import StructType

from hushroute.operators.reports import NOISY_PAIR_COLUMNS, RATE_COLUMNS

WIDTH_COLUMNS = ("start_width", "end_width")
BLOCK_PAIRS = 131_072

_PAYLOAD_SCHEMA = "pairs bigint, bits binary, counts binary"

# Number of pairs unpacked to floats at a time, small enough to fit in the CPU cache.
_PAIRS_PER_SLICE = 1024
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    bool
)


@dataclass(frozen=True)
class PairBlock:
    """A bit-packed block of noisy pairs that share the same widths, ``p`` and ``q``.

    Each pair is a column. ``bits`` has one row per start position followed by one row per end
    position, packed eight pairs per byte. ``counts`` has one row per count column.
    """

    p: float
    q: float
    start_width: int
    bits: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> PairBlock:
        """Build a block from a ``pack_histogram`` row without copying its buffers."""
        total_width = row["start_width"] + row["end_width"]
        bits = np.frombuffer(row["bits"], np.uint8).reshape(total_width, -1)
        counts = np.frombuffer(row["counts"], np.int64).reshape(-1, row["pairs"])
        return cls(row["p"], row["q"], row["start_width"], bits, counts)

    @property
    def shape(self) -> tuple[int, int]:
        """The number of start zones and of end zones."""
        return self.start_width, len(self.bits) - self.start_width

    def unpacked(self) -> np.ndarray:
        """Return the bit matrix unpacked to one byte per bit."""
        return np.unpackbits(self.bits, axis=1, count=self.counts.shape[1])

    def slices(
        self, set_value: float, unset_value: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (start matrix, end matrix, counts) per slice, mapping bits to the given values."""
        byte_to_values = np.where(_BYTE_TO_BITS, float(set_value), float(unset_value))
        for offset in range(0, self.counts.shape[1], _PAIRS_PER_SLICE):
            counts = self.counts[:, offset : offset + _PAIRS_PER_SLICE]
            packed = self.bits[:, offset // 8 : (offset + _PAIRS_PER_SLICE) // 8]
            values = byte_to_values.take(packed, axis=0).reshape(len(packed), -1)
            values = values[:, : counts.shape[1]]
            yield values[: self.start_width], values[self.start_width :], counts


def merge_blocks(blocks: Iterable[PairBlock]) -> list[PairBlock]:
    """Concatenate blocks of equal width into one block per ``(p, q)``."""
    blocks_by_rates: dict[tuple[float, float], list[PairBlock]] = {}
    for block in blocks:
        blocks_by_rates.setdefault((block.p, block.q), []).append(block)
    merged = []
    for group in blocks_by_rates.values():
        bits = np.packbits(np.hstack([part.unpacked() for part in group]), axis=1)
        counts = np.hstack([part.counts for part in group])
        merged.append(replace(group[0], bits=bits, counts=counts))
    return merged


def pack_histogram(
    histogram: DataFrame,
    group_cols: Sequence[str],
    counts: Sequence[str] = ("reports",),
) -> DataFrame:
    """Pack valid pairs into rows of at most ``BLOCK_PAIRS`` pairs, without a shuffle.

    All pairs in an output row share the same ``group_cols`` values, ``p``, ``q`` and widths.
    """
    keys = [*group_cols, *RATE_COLUMNS, *WIDTH_COLUMNS]
    pairs = histogram.select(
        *group_cols,
        *RATE_COLUMNS,
        *[
            octet_length(bits_col).alias(width_col)
            for bits_col, width_col in zip(NOISY_PAIR_COLUMNS, WIDTH_COLUMNS)
        ],
        *NOISY_PAIR_COLUMNS,
        *[col(count_col).cast("long") for count_col in counts],
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_to_tables(batches, BLOCK_PAIRS):
            yield from _pack_table(table, keys, counts).to_batches()

    schema = StructType(
        [*pairs.select(*keys).schema, *StructType.fromDDL(_PAYLOAD_SCHEMA)]
    )
    return pairs.mapInArrow(pack_partition, schema.toNullable())


def to_bit_matrix(bit_strings: pa.Array) -> np.ndarray:
    """Convert equal-width bit strings to a 0/1 matrix with one row per string."""
    width = len(bit_strings[0].as_py())
    fixed_binary = bit_strings.cast(pa.binary(width))
    ascii_codes = np.frombuffer(
        fixed_binary.buffers()[1],
        np.uint8,
        len(fixed_binary) * width,
        fixed_binary.offset * width,
    )
    return ascii_codes.reshape(len(fixed_binary), width) - ord("0")


def _rebatch_to_tables(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables of ``size`` rows. The last table may be smaller."""
    buffered = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffered = table if buffered is None else pa.concat_tables([buffered, table])
        while buffered.num_rows >= size:
            yield buffered.slice(0, size)
            buffered = buffered.slice(size)
    if buffered is not None and buffered.num_rows:
        yield buffered


def _pack_table(
    table: pa.Table, keys: Sequence[str], counts: Sequence[str]
) -> pa.Table:
    aggregations = [(column, "list") for column in (*NOISY_PAIR_COLUMNS, *counts)]
    groups = table.group_by(keys, use_threads=False).aggregate(aggregations)
    payload: dict[str, list] = {"pairs": [], "bits": [], "counts": []}
    for index in range(groups.num_rows):
        bits = np.hstack(
            [
                to_bit_matrix(groups[f"{bits_col}_list"][index].values)
                for bits_col in NOISY_PAIR_COLUMNS
            ]
        )
        count_matrix = np.array(
            [
                groups[f"{count_col}_list"][index].values.to_numpy()
                for count_col in counts
            ]
        )
        payload["pairs"].append(len(bits))
        payload["bits"].append(np.packbits(bits.T, axis=1).tobytes())
        payload["counts"].append(count_matrix.tobytes())
    return pa.table({**{key: groups[key] for key in keys}, **payload})
