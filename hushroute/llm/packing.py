"""Pack documents into training sequences by best fit, repacking partitions above a lower bound."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hushroute.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from hushroute.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from hushroute.llm.corpus import scratch_tables, unique_column_name
from hushroute.llm.tokens import encode_batches, broadcast_encoder
from hushroute.session import checkpoint_table

PLACEMENT_COLUMNS = [
    "sequence_id",
    "offset",
    "partition",
    "partition_bins",
    "partition_bound",
]

_PACKED_COLUMNS = ["item", "length", *PLACEMENT_COLUMNS]


def tokenize_and_split(
    docs: DataFrame, vocabulary: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    32-bit integers). Only a document's first piece can be shorter than ``capacity``. A null or
    empty text produces one piece containing only ``end_id``. Every row is processed, including
    duplicate rows and rows with null ids. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary, end_id)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids in encode_batches(batches, encoder):
            piece_counts = -(-ids.lengths // capacity)
            row_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            ends = (
                ids.lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": RaggedArray(
                        ids.values, lengths_to_offsets(ends - starts)
                    ).to_binary(),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    return texts.mapInArrow(
        split_into_pieces,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = 32_768,
    repack_rounds: int = 2,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row. ``length`` must be 1 to ``capacity``.

    Rows are hashed into partitions of about ``partition_size`` and packed by best-fit decreasing.
    A partition whose ``partition_bins`` equals its ``partition_bound`` is provably optimal and is
    not repacked. The others are merged in pairs and their unfilled sequences are repacked, keeping
    the result only if it uses fewer sequences. Each pair is then checked against the lower bound
    as a single ``partition``. This runs ``repack_rounds`` times, so a task never holds much more
    than ``partition_size * 2**repack_rounds`` lengths; no other column is used for packing.

    Duplicate rows are packed separately, and ties are broken by input order. A null or
    out-of-range length raises an error. Empty input gives empty output. Other columns pass
    through, but any existing ``PLACEMENT_COLUMNS`` are overwritten.
    """
    item_col = unique_column_name(pieces, "item")
    indexed_pieces = checkpoint_table(
        pieces.drop(*PLACEMENT_COLUMNS).withColumn(
            item_col, monotonically_increasing_id()
        )
    )
    with scratch_tables(pieces.sparkSession) as store:
        items = store(
            indexed_pieces.select(
                col(item_col).alias("item"), col("length").cast("long")
            )
        )
        num_partitions = max(1, -(-items.count() // partition_size))
        # Start with each piece in its own sequence.
        pending = items.withColumns(
            {
                "sequence_id": col("item"),
                "offset": lit(0).cast("long"),
                "partition": pmod(xxhash64("item"), lit(num_partitions)),
            }
        )
        exceeds_bound = col("partition_bins") > col("partition_bound")
        optimal_packings = []
        for _ in range(repack_rounds):
            packed = store(_repack_unfilled_sequences(pending, capacity))
            optimal_packings.append(packed.where(~exceeds_bound))
            pending = _merge_partition_pairs(packed.where(exceeds_bound))
        placements = checkpoint_table(
            reduce(
                DataFrame.union,
                optimal_packings,
                _repack_unfilled_sequences(pending, capacity),
            )
        )
    return indexed_pieces.join(
        placements.select(col("item").alias(item_col), *PLACEMENT_COLUMNS), item_col
    ).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _merge_partition_pairs(placements: DataFrame) -> DataFrame:
    """Merge every second partition into the preceding one."""
    bucket_window = Window.partitionBy(shiftright("partition", 16)).orderBy("partition")
    is_second = row_number().over(bucket_window) % 2 == 0
    target_partition = when(is_second, lag("partition").over(bucket_window)).otherwise(
        col("partition")
    )
    partition_mapping = (
        placements.select("partition").distinct().withColumn("host", target_partition)
    )
    return placements.join(partition_mapping, "partition").withColumn(
        "partition", col("host")
    )


def _repack_unfilled_sequences(placements: DataFrame, capacity: int) -> DataFrame:
    """Repack each partition's unfilled sequences and record its bin count and lower bound."""

    def repack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        item_ids, lengths, sequence_ids, offsets = (
            table[name].fill_null(0).to_numpy().copy() for name in _PACKED_COLUMNS[:4]
        )
        if not 1 <= lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"every length must lie between 1 and {capacity}")
        _, sequence_idx = np.unique(sequence_ids, return_inverse=True)
        is_unfilled = np.bincount(sequence_idx, lengths) < capacity
        repack_idx = np.flatnonzero(is_unfilled[sequence_idx])
        bins, bin_offsets = best_fit_decreasing(lengths[repack_idx], capacity)
        first_item_idx = np.flatnonzero(bin_offsets == 0)
        if len(first_item_idx) < is_unfilled.sum():
            # Use the first item's id as the sequence id, so ids are unique across partitions.
            new_sequence_ids = item_ids[
                repack_idx[first_item_idx[np.argsort(bins[first_item_idx])]]
            ]
            sequence_ids[repack_idx], offsets[repack_idx] = (
                new_sequence_ids[bins],
                bin_offsets,
            )
        bin_count = np.full(len(item_ids), (offsets == 0).sum())
        lower_bound = np.full(len(item_ids), bin_count_lower_bound(lengths, capacity))
        return pa.table(
            [
                item_ids,
                lengths,
                sequence_ids,
                offsets,
                table["partition"],
                bin_count,
                lower_bound,
            ],
            _PACKED_COLUMNS,
        )

    schema = ", ".join(f"{name} bigint" for name in _PACKED_COLUMNS)
    return (
        placements.select(_PACKED_COLUMNS[:5])
        .groupBy("partition")
        .applyInArrow(repack_partition, schema)
    )
