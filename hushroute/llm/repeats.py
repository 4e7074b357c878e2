"""Remove long duplicate substrings, found by merging per-shard Burrows-Wheeler transforms (BWTs).

The BWT of a whole corpus does not fit in one task, so the corpus is first partitioned such that
identical windows (substrings of the minimum length) land in the same bucket:

1. A window's anchor is the minimum hash of its fixed-length substrings. Identical windows have
   the same anchor, and adjacent windows usually do too.
2. Windows whose anchor occurs only once cannot be duplicates and are filtered out. The rest are
   routed to the bucket of one text region containing their anchor, so duplicates are shuffled as
   long segments. Identical segments are deduplicated and counted.
3. A very frequent anchor would skew its bucket. Its distinct segments are repartitioned by longer
   anchors, and finally by the whole window, which eliminates the skew.

Anchors are used only for partitioning. Duplicates are confirmed by comparing bytes: the BWTs of a
bucket's shards are computed separately and merged, and an interval of suffixes whose longest
common prefix (LCP) reaches the minimum length is a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    inline,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from hushroute.llm import bwt
from hushroute.llm.arrays import (
    RaggedArray,
    as_ragged_bytes,
    count_by_row,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_start_mask,
    sliding_min,
)
from hushroute.llm.corpus import (
    DOC_KEY_COLUMNS,
    Materializer,
    join_doc_results,
    to_keyed_texts,
    scratch_tables,
)
from hushroute.llm.spans import covered_spans, merge_spans, spans_or_empty, remove_spans
from hushroute.llm.texts import TextBlock, iter_block_slices
from hushroute.session import checkpoint_table

_DENSE_REGION_BYTES = 96
_SPAN_SCHEMA = "doc bigint, version bigint, start bigint, end bigint"
_SHARD_SCHEMA = (
    "bucket bigint, last binary, sampled_rows array<int>, "
    "doc array<bigint>, version array<bigint>, copies array<bigint>, size array<bigint>"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. These do not affect the result."""

    bucket_bytes: int = 1 << 19
    shards_per_bucket: int = 4
    region_bytes: int = 1 << 13
    max_holders: int = 64


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Texts are compared in full as UTF-8, without normalization. All occurrences are removed,
    including the first and any that overlap within a document; substrings never cross documents.
    Adds ``repeats``, the maximal removed byte ranges, and ``kept_bytes``, which may begin or end
    in the middle of a character.

    Null text is treated as empty. Duplicate rows match each other. Null or duplicate IDs do not
    affect the result. Empty input gives empty output. Other columns pass through, but existing
    columns with the same names as the added ones are overwritten.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    anchor_lengths = sorted(
        {min_bytes - min_bytes // 2, min_bytes - min_bytes // 16, min_bytes}
    )
    texts = to_keyed_texts(docs).withColumn("copies", lit(1).cast("long"))
    with scratch_tables(docs.sparkSession) as materialize:
        duplicate_spans = _find_duplicate_spans(
            texts, min_bytes, anchor_lengths, sharding, materialize
        )
        repeats = checkpoint_table(
            merge_spans(duplicate_spans).withColumnRenamed("spans", "repeats")
        )
    kept_bytes = coalesce(remove_spans(col("text"), col("repeats")), lit(b""))
    return join_doc_results(docs, repeats).withColumns(
        {"repeats": spans_or_empty(col("repeats")), "kept_bytes": kept_bytes}
    )


def _find_duplicate_spans(
    texts: DataFrame,
    min_bytes: int,
    anchor_lengths: Sequence[int],
    sharding: ShardingConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return the duplicate byte ranges of keyed texts, counting each text ``copies`` times."""
    segments = materialize(
        _extract_candidate_segments(
            texts, min_bytes, anchor_lengths[0], sharding, materialize
        )
    )
    bytes_by_skew = dict(segments.groupBy("crowded").agg(F.sum("size")).collect())
    distinct_segments = (
        segments.groupBy("crowded", "route", "text")
        .agg(F.sum("copies").alias("copies"))
        .withColumns(dict(zip(DOC_KEY_COLUMNS, _content_key())))
    )
    num_buckets = 1 + bytes_by_skew.get(False, 0) // sharding.bucket_bytes
    spans = _merge_buckets(
        distinct_segments.where(~col("crowded")), min_bytes, num_buckets, sharding
    )
    if True in bytes_by_skew:
        skewed = materialize(
            distinct_segments.where("crowded").select(
                *DOC_KEY_COLUMNS, "text", "copies"
            )
        )
        # Periodic text has a single anchor throughout. Short segments of it can be deduplicated.
        fine_sharding = replace(
            sharding, region_bytes=min(sharding.region_bytes, _DENSE_REGION_BYTES)
        )
        spans = spans.union(
            _find_duplicate_spans(
                skewed, min_bytes, anchor_lengths[1:], fine_sharding, materialize
            )
        )

    segment_spans = materialize(
        merge_spans(spans).select(struct(*DOC_KEY_COLUMNS).alias("content"), "spans")
    )
    doc_spans = segments.join(segment_spans, "content").select(
        *DOC_KEY_COLUMNS, "offset", inline("spans")
    )
    return doc_spans.select(
        *DOC_KEY_COLUMNS, *((col("offset") + col(c)).alias(c) for c in ("start", "end"))
    )


def _content_key() -> list[Column]:
    """Return two content hashes that serve as a segment's document key."""
    return [xxhash64(lit(name), "text").alias(name) for name in DOC_KEY_COLUMNS]


def _extract_candidate_segments(
    texts: DataFrame,
    min_bytes: int,
    anchor_length: int,
    sharding: ShardingConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return ``text`` and ``offset`` per run of windows with repeated anchors and one ``route``."""

    def iter_anchor_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_block_slices(batch["text"]):
                yield _find_anchor_runs(
                    batch[rows], min_bytes, anchor_length, sharding.region_bytes
                )

    texts = texts.where(length("text") >= min_bytes)
    runs = materialize(
        texts.mapInArrow(
            iter_anchor_runs, f"{_SPAN_SCHEMA}, anchor bigint, recurs boolean"
        )
    )
    region = xxhash64(*DOC_KEY_COLUMNS, floor(col("start") / sharding.region_bytes))
    is_skewed = (col("holders") > sharding.max_holders) & lit(anchor_length < min_bytes)
    routes = materialize(
        runs.groupBy("anchor")
        .agg(
            count("*").alias("holders"),
            bool_or("recurs").alias("recurs"),
            F.min(region).alias("region"),
        )
        .where((col("holders") > 1) | col("recurs"))
        .select(
            "anchor",
            is_skewed.alias("crowded"),
            when(is_skewed, col("anchor")).otherwise(col("region")).alias("route"),
        )
    )
    # Merge adjacent runs with the same route, but keep runs with skewed anchors short.
    merged_runs = (
        runs.join(routes, "anchor")
        .groupBy(
            *DOC_KEY_COLUMNS, "crowded", "route", when(col("crowded"), col("start"))
        )
        .agg(covered_spans(collect_set("start"), collect_set("end")).alias("runs"))
        .select(*DOC_KEY_COLUMNS, "crowded", "route", inline("runs"))
    )
    size = (col("end") - col("start") + min_bytes - 1).cast("int")
    return (
        texts.join(merged_runs, DOC_KEY_COLUMNS)
        .withColumn("text", substring("text", (col("start") + 1).cast("int"), size))
        .withColumns(
            {"offset": col("start"), "size": size, "content": struct(*_content_key())}
        )
        .drop("start", "end")
    )


def _find_anchor_runs(
    texts: pa.RecordBatch, min_bytes: int, anchor_length: int, max_run_length: int
) -> pa.RecordBatch:
    """Find same-anchor runs of up to ``max_run_length`` window starts, flagging known repeats."""
    block = TextBlock(texts["text"])
    hashes = block.rolling_hashes(anchor_length)
    anchors = sliding_min(hashes, min_bytes - anchor_length + 1)
    start_limits = block.offsets[1:] - min_bytes

    is_boundary = run_start_mask(anchors)
    is_boundary[block.offsets[:-1]] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    # If the anchor is unchanged after sliding out of the window, it must have a second occurrence.
    anchor_persists = (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_boundary[1:]
    is_repeated = count_by_row(anchor_persists, boundaries) > 0

    rows = np.searchsorted(block.offsets, boundaries[:-1], "right") - 1
    chunk_counts = np.where(
        boundaries[:-1] < start_limits[rows],
        -(-np.diff(boundaries) // max_run_length),
        0,
    )
    run_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    row_idx = rows[run_idx]
    starts = boundaries[run_idx] + max_run_length * concat_ranges(0, chunk_counts)
    return pa.record_batch(
        {
            **{name: texts[name].take(row_idx) for name in DOC_KEY_COLUMNS},
            "start": starts - block.offsets[row_idx],
            "end": np.minimum(starts + max_run_length, boundaries[run_idx + 1])
            - block.offsets[row_idx],
            "anchor": anchors[starts].view(np.int64),
            "recurs": is_repeated[run_idx] | (texts["copies"].to_numpy()[row_idx] > 1),
        }
    )


def _merge_buckets(
    segments: DataFrame, min_bytes: int, num_buckets: int, sharding: ShardingConfig
) -> DataFrame:
    return (
        segments.select(
            *DOC_KEY_COLUMNS,
            "text",
            "copies",
            pmod(xxhash64("route"), lit(num_buckets)).alias("bucket"),
            pmod("doc", lit(sharding.shards_per_bucket)).alias("shard"),
        )
        .groupBy("bucket", "shard")
        .applyInArrow(_compute_shard_bwt, _SHARD_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda shards: _find_duplicate_intervals(shards, min_bytes), _SPAN_SCHEMA
        )
    )


def _compute_shard_bwt(segments: pa.Table) -> pa.Table:
    text_bytes = as_ragged_bytes(segments["text"].combine_chunks())
    last_column, sampled_rows = bwt.compute_bwt(text_bytes.values)
    return pa.table(
        {
            "bucket": segments["bucket"][:1],
            "last": [last_column.tobytes()],
            "sampled_rows": [sampled_rows],
            **{
                name: [segments[name].to_numpy()]
                for name in (*DOC_KEY_COLUMNS, "copies")
            },
            "size": [text_bytes.lengths],
        }
    )


def _find_duplicate_intervals(shards: pa.Table, min_bytes: int) -> pa.Table:
    bwt_shards = [
        bwt.BwtShard(
            np.frombuffer(last_column.as_buffer(), np.uint8),
            sampled_rows.values.to_numpy(),
        )
        for last_column, sampled_rows in zip(shards["last"], shards["sampled_rows"])
    ]
    positions, lcp = bwt.merge_bwt_shards(bwt_shards, min_bytes)

    # Weight each suffix by its segment's copy count, or zero if its window overruns the segment.
    sizes = RaggedArray.from_arrow(shards["size"])
    copies = RaggedArray.from_arrow(shards["copies"])
    segment_offsets = lengths_to_offsets(sizes.values)[:-1] + sizes.owners()
    window_counts = sizes.values - min_bytes + 1
    weights = np.zeros(len(positions), np.int64)
    weights[concat_ranges(segment_offsets, window_counts)] = np.repeat(
        copies.values, window_counts
    )
    weights = weights[positions]

    interval_ids = np.cumsum(lcp < min_bytes)
    duplicate_starts = np.sort(
        positions[
            (weights > 0) & (np.bincount(interval_ids, weights) > 1)[interval_ids]
        ]
    )
    run_bounds = run_offsets(duplicate_starts - np.arange(len(duplicate_starts)))
    first_starts = duplicate_starts[run_bounds[:-1]]
    last_starts = duplicate_starts[run_bounds[1:] - 1]
    segment_idx = np.searchsorted(segment_offsets, first_starts, "right") - 1
    return pa.table(
        {
            **{
                name: RaggedArray.from_arrow(shards[name]).values[segment_idx]
                for name in DOC_KEY_COLUMNS
            },
            "start": first_starts - segment_offsets[segment_idx],
            "end": last_starts + min_bytes - segment_offsets[segment_idx],
        }
    )
