"""Find overlaps between half-open spans ``[start, end)``, merge them and remove them from text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from hushroute.llm.arrays import RaggedArray, lengths_to_offsets, offsets_to_row_indices
from hushroute.llm.corpus import DOC_KEY_COLUMNS
from hushroute.llm.texts import ByteRanges, TextBlock, iter_block_slices

SPAN_ARRAY_TYPE = "array<struct<start: bigint, end: bigint>>"

TextSplitter = Callable[[TextBlock], ByteRanges]


def covered_spans(starts: Column, ends: Column, min_coverage: int = 1) -> Column:
    """Return the sorted maximal spans covered by at least ``min_coverage`` input spans.

    With both arrays sorted, that many spans overlap from start ``i + min_coverage - 1`` to end ``i``.
    """
    overlap_starts = F.slice(sort_array(starts), min_coverage, size(starts))
    overlaps = F.filter(
        zip_with(overlap_starts, sort_array(ends), _span_struct),
        lambda span: span.start < span.end,
    )
    prev_overlaps = concat(array(lit(None)), overlaps)

    def find_gap(span: Column, prev_span: Column) -> Column:
        is_gap = coalesce(span.start > prev_span.end, lit(True))
        return when(is_gap, _span_struct(prev_span.end, span.start))

    gaps = array_compact(zip_with(overlaps, prev_overlaps, find_gap))
    # Bind the gaps in a single-element transform so that they are computed once for both bounds.
    return transform(
        array(gaps),
        lambda gap: zip_with(
            array_compact(gap.end), array_compact(gap.start), _span_struct
        ),
    )[0]


def merge_spans(spans: DataFrame) -> DataFrame:
    """Return one row per document, with the union of its ranges in ``spans``.

    Deduplicating by start first keeps repeated matches from inflating a document's group.
    """
    longest_spans = spans.groupBy(*DOC_KEY_COLUMNS, "start").agg(
        F.max("end").alias("end")
    )
    merged = covered_spans(collect_list("start"), collect_list("end"))
    return longest_spans.groupBy(*DOC_KEY_COLUMNS).agg(
        merged.cast(SPAN_ARRAY_TYPE).alias("spans")
    )


def spans_or_empty(spans: Column) -> Column:
    """Replace null with an empty span array."""
    return coalesce(spans, array().cast(SPAN_ARRAY_TYPE))


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def remove_spans(
    text: Column, spans: Column, splitter: TextSplitter | None = None
) -> Column:
    """Return the text's bytes with sorted, disjoint spans removed. Unchanged texts stay in the JVM.

    Spans index bytes, or the units produced by a ``splitter`` such as ``TextBlock.lines``. A unit
    is removed with its trailing separator, or with its leading one at the end of a text.
    """

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        blocks = iter_block_slices(texts)
        return pa.concat_arrays(
            [
                _remove_block_spans(TextBlock(texts[rows]), span_lists[rows], splitter)
                for rows in blocks
            ]
        )

    text_bytes = text.cast("binary")
    has_spans = size(spans) > 0
    return when(
        has_spans, remove_spans_udf(when(has_spans, text_bytes), spans)
    ).otherwise(text_bytes)


def _remove_block_spans(
    block: TextBlock, span_lists: pa.Array, splitter: TextSplitter | None
) -> pa.Array:
    span_offsets = lengths_to_offsets(
        span_lists.value_lengths().fill_null(0).to_numpy()
    )
    row_idx = offsets_to_row_indices(span_offsets)
    span_starts, span_ends = (
        bound.to_numpy() for bound in span_lists.flatten().flatten()
    )
    if splitter is None:
        starts = block.offsets[row_idx] + span_starts
        ends = block.offsets[row_idx] + span_ends
    else:
        units = splitter(block)
        base = units.offsets[row_idx]
        is_tail = base + span_ends == units.offsets[row_idx + 1]
        tail_starts = np.where(
            span_starts > 0, units.ends[base + span_starts - 1], block.offsets[row_idx]
        )
        starts = np.where(is_tail, tail_starts, units.starts[base + span_starts])
        next_starts = units.starts.take(base + span_ends, mode="clip")
        ends = np.where(is_tail, block.offsets[row_idx + 1] - 1, next_starts)

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    keep_mask[block.offsets[1:] - 1] = False
    offsets = (
        lengths_to_offsets(block.sizes)
        - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return RaggedArray(block.data[keep_mask], offsets).to_binary()


def _span_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
