"""Deduplicate blocks of lines across documents by aligning each document with earlier ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    btrim,
    col,
    count,
    inline,
    lit,
    octet_length,
    split,
    struct,
    transform,
    xxhash64,
)

from hushroute.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64, lengths_to_offsets
from hushroute.llm.corpus import (
    DOC_KEY_COLUMNS,
    Materializer,
    join_doc_results,
    to_keyed_texts,
    scratch_tables,
)
from hushroute.llm.patience import find_shared_blocks
from hushroute.llm.spans import (
    SPAN_ARRAY_TYPE,
    merge_spans,
    spans_or_empty,
    remove_spans,
)
from hushroute.llm.texts import TextBlock
from hushroute.session import checkpoint_table

_RUN_SCHEMA = "doc bigint, version bigint, run bigint, start bigint, end bigint"


def remove_duplicate_lines(
    docs: DataFrame, min_block_bytes: int = 40, max_rare_count: int = 16
) -> DataFrame:
    """Remove blocks of lines from ``text`` that also appear in an earlier document.

    Lines are split on line feeds and compared exactly, as 64-bit hashes. Each document is aligned
    by patience diff with the earliest document containing each of its rare lines, which occur at
    most ``max_rare_count`` times in the corpus. Frequent lines are weak evidence of duplication,
    so they trigger an alignment only if those first seen in one document are enough to form a
    block. This still catches heavily duplicated texts, and candidate pairs never outnumber lines.
    Every aligned or moved block of at least ``min_block_bytes``, excluding whitespace around
    lines, is removed from the later document; shorter matches are treated as coincidental. All
    comparisons use the original texts.

    Short lines may each first appear in a different document than their block does. So the minimal
    multi-line runs that reach ``min_block_bytes`` are also looked up, and removed if an earlier
    document contains them. Overall, a line is removed if and only if it is part of a block that
    appears in any earlier document.

    Adds ``removed_lines``, the removed ranges of zero-based line numbers. No rows are dropped: a
    full duplicate becomes empty, and null and empty texts are unchanged. Texts are never truncated
    for alignment. Null ids sort last, and ties between ids are broken by a hash of the text.
    Duplicate rows count as one document and are not deduplicated against each other. Empty input
    gives empty output. An existing ``removed_lines`` column is overwritten, and other columns pass
    through.
    """

    @arrow_udf(SPAN_ARRAY_TYPE)
    def find_aligned_blocks(
        hashes: pa.Array, weights: pa.Array, earlier: pa.Array
    ) -> pa.Array:
        matches = [
            [
                {"start": start, "end": start + length}
                for start, _, length in find_shared_blocks(lines, earlier_lines)
                if sum(sizes[start : start + length]) >= min_block_bytes
            ]
            for lines, sizes, earlier_lines in zip(
                _iter_lists(hashes), _iter_lists(weights), _iter_lists(earlier)
            )
        ]
        return pa.array(
            matches, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    with scratch_tables(docs.sparkSession) as store:
        hashed_docs = store(_hash_lines(to_keyed_texts(docs)))
        earlier_docs = hashed_docs.select(
            struct(*DOC_KEY_COLUMNS).alias("earliest"), col("hash").alias("theirs")
        )
        blocks = (
            _find_candidate_pairs(hashed_docs, min_block_bytes, max_rare_count, store)
            .join(hashed_docs, DOC_KEY_COLUMNS)
            .join(earlier_docs, "earliest")
            .select(
                *DOC_KEY_COLUMNS,
                inline(find_aligned_blocks("hash", "weight", "theirs")),
            )
        )
        blocks = blocks.unionByName(
            _find_duplicate_runs(hashed_docs, min_block_bytes, store)
        )
        removed = checkpoint_table(
            merge_spans(blocks).withColumnRenamed("spans", "removed_lines")
        )

    spans = col("removed_lines")
    deduped_text = remove_spans(col("text"), spans, TextBlock.lines).cast("string")
    return join_doc_results(docs, removed).withColumns(
        {"text": deduped_text, "removed_lines": spans_or_empty(spans)}
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return per-document arrays of each line's ``hash`` and ``weight`` (trimmed byte length)."""

    def hash_line(line: Column) -> Column:
        weight = octet_length(btrim(line, lit(" \t\v\f\r")))
        return struct(xxhash64(line).alias("hash"), weight.alias("weight"))

    lines = transform(split(col("text").cast("string"), "\n"), hash_line)
    return (
        texts.where(F.length("text") > 0)
        .select(*DOC_KEY_COLUMNS, lines.alias("lines"))
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select(*DOC_KEY_COLUMNS, "lines.hash", "lines.weight")
    )


def _find_candidate_pairs(
    hashed_docs: DataFrame,
    min_block_bytes: int,
    max_rare_count: int,
    store: Materializer,
) -> DataFrame:
    """Return key pairs to align: a document and the ``earliest`` one containing a shared line."""
    lines = hashed_docs.select(
        *DOC_KEY_COLUMNS, inline(arrays_zip("hash", "weight"))
    ).where("weight > 0")
    duplicate_lines = store(
        lines.groupBy("hash")
        .agg(
            count("*").alias("occurrences"),
            F.min(struct(*DOC_KEY_COLUMNS)).alias("earliest"),
        )
        .where(col("occurrences") > 1)
    )
    return (
        lines.join(duplicate_lines, "hash")
        .where(col("earliest") != struct(*DOC_KEY_COLUMNS))
        .groupBy(*DOC_KEY_COLUMNS, "earliest")
        .agg(F.min("occurrences").alias("rarest"), F.sum("weight").alias("evidence"))
        .where((col("rarest") <= max_rare_count) | (col("evidence") >= min_block_bytes))
        .select(*DOC_KEY_COLUMNS, "earliest")
    )


def _find_duplicate_runs(
    hashed_docs: DataFrame, min_block_bytes: int, store: Materializer
) -> DataFrame:
    """Return the spans from ``_find_minimal_runs`` that also appear in an earlier document."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_minimal_runs(batch, min_block_bytes) for batch in batches)

    runs = hashed_docs.mapInArrow(extract_runs, _RUN_SCHEMA)
    duplicate_runs = store(
        runs.groupBy("run")
        .agg(
            count("*").alias("occurrences"),
            F.min(struct(*DOC_KEY_COLUMNS)).alias("earliest"),
        )
        .where(col("occurrences") > 1)
    )
    later_runs = runs.join(duplicate_runs, "run").where(
        col("earliest") != struct(*DOC_KEY_COLUMNS)
    )
    return later_runs.select(*DOC_KEY_COLUMNS, "start", "end")


def _find_minimal_runs(batch: pa.RecordBatch, min_block_bytes: int) -> pa.RecordBatch:
    """Find the shortest runs of at least ``min_block_bytes`` that start or end at each line.

    Every block is a union of such runs. Single-line runs are skipped because the alignment always
    finds them in the earliest document containing the line.
    """
    hashes = RaggedArray.from_arrow(batch["hash"])
    byte_offsets = lengths_to_offsets(RaggedArray.from_arrow(batch["weight"]).values)
    lines = np.arange(len(hashes.values))
    forward_ends = np.searchsorted(byte_offsets, byte_offsets[:-1] + min_block_bytes)
    backward_starts = (
        np.searchsorted(byte_offsets, byte_offsets[1:] - min_block_bytes, "right") - 1
    )
    backward_only = lines[forward_ends.take(backward_starts, mode="clip") != lines + 1]

    row = hashes.owners()[np.append(lines, backward_only)]
    start = np.append(lines, backward_starts[backward_only])
    end = np.append(forward_ends, backward_only + 1)
    is_valid = (
        (start >= hashes.offsets[row])
        & (end <= hashes.offsets[row + 1])
        & (end - start > 1)
    )
    row, start, end = row[is_valid], start[is_valid], end[is_valid]
    key_cols = {name: batch[name].take(row) for name in DOC_KEY_COLUMNS}
    run_hash = _hash_ranges(hashes.values.view(np.uint64), start, end).view(np.int64)
    base = hashes.offsets[row]
    return pa.record_batch(
        {**key_cols, "run": run_hash, "start": start - base, "end": end - base}
    )


def _hash_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute polynomial range hashes from prefix sums, so long runs of blank lines add no cost."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
    powers, inverses = (
        np.cumprod(np.full(len(values), base)) for base in (GOLDEN_RATIO_64, inverse)
    )
    sums = np.append(np.uint64(0), np.cumsum(values * powers))
    return mix64((sums[ends] - sums[starts]) * inverses[starts]) + (
        ends - starts
    ).astype(np.uint64)


def _iter_lists(column: pa.Array) -> Iterator[list[int]]:
    values, offsets = RaggedArray.from_arrow(column)
    return (values[start:end].tolist() for start, end in zip(offsets, offsets[1:]))
