"""Find near-duplicate passages across documents and remove all but the first occurrence.

1. Sketch each text's shingles as compact windows, using several hash functions.
2. Filter out windows whose signature occurs nowhere else.
3. Deduplicate windows by content, keeping the one in the earliest document as the original.
4. Pair up originals that share a signature, in tiles of bounded size.
5. Within each tile, compare all pairs of subsequences by exact Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from hushroute.llm import sieve
from hushroute.llm.arrays import (
    RaggedArray,
    as_ragged_bytes,
    lengths_to_offsets,
    run_offsets,
    run_start_mask,
)
from hushroute.llm.compact_windows import CompactWindows, build_compact_windows
from hushroute.llm.corpus import (
    DOC_KEY_COLUMNS,
    Materializer,
    join_doc_results,
    to_keyed_texts,
    scratch_tables,
)
from hushroute.llm.similar_runs import mark_similar_shingles, coverage_counts
from hushroute.llm.spans import covered_spans, merge_spans, spans_or_empty, remove_spans
from hushroute.llm.texts import (
    BYTES_PER_WORD,
    TextBlock,
    iter_block_slices,
    hash_word_shingles,
)
from hushroute.session import checkpoint_table

# A pair of subsequences has few shingles, so 32-bit hashes are enough to distinguish them.
_SHINGLE_DTYPE = np.dtype("<u4")
_SKETCH_SCHEMA = (
    "doc bigint, version bigint, shingles binary, "
    "windows array<struct<signature: bigint, content: bigint, start: int, end: int>>"
)
_PASSAGE_SCHEMA = (
    "doc bigint, version bigint, start bigint, end bigint, is_later boolean"
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Similarity thresholds and search settings for near-duplicate passage detection.

    Two runs of ``min_words`` words match if their ASCII-lowercased shingle sets have at least
    ``percent`` Jaccard similarity. They are compared if ``votes`` of ``hashes`` min-hashes agree.
    With the defaults, exact duplicates are always compared, and pairs at the threshold are
    compared 99.9% of the time. A signature's distinct windows are split into groups of about
    ``group_size``, and every pair of groups is compared. This bounds task memory without
    affecting the result.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 8
    votes: int = 3
    group_size: int = 1024

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.votes <= self.hashes
            and 1 <= self.percent <= 100
        ):
            raise ValueError(f"impossible settings: {self}")

    @property
    def length(self) -> int:
        """The number of shingles in ``min_words`` words."""
        return self.min_words - self.shingle_words + 1


def remove_duplicate_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages from ``text`` that have a near-duplicate in an earlier document.

    Adds two columns of zero-based word spans: ``shared_passages`` match a passage in any other
    document, and ``removed_passages`` match one in an earlier document. A passage starts and ends
    with a shingle common to both documents and is at least ``min_words`` long. Matching always
    uses the full, unmodified input texts.

    No rows are dropped: a fully duplicated text becomes empty, and null, empty and short texts are
    unchanged. Null ids sort last, and ties between ids are broken by a hash of the text. Duplicate
    rows count as one document and are not matched against each other. Empty input gives empty
    output. Other columns pass through, but the added columns overwrite any with the same name.
    """

    def merge_and_filter_spans(spans: DataFrame, output_col: str) -> DataFrame:
        long_spans = F.filter(
            "spans", lambda span: span.end - span.start >= config.min_words
        )
        return merge_spans(spans).select(*DOC_KEY_COLUMNS, long_spans.alias(output_col))

    with scratch_tables(docs.sparkSession) as store:
        # The tiles need the most space, so drop the staging tables before building them.
        with scratch_tables(docs.sparkSession) as staging_store:
            sketches = staging_store(
                _build_candidate_sketches(to_keyed_texts(docs), config, staging_store)
            )
            doc_windows = staging_store(
                _deduplicate_windows(
                    sketches.select(*DOC_KEY_COLUMNS, inline("windows")),
                    config,
                    staging_store,
                )
            )
            doc_windows = store(_with_shingles(doc_windows, sketches))
        matches = store(_verify(_assign_tiles(doc_windows, config), config))
        matches = matches.unionByName(_exact_duplicate_passages(doc_windows))
        removed_passages = merge_and_filter_spans(
            matches.where("is_later"), "removed_passages"
        )
        doc_passages = checkpoint_table(
            merge_and_filter_spans(matches, "shared_passages").join(
                removed_passages, DOC_KEY_COLUMNS, "left"
            )
        )

    deduplicated_text = remove_spans(
        col("text"), col("removed_passages"), TextBlock.words
    )
    span_columns = {
        name: spans_or_empty(col(name))
        for name in ("shared_passages", "removed_passages")
    }
    return join_doc_results(docs, doc_passages).withColumns(
        {"text": deduplicated_text.cast("string"), **span_columns}
    )


def _sketch_texts(
    texts: pa.Array, config: PassageSearchConfig
) -> tuple[RaggedArray, CompactWindows]:
    block = TextBlock(texts, lower_ascii=True)
    shingles, _ = hash_word_shingles(block.hashes(block.words()), config.shingle_words)
    return shingles, build_compact_windows(shingles, config.length, config.hashes)


def _group_signatures_by_text(windows: CompactWindows, texts: int) -> RaggedArray:
    return RaggedArray(
        windows.signature, np.searchsorted(windows.text, range(texts + 1))
    )


def _build_candidate_sketches(
    texts: DataFrame, config: PassageSearchConfig, store: Materializer
) -> DataFrame:
    """Return ``shingles`` and shared ``windows`` for documents where enough such windows overlap."""

    def compute_signatures(text_array: pa.Array) -> RaggedArray:
        return _group_signatures_by_text(
            _sketch_texts(text_array, config)[1], len(text_array)
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_block_slices(batch["text"]):
                yield _extract_shared_windows(batch[row_slice], config)

    bytes_per_window = BYTES_PER_WORD * (config.length + 1) / (2 * config.hashes)
    tags = sieve.find_shared_tags(texts, compute_signatures, bytes_per_window)
    candidate_tags = store(tags.where(size("tags") >= config.votes))
    candidates = texts.withColumn("owner", sieve.owner()).join(candidate_tags, "owner")
    return candidates.mapInArrow(sketch_batches, _SKETCH_SCHEMA).dropDuplicates(
        DOC_KEY_COLUMNS
    )


def _extract_shared_windows(
    texts: pa.RecordBatch, config: PassageSearchConfig
) -> pa.RecordBatch:
    shingles, windows = _sketch_texts(texts["text"], config)
    shared_idx = np.flatnonzero(
        sieve.is_shared(_group_signatures_by_text(windows, len(texts)), texts["tags"])
    )

    text_offsets = shingles.offsets[windows.text[shared_idx]]
    starts = text_offsets + windows.start[shared_idx]
    ends = text_offsets + windows.end[shared_idx]
    covered_cumsum = lengths_to_offsets(
        coverage_counts(starts, ends, len(shingles.values)) >= config.votes
    )
    candidate_idx = shared_idx[covered_cumsum[ends] > covered_cumsum[starts]]

    offsets = np.searchsorted(windows.text[candidate_idx], range(len(texts) + 1))
    windows = CompactWindows(*(column[candidate_idx] for column in windows))
    hashes = windows.signature, _hash_window_contents(windows, shingles, config.length)
    window_structs = pa.StructArray.from_arrays(
        [column.view(np.int64) for column in hashes]
        + [column.astype(np.int32) for column in (windows.start, windows.end)],
        ["signature", "content", "start", "end"],
    )
    sketches = {
        **{name: texts[name] for name in DOC_KEY_COLUMNS},
        "shingles": RaggedArray(
            shingles.values.astype(_SHINGLE_DTYPE), shingles.offsets
        ).to_binary(),
        "windows": pa.ListArray.from_arrays(offsets, window_structs),
    }
    return pa.record_batch(sketches).filter(np.diff(offsets) > 0)


def _hash_window_contents(
    windows: CompactWindows, shingles: RaggedArray, length: int
) -> np.ndarray:
    """Hash each window's signature together with all the subsequences it contains."""
    subsequence_hashes, _ = hash_word_shingles(shingles, length)
    prefix_sums = np.append(np.uint64(0), np.cumsum(subsequence_hashes.values))
    text_offsets = subsequence_hashes.offsets[windows.text]
    return (
        windows.signature
        + prefix_sums[text_offsets + windows.end]
        - prefix_sums[text_offsets + windows.start]
    )


def _deduplicate_windows(
    windows: DataFrame, config: PassageSearchConfig, store: Materializer
) -> DataFrame:
    """Deduplicate windows by content hash and aggregate the results per document.

    ``originals`` lists the first-occurrence windows that still need comparing with others of the
    same signature. ``repeated`` lists the word spans covered by a window that also occurs in
    another document, and ``taken`` those covered by one that occurs in an earlier document.
    """
    # A repetitive passage can produce an arbitrarily long window, so weight windows by length.
    weight = ceil((col("end") - col("start")) / config.length)
    distinct_windows = store(
        windows.groupBy("content").agg(
            F.min("signature").alias("signature"),
            F.min(struct(*DOC_KEY_COLUMNS)).alias("earliest"),
            (F.min(sieve.owner()) != F.max(sieve.owner())).alias("is_copied"),
            F.max(weight).alias("weight"),
        )
    )
    num_groups = least(ceil(F.sum("weight") / config.group_size), count("*"))
    candidate_signatures = store(
        distinct_windows.groupBy("signature")
        .agg(num_groups.alias("groups"), count("*").alias("contents"))
        .where(col("contents") > 1)
        .drop("contents")
    )
    is_copied = col("is_copied")
    is_candidate = col("groups").isNotNull()
    matched_windows = distinct_windows.join(
        candidate_signatures, "signature", "left"
    ).where(is_copied | is_candidate)

    def collect_word_spans(condition: Column) -> Column:
        bounds = col("start"), col("end") + config.min_words - 1
        return covered_spans(
            *(collect_list(when(condition, bound)) for bound in bounds)
        )

    is_original = col("earliest") == struct(*DOC_KEY_COLUMNS)
    window_struct = struct("signature", "groups", "is_copied", "start", "end")
    return (
        windows.drop("signature")
        .join(matched_windows, "content")
        .select(
            *DOC_KEY_COLUMNS,
            "start",
            "end",
            "is_copied",
            (~is_original).alias("is_later"),
            when(is_original & is_candidate, window_struct).alias("original"),
        )
        .repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            collect_list("original").alias("originals"),
            collect_word_spans(is_copied).alias("repeated"),
            collect_word_spans(col("is_later")).alias("taken"),
        )
    )


def _with_shingles(doc_windows: DataFrame, sketches: DataFrame) -> DataFrame:
    candidate_shingles = when(size("originals") > 0, col("shingles"))
    return doc_windows.join(
        sketches.select(*DOC_KEY_COLUMNS, "shingles"), DOC_KEY_COLUMNS
    ).withColumn("shingles", candidate_shingles)


def _exact_duplicate_passages(doc_windows: DataFrame) -> DataFrame:
    later_occurrences = doc_windows.select(
        *DOC_KEY_COLUMNS, inline("taken"), lit(True).alias("is_later")
    )
    return later_occurrences.union(
        doc_windows.select(*DOC_KEY_COLUMNS, inline("repeated"), lit(False))
    )


def _assign_tiles(doc_windows: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Replicate each original window and its shingles to every ``tile`` (group pair) it is in."""

    def with_excerpt(window: Column) -> Column:
        num_shingles = window.end - window.start + config.length - 1
        itemsize = _SHINGLE_DTYPE.itemsize
        excerpt = substring(
            "shingles", window.start * itemsize + 1, num_shingles * itemsize
        )
        return window.withField("excerpt", excerpt)

    num_groups = col("groups")
    group = pmod(xxhash64(*DOC_KEY_COLUMNS, "start"), num_groups)
    other_group = (group + col("step")) % num_groups
    tile_id = xxhash64(
        "signature", least(group, other_group), greatest(group, other_group)
    )
    return (
        doc_windows.select(
            *DOC_KEY_COLUMNS, inline(transform("originals", with_excerpt))
        )
        .withColumn("step", explode(sequence(lit(1), greatest(num_groups - 1, lit(1)))))
        .select(
            tile_id.alias("tile"), *DOC_KEY_COLUMNS, "start", "is_copied", "excerpt"
        )
    )


def _verify(tiles: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return the word spans that match a passage of another document in the same tile."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in _rebatch_by_tile(batches):
            yield from _find_similar_passages(windows, config)

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", *DOC_KEY_COLUMNS
    )
    return sorted_tiles.mapInArrow(verify_batches, _PASSAGE_SCHEMA)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into small batches without splitting a tile across batches."""
    buffer = []
    for batch in batches:
        for row_slice in iter_block_slices(batch["excerpt"]):
            block = batch[row_slice]
            last_tile_start = int(run_offsets(block["tile"].to_numpy())[-2])
            if last_tile_start or (buffer and buffer[0]["tile"][0] != block["tile"][0]):
                yield pa.concat_batches([*buffer, block[:last_tile_start]])
                buffer = []
            buffer.append(block[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _find_similar_passages(
    windows: pa.RecordBatch, config: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    excerpt_bytes, byte_offsets = as_ragged_bytes(windows["excerpt"])
    excerpts = RaggedArray(
        excerpt_bytes.view(_SHINGLE_DTYPE), byte_offsets // _SHINGLE_DTYPE.itemsize
    )
    tile_ids, *doc_keys = (
        windows[name].to_numpy() for name in ("tile", *DOC_KEY_COLUMNS)
    )
    tile_ranks = np.cumsum(run_start_mask(tile_ids))
    doc_ranks = np.cumsum(run_start_mask(tile_ids, *doc_keys))
    is_copied = windows["is_copied"].to_numpy(zero_copy_only=False)
    match_masks = mark_similar_shingles(
        excerpts, tile_ranks, doc_ranks, is_copied, config.length, config.percent
    )

    shingle_rows = excerpts.owners()
    for is_match, is_later in zip(match_masks, (True, False)):
        run_bounds = run_offsets(is_match, shingle_rows)
        matched_runs = np.flatnonzero(is_match[run_bounds[:-1]])
        row_idx = shingle_rows[run_bounds[matched_runs]]
        base_offsets = windows["start"].to_numpy()[row_idx] - excerpts.offsets[row_idx]
        yield pa.record_batch(
            {
                **{name: windows[name].take(row_idx) for name in DOC_KEY_COLUMNS},
                "start": base_offsets + run_bounds[matched_runs],
                "end": base_offsets
                + run_bounds[matched_runs + 1]
                + config.shingle_words
                - 1,
                "is_later": np.full(len(row_idx), is_later),
            }
        )
