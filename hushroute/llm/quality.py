"""Quality filtering with two fixed rules and a decision list learned from labeled documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    bool_or,
    broadcast,
    col,
    greatest,
    lit,
    xxhash64,
)

from hushroute.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    count_by_row,
    is_duplicated,
    cumulative_count,
)
from hushroute.llm.corpus import limit_arrow_batch_bytes, text_bytes, with_struct_fields
from hushroute.llm.decision_list import Rule, first_matching_rule, learn_rules
from hushroute.llm.texts import (
    TextBlock,
    iter_block_slices,
    is_between,
    hash_word_shingles,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Symbols typical of markup and spam are counted separately from ordinary punctuation.
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b".,;:!?"

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words within a window of REPEAT_WINDOW words that occurs twice or more",
    "n_lines": "lines with a word",
    "n_stutters": "words that equal the word before",
    "n_capitals": "characters A to Z",
    "n_digits": "characters 0 to 9",
    "n_punctuation": "characters among PUNCTUATION",
}

# Features for the learned rules. Using ratios keeps the rules independent of document length.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text, without a shuffle. Null texts get zeros."""

    @arrow_udf(", ".join(f"{name} bigint" for name in STATISTICS))
    def text_statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_text_statistics(TextBlock(texts[row_slice]))
                for row_slice in iter_block_slices(texts)
            ]
        )

    limit_arrow_batch_bytes(docs.sparkSession)
    return with_struct_fields(docs, text_statistics(text_bytes()))


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> list[Rule]:
    """Learn rules that reject documents whose ``quality`` in ``labels`` is 0.

    Samples at most ``max_examples`` labeled documents by id hash and collects their features to
    the driver. Labels with a null id or quality are ignored, as are ids with conflicting labels.
    Duplicate rows count once. Returns no rules unless both classes are present.
    """
    sample_order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    is_bad = col("quality").cast("int") == 0
    sampled_labels = (
        labels.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(bool_and(is_bad).alias("is_bad"), bool_or(is_bad).alias("is_doubted"))
        .where(col("is_bad") == col("is_doubted"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    sample_stats = with_text_statistics(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    examples = (
        sample_stats.withColumns(_ratio_columns())
        .select("doc_id", "is_bad", *RATIOS)
        .distinct()
        .orderBy(*sample_order, *RATIOS)
        .limit(max_examples)
        .toArrow()
        .to_pandas()
    )
    return learn_rules(
        examples[list(RATIOS)], examples["is_bad"].to_numpy(bool), seed=seed
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate each row's text independently, adding the ``STATISTICS`` and three result columns.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` are repeated.
    ``rejected_by``: a description of the first matching learned rule, or null.
    ``kept``: the row passes both the base rules and the learned rules.

    Null and empty texts fail the base rules. Texts are never truncated. Duplicate rows and null
    ids get no special handling, and empty input gives empty output. Other columns pass through,
    but the added columns overwrite any with the same name.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    fails_base_rules = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return (
        with_text_statistics(docs)
        .withColumn("base_failed", fails_base_rules)
        .withColumn("rejected_by", first_matching_rule(rules, _ratio_columns()))
        .withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())
    )


def _ratio_columns() -> dict[str, Column]:
    return {
        name: col(numerator) / greatest(col(denominator), lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }


def _compute_text_statistics(block: TextBlock) -> pa.StructArray:
    words, lines = block.words(), block.lines()
    word_hashes = block.hashes(words)
    line_word_starts, line_word_ends = np.searchsorted(
        words.starts, [lines.starts, lines.ends]
    )
    line_hashes = block.hashes(lines).where(line_word_starts < line_word_ends)

    shingles, shingle_starts = hash_word_shingles(word_hashes, REPEAT_WINDOW)
    repeat_starts = shingle_starts[is_duplicated(_salt_hashes_by_text(shingles))]
    in_repeat = np.zeros(len(words.starts), bool)
    for shift in range(REPEAT_WINDOW):
        in_repeat[repeat_starts + shift] = True

    salted_hashes = _salt_hashes_by_text(word_hashes)
    word_bytes = np.bincount(
        word_hashes.owners(), words.ends - words.starts, len(block)
    )

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return count_by_row(mask, block.offsets)

    def count_characters(characters: bytes) -> np.ndarray:
        return count_bytes(
            np.logical_or.reduce([block.data == code for code in characters])
        )

    columns = {
        "n_words": word_hashes.lengths,
        "word_chars": word_bytes - count_bytes(is_between(block.data, "\x80", "\xbf")),
        "n_symbols": count_characters(SYMBOLS),
        "n_dup_lines": count_by_row(
            cumulative_count(_salt_hashes_by_text(line_hashes)) > 0, line_hashes.offsets
        ),
        "n_repeat_words": count_by_row(in_repeat, words.offsets),
        "n_lines": line_hashes.lengths,
        "n_stutters": count_by_row(
            salted_hashes[:-1] == salted_hashes[1:], words.offsets
        ),
        "n_capitals": count_bytes(is_between(block.data, "A", "Z")),
        "n_digits": count_bytes(is_between(block.data, "0", "9")),
        "n_punctuation": count_characters(PUNCTUATION),
    }
    arrays = [columns[name].astype(np.int64) for name in STATISTICS]
    return pa.StructArray.from_arrays(arrays, list(STATISTICS))


def _salt_hashes_by_text(hashes: RaggedArray) -> np.ndarray:
    """Salt hashes with their text's index so that they match only within the same text."""
    return hashes.values + hashes.owners().astype(np.uint64) * GOLDEN_RATIO_64
