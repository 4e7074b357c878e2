"""Nearest-centroid language identification, with several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from hushroute.bounded import collect_bounded, create_local_df
from hushroute.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    offsets_to_row_indices,
    slice_by_weight,
)
from hushroute.llm.corpus import (
    limit_arrow_batch_bytes,
    broadcast_by_value,
    with_struct_fields,
)
from hushroute.llm.texts import BLOCK_BYTES, TextBlock, is_between, keep_low_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
NGRAM_SIZES = (2, 3, 4)

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Unit-norm ``centroids``, their ``languages``, and typical scores of the training texts.

    A short text has few n-grams and is far from every centroid, so ``typical_scores`` gives the
    median cosine similarity at each of the ``typical_sizes``, which are log byte lengths.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    typical_sizes: np.ndarray
    typical_scores: np.ndarray


def fit_language_model(
    docs: DataFrame, centroids_per_language: int = 4, examples_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all those rows. Each language's centroids are fitted in
    a separate task by spherical k-means, on at most ``examples_per_language`` distinct texts
    sampled by hash. More than ``MAX_LANGUAGES`` languages is an error. If no row qualifies, the
    model has no languages.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    is_valid = col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    labelled = docs.where(is_valid).select(
        col("lang").cast("string"), _valid_utf8_text().alias("text")
    )
    idf = _inverse_document_frequencies(labelled)

    def fit_centroids(table: pa.Table) -> pa.Table:
        texts = table.sort_by("draw")["text"].combine_chunks()
        vectors = np.empty((len(texts), _NUM_FEATURES), np.float32)
        for rows, counts in _iter_ngram_counts(texts):
            vectors[rows] = _l2_normalize(np.sqrt(counts) * idf)
        centroids, scores = _spherical_k_means(vectors, centroids_per_language)
        return pa.table(
            {
                "lang": table["lang"][:1],
                "centroids": [centroids.ravel()],
                "sizes": [_log_byte_lengths(texts)],
                "scores": [scores],
            }
        )

    schema = (
        "lang string, centroids array<float>, sizes array<double>, scores array<float>"
    )
    examples = _sample_per_language(labelled, examples_per_language)
    fitted = (
        examples.groupBy("lang")
        .applyInArrow(fit_centroids, schema)
        .toArrow()
        .sort_by("lang")
    )
    centroids, sizes, scores = (
        RaggedArray.from_arrow(column) for column in fitted.columns[1:]
    )
    bin_masks = [
        np.floor(sizes.values) == bin_id for bin_id in np.unique(np.floor(sizes.values))
    ]
    return LanguageModel(
        idf,
        np.repeat(
            fitted["lang"].to_numpy(), centroids.lengths // _NUM_FEATURES
        ).tolist(),
        centroids.values.reshape(-1, _NUM_FEATURES),
        np.array([0.0, *(np.median(sizes.values[mask]) for mask in bin_masks)]),
        np.array([0.0, *(np.median(scores.values[mask]) for mask in bin_masks)]),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_ratio: float = 0.6
) -> DataFrame:
    """Classify each row using only its full text, without a shuffle.

    Adds ``lang_pred``, the language of the nearest centroid; ``score``, the cosine similarity to
    that centroid; and ``rejected``, true if the score is below ``min_score_ratio`` times the
    typical score for a text of that size, which suggests a language unseen in training. Ties are
    broken alphabetically by language.

    Null texts and texts without letters are ``UNDETERMINED``, score 0 and are rejected, as is every
    text if the model has no languages. Duplicate rows and null ids are processed normally. Empty
    input gives empty output. The added columns overwrite columns of the same name, and all others
    pass through.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    broadcast_model = broadcast_by_value(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        return _classify_texts(texts, broadcast_model.value, min_score_ratio)

    return with_struct_fields(docs, predict_language(_valid_utf8_text()))


def _classify_texts(
    texts: pa.Array, model: LanguageModel, min_score_ratio: float
) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    nearest = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    for rows, counts in _iter_ngram_counts(texts) if model.languages else ():
        cosines = _l2_normalize(np.sqrt(counts) * model.idf) @ model.centroids.T
        has_letter = pc.match_substring_regex(texts[rows], r"\pL").to_numpy(False)
        nearest[rows] = np.where(
            has_letter, cosines.argmax(axis=1), len(model.languages)
        )
        scores[rows] = np.where(has_letter, cosines.max(axis=1).clip(0, 1), 0)
    typical_scores = np.interp(
        _log_byte_lengths(texts), model.typical_sizes, model.typical_scores
    )
    rejected = (scores == 0) | (scores < min_score_ratio * typical_scores)
    fields = [labels.take(nearest), scores.round(5), rejected]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])


def _iter_ngram_counts(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield hashed byte n-gram counts of the lowercased texts, with non-letter ASCII zeroed out."""
    weights = pc.binary_length(texts).to_numpy() + _NUM_FEATURES // 4
    for rows in slice_by_weight(weights, BLOCK_BYTES):
        lowered = pc.utf8_lower(texts[rows].cast(pa.string()))
        block = TextBlock(
            pc.binary_join_element_wise(" ", lowered, " " * max(NGRAM_SIZES), "")
        )
        is_separator = (block.data < 0x80) & ~is_between(block.data, "a", "z")
        block.data *= ~is_separator
        counts = sum(
            _count_ngrams(block, start)
            for start in range(0, len(block.data), BLOCK_BYTES)
        )
        counts = counts.astype(np.float32).reshape(-1, _NUM_FEATURES)
        # N-grams that contain only separators hash to zero.
        counts[:, 0] = 0
        yield rows, counts


def _count_ngrams(block: TextBlock, start: int) -> np.ndarray:
    """Count the n-grams that start in one chunk, to bound memory use on very long texts."""
    octets = block.octets[start : start + BLOCK_BYTES].copy()
    row_offsets = (
        offsets_to_row_indices(block.offsets.clip(start, start + len(octets)))
        * _NUM_FEATURES
    )
    flat_indices = np.empty((len(NGRAM_SIZES), len(octets)), np.int64)
    for indices, width in zip(flat_indices, NGRAM_SIZES):
        ngrams = keep_low_bytes(octets, width)
        ngrams *= GOLDEN_RATIO_64 + np.uint64(width << 58)
        ngrams >>= np.uint64(64 - _FEATURE_BITS)
        np.add(ngrams.view(np.int64), row_offsets, out=indices)
    return np.bincount(flat_indices.ravel(), minlength=len(block) * _NUM_FEATURES)


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for _, counts in _iter_ngram_counts(batch["text"]):
                doc_freqs += (counts > 0).sum(axis=0, dtype=np.int32)
                doc_freqs[0] += len(counts)
        yield pa.record_batch(
            {"feature": np.arange(_NUM_FEATURES), "holders": doc_freqs}
        )

    # Feature 0 is otherwise unused, so it holds the total document count.
    partial = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, holders bigint"
    )
    totals = partial.groupBy("feature").sum("holders").toArrow()
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + doc_freqs[0]) / (1 + doc_freqs))).astype(np.float32)


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language.

    Downsamples by hash before ranking, so that no task has to sort all of a dominant language.
    """
    hashed = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    )
    distinct_counts = hashed.groupBy("lang").agg(approx_count_distinct("draw"))
    count_rows = collect_bounded(distinct_counts, MAX_LANGUAGES, "language list")
    rates = [(lang, 2 * sample_size / count) for lang, count in count_rows]
    cutoffs = create_local_df(
        labelled.sparkSession, rates, "lang string, cutoff double"
    )
    sampled = hashed.join(broadcast(cutoffs), "lang").where(col("draw") < col("cutoff"))
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        sampled.distinct()
        .withColumn("place", row_number)
        .where(col("place") <= sample_size)
    )


def _spherical_k_means(
    vectors: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit-norm centroids and each vector's best leave-one-out cosine similarity."""
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        is_member = (assignments == np.unique(assignments)[:, None]).astype(np.float32)
        sums = is_member @ vectors
        dot_products = sums @ vectors.T
        sq_norms = np.square(sums).sum(axis=1, keepdims=True) + is_member * (
            1 - 2 * dot_products
        )
        cosines = (dot_products - is_member) / np.sqrt(np.maximum(sq_norms, 1))
        assignments = cosines.argmax(axis=0)
    return _l2_normalize(sums), cosines.max(axis=0)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors * (1 / np.maximum(norms, 1e-9))[:, None]


def _log_byte_lengths(texts: pa.Array) -> np.ndarray:
    return np.log2(1 + pc.binary_length(texts).to_numpy())


def _valid_utf8_text() -> Column:
    return coalesce(make_valid_utf8("text"), lit(""))
