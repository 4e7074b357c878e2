"""Ready-made corpus jobs. Each takes a session and a folder that holds ``documents.parquet``."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from hushroute.llm import (
    jaccard,
    language,
    line_dedup,
    mixing,
    packing,
    passages,
    quality,
    repeats,
    token_store,
)
from hushroute.llm.arrays import RaggedArray
from hushroute.llm.spans import total_span_length
from hushroute.llm.tokens import resolve_tokenizer_path
from hushroute.session import make_scratch_path
from hushroute.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
SEQUENCE_END_ID = 2
STORE_END_ID = 0


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's statistics and verdict under rules learned from ``labels.parquet``."""
    docs = _read_documents(spark, data_dir)
    rules = quality.fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_docs = quality.apply_quality_rules(docs, rules)
    return evaluated_docs.select(
        "doc_id", *stat_columns, "base_failed", "kept", "rejected_by"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining bytes."""
    return repeats.remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        total_span_length(col("repeats")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of five-word shingles."""
    clustered_docs = jaccard.with_components(_read_documents(spark, data_dir))
    return clustered_docs.select("doc_id", "n_shingles", "component_id", "n_links")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that also occur in an earlier document."""
    deduplicated_docs = line_dedup.remove_duplicate_lines(
        _read_documents(spark, data_dir)
    )
    n_removed_lines = total_span_length(col("removed_lines")).alias("n_removed_lines")
    return deduplicated_docs.select("doc_id", "text", n_removed_lines, "removed_lines")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near-duplicate in an earlier document."""
    return passages.remove_duplicate_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        (size("shared_passages") > 0).alias("has_shared_passage"),
        total_span_length(col("shared_passages")).alias("n_shared_words"),
        total_span_length(col("removed_passages")).alias("n_removed_words"),
        "removed_passages",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting sources by the square root of their character count."""
    docs = _read_documents(spark, data_dir)
    return mixing.resample_documents(docs, mixing.compute_sampling_rates(docs))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents and return each piece's sequence, offset and token id checksum."""
    docs = _read_documents(spark, data_dir)
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(VOCABULARY_FILE), SEQUENCE_LENGTH, SEQUENCE_END_ID
    )
    checksummed_pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_pieces, SEQUENCE_LENGTH)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to shared storage and read back each document's position and checksum."""
    path = make_scratch_path(spark, "tokens")
    docs = _read_documents(spark, data_dir)
    token_store.write_token_store(
        docs, path, resolve_tokenizer_path(VOCABULARY_FILE), STORE_END_ID
    )
    stored_docs = token_store.read_token_store(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", _crc32(col("ids")).alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", coalesce(held_out, lit(False))
    )
    model = language.fit_language_model(docs.where(~col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _crc32(ids: Column) -> Column:
    @arrow_udf("bigint")
    def crc32_of_ids(id_lists: pa.Array) -> pa.Array:
        binary_ids = RaggedArray.from_arrow(id_lists).to_binary()
        return pa.array([zlib.crc32(row.as_buffer()) for row in binary_ids], pa.int64())

    return crc32_of_ids(ids)
