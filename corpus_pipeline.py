"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``labels.parquet``. All but the last preserve their input columns.
Every stage accepts nulls in any column, texts of any length, duplicate rows, empty tables and extra
columns; its docstring describes how they are handled.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, split, struct, when

from hushroute.llm import jaccard, line_dedup, mixing, packing, quality
from hushroute.llm.queries import SEQUENCE_END_ID, SEQUENCE_LENGTH, VOCABULARY_FILE
from hushroute.llm.spans import total_span_length
from hushroute.llm.tokens import resolve_tokenizer_path
from hushroute.session import build_session, make_scratch_path
from hushroute.sources import files
from hushroute.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the fixed and learned quality rules. Null and short texts are dropped."""
    rules = quality.fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return (
        quality.apply_quality_rules(_with_row_struct(docs), rules)
        .where("kept")
        .select("row.*")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and update ``n_chars``.

    Documents with no remaining lines are dropped. Rows with no removed lines are unchanged.
    """
    has_removed_lines = size("removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(has_removed_lines, length("text")).otherwise(row["n_chars"])
        )
    has_lines_left = total_span_length(col("removed_lines")) < size(
        split("row.text", "\n")
    )
    deduped_df = line_dedup.remove_duplicate_lines(_with_row_struct(docs)).where(
        ~has_removed_lines | has_lines_left
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upsampling small sources. Copies of a document keep its id."""
    resampled_df = mixing.resample_documents(
        _with_row_struct(docs, "source"), mixing.compute_sampling_rates(docs)
    )
    return resampled_df.select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack it into training sequences, returning one row per piece."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(VOCABULARY_FILE), SEQUENCE_LENGTH, SEQUENCE_END_ID
    )
    return packing.pack_pieces(pieces, SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing their output to the shared scratch directory."""
    return run_pipeline(spark, sf_dir, make_scratch_path(spark, "corpus"))


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write each stage as Parquet under ``output_dir``. A rerun skips completed stages."""
    files.bind_folder_parameters(
        spark, output_dir, {"input": sf_dir, "stages": [name for name, _ in STAGES]}
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not files.exists(spark, path):
            staging_path = f"{output_dir}/_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.publish_folder(spark, staging_path, path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder for the stages' tables")
    args = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), args.data, args.output)


def _with_row_struct(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select operator inputs, and nest the full row in ``row`` to avoid column name collisions."""
    return docs.select("doc_id", "text", *extra_columns, struct("*").alias("row"))


if __name__ == "__main__":
    main()
