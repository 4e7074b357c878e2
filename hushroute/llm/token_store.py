"""Read and write tokenised documents as ORC files sorted by ``doc_id``.

A store is a directory with two tables. ``tokens`` has one row per document, range-partitioned
into shards by ``doc_id``. ORC stores the token ids with integer run-length encoding (RLE v2), in
stripes that tasks can read in parallel. Row indexes and Bloom filters on ``doc_id`` let lookups
skip whole stripes and row groups. ``shards`` holds each shard's start offset in the token stream.
``_store.json`` records the vocabulary name; it is written last and acts as the commit marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from hushroute.bounded import broadcast_if_small
from hushroute.llm.tokens import encode_batches, broadcast_encoder
from hushroute.session import task_count
from hushroute.sources import files

_TOKEN_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start bigint"


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: str | Path,
    end_id: int,
    shards: int | None = None,
    stripe_bytes: int = 16 << 20,
    rows_per_index: int = 1000,
) -> None:
    """Tokenise every text, append ``end_id``, and write a store at ``path``, which must be new.

    ``shards`` defaults to the session's shuffle partition count. A null or empty text encodes to
    just ``end_id``, and each text produces one row regardless of length. Null ``doc_id`` values
    sort first. Rows with duplicate ids are all written, ordered by text hash, and may span
    shards. Empty input produces an empty store. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, vocabulary, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch, ids in encode_batches(batches, encoder):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "shard_offset": tokens_written + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_arrow(),
                }
            )
            tokens_written += len(ids.values)

    # Sort before encoding: texts are smaller than their token ids, and the sort scans its input
    # twice. The source partition id acts as a salt so heavily duplicated rows can span shards.
    sort_keys = ["doc_id", "version", "origin"]
    texts = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("binary"),
        xxhash64("text").alias("version"),
        spark_partition_id().alias("origin"),
    )
    tokens = (
        texts.repartitionByRange(shards or task_count(spark), *sort_keys)
        .sortWithinPartitions(sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("shard"))
        .mapInArrow(encode_shard, _TOKEN_SCHEMA)
    )
    orc_options = {
        "compression": "zstd",
        "orc.compression.zstd.level": 1,
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        # Rows are large, so the writer must check the stripe size more often than by default.
        "orc.rows.between.memory.checks": rows_per_index,
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens.write.mode("errorifexists").options(**orc_options).orc(f"{path}/tokens")

    shard_sizes = (
        _read_tokens(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )
    metadata = {"vocabulary": Path(vocabulary).name, "end_id": end_id}
    files.write_json(spark, f"{path}/_store.json", metadata)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, token stream offset ``start``, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes. Raises ``ValueError`` if the store
    is incomplete.
    """
    if files.read_json(spark, f"{path}/_store.json") is None:
        raise ValueError(f"{path} is not a finished token store")
    shards = broadcast_if_small(spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards"))
    start = col("shard_start") + col("shard_offset")
    joined = _read_tokens(spark, path).join(shards, "shard")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")
