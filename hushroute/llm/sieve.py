"""Detect duplicate keys across a corpus while shuffling only a few bytes per key.

Most shingles occur once and cannot match, and one Spark row per shingle would be several times
larger than the corpus. Keys are therefore shuffled in packed batches: the high bits of a key's
hash select its bucket, and only 31 further bits (its tag) are sent. Shared tags are then shuffled
the same way to their documents' buckets. Tag collisions cause occasional false positives, but
there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64

from hushroute.llm.arrays import (
    RaggedArray,
    as_ragged_bytes,
    is_duplicated,
    cumulative_count,
    run_offsets,
    run_start_mask,
)
from hushroute.llm.corpus import DOC_KEY_COLUMNS
from hushroute.llm.texts import iter_block_slices

KEYS_PER_BUCKET = 1 << 19
MAX_FAN_OUT = 4096

_TEXT_BYTES_PER_KEY_BATCH = 1 << 23
_KEY_BATCH_DTYPES = {"route": np.uint32, "owner": np.int64, "tag": np.int32}
_KEY_BATCH_SCHEMA = "bucket bigint, route binary, owner binary, tag binary"


def owner() -> Column:
    """Hash the document key into an ``owner`` ID. Documents that collide share their tags."""
    return xxhash64(*DOC_KEY_COLUMNS)


def find_shared_tags(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], RaggedArray],
    bytes_per_key: float,
) -> DataFrame:
    """Return the ``tags`` of duplicate keys for each ``owner`` that has any; see ``is_shared``.

    ``extract_keys`` returns the keys of an array of texts, about one per ``bytes_per_key``. From
    each few megabytes of text, only two occurrences of a key go to that key's bucket. The rest are
    known duplicates and are salted across all buckets, so hot keys do not cause skew.
    """
    corpus_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    shuffle = _MultiStageShuffle.of(
        max(corpus_bytes / bytes_per_key / KEYS_PER_BUCKET, parallelism, 2)
    )

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_block_slices(batch["text"], _TEXT_BYTES_PER_KEY_BATCH):
                owners, batch_texts = batch[rows].columns
                block_keys = [
                    extract_keys(batch_texts[block])
                    for block in iter_block_slices(batch_texts)
                ]
                key_counts = np.concatenate([keys.lengths for keys in block_keys])
                keys = np.concatenate([keys.values for keys in block_keys])
                salt = np.maximum(cumulative_count(keys) - 1, 0)
                routes = (keys >> np.uint64(32)).view(np.int64) + salt
                # Flag known duplicates by taking the bitwise complement of the tag.
                tags = np.where(salt > 0, ~_keys_to_tags(keys), _keys_to_tags(keys))
                key_batches = shuffle.pack(
                    owners[0].as_py(), routes, np.repeat(owners, key_counts), tags
                )
                yield from key_batches.to_batches()

    def filter_shared_tags(key_batches: pa.Table) -> pa.Table:
        bucket, _, owners, tags = _unpack_key_batches(key_batches)
        shared_mask = (tags < 0) | is_duplicated(tags)
        owners = owners[shared_mask]
        tags = np.maximum(tags, ~tags)[shared_mask]
        distinct_idx = _distinct_pair_indices(owners, tags)
        return shuffle.pack(
            bucket, owners[distinct_idx], owners[distinct_idx], tags[distinct_idx]
        )

    # Sort within partitions so that a retried task produces the same batches.
    sorted_texts = texts.select(owner().alias("owner"), "text").sortWithinPartitions(
        "owner"
    )
    by_key = shuffle.deliver(
        sorted_texts.mapInArrow(pack_keys, _KEY_BATCH_SCHEMA), distinct=False
    )
    by_owner = shuffle.deliver(
        by_key.applyInArrow(filter_shared_tags, _KEY_BATCH_SCHEMA), distinct=True
    )
    return by_owner.applyInArrow(_group_tags_by_owner, "owner bigint, tags array<int>")


def is_shared(keys: RaggedArray, tags: pa.Array) -> np.ndarray:
    """Return a mask of the keys found in their document's shared ``tags``, which may be null."""
    tags = RaggedArray.from_arrow(tags)
    shared_pairs = np.append(tags.owners() << 32 | tags.values, np.iinfo(np.int64).max)
    query_pairs = keys.owners() << 32 | _keys_to_tags(keys.values)
    return shared_pairs[np.searchsorted(shared_pairs, query_pairs)] == query_pairs


@dataclass(frozen=True)
class _MultiStageShuffle:
    """Partition keys into ``fan_out ** hops`` buckets using one shuffle per hop.

    Partitioning into millions of buckets at once would shrink batches to single keys. Instead,
    each hop splits them by one digit of the route and shifts that digit into the next bucket ID.
    """

    fan_out: int
    hops: int

    @classmethod
    def of(cls, min_buckets: float) -> _MultiStageShuffle:
        hops = math.ceil(math.log(min_buckets, MAX_FAN_OUT))
        return cls(math.ceil(min_buckets ** (1 / hops)), hops)

    def pack(
        self,
        source_bucket: int,
        routes: np.ndarray,
        owners: np.ndarray,
        tags: np.ndarray,
    ) -> pa.Table:
        """Pack the keys from ``source_bucket`` into one batch per next-hop bucket."""
        num_buckets = self.fan_out**self.hops
        next_routes, digits = np.divmod(
            routes.astype(np.uint32) % num_buckets, self.fan_out
        )
        order = np.argsort(digits.astype(np.uint16), kind="stable")
        offsets = run_offsets(digits[order])
        base_bucket = source_bucket * self.fan_out % num_buckets
        payloads = [
            RaggedArray(column[order], offsets).to_binary()
            for column in (next_routes, owners, tags)
        ]
        buckets = base_bucket + digits[order[offsets[:-1]]].astype(np.int64)
        return pa.table([buckets, *payloads], ["bucket", *_KEY_BATCH_DTYPES])

    def deliver(self, key_batches: DataFrame, distinct: bool) -> GroupedData:
        """Group newly packed batches by final bucket; deduplicate between hops if ``distinct``."""

        def repack(bucket_batches: pa.Table) -> pa.Table:
            bucket, routes, owners, tags = _unpack_key_batches(bucket_batches)
            selection = (
                _distinct_pair_indices(owners, tags) if distinct else slice(None)
            )
            return self.pack(
                bucket, routes[selection], owners[selection], tags[selection]
            )

        for _ in range(self.hops - 1):
            key_batches = key_batches.groupBy("bucket").applyInArrow(
                repack, _KEY_BATCH_SCHEMA
            )
        return key_batches.groupBy("bucket")


def _keys_to_tags(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(2**31 - 1)).astype(np.int32)


def _unpack_key_batches(
    key_batches: pa.Table,
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    columns = (
        as_ragged_bytes(key_batches[name].combine_chunks()).values.view(dtype)
        for name, dtype in _KEY_BATCH_DTYPES.items()
    )
    return key_batches["bucket"][0].as_py(), *columns


def _distinct_pair_indices(owners: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Return one index per distinct (owner, tag) pair, grouped by owner in ascending tag order."""
    pairs = (
        pa.array(owners).dictionary_encode().indices.to_numpy().astype(np.int64) << 32
        | tags
    )
    order = np.argsort(pairs)
    return order[run_start_mask(pairs[order])]


def _group_tags_by_owner(key_batches: pa.Table) -> pa.Table:
    _, _, owners, tags = _unpack_key_batches(key_batches)
    distinct_idx = _distinct_pair_indices(owners, tags)
    offsets = run_offsets(owners[distinct_idx])
    return pa.table(
        [
            owners[distinct_idx[offsets[:-1]]],
            RaggedArray(tags[distinct_idx], offsets).to_arrow(),
        ],
        ["owner", "tags"],
    )
