"""Mix sources to target weights by Poisson resampling, using only Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from hushroute.llm.corpus import unique_column_name
from hushroute.session import checkpoint_table, task_count

MAX_BROADCAST_BYTES = 16 << 20

_NUM_SALT_BUCKETS = 64
_RANDOM_BITS = 53
_COPIES_PER_ARRAY = 1024


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and required sampling ``rate`` of each ``source``.

    The mixture is ``epochs`` times as large as the corpus, where a row's ``size`` defaults to its
    character count. ``weights`` are relative, and unlisted sources get zero weight. By default, a
    source's weight is its size to the power ``exponent``, which upsamples small sources. Null is
    treated as a regular source. A source of size zero has nothing to sample, so its share is zero.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("weights and epochs must be finite and not negative")
    size = length("text") if size is None else size
    source_sizes = docs.groupBy(col("source").cast("string").alias("source")).agg(
        coalesce(F.sum(size), lit(0)).alias("size")
    )
    weight = (
        F.pow("size", exponent) if weights is None else _lookup_source_weight(weights)
    )
    effective_weight = coalesce(when(col("size") > 0, weight), lit(0.0))
    weighted = checkpoint_table(source_sizes.withColumn("weight", effective_weight))

    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = coalesce(try_divide(share * epochs * (total_size or 0), "size"), lit(0.0))
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row by a Poisson count whose mean is its source's rate, then shuffle.

    The count is drawn by inverse transform sampling from a hash of the seed, id, source and text,
    so it is deterministic across runs and retries. Adds ``copy`` (zero-based) and ``shuffle_key``,
    and the output is sorted by that key across all partitions.

    Nulls hash like any other value, and texts are never modified. Duplicate rows get the same
    count. Sources without a rate are dropped. Empty input gives empty output. The added columns
    overwrite columns of the same name, and all others pass through.
    """
    cdf_col, count_col, start_col = (
        unique_column_name(docs, name) for name in ("law", "count", "first")
    )
    hash_inputs = [lit(seed), "doc_id", "source", "text"]
    sampled = _join_distributions(
        docs, checkpoint_table(_build_poisson_cdfs(rates)), cdf_col
    )
    sampled = sampled.withColumn(
        count_col, _inverse_cdf(col(cdf_col), _hash_to_uniform(*hash_inputs))
    )

    # Explode in two steps so that a large count never builds one huge array.
    chunk_starts = sequence(
        lit(0).cast("long"), col(count_col) - 1, lit(_COPIES_PER_ARRAY)
    )
    chunk_end = least(col(start_col) + _COPIES_PER_ARRAY, col(count_col)) - 1
    copies = (
        sampled.where(col(count_col) > 0)
        .withColumn(start_col, explode(chunk_starts))
        .drop(cdf_col, "copy")
        .withColumn("copy", explode(sequence(start_col, chunk_end)))
        .withColumn("shuffle_key", _hash_to_uniform(*hash_inputs, "copy"))
        .drop(count_col, start_col)
    )
    # Keys are uniform, so equal ranges balance partitions without a global sort's sampling pass.
    num_partitions = task_count(docs.sparkSession)
    partition_id = floor(col("shuffle_key") * num_partitions).cast("int")
    return copies.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)), lit(list(named_weights.values()))
    )
    source_weight = try_element_at(
        weight_map.cast("map<string, double>"), col("source")
    )
    return when(col("source").isNull(), weights.get(None)).otherwise(source_weight)


def _join_distributions(docs: DataFrame, cdfs: DataFrame, cdf_col: str) -> DataFrame:
    """Attach each source's CDF with a broadcast join if small enough, or else a salted join."""
    same_source = col("source").cast("string").eqNullSafe(col(cdf_col).source)
    row_bytes = 8 * F.size("cumulative") + coalesce(octet_length("source"), lit(0))
    if (cdfs.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return docs.join(
            broadcast(cdfs.select(struct("*").alias(cdf_col))), same_source
        )
    salted = cdfs.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    same_salt = pmod(F.hash("doc_id"), lit(_NUM_SALT_BUCKETS)) == col(cdf_col).salt
    return docs.join(salted.select(struct("*").alias(cdf_col)), same_source & same_salt)


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF: ``cumulative`` probabilities starting at count ``least``.

    The tails are truncated where the remaining probability is below the resolution of a uniform
    draw. Probability masses are accumulated in log space to avoid underflow at large rates.
    """
    rate = col("rate")
    half_width = 10 * sqrt(rate) + 12
    counts = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    log_step = when(col("count") > 0, log(rate / col("count"))).otherwise(0.0)
    return (
        rates.where(rate > 0)
        .select("source", "rate", explode(counts).alias("count"))
        .withColumn("log_mass", F.sum(log_step).over(running_window))
        .withColumn(
            "mass", exp(col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "below",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.min("count").alias("least"),
            sort_array(collect_list("below")).alias("cumulative"),
        )
    )


def _inverse_cdf(cdf: Column, draw: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds the uniform draw."""
    # Bind the draw in a one-element transform so the text is hashed once, not once per count.
    offset = transform(
        array(draw), lambda u: F.size(F.filter(cdf.cumulative, lambda p: p <= u))
    )
    return cdf.least + offset[0]


def _hash_to_uniform(*columns: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - _RANDOM_BITS) / float(
        1 << _RANDOM_BITS
    )
