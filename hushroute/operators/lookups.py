"""Skew-aware lookup join for when both sides are large and a few hot keys account for most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from hushroute.operators.timelines import measure_skew


def skewed_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, busy_rows: int = 16_384
) -> DataFrame:
    """Left-join ``df`` to ``lookup``, which must have one row per join key.

    Rows with hot or null keys use a broadcast join against the hot keys' lookup rows;
    ``measure_skew`` bounds the size of that broadcast. Only the remaining rows are shuffled.
    """
    is_hot_key = col(join_key).isin(
        *measure_skew(df, join_key, order=(), busy_rows=busy_rows).busy
    )
    use_broadcast = col(join_key).isNull() | is_hot_key
    broadcast_joined = df.where(use_broadcast).join(
        broadcast(lookup.where(is_hot_key)), join_key, "left"
    )
    return (
        df.where(~use_broadcast)
        .join(lookup, join_key, "left")
        .unionByName(broadcast_joined)
    )
