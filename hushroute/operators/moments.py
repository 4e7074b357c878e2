"""Closed-form route estimates from the co-occurrence counts of start and end bits.

A report's score for a route is ``(a - q)(b - q) / (p - q)**2``, where ``a`` and ``b`` are its
bits at the route's start and end. The score's expectation is 1 for the true route and 0 for any
other, so its mean is an unbiased estimate of the route's probability and requires no iteration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    lag,
    lit,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from hushroute.functions.clock import DAYS_PER_WEEK, utc_week_start
from hushroute.operators.blocks import PairBlock, pack_histogram
from hushroute.operators.reports import RATE_COLUMNS
from hushroute.operators.routes import ROUTE_COLUMNS, share_of_total, get_top_routes
from hushroute.zones import Zones

# Maps each outcome to a report's (start bit, end bit) values for a route.
_BIT_PAIR_OUTCOMES = {
    "neither": (0, 0),
    "end_only": (0, 1),
    "start_only": (1, 0),
    "both": (1, 1),
}


def count_bit_pairs(
    reports: DataFrame, zones: Zones, by: Sequence[str] = ()
) -> DataFrame:
    """Count reports per group and route by which bits are set: ``neither``, ``start_only``,
    ``end_only`` or ``both``. Each task pre-aggregates with a matrix product before the shuffle.
    """
    keys = [*by, *RATE_COLUMNS]
    blocks = pack_histogram(reports.withColumn("reports", lit(1)), by)

    def count_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                counts = _count_outcomes_per_route(PairBlock.from_row(row))
                key_values = batch.select(keys).take(
                    np.full(len(counts["both"]), index)
                )
                yield pa.record_batch({**dict(zip(keys, key_values.columns)), **counts})

    counts_ddl = ", ".join(
        f"`{name}` bigint" for name in ("start_pos", "end_pos", *_BIT_PAIR_OUTCOMES)
    )
    schema = StructType([*blocks.select(*keys).schema, *StructType.fromDDL(counts_ddl)])
    return (
        blocks.mapInArrow(count_outcomes, schema)
        .groupBy(*keys, "start_pos", "end_pos")
        .agg(*[F.sum(name).alias(name) for name in _BIT_PAIR_OUTCOMES])
        .select(
            *keys,
            zones.code_at(col("start_pos")).alias("start_zone"),
            zones.code_at(col("end_pos")).alias("end_zone"),
            *_BIT_PAIR_OUTCOMES,
        )
    )


def estimate_debiased_routes(
    reports: DataFrame, zones: Zones, by: Sequence[str] = ()
) -> DataFrame:
    """Return each route's mean score as ``estimate``, with its ``std_error``.

    An estimate may be negative or exceed 1; ``prob`` is clipped at 0 and normalized to sum to 1.
    All reports in a group must share ``p`` and ``q``.
    """
    p = col("p")
    q = col("q")
    total = col("reports")
    estimate = col("estimate")
    scores = {
        name: (a - q) * (b - q) / (p - q) ** 2
        for name, (a, b) in _BIT_PAIR_OUTCOMES.items()
    }
    score_sum = sum(col(name) * score for name, score in scores.items())
    sum_of_squares = sum(
        col(name) * (score - estimate) ** 2 for name, score in scores.items()
    )
    return (
        count_bit_pairs(reports, zones, by)
        .withColumn("reports", sum(col(name) for name in _BIT_PAIR_OUTCOMES))
        .withColumn("estimate", score_sum / total)
        .withColumn("clipped", greatest(estimate, lit(0.0)))
        .select(
            *by,
            *ROUTE_COLUMNS,
            "estimate",
            sqrt(try_divide(sum_of_squares, total - 1) / total).alias("std_error"),
            share_of_total("clipped", by).alias("prob"),
        )
    )


def compute_route_drift(
    reports: DataFrame, zones: Zones, by: Sequence[str] = (), k: int = 5
) -> DataFrame:
    """Return the ``k`` routes with the largest absolute week-over-week change in estimate.

    Weeks are based on ``sent_at`` in UTC. A week is omitted if the previous week has no reports.
    """
    weekly_keys = [*by, "week_start"]
    dated_reports = reports.where(col("sent_at").isNotNull()).withColumn(
        "week_start", utc_week_start("sent_at")
    )
    window = Window.partitionBy(*by, *ROUTE_COLUMNS).orderBy("week_start")
    is_consecutive = (
        datediff("week_start", lag("week_start").over(window)) == DAYS_PER_WEEK
    )
    changes = (
        estimate_debiased_routes(dated_reports, zones, weekly_keys)
        .withColumn(
            "previous_estimate", when(is_consecutive, lag("estimate").over(window))
        )
        .where(col("previous_estimate").isNotNull())
    )
    abs_change = F.abs(col("estimate") - col("previous_estimate"))
    return get_top_routes(changes, k, abs_change, weekly_keys).select(
        *weekly_keys,
        col("route_rank").alias("change_rank"),
        *ROUTE_COLUMNS,
        "estimate",
        "previous_estimate",
    )


def _count_outcomes_per_route(block: PairBlock) -> dict[str, np.ndarray]:
    both_counts, start_counts, end_counts = np.zeros((3, *block.shape))
    for starts, ends, (counts,) in block.slices(1, 0):
        both_counts += (starts * counts) @ ends.T
        start_counts += (starts @ counts)[:, None]
        end_counts += ends @ counts
    start_pos, end_pos = np.indices(block.shape) + 1
    columns = {
        "start_pos": start_pos,
        "end_pos": end_pos,
        "neither": block.counts.sum() - start_counts - end_counts + both_counts,
        "end_only": end_counts - both_counts,
        "start_only": start_counts - both_counts,
        "both": both_counts,
    }
    return {name: values.ravel().astype(np.int64) for name, values in columns.items()}
