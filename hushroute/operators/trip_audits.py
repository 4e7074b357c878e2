"""Data quality audits for trip extraction: dropped visits, time gaps and taxis per route."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)

from hushroute.functions.clock import has_day_and_slot
from hushroute.operators.routes import ROUTE_COLUMNS
from hushroute.operators.trips import last_visit_has_time
from hushroute.zones import Zones

# Sketches of 2**13 registers have a standard error of about 1%.
_SKETCH_PRECISION = 13


def audit_visit_outcomes(visits: DataFrame, zones: Zones) -> DataFrame:
    """Count raw visits by outcome: ``trip`` if the visit starts one, else the first matching drop
    reason of ``no_zone``, ``outside_zones``, ``no_taxi``, ``no_time`` and ``last_visit``.
    """
    drop_conditions = {
        "no_zone": col("dest").isNull(),
        "outside_zones": ~zones.contains("dest"),
        "no_taxi": zones.contains("dest") & col("taxi_id").isNull(),
    }
    in_timeline = col("owner").isNotNull()
    per_taxi = (
        visits.withColumn("owner", when(zones.contains("dest"), col("taxi_id")))
        .groupBy("owner")
        .agg(
            *[
                count_if(condition).alias(outcome)
                for outcome, condition in drop_conditions.items()
            ],
            count_if(in_timeline & ~has_day_and_slot()).alias("no_time"),
            count_if(in_timeline & has_day_and_slot()).alias("timed"),
            last_visit_has_time().alias("ends_timed"),
        )
    )
    last_visit_count = count_if(in_timeline & col("ends_timed"))
    totals = per_taxi.agg(
        *[F.sum(outcome).alias(outcome) for outcome in (*drop_conditions, "no_time")],
        last_visit_count.alias("last_visit"),
        (F.sum("timed") - last_visit_count).alias("trip"),
    )
    return (
        totals.withColumn("total", sum(col(outcome) for outcome in totals.columns))
        .unpivot("total", totals.columns, "fate", "visits")
        .where(col("visits") > 0)
        .select("fate", "visits", (col("visits") / col("total")).alias("share"))
    )


def summarize_gaps(trips: DataFrame) -> DataFrame:
    """Count each route's trips with a null or zero gap, and compute its mean and maximum gap.

    With a zero gap both visits share a slot, so the trip's direction comes only from a tie-break.
    """
    gap, weight = col("gap"), col("trips")
    return trips.groupBy(*ROUTE_COLUMNS).agg(
        F.sum(weight).alias("trips"),
        F.sum(when(gap.isNull(), weight).otherwise(0)).alias("untimed"),
        F.sum(when(gap == 0, weight).otherwise(0)).alias("tied"),
        (F.sum(gap * weight) / F.sum(when(gap.isNotNull(), weight))).alias("mean_gap"),
        F.max(gap).alias("max_gap"),
    )


def compute_gap_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the percentiles ``gap_p50``, ... of each route's non-null gaps.

    A week allows only 336 distinct gaps, so a histogram is both exact and smaller than a sketch.
    """
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    histogram = (
        trips.where(col("gap").isNotNull())
        .groupBy(*ROUTE_COLUMNS, "gap")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("up_to", F.sum("trips").over(route_window.orderBy("gap")))
        .withColumn("total", F.sum("trips").over(route_window))
    )
    conditions = {pct: col("up_to") * 100 >= col("total") * pct for pct in percentiles}
    return histogram.groupBy(*ROUTE_COLUMNS).agg(
        F.sum("trips").alias("trips"),
        *[
            F.min(when(condition, col("gap"))).alias(f"gap_p{pct}")
            for pct, condition in conditions.items()
        ],
    )


def estimate_taxis_per_route(trips: DataFrame) -> DataFrame:
    """Return each route's exact trip count and a HyperLogLog estimate of its distinct ``taxis``."""
    # The ids are hashed first because the sketch would skip an empty string.
    sketch = hll_sketch_agg(xxhash64("taxi_id"), _SKETCH_PRECISION)
    return trips.groupBy(*ROUTE_COLUMNS).agg(
        F.sum("trips").alias("trips"), hll_sketch_estimate(sketch).alias("taxis")
    )
