"""Deterministic, hash-based sampling of taxis and trips; reruns and retries pick the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, least, lit, pmod, row_number, xxhash64

from hushroute.functions.draws import uniform
from hushroute.operators.trips import (
    TRIP_COLUMNS,
    TRIP_KEY,
    extract_trips,
    count_trips_per_taxi,
)
from hushroute.session import task_count
from hushroute.zones import Zones


def is_sampled_taxi(rate: float, seed: int = 0) -> Column:
    """Check whether the row belongs to a taxi-level sample.

    Selection is determined by the taxi ID and seed, and a sample includes all lower-rate samples.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"a sampling rate lies between 0 and 1, not at {rate}")
    return col("taxi_id").isNotNull() & (uniform("taxi_id", f"sample {seed}") < rate)


def cap_trips_per_taxi(
    visits: DataFrame, zones: Zones, cap: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``cap`` trips per taxi, uniformly without replacement.

    ``weight`` is the number of the taxi's trips that each sampled trip represents. To avoid skew
    from busy taxis, the cap is applied per partition or salt bucket first, and then per taxi.
    """
    if cap < 1:
        raise ValueError(f"the cap must be at least 1, not {cap}")
    candidates = extract_trips(visits, zones).withColumn(
        "draw", xxhash64(*TRIP_KEY, lit(seed))
    )

    def apply_cap(trips: DataFrame, *salt_columns: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("taxi_id", *salt_columns).orderBy("draw")
        )
        return trips.withColumn("place", rank).where(col("place") <= cap)

    # Up to this threshold, Spark applies the limit per partition itself, which saves a shuffle.
    spark = visits.sparkSession
    if cap > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        candidates = apply_cap(candidates, pmod("draw", lit(task_count(spark))))
    sampled_trips = apply_cap(candidates)
    weight = col("trips") / least("trips", lit(cap))
    return sampled_trips.join(count_trips_per_taxi(visits, zones), "taxi_id").select(
        *TRIP_COLUMNS, weight.alias("weight")
    )
