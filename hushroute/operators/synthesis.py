"""Generate one synthetic trajectory per taxi from route weights, matching the taxi's trip count.

Long trajectories are split into segments that are generated in parallel. Each segment is a seeded
random walk, so its end zone can be precomputed for every possible start zone. Chaining these gives
each segment's actual start zone, and the result is equivalent to generating it sequentially.
"""

from __future__ import annotations

import random
from bisect import bisect
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sqrt,
)

from hushroute.functions.draws import draw, secret_seed
from hushroute.session import checkpoint_table, task_count
from hushroute.zones import Zones

_TIEBREAK_BITS = 8


def generate_synthetic_trajectories(
    trips: DataFrame,
    weights: np.ndarray,
    zones: Zones,
    secret: str,
    leg_trips: int = 1024,
) -> DataFrame:
    """Return ``way_id``, ``trip_no``, ``start_zone`` and ``end_zone``, with one row per taxi trip.

    The first zone is sampled in proportion to its total outgoing weight, and each later zone in
    proportion to the weights from the current zone. IDs are assigned by descending length. Ties,
    like all random draws, are determined by ``secret``, so an ID does not reveal the taxi.
    """
    spark, width = trips.sparkSession, len(zones)
    # The extra row is the initial state, from which the first zone is sampled.
    cumulative_weights = np.cumsum(
        np.vstack([weights, weights.sum(axis=1)]), axis=1
    ).tolist()

    def simulate_walk(seed: str, zone: int, steps: int) -> list[int]:
        next_random = random.Random(seed).random
        visited = [zone]
        for _ in range(steps + (zone == width)):
            thresholds = cumulative_weights[visited[-1]]
            visited.append(
                bisect(thresholds, next_random() * thresholds[-1], hi=width - 1)
            )
        return visited[-steps - 1 :]

    @arrow_udf("array<int>")
    def compute_end_zones(
        seeds: pa.Array, offsets: pa.Array, steps: pa.Array
    ) -> pa.Array:
        ends = [
            [
                simulate_walk(seed, zone, count)[-1]
                for zone in (range(width) if offset else [width])
            ]
            for seed, offset, count in zip(
                seeds.to_pylist(), offsets.to_pylist(), steps.to_pylist()
            )
        ]
        return pa.array(ends, pa.list_(pa.int32()))

    def resolve_start_zones(table: pa.Table) -> pa.Table:
        table = table.sort_by("passed")
        _, *starts = accumulate(
            table["ends"], lambda zone, ends: ends[zone].as_py(), initial=0
        )
        return table.drop("ends").append_column(
            "zone", pa.array([width, *starts[:-1]], pa.int32())
        )

    @arrow_udf("array<int>")
    def generate_visits(seeds: pa.Array, starts: pa.Array, steps: pa.Array) -> pa.Array:
        walks = map(
            simulate_walk, seeds.to_pylist(), starts.to_pylist(), steps.to_pylist()
        )
        return pa.array(walks, pa.list_(pa.int32()))

    # Scale segments with the square root of the trip count to limit both their size and number.
    segment_size = greatest(lit(leg_trips), ceil(sqrt("trips")))
    segments = (
        _assign_trajectory_ids(trips, secret)
        .withColumn("passed", explode(sequence(lit(0), col("trips") - 1, segment_size)))
        .withColumn("steps", least(segment_size, col("trips") - col("passed")))
        .withColumn("seed", secret_seed(spark, secret, "way_id", "passed"))
        .repartition(task_count(spark), "seed")
    )
    is_single_segment = col("steps") == col("trips")
    unsplit_df = segments.where(is_single_segment).withColumn("zone", lit(width))
    split_df = segments.where(~is_single_segment).withColumn(
        "ends", compute_end_zones("seed", "passed", "steps")
    )
    resolved_segments = unsplit_df.unionByName(
        split_df.groupBy("way_id").applyInArrow(
            resolve_start_zones, unsplit_df.schema.toNullable()
        )
    )

    steps = col("steps").cast("int")
    transitions = arrays_zip(
        F.slice("visits", 1, steps).alias("a"), F.slice("visits", 2, steps).alias("b")
    )
    return (
        resolved_segments.withColumn("visits", generate_visits("seed", "zone", "steps"))
        .select("way_id", "passed", posexplode(transitions).alias("place", "move"))
        .select(
            "way_id",
            (col("passed") + col("place") + 1).alias("trip_no"),
            zones.code_at(col("move.a") + 1).alias("start_zone"),
            zones.code_at(col("move.b") + 1).alias("end_zone"),
        )
    )


def _assign_trajectory_ids(trips: DataFrame, secret: str) -> DataFrame:
    """Return a ``way_id`` and a ``trips`` count for each taxi, without a global sort of the taxis.

    Taxis are ranked within buckets keyed by trip count and hash range. Only bucket sizes need a
    running total; there are few, since ``n`` trips yield under ``sqrt(2 n)`` distinct trip counts.
    """
    trajectories = checkpoint_table(
        trips.where(col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg(F.count("*").alias("trips"))
        .withColumn("seed", secret_seed(trips.sparkSession, secret, "taxi_id"))
        .select("trips", draw("seed", "order of ways").alias("draw"))
        .withColumn("range", shiftright("draw", 64 - _TIEBREAK_BITS))
    )
    bucket_keys = ["trips", "range"]
    offset = F.sum("count").over(Window.orderBy(desc("trips"), "range")) - col("count")
    bucket_offsets = (
        trajectories.groupBy(bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("before"))
    )
    rank = row_number().over(Window.partitionBy(bucket_keys).orderBy("draw"))
    return trajectories.join(bucket_offsets, bucket_keys).select(
        (col("before") + rank).alias("way_id"), "trips"
    )
