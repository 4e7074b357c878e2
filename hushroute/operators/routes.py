"""Route tables: counts, probabilities and rankings per ordered pair of zones.

Trips are aggregated by route first. Downstream steps process at most ``len(zones) ** 2``
rows per group, which is why windows over a whole route table are safe here.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    row_number,
    try_divide,
    when,
)

from hushroute.bounded import collect_bounded, create_local_df
from hushroute.operators.trips import encode_trips, has_listed_endpoints
from hushroute.zones import Zones

ROUTE_COLUMNS = ("start_zone", "end_zone")
ONE_HOT_ROUTE_COLUMNS = ("origin_start", "origin_end")

# Round estimates before ranking so that floating-point summation order cannot reorder ties.
RANKING_DECIMALS = 9


def route_counts(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum weighted trips per route and ``by`` group. Routes with no trips are omitted."""
    return trips.groupBy(*by, *ROUTE_COLUMNS).agg(F.sum("trips").alias("trips"))


def count_labelled_routes(
    df: DataFrame, zones: Zones, by: Sequence[str] = ()
) -> DataFrame:
    """Count labelled rows per true route, ignoring rows with an endpoint not in ``zones``."""
    return route_counts(
        df.where(has_listed_endpoints(zones)).withColumn("trips", lit(1)), by
    )


def share_of_total(column: str, by: Sequence[str] = ()) -> Column:
    """Normalize a route table column to sum to 1 per ``by`` group; return null if it sums to 0."""
    return try_divide(column, F.sum(column).over(Window.partitionBy(*by)))


def compute_route_probabilities(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``prob``, the route's share of all trips in its ``by`` group."""
    return counts.withColumn("prob", share_of_total("trips", by))


def build_origin_table(counts: DataFrame, zones: Zones) -> DataFrame:
    """Return route probabilities keyed by one-hot masks, the storage format of the ground truth."""
    return encode_trips(compute_route_probabilities(counts), zones).select(
        *ONE_HOT_ROUTE_COLUMNS, "prob"
    )


def number_routes(routes: DataFrame) -> DataFrame:
    """Add a 1-based ``route_no`` in mask string order and rename ``prob`` to ``origin_prob``."""
    route_no = row_number().over(Window.orderBy(*ONE_HOT_ROUTE_COLUMNS))
    return routes.withColumnRenamed("prob", "origin_prob").withColumn(
        "route_no", route_no
    )


def route_rank(score: str | Column, by: Sequence[str] = ()) -> Column:
    """Rank from 1 by descending score per ``by`` group, breaking ties by ascending zone code."""
    window = Window.partitionBy(*by).orderBy(
        F.round(score, RANKING_DECIMALS).desc(), *ROUTE_COLUMNS
    )
    return row_number().over(window)


def get_top_routes(
    routes: DataFrame, k: int, score: str | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` routes by score in each ``by`` group, with their ``route_rank``."""
    return routes.withColumn("route_rank", route_rank(score, by)).where(
        col("route_rank") <= k
    )


def compute_transition_probabilities(
    routes: DataFrame, weight_column: str = "trips"
) -> DataFrame:
    """Add ``prob`` and ``dest_rank``: each destination's probability and rank per start zone."""
    keys = ["start_zone"]
    return routes.withColumns(
        {
            "prob": share_of_total(weight_column, keys),
            "dest_rank": route_rank(weight_column, keys),
        }
    )


def compute_place_probabilities(trips: DataFrame) -> DataFrame:
    """Compute trip counts and probabilities between free-text places.

    Place cardinality is unbounded, so the total comes from a scalar subquery instead of a window.
    """
    counts = trips.groupBy("start_place", "end_place").agg(
        F.sum("trips").alias("trips")
    )
    return counts.withColumn(
        "prob", col("trips") / counts.select(F.sum("trips")).scalar()
    )


def zone_flows(counts: DataFrame, zones: Zones) -> DataFrame:
    """Count departures, arrivals and intra-zone trips per zone, including zones with no trips."""
    zone_code = explode(lit(list(zones.codes)))
    all_zones = counts.sparkSession.range(1, numPartitions=1).select(
        zone_code.alias("zone_code")
    )
    routes_by_zone = counts.withColumn(
        "zone_code", explode(array_distinct(array(*ROUTE_COLUMNS)))
    )

    def sum_trips_if(condition: Column) -> Column:
        return F.sum(when(condition, col("trips")).otherwise(0))

    return (
        routes_by_zone.unionByName(all_zones, allowMissingColumns=True)
        .groupBy("zone_code")
        .agg(
            sum_trips_if(col("end_zone") != col("zone_code")).alias("departures"),
            sum_trips_if(col("start_zone") != col("zone_code")).alias("arrivals"),
            sum_trips_if(col("start_zone") == col("end_zone")).alias("stays"),
        )
        .withColumn("net_inflow", col("arrivals") - col("departures"))
    )


def collect_route_matrix(
    routes: DataFrame, zones: Zones, value_column: str
) -> np.ndarray:
    """Collect a column into an origin-destination matrix in zone order; missing routes are 0."""
    zone_index = {code: index for index, code in enumerate(zones.codes)}
    matrix = np.zeros((len(zones), len(zones)))
    rows = collect_bounded(
        routes.select(*ROUTE_COLUMNS, value_column), matrix.size, "route table"
    )
    for start, end, value in rows:
        matrix[zone_index[start], zone_index[end]] = value
    return matrix


def compute_smoothed_transitions(trip_counts: np.ndarray) -> np.ndarray:
    """Normalize each row of a ``collect_route_matrix`` result after adding one pseudocount, split
    by the overall arrival distribution. This ranks unseen routes by destination popularity.
    """
    arrival_prior = (trip_counts.sum(axis=0) + 1) / (
        trip_counts.sum() + len(trip_counts)
    )
    return (trip_counts + arrival_prior) / (trip_counts.sum(axis=1, keepdims=True) + 1)


def compute_stationary_shares(
    counts: DataFrame, zones: Zones, steps: int = 100
) -> DataFrame:
    """Compute each zone's fleet share after ``steps`` transitions from a uniform distribution.

    A zone with no outgoing trips transitions to every zone with equal probability.
    """
    trip_counts = collect_route_matrix(counts, zones, "trips")
    trip_counts[trip_counts.sum(axis=1) == 0] = 1
    transitions = trip_counts / trip_counts.sum(axis=1, keepdims=True)
    shares = np.linalg.matrix_power(transitions, steps).mean(axis=0)
    return create_local_df(
        counts.sparkSession, zip(zones.codes, shares), "zone_code string, share double"
    )
