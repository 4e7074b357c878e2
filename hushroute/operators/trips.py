"""Extract trips between zones from taxi visits.

A taxi's visits are ordered by day, slot and zone code, nulls first. Every visit that has a day
and a slot, except the taxi's last, starts a trip to the zone of the next one. Visits outside the
zone list are dropped beforehand, so trips skip over them. Trips may be self-loops and have no time
limit, and visits are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from hushroute.functions.clock import (
    has_day_and_slot,
    is_valid_day_and_slot,
    slot_of_week,
)
from hushroute.operators.timelines import SkewProfile, Timelines, explode_copies
from hushroute.zones import Zones

VISIT_ORDER = ("day_no", "time_slot", "start_zone")
TRIP_COLUMNS = ("taxi_id", "day_no", "time_slot", "start_zone", "end_zone")

# Unique key of a trip, independent of the input layout; ``copy_no`` distinguishes duplicates.
TRIP_KEY = ("taxi_id", "day_no", "time_slot", "start_zone", "copy_no")


def project_visits(visits: DataFrame) -> DataFrame:
    """Select the taxi, time and zone columns, renaming ``dest`` to ``start_zone``."""
    return visits.select(
        "taxi_id", "day_no", "time_slot", col("dest").alias("start_zone")
    )


def filter_zones(visits: DataFrame, zones: Zones) -> DataFrame:
    """Keep projected visits whose zone exactly matches a listed code."""
    return visits.where(zones.contains("start_zone"))


def prepare_visits(visits: DataFrame, zones: Zones) -> DataFrame:
    """Reduce raw visits to the rows and columns needed for trip extraction."""
    return filter_zones(project_visits(visits), zones)


def build_taxi_timelines(
    visits: DataFrame, skew: SkewProfile | None = None
) -> Timelines:
    """Build a chronological timeline of projected visits for each taxi."""
    return Timelines.of(visits, "taxi_id", VISIT_ORDER, skew)


def with_next_stop(visits: DataFrame, skew: SkewProfile | None = None) -> DataFrame:
    """Add the zone of the taxi's next visit to projected visits as ``end_zone``.

    Each row represents ``copies`` identical visits. ``end_zone`` is null for a taxi's last visit.
    """
    timelines = build_taxi_timelines(visits, skew).with_next("start_zone", "end_zone")
    return timelines.rows.select(*TRIP_COLUMNS, "copies", "first_copy")


def with_next_stop_and_gap(visits: DataFrame) -> DataFrame:
    """Like ``with_next_stop``, but add the ``gap`` in half hours if both visit times are valid."""
    stop = struct(col("start_zone").alias("zone"), slot_of_week().alias("slot"))
    rows = (
        build_taxi_timelines(visits)
        .with_column("stop", stop)
        .with_next("stop", "next")
        .rows
    )
    return rows.withColumns(
        {"end_zone": col("next.zone"), "gap": col("next.slot") - slot_of_week()}
    ).select(*TRIP_COLUMNS, "gap", "copies")


def filter_complete_trips(stops: DataFrame) -> DataFrame:
    """Keep the stops that start a trip; each row then represents ``trips`` identical trips.

    This runs after ``with_next_stop``, so a visit without a time can still end a trip.
    """
    is_trip_start = has_day_and_slot() & col("end_zone").isNotNull()
    return stops.where(is_trip_start).withColumnRenamed("copies", "trips")


def extract_weighted_trips(visits: DataFrame, zones: Zones) -> DataFrame:
    """Extract weighted trips from raw visits. Aggregate by summing ``trips``, not counting rows."""
    return filter_complete_trips(with_next_stop(prepare_visits(visits, zones)))


def extract_trips(visits: DataFrame, zones: Zones) -> DataFrame:
    """Extract one row per trip from raw visits, unique on ``TRIP_KEY``."""
    return explode_copies(extract_weighted_trips(visits, zones), "trips")


def last_visit_has_time() -> Column:
    """Return an aggregate for whether a taxi's last visit has a time; null if no visit has one.

    Nulls sort first, so this is true exactly when some visit on its latest day has a time.
    """
    return F.max("day_no") == F.max(when(has_day_and_slot(), col("day_no")))


def count_trips_per_taxi(visits: DataFrame, zones: Zones) -> DataFrame:
    """Count the ``trips`` of each taxi without sorting."""
    last_visit_count = when(last_visit_has_time(), 1).otherwise(0)
    return (
        prepare_visits(visits, zones)
        .where(col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg((count_if(has_day_and_slot()) - last_visit_count).alias("trips"))
    )


def extract_trips_with_gaps(visits: DataFrame, zones: Zones) -> DataFrame:
    """Extract weighted trips with the ``gap`` in half hours between their two visits."""
    return filter_complete_trips(with_next_stop_and_gap(prepare_visits(visits, zones)))


def extract_trips_by_zone_count(
    visits: DataFrame, zones: Zones, sizes: Sequence[int]
) -> DataFrame:
    """Extract weighted trips among the first ``dest_size`` zones for several sizes in one sort.

    A smaller size skips more visits, so its trips are not a subset of a larger size's.
    """
    sizes = sorted(set(sizes))
    timelines = build_taxi_timelines(prepare_visits(visits, zones.first(sizes[-1])))
    end_zone_structs = []
    for size in sizes:
        in_study = zones.first(size).contains("start_zone")
        timelines = timelines.with_column("zone", when(in_study, col("start_zone")))
        timelines = timelines.with_next("zone", f"end_{size}")
        end_zone = when(in_study, col(f"end_{size}"))
        end_zone_structs.append(
            struct(lit(size).alias("dest_size"), end_zone.alias("end_zone"))
        )
    stops = timelines.rows.select(
        "taxi_id",
        *VISIT_ORDER,
        inline(array(*end_zone_structs)),
        "copies",
        "first_copy",
    )
    return filter_complete_trips(stops)


def extract_direct_trips(
    visits: DataFrame, zones: Zones, max_gap: int = 2
) -> DataFrame:
    """Extract weighted trips with no intermediate stop: consecutive visits to two different
    listed zones, at most ``max_gap`` half hours apart."""
    trips = filter_complete_trips(
        with_next_stop_and_gap(project_visits(visits).where(is_valid_day_and_slot()))
    )
    zone_changed = col("start_zone") != col("end_zone")
    return trips.where(
        has_listed_endpoints(zones) & zone_changed & (col("gap") <= max_gap)
    )


def extract_event_trips(
    events: DataFrame, entity: str, order: Sequence[str], location: str
) -> DataFrame:
    """Extract weighted trips ``(entity, start_place, end_place, trips)`` from an ordered event log.

    Rows with a null entity, location or first order column are dropped. The location breaks
    ties in the sort order.
    """
    sort_keys = [f"order_{index}" for index in range(len(order))]
    rows = events.select(
        col(entity).alias("entity"),
        *[col(column).alias(key) for column, key in zip(order, sort_keys)],
        col(location).alias("start_place"),
    ).where(col(sort_keys[0]).isNotNull() & col("start_place").isNotNull())
    timelines = Timelines.of(rows, "entity", [*sort_keys, "start_place"])
    return (
        timelines.with_next("start_place", "end_place")
        .rows.where(col("end_place").isNotNull())
        .select("entity", "start_place", "end_place", col("copies").alias("trips"))
    )


def has_listed_endpoints(zones: Zones) -> Column:
    """Check whether both ``start_zone`` and ``end_zone`` are in the zone list."""
    return zones.contains("start_zone") & zones.contains("end_zone")


def encode_trips(trips: DataFrame, zones: Zones) -> DataFrame:
    """One-hot encode the endpoints of trips or routes as ``origin_start`` and ``origin_end``."""
    return trips.withColumns(
        {"origin_start": zones.mask("start_zone"), "origin_end": zones.mask("end_zone")}
    )
