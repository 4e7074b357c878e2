"""Queries on ground-truth visits: trips, routes, paths, audits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushroute.operators import paths, routes, trip_audits, trips
from hushroute.operators.routes import ONE_HOT_ROUTE_COLUMNS, ROUTE_COLUMNS
from hushroute.operators.timelines import explode_copies
from hushroute.operators.trips import TRIP_COLUMNS
from hushroute.plans.breakdowns import store_routes_by_size
from hushroute.plans.incremental import IncrementalRouteStore
from hushroute.plans.samples import store_taxi_samples
from hushroute.queries.inputs import STUDY_SIZES, WIDE, Inputs
from hushroute.session import make_scratch_path


def project_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the taxi, time and zone columns of every visit."""
    return trips.project_visits(Inputs(spark, data_dir).table("taxi_visits"))


def filter_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter visits to those used in a 15-zone study."""
    inputs = Inputs(spark, data_dir)
    return trips.prepare_visits(inputs.table("taxi_visits"), inputs.zones.first(WIDE))


def next_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the taxi's next zone to each visit in the 15-zone study (null for its last visit)."""
    return explode_copies(trips.with_next_stop(filter_zones(spark, data_dir))).select(
        *TRIP_COLUMNS
    )


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per complete trip in a 15-zone study."""
    inputs = Inputs(spark, data_dir)
    trips_df = trips.extract_trips(
        inputs.table("taxi_visits"), inputs.zones.first(WIDE)
    )
    return trips_df.select(*TRIP_COLUMNS)


def extract_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per trip across all zones and add one-hot encodings of both endpoints."""
    inputs = Inputs(spark, data_dir)
    trips_df = trips.extract_trips(inputs.table("taxi_visits"), inputs.zones)
    return trips.encode_trips(trips_df.select(*TRIP_COLUMNS), inputs.zones)


def encode_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the labelled 15-zone trips; zones outside the study encode to null."""
    inputs = Inputs(spark, data_dir)
    labelled_trips = inputs.table("noisy_trips_wide").select(*TRIP_COLUMNS)
    return trips.encode_trips(labelled_trips, inputs.zones.first(WIDE))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and share per observed one-hot route, numbered in lexicographic order."""
    inputs = Inputs(spark, data_dir)
    encoded_routes = trips.encode_trips(
        routes.compute_route_probabilities(inputs.route_counts()), inputs.zones
    )
    return routes.number_routes(
        encoded_routes.select(*ONE_HOT_ROUTE_COLUMNS, "trips", "prob")
    )


def route_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and share of all trips per observed route, keyed by zone codes."""
    return routes.compute_route_probabilities(Inputs(spark, data_dir).route_counts())


def number_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numbered origin table from the valid, labelled trips of the 15-zone study."""
    inputs = Inputs(spark, data_dir)
    zones = inputs.zones.first(WIDE)
    counts = routes.count_labelled_routes(inputs.study_rows(WIDE), zones)
    return routes.number_routes(routes.build_origin_table(counts, zones))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count, with their share of all trips."""
    ranked = routes.get_top_routes(route_probabilities(spark, data_dir), 10, "trips")
    return ranked.select("route_rank", *ROUTE_COLUMNS, "trips", "prob")


def top_routes_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three routes by trip count for each half-hour departure slot."""
    inputs = Inputs(spark, data_dir)
    slot_keys = ["day_no", "time_slot"]
    weighted_trips = trips.extract_weighted_trips(
        inputs.table("taxi_visits"), inputs.zones
    )
    probabilities = routes.compute_route_probabilities(
        routes.route_counts(weighted_trips, slot_keys), slot_keys
    )
    ranked = routes.get_top_routes(probabilities, 3, "trips", slot_keys)
    return ranked.select(*slot_keys, "route_rank", *ROUTE_COLUMNS, "trips", "prob")


def transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each destination's probability and rank given the start zone."""
    return routes.compute_transition_probabilities(
        Inputs(spark, data_dir).route_counts()
    )


def true_routes_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write route probabilities for the 5-, 15- and 25-zone studies, partitioned by zone count."""
    inputs = Inputs(spark, data_dir)
    path = make_scratch_path(spark, "routes-by-size")
    return store_routes_by_size(
        inputs.table("taxi_visits"), path, inputs.zones, STUDY_SIZES
    )


def direct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route probabilities from inter-zone trips of at most an hour that skip no visits."""
    inputs = Inputs(spark, data_dir)
    direct_trips = trips.extract_direct_trips(
        inputs.table("taxi_visits"), inputs.zones, max_gap=2
    )
    return routes.compute_route_probabilities(routes.route_counts(direct_trips))


def timed_event_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route probabilities for user transitions between event types in a timestamped log."""
    events = Inputs(spark, data_dir).table("events")
    transitions = trips.extract_event_trips(
        events, "user_id", ["ts", "event_id"], "event_type"
    )
    return routes.compute_place_probabilities(transitions)


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departures, arrivals, stays and net inflow for every zone."""
    inputs = Inputs(spark, data_dir)
    return routes.zone_flows(inputs.route_counts(), inputs.zones)


def stationary_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zone distribution after 100 steps of the observed Markov chain from uniform."""
    inputs = Inputs(spark, data_dir)
    return routes.compute_stationary_shares(
        inputs.route_counts(), inputs.zones, steps=100
    )


def incremental_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route counts and their deltas after each daily batch.

    The first run stops after three batches, and a new run processes the rest.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = make_scratch_path(spark, "route-ledger")
    visits = inputs.table("taxi_visits")
    IncrementalRouteStore(spark, output_dir, inputs.zones).catch_up(visits, at_most=3)
    store = IncrementalRouteStore(spark, output_dir, inputs.zones)
    store.catch_up(visits)
    return store.history()


def top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent three-zone paths, with the number of taxis that took each."""
    inputs = Inputs(spark, data_dir)
    ranked = paths.get_top_paths(
        inputs.table("taxi_visits"), inputs.zones, length=3, k=10
    )
    return ranked.withColumnsRenamed(
        {"stop_1": "start_zone", "stop_2": "via_zone", "stop_3": "end_zone"}
    )


def frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five-zone paths that account for at least 1 in 2,000 path occurrences."""
    inputs = Inputs(spark, data_dir)
    return paths.find_frequent_paths(
        inputs.table("taxi_visits"), inputs.zones, 5, min_share=0.0005
    )


def visit_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits that start a trip, and break down the rest by exclusion reason."""
    inputs = Inputs(spark, data_dir)
    return trip_audits.audit_visit_outcomes(inputs.table("taxi_visits"), inputs.zones)


def trip_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time gaps and count trips with missing or tied visit times per route."""
    inputs = Inputs(spark, data_dir)
    return trip_audits.summarize_gaps(
        trips.extract_trips_with_gaps(inputs.table("taxi_visits"), inputs.zones)
    )


def gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 gap between visits per route, in half-hour slots."""
    inputs = Inputs(spark, data_dir)
    trips_with_gaps = trips.extract_trips_with_gaps(
        inputs.table("taxi_visits"), inputs.zones
    )
    return trip_audits.compute_gap_quantiles(trips_with_gaps, (50, 90, 99))


def approx_taxis_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct taxi count per route."""
    inputs = Inputs(spark, data_dir)
    weighted_trips = trips.extract_weighted_trips(
        inputs.table("taxi_visits"), inputs.zones
    )
    return trip_audits.estimate_taxis_per_route(weighted_trips)


def sample_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store nested 10% and 1% taxi-level samples and return each taxi's sample membership."""
    visits = Inputs(spark, data_dir).table("taxi_visits")
    output_dir = make_scratch_path(spark, "samples")
    return store_taxi_samples(visits, output_dir, {"small": 0.01, "large": 0.1})
