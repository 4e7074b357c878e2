"""Queries that add noise, audit it, and measure the privacy leakage of noisy reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushroute.functions.draws import new_secret
from hushroute.operators import exposure, noise_audits, perturb, reports
from hushroute.operators.reports import NOISY_PAIR_COLUMNS
from hushroute.operators.sampling import cap_trips_per_taxi
from hushroute.operators.trips import TRIP_COLUMNS, extract_trips
from hushroute.plans.release import release_anonymous_reports
from hushroute.queries.inputs import NARROW, STUDY_MECHANISM, WIDE, Inputs
from hushroute.session import make_scratch_path
from hushroute.settings import Mechanism


def perturb_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips within the first 5 zones, with newly perturbed endpoints."""
    inputs = Inputs(spark, data_dir)
    zones = inputs.zones.first(NARROW)
    trips = extract_trips(inputs.table("taxi_visits"), zones)
    noisy_trips = perturb.perturb_trips(trips, zones, STUDY_MECHANISM, new_secret())
    return noisy_trips.select(*TRIP_COLUMNS, *NOISY_PAIR_COLUMNS)


def anonymous_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release all trips as noisy pairs only, with a privacy budget of exactly 1 per endpoint."""
    inputs = Inputs(spark, data_dir)
    mechanism = Mechanism(epsilon=1.0, p=0.5, q_rule="exact")
    path = make_scratch_path(spark, "release")
    return release_anonymous_reports(
        inputs.table("taxi_visits"), path, inputs.zones, mechanism
    )


def capped_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample at most 20 random trips per taxi, weighted so that route totals stay unbiased."""
    inputs = Inputs(spark, data_dir)
    return cap_trips_per_taxi(inputs.table("taxi_visits"), inputs.zones, cap=20)


def report_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports per noisy pair in the 15-zone study."""
    return reports.build_report_histogram(Inputs(spark, data_dir).study_rows(WIDE))


def distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct noisy pairs in the 5-zone study."""
    return reports.get_distinct_noisy_pairs(Inputs(spark, data_dir).study_rows(NARROW))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delivered and valid reports per campaign."""
    inputs = Inputs(spark, data_dir)
    return reports.summarize_reports(
        inputs.table("device_reports"), inputs.table("campaigns")
    )


def approx_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct noisy pairs and likelihood rows per campaign."""
    inputs = Inputs(spark, data_dir)
    return reports.estimate_likelihood_table_sizes(
        inputs.table("device_reports"), inputs.table("campaigns")
    )


def noise_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and configured bit probabilities in the 15-zone study."""
    inputs = Inputs(spark, data_dir)
    valid_reports = inputs.study_rows(WIDE)
    zones = inputs.zones.first(WIDE)
    return noise_audits.compute_bit_rates(valid_reports, zones, STUDY_MECHANISM)


def noise_independence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise noise bit correlations in the 15-zone study, which should be near zero."""
    inputs = Inputs(spark, data_dir)
    valid_reports = inputs.study_rows(WIDE)
    zones = inputs.zones.first(WIDE)
    return noise_audits.compute_bit_correlations(valid_reports, zones, STUDY_MECHANISM)


def faulty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag taxis whose set-bit count is over five standard deviations from its expected value."""
    return noise_audits.compute_device_bit_scores(
        Inputs(spark, data_dir).device_reports("taxi_id"), 5.0
    )


def privacy_budget_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stated and actual privacy budget per taxi; malformed reports also consume budget."""
    inputs = Inputs(spark, data_dir)
    deduplicated_reports = reports.deduplicate_reports(
        inputs.table("device_reports"), "taxi_id"
    )
    return exposure.budget_per_taxi(
        reports.join_campaign_settings(deduplicated_reports, inputs.table("campaigns"))
    )


def home_zone_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each taxi's most visited zone can be inferred from its noisy reports."""
    inputs = Inputs(spark, data_dir)
    device_reports = inputs.device_reports("taxi_id")
    visits = inputs.table("taxi_visits")
    return exposure.home_zone_exposure(device_reports, visits, inputs.zones)


def decode_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely true route of each device report, given the planners' route priors."""
    inputs = Inputs(spark, data_dir)
    device_reports = inputs.device_reports()
    priors = inputs.table("route_priors")
    return exposure.decode_reports(device_reports, priors, inputs.zones)
