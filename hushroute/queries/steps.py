"""Queries for the components of EM: likelihoods, priors, posteriors and a single iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hushroute.operators import em_steps, likelihood
from hushroute.operators.estimates import estimate_from_priors, normalize_priors
from hushroute.operators.reports import (
    NOISY_PAIR_COLUMNS,
    RATE_COLUMNS,
    build_report_histogram,
    explode_endpoints,
    filter_valid_deliveries,
)
from hushroute.operators.routes import (
    ONE_HOT_ROUTE_COLUMNS,
    ROUTE_COLUMNS,
    count_labelled_routes,
)
from hushroute.operators.trips import encode_trips
from hushroute.queries.inputs import NARROW, WIDE, Inputs
from hushroute.session import repartition_evenly
from hushroute.settings import StopRule


def candidate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 225 candidate routes for 15 zones with their labelled trip counts (0 if none)."""
    candidates = em_steps.candidate_routes(spark, WIDE)
    route_counts = _count_travelled_routes(Inputs(spark, data_dir), WIDE)
    return candidates.join(route_counts, list(ONE_HOT_ROUTE_COLUMNS), "left").fillna(
        0, ["trips"]
    )


def uniform_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uniform initial weights of a 15-zone fit restricted to observed routes."""
    return em_steps.uniform_prior(
        _count_travelled_routes(Inputs(spark, data_dir), WIDE), WIDE
    )


def endpoint_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reported bit string's likelihood per zone under its campaign's noise rates."""
    inputs = Inputs(spark, data_dir)
    valid_deliveries = filter_valid_deliveries(
        inputs.table("device_reports"), inputs.table("campaigns")
    )
    bit_strings = (
        explode_endpoints(valid_deliveries, "campaign_id", *RATE_COLUMNS)
        .drop("side")
        .distinct()
    )
    zone_code = inputs.zones.code_at(col("zone_pos")).alias("zone_code")
    likelihoods = likelihood.endpoint_likelihoods(repartition_evenly(bit_strings))
    return likelihoods.select("campaign_id", "bits", zone_code, "likelihood")


def expand_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each 5-zone noisy pair to one row per route, with both endpoint likelihoods."""
    histogram = build_report_histogram(
        Inputs(spark, data_dir).study_reports(NARROW), RATE_COLUMNS
    )
    return likelihood.expand_reports(histogram, NARROW).select(
        *NOISY_PAIR_COLUMNS,
        *ONE_HOT_ROUTE_COLUMNS,
        "reports",
        "start_likelihood",
        "end_likelihood",
    )


def route_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 5-zone noisy pair with its report count and its likelihood given each route."""
    likelihoods = likelihood.route_likelihoods(expand_reports(spark, data_dir))
    return likelihoods.select(
        *NOISY_PAIR_COLUMNS, *ONE_HOT_ROUTE_COLUMNS, "reports", "prob"
    )


def em_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's posterior given each 5-zone noisy pair, using the planners' priors."""
    inputs = Inputs(spark, data_dir)
    zones = inputs.zones.first(NARROW)
    priors = encode_trips(normalize_priors(inputs.table("route_priors"), zones), zones)
    posteriors = em_steps.em_expectation_step(
        route_likelihoods(spark, data_dir), priors
    )
    return posteriors.select(
        *NOISY_PAIR_COLUMNS, *ROUTE_COLUMNS, "reports", "posterior"
    )


def em_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-zone weights and step size after one EM iteration from the planners' priors."""
    inputs = Inputs(spark, data_dir)
    histogram = build_report_histogram(inputs.study_reports(WIDE), RATE_COLUMNS)
    priors = inputs.table("route_priors")
    zones = inputs.zones.first(WIDE)
    updated_weights = estimate_from_priors(
        histogram, priors, zones, StopRule.exactly(1)
    )
    step_size = F.max(F.abs(col("theta") - col("prior"))).over(Window.partitionBy())
    return updated_weights.select(
        *ROUTE_COLUMNS, "prior", "theta", step_size.alias("step_size")
    )


def em_step_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest weight change in the first 5-zone EM iteration from a uniform prior."""
    histogram = build_report_histogram(
        Inputs(spark, data_dir).study_reports(NARROW), RATE_COLUMNS
    )
    likelihoods = likelihood.route_likelihoods(
        likelihood.expand_reports(histogram, NARROW)
    )
    prior = em_steps.uniform_prior(em_steps.candidate_routes(spark, NARROW), NARROW)
    updated_weights = em_steps.em_maximization_step(
        histogram, em_steps.em_expectation_step(likelihoods, prior)
    )
    return em_steps.em_step_size(prior, updated_weights)


def _count_travelled_routes(inputs: Inputs, width: int) -> DataFrame:
    zones = inputs.zones.first(width)
    counts = count_labelled_routes(inputs.study_rows(width), zones)
    return encode_trips(counts, zones).select(*ONE_HOT_ROUTE_COLUMNS, "trips")
