"""Queries that recover route distributions from noisy reports and evaluate their accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from hushroute.functions.clock import is_valid_day_and_slot
from hushroute.operators import (
    bootstrap,
    em_steps,
    estimates,
    evaluation,
    moments,
    passages,
    screening,
)
from hushroute.operators.reports import RATE_COLUMNS, build_report_histogram
from hushroute.operators.routes import ROUTE_COLUMNS, get_top_routes
from hushroute.plans import sweeps, ways
from hushroute.plans.breakdowns import store_campaign_routes
from hushroute.plans.progress import fit_campaigns_with_progress
from hushroute.queries.inputs import (
    HUNDRED_STEPS,
    NARROW,
    STUDY_MECHANISM,
    STUDY_SIZES,
    UNTIL_CONVERGED,
    WIDE,
    Inputs,
)
from hushroute.session import make_scratch_path
from hushroute.settings import Mechanism

_CAMPAIGN_KEY = ["campaign_id"]


def em_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all 5-zone routes with EM, stopping on convergence and using no ground truth."""
    inputs = Inputs(spark, data_dir)
    histogram = build_report_histogram(inputs.study_reports(NARROW), RATE_COLUMNS)
    estimate = estimates.estimate_routes(histogram, inputs.zones, UNTIL_CONVERGED)
    return estimate.select(*ROUTE_COLUMNS, "theta", "iterations", "converged")


def normalize_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop self-loops from the 5-zone route estimate and renormalize it to sum to 1."""
    inter_zone_routes = em_fit(spark, data_dir).where(
        col("start_zone") != col("end_zone")
    )
    return em_steps.normalize_estimate(inter_zone_routes).select(
        *ROUTE_COLUMNS, col("theta").alias("noise_prob")
    )


def em_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step size and log-likelihood of each EM iteration in the 15-zone fit."""
    histogram = build_report_histogram(
        Inputs(spark, data_dir).study_reports(WIDE), RATE_COLUMNS
    )
    return estimates.trace_fit(histogram, UNTIL_CONVERGED)


def em_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start the 15-zone fit from the planners' priors, restricted to the routes they allow."""
    inputs = Inputs(spark, data_dir)
    histogram = build_report_histogram(inputs.study_reports(WIDE), RATE_COLUMNS)
    priors = inputs.table("route_priors")
    zones = inputs.zones.first(WIDE)
    estimate = estimates.estimate_from_priors(histogram, priors, zones, UNTIL_CONVERGED)
    return estimate.select(*ROUTE_COLUMNS, "theta", "iterations")


def em_fit_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each campaign until it converges and write the results partitioned by campaign."""
    inputs = Inputs(spark, data_dir)
    path = make_scratch_path(spark, "campaign-routes")
    deliveries = inputs.table("device_reports")
    campaigns = inputs.table("campaigns")
    return store_campaign_routes(
        deliveries, campaigns, path, inputs.zones, UNTIL_CONVERGED
    )


def em_live_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every campaign and return the progress log of step size and seconds per iteration."""
    inputs = Inputs(spark, data_dir)
    path = make_scratch_path(spark, "watched-routes")
    deliveries = inputs.table("device_reports")
    campaigns = inputs.table("campaigns")
    return fit_campaigns_with_progress(
        deliveries, campaigns, path, inputs.zones, UNTIL_CONVERGED
    )


def em_fit_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool campaigns by zone count and fit each pool, using each report's own noise parameters."""
    inputs = Inputs(spark, data_dir)
    histogram = build_report_histogram(
        inputs.device_reports(), ["dest_size", *RATE_COLUMNS]
    )
    estimate = estimates.estimate_routes(
        histogram, inputs.zones, HUNDRED_STEPS, ["dest_size"]
    )
    return estimate.select("dest_size", *ROUTE_COLUMNS, "theta", "reports")


def em_fit_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 5-zone study separately for each half-hour slot of the week."""
    inputs = Inputs(spark, data_dir)
    slot_keys = ["day_no", "time_slot"]
    histogram = build_report_histogram(
        inputs.study_reports(NARROW).where(is_valid_day_and_slot()),
        [*slot_keys, *RATE_COLUMNS],
    )
    estimate = estimates.estimate_routes(
        histogram, inputs.zones, HUNDRED_STEPS, slot_keys
    )
    return estimate.select(*slot_keys, *ROUTE_COLUMNS, "theta", "reports")


def em_zone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's share of trip origins and of trip destinations per campaign."""
    inputs = Inputs(spark, data_dir)
    reports = inputs.device_reports()
    return estimates.estimate_zone_shares(
        reports, inputs.zones, HUNDRED_STEPS, _CAMPAIGN_KEY
    )


def em_holdout_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 15-zone study on odd days and score each iteration on the held-out reports."""
    is_odd_day = pmod("day_no", lit(2)) == 1
    return estimates.holdout_scores(
        Inputs(spark, data_dir).study_reports(WIDE), is_odd_day, 100
    )


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 5-zone study with standard errors and 95% confidence intervals from 200 resamples."""
    inputs = Inputs(spark, data_dir)
    histogram = build_report_histogram(inputs.study_reports(NARROW), RATE_COLUMNS)
    return bootstrap.bootstrap_intervals(
        histogram, inputs.zones, HUNDRED_STEPS, resamples=200
    )


def top_route_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each 5-zone route ranks in the top five across 200 bootstrap resamples."""
    inputs = Inputs(spark, data_dir)
    histogram = build_report_histogram(inputs.study_reports(NARROW), RATE_COLUMNS)
    return bootstrap.rank_stability(
        histogram, inputs.zones, HUNDRED_STEPS, k=5, resamples=200
    )


def screened_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each campaign's routes with and without reports from faulty devices."""
    inputs = Inputs(spark, data_dir)
    reports = inputs.device_reports("taxi_id")
    return screening.fit_screened_routes(
        reports, inputs.zones, HUNDRED_STEPS, _CAMPAIGN_KEY
    )


def debiased_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unbiased route probabilities and standard errors per campaign in a single pass."""
    inputs = Inputs(spark, data_dir)
    return moments.estimate_debiased_routes(
        inputs.device_reports(), inputs.zones, _CAMPAIGN_KEY
    )


def route_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five route estimates that changed most for each campaign and week."""
    inputs = Inputs(spark, data_dir)
    return moments.compute_route_drift(
        inputs.device_reports("sent_at"), inputs.zones, _CAMPAIGN_KEY, k=5
    )


def compare_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true and recovered probability of every route in the 5-zone study."""
    return _recover_and_compare(spark, data_dir, NARROW).select(
        *ROUTE_COLUMNS, "origin_prob", "noise_prob"
    )


def top_recovered_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top ten two-leg paths over 15 zones from each taxi's consecutive noisy trips."""
    inputs = Inputs(spark, data_dir)
    path = make_scratch_path(spark, "path-weights")
    reports = inputs.table("noisy_trips_wide")
    zones = inputs.zones.first(WIDE)
    weights = ways.store_path_weights(
        reports, path, zones, STUDY_MECHANISM, HUNDRED_STEPS
    )
    return passages.get_top_recovered_paths(weights, 10)


def reconstruct_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely zone of each stop in a taxi's trajectory from its linked reports."""
    inputs = Inputs(spark, data_dir)
    path = make_scratch_path(spark, "reconstructed-ways")
    deliveries = inputs.table("device_reports")
    campaigns = inputs.table("campaigns")
    return ways.store_reconstructed_trajectories(
        deliveries, campaigns, path, inputs.zones, UNTIL_CONVERGED
    )


def synthetic_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthesize trajectories from the recovered 15-zone routes to analyse instead of real ones."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_scratch_path(spark, "synthetic-ways")
    reports = inputs.table("noisy_trips_wide")
    zones = inputs.zones.first(WIDE)
    return ways.release_synthetic_trajectories(
        reports, output_dir, zones, STUDY_MECHANISM, HUNDRED_STEPS
    )


def top_recovered_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten 15-zone routes by recovered probability, with their true probability."""
    ranked = get_top_routes(
        _recover_and_compare(spark, data_dir, WIDE), 10, "noise_prob"
    )
    return ranked.select("route_rank", *ROUTE_COLUMNS, "noise_prob", "origin_prob")


def estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and top-ten overlap of the 15-zone estimate against the ground truth."""
    return evaluation.estimate_error(_recover_and_compare(spark, data_dir, WIDE), k=10)


def recovered_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recovered and true transition probabilities for the 5-zone study."""
    return evaluation.compare_transitions(_recover_and_compare(spark, data_dir, NARROW))


def accuracy_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the 5-zone fit on one to seven cumulative days of reports."""
    inputs = Inputs(spark, data_dir)
    reports = inputs.study_reports(NARROW)
    zones = inputs.zones.first(NARROW)
    return evaluation.accuracy_by_volume(reports, zones, HUNDRED_STEPS)


def epsilon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perturb the 5-zone trips and recover the routes for each privacy budget from 1 to 4."""
    inputs = Inputs(spark, data_dir)
    sweep_results = sweeps.epsilon_sweep(
        inputs.table("taxi_visits"),
        make_scratch_path(spark, "sweep-histograms"),
        inputs.zones.first(NARROW),
        [Mechanism(epsilon, p=0.5) for epsilon in (1, 2, 3, 4)],
        HUNDRED_STEPS,
    )
    return sweep_results.withColumn("epsilon", col("epsilon").cast("int"))


def zone_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perturb and recover the 5-, 15- and 25-zone studies three times each and report the error."""
    inputs = Inputs(spark, data_dir)
    visits = inputs.table("taxi_visits")
    return sweeps.zone_count_sweep(
        visits, inputs.zones, STUDY_SIZES, STUDY_MECHANISM, HUNDRED_STEPS, runs=3
    )


def _recover_and_compare(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    reports = inputs.study_reports(width)
    zones = inputs.zones.first(width)
    return evaluation.recover_labelled(reports, zones, HUNDRED_STEPS)
