"""Prepare priors for EM fits and convert results to route estimates, traces and zone shares."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    floor,
    get,
    lit,
    posexplode,
    size,
    transform,
    try_divide,
)

from hushroute.bounded import create_local_df
from hushroute.operators.em_fit import fit_routes
from hushroute.operators.reports import (
    NOISY_PAIR_COLUMNS,
    RATE_COLUMNS,
    build_report_histogram,
    explode_endpoints,
)
from hushroute.operators.routes import (
    RANKING_DECIMALS,
    ROUTE_COLUMNS,
    collect_route_matrix,
    share_of_total,
)
from hushroute.operators.trips import has_listed_endpoints
from hushroute.settings import StopRule
from hushroute.zones import Zones


def normalize_priors(priors: DataFrame, zones: Zones) -> DataFrame:
    """Normalise manually maintained route weights into ``theta``, summing to 1.

    Only positive weights between listed zones are kept. Weights of duplicate routes are summed.
    """
    valid = priors.where(has_listed_endpoints(zones) & (col("weight") > 0))
    # Weights have an arbitrary scale; divide by the maximum so their sum cannot overflow.
    scaled = valid.withColumn(
        "weight", col("weight") / valid.agg(F.max("weight")).scalar()
    )
    summed = scaled.groupBy(*ROUTE_COLUMNS).agg(F.sum("weight").alias("theta"))
    return summed.withColumn("theta", share_of_total("theta"))


def create_initial_weights(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """Convert a start-by-end weight matrix to the ``start`` DataFrame for an ungrouped fit."""
    if not (weights >= 0).all() or not weights.any():
        raise ValueError(
            "a fit needs non-negative start weights, at least one of them positive"
        )
    row = (*weights.shape, weights.ravel().tolist())
    return create_local_df(
        spark, [row], "start_width int, end_width int, theta array<double>"
    )


def fits_to_route_estimates(fits: DataFrame, zones: Zones) -> DataFrame:
    """Explode each fit into one row per route, with zone codes and the weight as ``theta``."""
    route_index = col("_cell")
    end_width = col("end_width")
    fit_columns = fits.drop("theta", "deltas", "scores").columns
    return fits.select(
        *fit_columns, posexplode("theta").alias("_cell", "theta")
    ).select(
        *fit_columns,
        zones.code_at(floor(route_index / end_width) + 1).alias("start_zone"),
        zones.code_at(route_index % end_width + 1).alias("end_zone"),
        "theta",
    )


def estimate_routes(
    histogram: DataFrame, zones: Zones, stop: StopRule, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit all routes for each group from uniform weights and return a route table."""
    return fits_to_route_estimates(fit_routes(histogram, stop, group_cols), zones)


def estimate_from_priors(
    histogram: DataFrame, priors: DataFrame, zones: Zones, stop: StopRule
) -> DataFrame:
    """Fit only the routes that ``priors`` allow, starting from their weights (``prior``)."""
    spark = histogram.sparkSession
    weights = collect_route_matrix(normalize_priors(priors, zones), zones, "theta")
    allowed_routes = create_local_df(
        spark,
        [
            (zones.codes[i], zones.codes[j], weights[i, j])
            for i, j in np.argwhere(weights)
        ],
        "start_zone string, end_zone string, prior double",
    )
    if weights.any():
        fits = fit_routes(histogram, stop, start=create_initial_weights(spark, weights))
    else:
        fits = fit_routes(histogram.where(lit(False)), stop)
    return fits_to_route_estimates(fits, zones).join(
        allowed_routes, list(ROUTE_COLUMNS)
    )


def estimate_zone_shares(
    reports: DataFrame, zones: Zones, stop: StopRule, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Estimate the start and end zone distributions, fitting each ``side`` independently.

    Each side is modelled as a route whose other endpoint has only one possible zone.
    """
    endpoints = explode_endpoints(reports, *group_cols, *RATE_COLUMNS).withColumns(
        {"noise_start": col("bits"), "noise_end": lit("0")}
    )
    histogram = build_report_histogram(endpoints, [*group_cols, "side", *RATE_COLUMNS])
    return estimate_routes(histogram, zones, stop, [*group_cols, "side"]).select(
        *group_cols,
        "side",
        col("start_zone").alias("zone_code"),
        col("theta").alias("share"),
    )


def trace_fit(histogram: DataFrame, stop: StopRule) -> DataFrame:
    """Return one row per iteration, with its largest weight change and resulting log-likelihood."""
    fit = fit_routes(histogram, stop, scored="reports")
    steps = fit.select(
        "scores",
        size("theta").alias("routes"),
        posexplode("deltas").alias("index", "delta"),
    )
    return steps.select(
        (col("index") + 1).alias("iteration"),
        "delta",
        get("scores", col("index") + 1).alias("log_likelihood"),
        (col("delta") < stop.threshold / col("routes")).alias("converged"),
    )


def holdout_scores(
    reports: DataFrame, is_training: Column, num_steps: int
) -> DataFrame:
    """Fit on the training set and score the holdout set initially and after each iteration.

    ``holdout_score`` is the mean holdout log-likelihood, and ``best`` marks its first maximum;
    later iterations overfit. Reports with a null ``is_training`` go to the holdout set.
    """
    in_training_set = coalesce(is_training, lit(False))
    histogram = reports.groupBy(*RATE_COLUMNS, *NOISY_PAIR_COLUMNS).agg(
        count_if(in_training_set).alias("reports"),
        count_if(~in_training_set).alias("held_out"),
    )
    fit = fit_routes(histogram, StopRule.exactly(num_steps), scored="held_out")
    means = fit.select(
        transform("scores", lambda s: try_divide(s, "scored")).alias("means")
    )
    rounded = transform("means", lambda mean: F.round(mean, RANKING_DECIMALS))
    return means.select(
        (array_position(rounded, array_max(rounded)) - 1).alias("best_iteration"),
        posexplode("means").alias("iteration", "holdout_score"),
    ).select(
        "iteration",
        "holdout_score",
        col("iteration").eqNullSafe(col("best_iteration")).alias("best"),
    )
