"""Recover route probabilities from stage tables and compare them with the ground truth.

Only routes in the origin stage are fitted, each initialized to ``1 / width ** 2``. To recover
routes without ground truth, see ``hushroute.plans.resume`` or ``estimate_routes``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hushroute.bounded import collect_bounded
from hushroute.functions.bits import one_hot_masks
from hushroute.operators.em_fit import MAX_TASK_PAIRS, RouteFitter, FitStep
from hushroute.operators.em_steps import run_em, normalize_estimate, uniform_prior
from hushroute.operators.estimates import (
    fits_to_route_estimates,
    create_initial_weights,
)
from hushroute.operators.evaluation import compare_with_truth
from hushroute.operators.reports import (
    NOISY_PAIR_COLUMNS,
    RATE_COLUMNS,
    ReportProfile,
    profile_reports,
    build_report_histogram,
    with_mechanism,
)
from hushroute.operators.routes import ONE_HOT_ROUTE_COLUMNS, ROUTE_COLUMNS
from hushroute.plans.prepare import read_valid_reports
from hushroute.session import checkpoint_table
from hushroute.settings import Mechanism, StopRule
from hushroute.sources import schemas
from hushroute.sources.stages import export_result_csv, read_stage, read_stage_settings
from hushroute.zones import MAX_ROUTES, Zones

log = logging.getLogger(__name__)


def recover_routes(
    spark: SparkSession,
    origin_path: str,
    noise_path: str,
    result_path: str,
    mechanism: Mechanism = Mechanism(),
    stop: StopRule = StopRule(),
    fmt: str = "parquet",
    external: bool = False,
    task_pairs: int = MAX_TASK_PAIRS,
) -> DataFrame:
    """Recover routes from the origin and noise stages, and export them to ``<result>/<width>``.

    Likelihoods are computed on the fly, so use this variant at scale. With more than
    ``task_pairs`` distinct pairs, each iteration runs as a distributed pass and is logged on
    completion; smaller fits take seconds, and their iterations are logged afterwards. For
    ``external``, see ``read_stage``.
    """
    mechanism.require_signal()
    origin = read_stage(spark, origin_path, schemas.ORIGIN_STAGE, fmt, external)
    reports, profile = read_valid_reports(
        spark, noise_path, mechanism, fmt, external=external
    )
    _require_reports(profile, noise_path)
    masks = one_hot_masks(profile.width)
    prior = np.zeros((profile.width, profile.width))
    for start, end in _collect_validated_routes(origin, origin_path, masks):
        prior[masks.index(start), masks.index(end)] = 1 / prior.size
    _log_settings(profile.width, profile.usable, stop)

    histogram = with_mechanism(build_report_histogram(reports), mechanism)
    fitter = RouteFitter(histogram, task_pairs=task_pairs)
    logged_steps: list[FitStep] = []
    fit = checkpoint_table(
        fitter.fit(
            stop, create_initial_weights(spark, prior), on_step=logged_steps.append
        )
    )
    deltas, converged = fit.select("deltas", "converged").collect()[0]
    for step, delta in enumerate([] if logged_steps else deltas, start=1):
        log.info("step %d: largest change %.6g", step, delta)
    log.info(
        "%s after %d steps", "converged" if converged else "not converged", len(deltas)
    )

    estimate = fits_to_route_estimates(fit, Zones(masks)).withColumnsRenamed(
        dict(zip(ROUTE_COLUMNS, ONE_HOT_ROUTE_COLUMNS))
    )
    fitted_routes = estimate.join(origin, list(ONE_HOT_ROUTE_COLUMNS), "semi")
    return _export_comparison(fitted_routes, origin, result_path, profile.width)


def recover_routes_from_likelihoods(
    spark: SparkSession,
    origin_path: str,
    noise_path: str,
    likelihood_path: str,
    result_path: str,
    stop: StopRule = StopRule(),
    fmt: str = "parquet",
    external: bool = False,
) -> DataFrame:
    """Recover routes like ``recover_routes``, using a precomputed likelihood stage.

    Raises ``ValueError`` if the stage was built from different reports or bit probabilities.
    """
    origin = read_stage(spark, origin_path, schemas.ORIGIN_STAGE, fmt, external)
    likelihoods = read_stage(
        spark, likelihood_path, schemas.LIKELIHOOD_STAGE, fmt, external
    )
    reports, profile = read_valid_reports(
        spark, noise_path, None, fmt, external=external
    )
    _require_reports(profile, noise_path)
    width = profile.width
    _collect_validated_routes(origin, origin_path, one_hot_masks(width))
    likelihood_profile = profile_reports(likelihoods, width)
    if likelihood_profile.rejected:
        raise ValueError(
            f"the stage {likelihood_path} does not have the reports' width {width}"
        )
    if not likelihood_profile.usable:
        raise ValueError(f"the stage {likelihood_path} is empty")
    _require_same_rates(spark, noise_path, likelihood_path)
    histogram = build_report_histogram(reports)
    (unmatched_count,) = (
        histogram.join(likelihoods, list(NOISY_PAIR_COLUMNS), "anti")
        .agg(F.sum("reports"))
        .first()
    )
    if unmatched_count:
        raise ValueError(
            f"the stage {likelihood_path} is stale: it lacks {unmatched_count} of {profile.usable} reports"
        )
    _log_settings(width, profile.usable, stop)

    estimate = run_em(histogram, likelihoods, uniform_prior(origin, width), width, stop)
    return _export_comparison(estimate, origin, result_path, width)


def _require_reports(profile: ReportProfile, path: str) -> None:
    if not profile.usable:
        raise ValueError(f"the stage {path} has no usable reports")


def _require_same_rates(
    spark: SparkSession, noise_path: str, likelihood_path: str
) -> None:
    noise_settings, likelihood_settings = (
        read_stage_settings(spark, path) or {} for path in (noise_path, likelihood_path)
    )
    for name in noise_settings.keys() & likelihood_settings.keys() & set(RATE_COLUMNS):
        if not math.isclose(noise_settings[name], likelihood_settings[name]):
            raise ValueError(
                f"the stage {likelihood_path} is stale: its {name} is not the noise's"
            )


def _collect_validated_routes(
    origin: DataFrame, path: str, masks: Sequence[str]
) -> list[Row]:
    routes = collect_bounded(
        origin.select(*ONE_HOT_ROUTE_COLUMNS), MAX_ROUTES, "origin stage"
    )
    if not routes:
        raise ValueError(f"the stage {path} is empty")
    if not {mask for route in routes for mask in route} <= set(masks):
        raise ValueError(
            f"the stage {path} does not have the reports' width {len(masks)}"
        )
    return routes


def _log_settings(width: int, reports: int, stop: StopRule) -> None:
    log.info(
        "recovering: width %d, threshold %g, at most %d steps, %d reports",
        width,
        stop.threshold,
        stop.max_steps,
        reports,
    )


def _export_comparison(
    estimate: DataFrame, origin: DataFrame, result_path: str, width: int
) -> DataFrame:
    comparison = compare_with_truth(
        normalize_estimate(estimate), origin, ONE_HOT_ROUTE_COLUMNS
    )
    return export_result_csv(comparison, result_path, width)
