"""Fit all campaigns with per-iteration progress reporting."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from hushroute.bounded import MAX_CAMPAIGNS, collect_bounded, create_local_df
from hushroute.operators.em_fit import RouteFitter, FitStep
from hushroute.operators.estimates import fits_to_route_estimates
from hushroute.operators.reports import (
    RATE_COLUMNS,
    get_accepted_reports,
    build_report_histogram,
)
from hushroute.operators.routes import ROUTE_COLUMNS
from hushroute.session import cached
from hushroute.settings import StopRule
from hushroute.sources.stages import write_stage
from hushroute.zones import Zones

log = logging.getLogger(__name__)

_STEPS_SCHEMA = """
    campaign_id bigint, iteration int, reports bigint, delta double, converged boolean,
    seconds double, finished_at timestamp
"""


def fit_campaigns_with_progress(
    deliveries: DataFrame,
    campaigns: DataFrame,
    path: str,
    zones: Zones,
    stop: StopRule,
    on_step: Callable[[FitStep], None] = lambda step: None,
) -> DataFrame:
    """Overwrite ``path`` with each campaign's route weights, and return per-iteration metrics.

    All campaigns iterate together in distributed passes, regardless of size. Each iteration is
    logged and passed to ``on_step`` as soon as it completes.
    """
    histogram = build_report_histogram(
        get_accepted_reports(deliveries, campaigns),
        ["campaign_id", "dest_size", *RATE_COLUMNS],
    )
    with cached(histogram):
        campaign_sizes = histogram.groupBy("campaign_id", "dest_size").sum("reports")
        for campaign_id, width, report_count in collect_bounded(
            campaign_sizes, MAX_CAMPAIGNS, "campaign list"
        ):
            message = (
                "campaign %d: width %d, threshold %g, at most %d steps, %d reports"
            )
            log.info(
                message,
                campaign_id,
                width,
                stop.threshold,
                stop.max_steps,
                report_count,
            )
        fitter = RouteFitter(histogram, ["campaign_id"], task_pairs=0)

    step_rows = []

    def record_step(step: FitStep) -> None:
        step_rows.append((step.fit["campaign_id"], *step[1:]))
        on_step(step)

    estimate = fits_to_route_estimates(fitter.fit(stop, on_step=record_step), zones)
    write_stage(estimate.select("campaign_id", *ROUTE_COLUMNS, "theta"), path)
    return create_local_df(deliveries.sparkSession, step_rows, _STEPS_SCHEMA)
