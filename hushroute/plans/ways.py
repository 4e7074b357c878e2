"""Multi-trip jobs: trajectory reconstruction, synthetic trajectories and two-leg path weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from hushroute.bounded import MAX_CAMPAIGNS, collect_bounded
from hushroute.functions.draws import new_secret
from hushroute.operators.em_fit import fit_routes
from hushroute.operators.estimates import estimate_routes
from hushroute.operators.passages import estimate_paths, link_consecutive_reports
from hushroute.operators.reports import (
    RATE_COLUMNS,
    get_accepted_reports,
    build_report_histogram,
    filter_valid_reports,
    join_campaign_settings,
    with_mechanism,
)
from hushroute.operators.routes import ROUTE_COLUMNS, collect_route_matrix
from hushroute.operators.synthesis import generate_synthetic_trajectories
from hushroute.operators.ways import MovementModel, reconstruct_trajectories
from hushroute.settings import Mechanism, StopRule
from hushroute.sources.files import spooled
from hushroute.sources.stages import write_stage
from hushroute.zones import Zones


def store_reconstructed_trajectories(
    deliveries: DataFrame, campaigns: DataFrame, path: str, zones: Zones, stop: StopRule
) -> DataFrame:
    """Fit each campaign, and overwrite ``path`` with the most likely zone of each taxi stop.

    The output shows what linking a sender's reports reveals, so it is as sensitive as raw visits.
    """
    group_cols = ["campaign_id", *RATE_COLUMNS]
    with spooled(
        get_accepted_reports(deliveries, campaigns, "taxi_id", "sent_at")
    ) as reports:
        fits = fit_routes(
            build_report_histogram(reports, group_cols), stop, ["campaign_id"]
        )
        fits = join_campaign_settings(fits, campaigns).select(
            *group_cols, "dest_size", "theta"
        )
        fit_rows = collect_bounded(fits, MAX_CAMPAIGNS, "campaign list")
        movement_models = {
            campaign_id: MovementModel(
                np.reshape(theta, (width, width)), p * (1 - q) / (q * (1 - p))
            )
            for campaign_id, p, q, width, theta in fit_rows
        }
        return write_stage(
            reconstruct_trajectories(reports, movement_models, zones), path
        )


def release_synthetic_trajectories(
    reports: DataFrame,
    output_dir: str,
    zones: Zones,
    mechanism: Mechanism,
    stop: StopRule,
) -> DataFrame:
    """Overwrite ``<output_dir>/ways`` with synthetic trajectories based on the recovered routes.

    The trajectories contain no IDs, timestamps, noisy bit strings or true zones. The route
    weights are written to ``<output_dir>/weights``.
    """
    valid_reports = filter_valid_reports(reports, len(zones))
    estimate = estimate_routes(
        with_mechanism(build_report_histogram(valid_reports), mechanism), zones, stop
    )
    weights = write_stage(
        estimate.select(*ROUTE_COLUMNS, "theta"), f"{output_dir}/weights"
    )
    trajectories = generate_synthetic_trajectories(
        valid_reports,
        collect_route_matrix(weights, zones, "theta"),
        zones,
        new_secret(),
    )
    return write_stage(trajectories, f"{output_dir}/ways")


def store_path_weights(
    reports: DataFrame, path: str, zones: Zones, mechanism: Mechanism, stop: StopRule
) -> DataFrame:
    """Overwrite ``path`` with the recovered weight of every two-leg path."""
    linked_reports = link_consecutive_reports(filter_valid_reports(reports, len(zones)))
    return write_stage(estimate_paths(linked_reports, zones, mechanism, stop), path)
