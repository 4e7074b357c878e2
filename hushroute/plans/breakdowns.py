"""Route tables partitioned by study size or campaign.

A run overwrites only the partitions that it has results for, and leaves all others unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hushroute.operators.estimates import estimate_routes
from hushroute.operators.reports import (
    RATE_COLUMNS,
    get_accepted_reports,
    build_report_histogram,
)
from hushroute.operators.routes import (
    ROUTE_COLUMNS,
    route_counts,
    compute_route_probabilities,
)
from hushroute.operators.trips import extract_trips_by_zone_count
from hushroute.settings import StopRule
from hushroute.sources.stages import overwrite_partitions
from hushroute.zones import Zones


def store_routes_by_size(
    visits: DataFrame, path: str, zones: Zones, sizes: Sequence[int]
) -> DataFrame:
    """Write the true routes among the first ``dest_size`` zones, and return the stored table."""
    partition_columns = ["dest_size"]
    counts = route_counts(
        extract_trips_by_zone_count(visits, zones, sizes), partition_columns
    )
    return overwrite_partitions(
        compute_route_probabilities(counts, partition_columns), path, partition_columns
    )


def store_campaign_routes(
    deliveries: DataFrame,
    campaigns: DataFrame,
    path: str,
    zones: Zones,
    stop_rule: StopRule,
) -> DataFrame:
    """Write each campaign's routes as estimated from its reports, and return the stored table."""
    partition_columns = ["campaign_id"]
    histogram = build_report_histogram(
        get_accepted_reports(deliveries, campaigns), [*partition_columns, *RATE_COLUMNS]
    )
    estimate = estimate_routes(histogram, zones, stop_rule, partition_columns)
    result = estimate.select(
        *partition_columns, *ROUTE_COLUMNS, "theta", "iterations", "converged"
    )
    return overwrite_partitions(result, path, partition_columns)
