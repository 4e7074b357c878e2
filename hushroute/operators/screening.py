"""Measure how much reports from faulty devices bias the route estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from hushroute.operators.estimates import estimate_routes
from hushroute.operators.lookups import skewed_left_join
from hushroute.operators.noise_audits import compute_device_bit_scores
from hushroute.operators.reports import NOISY_PAIR_COLUMNS, RATE_COLUMNS
from hushroute.operators.routes import ROUTE_COLUMNS
from hushroute.session import checkpoint_table
from hushroute.settings import StopRule
from hushroute.zones import Zones


def fit_screened_routes(
    reports: DataFrame,
    zones: Zones,
    stop_rule: StopRule,
    by: Sequence[str] = (),
    max_z_score: float = 5.0,
) -> DataFrame:
    """Fit each route's ``theta`` on all reports, and ``screened_theta`` excluding flagged devices.

    Reports with a null ``taxi_id`` are kept. ``screened_theta`` is null if no reports remain.
    """
    reports = checkpoint_table(reports.drop("report_id", "epsilon"))
    flagged = (
        compute_device_bit_scores(reports, max_z_score)
        .where("flagged")
        .select("taxi_id", "flagged")
    )
    keys = [*by, *RATE_COLUMNS, *NOISY_PAIR_COLUMNS]
    variants = ["theta", "screened_theta"]
    histogram = (
        skewed_left_join(reports, flagged, "taxi_id")
        .groupBy(*keys)
        .agg(
            count("*").alias("theta"),
            count_if(isnull("flagged")).alias("screened_theta"),
        )
        .unpivot(keys, variants, "variant", "reports")
        .where(col("reports") > 0)
    )
    estimates = estimate_routes(histogram, zones, stop_rule, [*by, "variant"])
    return (
        estimates.groupBy(*by, *ROUTE_COLUMNS)
        .pivot("variant", variants)
        .agg(F.max("theta"))
    )
