"""Recover two-leg paths from pairs of consecutive noisy trips, which share an intermediate zone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, posexplode, row_number, struct

from hushroute.operators.em_fit import MAX_TASK_PAIRS, RouteFitter
from hushroute.operators.reports import (
    NOISY_PAIR_COLUMNS,
    build_report_histogram,
    with_mechanism,
)
from hushroute.operators.routes import RANKING_DECIMALS
from hushroute.operators.timelines import Timelines, measure_skew
from hushroute.settings import Mechanism, StopRule
from hushroute.zones import Zones

PATH_COLUMNS = ("start_zone", "via_zone", "end_zone")


def link_consecutive_reports(reports: DataFrame) -> DataFrame:
    """Pair each report with the taxi's next one, after dropping duplicates and incomplete reports.

    ``noise_start`` concatenates the pair's first three bit strings; ``noise_end`` is the fourth.
    """
    order_columns = ("day_no", "time_slot", *NOISY_PAIR_COLUMNS)
    complete_reports = reports.select("taxi_id", *order_columns).dropna()
    skew = measure_skew(complete_reports, "taxi_id", order_columns)
    timelines = Timelines.of(
        complete_reports.distinct(), "taxi_id", order_columns, skew
    )
    linked = (
        timelines.with_column("pair", struct(*NOISY_PAIR_COLUMNS))
        .with_next("pair", "next")
        .rows
    )
    return linked.where(col("next").isNotNull()).select(
        concat(*NOISY_PAIR_COLUMNS, "next.noise_start").alias("noise_start"),
        "next.noise_end",
    )


def estimate_paths(
    linked_reports: DataFrame, zones: Zones, mechanism: Mechanism, stop_rule: StopRule
) -> DataFrame:
    """Estimate each path's weight ``theta`` by fitting it as a route from first leg to end zone."""
    width = len(zones)

    def compute_first_leg_odds(odds: np.ndarray) -> np.ndarray:
        start, arrival, departure = np.split(odds, 3)
        return (start[:, None] * (arrival * departure)).reshape(width**2, -1)

    histogram = with_mechanism(build_report_histogram(linked_reports), mechanism)
    fitter = RouteFitter(
        histogram,
        task_pairs=MAX_TASK_PAIRS // width,
        start_states=compute_first_leg_odds,
    )
    weights = fitter.fit(stop_rule).select(posexplode("theta").alias("cell", "theta"))
    positions = (floor(col("cell") / width**power) % width + 1 for power in (2, 1, 0))
    return weights.select(
        *(zones.code_at(pos).alias(name) for pos, name in zip(positions, PATH_COLUMNS)),
        "theta",
    )


def get_top_recovered_paths(paths: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` paths by ``theta`` with ``path_rank``, breaking ties by zone code."""
    rank = row_number().over(
        Window.orderBy(F.round("theta", RANKING_DECIMALS).desc(), *PATH_COLUMNS)
    )
    return paths.select(rank.alias("path_rank"), *PATH_COLUMNS, "theta").where(
        col("path_rank") <= k
    )
