"""What reports give away: budget spent, usual zones and the routes of single reports."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, ln, posexplode, struct

from hushroute.functions.bits import count_ones_by_position
from hushroute.functions.response import (
    ENDPOINTS_PER_REPORT,
    odds_ratio,
    report_privacy_cost,
)
from hushroute.operators.blocks import to_bit_matrix
from hushroute.operators.estimates import normalize_priors
from hushroute.operators.reports import (
    NOISY_PAIR_COLUMNS,
    RATE_COLUMNS,
    explode_endpoints,
)
from hushroute.operators.routes import RANKING_DECIMALS, collect_route_matrix
from hushroute.zones import Zones

_SCORE_DECIMALS = 6
_POSTERIORS_PER_SLICE = 65_536


def budget_per_taxi(reports: DataFrame) -> DataFrame:
    """Return the stated and actual privacy budget spent by each taxi."""
    stated_cost = ENDPOINTS_PER_REPORT * col("epsilon")
    return (
        reports.where(col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg(
            count("*").alias("reports"),
            F.sum(stated_cost).alias("stated_budget"),
            F.sum(report_privacy_cost()).alias("real_budget"),
            count_if(report_privacy_cost() > stated_cost).alias("understated_reports"),
        )
    )


def infer_home_zones(reports: DataFrame, zones: Zones) -> DataFrame:
    """Infer each taxi's most likely zone (``guessed_zone``) from reports that cover all zones."""
    full_width = reports.where(
        (col("dest_size") == len(zones)) & col("taxi_id").isNotNull()
    )
    # Count set bits before weighting them, so zones with equal counts tie exactly.
    bit_counts = (
        explode_endpoints(full_width, "taxi_id", *RATE_COLUMNS)
        .groupBy("taxi_id", *RATE_COLUMNS)
        .agg(
            count_if(col("side") == "start").alias("reports"),
            count_ones_by_position("bits", len(zones)).alias("ones"),
        )
        .select(
            "taxi_id",
            *RATE_COLUMNS,
            "reports",
            posexplode("ones").alias("index", "ones"),
        )
    )
    zone_score = F.round(F.sum(col("ones") * ln(odds_ratio())), _SCORE_DECIMALS)
    scores = bit_counts.groupBy(
        "taxi_id", zones.code_at(col("index") + 1).alias("zone")
    ).agg(F.sum("reports").alias("reports"), zone_score.alias("score"))
    return scores.groupBy("taxi_id").agg(
        F.max("reports").alias("reports"), _argmax_zone("score").alias("guessed_zone")
    )


def most_visited_zones(visits: DataFrame, zones: Zones) -> DataFrame:
    """Return each taxi's most visited listed zone as ``usual_zone``."""
    return (
        visits.where(zones.contains("dest") & col("taxi_id").isNotNull())
        .groupBy("taxi_id", col("dest").alias("zone"))
        .count()
        .groupBy("taxi_id")
        .agg(_argmax_zone("count").alias("usual_zone"))
    )


def home_zone_exposure(
    reports: DataFrame, visits: DataFrame, zones: Zones
) -> DataFrame:
    """Flag reporting taxis whose most visited zone can be inferred from their reports alone."""
    return (
        infer_home_zones(reports, zones)
        .join(most_visited_zones(visits, zones), "taxi_id", "left")
        .withColumn("exposed", col("guessed_zone") == col("usual_zone"))
    )


def decode_reports(reports: DataFrame, priors: DataFrame, zones: Zones) -> DataFrame:
    """Return each report's most probable route given ``priors``, with its ``posterior``.

    Ties are broken by lowest zone codes. Reports with no weighted route in their zones are dropped.
    """
    weights = collect_route_matrix(normalize_priors(priors, zones), zones, "theta")
    routes = sorted(
        np.argwhere(weights).tolist(), key=lambda route: [zones.codes[z] for z in route]
    )
    routes = np.array(routes, np.int32).reshape(-1, 2)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in pc.unique(batch["dest_size"]).to_pylist():
                candidates = routes[routes.max(axis=1) < width]
                if len(candidates):
                    width_batch = batch.filter(pc.equal(batch["dest_size"], width))
                    yield _select_most_probable_routes(width_batch, candidates, weights)

    decoded = reports.select(
        "report_id", "dest_size", odds_ratio().alias("odds_ratio"), *NOISY_PAIR_COLUMNS
    ).mapInArrow(
        decode_batches,
        "report_id bigint, start_index int, end_index int, posterior double",
    )
    return decoded.select(
        "report_id",
        zones.code_at(col("start_index") + 1).alias("start_zone"),
        zones.code_at(col("end_index") + 1).alias("end_zone"),
        "posterior",
    )


def _argmax_zone(score_col: str) -> Column:
    """Return an aggregate selecting the highest-scoring ``zone``, breaking ties by lowest code."""
    return F.min(struct(-col(score_col), "zone"))["zone"]


def _select_most_probable_routes(
    reports: pa.RecordBatch, routes: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    """Select the route with the highest posterior for each report.

    All reports must have the same width, and ``routes`` must be sorted in tie-break order.
    """
    ratio = reports["odds_ratio"].to_numpy()[:, None]
    start_odds, end_odds = (
        np.where(to_bit_matrix(reports[side]), ratio, 1.0)
        for side in NOISY_PAIR_COLUMNS
    )
    route_starts, route_ends = routes.T
    priors = weights[route_starts, route_ends]
    best_per_slice, posteriors = [], []
    slice_size = max(1, _POSTERIORS_PER_SLICE // len(routes))
    for offset in range(0, reports.num_rows, slice_size):
        rows = slice(offset, offset + slice_size)
        joint = start_odds[rows, route_starts] * end_odds[rows, route_ends] * priors
        joint /= joint.sum(axis=1, keepdims=True)
        best_per_slice.append(joint.round(RANKING_DECIMALS).argmax(axis=1))
        posteriors.append(joint[np.arange(len(joint)), best_per_slice[-1]])
    best_indices = np.concatenate(best_per_slice)
    return pa.record_batch(
        {
            "report_id": reports["report_id"],
            "start_index": route_starts[best_indices],
            "end_index": route_ends[best_indices],
            "posterior": np.concatenate(posteriors),
        }
    )
