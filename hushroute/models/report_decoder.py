"""Inference attack that uses labelled history to predict the true start zone of new reports.

Each zone's score is the product of four factors: how often the reporting taxi has started there,
whether the zone's start bit is set, whether the set end bits are common destinations from there,
and how much busier than usual the zone is at that time of day.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit, struct, when

from hushroute.functions.clock import SLOTS_PER_DAY, is_valid_slot
from hushroute.models.profiles import (
    as_matrix,
    zone_counts_or_zeros,
    count_zones_per_taxi,
)
from hushroute.models.selection import select_best_candidate
from hushroute.operators.blocks import to_bit_matrix
from hushroute.operators.lookups import skewed_left_join
from hushroute.operators.reports import NOISY_PAIR_COLUMNS
from hushroute.operators.routes import ROUTE_COLUMNS, compute_smoothed_transitions
from hushroute.operators.trips import has_listed_endpoints
from hushroute.settings import Mechanism
from hushroute.zones import Zones

_PERIODS_PER_DAY = 8


class DecoderParams(NamedTuple):
    """Decoder hyperparameters. ``bits`` and ``time`` are exponents on their likelihood terms.

    Each taxi's start zone counts are smoothed with ``prior_trips`` pseudo-counts from the
    fleet-wide prior; unknown taxis use the prior alone. The defaults leave all terms unweighted.
    """

    bits: float = 1.0
    time: float = 1.0
    prior_trips: float = 1.0


# The first candidate is the baseline, which predicts the taxi's most frequent start zone.
_PARAM_GRID = [
    DecoderParams(*values)
    for values in product((0, 0.25, 0.5, 1), (0, 0.5, 1), (0, 1, 4, 16))
]


def tune_decoder_params(
    train_reports: DataFrame,
    validation_reports: DataFrame,
    zones: Zones,
    mechanism: Mechanism,
) -> DecoderParams:
    """Fit on ``train_reports`` and select the best ``DecoderParams`` on ``validation_reports``.

    Both inputs must be labelled.
    """
    decode = _fit_decoder(train_reports, zones, mechanism)

    def is_correct(batch: pa.RecordBatch, params: DecoderParams) -> np.ndarray:
        return decode(batch["evidence"], params) == batch["truth"].to_numpy()

    validation = _with_taxi_profiles(
        validation_reports.where(zones.contains("start_zone")), train_reports, zones
    ).select(
        _feature_struct(zones).alias("evidence"),
        zones.position("start_zone").alias("truth"),
        lit(1).alias("trips"),
    )
    return select_best_candidate(validation, _PARAM_GRID, is_correct)


def predict_start_zones(
    history: DataFrame,
    reports: DataFrame,
    zones: Zones,
    mechanism: Mechanism,
    params: DecoderParams = DecoderParams(),
) -> DataFrame:
    """Add ``predicted_zone`` to valid reports. Only ``history`` needs ground-truth zones."""
    decode = _fit_decoder(history, zones, mechanism)

    @arrow_udf("int")
    def decode_udf(features: pa.Array) -> pa.Array:
        return pa.array(decode(features, params))

    predicted_zone = zones.code_at(decode_udf(_feature_struct(zones))).alias(
        "predicted_zone"
    )
    return _with_taxi_profiles(reports, history, zones).select(
        *reports.columns, predicted_zone
    )


def _fit_decoder(
    history: DataFrame, zones: Zones, mechanism: Mechanism
) -> Callable[[pa.StructArray, DecoderParams], np.ndarray]:
    """Fit fleet-wide statistics and return a function that maps features to zone positions."""
    num_zones = len(zones)
    odds_ratio = mechanism.odds_ratio
    trip_counts = np.zeros((_PERIODS_PER_DAY + 1, num_zones, num_zones))
    grouped = history.where(has_listed_endpoints(zones)).groupBy(
        _period_of_day(), *map(zones.position, ROUTE_COLUMNS)
    )
    for period, start, end, count in grouped.count().collect():
        trip_counts[period, start - 1, end - 1] = count
    transitions = compute_smoothed_transitions(trip_counts.sum(axis=0))
    departures = trip_counts.sum(axis=2)
    fleet_prior = (departures.sum(axis=0) + 1) / (trip_counts.sum() + num_zones)
    period_lift = departures / fleet_prior + num_zones
    code_order = np.argsort(zones.codes).astype(np.int32)

    def decode(features: pa.StructArray, params: DecoderParams) -> np.ndarray:
        zone_counts, period, *noisy_pair = features.flatten()
        start_likelihood, end_likelihood = (
            np.where(to_bit_matrix(bits), odds_ratio, 1.0) for bits in noisy_pair
        )
        start_counts = as_matrix(zone_counts, num_zones)
        prior_trips = np.where(
            start_counts.any(axis=1, keepdims=True), params.prior_trips, 1
        )
        scores = start_counts + prior_trips * fleet_prior
        scores *= (start_likelihood * (end_likelihood @ transitions.T)) ** params.bits
        scores *= period_lift[period.to_numpy()] ** params.time
        return code_order[scores[:, code_order].argmax(axis=1)] + 1

    return decode


def _with_taxi_profiles(
    reports: DataFrame, history: DataFrame, zones: Zones
) -> DataFrame:
    profiles = count_zones_per_taxi(history, "start_zone", zones, lit(1)).drop("total")
    return skewed_left_join(reports, profiles, "taxi_id")


def _feature_struct(zones: Zones) -> Column:
    return struct(
        zone_counts_or_zeros(zones),
        _period_of_day().alias("period"),
        *NOISY_PAIR_COLUMNS,
    )


def _period_of_day() -> Column:
    """Bucket ``time_slot`` into periods of the day, with an extra bucket for invalid slots."""
    period = floor(col("time_slot") / (SLOTS_PER_DAY // _PERIODS_PER_DAY))
    return when(is_valid_slot(), period).otherwise(_PERIODS_PER_DAY)
