"""Predict a trip's end zone from its start zone and taxi.

The model blends fleet-wide transition probabilities with the taxi's own destination frequencies.
The weight of the per-taxi component approaches ``own_weight`` as the taxi's trip count grows.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, get, lit

from hushroute.models.profiles import (
    as_matrix,
    zone_counts_or_zeros,
    count_zones_per_taxi,
)
from hushroute.models.selection import select_best_candidate
from hushroute.operators.lookups import skewed_left_join
from hushroute.operators.routes import (
    ROUTE_COLUMNS,
    route_counts,
    collect_route_matrix,
    compute_smoothed_transitions,
)
from hushroute.sources.stages import read_stage, read_stage_settings, write_stage
from hushroute.zones import Zones

_SCHEMA = "taxi_id string, ranked array<int>"


class BlendParams(NamedTuple):
    """Blending hyperparameters. A taxi's weight is half ``own_weight`` at ``prior_trips`` trips."""

    own_weight: float = 0.5
    prior_trips: float = 1.0

    def ranking(self, dest_counts: np.ndarray, fleet_probs: np.ndarray) -> np.ndarray:
        """Return zone indices by descending probability for each row of ``dest_counts``."""
        taxi_scores = (
            self.own_weight
            * dest_counts
            / (dest_counts.sum(axis=1, keepdims=True) + self.prior_trips)
        )
        return np.argsort(
            -(taxi_scores + (1 - taxi_scores.sum(axis=1, keepdims=True)) * fleet_probs),
            kind="stable",
        )


# The first candidate is the baseline, which uses only fleet-wide transition probabilities.
_PARAM_GRID = [
    BlendParams(0),
    *(BlendParams(*pair) for pair in product((0.1, 0.2, 0.4, 0.8), (1, 8, 64))),
]


def tune_blend_params(
    train_trips: DataFrame, validation_trips: DataFrame, zones: Zones, guesses: int = 3
) -> BlendParams:
    """Fit on weighted ``train_trips`` and select the best ``BlendParams`` on ``validation_trips``."""
    zones = zones.by_code()
    transitions = compute_smoothed_transitions(
        collect_route_matrix(route_counts(train_trips), zones, "trips")
    )

    def is_correct(batch: pa.RecordBatch, params: BlendParams) -> np.ndarray:
        start, end = (batch[column].to_numpy() - 1 for column in ROUTE_COLUMNS)
        ranking = params.ranking(
            as_matrix(batch["tally"], len(transitions)), transitions[start]
        )
        return (ranking[:, :guesses] == end[:, None]).any(axis=1)

    profiles = count_zones_per_taxi(train_trips, "end_zone", zones, col("trips"))
    validation = skewed_left_join(validation_trips, profiles, "taxi_id").select(
        zone_counts_or_zeros(zones),
        *(zones.position(column).alias(column) for column in ROUTE_COLUMNS),
        "trips",
    )
    return select_best_candidate(validation, _PARAM_GRID, is_correct)


def train_next_zone_model(
    trips: DataFrame,
    path: str,
    zones: Zones,
    guesses: int = 3,
    params: BlendParams = BlendParams(),
) -> None:
    """Train on weighted trips and save each taxi's top-k end zones for every start zone."""
    zones = zones.by_code()
    num_zones = len(zones)
    if not 1 <= guesses <= num_zones:
        raise ValueError(
            f"the number of guesses must be between 1 and {num_zones}, not {guesses}"
        )
    transitions = compute_smoothed_transitions(
        collect_route_matrix(route_counts(trips), zones, "trips")
    )

    def rank_destinations(dest_counts: np.ndarray) -> np.ndarray:
        """Return each taxi's top-k end zone positions (1-based), concatenated by start zone."""
        top_zones = [
            params.ranking(dest_counts, row)[:, :guesses] for row in transitions
        ]
        return np.hstack(top_zones).astype(np.int32) + 1

    @arrow_udf("array<int>")
    def rank_destinations_udf(dest_counts: pa.Array) -> pa.Array:
        return pa.array(
            list(rank_destinations(as_matrix(dest_counts, num_zones))),
            pa.list_(pa.int32()),
        )

    profiles = count_zones_per_taxi(trips, "end_zone", zones, col("trips"))
    settings = {
        "zones": list(zones.codes),
        "guesses": guesses,
        "unknown_taxi": rank_destinations(np.zeros((1, num_zones)))[0].tolist(),
    }
    write_stage(
        profiles.select("taxi_id", rank_destinations_udf("tally").alias("ranked")),
        path,
        settings=settings,
    )


def predict_next_zones(trips: DataFrame, path: str) -> DataFrame:
    """Add a ``guesses`` column of end zones, most likely first, using the model saved at ``path``.

    Predictions are looked up by each trip's taxi and start zone.
    """
    model = read_stage(trips.sparkSession, path, _SCHEMA)
    settings = read_stage_settings(trips.sparkSession, path)
    if settings is None:
        raise ValueError(f"{path} holds no finished model")
    zones = Zones(settings["zones"])
    guesses = settings["guesses"]
    rankings = coalesce("ranked", lit(settings["unknown_taxi"]))
    offset = (zones.position("start_zone") - 1) * guesses
    top_zones = [
        zones.code_at(get(rankings, offset + index)) for index in range(guesses)
    ]
    return skewed_left_join(trips, model, "taxi_id").select(
        *trips.columns, array(*top_zones).alias("guesses")
    )
