"""Queries that train a model on the input tables and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hushroute.models.clusters import cluster_taxis
from hushroute.models.next_zone import (
    tune_blend_params,
    predict_next_zones,
    train_next_zone_model,
)
from hushroute.models.report_decoder import tune_decoder_params, predict_start_zones
from hushroute.operators.reports import NOISY_PAIR_COLUMNS
from hushroute.operators.timelines import explode_copies
from hushroute.operators.trips import (
    TRIP_COLUMNS,
    has_listed_endpoints,
    extract_weighted_trips,
)
from hushroute.queries.inputs import STUDY_MECHANISM, WIDE, Inputs
from hushroute.session import checkpoint_table, make_scratch_path
from hushroute.sources.files import spooled

# Models train on data through Friday. Hyperparameters are tuned by training on the earlier days
# and validating on Friday, so no later data leaks into the models.
_FRIDAY = 5


def next_zone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on trips through Friday, and predict the top three destinations of each later trip."""
    inputs = Inputs(spark, data_dir)
    model_path = make_scratch_path(spark, "next-zone")
    day = col("day_no")
    zones = inputs.zones
    with spooled(extract_weighted_trips(inputs.table("taxi_visits"), zones)) as trips:
        blend_params = tune_blend_params(
            trips.where(day < _FRIDAY), trips.where(day == _FRIDAY), zones, 3
        )
        train_next_zone_model(
            trips.where(day <= _FRIDAY), model_path, zones, 3, blend_params
        )
        predictions = checkpoint_table(
            predict_next_zones(trips.where(day > _FRIDAY), model_path)
        )
    return explode_copies(predictions, "trips").select(*TRIP_COLUMNS, "guesses")


def report_decoder_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled reports through Friday, and predict the start zone of the rest."""
    inputs = Inputs(spark, data_dir)
    day = col("day_no")
    zones = inputs.zones.first(WIDE)
    reports = inputs.study_rows(WIDE).where(has_listed_endpoints(zones))
    train_val_split = reports.where(day < _FRIDAY), reports.where(day == _FRIDAY)
    decoder_params = tune_decoder_params(*train_val_split, zones, STUDY_MECHANISM)
    is_train = (day <= _FRIDAY).eqNullSafe(True)
    test_reports = reports.where(~is_train).select(
        "taxi_id", "day_no", "time_slot", *NOISY_PAIR_COLUMNS, "start_zone"
    )
    return predict_start_zones(
        reports.where(is_train), test_reports, zones, STUDY_MECHANISM, decoder_params
    )


def taxi_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each taxi to one of eight clusters based on the zones it visits."""
    inputs = Inputs(spark, data_dir)
    centroids_path = make_scratch_path(spark, "cluster-means")
    return cluster_taxis(
        inputs.table("taxi_visits"), centroids_path, inputs.zones, clusters=8
    )
