"""Tests for the models on small inputs with known results."""

import pytest
from pyspark.sql.functions import lit

from hushroute import Mechanism, Zones
from hushroute.bounded import create_local_df
from hushroute.models.clusters import cluster_taxis
from hushroute.models.next_zone import (
    BlendParams,
    tune_blend_params,
    predict_next_zones,
    train_next_zone_model,
)
from hushroute.models.report_decoder import (
    DecoderParams,
    tune_decoder_params,
    predict_start_zones,
)
from tests.support import assert_same_rows

ZONES = Zones(("d", "c", "b", "a"))
TRIPS_SCHEMA = "taxi_id string, start_zone string, end_zone string, trips bigint"


@pytest.mark.parametrize("profiles", [1, 3, 8, 9])
def test_no_cluster_is_empty_when_taxis_share_a_top_zone(spark, tmp_path, profiles):
    rows = [
        (f"{profile_id}-{replica}", zone)
        for profile_id in range(profiles)
        for replica in range(3)
        for zone in "a" * 20 + "b" * profile_id
    ]
    visits_df = create_local_df(spark, rows, "taxi_id string, dest string")
    taxis = cluster_taxis(visits_df, str(tmp_path), ZONES).collect()
    assert {taxi.cluster_no for taxi in taxis} == set(range(min(profiles, 8)))
    assert len({(taxi.visits, taxi.cluster_no) for taxi in taxis}) == profiles

    for centroid in (
        spark.read.parquet(str(tmp_path)).where("zone_code = 'a'").collect()
    ):
        shares = [
            20 / taxi.visits for taxi in taxis if taxi.cluster_no == centroid.cluster_no
        ]
        assert (centroid.taxis, centroid.share) == (
            len(shares),
            pytest.approx(sum(shares) / len(shares)),
        )


def test_next_zone_uses_taxi_history_and_falls_back_to_fleet_history(spark, tmp_path):
    history = [
        ("fleet", "a", "b", 1000),
        ("fleet", "a", "c", 900),
        ("local", "b", "c", 50),
    ]
    train_next_zone_model(
        create_local_df(spark, history, TRIPS_SCHEMA), str(tmp_path), ZONES
    )
    input_rows = [
        ("local", "a", None, 1),
        ("stranger", "a", None, 1),
        (None, "d", None, 1),
    ]
    predictions_df = predict_next_zones(
        create_local_df(spark, input_rows, TRIPS_SCHEMA), str(tmp_path)
    )
    assert_same_rows(
        predictions_df.select("taxi_id", "guesses"),
        [
            ("local", ["c", "b", "a"]),
            ("stranger", ["b", "c", "a"]),
            (None, ["b", "c", "a"]),
        ],
    )


def test_taxi_history_is_blended_only_if_it_generalizes_to_validation_data(spark):
    def make_trips(end_zones, count):
        return create_local_df(
            spark,
            [(f"T{n}", "a", end, count) for n, end in enumerate(end_zones)],
            TRIPS_SCHEMA,
        )

    assert (
        tune_blend_params(
            make_trips("abcd", 30), make_trips("abcd", 30), ZONES, guesses=1
        ).own_weight
        > 0
    )
    assert tune_blend_params(
        make_trips("abcd", 30), make_trips("bcda", 30), ZONES, guesses=1
    ) == BlendParams(0)
    assert tune_blend_params(
        make_trips("abcd", 30), make_trips("abcd", 1), ZONES, guesses=1
    ) == BlendParams(0)


def test_decoder_uses_time_slot_when_it_is_the_only_informative_feature(spark):
    reports_df = spark.range(200).selectExpr(
        "'T' AS taxi_id",
        "int(id % 2 * 40) AS time_slot",
        "IF(id % 2 = 0, 'a', 'c') AS start_zone",
        "'b' AS end_zone",
        "'0000' AS noise_start",
        "'0000' AS noise_end",
    )
    params = tune_decoder_params(reports_df, reports_df, ZONES, Mechanism())
    assert params == DecoderParams(bits=0, time=0.5, prior_trips=0)
    predictions_df = predict_start_zones(
        reports_df, reports_df, ZONES, Mechanism(), params
    )
    assert predictions_df.where("predicted_zone != start_zone").isEmpty()


def test_next_zone_predicts_lowest_codes_without_training_data(spark, tmp_path):
    train_next_zone_model(
        create_local_df(spark, [], TRIPS_SCHEMA), str(tmp_path), ZONES
    )
    predictions_df = predict_next_zones(
        create_local_df(spark, [("T", "d", "d", 1)], TRIPS_SCHEMA), str(tmp_path)
    )
    assert predictions_df.first().guesses == ["a", "b", "c"]


@pytest.mark.parametrize("epsilon, expected", [(1.0, "d"), (9.0, "b")])
def test_reported_bits_override_taxi_prior_only_at_high_epsilon(
    spark, epsilon, expected
):
    history_df = create_local_df(
        spark, [("T", "d", "a", 1)] * 5 + [("U", "b", "a", 1)] * 5, TRIPS_SCHEMA
    )
    reports_df = create_local_df(
        spark,
        [("T", "0010", "0000"), (None, "0010", "0000")],
        "taxi_id string, noise_start string, noise_end string",
    )
    history_df, reports_df = (
        df.withColumn("time_slot", lit(0)) for df in (history_df, reports_df)
    )
    predictions_df = predict_start_zones(
        history_df, reports_df, ZONES, Mechanism(epsilon)
    )
    assert_same_rows(
        predictions_df.select("taxi_id", "predicted_zone"),
        [("T", expected), (None, "b")],
    )
