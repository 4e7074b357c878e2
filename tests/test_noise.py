"""Tests for noise rates, independence, reproducibility and secret handling."""

import logging
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_if

from hushroute import Mechanism, Zones
from hushroute.operators.noise_audits import compute_bit_correlations, compute_bit_rates
from hushroute.operators.sampling import cap_trips_per_taxi, is_sampled_taxi
from hushroute.operators.trips import extract_trips
from hushroute.plans.release import release_anonymous_reports
from hushroute.sources.stages import read_stage_settings
from tests.support import assert_count_near, assert_same_rows, collect_rows, setting

ZONES = Zones().first(4)

# Dummy value for tests only; not a real credential.
SECRET = "not-a-real-secret"


def make_visits(spark, num_rows, taxi_expr, day_expr, dest_expr):
    return spark.range(num_rows).selectExpr(
        f"CAST({taxi_expr} AS string) AS taxi_id",
        f"CAST({day_expr} AS int) AS day_no",
        "0 AS time_slot",
        f"{dest_expr} AS dest",
    )


def test_release_does_not_leak_row_order_or_secret(spark, tmp_path):
    ordered_visits_df = make_visits(
        spark, 4000, "'A'", "id", "IF(id < 2000, '1111', '1114')"
    )
    low_noise_mechanism = Mechanism(epsilon=30.0, p=0.999999, q_rule="exact")
    release_anonymous_reports(
        ordered_visits_df, str(tmp_path), ZONES, low_noise_mechanism
    )

    released_table = pq.read_table(sorted(Path(tmp_path).glob("*.parquet")))
    is_early = np.array(
        [bits[0] == "1" for bits in released_table["noise_start"].to_pylist()]
    )
    assert released_table.column_names == ["noise_start", "noise_end"]
    assert_count_near(
        (is_early[1:] != is_early[:-1]).sum(), [0.5] * (len(is_early) - 1)
    )
    assert read_stage_settings(spark, str(tmp_path)) == {
        "width": 4,
        **low_noise_mechanism.rates,
    }


def test_cap_samples_duplicate_trips_as_separate_rows(spark):
    skewed_day_expr = "IF(id % 100 < 90, 0, id % 100)"
    visits_df = make_visits(spark, 30_000, "id DIV 100", skewed_day_expr, "'1111'")
    capped_df = cap_trips_per_taxi(visits_df, ZONES, cap=10)
    total_count, duplicate_count = capped_df.agg(
        count("*"), count_if(col("day_no") == 0)
    ).first()
    assert total_count == 3000
    assert_count_near(duplicate_count, [90 / 99] * total_count)


def test_cap_above_window_group_limit_salts_taxi_key_and_returns_same_trips(
    spark, capsys
):
    visits_df = make_visits(spark, 3000, "IF(id < 2000, 0, id % 50)", "id", "'1111'")
    with setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", "10"):
        salted_df = cap_trips_per_taxi(visits_df, ZONES, cap=30)
        salted_df.explain()
        salted_rows = collect_rows(salted_df)
    assert "pmod(draw" in capsys.readouterr().out
    assert_same_rows(cap_trips_per_taxi(visits_df, ZONES, cap=30), salted_rows)


def test_taxis_are_sampled_at_configured_rate(spark):
    taxis_df = spark.range(100_000).selectExpr("concat('T_', id) AS taxi_id")
    assert_count_near(taxis_df.where(is_sampled_taxi(0.01)).count(), [0.01] * 100_000)
