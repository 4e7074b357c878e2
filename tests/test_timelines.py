"""Tests that timelines match a sequential reference implementation in all three skew tiers."""

import random
from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, spark_partition_id

from hushroute.bounded import create_local_df
from hushroute.operators import timelines
from hushroute.operators.lookups import skewed_left_join
from hushroute.operators.timelines import (
    SkewProfile,
    Timelines,
    measure_skew,
    explode_copies,
)
from hushroute.queries import trips, trips_sql
from tests.support import assert_same_rows, collect_rows

ORDER_COLUMNS = ["time", "place"]
SKEW_TIERS = {
    "plain": {"busy_rows": 10**9},
    "folded": {"busy_rows": 200},
    "cut": {"busy_rows": 200, "section_rows": 40},
    "cut to single rows": {"busy_rows": 16, "section_rows": 1},
}


@pytest.fixture(scope="module")
def log_rows():
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["busy", "busy", "", None, f"quiet {rng.randrange(40)}"]),
            rng.choice([None, *range(-5, 150)]),
            rng.choice([None, None, "a", "b", "é", "𝔞"]),
        )
        for _ in range(1500)
    ]
    return rows + [("busy", 7, "a")] * 2500 + [("busy", 999, "b")] * 3


def build_expected_timelines(rows):
    """Group rows by non-null entity and sort each group, nulls first."""
    by_entity = defaultdict(list)
    for row in rows:
        if row[0] is not None:
            by_entity[row[0]].append(row)
    return [
        sorted(
            entity_rows,
            key=lambda row: [(value is not None, value) for value in row[1:]],
        )
        for entity_rows in by_entity.values()
    ]


def get_next_places(timeline, index, depth):
    places = [row[2] for row in timeline[index + 1 :] if row[2] is not None][:depth]
    return places + [None] * (depth - len(places))


def build_timelines(spark, rows, tier):
    df = create_local_df(spark, rows, "who string, time int, place string")
    skew = measure_skew(df, "who", ORDER_COLUMNS, **SKEW_TIERS[tier])
    assert ("busy" in skew.busy, skew.cuts is not None) == (
        tier != "plain",
        "cut" in tier,
    )
    return Timelines.of(df, "who", ORDER_COLUMNS, skew)


@pytest.mark.parametrize("tier", SKEW_TIERS)
def test_each_duplicate_gets_next_value_and_unique_copy_number(spark, log_rows, tier):
    rows = [row for row in log_rows if row[2] is not None]
    expected, copy_counts = [], Counter()
    for timeline in build_expected_timelines(rows):
        for index, row in enumerate(timeline):
            copy_counts[row] += 1
            expected.append(
                (*row, copy_counts[row], *get_next_places(timeline, index, 1))
            )
    result_df = explode_copies(
        build_timelines(spark, rows, tier).with_next("place", "next").rows
    )
    assert_same_rows(
        result_df.select("who", *ORDER_COLUMNS, "copy_no", "next"), expected
    )


@pytest.mark.parametrize("tier", SKEW_TIERS)
def test_three_value_lookahead_skips_nulls(spark, log_rows, tier):
    rows = list(dict.fromkeys(log_rows))
    expected = [
        (*row, *get_next_places(timeline, index, 3))
        for timeline in build_expected_timelines(rows)
        for index, row in enumerate(timeline)
    ]
    result = (
        build_timelines(spark, rows, tier)
        .without_repeats()
        .with_next("place", "a", "b", "c")
    )
    assert_same_rows(result.rows.select("who", *ORDER_COLUMNS, "a", "b", "c"), expected)


@pytest.mark.parametrize(
    "time", ["id", "id % 300", "0"], ids=["distinct", "few times", "copies"]
)
def test_hot_key_is_split_across_sections(spark, time):
    log_df = spark.range(300_000).selectExpr(
        "IF(id < 100000, -1, id % 5000) AS who", f"{time} AS time", "'a' AS place"
    )
    skew = measure_skew(log_df, "who", ORDER_COLUMNS, section_rows=1024)
    groups = Timelines.of(log_df, "who", ORDER_COLUMNS, skew).rows.groupBy(
        "who", "section"
    )
    size_stats_df = groups.agg(F.sum("copies").alias("size")).agg(
        F.max("size"), F.sum("size")
    )
    max_section_rows, total_rows = size_stats_df.first()
    assert skew.busy == (-1,)
    assert total_rows == 300_000
    assert max_section_rows < 10_000


def test_lookahead_does_not_recompute_split_timeline(spark, capsys):
    log_df = spark.range(60_000).selectExpr(
        "greatest(id - 40000, 0) AS who", "id AS time"
    )
    skew = measure_skew(log_df, "who", ["time"], section_rows=1024)
    result = Timelines.of(log_df, "who", ["time"], skew).with_next("time", "next")
    next_count_df = result.rows.agg(count("next"))
    assert next_count_df.collect()[0][0] == 40_000
    next_count_df.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("Range (") == 1


def test_empty_input_has_no_skew_and_no_rows(spark):
    empty_df = create_local_df(spark, [], "who string, time int, place string")
    assert measure_skew(empty_df, "who", ORDER_COLUMNS) == SkewProfile()
    assert (
        collect_rows(
            Timelines.of(empty_df, "who", ORDER_COLUMNS).with_next("place", "next").rows
        )
        == []
    )


@pytest.mark.parametrize("busy_rows", [200, 10**9])
def test_skewed_join_matches_left_join(spark, log_rows, busy_rows):
    df = create_local_df(spark, log_rows, "who string, time int, place string")
    values = {"busy": 1, "quiet 3": 2, "absent": 3}
    lookup_df = create_local_df(spark, values.items(), "who string, value int")
    joined_df = skewed_left_join(df, lookup_df, "who", busy_rows)
    assert_same_rows(joined_df, [(*row, values.get(row[0])) for row in log_rows])


@pytest.mark.parametrize(
    "query, sql",
    [
        (trips.extract_trips, trips_sql.ONE_HOT_TRIPS),
        (trips.true_routes_by_size, trips_sql.ROUTES_BY_SIZE),
        (trips.direct_routes, trips_sql.DIRECT_ROUTES),
        (trips.trip_gap_audit, trips_sql.GAP_SUMMARY),
        (trips.top_paths, trips_sql.TOP_PATHS),
        (trips.frequent_paths, trips_sql.FREQUENT_PATHS),
        (trips.timed_event_routes, trips_sql.EVENT_ROUTES),
        (trips.incremental_route_counts, trips_sql.ROUTE_COUNTS_PER_DELIVERY),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_splitting_timelines_does_not_change_query_results(
    spark, built_tables, monkeypatch, query, sql
):
    measure_with_low_thresholds = partial(measure_skew, busy_rows=16, section_rows=4)
    monkeypatch.setattr(timelines, "measure_skew", measure_with_low_thresholds)
    assert_same_rows(query(spark, built_tables.path), built_tables.rows(sql))


def test_sort_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(timelines, "TASK_ROWS", 5000, raising=False)
    total_rows = 20_000 * spark.sparkContext.defaultParallelism
    log_df = spark.range(total_rows).select(floor(col("id") / 10).alias("who"), "id")
    result_df = Timelines.of(log_df, "who", ["id"]).with_next("id", "next").rows
    partition_counts = collect_rows(
        result_df.groupBy(spark_partition_id()).agg(count("*"), count("next"))
    )
    assert max(row_count for _, row_count, _ in partition_counts) < 7500
    assert (
        sum(next_count for *_, next_count in partition_counts) == total_rows * 9 // 10
    )
