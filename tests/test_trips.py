"""Tests for trip extraction and route aggregation against a small hand-computed example."""

import pytest

from hushroute import Zones
from hushroute.operators import routes, trips
from hushroute.operators.trip_audits import audit_visit_outcomes
from hushroute.sources.tables import read_table
from hushroute.sources.visit_files import HEADER, read_visits_csv
from tests.support import assert_same_rows

ZONES = Zones().first(3)
LINES = """
A,1,2,1,1114,1,0,0,
A,1,0,1,1111,1,0,0,
A,1,1,1,9999,1,0,0,
A,1,10,1,1114,1,0,0,
A,2,0,1,1117,1,0,0,
B,1,5,,1111,,,,
B,1,6,1,,1,0,0,
B,7,47,1,1114,1,0,0,
C,3,3,1,1117,1,0,0,
D,1,1,1,1117,1,0,0,
D,2,,1,1111,1,0,0,
D,2,4,1,1114,1,0,0,
E,x,1,1,1111,1,0,0,
E,1,2,1,1117,1,0,0,
,1,1,1,1111,1,0,0,
,1,2,1,1114,1,0,0,
"""


@pytest.fixture
def visits(spark, tmp_path):
    (tmp_path / "visits.csv").write_text(HEADER + LINES)
    return read_visits_csv(spark, str(tmp_path))


def test_trips_skip_filtered_visits_and_allow_null_end_time(visits):
    assert_same_rows(
        trips.extract_trips(visits, ZONES).select(*trips.TRIP_COLUMNS),
        [
            ("A", 1, 0, "1111", "1114"),
            ("A", 1, 2, "1114", "1114"),
            ("A", 1, 10, "1114", "1117"),
            ("B", 1, 5, "1111", "1114"),
            ("D", 1, 1, "1117", "1111"),
        ],
    )


def test_routes_are_numbered_in_lexicographic_mask_order(visits):
    origin_df = routes.build_origin_table(
        routes.route_counts(trips.extract_weighted_trips(visits, ZONES)), ZONES
    )
    assert_same_rows(
        routes.number_routes(origin_df),
        [
            ("001", "100", 0.2, 1),
            ("010", "001", 0.2, 2),
            ("010", "010", 0.2, 3),
            ("100", "010", 0.4, 4),
        ],
    )


def test_every_visit_has_exactly_one_outcome(visits):
    non_trip_counts = {
        "no_zone": 1,
        "outside_zones": 1,
        "no_taxi": 2,
        "no_time": 2,
        "last_visit": 5,
    }
    counts = {**non_trip_counts, "trip": 5}
    assert_same_rows(
        audit_visit_outcomes(visits, ZONES),
        [(outcome, n, n / 16) for outcome, n in counts.items()],
    )


def test_empty_trips_yield_no_routes_but_include_all_zones(visits):
    unvisited_zones = Zones(("x", "y"))
    counts_df = routes.route_counts(
        trips.extract_weighted_trips(visits, unvisited_zones)
    )
    assert routes.build_origin_table(counts_df, unvisited_zones).isEmpty()
    assert_same_rows(
        routes.zone_flows(counts_df, unvisited_zones),
        [("x", 0, 0, 0, 0), ("y", 0, 0, 0, 0)],
    )
    assert_same_rows(
        routes.compute_stationary_shares(counts_df, unvisited_zones),
        [("x", 0.5), ("y", 0.5)],
    )


def test_trips_use_one_shuffle_with_predicate_pushdown_and_column_pruning(
    spark, built_tables, capsys
):
    visits_df = read_table(spark, built_tables.path, "taxi_visits")
    trips.extract_trips(visits_df, Zones(built_tables.codes[:5])).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") Exchange") == 1
    assert "PushedFilters: [In(dest" in plan
    assert (
        "ReadSchema: struct<taxi_id:string,day_no:int,time_slot:int,dest:string>"
        in plan
    )
