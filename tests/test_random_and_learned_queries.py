"""Check that randomized, approximate and model-based queries stay within their error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from hushroute.queries import inputs_sql, models, privacy, stages, streams, trips
from tests.support import assert_count_near, assert_same_rows, collect_rows


def query_true_trips(data, num_zones=25, visits_table="taxi_visits"):
    return data.rows(
        f"""WITH {inputs_sql.PARSED_VISITS}, {inputs_sql.trips(num_zones, visits_table)}
        SELECT taxi_id, day_no, time_slot, start_zone, end_zone FROM trip_rows"""
    )


def to_bit_matrix(bit_strings, width):
    assert all(len(bits) == width and set(bits) <= {"0", "1"} for bits in bit_strings)
    return np.array([[bit == "1" for bit in bits] for bits in bit_strings], float)


def compute_bit_probabilities(true_zones, codes, q):
    """Return the probability that each bit is set, by row and position."""
    return np.where(np.array(true_zones)[:, None] == np.array(codes), 0.5, q)


def assert_noised(true_zones, bit_strings, codes):
    bits = to_bit_matrix(bit_strings, len(codes))
    rates = compute_bit_probabilities(true_zones, codes, 1 / math.e)
    for position in range(len(codes)):
        for rate in (0.5, 1 / math.e):
            mask = rates[:, position] == rate
            assert_count_near(bits[mask, position].sum(), rates[mask, position])


def get_top_k_codes(counts, k=1):
    return sorted(counts, key=lambda code: (-counts[code], code))[:k]


def test_private_reports_contain_every_trip_with_configured_noise(spark, data):
    rows = collect_rows(stages.private_reports(spark, data.path))
    assert_same_rows(
        [row[:5] for row in rows], query_true_trips(data, 15, "parsed_visits")
    )
    *_, starts, ends, noise_starts, noise_ends = zip(*rows)
    assert_noised(starts, noise_starts, data.codes[:15])
    assert_noised(ends, noise_ends, data.codes[:15])


def test_perturbed_trips_contain_every_trip_with_configured_noise(spark, data):
    rows = collect_rows(privacy.perturb_trips(spark, data.path))
    assert_same_rows([row[:5] for row in rows], query_true_trips(data, 5))
    *_, starts, ends, noise_starts, noise_ends = zip(*rows)
    assert_noised(starts + ends, noise_starts + noise_ends, data.codes[:5])


def test_anonymous_reports_have_expected_bit_and_bit_pair_counts(spark, data):
    *_, starts, ends = zip(*query_true_trips(data))
    rates = [
        compute_bit_probabilities(endpoint, data.codes, 1 / (math.e + 1))
        for endpoint in (starts, ends)
    ]
    reports = collect_rows(privacy.anonymous_reports(spark, data.path))
    bits = [to_bit_matrix(endpoint, 25) for endpoint in zip(*reports)]
    assert len(reports) == len(starts)
    for endpoint in (0, 1):
        for position in range(25):
            assert_count_near(
                bits[endpoint][:, position].sum(), rates[endpoint][:, position], slack=3
            )
    means = rates[0].T @ rates[1]
    std_devs = np.sqrt(means - (rates[0] ** 2).T @ rates[1] ** 2)
    assert (np.abs(bits[0].T @ bits[1] - means) <= 6 * std_devs + 3).all()


def test_streamed_visits_are_noised_exactly_once(spark, data):
    visits = data.rows("""SELECT taxi_id, day_no, time_slot, batch_no, dest
        FROM taxi_visits JOIN zone_codes ON dest = zone_code
        WHERE taxi_id IS NOT NULL AND day_no IS NOT NULL AND time_slot IS NOT NULL""")
    rows = collect_rows(streams.stream_private_visits(spark, data.path))
    key_counts = Counter(visit[:4] for visit in visits)
    assert Counter(row[:4] for row in rows) == key_counts
    zone_by_key = {
        visit[:4]: visit[4] for visit in visits if key_counts[visit[:4]] == 1
    }
    unique_rows = [row for row in rows if row[:4] in zone_by_key]
    assert_noised(
        [zone_by_key[row[:4]] for row in unique_rows],
        [row[4] for row in unique_rows],
        data.codes,
    )


def test_capped_sample_is_uniform_and_weighted(spark, data):
    population = query_true_trips(data)
    trips_per_taxi = Counter(trip[0] for trip in population)
    rows = collect_rows(privacy.capped_trip_sample(spark, data.path))
    assert not Counter(row[:5] for row in rows) - Counter(population)
    assert Counter(row[0] for row in rows) == {
        taxi: min(n, 20) for taxi, n in trips_per_taxi.items()
    }
    assert all(
        row[5] == pytest.approx(max(trips_per_taxi[row[0]] / 20, 1)) for row in rows
    )
    for key_slice in (slice(1, 2), slice(3, 5)):
        actual, expected = Counter(row[key_slice] for row in rows), defaultdict(float)
        for trip in population:
            expected[trip[key_slice]] += min(20 / trips_per_taxi[trip[0]], 1)
        assert all(
            abs(actual[key] - mean) <= 6 * math.sqrt(mean) + 6
            for key, mean in expected.items()
        )


def test_taxi_samples_are_nested_and_have_expected_sizes(spark, data):
    rows = collect_rows(trips.sample_taxis(spark, data.path))
    sql = "SELECT taxi_id, count(*) FROM taxi_visits WHERE taxi_id IS NOT NULL GROUP BY ALL"
    assert_same_rows([row[:2] for row in rows], data.rows(sql))
    assert all(in_large for *_, in_small, in_large in rows if in_small)
    for column, rate in ((2, 0.01), (3, 0.1)):
        assert_count_near(sum(row[column] for row in rows), [rate] * len(rows), slack=3)


def test_distinct_reports_are_estimated_within_five_percent(spark, data):
    exact_counts = dict(data.rows(f"""WITH {inputs_sql.CAMPAIGN_REPORTS}
            SELECT campaign_id, count(DISTINCT (noise_start, noise_end))
            FROM accepted_reports GROUP BY ALL"""))
    rows = collect_rows(privacy.approx_distinct_reports(spark, data.path))
    assert sorted(row[0] for row in rows) == sorted(exact_counts)
    for campaign, width, approx_count, likelihood_rows in rows:
        assert abs(approx_count - exact_counts[campaign]) <= max(
            0.05 * exact_counts[campaign], 2
        )
        assert likelihood_rows == approx_count * width**2


def test_taxis_per_route_are_estimated_within_ten_percent(spark, data):
    taxis_by_route = defaultdict(list)
    for trip in query_true_trips(data):
        taxis_by_route[trip[3:]].append(trip[0])
    rows = collect_rows(trips.approx_taxis_per_route(spark, data.path))
    assert {row[:2]: row[2] for row in rows} == {
        route: len(ids) for route, ids in taxis_by_route.items()
    }
    for start, end, _, approx_count in rows:
        exact_count = len(set(taxis_by_route[start, end]))
        assert approx_count >= 1
        assert abs(approx_count - exact_count) <= max(0.1 * exact_count, 2)


def test_next_zone_model_meets_most_frequent_destinations_baseline(spark, data):
    true_trips = query_true_trips(data)
    destination_counts = defaultdict(lambda: dict.fromkeys(data.codes, 0))
    for _, day, _, start, end in true_trips:
        destination_counts[start][end] += day <= 5
    top_destinations = {
        start: get_top_k_codes(counts, 3)
        for start, counts in destination_counts.items()
    }

    rows = collect_rows(models.next_zone_model(spark, data.path))
    assert_same_rows(
        [row[:5] for row in rows], [trip for trip in true_trips if trip[1] > 5]
    )
    assert all(len(row[5]) == len(set(row[5]) & set(data.codes)) == 3 for row in rows)
    hit_rate = np.mean([end in predictions for *_, end, predictions in rows])
    assert (
        hit_rate
        >= np.mean([end in top_destinations[start] for *_, start, end, _ in rows])
        - 0.01
    )


def test_report_decoder_meets_most_frequent_zone_per_taxi_baseline(spark, data):
    labelled_rows = data.rows(f"""WITH {inputs_sql.build_study_ctes(15)}
        SELECT taxi_id, day_no, time_slot, noise_start, noise_end, start_zone, day_no <= 5
        FROM labelled""")
    start_zone_counts = defaultdict(Counter)
    for taxi, *_, start, is_train in labelled_rows:
        for key in {taxi, None} if is_train else ():
            start_zone_counts[key][start] += 1
    top_zone_by_taxi = {
        taxi: get_top_k_codes(counts)[0] for taxi, counts in start_zone_counts.items()
    }

    rows = collect_rows(models.report_decoder_model(spark, data.path))
    assert_same_rows(
        [row[:6] for row in rows], [row[:6] for row in labelled_rows if not row[6]]
    )
    assert {row[6] for row in rows} <= set(data.codes[:15])
    baseline = np.mean(
        [row[5] == top_zone_by_taxi.get(row[0], top_zone_by_taxi[None]) for row in rows]
    )
    assert np.mean([row[5] == row[6] for row in rows]) >= baseline - 0.01


def test_clusters_converge_with_inertia_no_worse_than_top_zone_baseline(spark, data):
    visit_counts = defaultdict(Counter)
    for taxi, zone, count in data.rows(
        """SELECT taxi_id, dest, count(*) FROM taxi_visits JOIN zone_codes ON dest = zone_code
        WHERE taxi_id IS NOT NULL GROUP BY ALL"""
    ):
        visit_counts[taxi][zone] = count
    taxis, totals, cluster_ids = zip(
        *collect_rows(models.taxi_clusters(spark, data.path))
    )
    assert sorted(zip(taxis, totals)) == sorted(
        (taxi, c.total()) for taxi, c in visit_counts.items()
    )
    assert set(cluster_ids) == set(range(8))
    counts = np.array(
        [[visit_counts[taxi][code] for code in data.codes] for taxi in taxis]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def compute_squared_distances(labels):
        centroids = [
            profiles[labels == label].mean(axis=0) for label in range(labels.max() + 1)
        ]
        return ((profiles[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    def compute_inertia(labels):
        return compute_squared_distances(labels)[np.arange(len(labels)), labels].sum()

    top_zones = [get_top_k_codes(visit_counts[taxi])[0] for taxi in taxis]
    baseline_zones = get_top_k_codes(Counter(top_zones), 7)
    baseline_labels = np.array(
        [
            baseline_zones.index(zone) if zone in baseline_zones else 7
            for zone in top_zones
        ]
    )
    cluster_labels = np.array(cluster_ids)
    assert (
        compute_squared_distances(cluster_labels).argmin(axis=1) == cluster_labels
    ).mean() >= 0.99
    assert compute_inertia(cluster_labels) <= compute_inertia(baseline_labels) * (
        1 + 1e-9
    )
