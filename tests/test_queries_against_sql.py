"""Check every query that can be expressed in SQL against its reference SQL."""

import pytest

from hushroute.queries import (
    privacy,
    privacy_sql,
    recovery,
    recovery_sql,
    stages,
    stages_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    trips,
    trips_sql,
)
from tests.support import DataFolder, assert_same_rows

REFERENCE_SQL = {
    stages.read_visits_csv: stages_sql.RAW_VISITS,
    stages.ingest_visits: stages_sql.ROWS_PER_FILE_AND_STATUS,
    stages.read_stage: stages_sql.NOISE_STAGE,
    stages.write_stage: stages_sql.CLEANED_NOISE_STAGE,
    stages.stage_round_trip: stages_sql.ROWS_PER_FORMAT,
    stages.true_routes: stages_sql.TRUE_ROUTES,
    stages.likelihood_table: stages_sql.LIKELIHOOD_TABLE,
    stages.likelihood_table_wide: stages_sql.LIKELIHOOD_TOTALS,
    trips.project_visits: trips_sql.PROJECTED_VISITS,
    trips.filter_zones: trips_sql.LISTED_VISITS,
    trips.next_stop: trips_sql.NEXT_STOPS,
    trips.complete_trips: trips_sql.COMPLETE_TRIPS,
    trips.extract_trips: trips_sql.ONE_HOT_TRIPS,
    trips.encode_trips: trips_sql.ONE_HOT_STUDY_TRIPS,
    trips.route_counts: trips_sql.NUMBERED_ROUTE_COUNTS,
    trips.route_probabilities: trips_sql.ROUTE_PROBABILITIES,
    trips.number_routes: trips_sql.NUMBERED_STUDY_ROUTES,
    trips.top_routes: trips_sql.TOP_ROUTES,
    trips.top_routes_by_slot: trips_sql.TOP_ROUTES_BY_SLOT,
    trips.transition_probabilities: trips_sql.TRANSITION_PROBABILITIES,
    trips.true_routes_by_size: trips_sql.ROUTES_BY_SIZE,
    trips.direct_routes: trips_sql.DIRECT_ROUTES,
    trips.timed_event_routes: trips_sql.EVENT_ROUTES,
    trips.zone_flows: trips_sql.ZONE_FLOWS,
    trips.stationary_zones: trips_sql.STATIONARY_SHARES,
    trips.incremental_route_counts: trips_sql.ROUTE_COUNTS_PER_DELIVERY,
    trips.top_paths: trips_sql.TOP_PATHS,
    trips.frequent_paths: trips_sql.FREQUENT_PATHS,
    trips.visit_loss_audit: trips_sql.VISIT_OUTCOMES,
    trips.trip_gap_audit: trips_sql.GAP_SUMMARY,
    trips.gap_quantiles: trips_sql.GAP_QUANTILES,
    privacy.report_histogram: privacy_sql.REPORT_HISTOGRAM,
    privacy.distinct_reports: privacy_sql.DISTINCT_REPORTS,
    privacy.report_summary: privacy_sql.REPORT_SUMMARY,
    privacy.noise_rate_audit: privacy_sql.BIT_RATES,
    privacy.noise_independence_audit: privacy_sql.BIT_CORRELATIONS,
    privacy.faulty_devices: privacy_sql.DEVICE_BIT_SCORES,
    privacy.privacy_budget_per_taxi: privacy_sql.BUDGET_PER_TAXI,
    privacy.home_zone_exposure: privacy_sql.HOME_ZONE_EXPOSURE,
    privacy.decode_reports: privacy_sql.DECODED_REPORTS,
    steps.candidate_routes: steps_sql.CANDIDATE_ROUTES,
    steps.uniform_prior: steps_sql.UNIFORM_PRIOR,
    steps.endpoint_likelihoods: steps_sql.ENDPOINT_LIKELIHOODS,
    steps.expand_reports: steps_sql.EXPANDED_REPORTS,
    steps.route_likelihoods: steps_sql.PAIR_LIKELIHOODS,
    steps.em_posterior: steps_sql.POSTERIORS,
    steps.em_update: steps_sql.UPDATED_WEIGHTS,
    steps.em_step_size: steps_sql.FIRST_STEP_SIZE,
    recovery.debiased_routes: recovery_sql.DEBIASED_ROUTES,
    recovery.route_drift: recovery_sql.ROUTE_DRIFT,
    streams.stream_report_intake: streams_sql.DAILY_INTAKE,
    streams.stream_report_histogram: streams_sql.CAMPAIGN_HISTOGRAMS,
    streams.stream_zone_estimates: streams_sql.DAILY_DEPARTURES,
    streams.stream_budget_alerts: streams_sql.BUDGET_ALERTS,
    streams.stream_true_routes: trips_sql.ROUTE_PROBABILITIES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data, query):
    result_df = query(spark, data.path)
    assert result_df.columns == data.columns(REFERENCE_SQL[query])
    assert_same_rows(result_df, data.rows(REFERENCE_SQL[query]))


@pytest.mark.parametrize(
    "folder, query",
    [
        ("sf0.001", stages.likelihood_table_wide),
        ("sf0.001", steps.em_update),
        ("sf0.01", stages.true_routes),
        ("sf0.01", stages.likelihood_table),
        ("sf0.01", streams.stream_budget_alerts),
        ("sf0.1", trips.route_counts),
        ("sf0.1", trips.top_paths),
    ],
)
def test_main_queries_match_reference_sql_at_larger_scale_factors(spark, folder, query):
    dataset = DataFolder.given(folder)
    assert_same_rows(query(spark, dataset.path), dataset.rows(REFERENCE_SQL[query]))
