"""Tests for exact counts in campaign summaries. All reports, valid or malformed, are synthetic."""

import random

import pytest

from hushroute.bounded import create_local_df
from hushroute.operators.reports import summarize_reports
from hushroute.sources import schemas
from tests.support import assert_same_rows, get_stage_metrics

DELIVERIES_SCHEMA = (
    "report_id bigint, campaign_id bigint, noise_start string, noise_end string"
)


def run_report_summary(spark, deliveries, width_by_campaign):
    campaigns = [
        (campaign, width, 1.0, 0.5) for campaign, width in width_by_campaign.items()
    ]
    return summarize_reports(
        create_local_df(spark, deliveries, DELIVERIES_SCHEMA),
        create_local_df(spark, campaigns, schemas.CAMPAIGNS),
    )


def test_summary_shuffle_size_is_smaller_than_raw_bit_strings(spark):
    width, count, rng = 25, 20_000, random.Random(0)
    pairs = [
        [f"{rng.getrandbits(width):0{width}b}" for _ in range(2)] for _ in range(count)
    ]
    summary_df = run_report_summary(
        spark, [(n, 1, *pair) for n, pair in enumerate(pairs)], {1: width}
    )
    shuffle_bytes = sum(
        stage.shuffleWriteBytes()
        for stage in get_stage_metrics(spark, summary_df.collect)
    )
    assert 0 < shuffle_bytes < count * 2 * width


@pytest.mark.parametrize("width", [2, 25, 31, 32, 256])
def test_pairs_that_differ_in_any_one_bit_are_distinct(spark, width):
    bit_strings = {
        (fill * position + bit).ljust(2 * width, fill)
        for fill in "01"
        for bit in "01"
        for position in range(2 * width)
    }
    deliveries = [
        (n, 1, bits[:width], bits[width:])
        for n, bits in enumerate(2 * sorted(bit_strings))
    ]
    report_count = len(deliveries)
    assert_same_rows(
        run_report_summary(spark, deliveries, {1: width, 2: 5}),
        [
            (
                1,
                report_count,
                report_count,
                width,
                width,
                report_count,
                len(bit_strings),
            ),
            (2, 0, 0, None, None, 0, 0),
        ],
    )


def test_duplicates_nulls_and_malformed_strings_are_counted_separately(spark):
    duplicate_rows = 3 * [(1, 1, "00", "01")] + [(2, 1, "00", "01"), (3, 1, "00", "00")]
    malformed_rows = [
        (n, 1, "00", bits)
        for n, bits in enumerate([None, "", "02", "０１", "1" * 99], 4)
    ]
    other_campaign_rows = [
        (9, 2, None, None),
        (10, 3, "", ""),
        (11, None, "00", "01"),
        (12, 7, "00", "01"),
    ]
    assert_same_rows(
        run_report_summary(
            spark,
            duplicate_rows + 2 * malformed_rows + other_campaign_rows,
            {1: 2, 2: 2, 3: 0},
        ),
        [(1, 15, 8, 0, 99, 3, 2), (2, 1, 1, None, None, 0, 0), (3, 1, 1, 0, 0, 1, 1)],
    )


@pytest.mark.parametrize("report_id", [1, None])
def test_repeated_report_id_counts_once_per_distinct_pair(spark, report_id):
    deliveries = [(report_id, 1, "00", bits) for bits in ("01", "01", "10", "2", None)]
    assert_same_rows(
        run_report_summary(spark, deliveries, {1: 2}), [(1, 5, 3, 1, 2, 2, 2)]
    )


def test_handles_empty_deliveries_or_campaigns(spark):
    assert_same_rows(
        run_report_summary(spark, [], {1: 2}), [(1, 0, 0, None, None, 0, 0)]
    )
    assert_same_rows(run_report_summary(spark, [(1, 1, "00", "01")], {}), [])
