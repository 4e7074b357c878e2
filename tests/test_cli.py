"""Tests that the CLI dispatches to queries and streaming jobs."""

from pathlib import Path

import pytest

from hushroute.cli import main
from hushroute.queries import streams_sql, trips_sql
from hushroute.queries.catalog import all_queries
from hushroute.sources.tables import read_table, table_path
from hushroute.streaming.job import StreamJob
from hushroute.streaming.reports import LiveHistogram
from tests.support import assert_same_rows


def test_query_command_writes_results(spark, built_tables, tmp_path):
    main(
        [
            "query",
            "--name",
            "zone_flows",
            "--data",
            built_tables.path,
            "--output",
            str(tmp_path),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), built_tables.rows(trips_sql.ZONE_FLOWS)
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"`{name}`" not in query_docs] == []


def test_stream_command_processes_available_input(spark, built_tables, tmp_path):
    inbox = str(tmp_path / "inbox")
    output = str(tmp_path / "job")
    read_table(spark, built_tables.path, "device_reports").write.parquet(inbox)
    campaigns_path = table_path(built_tables.path, "campaigns")
    main(
        [
            "stream-histogram",
            "--inbox",
            inbox,
            "--output",
            output,
            "--campaigns",
            campaigns_path,
        ]
    )
    counts_df = LiveHistogram(
        spark, output, spark.read.parquet(campaigns_path)
    ).counts.read()
    assert_same_rows(counts_df, built_tables.rows(streams_sql.CAMPAIGN_HISTOGRAMS))


@pytest.mark.parametrize(
    "command, option, job, column",
    [
        ("stream-intake", "--campaigns", "ReportIntake", "report_id"),
        ("stream-departures", "--campaigns", "DailyDepartures", "report_id"),
        ("stream-top-routes", "--campaigns", "LiveTopRoutes", "report_id"),
        ("stream-online-routes", "--campaigns", "OnlineRoutes", "report_id"),
        ("stream-alerts", "--campaigns", "BudgetAlerts", "report_id"),
        ("stream-true-routes", "--zones", "LiveRoutes", "dest"),
        ("stream-private-visits", "--secret-file", "PrivateVisits", "dest"),
    ],
)
def test_each_stream_command_builds_its_job(
    spark, built_tables, tmp_path, monkeypatch, command, option, job, column
):
    calls = []
    monkeypatch.setattr(StreamJob, "catch_up", lambda *args: calls.append(args))
    # Dummy secret, used only in this test.
    (tmp_path / "secret").write_text("made up\n")
    option_values = {
        "--campaigns": table_path(built_tables.path, "campaigns"),
        "--secret-file": str(tmp_path / "secret"),
        "--zones": "a",
    }
    main(
        [
            command,
            "--inbox",
            str(tmp_path),
            "--output",
            str(tmp_path),
            option,
            option_values[option],
        ]
    )
    ((stream_job, stream_df),) = calls
    assert type(stream_job).__name__ == job
    assert stream_df.isStreaming and column in stream_df.columns


def test_missing_option_exits_with_usage(capsys):
    with pytest.raises(SystemExit):
        main(["true-routes", "--visits", "raw", "--origin", "origin"])
    assert "--dest-size" in capsys.readouterr().err
