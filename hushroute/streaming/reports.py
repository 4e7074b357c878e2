"""Streaming jobs for device reports: ingestion, histograms and daily zone estimates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, posexplode
from pyspark.sql.streaming import DataStreamWriter

from hushroute.functions.bits import count_ones_by_position
from hushroute.functions.clock import utc_date, within_hours
from hushroute.functions.response import debiased_count
from hushroute.operators.reports import (
    NOISY_PAIR_COLUMNS,
    RATE_COLUMNS,
    build_report_histogram,
    report_status,
    filter_valid_deliveries,
    join_campaign_settings,
)
from hushroute.sources import schemas
from hushroute.sources.batch_tables import BatchLog, UpsertTable, keep_latest_by
from hushroute.streaming.job import StreamJob, for_each_stateful_batch
from hushroute.zones import Zones


def deduplicate_report_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``report_id``, regardless of how late duplicates arrive.

    This keeps one state entry per report and uses no watermark. Streaming deduplication has no
    map-side combine, so each Arrow batch is deduplicated before the shuffle; a device that
    resends one report in a loop would otherwise overload a single state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["report_id"].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        ["report_id"]
    )


class ReportIntake(StreamJob):
    """Store unique valid reports partitioned by campaign; quarantine invalid ones with a status."""

    def __init__(self, spark: SparkSession, folder: str, campaigns: DataFrame) -> None:
        super().__init__(spark, folder)
        self._campaigns = campaigns
        schema = schemas.DEVICE_REPORTS
        self.accepted = BatchLog(spark, f"{folder}/accepted", schema, ["campaign_id"])
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", f"{schema}, status string"
        )

    def daily_counts(self) -> DataFrame:
        """Count the stored ``reports`` per UTC ``received_day`` and ``status``."""
        accepted = self.accepted.read().withColumn("status", lit("accepted"))
        return (
            accepted.unionByName(self.quarantine.read())
            .groupBy(utc_date("received_at").alias("received_day"), "status")
            .agg(count("*").alias("reports"))
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        reports = join_campaign_settings(
            deduplicate_report_stream(stream), self._campaigns, "left"
        )
        return for_each_stateful_batch(
            reports.withColumn("status", report_status()), self._store
        )

    def _store(self, reports: DataFrame, batch: int) -> None:
        self.accepted.append(batch, reports.where(col("status") == "accepted"))
        self.quarantine.append(batch, reports.where(col("status") != "accepted"))


class LiveHistogram(StreamJob):
    """Maintain each campaign's noisy pair counts so that a fit can start at any time.

    Each micro-batch writes only its own counts, which are summed when the table is read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, campaigns: DataFrame, **settings: object
    ) -> None:
        super().__init__(spark, folder, **settings)
        self._campaigns = campaigns
        self.counts = UpsertTable(
            spark,
            f"{folder}/histogram",
            "campaign_id bigint, noise_start string, noise_end string, reports bigint",
            lambda df: df.groupBy("campaign_id", *NOISY_PAIR_COLUMNS).agg(
                F.sum("reports").alias("reports")
            ),
            sort_by=["campaign_id"],
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_df = filter_valid_deliveries(stream, self._campaigns)
        reports = deduplicate_report_stream(
            valid_df.select("report_id", "campaign_id", *NOISY_PAIR_COLUMNS)
        )
        return for_each_stateful_batch(reports, self._take_in)

    def _take_in(self, reports: DataFrame, batch: int) -> None:
        self.counts.upsert(batch, build_report_histogram(reports, ["campaign_id"]))


class DailyDepartures(StreamJob):
    """Estimate departures per campaign, UTC send date and zone.

    Reports whose ``sent_at`` is null or more than ``max_hours`` from ``received_at`` are
    quarantined. This check depends only on the report. A watermark would depend on batching, and
    a single device clock running ahead would advance it past all other devices' reports.
    """

    _KEY = ("campaign_id", "sent_day", "zone_code")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        campaigns: DataFrame,
        zones: Zones,
        max_hours: int = 24,
    ) -> None:
        super().__init__(spark, folder, zones=list(zones.codes), max_hours=max_hours)
        self._campaigns = campaigns
        self._zones = zones
        self._max_hours = max_hours
        self.set_aside = BatchLog(spark, f"{folder}/set_aside", schemas.DEVICE_REPORTS)
        self.estimates = UpsertTable(
            spark,
            f"{folder}/estimates",
            "campaign_id bigint, sent_day date, zone_code string, "
            "reports bigint, ones bigint, departures double",
            keep_latest_by(*self._KEY),
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        reports = filter_valid_deliveries(
            deduplicate_report_stream(stream), self._campaigns
        )
        return for_each_stateful_batch(reports, self._store)

    def _store(self, reports: DataFrame, batch: int) -> None:
        is_on_time = within_hours("sent_at", "received_at", self._max_hours)
        self.set_aside.append(batch, reports.where(~is_on_time))
        batch_counts = self._count_bits(reports.where(is_on_time))
        previous = self.estimates.read(before=batch)
        total_reports = batch_counts["reports"] + coalesce(previous["reports"], lit(0))
        total_ones = batch_counts["ones"] + coalesce(previous["ones"], lit(0))
        updated = batch_counts.join(previous, list(self._KEY), "left").select(
            *self._KEY,
            total_reports.alias("reports"),
            total_ones.alias("ones"),
            debiased_count(total_ones, total_reports).alias("departures"),
        )
        self.estimates.upsert(batch, updated)

    def _count_bits(self, reports: DataFrame) -> DataFrame:
        bit_counts = F.slice(
            count_ones_by_position("noise_start", len(self._zones)), 1, col("dest_size")
        )
        return (
            reports.withColumn("sent_day", utc_date("sent_at"))
            .groupBy("campaign_id", "dest_size", *RATE_COLUMNS, "sent_day")
            .agg(count("*").alias("reports"), bit_counts.alias("by_zone"))
            .select("*", posexplode("by_zone").alias("index", "ones"))
            .withColumn("zone_code", self._zones.code_at(col("index") + 1))
        )
