"""Estimate route distributions from a stream of device reports."""

from __future__ import annotations

from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    size,
    transform,
    unix_seconds,
    zip_with,
)
from pyspark.sql.streaming import DataStreamWriter

from hushroute.bounded import MAX_CAMPAIGNS, broadcast_if_small, collect_bounded
from hushroute.operators.blocks import WIDTH_COLUMNS
from hushroute.operators.em_fit import fit_routes
from hushroute.operators.estimates import fits_to_route_estimates
from hushroute.operators.reports import (
    NOISY_PAIR_COLUMNS,
    RATE_COLUMNS,
    filter_valid_deliveries,
    join_campaign_settings,
)
from hushroute.operators.routes import ROUTE_COLUMNS, get_top_routes
from hushroute.session import cached
from hushroute.settings import StopRule
from hushroute.sources.batch_tables import BatchLog, UpsertTable, keep_latest_by
from hushroute.streaming.job import StreamJob, for_each_stateful_batch
from hushroute.streaming.reports import LiveHistogram, deduplicate_report_stream
from hushroute.zones import Zones

_CAMPAIGN_KEY = ["campaign_id"]

# Fixed-point scale for decayed report weights, since the fit requires integer counts.
_FULL_WEIGHT = 1 << 20


class LiveTopRoutes(LiveHistogram):
    """Maintain each campaign's top ``k`` routes, estimated from all its reports so far.

    Each micro-batch refits only the campaigns it contains, running ``running_steps`` EM iterations
    from their previous weights; other campaigns are unchanged. ``settle`` replaces the provisional
    weights with a full fit from uniform weights, so the final ranking is independent of batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        campaigns: DataFrame,
        zones: Zones,
        stop: StopRule = StopRule.exactly(100),
        k: int = 10,
        running_steps: int = 5,
    ) -> None:
        super().__init__(
            spark, folder, campaigns, zones=list(zones.codes), stop=asdict(stop)
        )
        self._zones = zones
        self._stop = stop
        self._running_stop = StopRule.exactly(running_steps)
        self._k = k
        # Both tables use version 2n for batch n, and 2n + 1 for a settle() call after that batch.
        self._fits = UpsertTable(
            spark,
            f"{folder}/fits",
            "campaign_id bigint, start_width int, end_width int, "
            "theta array<double>, final boolean",
            keep_latest_by(*_CAMPAIGN_KEY),
        )
        self._rankings = BatchLog(
            spark,
            f"{folder}/ranking",
            "campaign_id bigint, route_rank int, start_zone string, end_zone string, theta double",
        )

    def ranking(self) -> DataFrame:
        """Return the latest fully written ranking."""
        return self._rankings.latest()

    def settle(self) -> None:
        last_version = self._fits.last()
        if last_version is not None:
            version = last_version | 1
            provisional_fits = self._fits.read(before=version).where(~col("final"))
            self._refit(version, provisional_fits, final=True)

    def _take_in(self, reports: DataFrame, batch: int) -> None:
        super()._take_in(reports, batch)
        self._refit(2 * batch, reports, final=False)

    def _refit(self, version: int, changed_df: DataFrame, final: bool) -> None:
        last_version = self._rankings.last()
        if last_version is not None and last_version >= version:
            return
        campaign_rows = collect_bounded(
            changed_df.select(_CAMPAIGN_KEY).distinct(), MAX_CAMPAIGNS, "campaign list"
        )
        counts = self.counts.read().where(
            col("campaign_id").isin([row[0] for row in campaign_rows])
        )
        stop = self._stop if final else self._running_stop
        warm_start = None if final else self._fits.read(before=version)
        fits = fit_routes(
            join_campaign_settings(counts, self._campaigns),
            stop,
            _CAMPAIGN_KEY,
            warm_start,
        )
        self._fits.upsert(version, fits.withColumn("final", lit(final)))

        estimates = fits_to_route_estimates(self._fits.read(), self._zones)
        self._rankings.append(
            version, get_top_routes(estimates, self._k, "theta", _CAMPAIGN_KEY)
        )
        self._rankings.expire(keep=[last_version, version])


class OnlineRoutes(StreamJob):
    """Track each campaign's drifting route distribution without reprocessing old reports.

    Each micro-batch is fitted for ``steps`` EM iterations, warm-started from the previous estimate.
    The new estimate averages that fit and the previous one, weighted by effective report count.
    Report weights halve every ``half_life`` of receipt time, both within and between batches.
    """

    # Minimum initial route weight per batch, as a fraction of the uniform weight. EM updates are
    # multiplicative, so without this floor a near-zero weight could never recover.
    _REVIVAL = 0.05

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        campaigns: DataFrame,
        zones: Zones,
        half_life: timedelta = timedelta(days=7),
        steps: int = 50,
    ) -> None:
        if half_life <= timedelta(0):
            raise ValueError(f"the half-life must be positive, not {half_life}")
        seconds = half_life.total_seconds()
        super().__init__(
            spark, folder, zones=list(zones.codes), half_life=seconds, steps=steps
        )
        self._campaigns = campaigns
        self._zones = zones
        self._half_life = half_life
        self._stop = StopRule.exactly(steps)
        self._state = UpsertTable(
            spark,
            f"{folder}/estimates",
            "campaign_id bigint, start_width int, end_width int, as_of timestamp, "
            "reports bigint, effective_reports double, theta array<double>",
            keep_latest_by(*_CAMPAIGN_KEY),
        )

    def estimates(self) -> DataFrame:
        """Return each route's ``theta`` as of the campaign's latest report, with report counts."""
        return fits_to_route_estimates(self._state.read(), self._zones).select(
            *_CAMPAIGN_KEY,
            *ROUTE_COLUMNS,
            "theta",
            "reports",
            "effective_reports",
            "as_of",
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        projected = stream.select(
            "report_id", "campaign_id", "received_at", *NOISY_PAIR_COLUMNS
        )
        reports = filter_valid_deliveries(
            deduplicate_report_stream(projected), self._campaigns
        )
        return for_each_stateful_batch(reports, self._update)

    def _update(self, reports: DataFrame, batch: int) -> None:
        previous = self._state.read(before=batch)
        min_weight = self._REVIVAL / size("theta")
        warm_start = previous.withColumn(
            "theta",
            transform(
                "theta", lambda weight: (1 - self._REVIVAL) * weight + min_weight
            ),
        )
        totals = reports.groupBy(*_CAMPAIGN_KEY).agg(
            F.max("received_at").alias("as_of"), count("*")
        )
        with cached(totals):
            weight = F.round(
                _FULL_WEIGHT * self._fading(col("received_at"), col("as_of"))
            )
            histogram = (
                reports.join(broadcast_if_small(totals), _CAMPAIGN_KEY)
                .groupBy(*_CAMPAIGN_KEY, *RATE_COLUMNS, *NOISY_PAIR_COLUMNS)
                .agg(F.sum(weight.cast("long")).alias("reports"))
            )
            batch_fits = (
                fit_routes(histogram, self._stop, _CAMPAIGN_KEY, warm_start)
                .withColumn("effective_reports", col("reports") / _FULL_WEIGHT)
                .drop("reports")
                .join(totals.toDF(*_CAMPAIGN_KEY, "as_of", "reports"), _CAMPAIGN_KEY)
            )
            self._state.upsert(batch, self._blend(batch_fits, previous))

    def _fading(self, timestamp: Column, as_of: Column) -> Column:
        age_seconds = coalesce(unix_seconds(as_of) - unix_seconds(timestamp), lit(0))
        return F.pow(0.5, age_seconds / self._half_life.total_seconds())

    def _blend(self, batch_fits: DataFrame, previous: DataFrame) -> DataFrame:
        as_of = greatest("new.as_of", "old.as_of")
        decayed_count = col("old.effective_reports") * self._fading(
            col("old.as_of"), as_of
        )
        effective_count = coalesce(decayed_count, lit(0.0)) + col(
            "new.effective_reports"
        )
        gain = col("new.effective_reports") / effective_count
        theta = zip_with(
            "old.theta", "new.theta", lambda old, new: old + gain * (new - old)
        )
        return (
            batch_fits.alias("new")
            .join(previous.alias("old"), [*_CAMPAIGN_KEY, *WIDTH_COLUMNS], "left")
            .select(
                *_CAMPAIGN_KEY,
                *WIDTH_COLUMNS,
                as_of.alias("as_of"),
                (coalesce("old.reports", lit(0)) + col("new.reports")).alias("reports"),
                effective_count.alias("effective_reports"),
                coalesce(theta, "new.theta").alias("theta"),
            )
        )
