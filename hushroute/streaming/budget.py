"""Alert when a taxi's reports exceed its privacy budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from hushroute.functions.response import report_privacy_cost
from hushroute.operators.reports import join_campaign_settings
from hushroute.session import cached, task_count
from hushroute.sources.batch_tables import BatchLog, UpsertTable, keep_latest_by
from hushroute.streaming.job import StreamJob, for_each_stateful_batch
from hushroute.streaming.reports import deduplicate_report_stream

_BALANCE_SCHEMA = "taxi_id string, report_id bigint, received_at timestamp, reports bigint, spent double"
_RECEIPT_ORDER = ("received_at", "report_id")


class BudgetAlerts(StreamJob):
    """Store one alert per taxi, when its cumulative privacy cost first exceeds ``allowance``.

    Batches must arrive in ``received_at`` order. The state kept between batches is one balance
    per taxi, which is no longer updated once it has triggered an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        campaigns: DataFrame,
        allowance: float = 100.0,
    ) -> None:
        super().__init__(spark, folder, allowance=allowance)
        self._campaigns = campaigns
        self._allowance = allowance
        self._balances = UpsertTable(
            spark, f"{folder}/balances", _BALANCE_SCHEMA, keep_latest_by("taxi_id")
        )
        self._alerts = BatchLog(spark, f"{folder}/alerts", _BALANCE_SCHEMA)

    def alerts(self) -> DataFrame:
        """Return each alert's triggering report, with cumulative ``reports`` and ``spent``."""
        return self._alerts.read().drop("batch")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        reports_df = join_campaign_settings(
            stream.where(col("taxi_id").isNotNull()), self._campaigns
        )
        costs_df = reports_df.select(
            "taxi_id", *_RECEIPT_ORDER, report_privacy_cost().alias("spent")
        )
        return for_each_stateful_batch(deduplicate_report_stream(costs_df), self._book)

    def _book(self, costs_df: DataFrame, batch_id: int) -> None:
        balances_df = self._balances.read(before=batch_id)
        with cached(
            update_balances(balances_df, costs_df, self._allowance)
        ) as updates_df:
            self._alerts.append(
                batch_id, updates_df.where(col("spent") > self._allowance)
            )
            self._balances.upsert(batch_id, updates_df)


def update_balances(
    balances_df: DataFrame, costs_df: DataFrame, allowance: float
) -> DataFrame:
    """Return the balances changed by new reports, up to and including the first over-budget report.

    Reports are first salted to mitigate skew from busy taxis. A report whose salt bucket has
    already exceeded the allowance must come after the alert, so only a few reports per bucket
    reach the per-taxi window.
    """
    salt = pmod(F.hash("report_id"), lit(task_count(costs_df.sparkSession)))
    candidates_df = _take_until_budget_exceeded(
        costs_df,
        Window.partitionBy("taxi_id", salt).orderBy(*_RECEIPT_ORDER),
        allowance,
    )
    combined_df = balances_df.withColumn("is_new", lit(False)).unionByName(
        candidates_df.withColumns({"reports": lit(1), "is_new": lit(True)})
    )
    taxi_window = Window.partitionBy("taxi_id").orderBy("is_new", *_RECEIPT_ORDER)
    return (
        _take_until_budget_exceeded(combined_df, taxi_window, allowance)
        .withColumns(
            {
                "reports": F.sum("reports").over(taxi_window),
                "spent": F.sum("spent").over(taxi_window),
                "is_last": lead("is_new").over(taxi_window).isNull(),
            }
        )
        .where(col("is_new") & col("is_last"))
        .select(*balances_df.columns)
    )


def _take_until_budget_exceeded(
    df: DataFrame, window: WindowSpec, allowance: float
) -> DataFrame:
    """Keep rows where the sum of ``spent`` over the preceding rows is at most ``allowance``."""
    prior_spent = F.sum("spent").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        df.withColumn("_earlier", coalesce(prior_spent, lit(0.0)))
        .where(col("_earlier") <= allowance)
        .drop("_earlier")
    )
