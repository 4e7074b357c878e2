"""Ingest raw visit files into a validated table, accounting for every input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from hushroute.bounded import broadcast_if_small
from hushroute.functions.clock import is_valid_day, is_valid_slot
from hushroute.sources import schemas
from hushroute.sources.batch_tables import BatchLog
from hushroute.sources.visit_files import read_visits_csv, visit_file_names
from hushroute.zones import Zones

ACCEPTED, QUARANTINE = "accepted", "quarantine"

_ROWS_SCHEMA = (
    f"{schemas.VISITS}, file_name string, status string, claimed_day int, table string"
)
_LEDGER_SCHEMA = "file_name string, status string, row_count bigint"


def visit_status(zones: Zones) -> Column:
    """Return a visit's first failed validation check, or ``accepted``. Null counts as a failure."""
    checks = {
        "no_taxi": col("taxi_id").isNotNull(),
        "bad_day": is_valid_day(),
        "bad_slot": is_valid_slot(),
        "unknown_zone": zones.contains("dest"),
    }
    failures = [
        when(~is_valid.eqNullSafe(True), status) for status, is_valid in checks.items()
    ]
    return coalesce(*failures, lit(ACCEPTED))


class VisitStore:
    """Accepted visits partitioned by ``day_no``, quarantined rows, and a per-file audit ledger.

    Every load is a new batch, and a file's rows come from the latest load that included it.
    Reloading a corrected file therefore replaces all its rows atomically, including on days where
    it no longer has any, and a load that fails midway changes nothing.

    The two tables are the partitions ``table=accepted`` and ``table=quarantine`` of a batch, so
    that one pass over the files writes both.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._rows = BatchLog(
            spark, f"{base_path}/rows", _ROWS_SCHEMA, partition_by=["table", "day_no"]
        )
        self._ledger = BatchLog(spark, f"{base_path}/ledger", _LEDGER_SCHEMA)

    def load(self, visits_path: str, zones: Zones) -> None:
        """Validate and store the CSV files at ``visits_path``."""
        batch_id = max(self._rows.batches(), default=-1) + 1
        is_accepted = col("status") == ACCEPTED
        validated = (
            read_visits_csv(self._spark, visits_path, with_file_name=True)
            .withColumn("status", visit_status(zones))
            .withColumn("table", when(is_accepted, ACCEPTED).otherwise(QUARANTINE))
            # A rejected row can have any day value, which must not create a partition.
            .withColumn("claimed_day", when(~is_accepted, col("day_no")))
            .withColumn("day_no", when(is_accepted, col("day_no")))
        )
        self._rows.append(batch_id, validated)

        stored_rows = self._rows.read([batch_id])
        counts = stored_rows.groupBy("file_name", "status").agg(
            count("*").alias("row_count")
        )
        # Each file also gets a null-status row, so a now-empty file still replaces its old rows.
        file_names = visit_file_names(self._spark, visits_path)
        self._ledger.append(
            batch_id, counts.unionByName(file_names, allowMissingColumns=True)
        )

    def visits(self) -> DataFrame:
        """Return the accepted visits, with their ``file_name``."""
        rows = self._current(self._rows).where(col("table") == ACCEPTED)
        return rows.drop("table", "claimed_day", "status")

    def quarantined(self) -> DataFrame:
        """Return the rejected rows, with their ``file_name`` and ``status``."""
        rows = self._current(self._rows).where(col("table") == QUARANTINE)
        return rows.withColumn("day_no", col("claimed_day")).drop(
            "table", "claimed_day"
        )

    def accounts(self) -> DataFrame:
        """Return the ``row_count`` per file and status."""
        return self._current(self._ledger).where(col("status").isNotNull())

    def _current(self, table: BatchLog) -> DataFrame:
        """Return the rows of committed loads, excluding those superseded by a file reload."""
        superseded = (
            self._ledger.read()
            .where(col("status").isNull())
            .withColumn("latest", F.max("batch").over(Window.partitionBy("file_name")))
            .where(col("batch") < col("latest"))
            .select("file_name", "batch")
        )
        rows = table.read(self._ledger.batches())
        current = rows.join(broadcast_if_small(superseded), superseded.columns, "anti")
        return current.select(*rows.columns).drop("batch")
