"""Streaming jobs for taxi visits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from hushroute.bounded import create_local_df
from hushroute.functions.clock import has_day_and_slot
from hushroute.functions.draws import check_value, secret_seed
from hushroute.operators.perturb import warn_if_understated, with_noisy_zone
from hushroute.operators.reports import with_mechanism
from hushroute.plans.incremental import IncrementalRouteStore
from hushroute.settings import Mechanism
from hushroute.sources import files
from hushroute.streaming.job import StreamJob
from hushroute.zones import Zones

# Unique row key that distinguishes otherwise identical visits in a Parquet file stream.
FILE_ROW_KEY = ("_metadata.file_path", "_metadata.row_index")


class LiveRoutes(StreamJob):
    """Maintain the ground-truth route table, replacing any trip that a late visit splits."""

    def __init__(self, spark: SparkSession, folder: str, zones: Zones) -> None:
        super().__init__(spark, folder)
        self.ledger = IncrementalRouteStore(spark, f"{folder}/ledger", zones)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        visits = stream.select("taxi_id", "day_no", "time_slot", "dest")
        return visits.writeStream.foreachBatch(
            lambda df, batch_id: self.ledger.apply(batch_id, df)
        )


class PrivateVisits(StreamJob):
    """Replace each visit's zone with ``noise_zone`` at ingestion, so true zones are never stored.

    The noise is derived from ``secret`` and the ``identity`` columns, which must be unique per
    visit and stable across batch replays. A retry or restart with the same secret reproduces the
    noise, so even an orphaned output file cannot leak a second, independent perturbation of a
    visit. Restarting with a different secret, zone list or mechanism is rejected.
    """

    _SCHEMA = (
        "taxi_id string, day_no int, time_slot int, batch_no int, noise_zone string"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zones: Zones,
        mechanism: Mechanism,
        secret: str,
        identity: Sequence[str] = FILE_ROW_KEY,
    ) -> None:
        self._seed = secret_seed(spark, secret, *identity)
        seed_settings = {
            "secret_check": check_value(secret),
            "identity": list(identity),
        }
        super().__init__(
            spark, folder, zones=list(zones.codes), **mechanism.rates, **seed_settings
        )
        warn_if_understated(mechanism)
        self._zones = zones
        self._mechanism = mechanism
        self._output = f"{folder}/visits"

    def visits(self) -> DataFrame:
        """Return the perturbed visits from all committed batches."""
        if not files.exists(self.spark, self._output):
            return create_local_df(self.spark, [], self._SCHEMA)
        return self.spark.read.schema(self._SCHEMA).parquet(self._output)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        is_valid = (
            col("taxi_id").isNotNull()
            & has_day_and_slot()
            & self._zones.contains("dest")
        )
        seeded = stream.where(is_valid).withColumn("seed", self._seed)
        visits = with_mechanism(seeded, self._mechanism)
        noisy_visits = with_noisy_zone(visits, "dest", "noise_zone", self._zones)
        output_df = noisy_visits.select(
            "taxi_id", "day_no", "time_slot", "batch_no", "noise_zone"
        )
        return output_df.writeStream.format("parquet").option("path", self._output)
