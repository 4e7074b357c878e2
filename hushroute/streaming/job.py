"""Base class and helpers for checkpointed streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hushroute.session import SHUFFLE_PARTITIONS_SETTING, task_count
from hushroute.sources.files import bind_folder_parameters, spooled

BATCH_BYTES = 4 << 30

# Applied only if unset in the session. Reports may arrive arbitrarily late, so state is never
# evicted and must be stored on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Recursively read the Parquet files under ``path`` as a stream.

    Each micro-batch reads whole files up to about ``batch_bytes`` in total. Any remaining backlog
    is deferred to later micro-batches.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return reader.schema(schema).parquet(path)


def for_each_stateful_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Materialize each micro-batch to temporary files and pass the result to ``process_batch``.

    A task downstream of a stateful operator reports a metric for every state partition, even if it
    only reads a cache, and a self-join misses the cache and recomputes the operator. Writing files
    truncates that lineage. It also consumes every row; otherwise the state would not be committed
    when a replayed batch has nothing left to write.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with spooled(batch_df) as materialized_df:
            process_batch(materialized_df, batch_id)

    return stream.writeStream.foreachBatch(materialize_and_process)


class StreamJob(ABC):
    """A streaming job that can be restarted at any point without losing or duplicating rows.

    The job folder records the job type and the ``settings`` that its tables depend on. Restarting
    with a different type or different settings is rejected.
    """

    def __init__(self, spark: SparkSession, folder: str, **settings: object) -> None:
        bind_folder_parameters(spark, folder, {"job": type(self).__name__, **settings})
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        defaults = {
            **_STATE_DEFAULTS,
            SHUFFLE_PARTITIONS_SETTING: str(task_count(self.spark)),
        }
        with session_defaults(self.spark, defaults):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def settle(self) -> None:
        """Finalize any provisional results. Call only while the job is stopped."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


@contextmanager
def session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. Queries started in the block keep a copy."""
    missing = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
