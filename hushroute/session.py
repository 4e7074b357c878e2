"""Spark session helpers and the shared folder for checkpoints and scratch tables."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Without this, a stream that refits after every batch would keep all its checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master and sizing to ``spark-submit`` or ``settings``."""
    options = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _temporary_folder()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache and fully materialize a DataFrame, then unpersist it on exit."""
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


@contextmanager
def cached_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist a DataFrame to executor disks, then unpersist it on exit.

    The data is written and read in batches, so it need not fit in memory.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()


def task_count(spark: SparkSession) -> int:
    """Return the larger of the core count and the number of shuffle partitions.

    Spark's default of 200 shuffle partitions is meant for clusters and is ignored in local mode.
    """
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        return cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)), cores)


def compute_partition_count(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return the smallest multiple of the core count that satisfies ``max_partition_size``."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(total_size / (cores * max_partition_size)), 1)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin before a step with a high fan-out or cost per row.

    Adaptive query execution sizes tasks by their input and would give such a step far too few.
    """
    return df.repartition(task_count(df.sparkSession))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@cache
def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="hushroute-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()
