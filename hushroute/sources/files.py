"""File helpers built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from hushroute.session import make_scratch_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def count_matching_paths(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def publish_folder(spark: SparkSession, source: str, target: str) -> None:
    """Publish a fully written folder by renaming it to ``target``. Raise if the target exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document, returning ``None`` if it is missing or partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def bind_folder_parameters(spark: SparkSession, folder: str, parameters: dict) -> None:
    """Save the parameters a folder's contents depend on, or raise if the saved ones differ."""
    parameters_path = f"{folder}/_parameters.json"
    saved_parameters = read_json(spark, parameters_path)
    if saved_parameters is None:
        write_json(spark, parameters_path, parameters)
    elif saved_parameters != parameters:
        raise ValueError(
            f"{folder} was begun with other parameters: {saved_parameters}"
        )


class ManagedFolders:
    """Track the folders created by this run. The library never deletes any others."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: set[str] = set()

    def add_if_new(self, folder: str) -> None:
        """Track a folder that is about to be written, unless it already exists."""
        if not exists(self._spark, folder):
            self._folders.add(folder)

    def remove(self, keep: Collection[str] = ()) -> None:
        """Delete the tracked folders, except those in ``keep``."""
        for folder in self._folders.difference(keep):
            fs, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._folders.remove(folder)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique path in the shared folder and delete it recursively on exit."""
    folder = make_scratch_path(spark, prefix)
    managed_folders = ManagedFolders(spark)
    managed_folders.add_if_new(folder)
    try:
        yield folder
    finally:
        managed_folders.remove()


@contextmanager
def spooled(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame as Parquet in a temporary folder to avoid costly recomputation.

    The folder is deleted on exit, so all actions on the result must finish inside the block.
    """
    spark = df.sparkSession
    with temporary_folder(spark, "spool") as folder:
        df.write.mode("errorifexists").parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
