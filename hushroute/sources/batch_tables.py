"""Parquet tables with exactly-once batch writes, for incremental and streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from hushroute.bounded import create_local_df
from hushroute.sources import files

_COMMIT_MARKER = "_finished.json"
_START_MARKER = "_begun.json"

# Filters on the sort column skip whole Parquet pages, so sorted tables use small pages.
_SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


class BatchLog:
    """A table that appends one ``batch=<n>`` partition per batch, in ascending ID order.

    A batch is committed once its commit marker is written. Uncommitted batches are invisible to
    readers, and a retry overwrites their partial output. Committed batches are never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, batch bigint"
        self._columns = StructType.fromDDL(schema).names
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._written = files.ManagedFolders(spark)

    def batches(self) -> list[int]:
        """Return all committed batch IDs in ascending order. This lists every batch folder."""
        markers = files.matching(self._spark, f"{self._path}/batch=*/{_COMMIT_MARKER}")
        return sorted(
            int(re.findall(r"batch=(-?\d+)", marker)[-1]) for marker in markers
        )

    def last(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID, restricted to IDs below ``before`` if given.

        This avoids a directory listing unless the start marker is missing or incomplete.
        """
        marker = files.read_json(self._spark, f"{self._path}/{_START_MARKER}")
        if marker is None:
            batch_id = next(filter(self.has, reversed(self.batches())), None)
        else:
            batch_id = (
                marker["batch"] if self.has(marker["batch"]) else marker["previous"]
            )
        while None not in (batch_id, before) and batch_id >= before:
            batch_id = self.note(batch_id)["previous"]
        return batch_id

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self.note(batch_id) is not None

    def note(self, batch_id: int) -> dict | None:
        """Return a batch's commit metadata, if any, including the ``previous`` batch ID."""
        return files.read_json(self._spark, f"{self.folder(batch_id)}/{_COMMIT_MARKER}")

    def append(self, batch_id: int, df: DataFrame, **metadata: object) -> None:
        """Write and commit the batch, unless it is already committed."""
        if self.has(batch_id):
            return
        previous_id = self.last()
        if previous_id is not None and batch_id < previous_id:
            raise ValueError(f"batch {batch_id} cannot follow batch {previous_id}")
        df = df.select(*self._columns)
        options = {"partitionOverwriteMode": "static"}
        if self._sort_by:
            df = df.sortWithinPartitions(self._sort_by)
            options = options | _SORTED_WRITE_OPTIONS
        folder = self.folder(batch_id)
        marker = {"batch": batch_id, "previous": previous_id}
        self._written.add_if_new(folder)
        df.write.partitionBy(self._partition_by).options(**options).parquet(
            folder, "overwrite"
        )
        files.write_json(self._spark, f"{self._path}/{_START_MARKER}", marker)
        files.write_json(self._spark, f"{folder}/{_COMMIT_MARKER}", marker | metadata)

    def expire(self, keep: Collection[int]) -> None:
        """Delete batches this instance created, except ``keep``. Earlier runs are unaffected."""
        self._written.remove(keep=set(map(self.folder, keep)))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch`` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            return create_local_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*map(self.folder, batch_ids)).select(
            *self._columns, "batch"
        )

    def latest(self) -> DataFrame:
        """Read the latest committed batch, for logs in which each batch is a full snapshot."""
        latest_id = self.last()
        return self.read([] if latest_id is None else [latest_id]).drop("batch")

    def folder(self, batch_id: int) -> str:
        """Return the partition path of a batch."""
        return f"{self._path}/batch={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key, where most batches write only their own rows.

    ``merge`` reduces the rows of several batches to one row per key; see ``keep_latest_by``.
    Compaction is tiered: every ``merge_every`` parts in a tier are compacted into one part in the
    next. Reads therefore touch few folders, and a small batch rarely rewrites a large part.

    Parts needed by neither the current table nor a replay of its latest batch are deleted by the
    run that wrote them, so a read stays valid for only one subsequent batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        merge_every: int = 16,
        sort_by: Sequence[str] = (),
    ) -> None:
        self._log = BatchLog(spark, path, schema, sort_by=sort_by)
        self._merge = merge
        self._merge_every = max(merge_every, 2)

    def last(self) -> int | None:
        """Return the latest committed batch ID."""
        return self._log.last()

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys. Idempotent per batch ID."""
        if self._log.has(batch_id):
            return
        part_tiers = self._parts(before=batch_id)
        tier = 0
        while list(part_tiers.values()).count(tier) + 1 >= self._merge_every:
            tier += 1
        if parts_to_compact := [part for part in part_tiers if part_tiers[part] < tier]:
            existing_df = self._log.read(parts_to_compact)
            updates_df = df.withColumn("batch", lit(batch_id)).select(
                *existing_df.columns
            )
            df = self._merge(existing_df.unionByName(updates_df))
        retained_parts = [
            entry for entry in part_tiers.items() if entry[0] not in parts_to_compact
        ]
        self._log.append(batch_id, df, parts=[*retained_parts, (batch_id, tier)])
        self._log.expire(keep=[*part_tiers, batch_id])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one ``before`` the latest batch when replaying it."""
        parts = list(self._parts(before))
        df = self._log.read(parts)
        return (self._merge(df) if len(parts) > 1 else df).drop("batch")

    def stored_by(self, batch_id: int) -> DataFrame:
        """Read the rows written by the latest batch, including the ``batch`` column."""
        return self._log.read([batch_id])

    def unmerged(self, batch_id: int) -> DataFrame:
        """Read the latest batch and the preceding parts unmerged, with the ``batch`` column."""
        return self._log.read([*self._parts(before=batch_id), batch_id])

    def superseded(self) -> list[str]:
        """List obsolete folders left by earlier runs, for the table's owner to delete."""
        live_ids = {*self._parts(), *self._parts(before=self.last())}
        return [
            self._log.folder(batch)
            for batch in self._log.batches()
            if batch not in live_ids
        ]

    def _parts(self, before: int | None = None) -> dict[int, int]:
        """Map the batch ID of each part in the snapshot to its compaction tier."""
        latest_id = self._log.last(before)
        return {} if latest_id is None else dict(self._log.note(latest_id)["parts"])


def keep_latest_by(*key_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function that keeps the row from the latest batch for each key."""

    def deduplicate(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*key_columns).orderBy(desc("batch"))
        )
        return df.withColumn("_age", row_number).where(col("_age") == 1).drop("_age")

    return deduplicate
