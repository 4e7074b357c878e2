"""Helpers for comparing Spark results with independently computed expected rows."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cached_property
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class DataFolder:
    """A directory of Parquet tables, each registered as a view in an in-process DuckDB."""

    def __init__(self, path: str) -> None:
        self.path = path
        self._database = duckdb.connect()
        for table_path in Path(path).glob("*.parquet"):
            self._database.read_parquet(str(table_path)).create_view(table_path.stem)

    @classmethod
    def given(cls, name: str) -> DataFolder:
        """Open the named dataset under TEST_DATA_DIR."""
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                False,
            )
        return cls(f"{os.environ['TEST_DATA_DIR']}/{name}")

    def rows(self, sql: str) -> list[tuple]:
        return self._database.sql(sql).fetchall()

    def columns(self, sql: str) -> list[str]:
        return self._database.sql(sql).columns

    @cached_property
    def codes(self) -> list[str]:
        return [
            code
            for (code,) in self.rows(
                "SELECT zone_code FROM zone_codes ORDER BY zone_pos"
            )
        ]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config for the block, then unset it. Any previous value is not restored."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def count_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of input records read by its jobs."""
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, action))


def get_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics of the stages it executes."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_stage_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        job_ids = sorted(tracker.getJobIdsForGroup())[-50:]
        return {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }

    last_stage_id = max(get_stage_ids(), default=-1)
    action()
    # In a long-running session, Spark immediately evicts skipped stages from the status store.
    new_stage_ids = [
        n for n in get_stage_ids() if n > last_stage_id and tracker.getStageInfo(n)
    ]
    return [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in new_stage_ids
    ]


def get_stream_stage_metrics(spark: SparkSession, query: StreamingQuery) -> list:
    """Return the metrics of the stages a streaming query has executed since it started."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    job_ids = tracker.getJobIdsForGroup(query.runId)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        context.statusStore().lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n)
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timezone-aware timestamps to naive UTC."""
    columns = [
        [_to_utc(value) for value in column.to_pylist()] for column in df.toArrow()
    ]
    return list(zip(*columns))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert rows match in any order. Floats use 1e-9 relative or column-scaled absolute tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    column_scales = [
        max((abs(value) for value in column if isinstance(value, float)), default=0.0)
        for column in zip(*expected_rows)
    ]
    for left, right in zip(actual_rows, expected_rows):
        for a, b, scale in zip(left, right, column_scales, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13 * scale), (
                    left,
                    right,
                )
            else:
                assert a == b, (left, right)


def assert_count_near(
    count: float, probabilities: Sequence[float], slack: float = 0.0
) -> None:
    """Assert a success count is within six standard deviations plus ``slack`` of its expectation."""
    stddev = math.sqrt(sum(p * (1 - p) for p in probabilities))
    assert abs(count - sum(probabilities)) <= 6 * stddev + slack


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _to_utc(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value
