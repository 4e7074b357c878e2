"""Estimate route weights from noisy reports with batched expectation-maximisation (EM).

A bit string's likelihood given a zone is a factor common to all zones, times the odds ratio if that
zone's bit is set. The common factor cancels in every posterior. So with ``A`` and ``B`` holding
the odds ratio or 1 per zone and distinct pair, and ``n`` the pair counts, one iteration is::

    evidence = column sums of (theta' A) * B
    theta    = theta * (A diag(n / evidence) B') / sum(n)

No likelihood table is needed, and the sum can be computed independently per block of pairs. A large
fit takes one Spark pass over its cached blocks per iteration, transferring only its weights. A fit
with a distinct pair count of at most ``MAX_TASK_PAIRS`` runs within a single task instead.
When a fit has many pairs per task, ``em_tables`` computes the same sums with lookup tables.
"""

from __future__ import annotations

import json
import logging
import math
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, struct, to_json, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hushroute.bounded import broadcast_if_small, create_local_df
from hushroute.operators.blocks import (
    WIDTH_COLUMNS,
    PairBlock,
    merge_blocks,
    pack_histogram,
)
from hushroute.operators.em_tables import (
    MAX_WIDTH,
    encode_as_integers,
    compute_expected_reports,
)
from hushroute.session import (
    cached,
    checkpoint_table,
    task_count,
    compute_partition_count,
)
from hushroute.settings import StopRule

log = logging.getLogger(__name__)

_FIT_SCHEMA = """
    fit string, reports bigint, iterations int, converged boolean,
    theta array<double>, deltas array<double>, scored bigint, scores array<double>
"""

# About 4 MB of blocks. Up to this size, an iteration is faster than scheduling a Spark pass.
# A study of up to nine zones stays within this limit regardless of its report count.
MAX_TASK_PAIRS = 262_144

# Maximum number of values sent to the tasks in one pass, or aggregated by one reducer after it.
_MAX_VALUES_PER_PASS = 1_000_000

# About 250 MB of blocks. Task startup costs as much as iterating over a large number of pairs and
# recurs on every pass, so a core gets additional tasks only above this size.
_PAIRS_PER_PASS_TASK = 1 << 24

# Minimum pairs per task for a fit's lookup tables to be worth the cost of building them.
_MIN_TABLED_PAIRS = 65_536

# A pass returns the expected reports per route, followed by these totals.
_TOTAL_FIELDS = ("reports", "scored", "score")

StateTransform = Callable[[np.ndarray], np.ndarray]


class FitStep(NamedTuple):
    """Metrics for one iteration of a distributed fit. ``fit`` has its ``by`` values and widths."""

    fit: dict
    iteration: int
    reports: int
    delta: float
    converged: bool
    seconds: float
    finished_at: datetime


def fit_routes(
    histogram: DataFrame,
    stop: StopRule,
    group_cols: Sequence[str] = (),
    start: DataFrame | None = None,
    scored: str | None = None,
) -> DataFrame:
    """Fit route weights for each group in a histogram of valid pairs; see ``RouteFitter``."""
    return RouteFitter(histogram, group_cols, scored).fit(stop, start)


class RouteFitter:
    """EM estimator that packs a histogram into blocks once and reuses them across fits.

    The histogram has ``noise_start``, ``noise_end``, ``reports``, ``p`` and ``q``. There is one
    fit per ``group_cols`` group and width; its reports may differ in ``p`` and ``q``. ``scored``
    names a count column whose log-likelihood is recorded at every iteration: ``reports`` to trace
    the fit, or the counts of held-out reports. When a start state spans multiple zones,
    ``start_states`` maps per-position odds (one row per position) to per-state odds.
    """

    def __init__(
        self,
        histogram: DataFrame,
        group_cols: Sequence[str] = (),
        scored: str | None = None,
        task_pairs: int = MAX_TASK_PAIRS,
        start_states: StateTransform = np.asarray,
    ) -> None:
        self._spark = histogram.sparkSession
        self._by = list(group_cols)
        self._scoring = scored is not None
        self._task_pairs = task_pairs
        self._states = start_states
        if scored is None:
            blocks = pack_histogram(histogram, group_cols)
        else:
            blocks = pack_histogram(
                histogram.withColumn("_scored", col(scored)),
                group_cols,
                ["reports", "_scored"],
            )
        self._key_schema = blocks.select(*group_cols, *WIDTH_COLUMNS).schema
        self._blocks = checkpoint_table(
            blocks.withColumn("fit", self._key()).drop(*group_cols)
        )

    def fit(
        self,
        stop: StopRule,
        start: DataFrame | None = None,
        on_step: Callable[[FitStep], None] | None = None,
    ) -> DataFrame:
        """Iterate until the ``stop`` rule is met, and return one row per fit.

        ``start`` provides initial weights in the result's format: the grouping columns, the widths
        and ``theta``. A route initialised to 0 stays at 0. Fits missing from ``start`` use uniform
        weights. A distributed fit logs each iteration and passes it to ``on_step`` before the next.

        The result has the grouping columns, ``start_width``, ``end_width``, ``reports``,
        ``iterations``, ``converged``, the weights ``theta`` in start-major order, and each
        iteration's largest change in ``deltas``. When scoring, ``scores`` holds the log-likelihood
        of the ``scored`` reports at initialisation and after each iteration.
        """
        sizes = self._blocks.groupBy("fit", *WIDTH_COLUMNS).agg(
            F.sum("pairs").alias("pairs")
        )
        large_fits = sizes.where(col("pairs") > self._task_pairs)
        init_df = self._starts(start)
        batches = _batch_fits(large_fits.join(init_df, "fit", "left").toLocalIterator())
        results = [self._fit_in_passes(batch, stop, on_step) for batch in batches]

        small_fits = self._blocks
        if results:
            small_fits = small_fits.join(
                broadcast_if_small(large_fits.select("fit")), "fit", "anti"
            )
        results.append(self._fit_in_tasks(small_fits, init_df, stop))
        fitted = reduce(DataFrame.unionByName, results)
        return fitted.withColumn("fit", from_json("fit", self._key_schema)).select(
            "fit.*", *fitted.columns[1:]
        )

    def _key(self) -> Column:
        """Serialise the fit key as JSON so joins and dicts match it identically, even with nulls."""
        return to_json(struct(*self._by, *WIDTH_COLUMNS))

    def _starts(self, start: DataFrame | None) -> DataFrame:
        if start is None:
            return create_local_df(self._spark, [], "fit string, start array<double>")
        return start.select(self._key().alias("fit"), col("theta").alias("start"))

    def _fit_in_tasks(
        self, blocks: DataFrame, init_df: DataFrame, stop: StopRule
    ) -> DataFrame:
        """Run small fits in parallel, each to completion within a single task."""
        scoring, state_fn = self._scoring, self._states
        schema = to_arrow_schema(StructType.fromDDL(_FIT_SCHEMA))

        def fit_group(table: pa.Table) -> pa.Table:
            rows = table.to_pylist()
            merged = merge_blocks(
                PairBlock.from_row(row) for row in rows if row["pairs"]
            )
            if not merged:
                return schema.empty_table()
            start = next((row["start"] for row in rows if row["start"]), None)
            fit = _FitState.begin(
                rows[0]["fit"], _theta_shape(*merged[0].shape, state_fn), start, stop
            )
            while fit.needs_pass(scoring):
                fit.advance(
                    sum(_expectations(block, fit.theta, state_fn) for block in merged)
                )
            return pa.table([[value] for value in fit.as_row(scoring)], schema=schema)

        # Over-partition to reduce the chance of two long-running fits hashing to the same task.
        return (
            blocks.unionByName(init_df, allowMissingColumns=True)
            .repartition(4 * task_count(self._spark), "fit")
            .groupBy("fit")
            .applyInArrow(fit_group, _FIT_SCHEMA)
        )

    def _fit_in_passes(
        self,
        batch: list[Row],
        stop: StopRule,
        on_step: Callable[[FitStep], None] | None,
    ) -> DataFrame:
        """Run a batch of large fits together, with one Spark pass over their blocks per iteration."""
        shapes = [
            _theta_shape(row.start_width, row.end_width, self._states) for row in batch
        ]
        fits = [
            _FitState.begin(row.fit, shape, row.start, stop)
            for row, shape in zip(batch, shapes)
        ]
        batch_blocks = self._blocks.where(col("fit").isin([fit.key for fit in fits]))
        num_tasks = compute_partition_count(
            self._spark, sum(row.pairs for row in batch), _PAIRS_PER_PASS_TASK
        )
        if self._states is np.asarray and not self._scoring:
            for fit, row in zip(fits, batch):
                width_supported = (
                    0 < min(fit.theta.shape) and max(fit.theta.shape) <= MAX_WIDTH
                )
                fit.tabled = (
                    width_supported and row.pairs >= num_tasks * _MIN_TABLED_PAIRS
                )
        # Every pass waits for its slowest task, so balance the partitions once to avoid stragglers.
        balanced = batch_blocks.repartitionByRange(num_tasks, xxhash64("bits"))
        with cached(
            _prepare_lookup_blocks(balanced, {fit.key for fit in fits if fit.tabled})
        ) as blocks:
            while active := [fit for fit in fits if fit.needs_pass(self._scoring)]:
                start_time, updating = time.monotonic(), [
                    fit for fit in active if not fit.stopped
                ]
                totals = _sum_expectations(blocks, active, self._states, num_tasks)
                for fit, sums in zip(active, totals):
                    fit.advance(sums)
                seconds = time.monotonic() - start_time
                for fit in updating:
                    step = fit.last_step(seconds)
                    message = "fit %s, step %d: largest change %.6g in %.2f s"
                    log.info(message, fit.key, step.iteration, step.delta, seconds)
                    if on_step:
                        on_step(step)
        return create_local_df(
            self._spark, [fit.as_row(self._scoring) for fit in fits], _FIT_SCHEMA
        )


def _theta_shape(
    start_width: int, end_width: int, state_fn: StateTransform
) -> tuple[int, int]:
    return len(state_fn(np.ones((start_width, 1)))), end_width


def _prepare_lookup_blocks(blocks: DataFrame, lookup_fit_keys: set[str]) -> DataFrame:
    """Integer-encode the given fits' blocks, sorted so those sharing lookup tables are adjacent."""
    if not lookup_fit_keys:
        return blocks

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                output_row = (
                    encode_as_integers(row) if row["fit"] in lookup_fit_keys else row
                )
                yield pa.RecordBatch.from_pylist([output_row], batch.schema)

    return blocks.sortWithinPartitions("fit", "p", "q").mapInArrow(
        encode_blocks, blocks.schema
    )


def _batch_fits(fits: Iterable[Row]) -> Iterator[list[Row]]:
    """Batch fits to limit the number of weights sent to the tasks in one pass."""
    batch, num_weights = [], 0
    for fit in fits:
        batch.append(fit)
        num_weights += fit.start_width * fit.end_width
        if num_weights >= _MAX_VALUES_PER_PASS:
            yield batch
            batch, num_weights = [], 0
    if batch:
        yield batch


@dataclass
class _FitState:
    """Iteration state of one fit. Its size scales with the zone count, not the report count."""

    key: str
    theta: np.ndarray
    stop: StopRule
    tabled: bool = False
    stopped: bool = False
    reports: int = 0
    scored: int = 0
    deltas: list[float] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)

    @classmethod
    def begin(
        cls,
        key: str,
        shape: tuple[int, int],
        start: Sequence[float] | None,
        stop: StopRule,
    ) -> _FitState:
        theta = (
            np.full(shape, 1 / math.prod(shape))
            if start is None
            else np.reshape(start, shape)
        )
        return cls(key, theta, stop)

    def needs_pass(self, scoring: bool) -> bool:
        """Return whether another pass is needed.

        Each pass scores its input weights, so scoring the final weights takes one extra pass.
        """
        return not self.stopped or (scoring and len(self.scores) == len(self.deltas))

    def advance(self, sums: np.ndarray) -> None:
        num_reports, num_scored, score = sums[self.theta.size :]
        self.reports, self.scored = int(num_reports), int(num_scored)
        self.scores.append(float(score))
        if self.stopped:
            return
        expected = sums[: self.theta.size].reshape(self.theta.shape)
        updated = expected / num_reports if num_reports else self.theta
        self.deltas.append(float(np.abs(updated - self.theta).max()))
        self.theta = updated
        self.stopped = self.stop.stops(len(self.deltas), self.deltas[-1], updated.size)

    def last_step(self, seconds: float) -> FitStep:
        delta = self.deltas[-1]
        now = datetime.now(timezone.utc)
        converged = self.stop.converged(delta, self.theta.size)
        fit_key = json.loads(self.key)
        return FitStep(
            fit_key, len(self.deltas), self.reports, delta, converged, seconds, now
        )

    def as_row(self, scoring: bool) -> tuple:
        return (
            self.key,
            self.reports,
            len(self.deltas),
            self.stop.converged(self.deltas[-1], self.theta.size),
            self.theta.ravel().tolist(),
            self.deltas,
            self.scored,
            self.scores if scoring else None,
        )


def _odds_ratio(p: float, q: float) -> float:
    return p * (1 - q) / (q * (1 - p))


def _expectations(
    block: PairBlock, theta: np.ndarray, state_fn: StateTransform
) -> np.ndarray:
    """Return a block's expected reports per route under ``theta``, then its ``_TOTAL_FIELDS``."""
    p, q, num_bits = block.p, block.q, len(block.bits)
    gradient, log_evidence = np.zeros_like(theta), 0.0
    scoring = len(block.counts) > 1
    for start_odds, end_odds, counts in block.slices(_odds_ratio(p, q), 1):
        start_odds = state_fn(start_odds)
        evidence = np.einsum("zu,zu->u", theta.T @ start_odds, end_odds)
        gradient += start_odds @ (end_odds * (counts[0] / evidence)).T
        if scoring:
            log_evidence += counts[1] @ np.log(evidence)

    num_scored, score = 0, 0.0
    if scoring:
        num_scored = block.counts[1].sum()
        log_prob_all_zeros = 2 * math.log(1 - p) + (num_bits - 2) * math.log(1 - q)
        num_ones = block.unpacked().sum(axis=0, dtype=np.int16) @ block.counts[1]
        score = (
            log_evidence
            + num_scored * log_prob_all_zeros
            + num_ones * math.log(q / (1 - q))
        )
    return np.append(theta * gradient, [block.counts[0].sum(), num_scored, score])


def _sum_expectations(
    blocks: DataFrame, fits: list[_FitState], state_fn: StateTransform, num_tasks: int
) -> list[np.ndarray]:
    """Sum ``_expectations`` over all blocks for each fit, in a single pass.

    Per-task partial sums are aggregated in a shuffle, so the driver collects one value per route.
    """
    offsets = np.cumsum(
        [0, *(fit.theta.size + len(_TOTAL_FIELDS) for fit in fits)]
    ).tolist()
    fit_index = {
        fit.key: (fit.theta, slice(*offsets[i : i + 2])) for i, fit in enumerate(fits)
    }
    lookup_fit_keys = {fit.key for fit in fits if fit.tabled}

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(offsets[-1])
        rows = (
            row
            for batch in batches
            for row in batch.to_pylist()
            if row["fit"] in fit_index
        )
        for (key, p, q), group in groupby(rows, itemgetter("fit", "p", "q")):
            theta, fit_slice = fit_index[key]
            if key in lookup_fit_keys:
                expected, num_reports = compute_expected_reports(
                    group, theta, _odds_ratio(p, q)
                )
                sums[fit_slice] += np.append(expected, [num_reports, 0, 0.0])
            else:
                for row in group:
                    sums[fit_slice] += _expectations(
                        PairBlock.from_row(row), theta, state_fn
                    )
        nonzero = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero.astype(np.int32), "value": sums[nonzero]}
        )

    num_reducers = min(
        math.ceil(num_tasks * offsets[-1] / _MAX_VALUES_PER_PASS), num_tasks
    )
    partial_sums = blocks.mapInArrow(
        sum_partition, "cell int, value double"
    ).repartition(num_reducers, "cell")
    collected = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.bincount(
        collected["cell"].to_numpy(), collected["value"].to_numpy(), offsets[-1]
    )
    return np.split(total, offsets[1:-1])
