"""Update route counts incrementally from batches of visits, however late they arrive.

A late-arriving visit splits the trip between its two neighbours into two trips, so earlier visits
must be kept as state. They are stored as one short array per taxi and day, bounded by the number
of slot and zone combinations. A batch's delta is the trips of the days it updates minus the trips
those days had before, and likewise for the trips that link a taxi's days.

The daily rows are sorted by a hash bucket of the taxi id, so that a batch reads only the Parquet
pages of the buckets that it affects.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from itertools import islice, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    floor,
    get,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hushroute.bounded import MAX_BROADCAST_ROWS
from hushroute.functions.clock import SLOTS_PER_DAY, has_day_and_slot
from hushroute.operators.routes import ROUTE_COLUMNS, compute_route_probabilities
from hushroute.operators.timelines import SkewProfile, Timelines, measure_skew
from hushroute.operators.trips import prepare_visits
from hushroute.session import compute_partition_count
from hushroute.sources.batch_tables import BatchLog, UpsertTable
from hushroute.sources.files import bind_folder_parameters
from hushroute.zones import Zones

log = logging.getLogger(__name__)

# Out-of-range slots go into additional ``part``s of 48 slots, bounding array size for any input.
_DAY_KEY = ("taxi_id", "day_no", "part")
_DAYS_SCHEMA = "bucket int, taxi_id string, day_no int, part int, visits array<int>"
_COUNTS_SCHEMA = (
    "start_zone string, end_zone string, trips bigint, trips_change bigint, prob double"
)

_NUM_BUCKETS = 16_384
_MAX_BUCKET_GAPS = 64
_MIN_BUCKET_GAP = 32
_HOT_TAXI_DAY_THRESHOLD = 1024

# Daily rows compress so well that adaptive query execution would coalesce them into one large sort
# per core. Partitions of a large batch are sized by the number of stored daily rows read instead.
_TASK_DAYS = 1 << 17


class IncrementalRouteStore:
    """Stores each taxi's distinct visits per day, and a route table snapshot after each batch."""

    def __init__(self, spark: SparkSession, base_path: str, zones: Zones) -> None:
        self._zones = zones.by_code()
        bind_folder_parameters(spark, base_path, {"zones": list(self._zones.codes)})
        self._days = UpsertTable(
            spark, f"{base_path}/days", _DAYS_SCHEMA, _merge_days, sort_by=["bucket"]
        )
        self._counts = BatchLog(spark, f"{base_path}/routes", _COUNTS_SCHEMA)

    def apply(self, batch_id: int, visits: DataFrame) -> None:
        """Apply one batch of raw visits. Idempotent: reapplying a batch is a no-op."""
        if self._counts.has(batch_id):
            log.info("delivery %d has been applied already", batch_id)
            return
        last_committed = self._counts.last()
        if last_committed is not None and batch_id < last_committed:
            raise ValueError(
                f"delivery {batch_id} cannot follow delivery {last_committed}"
            )
        if (last_started := self._days.last()) not in (last_committed, batch_id):
            raise ValueError(
                f"delivery {last_started} was cut short and must be applied first"
            )

        indexed_visits = (
            prepare_visits(visits, self._zones)
            .where(col("taxi_id").isNotNull())
            .withColumn("zone", self._zones.position("start_zone") - 1)
        )
        self._days.upsert(
            batch_id, _encode_daily_visits(indexed_visits, len(self._zones))
        )
        known_hot_buckets = (
            []
            if last_committed is None
            else self._counts.note(last_committed)["busy_buckets"]
        )
        scope = _DeliveryScope.of(self._days.stored_by(batch_id), known_hot_buckets)
        days = _get_affected_days(self._days.unmerged(batch_id), batch_id, scope)
        transitions = _changed_moves(days, len(self._zones))
        counts = _apply_count_deltas(
            self._counts.latest(),
            _compute_trip_deltas(indexed_visits, transitions),
            self._zones,
        )
        self._counts.append(batch_id, counts, busy_buckets=sorted(scope.busy_buckets))

    def catch_up(self, visits: DataFrame, at_most: int | None = None) -> None:
        """Apply the batches after the last committed one, in ascending ``batch_no`` order."""
        last_committed = self._counts.last()
        pending = (
            visits
            if last_committed is None
            else visits.where(col("batch_no") > last_committed)
        )
        batch_ids = (
            pending.select("batch_no").distinct().orderBy("batch_no").toLocalIterator()
        )
        for (batch_id,) in islice(batch_ids, at_most):
            self.apply(batch_id, visits.where(col("batch_no") == batch_id))

    def history(self) -> DataFrame:
        """Return ``trips`` and ``trips_change`` per batch, for routes in use before or after it."""
        counts = self._counts.read()
        return counts.select(
            col("batch").cast("int").alias("batch_no"),
            *ROUTE_COLUMNS,
            "trips",
            "trips_change",
        )

    def current(self) -> DataFrame:
        """Return the routes that currently have trips, with ``trips`` and ``prob``."""
        return (
            self._counts.latest()
            .where(col("trips") > 0)
            .select(*ROUTE_COLUMNS, "trips", "prob")
        )


def _encode_daily_visits(visits: DataFrame, width: int) -> DataFrame:
    """Encode each day's distinct visits as ``slot * width + zone``, which sorts in trip order."""
    part = floor(col("time_slot") / SLOTS_PER_DAY).cast("int")
    slot = coalesce(pmod("time_slot", lit(SLOTS_PER_DAY)), lit(0))
    return visits.groupBy("taxi_id", "day_no", part.alias("part")).agg(
        pmod(xxhash64("taxi_id"), lit(_NUM_BUCKETS)).cast("int").alias("bucket"),
        collect_set(slot * width + col("zone")).alias("visits"),
    )


def _merge_days(days: DataFrame) -> DataFrame:
    return days.groupBy("bucket", *_DAY_KEY).agg(
        _sorted_union(col("visits")).alias("visits")
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_list(arrays))))


@dataclass(frozen=True)
class _DeliveryScope:
    """A batch's taxis and buckets, and all buckets known to hold a hot key (a taxi with many days).

    ``taxis`` is ``None`` when there are too many to broadcast.
    """

    taxis: DataFrame | None
    buckets: set[int]
    busy_buckets: set[int]

    @classmethod
    def of(cls, days: DataFrame, known_hot_buckets: list[int]) -> _DeliveryScope:
        hot_buckets = when(col("count") > _HOT_TAXI_DAY_THRESHOLD, col("bucket"))
        aggregates = F.sum("count"), collect_set("bucket"), collect_set(hot_buckets)
        row_count, buckets, hot_buckets = (
            days.groupBy("bucket", "taxi_id").count().agg(*aggregates).collect()[0]
        )
        taxis = (
            broadcast(days.select("taxi_id"))
            if (row_count or 0) <= MAX_BROADCAST_ROWS
            else None
        )
        return cls(taxis, set(buckets), {*known_hot_buckets, *hot_buckets})


def _build_bucket_filter(buckets: set[int]) -> Column:
    """Build a Parquet pushdown predicate that skips the widest gaps between the buckets."""
    gaps = sorted(
        pairwise([-1, *sorted(buckets), _NUM_BUCKETS]), key=lambda gap: gap[0] - gap[1]
    )
    wide_gaps = [
        (low, high)
        for low, high in gaps[:_MAX_BUCKET_GAPS]
        if high - low > _MIN_BUCKET_GAP
    ]
    predicates = [f"(bucket <= {low} OR bucket >= {high})" for low, high in wide_gaps]
    return expr(" AND ".join(predicates) or "true")


def _get_affected_days(
    stored_days: DataFrame, batch_id: int, scope: _DeliveryScope
) -> Timelines:
    """Return all days of the batch's taxis, with their visits ``before`` and ``after`` it.

    Skew is measured only in buckets known to hold a hot key. Hot keys are included whether or not
    they are in the batch, since a join would shuffle all their days to one task.
    """
    taxi_column, *order = _DAY_KEY
    stored_days = stored_days.where(_build_bucket_filter(scope.buckets))
    if hot_buckets := scope.buckets & scope.busy_buckets:
        skew = measure_skew(
            stored_days.where(_build_bucket_filter(hot_buckets)), taxi_column, order
        )
    else:
        skew = SkewProfile()
    is_new = col("batch") == batch_id
    is_hot_key = col(taxi_column).isin(*skew.busy)
    if scope.taxis is None:
        row_count = stored_days.count()
        skew = replace(skew, rows=row_count) if skew.busy else SkewProfile()
        affected = (
            stored_days.where(~is_hot_key)
            .repartition(
                compute_partition_count(
                    stored_days.sparkSession, row_count, _TASK_DAYS
                ),
                taxi_column,
            )
            .withColumn(
                "_touched", bool_or(is_new).over(Window.partitionBy(taxi_column))
            )
            .where("_touched")
            .drop("_touched")
        )
    else:
        affected = stored_days.where(~is_hot_key).join(scope.taxis, taxi_column, "semi")
        affected = affected if skew.busy else affected.repartition(taxi_column)
    # Without hot keys, one shuffle serves both the daily aggregation and the lead window.
    if skew.busy:
        affected = affected.unionByName(stored_days.where(is_hot_key))
    days = affected.groupBy(*_DAY_KEY).agg(
        _sorted_union(when(~is_new, col("visits"))).alias("before"),
        _sorted_union(col("visits")).alias("after"),
    )
    return Timelines.of(days, taxi_column, order, skew)


def _changed_moves(timelines: Timelines, width: int) -> DataFrame:
    """Return signed transitions from each distinct timed visit to the next.

    ``sign`` is -1 before the batch and 1 after it. A taxi's last visit has a ``start`` but a null
    ``end``. For a day without new visits, only the transition out of that day is returned.
    """
    has_new_visits = size("after") > size("before")
    versions = []
    for version, sign in (("before", -1), ("after", 1)):
        timelines = timelines.with_column("opening", get(version, 0))
        timelines = timelines.with_next("opening", f"next_{version}")
        starts = when(has_new_visits, col(version)).otherwise(F.slice(version, -1, 1))
        ends = F.slice(array_append(starts, col(f"next_{version}")), 2, size(starts))
        transitions = arrays_zip(starts.alias("start"), ends.alias("end"))
        versions.append(struct(lit(sign).alias("sign"), transitions.alias("moves")))
    return (
        timelines.rows.where(has_day_and_slot("day_no", "part"))
        .select(inline(array(*versions)))
        .select("sign", inline("moves"))
        .withColumns({endpoint: col(endpoint) % width for endpoint in ("start", "end")})
    )


def _compute_trip_deltas(visits: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute signed deltas ``(start, end, trips)`` that sum to a batch's net change.

    Every incoming visit is first counted as a self-loop, which is correct for a duplicate.
    For each distinct visit, that self-loop is then replaced by the transition to the next visit.
    """
    self_loops = visits.where(has_day_and_slot()).selectExpr(
        "zone AS start", "zone AS end", "1 AS trips"
    )
    corrections = transitions.selectExpr(
        "start", "stack(2, start, -sign, end, sign) AS (end, trips)"
    )
    return self_loops.unionByName(corrections.where(col("end").isNotNull()))


def _apply_count_deltas(
    counts: DataFrame, deltas: DataFrame, zones: Zones
) -> DataFrame:
    """Add the deltas to the route counts, keeping routes with trips before or after the update."""
    route_deltas = deltas.select(
        zones.code_at(col("start") + 1).alias("start_zone"),
        zones.code_at(col("end") + 1).alias("end_zone"),
        "trips",
        col("trips").alias("trips_change"),
    )
    updated = (
        route_deltas.unionByName(
            counts.select(*ROUTE_COLUMNS, "trips", lit(0).alias("trips_change"))
        )
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.sum("trips").alias("trips"), F.sum("trips_change").alias("trips_change"))
        .where("trips != 0 OR trips_change != 0")
    )
    # The zone list bounds the route count, so coalesce to one partition to avoid a second shuffle.
    return compute_route_probabilities(updated.coalesce(1))
