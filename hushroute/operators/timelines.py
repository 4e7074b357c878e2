"""Skew-tolerant ``lead`` over each entity's ordered rows.

A plain ``lead`` over ``partitionBy(entity)`` sends all rows of an entity to one task, which
stalls when one key holds a third of the table. ``Timelines`` gives the same result in three tiers:

* Regular keys go straight into the window, so most rows are shuffled once.
* A hot key's duplicate rows are pre-aggregated into counts. That is enough for visits, since a
  taxi has at most 336 half-hour slots times the number of zones as distinct rows.
* A hot key that still has many distinct rows, as in a timestamped log, is range-partitioned into
  sections. Each section is joined with the first values of the sections that follow it.

A sampling pass picks the tier and the number of partitions. It affects load balancing, never the
result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    rand,
    rank,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from hushroute.session import checkpoint_table, compute_partition_count

# A key left off the hot key list is smaller than all those on it, so it holds at most about
# 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
MAX_SPLIT_POINTS = 32_768

# Adaptive query execution sizes partitions by compressed bytes, but these narrow rows take over
# ten times as much space in a sort. Partitions of a large table are sized by row count instead.
TASK_ROWS = 1 << 19

_HOT_KEY_SAMPLE_ROWS = 16
_MIN_COPIES_PER_ROW = 1024
_DUPLICATE_SECTIONS = 65_536


@dataclass(frozen=True)
class SkewProfile:
    """A table's hot keys (``busy``) and the split points of its longest timelines.

    ``cuts`` has one row per split entity, with the sorted order keys that start each new section.
    ``rows`` is the estimated row count of the whole table, or 0 for a small one.
    """

    busy: tuple = ()
    cuts: DataFrame | None = None
    rows: int = 0


def measure_skew(
    rows: DataFrame,
    entity: str,
    order: Sequence[str],
    busy_rows: int = 16_384,
    section_rows: int = 65_536,
) -> SkewProfile:
    """Sample the table to detect hot keys: entities with over ``busy_rows`` rows.

    Those with more than twice ``section_rows`` distinct rows are split into sections of about
    ``section_rows`` rows, or into larger ones if needed to stay within ``MAX_SPLIT_POINTS``.
    """
    stride = max(1, busy_rows // _HOT_KEY_SAMPLE_ROWS)
    row_hash = xxhash64(entity, *order)
    key_counts = (
        rows.where(col(entity).isNotNull())
        .select(
            entity,
            (rand(0) * stride < 1).alias("drawn"),
            when(row_hash % stride == 0, row_hash).alias("drawn_key"),
        )
        .where(col("drawn") | col("drawn_key").isNotNull())
        .rollup(entity)
        .agg(
            (count_if("drawn") * stride).alias("all_rows"),
            (approx_count_distinct("drawn_key", rsd=0.2) * stride).alias(
                "distinct_rows"
            ),
        )
        .where(col("all_rows") >= busy_rows)
        .orderBy(desc("all_rows"))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    hot_keys = [row for row in key_counts if row[entity] is not None]
    skew = SkewProfile(
        tuple(row[entity] for row in hot_keys),
        rows=key_counts[0].all_rows if key_counts else 0,
    )
    keys_to_split = [row for row in hot_keys if row.distinct_rows > 2 * section_rows]
    if not keys_to_split:
        return skew

    spacing = max(
        section_rows,
        2 * sum(row.distinct_rows for row in keys_to_split) // MAX_SPLIT_POINTS,
    )
    split_points = (
        rows.where(
            col(entity).isin([row[entity] for row in keys_to_split])
            & (row_hash % spacing == 0)
        )
        .select(entity, struct(*order).alias("cut"))
        .distinct()
        .limit(MAX_SPLIT_POINTS)
        .groupBy(entity)
        .agg(sort_array(collect_list("cut")).alias("cuts"))
    )
    return replace(
        skew,
        cuts=rows.sparkSession.createDataFrame(
            split_points.toArrow(), split_points.schema
        ),
    )


@dataclass(frozen=True)
class Timelines:
    """Each entity's rows in ascending order, nulls first. Rows with a null entity are dropped.

    In addition to the input columns, ``rows`` has:

    * ``copies``: the number of identical input rows that the row represents.
    * ``first_copy``: the 1-based index of the first of them among all identical rows.
    * ``section``: 0 for an unsplit timeline, and 1, 2, ... along a split one. Negative sections
      hold duplicates, which are each followed by an identical row; they do not depend on
      adjacent rows and are salted across all partitions.
    """

    rows: DataFrame
    entity: str
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        entity: str,
        order: Sequence[str],
        skew: SkewProfile | None = None,
    ) -> Timelines:
        """Build timelines from ``rows``, measuring skew unless a profile is given.

        Rows with the same entity and order keys must also match in all other columns.
        """
        rows = rows.where(col(entity).isNotNull())
        skew = skew or measure_skew(rows, entity, order)
        default_columns = {
            "section": lit(0),
            "copies": lit(1).cast("long"),
            "first_copy": lit(None).cast("long"),
        }
        is_hot_key = col(entity).isin(*skew.busy)
        timeline_rows = rows.where(~is_hot_key).withColumns(default_columns)
        if skew.busy:
            aggregated = rows.where(is_hot_key).groupBy(*rows.columns).count()
            sectioned = _with_section(aggregated, entity, order, skew.cuts)
            timeline_rows = timeline_rows.unionByName(
                _salt_duplicates(sectioned, order)
            )
        if skew.rows > TASK_ROWS:
            # Spark drops a constant section from the window's keys, and would then shuffle again.
            partition_keys = [entity, "section"] if skew.busy else [entity]
            num_partitions = compute_partition_count(
                rows.sparkSession, skew.rows, TASK_ROWS
            )
            timeline_rows = timeline_rows.repartition(num_partitions, *partition_keys)

        window = _section_window(entity, order)
        duplicate_index = row_number().over(window) - rank().over(window) + 1
        numbered = timeline_rows.withColumn(
            "first_copy", coalesce("first_copy", duplicate_index)
        )
        return cls(numbered, entity, tuple(order), skew.cuts is not None)

    def where(self, condition: Column) -> Timelines:
        """Filter rows; later ``with_next`` calls skip the removed rows."""
        return replace(self, rows=self.rows.where(condition))

    def without_repeats(self) -> Timelines:
        """Drop the salted duplicates, for operations that are unaffected by duplicate rows."""
        return self.where(col("section") >= 0)

    def with_column(self, name: str, value: Column) -> Timelines:
        """Add a column computed by a row-level expression."""
        return replace(self, rows=self.rows.withColumn(name, value))

    def with_next(self, column: str, *names: str) -> Timelines:
        """Add the entity's next non-null values of ``column``: one per name, nearest first.

        To look ahead more than one value, call ``without_repeats`` first.
        """
        window = _section_window(self.entity, self.order)
        duplicate_value = when(col("section") < 0, col(column))
        rows = self.rows.withColumns(
            {
                name: duplicate_value.otherwise(
                    _lead_ignoring_nulls(column, offset).over(window)
                )
                for offset, name in enumerate(names, start=1)
            }
        )
        if self.is_cut:
            non_null_count = sum(col(name).isNotNull().cast("int") for name in names)
            boundary_values = broadcast(
                self._values_beyond_sections(column, len(names))
            )
            rows = rows.join(
                boundary_values, [self.entity, "section"], "left"
            ).withColumns(
                {
                    name: coalesce(name, get("_beyond", index - non_null_count))
                    for index, name in enumerate(names)
                }
            )
        return replace(self, rows=rows.drop("_beyond"))

    def _values_beyond_sections(self, column: str, num_values: int) -> DataFrame:
        """Return the ``num_values`` values after each section: about one row per split point."""
        nulls_last_window = _section_window(self.entity, [isnull(column), *self.order])
        sorted_values = sort_array(collect_list(struct("_place", column)))
        first_values = (
            self.rows.where(col("section") > 0)
            .withColumn("_place", row_number().over(nulls_last_window))
            .where(col("_place") <= num_values)
            .groupBy(self.entity, "section")
            .agg(array_compact(sorted_values[column]).alias("_opening"))
            .withColumn("_opening", when(size("_opening") > 0, col("_opening")))
        )
        entity_window = Window.partitionBy(self.entity).orderBy("section")
        next_section_values = [
            _lead_ignoring_nulls("_opening", offset).over(entity_window)
            for offset in range(1, num_values + 1)
        ]
        boundary_values = flatten(array_compact(array(*next_section_values)))
        return first_values.select(
            self.entity, "section", boundary_values.alias("_beyond")
        )


def explode_copies(rows: DataFrame, copies: str = "copies") -> DataFrame:
    """Explode each ``Timelines`` row into one row per copy, numbered by ``copy_no``."""
    copy_numbers = sequence("first_copy", col("first_copy") + col(copies) - 1)
    return rows.withColumn("copy_no", explode(copy_numbers)).drop(copies, "first_copy")


def _section_window(entity: str, order: Sequence[str | Column]) -> WindowSpec:
    return Window.partitionBy(entity, "section").orderBy(*order)


def _lead_ignoring_nulls(column: str, offset: int) -> Column:
    return expr(f"lead(`{column}`, {offset}) IGNORE NULLS")


def _with_section(
    folded: DataFrame, entity: str, order: Sequence[str], cuts: DataFrame | None
) -> DataFrame:
    """Assign each row a section by binary search over its entity's split points.

    Every ``with_next`` call reads split timelines twice, so they are checkpointed.
    """
    if cuts is None:
        return folded.withColumn("section", lit(0))
    rows = folded.join(broadcast(cuts), entity, "left")
    rows = rows.withColumn("section", col("cuts").isNotNull().cast("int"))
    for power in reversed(range(MAX_SPLIT_POINTS.bit_length())):
        candidate = col("section") + 2**power
        at_or_after_split = try_element_at("cuts", candidate - 1) <= struct(*order)
        rows = rows.withColumn(
            "section", when(at_or_after_split, candidate).otherwise(col("section"))
        )
    return checkpoint_table(rows.drop("cuts"))


def _salt_duplicates(folded: DataFrame, order: Sequence[str]) -> DataFrame:
    """Keep the last copy of each row in its timeline, and salt the other copies in chunks.

    Chunk size grows with the square root of the count, so neither the number of chunks nor their
    size produces a large array, even for a row with a trillion duplicates.
    """
    count = col("count")
    chunk_index = col("_bundle")
    chunk_size = col("_bundle_size")
    chunks = folded.withColumn(
        "_bundle_size", greatest(lit(_MIN_COPIES_PER_ROW), ceil(sqrt(count)))
    ).withColumn("_bundle", explode(sequence(lit(0), ceil((count - 1) / chunk_size))))

    is_duplicate = chunk_index > 0
    first_copy = (chunk_index - 1) * chunk_size + 1
    salted_section = -1 - pmod(F.hash(*order, chunk_index), lit(_DUPLICATE_SECTIONS))
    return chunks.select(
        *folded.drop("section", "count").columns,
        when(is_duplicate, salted_section).otherwise(col("section")).alias("section"),
        when(is_duplicate, least(chunk_size, count - first_copy))
        .otherwise(1)
        .alias("copies"),
        when(is_duplicate, first_copy).otherwise(count).alias("first_copy"),
    )
