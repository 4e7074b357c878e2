"""Document keys, and helpers to materialize per-document results and join them back.

A document is identified by its ``doc_id`` and its text. Duplicate rows are therefore one document
and get the same results, while rows that share only an id are separate documents. Documents are
ordered by id, nulls last, and then by a hash of the text.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from hushroute.sources.files import spooled

DOC_KEY_COLUMNS = ["doc", "version"]
NULL_ID_SENTINEL = 2**63 - 1

Materializer = Callable[[DataFrame], DataFrame]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the non-null document key (``doc``, ``version``) and ``text`` as bytes."""
    doc, version = _key()
    return docs.select(
        doc.alias("doc"), version.alias("version"), text_bytes().alias("text")
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return col("text").cast("binary")


def join_doc_results(
    docs: DataFrame, results: DataFrame, once: bool = False
) -> DataFrame:
    """Left join results keyed as in ``to_keyed_texts`` onto ``docs``; unmatched rows get nulls.

    Result columns overwrite columns of the same name. With ``once``, rows are deduplicated by
    document key.
    """
    temp_names = {name: unique_column_name(docs, name) for name in results.columns}
    join_keys = [temp_names[name] for name in DOC_KEY_COLUMNS]
    keyed = docs.withColumns(dict(zip(join_keys, _key())))
    if once:
        # Spark also applies this limit before the shuffle, so duplicates do not create a hot key.
        rank_col = unique_column_name(keyed, "place")
        row_number = F.row_number().over(
            Window.partitionBy(join_keys).orderBy(join_keys)
        )
        keyed = (
            keyed.withColumn(rank_col, row_number)
            .where(col(rank_col) == 1)
            .drop(rank_col)
        )
    joined = keyed.join(results.toDF(*temp_names.values()), join_keys, "left")
    result_cols = {
        name: col(temp)
        for name, temp in temp_names.items()
        if name not in DOC_KEY_COLUMNS
    }
    return joined.withColumns(result_cols).drop(*temp_names.values())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, overwriting any column of the same name."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, struct_col)
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing:
        name += "_"
    return name


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With whole documents, every Python worker would hold several
    copies of a 64 MB batch, and its executor as many again off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    A materialized table survives executor loss, so its upstream shuffle files are freed
    immediately. It also has a known size and no partitioning, which lets adaptive execution split
    a skewed key in a join with it; Spark cannot do so when joining directly to an aggregate. The
    tables are deleted when the context exits, so results must be checkpointed inside it.
    """
    limit_arrow_batch_bytes(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    with ExitStack() as stack:
        stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_CONF, previous_cleanup)
        yield lambda df: stack.enter_context(spooled(df))


def broadcast_by_value(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class, so executors need not import it."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _key() -> tuple[Column, Column]:
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)), xxhash64("text")
