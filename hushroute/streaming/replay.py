"""Backfill a streaming job by replaying a stored table in chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when

from hushroute.sources import files
from hushroute.streaming.job import StreamJob, read_parquet_stream, session_defaults

_QUANTILE_ACCURACY = 1000
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def replay(
    df: DataFrame,
    arrival_order: Column,
    feed_dir: str,
    job: StreamJob,
    num_chunks: int = 3,
) -> None:
    """Replay a table into a new job as a file stream, ordered by the numeric ``arrival_order``.

    The table is split into roughly equal chunks; rows with the same arrival value share a chunk.
    Each chunk is moved into ``<feed_dir>/inbox`` in turn, and the job resumes from its checkpoint
    to process it. Afterwards, the same job can continue with new files added to that directory.
    """
    spark = df.sparkSession
    fractions = [index / num_chunks for index in range(1, num_chunks + 1)]
    bounds = (
        df.agg(percentile_approx(arrival_order, fractions, _QUANTILE_ACCURACY)).first()[
            0
        ]
        or []
    )
    chunk_id = sum(
        (when(arrival_order > bound, 1).otherwise(0) for bound in bounds[:-1]), lit(0)
    )
    staging_dir = f"{feed_dir}/waiting"
    inbox_dir = f"{feed_dir}/inbox"
    # Allow one open writer per output partition so that tasks do not have to sort their rows.
    with session_defaults(spark, {_OPEN_FILES_SETTING: str(num_chunks + 1)}):
        df.withColumn("delivery", chunk_id).write.partitionBy("delivery").parquet(
            staging_dir
        )

    for index in range(num_chunks):
        if files.exists(spark, f"{staging_dir}/delivery={index}"):
            files.publish_folder(
                spark,
                f"{staging_dir}/delivery={index}",
                f"{inbox_dir}/delivery-{index}",
            )
            job.catch_up(read_parquet_stream(spark, inbox_dir, df.schema))
    job.settle()
