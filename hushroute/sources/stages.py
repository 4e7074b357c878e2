"""Read and write stage tables, which hold the intermediate results passed between jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count_if
from pyspark.sql.types import StructType

from hushroute.sources import files, schemas

STAGE_FORMATS = ("parquet", "orc", "json", "csv")

# Written last, so it marks a stage as complete. Spark's readers skip names that start with "_".
_STAGE_MARKER = "_stage.json"
_PART_FILE_GLOB = "part-*"

_CSV_DIALECT = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_NO_STATISTICS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def check_format(fmt: str) -> None:
    """Raise ``ValueError`` unless the format is known to round-trip data losslessly."""
    if fmt not in STAGE_FORMATS:
        raise ValueError(
            f"the stage format must be one of {STAGE_FORMATS}, not {fmt!r}"
        )


def write_stage(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    settings: dict | None = None,
    statistics: bool = True,
) -> DataFrame:
    """Overwrite a stage, record the ``settings`` that produced it, and return the stored rows.

    Parquet ``statistics`` let filters skip pages. They cost two comparisons per value and give
    no benefit when every page spans nearly the full value range.
    """
    check_format(fmt)
    spark = df.sparkSession
    options = {}
    observation = Observation()
    if fmt == "parquet" and not statistics:
        options = _NO_STATISTICS
    if fmt == "csv":
        row_text = concat_ws(
            "", *(df[name] for name, dtype in df.dtypes if dtype == "string")
        )
        has_newline = row_text.contains("\n") | row_text.contains("\r")
        df, options = (
            df.observe(observation, count_if(has_newline).alias("n")),
            _CSV_DIALECT,
        )
    df.write.mode("overwrite").format(fmt).options(**options).save(path)
    marker = {
        "settings": settings or {},
        "parts": files.count_matching_paths(spark, f"{path}/{_PART_FILE_GLOB}"),
    }
    if fmt == "csv":
        # Reading a single-column table line by line would drop values that look like blank lines.
        marker["row_per_line"] = len(df.columns) > 1 and not observation.get["n"]
    files.write_json(spark, f"{path}/{_STAGE_MARKER}", marker)
    return read_stage(spark, path, df.schema, fmt)


def read_stage(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    fmt: str = "parquet",
    external: bool = False,
) -> DataFrame:
    """Read a stage, raising if it is missing or was partially written, copied or deleted.

    A complete stage has either the ``write_stage`` marker with a matching part file count, or
    Spark's ``_SUCCESS`` file. Only ``external`` tables, written by other tools, may have neither.
    The schema is never inferred, since that would parse the bit string ``00100`` as the number 100.
    """
    check_format(fmt)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"the stage {path} does not exist")
    if files.exists(spark, f"{path}/_temporary"):
        raise ValueError(f"the stage {path} is only half written")
    marker = files.read_json(spark, f"{path}/{_STAGE_MARKER}") or {}
    if not (marker or external or files.exists(spark, f"{path}/_SUCCESS")):
        raise ValueError(
            f"the stage {path} is not marked as finished, nor declared external"
        )
    if (
        marker
        and (
            part_count := files.count_matching_paths(spark, f"{path}/{_PART_FILE_GLOB}")
        )
        != marker["parts"]
    ):
        raise ValueError(
            f"the stage {path} has {part_count} of its {marker['parts']} parts"
        )
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        # Nulls are written as empty fields and empty strings as "". Spark reads both as null
        # unless nullValue is overridden, so use a random sentinel that matches no real value.
        reader = reader.options(**_CSV_DIALECT, nullValue=uuid.uuid4().hex)
        # Files are splittable only if no value spans multiple lines.
        reader = reader.option("multiLine", not marker.get("row_per_line"))
    return reader.load(path)


def read_stage_settings(spark: SparkSession, path: str) -> dict | None:
    """Return a stage's recorded settings, or ``None`` if ``write_stage`` did not complete it."""
    return (files.read_json(spark, f"{path}/{_STAGE_MARKER}") or {}).get("settings")


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the Parquet partitions present in ``df`` (dynamic partition overwrite).

    Returns all rows now stored at ``path``.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
    return read_stage(df.sparkSession, path, df.schema, external=True).select(
        *df.columns
    )


def export_result_csv(result_df: DataFrame, path: str, width: int) -> DataFrame:
    """Overwrite ``<path>/<width>`` with one headerless CSV file, and return the stored rows.

    A result has at most ``width ** 2`` rows, so a single task can write it.
    """
    columns = StructType.fromDDL(schemas.RESULT).names
    sorted_df = (
        result_df.select(*columns).repartition(1).sortWithinPartitions(*columns[:2])
    )
    sorted_df.write.mode("overwrite").csv(f"{path}/{width}")
    return result_df.sparkSession.read.csv(f"{path}/{width}", schema=schemas.RESULT)
