"""Read raw visit CSV files and restore them from archived lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    trim,
    url_decode,
    when,
    xxhash64,
)

from hushroute.bounded import MAX_BROADCAST_ROWS
from hushroute.session import checkpoint_table, task_count

# The standard header and our names for its nine fields. The ninth is unnamed and unused.
HEADER = "T_Link_ID,Day,Time,Weather,Dest,CntOn,CntOff,CntEmp,"
FIELDS = "taxi_id day_no time_slot weather dest cnt_on cnt_off cnt_emp unused".split()

# Matches a field and its trailing comma. Group 1 captures quoted content and group 2 unquoted.
_FIELD_PATTERN = r'\G(?:"((?:[^"]++|"")*+)"|([^,]*+)),'


def read_visits_csv(
    spark: SparkSession, path: str, with_file_name: bool = False
) -> DataFrame:
    """Parse the files at ``path`` into one row per data line. Malformed lines yield null fields.

    Lines containing only spaces are skipped, followed by each file's first remaining line. Fields
    are positional and untrimmed. Missing or empty fields are null, and any extra fields are
    ignored. Day and slot are null unless they are plain 32-bit integers.

    The files are scanned as splittable text, because Spark's CSV reader also skips lines of tabs
    or control characters and limits the number of fields.
    """
    line = col("value")
    unquoted = regexp_replace(concat(line, lit(",")), _FIELD_PATTERN, "$1$2\n")
    fields = when(~line.contains('"'), split(line, ",", len(FIELDS))).otherwise(
        split(replace(unquoted, lit('""'), lit('"')), "\n", len(FIELDS))
    )
    field_exprs = [
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(FIELDS[:-1])
    ]
    return (
        _filter_data_lines(spark.read.text(path))
        .withColumn("fields", fields)
        .selectExpr(*field_exprs, *(["file_name"] if with_file_name else []))
        .withColumns(
            {name: _parse_strict_integer(name) for name in ("day_no", "time_slot")}
        )
    )


def visit_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Return each distinct ``file_name`` at ``path``, including files with no data lines."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(_file_name(files_df)).distinct()


def restore_visit_files(lines_df: DataFrame, path: str) -> None:
    """Write archived lines ``(file_name, line_no, raw_line)`` back as one CSV file per name.

    Each file is written to its own ``file_name=<name>`` partition.
    """
    (
        lines_df.repartition(task_count(lines_df.sparkSession), "file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "raw_line")
        .write.partitionBy("file_name")
        .text(path)
    )


def _filter_data_lines(raw_df: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header, returning ``file_name`` and ``value`` unshuffled.

    A text scan has no line numbers, so a first pass records each file's header hash without
    parsing. An anti join removes every line matching that header, then all but one occurrence
    are added back.
    """
    lines_df = raw_df.where(trim("value") != "").select(
        _file_name(raw_df),
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        xxhash64("value").alias("hash"),
    )
    headers_df = checkpoint_table(
        lines_df.withColumn("place", monotonically_increasing_id())
        .groupBy("file", "file_name", "split")
        .agg(
            min_by("hash", "place").alias("hash"),
            count_if(lines_df.value == HEADER).alias("usual"),
        )
        .groupBy("file", "file_name")
        .agg(min_by("hash", "split").alias("hash"), F.sum("usual").alias("usual"))
    )
    is_standard = col("hash") == xxhash64(lit(HEADER))
    header_count, standard_count = headers_df.agg(
        count("*"), count_if(is_standard)
    ).first()
    lookup_df = (
        broadcast(headers_df) if header_count <= MAX_BROADCAST_ROWS else headers_df
    )

    repeated_headers = explode(
        array_repeat(lit(HEADER), (col("usual") - 1).cast("int"))
    )
    data_df = lines_df.join(lookup_df, ["file", "hash"], "anti").select(
        "file_name", "value"
    )
    data_df = data_df.union(
        headers_df.where(is_standard).select("file_name", repeated_headers)
    )
    if standard_count == header_count:
        return data_df
    # The first pass counts only the standard header. Repeats of other headers need another scan.
    row_number = F.row_number().over(Window.partitionBy("file").orderBy("split"))
    matches_df = lines_df.join(
        lookup_df.where(~is_standard), ["file", "hash"], "semi"
    ).withColumn("no", row_number)
    return data_df.union(matches_df.where(col("no") > 1).select("file_name", "value"))


def _parse_strict_integer(column: str) -> Column:
    """Parse a plain ASCII integer, returning null for anything else.

    Spark's built-in parsers would also accept padded numbers or non-ASCII digits.
    """
    text = col(column)
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def _file_name(df: DataFrame) -> Column:
    """Return the ``file_name`` partition column for restored files, else the decoded file name."""
    if "file_name" in df.columns:
        return col("file_name")
    escaped = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(escaped).alias("file_name")
