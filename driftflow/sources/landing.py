"""Landed JSON lines.

A *landed-lines table* holds one row per line of every landed file:
``file_path, line_no, landed_at, value`` (plus ``feed`` for shared landings).
A feed's lines are those marked with its name or, in a table without that column,
those whose ``file_path`` starts with its source path.
The table can be read in batch or as a stream; new files added to its folder
are picked up by the stream on the next trigger.

:func:`json_folder_lines` produces the same shape straight from a folder of
JSON-lines files, for producers that land raw files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from driftflow import fs


#: How much of a backlog one micro-batch takes by default; a single larger file comes alone.
DEFAULT_BATCH_BYTES = 100 * 1024 ** 3
#: Into how many tasks per core the lines of a medium-sized landing are dealt.
TASKS_PER_CORE = 4


def limited(reader: DataStreamReader, max_files_per_trigger: int | None = None,
            max_bytes_per_trigger: int | None = DEFAULT_BATCH_BYTES) -> DataStreamReader:
    """``reader`` with micro-batches bounded by a number of files or, without one, by bytes."""
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger)) if max_bytes_per_trigger else reader


def split_table_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """What to stream: a table's folder or, for a single file, the folder around it with a name filter."""
    path = path.rstrip("/")
    if fs.is_file(spark, path):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def tasks_to_parse(df: DataFrame) -> int | None:
    """How many tasks should parse a read of landed lines, or None to leave its splits as they are.

    Parsing takes far longer than reading, and compressed splits hold many lines. A small
    landing (one file, one row group) is dealt over all cores. One with a few splits per
    core gets several tasks for each, so that no core is left with a whole large split
    at the end. Larger inputs arrive as many splits anyway and are not shuffled.
    """
    cores, splits = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if splits < cores:
        return cores
    return TASKS_PER_CORE * cores if splits < TASKS_PER_CORE * cores else None


def spread(df: DataFrame) -> DataFrame:
    """Spread a read with few splits evenly; see :func:`tasks_to_parse`."""
    tasks = tasks_to_parse(df)
    return df.repartition(tasks) if tasks else df


def lines_schema(spark: SparkSession, path: str) -> StructType:
    return spark.read.parquet(path).schema


def read_landed_lines(spark: SparkSession, path: str, source_path: str | None = None,
                      feed: str | None = None) -> DataFrame:
    """Batch read of a landed-lines table, optionally only one feed's lines."""
    df = spread(spark.read.parquet(path))
    return _for_feed(df, source_path, feed)


def stream_landed_lines(spark: SparkSession, path: str, source_path: str | None = None,
                        feed: str | None = None, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = DEFAULT_BATCH_BYTES) -> DataFrame:
    """Streaming read of a landed-lines table (a Parquet file or folder)."""
    folder, name = split_table_path(spark, path)
    reader = spark.readStream.schema(lines_schema(spark, path))
    if name:
        reader = reader.option("pathGlobFilter", name)
    stream = limited(reader, max_files_per_trigger, max_bytes_per_trigger).parquet(folder)
    tasks = tasks_to_parse(spark.read.parquet(path))
    stream = _for_feed(stream, source_path, feed)
    return stream.repartition(tasks) if tasks else stream


def _for_feed(df: DataFrame, source_path: str | None, feed: str | None) -> DataFrame:
    if "feed" in df.columns and feed is not None:
        return df.where(F.col("feed") == F.lit(feed))
    if source_path:
        df = df.where(F.startswith(F.col("file_path"), F.lit(source_path)))
    return df if "feed" in df.columns else df.withColumn("feed", F.lit(feed))


def land_lines(lines: DataFrame, landing: str) -> None:
    """Append landed lines to a landing folder as new Parquet files; earlier
    files stay unchanged, so a stream over the folder sees only the new ones.
    Lines from several partitions are dealt into equally large files, even if nearly all come from one."""
    parts = lines.rdd.getNumPartitions()
    if parts > 1:
        lines = lines.repartition(max(lines.sparkSession.sparkContext.defaultParallelism, parts))
    lines.write.mode("append").parquet(landing)


def json_folder_lines(spark: SparkSession, path: str, feed: str | None = None, stream: bool = False,
                      max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = DEFAULT_BATCH_BYTES) -> DataFrame:
    """Landed-lines rows of a folder of JSON-lines files, each line also kept as ``_line``.

    Large files are split over many tasks, so lines have no numbers: ``line_no`` is a hash
    of the line, which settles ties the same way however lines are spread over files.
    ``landed_at`` is the file's modification time.
    """
    reader = limited(spark.readStream, max_files_per_trigger, max_bytes_per_trigger) if stream else spark.read
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.hash("value").alias("line_no"),
        F.lit(feed).cast("string").alias("feed"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("_line"), "value")
