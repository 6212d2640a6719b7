"""The per-feed streaming stages: raw, corrupt side table, bronze, silver."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from driftflow.operators.ingest import parse_with_rescue
from driftflow.sources.landing import DEFAULT_BATCH_BYTES, limited, split_table_path


def run_available(df: DataFrame, path: str, checkpoint: str,
                  fmt: str = "parquet") -> int:
    """Append a streaming DataFrame to a file sink until its input is drained.
    Returns the number of input rows processed (0 for an idle run)."""
    query = (df.writeStream.format(fmt).outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(path))
    query.awaitTermination()
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)


def run_for_each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None],
                       checkpoint: str) -> int:
    """Run ``fn(batch, batch_id)`` per micro-batch until input is drained.
    ``fn`` must be idempotent per batch id: a replayed batch changes nothing."""
    query = (df.writeStream.foreachBatch(fn)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)


def raw_stream(lines: DataFrame, base_schema: StructType) -> DataFrame:
    """Landed lines -> raw rows (typed base columns, rescue columns, corrupt text)."""
    return parse_with_rescue(lines, base_schema)


def stream_table(spark: SparkSession, path: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = DEFAULT_BATCH_BYTES) -> DataFrame:
    """Stream the rows appended to a Parquet table written by a file sink."""
    schema = schema or spark.read.parquet(path).schema
    folder, name = split_table_path(spark, path)
    reader = limited(spark.readStream.schema(schema), max_files_per_trigger, max_bytes_per_trigger)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def stream_named_table(spark: SparkSession, name: str, max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int | None = DEFAULT_BATCH_BYTES) -> DataFrame:
    """Stream the rows appended to a table of the catalog, by its qualified name."""
    return limited(spark.readStream, max_files_per_trigger, max_bytes_per_trigger).table(name)


def corrupt_rows(raw: DataFrame) -> DataFrame:
    """Side table of lines that are not exactly one JSON object, with the reason."""
    from driftflow.functions.json import json_document
    bad = raw.where(F.col("_corrupt_record").isNotNull())
    kind = F.when(json_document(F.col("_corrupt_record")).isNotNull(), F.lit("not_object")) \
        .otherwise(F.lit("malformed"))
    cols = [c for c in ("file_path", "line_no", "feed", "landed_at") if c in raw.columns]
    return bad.select(*cols, kind.alias("kind"), F.col("_corrupt_record").alias("value"))
