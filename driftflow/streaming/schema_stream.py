"""Each feed's merged rescued schema, kept current as a running aggregate."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftflow import fs
from driftflow.operators.schema import (
    SENTINEL, merge_variant_types, normalize_type, raw_merged_shapes, raw_variant_type, type_text,
)
from driftflow.streaming.stages import run_for_each_batch, stream_table


def running_schema_stream(spark: SparkSession, raw_paths: dict[str, str], out: str,
                          checkpoint: str, **limits) -> None:
    """Keep each feed's merged rescued schema current as a running aggregate.
    ``limits`` bound the micro-batches, as in :func:`stream_table`.

    After every micro-batch the per-feed state (Spark's un-normalized variant
    schema, so later merges follow the aggregate's rules) is merged with the
    batch's partial schema, stored, and the normalized schema table is
    replaced. Merging is idempotent, so a replayed batch changes nothing.
    """
    state_path = checkpoint.rstrip("/") + "_state.json"
    feeds = sorted(raw_paths)
    sources = [stream_table(spark, raw_paths[f], **limits)
               .select("feed", "parsed_rescue") for f in feeds]
    source = sources[0]
    for other in sources[1:]:
        source = source.unionByName(other)

    def apply(batch: DataFrame, batch_id: int) -> None:
        text = fs.read_text(spark, state_path)
        state = {k: raw_variant_type(v) for k, v in json.loads(text).items()} if text else {}
        for (feed,), shape in raw_merged_shapes(batch, "parsed_rescue", ["feed"]).items():
            state[feed] = merge_variant_types(state.get(feed), shape)
        fs.write_text(spark, state_path, json.dumps(
            {k: (type_text(v) if v is not None else None) for k, v in state.items()}))
        data = []
        for feed in feeds:
            dtype = state.get(feed)
            norm = normalize_type(dtype) if dtype is not None else None
            data.append((feed, type_text(norm) if isinstance(norm, StructType) else SENTINEL))
        spark.createDataFrame(data, "feed string, rescue_schema string") \
            .write.mode("overwrite").parquet(out)

    run_for_each_batch(source, apply, checkpoint)


