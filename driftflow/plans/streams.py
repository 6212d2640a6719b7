"""Streaming maintenance jobs over the tbl_1 feed and the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from driftflow import fs
from driftflow.operators.cdc import START, END, latest_by_key
from driftflow.operators.ingest import parse_with_rescue
from driftflow.plans.customer import customer_feeds, ingest_raw, specs
from driftflow.plans.refresh import DEFAULT_BUCKETS, history_as_changes, merge_stream
from driftflow.plans.spec import FeedSpec, FeedTables, base_struct
from driftflow.session import run_folder
from driftflow.sources.landing import stream_landed_lines
from driftflow.streaming.schema_stream import running_schema_stream
from driftflow.streaming.state import Scd1Table, Scd2Table, as_changes, buckets_for

STATE_COLUMNS = ["customer_id", "personal_info", "operation", "operation_date", "activity",
                 "batch_id"]


def _base_stream(spark: SparkSession, spec: FeedSpec, lines_path: str,
                 max_files_per_trigger: int | None) -> DataFrame:
    lines = stream_landed_lines(spark, lines_path, spec.source_path, spec.feed,
                                max_files_per_trigger)
    return parse_with_rescue(lines, base_struct(spec.base_schema))


def upsert_stream(spark: SparkSession, spec: FeedSpec, lines_path: str, base: str,
                  prior: DataFrame | None, buckets: int | None = DEFAULT_BUCKETS,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge a feed's landed lines into an SCD1 snapshot seeded with ``prior``,
    one micro-batch at a time; returns the snapshot (base columns)."""
    tables = FeedTables(base, spec)
    buckets = buckets or buckets_for(
        spark, [lines_path, *(prior.inputFiles() if prior is not None else [])])
    table = Scd1Table(spark, tables.silver(0), list(spec.keys), buckets)
    table.fit()
    seeded = tables.checkpoint("seed") + "/_SUCCESS"
    if prior is not None and not fs.exists(spark, seeded):
        table.merge(as_changes(prior, spec.sequence(F.col(spec.sequence_by)), arrival=None))
        fs.write_text(spark, seeded, "")
    source = _base_stream(spark, spec, lines_path, max_files_per_trigger)
    merge_stream(source, spec, table, tables.rejects, tables.checkpoint("upsert"))
    return table.read().select(*base_struct(spec.base_schema).fieldNames())


def silver_scd1_stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """tbl_1 silver maintained as a stream on top of the previous run's state."""
    spec = specs(spark, sf_dir)["tbl_1"]
    prior = spark.read.parquet(f"{sf_dir}/customer_state.parquet")
    return upsert_stream(spark, spec, f"{sf_dir}/customer_feed.parquet",
                         run_folder(spark, "scd1_stream"), prior)


def leaf_columns(schema: StructType, prefix: str = "") -> list[str]:
    """Paths of all fields that are not structs."""
    return [path for f in schema.fields for path in (
        leaf_columns(f.dataType, f"{prefix}{f.name}.") if isinstance(f.dataType, StructType)
        else [f"{prefix}{f.name}"])]


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that are new or differ from ``before``, both with one row per ``key``:
    the key, both rows (``old``, ``new``) and the sorted paths of differing fields (NULL if new)."""
    paths = [p for p in leaf_columns(after.schema) if p != key]
    old = before.select(key, F.struct(*before.columns).alias("old"))
    both = after.select(key, F.struct(*after.columns).alias("new")).join(old, key, "left")
    differing = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(f"old.{p}").eqNullSafe(F.col(f"new.{p}")), F.lit(p)) for p in paths])))
    return (both.withColumn("changed_fields", F.when(F.col("old").isNotNull(), differing))
            .where("old is null or size(changed_fields) > 0"))


def customer_refresh_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What one refresh of tbl_1 changed in silver, so that later tables need not reread it."""
    spec = specs(spark, sf_dir)["tbl_1"]
    before = spark.read.parquet(f"{sf_dir}/customer_state.parquet").select(*STATE_COLUMNS)
    before = latest_by_key(before, ["customer_id"], [spec.sequence(F.col(spec.sequence_by))])
    changed = changed_rows(before, silver_scd1_stream_upsert(spark, sf_dir), "customer_id")
    return changed.select(
        "customer_id", F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        "new.operation", "new.operation_date", F.col("old.operation_date").alias("previous_operation_date"),
        "changed_fields")


def history_stream(spark: SparkSession, spec: FeedSpec, lines_path: str, base: str,
                   prior_history: DataFrame | None, delete_when: str | None,
                   buckets: int | None = DEFAULT_BUCKETS,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Extend an SCD2 history with landed changes; each micro-batch recomputes
    only the key buckets it touches, from the change log."""
    tables = FeedTables(base, spec)
    keys = list(spec.keys)
    buckets = buckets or buckets_for(
        spark, [lines_path, *(prior_history.inputFiles() if prior_history is not None else [])])
    table = Scd2Table(spark, tables.changes(0), tables.silver(0), keys, delete_when, buckets)
    table.fit()
    seeded = tables.checkpoint("seed") + "/_SUCCESS"
    if prior_history is not None and not fs.exists(spark, seeded):
        table.merge(history_as_changes(prior_history, keys))
        fs.write_text(spark, seeded, "")
    source = _base_stream(spark, spec, lines_path, max_files_per_trigger)
    merge_stream(source, spec, table, tables.rejects, tables.checkpoint("history"))
    return table.read().select(*base_struct(spec.base_schema).fieldNames(), START, END)


def scd2_stream_history_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """tbl_1 SCD2 history extended by a stream of landed changes (deletes applied)."""
    spec = specs(spark, sf_dir)["tbl_1"]
    prior = spark.read.parquet(f"{sf_dir}/customer_history.parquet")
    return history_stream(spark, spec, f"{sf_dir}/customer_feed.parquet",
                          run_folder(spark, "scd2_stream"), prior, "operation = 'DELETE'")


def rescued_schema_stream_agg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each customer feed's rescued schema, kept current over the raw stream."""
    base = run_folder(spark, "schema_stream")
    lines = f"{sf_dir}/customer_feed.parquet"
    raw_paths = {}
    for spec in customer_feeds(spark, sf_dir):
        ingest_raw(spark, spec, lines, base)
        raw_paths[spec.feed] = FeedTables(base, spec).raw
    out = base + "/_schema_evol"
    running_schema_stream(spark, raw_paths, out, base + "/_checkpoints/schema_stream")
    return spark.read.parquet(out)
