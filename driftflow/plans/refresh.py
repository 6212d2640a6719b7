"""Landing-to-silver refresh of one feed, and of every configured feed.

Stages run in order, each on its own checkpoint under the feed's storage root:

1. **raw** - stream the feed's landed lines, parse against the base schema
   frozen at the first run, keep rescued leftovers and corrupt lines;
2. **schema** - merge the shapes of all rescued data (batch, replaced);
3. **bronze** - stream raw with the rescued fields promoted to columns. When
   the schema only widens, bronze restarts on its checkpoint; when a promoted
   type changes or a promoted column must be renamed, bronze (and silver) are
   rebuilt from raw into new locations and readers switch only after the
   rebuild completed;
4. **silver** - stream bronze into the keyed target: SCD1 latest row per key
   or SCD2 history, rows without key or sequence sent to a rejects table.

A rerun with no new files processes nothing; an interrupted run resumes.

The first two stages (:func:`ingest_feed`) and the last two (:func:`merge_feed`) can
also run as separate jobs that share only the raw and the schema table, by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from driftflow import fs
from driftflow.functions.json import json_document, object_members
from driftflow.operators.cdc import START, END
from driftflow.operators.promote import STRUCT_COLUMN, promote_rescued, promotion_plan
from driftflow.operators.schema import (
    SENTINEL, ddl_columns, leaf_paths, merged_document_schema, schema_from_text,
)
from driftflow.plans.spec import FeedSpec, FeedTables, base_struct
from driftflow.sources.landing import (
    DEFAULT_BATCH_BYTES, json_folder_lines, read_landed_lines, stream_landed_lines,
)
from driftflow.streaming.schema_stream import running_schema_stream
from driftflow.streaming.stages import (
    corrupt_rows, raw_stream, run_available, run_for_each_batch, stream_named_table, stream_table,
)
from driftflow.streaming.state import (
    HIDDEN, Scd1Table, Scd2Table, as_changes, buckets_for, read_target,
)

LINE_META = ["file_path", "line_no", "feed", "landed_at", "_line"]
RAW_EXTRA = ["_rescued_data", "parsed_rescue", "_corrupt_record"]
DEFAULT_CAP = 500
DEFAULT_BUCKETS = None


class SchemaCapExceeded(RuntimeError):
    """A feed would promote more leaf fields than allowed."""


@dataclass
class FeedRun:
    """Handles to a refreshed feed's tables."""

    spark: SparkSession
    spec: FeedSpec
    tables: FeedTables
    base_schema: StructType
    rescue_schema: str
    bronze_version: int
    raw_name: str | None = None

    def raw(self) -> DataFrame:
        return self.spark.table(self.raw_name) if self.raw_name else self.spark.read.parquet(self.tables.raw)

    def corrupt(self) -> DataFrame:
        return self.spark.read.parquet(self.tables.corrupt)

    def schema_table(self) -> DataFrame:
        return self.spark.read.parquet(self.tables.schema)

    def bronze(self) -> DataFrame:
        return self.spark.read.schema(bronze_schema(self)).parquet(
            self.tables.bronze(self.bronze_version))

    def silver(self) -> DataFrame:
        """The target table without bookkeeping columns."""
        df = read_target(self.spark, self.tables.silver(self.bronze_version))
        cols = [c for c in target_columns(self) if c in df.columns]
        if self.spec.scd_type == 2:
            cols = [c for c in cols if c not in (START, END)] + [START, END]
        return df.select(*cols)

    def rejects(self) -> DataFrame | None:
        path = f"{self.tables.rejects}/v{self.bronze_version}"
        if not fs.exists(self.spark, path):
            return None
        return self.spark.read.option("mergeSchema", "true").parquet(path)


def infer_base_schema(spark: SparkSession, lines: DataFrame) -> StructType:
    """Base schema from the valid object lines of the earliest landing day,
    without unwrapping; always-null fields become STRING."""
    day = F.to_date(F.col("landed_at"))
    first = lines.agg(F.min(day).alias("d")).collect()[0]["d"]
    if first is None:
        return StructType([])
    docs = lines.where(day == F.lit(first)).withColumn(
        "_doc", F.when(object_members(json_document(F.col("value"))).isNotNull(), F.col("value")))
    schema = merged_document_schema(docs, "_doc")
    return schema if isinstance(schema, StructType) else StructType([])


def resolve_base_schema(spark: SparkSession, spec: FeedSpec, tables: FeedTables,
                        lines_path: str, json_folder: bool = False) -> StructType:
    """The declared base schema, else the one stored by the first run, else
    inferred now from the earliest landing day and stored for later runs."""
    if spec.base_schema:
        return base_struct(spec.base_schema)
    stored = fs.read_text(spark, tables.base_schema)
    if stored:
        return base_struct(stored)
    lines = (json_folder_lines(spark, lines_path, spec.feed) if json_folder
             else read_landed_lines(spark, lines_path, spec.source_path, spec.feed))
    schema = infer_base_schema(spark, lines)
    fs.write_text(spark, tables.base_schema, ddl_columns(schema))
    return schema


def bronze_schema(run: FeedRun) -> StructType:
    raw_schema = run.raw().schema
    empty = run.spark.createDataFrame([], raw_schema)
    return promote_rescued(empty, run.rescue_schema, raw_columns=raw_schema.fieldNames()).schema


def target_columns(run: FeedRun) -> list[str]:
    skip = set(LINE_META + RAW_EXTRA + [STRUCT_COLUMN] + HIDDEN)
    return [f.name for f in bronze_schema(run).fields if f.name not in skip] + [START, END]


def _needs_rebuild(old: str, new: str, raw_columns: list[str]) -> bool:
    """Bronze written with ``old`` cannot simply be extended to ``new`` when a
    promoted field changed type or its column was renamed (a new field that
    differs only by case can take an existing field's name)."""
    if _type_changed(old, new):
        return True
    before, after = promotion_plan(old, raw_columns), promotion_plan(new, raw_columns)
    if before is None or after is None:
        return False
    old_names = dict(zip(before[0].fieldNames(), before[1].fieldNames()))
    new_names = dict(zip(after[0].fieldNames(), after[1].fieldNames()))
    return any(field in new_names and new_names[field] != name
               for field, name in old_names.items())


def _type_changed(old: str, new: str) -> bool:
    """True when a promoted field present in both schemas changed type in a way
    other than gaining struct fields (which old files can be read with)."""
    def compatible(a, b) -> bool:
        if isinstance(a, StructType) and isinstance(b, StructType):
            bf = {f.name: f.dataType for f in b.fields}
            return all(f.name in bf and compatible(f.dataType, bf[f.name]) for f in a.fields)
        if hasattr(a, "elementType") and hasattr(b, "elementType"):
            return compatible(a.elementType, b.elementType)
        return a == b
    old_t, new_t = schema_from_text(old), schema_from_text(new)
    if not isinstance(old_t, StructType) or not isinstance(new_t, StructType):
        return False
    new_fields = {f.name: f.dataType for f in new_t.fields}
    return any(f.name in new_fields and not compatible(f.dataType, new_fields[f.name])
               for f in old_t.fields)


def _published_schema(spark: SparkSession, tables: FeedTables, feed: str, name: str | None = None) -> str:
    if not name and not fs.exists(spark, tables.schema):
        return SENTINEL
    table = spark.table(name) if name else spark.read.parquet(tables.schema)
    row = table.where(F.col("feed") == feed).first()
    return row["rescue_schema"] if row else SENTINEL


def _read_pointer(spark: SparkSession, path: str) -> tuple[int, str | None]:
    text = fs.read_text(spark, path)
    if not text:
        return 0, None
    version, _, schema = text.partition("\n")
    return int(version), schema


def ingest_feed(spark: SparkSession, spec: FeedSpec, lines_path: str, base: str,
                max_files_per_trigger: int | None = None, json_folder: bool = False,
                max_bytes_per_trigger: int = DEFAULT_BATCH_BYTES) -> StructType:
    """Bring the raw, corrupt and schema tables of a feed up to date; returns its base schema.

    ``lines_path`` is a landed-lines table or, with ``json_folder``, a folder of
    JSON-lines files. Bronze and silver are not touched. A backlog is taken in
    micro-batches of at most ``max_bytes_per_trigger``, or one file if that is larger.
    """
    tables = FeedTables(base, spec)
    schema = resolve_base_schema(spark, spec, tables, lines_path, json_folder)
    limits = {"max_files_per_trigger": max_files_per_trigger, "max_bytes_per_trigger": max_bytes_per_trigger}
    if json_folder:
        lines = json_folder_lines(spark, lines_path, spec.feed, True, **limits)
    else:
        lines = stream_landed_lines(spark, lines_path, spec.source_path, spec.feed, **limits)
    run_available(raw_stream(lines, schema), tables.raw, tables.checkpoint("raw"))
    raw_schema = spark.read.parquet(tables.raw).schema
    run_available(corrupt_rows(stream_table(spark, tables.raw, raw_schema, **limits)),
                  tables.corrupt, tables.checkpoint("corrupt"))
    # The schema table is a running merge over the raw stream: each refresh
    # reads only raw rows added since the last one.
    running_schema_stream(spark, {spec.feed: tables.raw}, tables.schema, tables.checkpoint("schema"), **limits)
    return schema


def merge_feed(spark: SparkSession, spec: FeedSpec, base: str, schema: StructType,
               prior: DataFrame | None = None, prior_history: DataFrame | None = None,
               cap: int = DEFAULT_CAP, buckets: int | None = DEFAULT_BUCKETS,
               max_files_per_trigger: int | None = None, sequence: Column | None = None,
               raw_name: str | None = None, schema_name: str | None = None,
               max_bytes_per_trigger: int = DEFAULT_BATCH_BYTES) -> FeedRun:
    """Bring bronze and silver up to date with the raw and schema tables of a feed.

    Those are found under ``base`` or, with ``raw_name`` and ``schema_name``, read by
    their qualified names; ``base`` then holds only what this job writes. Landing files
    are never read. See :func:`refresh_feed` for the other parameters.
    """
    tables = FeedTables(base, spec)
    raw_schema = (spark.table(raw_name) if raw_name else spark.read.parquet(tables.raw)).schema
    limits = {"max_files_per_trigger": max_files_per_trigger, "max_bytes_per_trigger": max_bytes_per_trigger}
    rescue = _published_schema(spark, tables, spec.feed, schema_name)
    rescue_type = schema_from_text(rescue)
    if isinstance(rescue_type, StructType) and leaf_paths(rescue_type) > cap:
        raise SchemaCapExceeded(
            f"feed {spec.feed} would promote {leaf_paths(rescue_type)} leaf fields (cap {cap})")

    version, previous = _read_pointer(spark, tables.bronze_pointer)
    if previous is not None and _needs_rebuild(previous, rescue, raw_schema.fieldNames()):
        version += 1
    # A version begun earlier but not finished is resumed, unless the schema has moved on.
    begun, planned = _read_pointer(spark, tables.next_pointer)
    if planned is not None and begun >= version and _needs_rebuild(planned, rescue, raw_schema.fieldNames()):
        version = begun + 1
    fs.write_text(spark, tables.next_pointer, f"{version}\n{rescue}")
    run = FeedRun(spark, spec, tables, schema, rescue, version, raw_name)
    rows = stream_named_table(spark, raw_name, **limits) if raw_name else stream_table(spark, tables.raw, raw_schema, **limits)
    run_available(promote_rescued(rows, rescue, raw_columns=raw_schema.fieldNames()),
                  tables.bronze(version), tables.checkpoint("bronze", version))
    _run_silver(run, prior, prior_history, buckets, limits, sequence)
    fs.write_text(spark, tables.bronze_pointer, f"{version}\n{rescue}")
    return run


def refresh_feed(spark: SparkSession, spec: FeedSpec, lines_path: str, base: str,
                 prior: DataFrame | None = None, prior_history: DataFrame | None = None,
                 cap: int = DEFAULT_CAP, buckets: int | None = DEFAULT_BUCKETS,
                 max_files_per_trigger: int | None = None, json_folder: bool = False,
                 sequence: Column | None = None, max_bytes_per_trigger: int = DEFAULT_BATCH_BYTES) -> FeedRun:
    """Run raw, schema, bronze and silver for one feed.

    ``lines_path`` is a landed-lines table or, with ``json_folder``, a folder of
    JSON-lines files. ``sequence`` replaces the configured order of changes; rows
    where it is NULL are rejected.

    ``prior`` is an SCD1 target left by an earlier system (its rows count as
    changes older than every landed line); ``prior_history`` likewise for SCD2.
    ``buckets`` is the number of hash buckets that the keyed target starts with; by
    default it follows from the size of the raw table and the prior target. A target
    that outgrows its buckets is dealt into more.
    """
    schema = ingest_feed(spark, spec, lines_path, base, max_files_per_trigger, json_folder, max_bytes_per_trigger)
    return merge_feed(spark, spec, base, schema, prior, prior_history, cap, buckets, max_files_per_trigger,
                      sequence, max_bytes_per_trigger=max_bytes_per_trigger)


def _input_paths(df: DataFrame | None) -> list[str]:
    return list(df.inputFiles()) if df is not None else []


def _kept(spark: SparkSession, prior: DataFrame | None, path: str) -> DataFrame | None:
    """The earlier system's rows, stored when first given: later versions start from them as well."""
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        if prior is None:
            return None
        prior.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _run_silver(run: FeedRun, prior: DataFrame | None, prior_history: DataFrame | None,
                buckets: int | None, limits: dict, sequence: Column | None = None) -> None:
    spark, spec, tables, version = run.spark, run.spec, run.tables, run.bronze_version
    buckets = buckets or buckets_for(
        spark, [tables.bronze(version), *_input_paths(prior), *_input_paths(prior_history)])
    keys = list(spec.keys)
    target = tables.silver(version)
    if spec.scd_type == 2:
        table = Scd2Table(spark, tables.changes(version), target, keys, spec.delete_when, buckets)
    else:
        table = Scd1Table(spark, target, keys, buckets)
    table.fit()
    seeded = tables.checkpoint("seed", version) + "/_SUCCESS"
    if not fs.exists(spark, seeded):
        seed = _seed_changes(spec, _kept(spark, prior, f"{tables.seed}/latest"),
                             _kept(spark, prior_history, f"{tables.seed}/history"))
        if seed is not None:
            table.merge(seed)
        fs.write_text(spark, seeded, "")

    source = stream_table(spark, tables.bronze(version), bronze_schema(run), **limits)
    merge_stream(source, spec, table, f"{tables.rejects}/v{version}",
                 tables.checkpoint("silver", version), sequence, stored=True)


def merge_stream(source: DataFrame, spec: FeedSpec, table: Scd1Table | Scd2Table, rejects_path: str,
                 checkpoint: str, sequence: Column | None = None, stored: bool = False) -> int:
    """Merge a stream of parsed change rows into a keyed target, micro-batch by
    micro-batch. Corrupt rows are skipped (they have their own side table);
    rows without key or parseable sequence go to ``rejects_path``, partitioned
    by batch id so a replayed batch overwrites its own rejects.

    A micro-batch is used several times. One that is ``stored`` in columns is read again,
    each time only the columns needed; others are kept, so that lines are parsed once."""
    keys = list(spec.keys)
    meta = LINE_META + RAW_EXTRA + [STRUCT_COLUMN]
    order = spec.sequence(F.col(spec.sequence_by)) if sequence is None else sequence

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("_corrupt_record").isNull()) \
            if "_corrupt_record" in batch.columns else batch
        key_ok = F.lit(True)
        for k in keys:
            key_ok = key_ok & F.col(k).isNotNull()
        staged = rows.withColumn("_ok_key", key_ok).withColumn("_seq_value", order)
        if not stored:
            staged.persist()
        try:
            rejected = staged.where(~F.col("_ok_key") | F.col("_seq_value").isNull()).select(
                *[c for c in LINE_META if c in rows.columns],
                F.when(~F.col("_ok_key"), "missing_key").otherwise("bad_sequence").alias("reason"),
                *[c for c in rows.columns if c not in meta])
            if not rejected.isEmpty():
                (rejected.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("_batch")
                 .parquet(rejects_path))
            accepted = staged.where(F.col("_ok_key") & F.col("_seq_value").isNotNull())
            changes = as_changes(accepted.drop("_ok_key"), F.col("_seq_value"),
                                 drop=[c for c in meta if c in rows.columns] + ["_seq_value"])
            table.merge(changes)
        finally:
            if not stored:
                staged.unpersist()

    return run_for_each_batch(source, apply, checkpoint)


def _seed_changes(spec: FeedSpec, prior: DataFrame | None,
                  prior_history: DataFrame | None) -> DataFrame | None:
    if prior is not None:
        return as_changes(prior, spec.sequence(F.col(spec.sequence_by)), arrival=None)
    if prior_history is not None:
        return history_as_changes(prior_history, list(spec.keys))
    return None


def history_as_changes(history: DataFrame, keys: list[str],
                       delete_op: str = "DELETE", op_col: str = "operation") -> DataFrame:
    """An SCD2 table as a change log: each version is a change at its start,
    plus a delete at each end where no version of the key starts."""
    starts = history.select(*keys, F.col(START).alias("_at"))
    ends = history.where(F.col(END).isNotNull()).select(*keys, F.col(END).alias("_at"))
    gaps = ends.join(starts, on=[*keys, "_at"], how="left_anti").distinct()
    body = [c for c in history.columns if c not in (START, END)]
    versions = history.select(*body, F.col(START).alias("_at"))
    deletes = gaps.select(*keys, "_at", F.lit(delete_op).alias(op_col))
    rows = versions.unionByName(deletes, allowMissingColumns=True)
    return as_changes(rows, F.col("_at"), arrival=None, drop=["_at"])
