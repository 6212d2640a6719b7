"""Landing-to-silver jobs of the customer feeds.

Each job takes ``(spark, sf_dir)``: the folder holding the landed-lines table
``customer_feed`` and the ``feed_specs`` configuration. Tables and
checkpoints go to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from driftflow.operators.cdc import START, END, live_rows
from driftflow.operators.changes import prefix_max_before
from driftflow.operators.ingest import RESCUE_COLUMNS, parse_with_rescue
from driftflow.operators.promote import STRUCT_COLUMN
from driftflow.plans.monitoring import dedup_change_log
from driftflow.plans.refresh import FeedRun, refresh_feed, resolve_base_schema
from driftflow.plans.spec import FeedSpec, FeedTables, base_struct, load_specs
from driftflow.session import run_folder
from driftflow.sources.landing import stream_landed_lines
from driftflow.streaming.stages import corrupt_rows, raw_stream, run_available, stream_table

LINE_COLUMNS = ["file_path", "line_no", "feed", "landed_at"]


def specs(spark: SparkSession, sf_dir: str) -> dict[str, FeedSpec]:
    return load_specs(spark, f"{sf_dir}/feed_specs.parquet")


def customer_feeds(spark: SparkSession, sf_dir: str) -> list[FeedSpec]:
    """Configured feeds with lines in the customer landed-lines table. Each
    check is a filter on ``feed`` that Parquet statistics can answer from
    row-group metadata, stopping at the first matching line."""
    lines = spark.read.parquet(f"{sf_dir}/customer_feed.parquet")
    return [s for _, s in sorted(specs(spark, sf_dir).items())
            if not lines.where(F.col("feed") == s.feed).isEmpty()]


def ingest_raw(spark: SparkSession, spec: FeedSpec, lines_path: str, base: str) -> DataFrame:
    """Stream a feed's landed lines into its raw table (and corrupt side table)."""
    tables = FeedTables(base, spec)
    schema = resolve_base_schema(spark, spec, tables, lines_path)
    lines = stream_landed_lines(spark, lines_path, spec.source_path, spec.feed)
    run_available(raw_stream(lines, schema), tables.raw, tables.checkpoint("raw"))
    raw = spark.read.parquet(tables.raw)
    run_available(corrupt_rows(stream_table(spark, tables.raw, raw.schema)),
                  tables.corrupt, tables.checkpoint("corrupt"))
    return raw


def no_raw_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A raw table without rows, with the base columns that the customer feeds declare."""
    lines = spark.read.parquet(f"{sf_dir}/customer_feed.parquet").limit(0)
    shared = [s for _, s in sorted(specs(spark, sf_dir).items()) if s.base_schema]
    return parse_with_rescue(lines, base_struct(shared[0].base_schema) if shared else StructType([]))


def raw_customer_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw tables of both customer feeds: typed base columns, rescued
    leftovers, unwrapped rescue text and corrupt lines. Without landed lines
    there are no rows."""
    base = run_folder(spark, "raw_customer_ingest")
    lines = f"{sf_dir}/customer_feed.parquet"
    raws = [ingest_raw(spark, spec, lines, base) for spec in customer_feeds(spark, sf_dir)]
    out = None
    for raw in raws or [no_raw_rows(spark, sf_dir)]:
        fields = [c for c in raw.columns if c not in LINE_COLUMNS + RESCUE_COLUMNS]
        raw = raw.select(*LINE_COLUMNS, *fields, *RESCUE_COLUMNS)
        out = raw if out is None else out.unionByName(raw, allowMissingColumns=True)
    return out


def _refresh(spark: SparkSession, sf_dir: str, feed: str, name: str,
             prior: DataFrame | None = None) -> FeedRun:
    spec = specs(spark, sf_dir)[feed]
    return refresh_feed(spark, spec, f"{sf_dir}/customer_feed.parquet",
                        run_folder(spark, name), prior=prior)


def silver_customer_scd1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver of feed tbl_1 from its landed lines: latest change per key,
    promoted columns included, deletes kept as tombstones."""
    return _refresh(spark, sf_dir, "tbl_1", "silver_customer_scd1").silver().drop(START, END)


def customer_feed_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One refresh of tbl_1 merged into the silver state left by the previous
    run (``customer_state``)."""
    prior = spark.read.parquet(f"{sf_dir}/customer_state.parquet")
    return _refresh(spark, sf_dir, "tbl_1", "customer_feed_refresh", prior).silver() \
        .drop(START, END)


def customer_feed_refresh_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid lines that a refresh of tbl_1 could not merge into silver, with the reason."""
    prior = spark.read.parquet(f"{sf_dir}/customer_state.parquet")
    rejects = _refresh(spark, sf_dir, "tbl_1", "customer_feed_refresh_rejects", prior).rejects()
    if rejects is None:
        return spark.createDataFrame([], "file_path string, line_no int, reason string")
    return rejects.select("file_path", "line_no", "reason")


def bronze_customer_promote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze of feed tbl_1: every raw row, with each rescued field as a typed column."""
    return _refresh(spark, sf_dir, "tbl_1", "bronze_customer_promote").bronze().drop(STRUCT_COLUMN)


def latest_live_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """tbl_1 latest state per key with deletes applied (tombstoned keys hidden)."""
    run = _refresh(spark, sf_dir, "tbl_1", "latest_live_customers")
    base = run.base_schema.fieldNames()
    return live_rows(run.silver(), "operation = 'DELETE'").select(*base)


def customer_scd2_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Version history of feed tbl_2 (configured SCD2 with deletes)."""
    run = _refresh(spark, sf_dir, "tbl_2", "customer_scd2_history")
    return run.silver().select(*run.base_schema.fieldNames(), START, END)


def changes_with_profile_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct tbl_1 change with the tbl_2 profile version valid at its time.

    Versions and changes are scanned together in time order, each key split by day, so a
    key with many changes and many versions is neither one task nor a product of both.
    """
    changes = dedup_change_log(spark, sf_dir).where("feed = 'tbl_1'").select(
        "customer_id", F.col("seq").alias("at"), F.lit(1).alias("kind"), "file_path", "line_no", "operation")
    address = F.col("personal_info.address")
    versions = customer_scd2_history(spark, sf_dir).select(
        "customer_id", F.col(START).alias("at"), F.lit(0).alias("kind"),
        F.struct(F.col(START).alias("since"), F.col(END).alias("until"), address["city"].alias("city"),
                 address["country"].alias("country")).alias("version"))
    events = changes.unionByName(versions, allowMissingColumns=True)
    found = prefix_max_before(events, ["customer_id"], ["at", "kind", "file_path", "line_no"], "version",
                              "found", F.date_trunc("day", "at")).where("kind = 1")
    valid = F.when(F.col("found.until").isNull() | (F.col("at") < F.col("found.until")), F.col("found"))
    return found.withColumn("valid", valid).select(
        "file_path", "line_no", "customer_id", "operation", F.col("at").alias("seq"),
        F.col("valid.since").alias("version_start"), "valid.city", "valid.country")


def tbl2_promoted_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze of feed tbl_2: the promoted rescued columns per raw row."""
    run = _refresh(spark, sf_dir, "tbl_2", "tbl2_promoted_columns")
    return run.bronze().select("file_path", "line_no", "segment", "notes", "zip_override")


@dataclass
class FeedOutcome:
    """How the refresh of one feed ended: with its tables, or with an error."""

    feed: str
    run: FeedRun | None = None
    error: Exception | None = None


def refresh_all(spark: SparkSession, feeds: list[tuple[FeedSpec, str]], base: str,
                concurrency: int = 4, **options) -> list[FeedOutcome]:
    """Refresh every feed alone under its own storage root and checkpoints.

    Feeds share nothing, so they run concurrently, each in a scheduler pool of its own: a
    small feed need not wait for a large one. One that fails does not stop the others.
    ``options`` go to :func:`refresh_feed`.
    """
    def refresh(spec: FeedSpec, lines: str) -> FeedOutcome:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", spec.feed)
        try:
            return FeedOutcome(spec.feed, refresh_feed(spark, spec, lines, base, **options))
        except Exception as error:
            logging.getLogger(__name__).error("feed %s was not refreshed: %s", spec.feed, error)
            return FeedOutcome(spec.feed, error=error)
        finally:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", None)

    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(feeds)))) as pool:
        return list(pool.map(lambda feed: refresh(*feed), feeds))


def feed_counts(run: FeedRun) -> tuple:
    """Row counts of a refreshed feed: raw, corrupt, rejected, target, live keys."""
    raw = run.raw().agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("_corrupt_record").isNotNull()).alias("corrupt_rows")).first()
    rejects = run.rejects()
    n_rejects = rejects.count() if rejects is not None else 0
    silver = run.silver()
    if run.spec.scd_type == 2:
        live = silver.where(F.col(END).isNull()).select(*run.spec.keys).distinct().count()
    else:
        live = live_rows(silver, run.spec.delete_when).count()
    return (run.spec.feed, raw["raw_rows"], raw["corrupt_rows"], n_rejects, silver.count(), live)


def refresh_every_feed(spark: SparkSession, sf_dir: str, base: str) -> list[FeedOutcome]:
    """Refresh every configured feed from the landed lines of its producers."""
    customer_lines = f"{sf_dir}/customer_feed.parquet"
    payment_lines = f"{sf_dir}/payment_feed.parquet"
    present = {s.feed for s in customer_feeds(spark, sf_dir)}
    feeds = [(s, customer_lines if s.feed in present else payment_lines)
             for _, s in sorted(specs(spark, sf_dir).items())]
    return refresh_all(spark, feeds, base)


def refresh_all_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh every configured feed and report its row counts; NULL for one that failed."""
    return outcome_counts(spark, refresh_every_feed(spark, sf_dir, run_folder(spark, "refresh_all_feeds")))


def outcome_counts(spark: SparkSession, outcomes: list[FeedOutcome]) -> DataFrame:
    """One row of counts per feed. If no feed could be refreshed, the first error is raised."""
    if outcomes and all(o.error for o in outcomes):
        raise outcomes[0].error
    rows = [feed_counts(o.run) if o.run else (o.feed, None, None, None, None, None) for o in outcomes]
    return spark.createDataFrame(rows, "feed string, raw_rows bigint, corrupt_rows bigint, "
                                       "rejected_rows bigint, target_rows bigint, live_keys bigint")


def json_blob_static_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every customer line read with the declared tbl_1 base schema, a fixed
    schema that works on streams too; lines that are not one JSON object give
    NULL columns."""
    from driftflow.operators.blob import expand_blob
    from driftflow.operators.ingest import classify_lines
    from driftflow.sources.landing import spread
    schema = base_struct(specs(spark, sf_dir)["tbl_1"].base_schema)
    lines = classify_lines(spread(spark.read.parquet(f"{sf_dir}/customer_feed.parquet")))
    valid = lines.withColumn("value", F.when(F.col("kind") == "object", F.col("value")))
    return expand_blob(valid, "value", schema, keep=["file_path", "line_no"]).select(
        "file_path", "line_no", "customer_id", "operation", "operation_date", "batch_id")
