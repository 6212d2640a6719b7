"""Refreshed tables readable by name, in one namespace of Spark's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from driftflow.operators.promote import promotion_plan
from driftflow.plans.customer import refresh_every_feed
from driftflow.plans.refresh import LINE_META, RAW_EXTRA, FeedRun, bronze_schema, ingest_feed, merge_feed
from driftflow.plans.spec import FeedSpec, FeedTables
from driftflow.session import run_folder
from driftflow.streaming.state import BATCH, current_files


def _register(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Point a name at a folder. Only the catalog's entry is ever replaced, never files."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).description == path and spark.table(name).schema == schema:
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema, description=path)


def _qualified(spark: SparkSession, namespace: str, *tables: str) -> list[str]:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    return [f"`{namespace}`.`{table}`" for table in tables]


def ingest_by_name(spark: SparkSession, spec: FeedSpec, lines_path: str, base: str, namespace: str) -> StructType:
    """The ingest job: take newly landed lines and leave ``_bronze_f`` and ``_schema_evol_f`` in ``namespace``."""
    schema = ingest_feed(spark, spec, lines_path, base)
    tables = FeedTables(base, spec)
    for name, path in zip(_qualified(spark, namespace, f"_bronze_{spec.feed}", f"_schema_evol_{spec.feed}"),
                          (tables.raw, tables.schema)):
        _register(spark, name, path, spark.read.parquet(path).schema)
    return schema


def merge_by_name(spark: SparkSession, spec: FeedSpec, base: str, source: str, target: str,
                  prior: DataFrame | None = None) -> FeedRun:
    """The merge job: stream the raw table that ingest left in namespace ``source`` into bronze and
    silver, named ``bronze_f`` and ``silver_f`` in ``target``. It keeps its own checkpoints under ``base``."""
    raw, schema = _qualified(spark, source, f"_bronze_{spec.feed}", f"_schema_evol_{spec.feed}")
    known = set(LINE_META + RAW_EXTRA)
    declared = StructType([f for f in spark.table(raw).schema.fields if f.name not in known])
    run = merge_feed(spark, spec, base, declared, prior, raw_name=raw, schema_name=schema)
    _register_targets(run, *_qualified(spark, target, f"bronze_{spec.feed}", f"silver_{spec.feed}"))
    return run


def promoted_columns(run: FeedRun) -> list[str]:
    """Names of the columns that a feed's bronze table has from rescued fields, in binary order."""
    plan = promotion_plan(run.rescue_schema, run.raw().columns)
    return sorted(plan[1].fieldNames(), key=str.encode) if plan else []


def register_tables(run: FeedRun, namespace: str) -> dict[str, str]:
    """Name a feed's tables: ``_bronze_f`` (raw lines), ``_schema_evol_f``, ``bronze_f`` and
    ``silver_f``. Call it after each refresh; names then follow rebuilds and new columns.

    Returns the qualified name of each. Silver is a view that picks its current files.
    """
    spark, tables, feed = run.spark, run.tables, run.spec.feed
    shorts = [f"_bronze_{feed}", f"_schema_evol_{feed}", f"bronze_{feed}", f"silver_{feed}"]
    names = dict(zip(shorts, _qualified(spark, namespace, *shorts)))
    raw, schema, bronze, silver = names.values()
    _register(spark, raw, tables.raw, run.raw().schema)
    _register(spark, schema, tables.schema, run.schema_table().schema)
    _register_targets(run, bronze, silver)
    return names


def _register_targets(run: FeedRun, bronze: str, silver: str) -> None:
    spark = run.spark
    _register(spark, bronze, run.tables.bronze(run.bronze_version), bronze_schema(run))
    target = run.tables.silver(run.bronze_version)
    files = silver.replace(".`", ".`_files_")
    rows, current = current_files(spark, target)
    _register(spark, files, target, StructType(rows.schema.fields).add(BATCH, StringType()))
    columns = ", ".join("`" + c.replace("`", "``") + "`" for c in run.silver().columns)
    chosen = ", ".join(f"'{c}'" for c in current) or "NULL"
    spark.sql(f"CREATE OR REPLACE VIEW {silver} AS SELECT {columns} FROM {files} "
              f"WHERE concat_ws('/', _batch, _bucket) IN ({chosen})")


def refreshed_tables_by_name(spark: SparkSession, sf_dir: str, namespace: str = "driftflow") -> DataFrame:
    """The named tables that a refresh of all feeds leaves, with row counts and promoted columns."""
    rows = []
    for outcome in refresh_every_feed(spark, sf_dir, run_folder(spark, "named_tables")):
        if outcome.error:
            raise outcome.error
        run = outcome.run
        promoted = promoted_columns(run)
        for short, name in register_tables(run, namespace).items():
            rows.append((short, spark.table(name).count(), promoted if short.startswith("bronze_") else None))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, promoted_columns array<string>")
