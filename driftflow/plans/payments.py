"""Jobs over landed payment documents (feed ``payments``): base-schema
inference, raw ingest, blob and native JSON layouts, and the intent tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from driftflow.functions.fixpoint import unwrap_fixpoint
from driftflow.functions.json import unwrap_members, variant_kind
from driftflow.operators.cdc import latest_by_key, next_in_key
from driftflow.operators.ingest import classify_lines
from driftflow.operators.schema import merged_document_schema, merged_schemas, type_text
from driftflow.operators.blob import blob_schema, expand_blob
from driftflow.plans.customer import customer_feeds, ingest_raw, specs
from driftflow.plans.refresh import FeedRun, refresh_feed, resolve_base_schema
from driftflow.plans.schemas import kind_conflicts
from driftflow.plans.spec import FeedSpec, FeedTables
from driftflow.session import run_folder
from driftflow.sources.landing import spread

ARRIVAL = ["landed_at", "file_path", "line_no"]
INTENT_FIELDS = ("status string, updated bigint, total_amount bigint, captured_amount bigint, "
                 "currency string, merchant_account string, order_data string")


def payment_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(spark.read.parquet(f"{sf_dir}/payment_feed.parquet"))


def payment_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payment lines that are exactly one JSON object, repeats kept, with ``_members``."""
    return classify_lines(payment_lines(spark, sf_dir)).where(F.col("kind") == "object")


def field_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([(f.name, type_text(f.dataType)) for f in schema.fields],
                                 "field string, type string")


def infer_payment_base_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base schema of the payments feed, inferred from its first landing day
    and stored so later runs reuse it."""
    spec = specs(spark, sf_dir)["payments"]
    tables = FeedTables(run_folder(spark, "payment_base_schema"), spec)
    schema = resolve_base_schema(spark, spec, tables, f"{sf_dir}/payment_feed.parquet")
    return field_rows(spark, schema)


def payment_raw_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw payments table: base columns, rescued leftovers, corrupt lines."""
    spec = specs(spark, sf_dir)["payments"]
    raw = ingest_raw(spark, spec, f"{sf_dir}/payment_feed.parquet",
                     run_folder(spark, "payment_raw_ingest"))
    return raw.select("file_path", "line_no", "payment_intent_id", "version", "status",
                      "_rescued_data", "parsed_rescue", "_corrupt_record")


def payment_merged_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merged schema of all payment documents after one level of unwrapping."""
    docs = payment_documents(spark, sf_dir).select(
        F.lit("payments").alias("feed"),
        F.to_json(unwrap_members(F.col("_members"))).alias("_doc"))
    found = merged_schemas(docs, "_doc", ["feed"])
    schema = _struct(found[0][-1]) if found else StructType([])
    return field_rows(spark, schema)


def _struct(text: str) -> StructType:
    from driftflow.operators.schema import schema_from_text
    dtype = schema_from_text(text)
    return dtype if isinstance(dtype, StructType) else StructType([])


def payment_corrupt_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payment lines that are not one JSON object, written to a side table."""
    bad = classify_lines(payment_lines(spark, sf_dir)).where(F.col("kind") != "object").select(
        "file_path", "line_no", "landed_at", "kind", "value")
    path = run_folder(spark, "payment_corrupt")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def payment_native_json_infer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents as JSON-lines files (replacing earlier output), infer the
    types of what the files hold and report the top-level schema. Spark's own inference
    would lose objects that are always empty and names that differ only by case."""
    path = run_folder(spark, "payment_json")
    payment_documents(spark, sf_dir).select("value").write.mode("overwrite").text(path)
    inferred = merged_document_schema(spark.read.text(path), "value")
    return field_rows(spark, inferred if isinstance(inferred, StructType) else StructType([]))


def payment_json_append(spark: SparkSession, sf_dir: str,
                        cutoff: str = "2026-06-16 00:00:00") -> DataFrame:
    """Two appends of differently shaped documents to one JSON-lines folder,
    then one read with a schema inferred over all files."""
    path = run_folder(spark, "payment_landing")
    docs = payment_documents(spark, sf_dir)
    early = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    docs.where(early).select("value").write.mode("append").text(path)
    docs.where(~early).select("value").write.mode("append").text(path)
    back = spark.read.json(path)
    x1 = (F.col("new_attribute2_true_json.k1.x1").cast("string")
          if "new_attribute2_true_json" in back.columns else F.lit(None).cast("string"))
    attr = (F.col("new_attribute1_string_json") if "new_attribute1_string_json" in back.columns
            else F.lit(None).cast("string"))
    return back.select("payment_intent_id", "version", "status",
                       attr.alias("new_attribute1_string_json"), x1.alias("x1"))


def payment_blob_parquet_expand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents stored as a one-column Parquet blob table, read back, and
    expanded with one schema inferred over all stored documents."""
    path = run_folder(spark, "payment_blobs")
    payment_documents(spark, sf_dir).select("value").write.mode("overwrite").parquet(path)
    expanded = expand_blob(spark.read.parquet(path), "value")
    return expanded.select("payment_intent_id", "version", "created", "total_amount",
                           "live_mode", "status", "order_data", "phone", "customer_id",
                           "new_attribute2_true_json")


def json_blob_example_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every payment line read with the schema of one example document (the
    first valid one in arrival order) instead of a schema inferred from all."""
    docs = payment_documents(spark, sf_dir)
    first = docs.orderBy(*ARRIVAL).select("value").first()
    schema = blob_schema(docs, "value", example=first["value"] if first else "{}")
    lines = classify_lines(payment_lines(spark, sf_dir))
    valid = lines.withColumn("value", F.when(F.col("kind") == "object", F.col("value")))
    out = expand_blob(valid, "value", schema, keep=["file_path", "line_no"])
    fields = ("payment_intent_id", "version", "status", "live_mode", "order_data")
    return out.select("file_path", "line_no",
                      *[F.col(c) if c in out.columns else F.lit(None).alias(c) for c in fields])


def intent_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payment lines with a string ``payment_intent_id`` and an integer ``version``."""
    docs = payment_documents(spark, sf_dir)
    m = F.col("_members")
    pid = F.try_element_at(m, F.lit("payment_intent_id"))
    ver = F.try_element_at(m, F.lit("version"))
    ok = (variant_kind(pid) == "string") & (variant_kind(ver) == "integer")
    fields = F.from_json("value", INTENT_FIELDS)
    return docs.where(ok).select(
        F.try_variant_get(pid, "$", "string").alias("payment_intent_id"),
        F.try_variant_get(ver, "$", "bigint").alias("version"),
        fields.alias("_f"), *ARRIVAL).select("payment_intent_id", "version", "_f.*", *ARRIVAL)


def latest_intents(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = intent_versions(spark, sf_dir)
    order = [F.col("version"), F.col("updated"), *[F.col(c) for c in ARRIVAL]]
    return latest_by_key(rows, ["payment_intent_id"], order)


def payment_latest_by_intent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver of the payments feed: latest version per intent."""
    return latest_intents(spark, sf_dir).select(
        "payment_intent_id", "version", "status", "updated", "total_amount", "captured_amount",
        "currency", "merchant_account")


def payment_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each intent with the version that superseded it."""
    rows = intent_versions(spark, sf_dir)
    kept = latest_by_key(rows, ["payment_intent_id", "version"],
                         [F.col("updated"), *[F.col(c) for c in ARRIVAL]])
    hist = next_in_key(kept, ["payment_intent_id"], "version", "next_version")
    return hist.select("payment_intent_id", "version", "status", "updated", "next_version")


def payment_products_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per product line of each intent's latest version."""
    latest = latest_intents(spark, sf_dir)
    products = F.try_variant_get(F.try_parse_json(F.col("order_data")), "$.products",
                                 "array<variant>")
    rows = latest.select("payment_intent_id", F.posexplode(products).alias("position", "_p"))

    def member(name: str, kind: str, sql_type: str):
        v = F.try_variant_get(F.col("_p"), f"$.{name}", "variant")
        return F.when(variant_kind(v) == kind, F.try_variant_get(v, "$", sql_type))

    return rows.select(
        "payment_intent_id", F.col("position").cast("int"),
        member("code", "string", "string").alias("code"),
        member("name", "string", "string").alias("name"),
        member("quantity", "integer", "bigint").alias("quantity"),
        member("sku", "string", "string").alias("sku"),
        member("type", "string", "string").alias("type"),
        member("unitPrice", "integer", "bigint").alias("unit_price"),
        member("url", "string", "string").alias("url"))


def payment_metadata_unwrap_fixpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quoted JSON unwrapped at every depth until nothing quoted remains."""
    docs = payment_documents(spark, sf_dir)
    fixed = docs.select("file_path", "line_no", unwrap_fixpoint(F.col("value")).alias("_u"))
    pool = F.try_variant_get(F.parse_json(F.col("_u.unwrapped")),
                             "$.internal_metadata.routing_context.pool", "string")
    return fixed.select("file_path", "line_no", F.col("_u.rounds").alias("rounds"),
                        F.col("_u.unwrapped").alias("unwrapped"), pool.alias("routing_pool"))


def type_conflict_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Field paths whose values arrive with more than one JSON kind, for the
    rescued data of each customer feed and for whole payment documents."""
    base = run_folder(spark, "type_conflict_fields")
    lines = f"{sf_dir}/customer_feed.parquet"
    docs = None
    for spec in customer_feeds(spark, sf_dir):
        raw = ingest_raw(spark, spec, lines, base).where(F.col("parsed_rescue").isNotNull())
        part = raw.select("feed", F.parse_json("parsed_rescue").alias("_doc"))
        docs = part if docs is None else docs.unionByName(part)
    pay = payment_documents(spark, sf_dir).select(
        F.lit("payments").alias("feed"),
        F.to_variant_object(unwrap_members(F.col("_members"))).alias("_doc"))
    docs = pay if docs is None else docs.unionByName(pay)
    return kind_conflicts(docs, f"{base}/kind_samples")


def refresh_payment_folder(spark: SparkSession, spec: FeedSpec, landing: str, base: str) -> FeedRun:
    """Refresh the payments feed from a folder of JSON-lines files.

    The greatest version of an intent wins, then the latest update, then the greater line. Lines
    without a string key and an integer version are rejected.
    """
    member = lambda name: F.try_variant_get(F.try_parse_json("_line"), f"$.{name}", "variant")
    known = ((variant_kind(member("payment_intent_id")) == "string")
             & (variant_kind(member("version")) == "integer"))
    updated = F.when(variant_kind(member("updated")) == "integer",
                     F.try_variant_get(member("updated"), "$", "bigint"))
    order = F.struct(F.try_variant_get(member("version"), "$", "bigint").alias("version"),
                     updated.alias("updated"), F.col("_line").alias("line"))
    return refresh_feed(spark, spec, landing, base, json_folder=True, sequence=F.when(known, order))


def latest_payments(run: FeedRun) -> DataFrame:
    """Latest state of each payment intent, with two fields that producers added later."""
    silver = run.silver()

    def later(column: str, path: str) -> Column:
        if column not in silver.columns:
            return F.lit(None).cast("string")
        whole = F.to_json(F.struct(column))
        return F.get_json_object(whole, f"$.{column}.{path}")

    return silver.select("payment_intent_id", F.col("version").cast("bigint"), "status",
                         F.col("updated").cast("bigint"), F.col("total_amount").cast("bigint"),
                         later("new_attribute1_string_json", "referrerData.type").alias("referrer_type"),
                         later("new_attribute2_true_json", "k1.x1").alias("x1"))


# DuckDB statements of what the jobs above return (views named after tables).
_INTENT_LINES_SQL = """
WITH docs AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM payment_feed
), intents AS (
  SELECT json_extract_string(doc, '$.payment_intent_id') AS payment_intent_id,
         CAST(json_extract(doc, '$.version') AS BIGINT) AS version,
         json_extract_string(doc, '$.status') AS status,
         CASE WHEN json_type(doc, '$.updated') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(doc, '$.updated') AS BIGINT) END AS updated,
         CASE WHEN json_type(doc, '$.total_amount') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(doc, '$.total_amount') AS BIGINT) END AS total_amount,
         CASE WHEN json_type(doc, '$.captured_amount') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(doc, '$.captured_amount') AS BIGINT) END AS captured_amount,
         json_extract_string(doc, '$.currency') AS currency,
         json_extract_string(doc, '$.merchant_account') AS merchant_account,
         json_extract_string(doc, '$.order_data') AS order_data,
         landed_at, file_path, line_no
  FROM docs
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.payment_intent_id') = 'VARCHAR'
    AND json_type(doc, '$.version') IN ('BIGINT', 'UBIGINT')
), latest AS (
  SELECT * FROM intents
  QUALIFY row_number() OVER (PARTITION BY payment_intent_id ORDER BY version DESC,
          updated DESC NULLS LAST, landed_at DESC, file_path DESC, line_no DESC) = 1
)
"""

PAYMENT_LATEST_BY_INTENT_SQL = _INTENT_LINES_SQL + """
SELECT payment_intent_id, version, status, updated, total_amount, captured_amount, currency,
       merchant_account
FROM latest
"""

PAYMENT_STATUS_HISTORY_SQL = _INTENT_LINES_SQL + """
, kept AS (
  SELECT * FROM intents
  QUALIFY row_number() OVER (PARTITION BY payment_intent_id, version ORDER BY
          updated DESC NULLS LAST, landed_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT payment_intent_id, version, status, updated,
       lead(version) OVER (PARTITION BY payment_intent_id ORDER BY version) AS next_version
FROM kept
"""

PAYMENT_PRODUCTS_FLATTEN_SQL = _INTENT_LINES_SQL + """
, orders AS (
  SELECT payment_intent_id, CASE WHEN json_valid(order_data) THEN order_data END AS od FROM latest
), products AS (
  SELECT payment_intent_id, json_extract(od, '$.products') AS arr FROM orders
  WHERE json_type(od) = 'OBJECT' AND json_type(od, '$.products') = 'ARRAY'
), items AS (
  SELECT payment_intent_id, CAST(i AS INT) AS position, json_extract(arr, '$[' || i || ']') AS p
  FROM products, range(CAST(json_array_length(arr) AS BIGINT)) t(i)
)
SELECT payment_intent_id, position,
       CASE WHEN json_type(p, '$.code') = 'VARCHAR' THEN json_extract_string(p, '$.code') END AS code,
       CASE WHEN json_type(p, '$.name') = 'VARCHAR' THEN json_extract_string(p, '$.name') END AS name,
       CASE WHEN json_type(p, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(p, '$.quantity') AS BIGINT) END AS quantity,
       CASE WHEN json_type(p, '$.sku') = 'VARCHAR' THEN json_extract_string(p, '$.sku') END AS sku,
       CASE WHEN json_type(p, '$.type') = 'VARCHAR' THEN json_extract_string(p, '$.type') END AS type,
       CASE WHEN json_type(p, '$.unitPrice') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(p, '$.unitPrice') AS BIGINT) END AS unit_price,
       CASE WHEN json_type(p, '$.url') = 'VARCHAR' THEN json_extract_string(p, '$.url') END AS url
FROM items
"""

PAYMENT_CORRUPT_LINES_SQL = """
SELECT file_path, line_no, landed_at,
       CASE WHEN json_valid(value) THEN 'not_object' ELSE 'malformed' END AS kind, value
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM payment_feed)
WHERE doc IS NULL OR json_type(doc) <> 'OBJECT'
"""
