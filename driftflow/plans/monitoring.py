"""Ingestion monitoring and audit jobs over landed customer lines.

Each job takes ``(spark, sf_dir)`` and reads the ``customer_feed`` landed-lines
table there. "Applicable" lines are single JSON objects with a non-NULL
``customer_id`` and an ``operation_date`` parsing as ``MM-dd-yyyy HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from driftflow.functions.fixpoint import unwrap_fixpoint
from driftflow.functions.json import unwrap_json_text
from driftflow.functions.keys import parse_key
from driftflow.functions.times import format_timestamp, parse_timestamp
from driftflow.operators.changes import (
    ARRIVAL, applicable_changes, change_fields, drop_copies, prefix_max_before,
)
from driftflow.operators.ingest import classify_lines, scalar_text
from driftflow.session import run_folder
from driftflow.sources.landing import spread


def customer_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(spark.read.parquet(f"{sf_dir}/customer_feed.parquet"))


def corrupt_kind_rows(lines: DataFrame) -> DataFrame:
    """Rows whose value is not exactly one JSON object, with ``kind``."""
    return classify_lines(lines).where(F.col("kind") != "object").drop("_doc", "_members")


def corrupt_lines_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer lines that are not one JSON object, written to a side table."""
    bad = corrupt_kind_rows(customer_lines(spark, sf_dir)).select(
        "file_path", "line_no", "feed", "landed_at", "kind", "value")
    path = run_folder(spark, "corrupt_lines")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_rejects_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid change lines that cannot be applied: no usable key, or a sequence
    that does not parse. Written to a side table per feed."""
    c = change_fields(customer_lines(spark, sf_dir)).where(F.col("kind") == "object")
    reason = (F.when(F.col("customer_id").isNull(), F.lit("missing_key"))
              .when(F.col("seq").isNull(), F.lit("bad_sequence")))
    rejected = c.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "feed", "reason", "value")
    path = run_folder(spark, "customer_rejects")
    rejected.write.mode("overwrite").partitionBy("feed").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path).select(
        "file_path", "line_no", "feed", "reason", "value")


def redelivered_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change lines delivered more than once (same feed and byte-equal text)."""
    c = classify_lines(customer_lines(spark, sf_dir)).where(F.col("kind") == "object")
    m = F.col("_members")
    grouped = c.groupBy("feed", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_path").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.first(scalar_text(m, "customer_id")).alias("customer_id"),
        F.first(scalar_text(m, "operation_date")).alias("operation_date"))
    return grouped.where(F.col("copies") > 1).select(
        "feed", "value", "customer_id", "operation_date", "copies", "files",
        "first_landed_at", "last_landed_at")


def dedup_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per distinct delivered change (feed, value), first arrival kept."""
    c = applicable_changes(customer_lines(spark, sf_dir))
    first = F.min_by(F.struct("file_path", "line_no", "landed_at", "customer_id", "operation",
                              "seq"), F.struct(*ARRIVAL))
    return c.groupBy("feed", "value").agg(first.alias("_f")).select(
        "feed", "_f.file_path", "_f.line_no", "_f.landed_at", "_f.customer_id",
        "_f.operation", "_f.seq", "value")


def change_counts_by_operation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct changes and keys per feed, change day and operation."""
    c = applicable_changes(customer_lines(spark, sf_dir))
    changes = c.groupBy("feed", "value").agg(
        F.first("customer_id").alias("customer_id"), F.first("operation").alias("operation"),
        F.first("seq").alias("seq"))
    return changes.groupBy("feed", F.to_date("seq").alias("day"), "operation").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("customer_id").alias("distinct_keys"))


def hot_customer_keys(spark: SparkSession, sf_dir: str, top: int = 10) -> DataFrame:
    """The keys with the most applicable lines per feed, with their share.
    Counting is partially aggregated per task, and the top-k filter sits next
    to the rank so each task forwards at most ``top`` keys per feed."""
    c = applicable_changes(customer_lines(spark, sf_dir))
    counts = c.groupBy("feed", "customer_id").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("feed").orderBy(F.desc("lines"), F.asc("customer_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    totals = counts.groupBy("feed").agg(F.sum("lines").alias("_total"))
    return ranked.join(F.broadcast(totals), "feed").select(
        "feed", F.col("rank").cast("int"), "customer_id", "lines",
        (F.col("lines") / F.col("_total")).alias("share"))


def approx_distinct_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines and an HLL estimate of distinct keys per feed and change day."""
    c = applicable_changes(customer_lines(spark, sf_dir))
    return c.groupBy("feed", F.to_date("seq").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", 0.01).alias("distinct_keys"))


def feed_freshness_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate lag percentiles (landing minus change time) per feed and landing day."""
    c = applicable_changes(customer_lines(spark, sf_dir)).where(F.col("operation") != "APPEND")
    lag = F.timestamp_diff("SECOND", F.col("seq"), F.col("landed_at")).cast("double")
    pct = F.percentile_approx(lag, [0.5, 0.95, 0.99], 10000)
    return c.groupBy("feed", F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), pct.alias("_p")).select(
        "feed", "day", "lines", F.col("_p")[0].alias("p50_lag"),
        F.col("_p")[1].alias("p95_lag"), F.col("_p")[2].alias("p99_lag"))


def landing_file_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landed file: line outcomes, sequence range and distinct keys."""
    c = change_fields(customer_lines(spark, sf_dir))
    is_obj = F.col("kind") == "object"
    ok = F.col("applicable")
    return c.groupBy("file_path").agg(
        F.first("feed").alias("feed"), F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~is_obj).alias("corrupt_lines"),
        F.count_if(is_obj & ~ok).alias("rejected_lines"),
        F.count_if(ok).alias("applicable_lines"),
        F.min(F.when(ok, F.col("seq"))).alias("min_seq"),
        F.max(F.when(ok, F.col("seq"))).alias("max_seq"),
        F.count_distinct(F.when(ok, F.col("customer_id"))).alias("distinct_keys"))


def late_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Changes that arrived after a newer change of the same key had arrived."""
    c = drop_copies(applicable_changes(customer_lines(spark, sf_dir)))
    scanned = prefix_max_before(c, ["feed", "customer_id"], ARRIVAL, "seq", "newest_seen",
                                F.date_trunc("hour", "landed_at"))
    return scanned.where(F.col("newest_seen") > F.col("seq")).select(
        "feed", "file_path", "line_no", "customer_id", "seq", "newest_seen",
        F.timestamp_diff("SECOND", F.col("seq"), F.col("landed_at")).alias("lag_seconds"))


def text_order_mismatch(changes: DataFrame, keys: list[str], text: str, ts: str) -> DataFrame:
    """Keys whose latest change differs when month-first texts compare as text."""
    agg = changes.groupBy(*keys).agg(
        F.max(text).alias("text_latest"),
        F.max_by(F.col(text), F.struct(F.col(ts), F.col(text))).alias("time_latest"))
    return agg.where(F.col("text_latest") != F.col("time_latest"))


def sequence_text_order_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    c = applicable_changes(customer_lines(spark, sf_dir))
    return text_order_mismatch(c, ["feed", "customer_id"], "operation_date", "seq")


def format_operation_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct operation date text, parsed strictly and rendered back."""
    c = change_fields(customer_lines(spark, sf_dir)).where(
        (F.col("kind") == "object") & F.col("operation_date").isNotNull())
    texts = c.select("operation_date").distinct()
    ts = parse_timestamp(F.col("operation_date"))
    return texts.select("operation_date", ts.alias("operation_ts"),
                        format_timestamp(ts).alias("rendered"))


def parse_customer_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct customer key with the number inside it (NULL if unreadable)."""
    c = change_fields(customer_lines(spark, sf_dir)).where(
        (F.col("kind") == "object") & F.col("customer_id").isNotNull())
    return c.select("customer_id").distinct().select(
        "customer_id", parse_key(F.col("customer_id")).alias("key_number"))


def unwrap_customer_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each line with top-level quoted JSON unwrapped one level."""
    return customer_lines(spark, sf_dir).select(
        "file_path", "line_no", unwrap_json_text(F.col("value")).alias("unwrapped"))


def consent_unwrap_fixpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quoted JSON unwrapped at every depth; consent flags quoted twice become typed."""
    c = classify_lines(customer_lines(spark, sf_dir)).where(F.col("kind") == "object")
    fixed = c.select("file_path", "line_no", unwrap_fixpoint(F.col("value")).alias("_u"))
    email = F.try_variant_get(F.parse_json(F.col("_u.unwrapped")), "$.consent.marketing.email",
                              "variant")
    return fixed.select("file_path", "line_no", F.col("_u.rounds").alias("rounds"),
                        F.when(F.schema_of_variant(email) == "BOOLEAN",
                               F.try_variant_get(email, "$", "boolean")).alias("marketing_email"))


# DuckDB statements of what the jobs above return, over views named after the
# tables. Applicable lines: one JSON object, a scalar customer_id, and an
# operation_date matching MM-dd-yyyy HH:mm:ss exactly and naming a real time.
APPLICABLE_LINES_SQL = """
WITH docs AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM customer_feed
), parsed AS (
  SELECT *, json_type(doc) AS _root,
         CASE WHEN json_type(doc) = 'OBJECT'
              AND json_type(doc, '$.customer_id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN')
              THEN json_extract_string(doc, '$.customer_id') END AS customer_id,
         CASE WHEN json_type(doc) = 'OBJECT'
              AND json_type(doc, '$.operation') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN')
              THEN json_extract_string(doc, '$.operation') END AS operation,
         CASE WHEN json_type(doc) = 'OBJECT'
              AND json_type(doc, '$.operation_date') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','BOOLEAN')
              THEN json_extract_string(doc, '$.operation_date') END AS operation_date
  FROM docs
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(operation_date, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(operation_date, '%m-%d-%Y %H:%M:%S') END AS seq
  FROM parsed
), applicable AS (
  SELECT * FROM typed WHERE _root = 'OBJECT' AND customer_id IS NOT NULL AND seq IS NOT NULL
)
"""

HOT_CUSTOMER_KEYS_SQL = APPLICABLE_LINES_SQL + """
, counts AS (SELECT feed, customer_id, count(*) AS lines FROM applicable GROUP BY ALL),
totals AS (SELECT feed, count(*) AS total FROM applicable GROUP BY ALL),
ranked AS (SELECT feed, CAST(row_number() OVER (PARTITION BY feed ORDER BY lines DESC, customer_id) AS INT) AS rank,
                  customer_id, lines FROM counts)
SELECT r.feed, r.rank, r.customer_id, r.lines, r.lines / t.total AS share
FROM ranked r JOIN totals t USING (feed) WHERE r.rank <= 10
"""

CHANGE_COUNTS_BY_OPERATION_SQL = APPLICABLE_LINES_SQL + """
, changes AS (SELECT DISTINCT feed, value, customer_id, operation, seq FROM applicable)
SELECT feed, CAST(seq AS DATE) AS day, operation, count(*) AS changes,
       count(DISTINCT customer_id) AS distinct_keys
FROM changes GROUP BY ALL
"""

SEQUENCE_TEXT_ORDER_MISMATCH_SQL = APPLICABLE_LINES_SQL + """
, per_key AS (SELECT feed, customer_id, max(operation_date) AS text_latest,
                     arg_max(operation_date, seq) AS time_latest
              FROM applicable GROUP BY ALL)
SELECT * FROM per_key WHERE text_latest <> time_latest
"""

DEDUP_CHANGE_LOG_SQL = APPLICABLE_LINES_SQL + """
SELECT feed, file_path, line_no, landed_at, customer_id, operation, seq, value
FROM applicable
QUALIFY row_number() OVER (PARTITION BY feed, value ORDER BY landed_at, file_path, line_no) = 1
"""

LATE_CHANGES_SQL = APPLICABLE_LINES_SQL + """
, lines AS (SELECT DISTINCT ON (file_path, line_no) * FROM applicable ORDER BY file_path, line_no),
scanned AS (
  SELECT *, max(seq) OVER (PARTITION BY feed, customer_id ORDER BY landed_at, file_path, line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
  FROM lines)
SELECT feed, file_path, line_no, customer_id, seq, newest_seen,
       CAST(date_diff('second', seq, landed_at) AS BIGINT) AS lag_seconds
FROM scanned WHERE newest_seen > seq
"""

LANDING_FILE_STATS_SQL = APPLICABLE_LINES_SQL + """
SELECT file_path, any_value(feed) AS feed, min(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE _root IS DISTINCT FROM 'OBJECT') AS corrupt_lines,
       count(*) FILTER (WHERE _root = 'OBJECT' AND (customer_id IS NULL OR seq IS NULL)) AS rejected_lines,
       count(*) FILTER (WHERE _root = 'OBJECT' AND customer_id IS NOT NULL AND seq IS NOT NULL) AS applicable_lines,
       min(seq) FILTER (WHERE _root = 'OBJECT' AND customer_id IS NOT NULL AND seq IS NOT NULL) AS min_seq,
       max(seq) FILTER (WHERE _root = 'OBJECT' AND customer_id IS NOT NULL AND seq IS NOT NULL) AS max_seq,
       count(DISTINCT customer_id) FILTER (WHERE _root = 'OBJECT' AND customer_id IS NOT NULL AND seq IS NOT NULL) AS distinct_keys
FROM typed GROUP BY file_path
"""

REDELIVERED_LINES_SQL = APPLICABLE_LINES_SQL + """
SELECT feed, value, any_value(customer_id) AS customer_id, any_value(operation_date) AS operation_date,
       count(*) AS copies, count(DISTINCT file_path) AS files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM typed WHERE _root = 'OBJECT' GROUP BY feed, value HAVING count(*) > 1
"""

CUSTOMER_REJECTS_QUARANTINE_SQL = APPLICABLE_LINES_SQL + """
SELECT file_path, line_no, feed,
       CASE WHEN customer_id IS NULL THEN 'missing_key' ELSE 'bad_sequence' END AS reason, value
FROM typed WHERE _root = 'OBJECT' AND (customer_id IS NULL OR seq IS NULL)
"""

CORRUPT_LINES_QUARANTINE_SQL = """
SELECT file_path, line_no, feed, landed_at,
       CASE WHEN json_valid(value) THEN 'not_object' ELSE 'malformed' END AS kind, value
FROM customer_feed
WHERE NOT json_valid(value) OR json_type(value) <> 'OBJECT'
"""

FORMAT_OPERATION_TIMESTAMP_SQL = APPLICABLE_LINES_SQL + """
SELECT DISTINCT operation_date, seq AS operation_ts, strftime(seq, '%m-%d-%Y %H:%M:%S') AS rendered
FROM typed WHERE _root = 'OBJECT' AND operation_date IS NOT NULL
"""

PARSE_CUSTOMER_KEY_SQL = APPLICABLE_LINES_SQL + """
SELECT DISTINCT customer_id,
       CASE WHEN regexp_full_match(customer_id, 'S[0-9]+') THEN TRY_CAST(substr(customer_id, 2) AS BIGINT) END
         AS key_number
FROM typed WHERE _root = 'OBJECT' AND customer_id IS NOT NULL
"""
