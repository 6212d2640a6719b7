"""Jobs over the silver state and history tables, and the change generator.

``customer_state`` is the tbl_1 silver table left by the previous run (latest
row per key, tombstones kept); ``customer_history`` its SCD2 history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from driftflow import fs
from driftflow.functions.json import to_json_blob
from driftflow.operators.cdc import current_versions as open_versions
from driftflow.operators.generate import (
    change_batch, high_water_mark, new_customers, optional_profile, sample_keys,
)
from driftflow.session import run_folder

DEFAULT_SEED = 42
DEFAULT_AS_OF = datetime(2026, 7, 1, 0, 0, 0)
STATE_COLUMNS = ["customer_id", "personal_info", "operation", "operation_date", "activity",
                 "batch_id"]


def state_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/customer_state.parquet")


def customer_state_scan(spark: SparkSession, sf_dir: str,
                        name: str = "customer_state") -> DataFrame:
    """Batch read of the silver table through its registered table name."""
    state_table(spark, sf_dir).createOrReplaceTempView(name)
    return spark.read.table(name)


def project_customer_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Only key and operation, as the change generator reads before sampling."""
    return state_table(spark, sf_dir).select("customer_id", "operation")


def current_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Open versions of the SCD2 history."""
    return open_versions(spark.read.parquet(f"{sf_dir}/customer_history.parquet"))


# Projection of the silver table by qualified name; {table} is filled in.
SQL_PROJECTION = ("SELECT customer_id, personal_info.address.country AS country "
                  "FROM {table}")


def select_by_sql(spark: SparkSession, qualified_name: str) -> DataFrame:
    return spark.sql(SQL_PROJECTION.format(table=qualified_name))


def sql_projection(spark: SparkSession, sf_dir: str,
                   qualified_name: str = "global_temp.customer_state") -> DataFrame:
    """SQL text over the silver table addressed by a namespace-qualified name."""
    namespace, _, name = qualified_name.rpartition(".")
    if namespace == "global_temp":
        state_table(spark, sf_dir).createOrReplaceGlobalTempView(name)
    return select_by_sql(spark, qualified_name)


def customer_state_to_json_blob(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each silver row serialized into one JSON text, NULL members kept."""
    return state_table(spark, sf_dir).select(
        "customer_id", to_json_blob(*STATE_COLUMNS).alias("value"))


def key_high_water_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Largest numeric key suffix in silver (0 when none)."""
    return high_water_mark(state_table(spark, sf_dir))


def sample_customer_keys(spark: SparkSession, sf_dir: str, seed: int = DEFAULT_SEED,
                         fraction: float = 0.05) -> DataFrame:
    """Repeatable sample of silver keys, independent of partitioning."""
    return sample_keys(state_table(spark, sf_dir).select("customer_id"), "customer_id",
                       fraction, seed)


def _mark(state: DataFrame | None) -> int:
    if state is None:
        return 0
    return int(high_water_mark(state).first()["high_water_mark"])


def generate_new_customers(spark: SparkSession, sf_dir: str, seed: int = DEFAULT_SEED,
                           n: int = 100, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """``n`` new APPEND records after the silver high-water mark."""
    return new_customers(spark, _mark(state_table(spark, sf_dir)), n, seed=seed, as_of=as_of)


def generate_change_batch(spark: SparkSession, sf_dir: str, seed: int = DEFAULT_SEED,
                          fraction: float = 0.05, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """UPDATE/DELETE records for a repeatable ~5% of silver keys."""
    return change_batch(state_table(spark, sf_dir), fraction=fraction, seed=seed, as_of=as_of)


def next_batch(spark: SparkSession, state: DataFrame | None, seed: int, as_of: datetime,
               n: int = 100, fraction: float = 0.05) -> DataFrame:
    """New customers plus changes of existing keys; a missing state means a
    high-water mark of 0 and no changes."""
    inserts = new_customers(spark, _mark(state), n, seed=seed, as_of=as_of)
    if state is None:
        return inserts
    return inserts.unionByName(change_batch(state, fraction=fraction, seed=seed, as_of=as_of))


def append_batch(batch: DataFrame, landing: str) -> None:
    """Land a change batch as new JSON-lines files (earlier files stay)."""
    batch.write.mode("append").json(landing)


def next_change_batch(spark: SparkSession, sf_dir: str, seed: int = DEFAULT_SEED,
                      as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The next tbl_1 change batch, appended as JSON lines to its landing path."""
    from driftflow.plans.customer import specs
    source = specs(spark, sf_dir)["tbl_1"].source_path
    path = f"{sf_dir}/customer_state.parquet"
    state = spark.read.parquet(path) if fs.exists(spark, path) else None
    batch = next_batch(spark, state, seed, as_of)
    landing = run_folder(spark, "landing") + "/" + source.strip("/")
    append_batch(batch, landing)
    return batch


def generate_land_refresh_loop(spark: SparkSession, sf_dir: str, seed: int = DEFAULT_SEED,
                               as_of: datetime = DEFAULT_AS_OF, rounds: int = 2) -> DataFrame:
    """Silver after ``rounds`` of making a change batch from it, landing the batch as JSON
    files and refreshing from their folder."""
    from driftflow.plans.customer import specs
    from driftflow.plans.refresh import refresh_feed
    spec = specs(spark, sf_dir)["tbl_1"]
    base = run_folder(spark, "generator_loop")
    landing = f"{base}/{spec.source_path.strip('/')}"
    prior = silver = state_table(spark, sf_dir)
    for number in range(rounds):
        append_batch(next_batch(spark, silver, f"{seed}-{number}", as_of), landing)
        silver = refresh_feed(spark, spec, landing, base, prior=prior, json_folder=True).silver()
    return silver.select(*STATE_COLUMNS)


def synth_optional_profile_columns(spark: SparkSession, sf_dir: str,
                                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Invented optional profile columns for every silver row."""
    return optional_profile(state_table(spark, sf_dir), seed=seed)


def shared_customer_json_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write ``customer`` twice to JSON lines and to Parquet (the second write
    replaces the first) and read both back; returns the JSON read-back. Fails if
    the Parquet read-back differs from the table in any row, repeats included."""
    customer = spark.read.parquet(f"{sf_dir}/customer.parquet")
    base = run_folder(spark, "customer_roundtrip")
    for _ in range(2):
        customer.write.mode("overwrite").option("ignoreNullFields", "false").json(base + "/json")
        customer.write.mode("overwrite").parquet(base + "/parquet")
    stored = spark.read.parquet(base + "/parquet")
    if not (stored.exceptAll(customer).isEmpty() and customer.exceptAll(stored).isEmpty()):
        raise ValueError("customer changed on its way through Parquet")
    back = spark.read.json(base + "/json")
    cols = []
    for field in customer.schema.fields:
        target = "bigint" if field.dataType.typeName() in ("integer", "long") else None
        col = F.col(field.name) if field.name in back.columns else F.lit(None)
        cols.append(col.cast(target or field.dataType).alias(field.name))
    return back.select(*cols)


# DuckDB statements of what the jobs above return (views named after tables).
CUSTOMER_STATE_SCAN_SQL = "SELECT * FROM customer_state"

PROJECT_CUSTOMER_KEYS_SQL = "SELECT customer_id, operation FROM customer_state"

CURRENT_VERSIONS_SQL = "SELECT * FROM customer_history WHERE __end_at IS NULL"

SQL_PROJECTION_SQL = SQL_PROJECTION.format(table="customer_state")

KEY_HIGH_WATER_MARK_SQL = """
SELECT CAST(coalesce(max(CASE WHEN regexp_full_match(customer_id, 'S[0-9]+')
                              THEN TRY_CAST(substr(customer_id, 2) AS BIGINT) END), 0) AS BIGINT)
       AS high_water_mark
FROM customer_state
"""

SAMPLE_CUSTOMER_KEYS_SQL = """
SELECT customer_id FROM customer_state
WHERE CAST(('0x' || substr(md5('42:sample:' || customer_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.05
"""


def stream_table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the rows of the silver table into a Parquet sink on a checkpoint
    and read them back: the way later stages consume earlier tables."""
    from driftflow.streaming.stages import run_available, stream_table
    base = run_folder(spark, "stream_table_scan")
    source = stream_table(spark, f"{sf_dir}/customer_state.parquet")
    run_available(source, base + "/out", base + "/checkpoint")
    return spark.read.parquet(base + "/out")


def format_customer_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer numbers rendered as feed keys (``7`` -> ``S7``)."""
    from driftflow.functions.keys import format_key
    return spark.read.parquet(f"{sf_dir}/customer.parquet").select(
        "c_custkey", format_key(F.col("c_custkey")).alias("customer_id"))


def synth_profile_columns(spark: SparkSession, sf_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Invented names, street, city, zip, country and login address per silver key."""
    from driftflow.operators.generate import ipv4, profile_struct
    k = F.col("customer_id")
    prof = profile_struct(seed, k)
    return state_table(spark, sf_dir).select(
        k, prof["firstname"].alias("firstname"), prof["lastname"].alias("lastname"),
        prof["address"]["street_address"].alias("street_address"),
        prof["address"]["city"].alias("city"), prof["address"]["zip"].alias("zip"),
        prof["address"]["country"].alias("country"), ipv4(seed, "ip", k).alias("last_loggin_IP"))


def synth_time_columns(spark: SparkSession, sf_dir: str, seed: int = DEFAULT_SEED,
                       as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Invented month-first times per silver key: one in the old window
    (two years to two months back) and one in the recent window (a month to a
    day back)."""
    from dateutil.relativedelta import relativedelta
    from driftflow.operators.generate import invented_time
    k = F.col("customer_id")
    old = (as_of - relativedelta(years=2), as_of - relativedelta(months=2))
    recent = (as_of - relativedelta(months=1), as_of - relativedelta(days=1))
    return state_table(spark, sf_dir).select(
        k, invented_time(seed, "opdate", k, *old).alias("operation_date"),
        invented_time(seed, "login", k, *recent).alias("latest_login"))


# DuckDB statements of what the jobs above return.
STREAM_TABLE_SCAN_SQL = "SELECT * FROM customer_state"

FORMAT_CUSTOMER_KEYS_SQL = "SELECT c_custkey, 'S' || c_custkey AS customer_id FROM customer"


def customers_by_country_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers per country at the start of every month, and how many came and went since the month before.

    A customer counts for the country of a version that was valid then. Versions are turned into the months
    that they cover, so customers and months meet without a join, and each customer's months are
    reduced in every task before they are shuffled.
    """
    versions = spark.read.parquet(f"{sf_dir}/customer_history.parquet").select(
        "customer_id", F.col("personal_info.address.country").alias("country"),
        F.col("__start_at").alias("start"), F.col("__end_at").alias("end"))
    latest = versions.agg(F.max(F.greatest("start", "end"))).first()[0]
    if latest is None:
        return spark.createDataFrame([], "month date, country string, live bigint, gained bigint, lost bigint")
    last = F.trunc(F.lit(latest), "month")
    begin = F.trunc("start", "month")
    first = F.when(F.col("start") > begin, F.add_months(begin, 1)).otherwise(begin)
    final = F.coalesce(F.trunc("end", "month"), last)
    covered = (versions.withColumn("month", F.explode(F.when(first <= final, F.sequence(first, final, F.expr("interval 1 month")))))
               .where("end is null or month < end"))
    # Each month also counts as the month before of the next one.
    seen = covered.select("customer_id", "country", F.explode(F.array(
        F.struct("month", F.lit(1).alias("now"), F.lit(0).alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(0).alias("now"), F.lit(1).alias("before")))).alias("at"))
    each = (seen.select("customer_id", "country", "at.*").where(F.col("month") <= last)
            .groupBy("customer_id", "country", "month").agg(F.max("now").alias("now"), F.max("before").alias("before")))
    return each.groupBy("month", "country").agg(
        F.sum("now").alias("live"), F.count_if(F.col("now") > F.col("before")).alias("gained"), F.count_if(F.col("now") < F.col("before")).alias("lost"))


CUSTOMERS_BY_COUNTRY_MONTH_SQL = """
WITH ends AS (
    SELECT min(__start_at) AS low, greatest(max(__start_at), max(__end_at)) AS high FROM customer_history
), months AS (
    SELECT unnest(generate_series(date_trunc('month', low)::TIMESTAMP, high, INTERVAL 1 MONTH)) AS t FROM ends
), counting AS (
    SELECT DISTINCT t, customer_id, personal_info.address.country AS country
    FROM months JOIN customer_history ON __start_at <= t AND (__end_at IS NULL OR __end_at > t)
), compared AS (
    SELECT coalesce(a.t, b.t + INTERVAL 1 MONTH) AS t, coalesce(a.country, b.country) AS country,
           a.t IS NOT NULL AS now, b.t IS NOT NULL AS before
    FROM counting a FULL JOIN counting b
      ON a.t = b.t + INTERVAL 1 MONTH AND a.customer_id = b.customer_id AND a.country IS NOT DISTINCT FROM b.country
)
SELECT t::DATE AS month, country, count_if(now)::BIGINT AS live, count_if(now AND NOT before)::BIGINT AS gained,
       count_if(before AND NOT now)::BIGINT AS lost
FROM compared WHERE t IN (SELECT t FROM months) GROUP BY ALL
"""
