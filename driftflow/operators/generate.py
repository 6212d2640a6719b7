"""Customer change-batch generation as Spark column expressions.

Every invented value is a function of ``(seed, salt, key)`` through
:func:`seeded_hash`, so output scales with ``spark.range`` or the silver table
and is identical across reruns and partitionings. No Python UDF is involved.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from driftflow.functions.hashing import seeded_hash, seeded_int, seeded_uniform
from driftflow.functions.keys import format_key, parse_key
from driftflow.functions.times import format_timestamp

# Syllables from which invented first names, last names, streets and cities are built.
SYLLABLES = ["ka", "lo", "mi", "ren", "sa", "tor", "vel", "dan", "ri", "mo", "ne", "is",
             "ul", "bar", "fen", "gal", "ho", "jun", "ky", "pra", "que", "sto", "vin", "zu"]
# Street-name endings.
STREET_SUFFIXES = ["St", "Ave", "Rd", "Lane", "Way", "Blvd", "Court", "Terrace"]
# Invented country names.
COUNTRIES = ["Aldoria", "Brevania", "Calmont", "Dorvia", "Eswyn", "Fenmark", "Galdor",
             "Hestria", "Istmar", "Jorvale"]
# Reserved example domains (RFC 2606) for invented e-mail addresses.
EMAIL_DOMAINS = ["example.com", "example.org", "example.net"]
# Documentation IPv4 prefixes (RFC 5737) for invented login addresses.
IP_PREFIXES = ["192.0.2", "198.51.100", "203.0.113"]

CUSTOMER_SCHEMA = (
    "customer_id STRING, personal_info STRUCT<firstname: STRING, lastname: STRING, "
    "address: STRUCT<street_address: STRING, city: STRING, zip: STRING, country: STRING>>, "
    "operation STRING, operation_date STRING, activity STRUCT<login: STRUCT<latest_login: "
    "STRING, last_loggin_IP: STRING>>, batch_id INT")

BATCH_ID_RANGE = (2232, 1123423423)


def _pick(values: list[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def _word(seed, salt: str, key: Column, parts: int = 2) -> Column:
    pieces = [_pick(SYLLABLES, seeded_hash(seed, f"{salt}{i}", key)) for i in range(parts)]
    return F.initcap(F.concat(*pieces))


def invented_time(seed, salt: str, key: Column, start: datetime, end: datetime) -> Column:
    """A second-precision time in [start, end], rendered month first."""
    span = int((end - start).total_seconds())
    offset = F.pmod(seeded_hash(seed, salt, key), F.lit(span + 1))
    origin = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return format_timestamp(F.timestamp_add("SECOND", offset, origin))


def batch_id_for(seed) -> int:
    low, high = BATCH_ID_RANGE
    return low + seeded_int(seed, "batch_id") % (high - low + 1)


def profile_struct(seed, key: Column) -> Column:
    """Invented name and address (G3)."""
    number = (F.pmod(seeded_hash(seed, "house", key), F.lit(9899)) + 100).cast("string")
    street = F.concat_ws(" ", number, _word(seed, "street", key),
                         _pick(STREET_SUFFIXES, seeded_hash(seed, "suffix", key)))
    zipcode = F.lpad(F.pmod(seeded_hash(seed, "zip", key), F.lit(100000)).cast("string"), 5, "0")
    return F.struct(
        _word(seed, "first", key).alias("firstname"),
        _word(seed, "last", key, 3).alias("lastname"),
        F.struct(street.alias("street_address"), _word(seed, "city", key).alias("city"),
                 zipcode.alias("zip"),
                 _pick(COUNTRIES, seeded_hash(seed, "country", key)).alias("country"),
                 ).alias("address"))


def ipv4(seed, salt: str, key: Column) -> Column:
    host = (F.pmod(seeded_hash(seed, salt + "host", key), F.lit(254)) + 1).cast("string")
    return F.concat_ws(".", _pick(IP_PREFIXES, seeded_hash(seed, salt, key)), host)


def _windows(as_of: datetime):
    from dateutil.relativedelta import relativedelta
    return {
        "old": (as_of - relativedelta(years=2), as_of - relativedelta(months=2)),
        "recent": (as_of - relativedelta(months=1), as_of - relativedelta(days=1)),
    }


def _activity(seed, key: Column, recent) -> Column:
    return F.struct(F.struct(
        invented_time(seed, "login", key, *recent).alias("latest_login"),
        ipv4(seed, "ip", key).alias("last_loggin_IP")).alias("login"))


def new_customers(spark: SparkSession, after: int, n: int = 100, *, seed,
                  as_of: datetime) -> DataFrame:
    """``n`` APPEND records with keys ``S(after+1)`` .. ``S(after+n)`` (G1)."""
    win = _windows(as_of)
    ids = spark.range(after + 1, after + 1 + n)
    key = format_key(F.col("id"))
    return ids.select(
        key.alias("customer_id"),
        profile_struct(seed, key).alias("personal_info"),
        F.lit("APPEND").alias("operation"),
        invented_time(seed, "opdate", key, *win["old"]).alias("operation_date"),
        _activity(seed, key, win["recent"]).alias("activity"),
        F.lit(batch_id_for(seed)).cast("int").alias("batch_id"),
    )


def sample_keys(df: DataFrame, key: str, fraction: float, seed) -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided only
    by seed and key, so the sample repeats across partitionings (P5)."""
    return df.where(seeded_uniform(seed, "sample", F.col(key)) < F.lit(fraction))


def change_batch(df: DataFrame, key: str = "customer_id", fraction: float = 0.05, *,
                 seed, as_of: datetime, delete_share: float = 0.1) -> DataFrame:
    """New attributes and an operation (UPDATE, or DELETE with probability
    ``delete_share``) for a repeatable sample of existing keys (G2)."""
    win = _windows(as_of)
    sampled = sample_keys(df.select(key), key, fraction, seed)
    k = F.col(key)
    op = F.when(seeded_uniform(seed, "operation", k) < F.lit(delete_share), F.lit("DELETE")) \
        .otherwise(F.lit("UPDATE"))
    return sampled.select(
        k.alias("customer_id"),
        profile_struct(seed, k).alias("personal_info"),
        op.alias("operation"),
        invented_time(seed, "opdate", k, *win["recent"]).alias("operation_date"),
        _activity(seed, k, win["recent"]).alias("activity"),
        F.lit(batch_id_for(seed)).cast("int").alias("batch_id"),
    )


def high_water_mark(df: DataFrame, key: str = "customer_id", prefix: str = "S") -> DataFrame:
    """One row: the largest numeric key suffix, 0 when none qualifies (A2)."""
    return df.agg(F.coalesce(F.max(parse_key(F.col(key), prefix)), F.lit(0)).cast("bigint")
                  .alias("high_water_mark"))


def optional_profile(df: DataFrame, key: str = "customer_id", *, seed,
                     null_share: float = 0.02) -> DataFrame:
    """Invented email, full address, login country and an external id that is
    NULL with probability ``null_share`` (G5)."""
    k = F.col(key)
    local = F.lower(F.concat_ws(".", _word(seed, "mailfirst", k), _word(seed, "maillast", k)))
    email = F.concat(local, F.lit("@"), _pick(EMAIL_DOMAINS, seeded_hash(seed, "domain", k)))
    prof = profile_struct(seed, k)
    full_address = F.concat_ws(", ", prof["address"]["street_address"], prof["address"]["city"],
                               prof["address"]["zip"], prof["address"]["country"])
    hexes = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("uuid"), k.cast("string")))
    uuid = F.concat_ws("-", F.substring(hexes, 1, 8), F.substring(hexes, 9, 4),
                       F.concat(F.lit("4"), F.substring(hexes, 14, 3)),
                       F.substring(hexes, 17, 4), F.substring(hexes, 21, 12))
    external = F.when(seeded_uniform(seed, "external_null", k) >= F.lit(null_share), uuid)
    return df.select(k.alias("customer_id"), email.alias("email"),
                     full_address.alias("full_address"),
                     _pick(COUNTRIES, seeded_hash(seed, "login_country", k)).alias("login_country"),
                     external.alias("external_id"))
