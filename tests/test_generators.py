import math
import re
from datetime import datetime

from pyspark.sql import functions as F

from driftflow.operators.generate import (
    BATCH_ID_RANGE, change_batch, high_water_mark, new_customers, optional_profile, sample_keys,
)
from driftflow.plans.state import next_batch

AS_OF = datetime(2026, 7, 1)
FMT = "%m-%d-%Y %H:%M:%S"
IPV4 = re.compile(r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$")


def _keys(spark, n):
    # Made-up silver keys for the test.
    return spark.createDataFrame([(f"S{i}",) for i in range(1, n + 1)], "customer_id string")


def _within(text, low, high):
    t = datetime.strptime(text, FMT)
    return low <= t <= high


def test_new_customers_laws(spark):
    rows = new_customers(spark, 41, 100, seed=7, as_of=AS_OF).collect()
    assert [r.customer_id for r in rows] == [f"S{i}" for i in range(42, 142)]
    assert {r.operation for r in rows} == {"APPEND"}
    assert len({r.batch_id for r in rows}) == 1
    assert BATCH_ID_RANGE[0] <= rows[0].batch_id <= BATCH_ID_RANGE[1]
    for r in rows:
        assert _within(r.operation_date, datetime(2024, 7, 1), datetime(2026, 5, 1))
        assert _within(r.activity.login.latest_login, datetime(2026, 6, 1), datetime(2026, 6, 30))
        assert re.fullmatch(r"\d{5}", r.personal_info.address.zip)
        assert IPV4.match(r.activity.login.last_loggin_IP)
        assert all([r.personal_info.firstname, r.personal_info.lastname,
                    r.personal_info.address.street_address, r.personal_info.address.city,
                    r.personal_info.address.country])
    again = new_customers(spark, 41, 100, seed=7, as_of=AS_OF).collect()
    assert again == rows


def test_sample_is_repeatable_and_sized(spark):
    keys = _keys(spark, 4000)
    a = {r.customer_id for r in sample_keys(keys.repartition(7), "customer_id", 0.05, 3).collect()}
    b = {r.customer_id for r in sample_keys(keys.repartition(2), "customer_id", 0.05, 3).collect()}
    c = {r.customer_id for r in sample_keys(keys, "customer_id", 0.05, 4).collect()}
    assert a == b and a != c
    assert abs(len(a) - 200) <= 4 * math.sqrt(4000 * 0.05 * 0.95)


def test_change_batch_mix(spark):
    rows = change_batch(_keys(spark, 6000), seed=11, as_of=AS_OF).collect()
    n = len(rows)
    deletes = sum(r.operation == "DELETE" for r in rows)
    assert abs(n - 300) <= 4 * math.sqrt(6000 * 0.05 * 0.95)
    assert abs(deletes - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert {r.operation for r in rows} <= {"UPDATE", "DELETE"}
    assert all(_within(r.operation_date, datetime(2026, 6, 1), datetime(2026, 6, 30)) for r in rows)


def test_next_batch_without_state(spark):
    rows = next_batch(spark, None, seed=5, as_of=AS_OF).collect()
    assert len(rows) == 100 and rows[0].customer_id == "S1"


def test_high_water_mark_ignores_odd_keys(spark):
    # Made-up keys, including ones that must not count.
    df = spark.createDataFrame([("S7",), ("s99",), ("S 100",), ("S",), ("S0012",), (None,)],
                               "customer_id string")
    assert high_water_mark(df).first()[0] == 12
    assert high_water_mark(df.where(F.lit(False))).first()[0] == 0


def test_optional_profile_laws(spark):
    rows = optional_profile(_keys(spark, 5000), seed=2).collect()
    ids = [r.external_id for r in rows if r.external_id is not None]
    nulls = len(rows) - len(ids)
    assert abs(nulls - 100) <= 4 * math.sqrt(5000 * 0.02 * 0.98)
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", i)
               for i in ids)
    assert all(r.email.split("@")[1] in ("example.com", "example.org", "example.net")
               for r in rows)
    assert all(r.full_address and r.login_country for r in rows)
