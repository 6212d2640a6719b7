"""The Spark jobs against a plain-Python statement of the same rules."""

import json

import pytest
from pyspark.sql import functions as F

from driftflow.plans import customer
from tests import model
from tests.conftest import data


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf_small(request):
    return data(request.param)


def _lines(spark, sf_small, feed):
    rows = spark.read.parquet(f"{sf_small}/customer_feed.parquet").where(
        F.col("feed") == feed).collect()
    return [r.asDict() for r in rows]


def test_raw_ingest_matches_model(spark, sf_small):
    raw = customer.raw_customer_ingest(spark, sf_small).collect()
    lines = {}
    for feed in ("tbl_1", "tbl_2"):
        for r in _lines(spark, sf_small, feed):
            lines.setdefault((r["file_path"], r["line_no"]), r)
    assert len(raw) == spark.read.parquet(f"{sf_small}/customer_feed.parquet").count()
    for row in raw:
        line = lines[(row.file_path, row.line_no)]
        kind = model.kind(line["value"])
        if kind != "object":
            assert row._corrupt_record == line["value"] and row.customer_id is None
            continue
        typed, rescued = model.rescue(model.load(line["value"]), model.CUSTOMER_SCHEMA)
        assert row._corrupt_record is None
        assert row.customer_id == typed["customer_id"]
        assert row.batch_id == typed["batch_id"]
        assert row.operation_date == typed["operation_date"]
        got = json.loads(row._rescued_data) if row._rescued_data else None
        assert got == rescued, line["value"]
        want_parsed = model.unwrap(rescued) if rescued else None
        assert (json.loads(row.parsed_rescue) if row.parsed_rescue else None) == want_parsed


def _winners(spark, sf_small, feed):
    changes = []
    for r in _lines(spark, sf_small, feed):
        if model.kind(r["value"]) != "object":
            continue
        typed, _ = model.rescue(model.load(r["value"]), model.CUSTOMER_SCHEMA)
        seq = model.parse_seq(typed["operation_date"])
        if typed["customer_id"] is None or seq is None:
            continue
        changes.append((typed, seq, (r["landed_at"], r["file_path"], r["line_no"])))
    return model.latest_by_key(changes, key=lambda c: c[0]["customer_id"],
                               order=lambda c: (c[1], c[2]))


def test_silver_matches_model(spark, sf_small):
    silver = {r.customer_id: r for r in customer.silver_customer_scd1(spark, sf_small).collect()}
    want = _winners(spark, sf_small, "tbl_1")
    assert set(silver) == set(want)
    for key, (typed, _, _) in want.items():
        assert silver[key].operation_date == typed["operation_date"]
        assert silver[key].operation == typed["operation"]


def test_latest_live_hides_deleted_keys(spark, sf_small):
    live = {r.customer_id for r in customer.latest_live_customers(spark, sf_small).collect()}
    want = {k for k, (t, _, _) in _winners(spark, sf_small, "tbl_1").items()
            if t["operation"] != "DELETE"}
    assert live == want


def test_scd2_history_matches_model(spark, sf_small):
    hist = customer.customer_scd2_history(spark, sf_small).collect()
    changes = {}
    for r in _lines(spark, sf_small, "tbl_2"):
        if model.kind(r["value"]) != "object":
            continue
        typed, _ = model.rescue(model.load(r["value"]), model.CUSTOMER_SCHEMA)
        seq = model.parse_seq(typed["operation_date"])
        if typed["customer_id"] is None or seq is None:
            continue
        k = (typed["customer_id"], seq)
        arrival = (r["landed_at"], r["file_path"], r["line_no"])
        if k not in changes or arrival > changes[k][1]:
            changes[k] = (typed, arrival)
    by_key = {}
    for (key, seq), (typed, _) in changes.items():
        by_key.setdefault(key, []).append((seq, typed))
    want = set()
    for key, items in by_key.items():
        items.sort(key=lambda t: t[0])
        for i, (seq, typed) in enumerate(items):
            if typed["operation"] == "DELETE":
                continue
            end = items[i + 1][0] if i + 1 < len(items) else None
            want.add((key, seq, end))
    got = {(r.customer_id, r["__start_at"], r["__end_at"]) for r in hist}
    assert got == want
