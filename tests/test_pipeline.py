"""Refresh pipeline behaviour on small landings built here (made-up customers)."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from driftflow.plans.customer import ingest_raw
from driftflow.plans.refresh import SchemaCapExceeded, refresh_feed
from driftflow.plans.spec import FeedSpec
from driftflow.sources.landing import land_lines

BASE = "customer_id STRING, operation STRING, operation_date STRING, batch_id INT"
SPEC = FeedSpec("t", "/landing/t/", ("customer_id",), "operation_date", "MM-dd-yyyy HH:mm:ss",
                1, None, BASE, "/warehouse/t/")
LINES = "file_path string, line_no int, feed string, landed_at timestamp_ntz, value string"


def _lines(spark, docs, day, feed="t", source="/landing/t/"):
    rows = []
    for i, doc in enumerate(docs):
        text = doc if isinstance(doc, str) else json.dumps(doc)
        rows.append((f"{source}2026/06/{day:02d}/part-{i:04d}.json", 0, feed,
                     datetime(2026, 6, day, 12, 0), text))
    return spark.createDataFrame(rows, LINES)


def _doc(key, date, op="UPDATE", **extra):
    return {"customer_id": key, "operation": op, "operation_date": date, "batch_id": 7, **extra}


WAVE1 = [_doc("S1", "06-01-2026 10:00:00"), _doc("S2", "06-01-2026 11:00:00"),
         _doc("S3", "06-01-2026 09:00:00", "DELETE"), "{truncated", "[1, 2]",
         _doc(None, "06-01-2026 10:00:00"), _doc("S4", "2026-06-01T10:00:00")]
WAVE2 = [_doc("S1", "06-02-2026 10:00:00", tier="gold"),
         _doc("S2", "05-30-2026 10:00:00", tier="late"),
         _doc("S5", "06-02-2026 10:00:00", prefs='{"email": true}', batch_id="12")]


def test_waves_restart_bronze_with_wider_schema(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land_lines(_lines(spark, WAVE1, 1), landing)
    first = refresh_feed(spark, SPEC, landing, scratch)
    assert first.rescue_schema == "STRING"
    assert "tier" not in first.bronze().columns
    land_lines(_lines(spark, WAVE2, 2), landing)
    run = refresh_feed(spark, SPEC, landing, scratch)
    bronze = run.bronze()
    assert bronze.count() == len(WAVE1) + len(WAVE2)
    assert bronze.select("file_path", "line_no").distinct().count() == bronze.count()
    assert {"tier", "prefs", "batch_id_rescued"} <= set(bronze.columns)
    old = bronze.where(F.col("file_path").contains("/06/01/")).select("tier").distinct().collect()
    assert [r.tier for r in old] == [None]
    silver = {r.customer_id: r for r in run.silver().collect()}
    assert silver["S1"].tier == "gold"
    assert silver["S2"].operation_date == "06-01-2026 11:00:00"
    assert silver["S3"].operation == "DELETE"
    assert silver["S5"].prefs.email is True and silver["S5"].batch_id_rescued == 12
    assert "S4" not in silver and len(silver) == 4
    rejects = {r.reason for r in run.rejects().collect()}
    assert rejects == {"missing_key", "bad_sequence"}
    assert run.corrupt().count() == 2


def test_idle_refresh_changes_nothing(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land_lines(_lines(spark, WAVE1 + WAVE2, 1), landing)
    run = refresh_feed(spark, SPEC, landing, scratch)
    before = sorted(map(str, run.silver().collect()))
    files = sorted(os.listdir(run.tables.raw))
    again = refresh_feed(spark, SPEC, landing, scratch)
    assert sorted(map(str, again.silver().collect())) == before
    assert sorted(os.listdir(run.tables.raw)) == files
    assert again.raw().count() == len(WAVE1) + len(WAVE2)


def test_resume_after_partial_run_applies_each_line_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land_lines(_lines(spark, WAVE1 + WAVE2, 1), landing)
    ingest_raw(spark, SPEC, landing, scratch)
    resumed = refresh_feed(spark, SPEC, landing, scratch)
    other = os.path.join(scratch, "other")
    straight = refresh_feed(spark, SPEC, landing, other)
    assert resumed.raw().count() == straight.raw().count() == len(WAVE1) + len(WAVE2)
    assert sorted(map(str, resumed.silver().collect())) == sorted(map(str, straight.silver().collect()))


def test_type_change_rebuilds_bronze(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land_lines(_lines(spark, [_doc("S1", "06-01-2026 10:00:00", x={"k": 5})], 1), landing)
    first = refresh_feed(spark, SPEC, landing, scratch)
    assert first.bronze_version == 0
    land_lines(_lines(spark, [_doc("S2", "06-02-2026 10:00:00", x={"k": "five"})], 2), landing)
    run = refresh_feed(spark, SPEC, landing, scratch)
    assert run.bronze_version == 1
    got = {r.customer_id: r.x.k for r in run.bronze().collect()}
    assert got == {"S1": "5", "S2": "five"}


def test_schema_cap_stops_bronze(spark, scratch):
    landing = os.path.join(scratch, "landing")
    wide = _doc("S1", "06-01-2026 10:00:00", **{f"f{i}": i for i in range(12)})
    land_lines(_lines(spark, [wide], 1), landing)
    try:
        refresh_feed(spark, SPEC, landing, scratch, cap=10)
    except SchemaCapExceeded as err:
        assert "feed t" in str(err)
    else:
        raise AssertionError("cap not enforced")


def test_feeds_evolve_independently(spark, scratch):
    landing = os.path.join(scratch, "landing")
    other = FeedSpec("u", "/landing/u/", ("customer_id",), "operation_date",
                     "MM-dd-yyyy HH:mm:ss", 1, None, BASE, "/warehouse/u/")
    land_lines(_lines(spark, WAVE2, 1), landing)
    land_lines(_lines(spark, [_doc("S9", "06-01-2026 10:00:00")], 1, "u", "/landing/u/"), landing)
    t = refresh_feed(spark, SPEC, landing, scratch)
    u = refresh_feed(spark, other, landing, scratch)
    assert "tier" in t.silver().columns and "tier" not in u.silver().columns
    assert [r.customer_id for r in u.silver().collect()] == ["S9"]


def test_case_variant_field_renames_rebuild_bronze(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land_lines(_lines(spark, [_doc("S1", "06-01-2026 10:00:00", tier="gold")], 1), landing)
    first = refresh_feed(spark, SPEC, landing, scratch)
    assert "tier" in first.bronze().columns
    land_lines(_lines(spark, [_doc("S2", "06-02-2026 10:00:00", Tier="new")], 2), landing)
    run = refresh_feed(spark, SPEC, landing, scratch)
    assert run.bronze_version == first.bronze_version + 1
    rows = {r.customer_id: (r.Tier, r.tier_rescued) for r in run.bronze().collect()}
    assert rows == {"S1": (None, "gold"), "S2": ("new", None)}
