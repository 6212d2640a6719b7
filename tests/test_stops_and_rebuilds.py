"""State survives rebuilds, stops and late deletes; odd values are parsed strictly (made-up rows)."""

import json
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from driftflow.functions.fixpoint import unwrap_to_fixpoint
from driftflow.functions.keys import parse_key
from driftflow.functions.times import parse_timestamp
from driftflow.operators.ingest import parse_with_rescue
from driftflow.plans.refresh import refresh_feed
from driftflow.plans.spec import base_struct
from driftflow.sources.landing import land_lines
from driftflow.streaming import state
from tests.test_pipeline import SPEC, _doc, _lines


def test_prior_rows_and_rejects_survive_a_rebuild(spark, scratch):
    landing = os.path.join(scratch, "landing")
    prior = spark.createDataFrame([("P1", "APPEND", "01-01-2026 10:00:00", 1), ("P2", "APPEND", "01-01-2026 10:00:00", 1)],
                                  "customer_id string, operation string, operation_date string, batch_id int")
    land_lines(_lines(spark, [_doc("S1", "06-01-2026 10:00:00", x=5), _doc(None, "06-01-2026 10:00:00")], 1), landing)
    refresh_feed(spark, SPEC, landing, scratch, prior=prior)
    land_lines(_lines(spark, [_doc("S2", "06-02-2026 10:00:00", x="five")], 2), landing)
    run = refresh_feed(spark, SPEC, landing, scratch)
    assert run.bronze_version == 1
    assert {r.customer_id for r in run.silver().collect()} == {"P1", "P2", "S1", "S2"}
    assert [r.reason for r in run.rejects().collect()] == ["missing_key"]


def test_a_later_delete_of_the_same_date_removes_the_version(spark, scratch):
    spec = replace(SPEC, scd_type=2, delete_when="operation = 'DELETE'")
    landing = os.path.join(scratch, "landing")
    land_lines(_lines(spark, [_doc("S1", "06-01-2026 10:00:00")], 1), landing)
    assert refresh_feed(spark, spec, landing, scratch).silver().count() == 1
    land_lines(_lines(spark, [_doc("S1", "06-01-2026 10:00:00", "DELETE")], 2), landing)
    assert refresh_feed(spark, spec, landing, scratch).silver().count() == 0


def test_a_merge_stopped_before_the_switch_leaves_the_old_state(spark, scratch, monkeypatch):
    rows = lambda n: spark.createDataFrame([("k", n)], "k string, n int")
    table = state.Scd1Table(spark, f"{scratch}/target", ["k"])
    changes = lambda n: state.as_changes(rows(n), F.col("n"), arrival=None)
    table.merge(changes(1))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(state.fs, "write_text", stop)
        with pytest.raises(RuntimeError):
            table.merge(changes(2))
    assert [r.n for r in table.read().collect()] == [1]
    table.merge(changes(2))
    assert [r.n for r in table.read().collect()] == [2]


def test_a_grown_target_is_dealt_into_more_buckets(spark, scratch):
    rows = lambda n: state.as_changes(spark.range(200).select(F.col("id").alias("k"), F.lit(n).alias("n")),
                                      F.col("n"), arrival=None)
    latest = state.Scd1Table(spark, f"{scratch}/latest", ["k"])
    history = state.Scd2Table(spark, f"{scratch}/log", f"{scratch}/history", ["k"], None)
    for table, count, versions in ((latest, latest.bucket_count, 1), (history, history.history.bucket_count, 2)):
        table.merge(rows(1))
        table.fit()
        assert count() == 8
        table.fit(bucket_bytes=500)
        assert count() > 8
        table.merge(rows(2))
        assert table.read().count() == 200 * versions
        assert table.read().where("n = 2").count() == 200


def test_misfits_inside_arrays_are_rescued_whole(spark):
    texts = ['{"p":[{"a":1,"new":2}]}', '{"p":[{"a":"x"}]}', '{"p":[{"a":1},null]}', '{"q":{"p":[{"a":1,"b":2}]}}']
    lines = spark.createDataFrame([(f"f{i}", i, t) for i, t in enumerate(texts)], "file_path string, line_no int, value string")
    raw = parse_with_rescue(lines, base_struct("p ARRAY<STRUCT<a: BIGINT>>, q STRUCT<p: ARRAY<STRUCT<a: BIGINT>>>"))
    got = [json.loads(r._rescued_data) if r._rescued_data else None for r in raw.orderBy("line_no").collect()]
    assert got == [{"p": [{"a": 1, "new": 2}]}, {"p": [{"a": "x"}]}, None, {"q": {"p": [{"a": 1, "b": 2}]}}]


def test_strict_keys_and_times(spark):
    keys = spark.createDataFrame([("S7",), ("S7\n",), ("s7",)], "k string")
    assert [r[0] for r in keys.select(parse_key(F.col("k"))).collect()] == [7, None, None]
    times = spark.createDataFrame([("06-01-2026 10:59:60",), ("06-01-2026 10:59:59\n",), ("06-01-2026 10:59:59",)], "t string")
    assert [r[0] is None for r in times.select(parse_timestamp(F.col("t"))).collect()] == [True, True, False]


def test_half_characters_and_huge_numbers_stay_valid_json():
    for text in ['{"a":"\\ud83d"}', '{"a":1e400}']:
        rounds, again = unwrap_to_fixpoint(text)
        assert rounds == 0 and json.loads(again.encode()) is not None and "Infinity" not in again


def test_file_system_calls_do_not_grow_with_the_buckets(spark, scratch, monkeypatch):
    calls = []
    plain = state.fs._fs_path
    monkeypatch.setattr(state.fs, "_fs_path", lambda *args: calls.append(args[1]) or plain(*args))
    rows = lambda n: state.as_changes(spark.range(400).select(F.col("id").alias("k"), F.lit(n).alias("n")), F.col("n"), arrival=None)
    counts = []
    for buckets in (8, 128):
        table = state.Scd1Table(spark, f"{scratch}/b{buckets}", ["k"], buckets)
        table.merge(rows(1))
        calls.clear()
        table.fit()
        table.merge(rows(2))
        counts.append(len(calls))
        assert table.read().where("n = 2").count() == 400
        assert table.read([0, 1]).select("_bucket").distinct().count() == 2
    assert counts[0] == counts[1]
