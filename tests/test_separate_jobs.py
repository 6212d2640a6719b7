"""Ingest and merge as separate jobs, bounded micro-batches and feeds that fail alone (made-up rows)."""

import os
from dataclasses import replace

from driftflow.plans.customer import outcome_counts, refresh_all
from driftflow.plans.names import ingest_by_name, merge_by_name
from driftflow.plans.refresh import SchemaCapExceeded, refresh_feed
from driftflow.sources.landing import land_lines
from tests.test_pipeline import SPEC, WAVE1, WAVE2, _doc, _lines


def rows_of(table):
    return sorted(map(str, table.select(sorted(table.columns)).collect()))


def test_merge_reads_only_named_tables_and_resumes(spark, scratch):
    landing, merged = os.path.join(scratch, "landing"), os.path.join(scratch, "merge")
    land_lines(_lines(spark, WAVE1, 1), landing)
    ingest_by_name(spark, SPEC, landing, scratch, "ingest_test")
    run = merge_by_name(spark, SPEC, merged, "ingest_test", "merge_test")
    names = ["merge_test.bronze_t", "merge_test.silver_t"]
    before = [rows_of(spark.table(name)) for name in names]
    assert len(before[0]) == len(WAVE1)

    land_lines(_lines(spark, WAVE2, 2), landing)
    ingest_by_name(spark, SPEC, landing, scratch, "ingest_test")
    assert spark.table("ingest_test._bronze_t").count() == len(WAVE1) + len(WAVE2)
    assert [rows_of(spark.table(name)) for name in names] == before  # ingest leaves the targets alone

    moved = os.path.join(scratch, "landing_gone")
    os.rename(landing, moved)  # merging does without landing files
    run = merge_by_name(spark, SPEC, merged, "ingest_test", "merge_test")
    os.rename(moved, landing)
    joint = refresh_feed(spark, SPEC, landing, os.path.join(scratch, "joint"))
    assert rows_of(run.silver()) == rows_of(joint.silver()) == rows_of(spark.table("merge_test.silver_t"))
    assert rows_of(run.bronze()) == rows_of(joint.bronze())
    again = merge_by_name(spark, SPEC, merged, "ingest_test", "merge_test")
    assert rows_of(again.bronze()) == rows_of(run.bronze()) and rows_of(again.silver()) == rows_of(run.silver())


def test_backlog_is_taken_in_bounded_batches(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for day in (1, 2, 3):
        land_lines(_lines(spark, [_doc("S1", f"06-0{day}-2026 10:00:00", n=day)], day).coalesce(1), landing)
    run = refresh_feed(spark, SPEC, landing, scratch, max_bytes_per_trigger=1)
    batches = os.listdir(os.path.join(run.tables.checkpoint("raw"), "commits"))
    assert len([name for name in batches if name.isdigit()]) == 3
    assert [(r.customer_id, r.n) for r in run.silver().collect()] == [("S1", 3)]


def test_one_failing_feed_does_not_lose_the_others(spark, scratch):
    landing = os.path.join(scratch, "landing")
    other = replace(SPEC, feed="u", source_path="/landing/u/", storage_root="/warehouse/u/")
    wide = _doc("S1", "06-01-2026 10:00:00", **{f"f{i}": i for i in range(12)})
    land_lines(_lines(spark, [wide], 1), landing)
    land_lines(_lines(spark, [_doc("S9", "06-01-2026 10:00:00")], 1, "u", "/landing/u/"), landing)
    outcomes = refresh_all(spark, [(SPEC, landing), (other, landing)], scratch, cap=10)
    assert isinstance(outcomes[0].error, SchemaCapExceeded) and outcomes[1].error is None
    assert [tuple(r) for r in outcome_counts(spark, outcomes).collect()] == [
        ("t", None, None, None, None, None), ("u", 1, 0, 0, 1, 1)]


def test_refresh_copies_no_stored_rows_into_memory(spark, scratch, monkeypatch):
    landing, kept = os.path.join(scratch, "landing"), []
    land_lines(_lines(spark, WAVE1, 1), landing)
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self.columns) or persist(self, *level))
    run = refresh_feed(spark, SPEC, landing, scratch)
    assert run.silver().count() > 0 and not kept
