"""Histories that grow by batches equal those computed at once (made-up changes)."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from driftflow.operators.cdc import END, START, history_by_key
from driftflow.streaming.state import ARRIVAL, BUCKET, SEQ, Scd1Table, Scd2Table, as_changes

SCHEMA = "id string, op string, value string, _seq {}, _landed_at timestamp_ntz, _file_path string, _line_no int"
START_DAY = datetime(2026, 1, 1)


def changes(spark, rows, kind="timestamp_ntz"):
    at = (lambda n: START_DAY + timedelta(hours=n)) if kind == "timestamp_ntz" else (lambda n: n * 300)
    return spark.createDataFrame([(key, op, f"v{i}", at(n), START_DAY + timedelta(seconds=i), "f", i)
                                  for i, (key, op, n) in rows], SCHEMA.format(kind))


def versions(history):
    return sorted(((r["id"], r["value"], r[START], r[END]) for r in history.collect()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("kind", ["timestamp_ntz", "long"])
def test_late_changes_give_the_history_of_all_changes(spark, scratch, kind):
    pick = random.Random(3)
    rows = list(enumerate((pick.choice(["hot", "hot", "a", "b", "c"]), pick.choice(["UPDATE", "UPDATE", "DELETE"]),
                           pick.randrange(24 * 40)) for _ in range(120)))
    table = Scd2Table(spark, f"{scratch}/log", f"{scratch}/history", ["id"], "op = 'DELETE'", 32)
    for low, high in [(0, 90), (90, 110), (110, 111), (111, 112), (112, 120), (112, 120)]:
        table.merge(changes(spark, rows[low:high], kind))
        whole = history_by_key(changes(spark, rows[:high], kind), ["id"], SEQ, [F.col(c) for c in ARRIVAL], "op = 'DELETE'")
        assert versions(table.read()) == versions(whole)


def test_a_late_change_rewrites_only_what_is_next_to_it(spark, scratch):
    table = Scd2Table(spark, f"{scratch}/log", f"{scratch}/history", ["id"], None, 64)
    table.merge(changes(spark, list(enumerate(("hot", "UPDATE", 24 * day) for day in range(100)))))
    log, history = table.log._listed().held, table.history._listed().held
    assert len(log) > 10
    table.merge(changes(spark, [(500, ("hot", "UPDATE", 24 * 50 + 1))]))
    moved = lambda before, after: sum(before.get(b) != held for b, held in after.items())
    assert moved(log, table.log._listed().held) == 1 and moved(history, table.history._listed().held) <= 2
    assert table.read().count() == 101
    table.fit(bucket_bytes=100)
    assert table.log.bucket_count() > 64 and table.read().count() == 101
    table.merge(changes(spark, [(501, ("hot", "UPDATE", 24 * 70 + 1))]))
    ends = {r[START]: r[END] for r in table.read().collect()}
    assert len(ends) == 102 and ends[START_DAY + timedelta(days=70)] == START_DAY + timedelta(days=70, hours=1)


def test_new_targets_are_written_without_searching_changes_for_buckets(spark, scratch, monkeypatch):
    searched = []
    frame = type(spark.range(1))
    distinct = frame.distinct
    monkeypatch.setattr(frame, "distinct", lambda self: searched.append(self.columns) or distinct(self))
    rows = [("a", 1, "x"), ("a", 2, "y"), ("b", 1, None), (None, 3, "z"), ("a", 2, "y")]
    given = as_changes(spark.createDataFrame(rows, "k string, at int, v string"), F.col("at"), arrival=None)
    latest = Scd1Table(spark, f"{scratch}/latest", ["k"])
    history = Scd2Table(spark, f"{scratch}/log", f"{scratch}/history", ["k"], None)
    empty = Scd1Table(spark, f"{scratch}/empty", ["k"])
    for table in (latest, history):
        table.merge(given)
    empty.merge(given.limit(0))
    assert not searched
    assert {(r.k, r.v) for r in latest.read().collect()} == {("a", "y"), ("b", None), (None, "z")}
    assert history.read().count() == 4 and empty.read().count() == 0
    for table in (latest, empty):
        table.merge(given.where("k = 'a'"))
    assert [BUCKET] in searched
    assert latest.read().count() == 3 and [r.v for r in empty.read().collect()] == ["y"]
