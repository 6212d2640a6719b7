import itertools
from datetime import datetime

from pyspark.sql import functions as F

from driftflow.operators.cdc import history_by_key, latest_by_key, live_rows

def _order():
    return [F.col("seq"), F.col("arrival")]


def _changes(spark, changes):
    rows = [("k", seq, value, "DELETE" if value == "DELETE" else "UPDATE", i)
            for i, (seq, value) in enumerate(changes)]
    return spark.createDataFrame(rows, "key string, seq int, value string, op string, arrival int")


CASES = [
    ([(1, "a"), (2, "b")], "b", "b", [("a", 1, 2), ("b", 2, None)]),
    ([(2, "b"), (1, "a")], "b", "b", [("a", 1, 2), ("b", 2, None)]),
    ([(1, "a"), (1, "a")], "a", "a", [("a", 1, None)]),
    ([(1, "a"), (2, None)], None, None, [("a", 1, 2), (None, 2, None)]),
    ([(1, "a"), (3, "DELETE"), (2, "b")], "DELETE", "<none>", [("a", 1, 2), ("b", 2, 3)]),
    ([(1, "a"), (2, "DELETE"), (3, "c")], "c", "c", [("a", 1, 2), ("c", 3, None)]),
]


def test_change_application_table(spark):
    for changes, scd1, live, scd2 in CASES:
        df = _changes(spark, changes)
        latest = latest_by_key(df, ["key"], _order()).first()
        assert latest.value == scd1, changes
        alive = live_rows(latest_by_key(df, ["key"], _order()), "op = 'DELETE'").collect()
        assert (alive[0].value if alive else "<none>") == live, changes
        hist = history_by_key(df, ["key"], "seq", [F.col("arrival")], "op = 'DELETE'")
        got = sorted(((r.value, r["__start_at"], r["__end_at"]) for r in hist.collect()),
                     key=lambda t: t[1])
        assert got == sorted(scd2, key=lambda t: t[1]), changes


def test_any_arrival_order_gives_the_same_state(spark):
    changes = [(1, "a"), (4, "d"), (2, "b"), (3, "c"), (4, "d2")]
    results = set()
    for perm in itertools.permutations(changes):
        rows = [("k", s, v, "UPDATE", 0) for s, v in perm]
        df = spark.createDataFrame(rows, "key string, seq int, value string, op string, arrival int")
        results.add(latest_by_key(df, ["key"], [F.col("seq"), F.col("value")]).first().value)
        if len(results) > 1:
            break
    assert results == {"d2"}


def test_history_splits_hot_key_across_buckets(spark):
    base = datetime(2026, 1, 1)
    rows = [("hot", datetime(2026, 1, 1 + d, h), f"v{d}-{h}", "UPDATE", 0)
            for d in range(5) for h in range(0, 24, 6)]
    df = spark.createDataFrame(rows, "key string, seq timestamp_ntz, value string, op string, arrival int")
    hist = history_by_key(df, ["key"], "seq", [F.col("arrival")]).orderBy("__start_at").collect()
    starts = [r["__start_at"] for r in hist]
    assert starts[0] == base and len(hist) == 20
    assert [r["__end_at"] for r in hist[:-1]] == starts[1:] and hist[-1]["__end_at"] is None
