"""Refreshes from JSON folders, tables by name, and what a refresh changed (made-up rows)."""

import os

from pyspark.sql import functions as F

from driftflow.plans.customer import changes_with_profile_as_of, customer_scd2_history
from driftflow.plans.monitoring import dedup_change_log
from driftflow.plans.names import register_tables
from driftflow.plans.refresh import refresh_feed
from driftflow.plans.state import generate_land_refresh_loop, state_table
from driftflow.plans.streams import changed_rows
from driftflow.sources.landing import land_lines
from tests.test_pipeline import SPEC, _doc, _lines


def test_generated_batches_come_back_through_their_folder(spark, sf_small):
    before = state_table(spark, sf_small)
    after = generate_land_refresh_loop(spark, sf_small).cache()
    assert after.count() == before.count() + 200 == after.select("customer_id").distinct().count()
    changed = after.exceptAll(before.select(after.columns))
    assert changed.select("batch_id").distinct().count() == 2
    # The second batch may change customers that the first one added.
    assert changed.join(before, "customer_id", "left_anti").count() == 200


def test_names_follow_rebuilds_and_new_rows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for day, value in ((1, 5), (2, "five")):
        land_lines(_lines(spark, [_doc(f"S{day}", f"06-0{day}-2026 10:00:00", x=value)], day), landing)
        run = refresh_feed(spark, SPEC, landing, scratch)
        names = register_tables(run, "names_test")
        assert [spark.table(name).count() for name in names.values()] == [day, 1, day, day]
    assert run.bronze_version == 1
    assert {r.x for r in spark.table("names_test.silver_t").collect()} == {"5", "five"}


def test_versions_valid_at_each_change(spark, sf_small):
    found = changes_with_profile_as_of(spark, sf_small).cache()
    changes = dedup_change_log(spark, sf_small).where("feed = 'tbl_1'")
    versions = customer_scd2_history(spark, sf_small).select(F.col("customer_id").alias("k"), "__start_at", "__end_at")
    plain = changes.join(versions, F.expr(
        "customer_id = k and seq >= __start_at and (__end_at is null or seq < __end_at)"), "left")
    columns = ["file_path", "line_no", "version_start"]
    plain = plain.select("file_path", "line_no", F.col("__start_at").alias("version_start"))
    assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, plain.collect()))


def test_changed_rows_compare_leaf_by_leaf(spark):
    kind = "k string, s struct<a: int, b: string>, t string"
    before = spark.createDataFrame([("same", (1, None), None), ("null", None, "x"), ("new b", (1, "x"), "x")], kind)
    after = spark.createDataFrame(
        [("same", (1, None), None), ("null", (None, None), "x"), ("new b", (1, None), "X"), ("more", None, None)], kind)
    assert {r.k: r.changed_fields for r in changed_rows(before, after, "k").collect()} == {
        "new b": ["s.b", "t"], "more": None}
