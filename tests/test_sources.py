import json
import os

from pyspark.sql import functions as F

from driftflow.operators.ingest import parse_with_rescue
from driftflow.plans.spec import base_struct
from driftflow.sources.landing import json_folder_lines, land_lines, read_landed_lines, tasks_to_parse


def test_json_lines_folder_becomes_landed_lines(spark, scratch):
    # Two made-up landing files written by a producer.
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as out:
        out.write(json.dumps({"k": "S1", "n": 1}) + "\n" + "{broken\n")
    with open(os.path.join(folder, "b.json"), "w") as out:
        out.write(json.dumps({"k": "S2", "extra": "x"}) + "\n")
    lines = json_folder_lines(spark, folder)
    rows = sorted((os.path.basename(r.file_path), r.value) for r in lines.collect())
    assert rows == [("a.json", '{"k": "S1", "n": 1}'), ("a.json", "{broken"), ("b.json", '{"k": "S2", "extra": "x"}')]
    raw = parse_with_rescue(lines, base_struct("k STRING, n BIGINT")).collect()
    assert sum(r._corrupt_record is not None for r in raw) == 1
    assert {r.k: r._rescued_data for r in raw if r.k} == {"S1": None, "S2": '{"extra":"x"}'}


def test_landed_lines_select_one_feed(spark, sf_small):
    lines = read_landed_lines(spark, f"{sf_small}/customer_feed.parquet",
                              "/landing/customers/tbl_2/", "tbl_2")
    assert lines.where(F.col("feed") != "tbl_2").count() == 0
    assert lines.count() == spark.read.parquet(f"{sf_small}/customer_feed.parquet").where(
        F.col("feed") == "tbl_2").count()


def test_lines_of_one_partition_land_in_equal_files(spark, scratch):
    lines = spark.range(0, 8000, 1, 2).where("id < 4000").selectExpr("cast(id as string) as value")
    land_lines(lines, f"{scratch}/landing")
    files = spark.read.parquet(f"{scratch}/landing").groupBy("_metadata.file_path").count().collect()
    assert len(files) >= 4 and max(f["count"] for f in files) <= 1100


def test_a_few_splits_per_core_are_parsed_by_more_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [tasks_to_parse(spark.range(0, 1000, 1, n)) for n in (1, cores, 2 * cores, 4 * cores)] == [
        cores, 4 * cores, 4 * cores, None]
