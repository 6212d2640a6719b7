"""Customer jobs on feeds without lines, and on feeds that land outside their own path."""

import pytest
from pyspark.sql import functions as F

from driftflow.plans import customer, state


@pytest.fixture
def landed(spark, sf_small, scratch):
    """A folder like the given one whose landed lines are replaced."""
    def put(lines):
        lines.write.parquet(f"{scratch}/customer_feed.parquet")
        for name in ("feed_specs", "payment_feed", "customer_state"):
            spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return put


def lines_of(spark, folder):
    return spark.read.parquet(f"{folder}/customer_feed.parquet")


def test_lines_belong_to_the_feed_that_they_name(spark, sf_small, landed):
    lines = lines_of(spark, sf_small)
    folder = landed(lines.withColumn("file_path", F.concat(F.lit("/elsewhere"), "file_path")))
    counts = lambda rows: {r["feed"]: r["count"] for r in rows.groupBy("feed").count().collect()}
    assert counts(customer.raw_customer_ingest(spark, folder)) == counts(lines)


def test_parquet_round_trip_is_checked(spark, sf_small):
    given = spark.read.parquet(f"{sf_small}/customer.parquet")
    back = state.shared_customer_json_roundtrip(spark, sf_small)
    assert back.count() == given.count() and back.columns == given.columns
