"""Plan shape: built-in expressions only on the ingest path, partial
aggregation before the one shuffle of the latest-row merge."""

from pyspark.sql import functions as F

from driftflow.operators.cdc import latest_by_key
from driftflow.operators.compute import with_computed
from driftflow.operators.ingest import parse_with_rescue
from driftflow.plans.spec import base_struct, load_specs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_has_no_python_evaluation(spark, sf_small):
    spec = load_specs(spark, f"{sf_small}/feed_specs.parquet")["tbl_1"]
    raw = parse_with_rescue(spark.read.parquet(f"{sf_small}/customer_feed.parquet"),
                            base_struct(spec.base_schema))
    plan = _plan(raw)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_latest_by_key_aggregates_before_one_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("seq"),
                                  (F.col("id") * 2).alias("v"))
    plan = _plan(latest_by_key(df, ["k"], [F.col("seq")]))
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan


def test_computed_columns_are_evaluated_outside_the_generator(spark):
    df = with_computed(spark.range(3), n=F.sha2(F.col("id").cast("string"), 256))
    generators = [line for line in _plan(df.where("n > 'a'")).splitlines() if "Generate inline" in line]
    assert len(generators) == 1 and "sha2" not in generators[0]
    assert df.columns == ["id", "n"]
