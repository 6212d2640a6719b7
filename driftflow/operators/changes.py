"""Change lines: the top-level change fields of landed customer lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from driftflow.functions.times import parse_timestamp
from driftflow.operators.compute import with_computed
from driftflow.operators.ingest import classify_lines, scalar_text

ARRIVAL = ["landed_at", "file_path", "line_no"]


def change_fields(lines: DataFrame, key: str = "customer_id",
                  sequence: str = "operation_date", operation: str = "operation") -> DataFrame:
    """Adds ``kind``, the key, operation and sequence texts, ``seq`` (parsed
    month-first time) and ``applicable`` (one JSON object with a key and a
    parseable sequence). Member values are read as text when they are scalars."""
    c = classify_lines(lines)
    m = F.col("_members")
    c = with_computed(c.select(*lines.columns, "kind", "_members"),
                      **{key: scalar_text(m, key), operation: scalar_text(m, operation),
                         sequence: scalar_text(m, sequence)})
    c = with_computed(c, seq=parse_timestamp(F.col(sequence)))
    return c.withColumn("applicable", (F.col("kind") == "object") & F.col(key).isNotNull()
                        & F.col("seq").isNotNull())


def applicable_changes(lines: DataFrame, **kw) -> DataFrame:
    return change_fields(lines, **kw).where(F.col("applicable"))


def drop_copies(lines: DataFrame) -> DataFrame:
    """Rows equal in (file_path, line_no) are copies of one delivered line."""
    return lines.dropDuplicates(["file_path", "line_no"])


def prefix_max_before(df: DataFrame, keys: list[str], order: list[str], value: str,
                      out: str, split: Column) -> DataFrame:
    """``out`` = max of ``value`` over rows of the same key strictly earlier in
    ``order``. Scanned per (key, split bucket) with a carry of earlier
    buckets' maxima, so a hot key is spread over many tasks; ``split`` must
    be non-decreasing in ``order``."""
    staged = df.withColumn("_split", split)
    inner = Window.partitionBy(*keys, "_split").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    staged = staged.withColumn("_local", F.max(value).over(inner))
    per_bucket = staged.groupBy(*keys, "_split").agg(F.max(value).alias("_bucket_max"))
    across = Window.partitionBy(*keys).orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_split", F.max("_bucket_max").over(across).alias("_carry"))
    joined = staged.join(carry, on=[*keys, "_split"], how="left")
    return joined.withColumn(out, F.greatest(F.col("_local"), F.col("_carry"))) \
        .drop("_split", "_local", "_carry")
