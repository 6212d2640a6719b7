"""Helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftflow.session import run_folder

#: Characters of text that one numpy step works on; bounds a task's memory.
SLICE_CHARS = 1_000_000


#: ASCII signs that no word holds become spaces.
SIGNS = bytes(b if b > 127 or chr(b).isalnum() or b == 95 else 32 for b in range(256))
OTHER_SIGNS = re.compile(r"[^\w\x00-\x7f]+")


def normalise(text: str) -> str:
    """Lower-case words separated by single spaces: case and punctuation do not count."""
    text = text.lower()
    if not text.isascii():
        text = OTHER_SIGNS.sub(" ", text)
    return " ".join(text.encode().translate(SIGNS).decode().split())


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Session setting that removes a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str, release: bool = False) -> DataFrame:
    """``rows`` written to the shared work folder and read back: computed once, safe to lose executors.
    With ``release``, shuffle files of the computation do not stay on disk afterwards."""
    conf, path = rows.sparkSession.conf, run_folder(rows.sparkSession, name)
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, str(release or before == "true").lower())
    try:
        rows.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id's decimal text, modulo ``divisor``: a fixed split of the rows."""
    return F.crc32(F.col(column).cast("string")) % divisor


def bounded_sample(rows: DataFrame, column: str, size: int) -> DataFrame:
    """About ``size`` rows, or all if there are fewer, chosen by a hash of ``column``: the same each time."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(column), F.lit(1 << 20)) < share * (1 << 20))


def slices(texts: Sequence[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows with about ``limit`` characters each, one row at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def heaviest(values: DataFrame, weight: str, most: int) -> DataFrame:
    """Rows of the greatest weights (counts from 1 on), up to ``most``.

    A histogram of weights, sixteen steps to a doubling, gives the least weight that counts, so rows are never
    ranked in one place. All rows of a step are taken, or none."""
    step = F.floor(F.log2(F.col(weight)) * 16)
    taken, least = 0, None
    for row in values.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        taken += row["count"]
        if taken > most:
            break
        least = row["step"]
    return values.where(F.lit(False) if least is None else step >= least)


def join_skewed(rows: DataFrame, values: DataFrame, key: str, weight: str, spread: str,
                hot: int = 5000) -> DataFrame:
    """Left join of ``rows`` with one row of ``values`` per ``key``, however common a key is.

    The ``hot`` heaviest keys by ``weight`` (a count of rows) are broadcast, which bounds the
    broadcast at any input size. No other key can then hold more than 1/``hot`` of all rows,
    so those join by shuffle; rows already served are dealt out by ``spread`` meanwhile.
    """
    columns = [c for c in values.columns if c != key]
    top = values.orderBy(F.desc(weight), key).limit(hot)
    top = top.select(key, F.struct(*columns).alias("__top"))
    served = F.when(F.col("__top").isNull(), 0).otherwise(F.pmod(F.xxhash64(spread), F.lit(1 << 20)) + 1)
    rest = values.select(key, F.lit(0).cast("long").alias("__deal"), F.struct(*columns).alias("__rest"))
    joined = (rows.join(F.broadcast(top), key, "left").withColumn("__deal", served.cast("long"))
              .join(rest, [key, "__deal"], "left"))
    found = F.coalesce("__top", "__rest")
    return joined.select(*rows.columns, *[found[c].alias(c) for c in columns])
