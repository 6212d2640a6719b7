"""Keyed target tables maintained by micro-batches on plain Parquet.

Rows are hash-bucketed by key into ``_bucket`` partitions. A micro-batch
reads only the buckets its keys fall into, merges, and writes them to a new
folder. A small list of each bucket's current folder is switched last, so a run
stopped at any point leaves the earlier state whole. Histories are also bucketed by time, so that a
late change to a key with a long history rewrites only the part around it. Merges are idempotent: a
replayed micro-batch changes nothing. Folders that no bucket uses any more stay
until the table's owner removes them.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType

from driftflow import fs
from driftflow.operators.cdc import END, START, latest_by_key, next_in_key, versions_of_changes

BUCKET = "_bucket"
BATCH = "_batch"
SEQ = "_seq"
ARRIVAL = ["_landed_at", "_file_path", "_line_no"]
HIDDEN = [SEQ, *ARRIVAL, BUCKET]


BUCKET_BYTES = 128 * 1024 * 1024
MIN_BUCKETS = 8
#: Most buckets that the history of one key is dealt into, by time.
MOST_PERIODS = 16


def choose_buckets(size: int) -> int:
    """Bucket count for a keyed target: about ``BUCKET_BYTES`` per bucket, a
    power of two and ``MIN_BUCKETS`` at least."""
    wanted = max(1, -(-size // BUCKET_BYTES))
    count = MIN_BUCKETS
    while count < wanted:
        count *= 2
    return count


def buckets_for(spark: SparkSession, input_paths: list[str]) -> int:
    """Bucket count of a new target, from the size of what it is built from."""
    return choose_buckets(sum(fs.size_bytes(spark, p) for p in input_paths))


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def as_changes(df: DataFrame, seq: Column,
               arrival: tuple[str, str, str] | None = ("landed_at", "file_path", "line_no"),
               drop: list[str] | None = None) -> DataFrame:
    """Shape rows as changes: payload columns plus sequence and arrival.
    ``arrival=None`` marks prior rows, which lose every tie to landed lines."""
    drop = set(drop or [])
    payload = [c for c in df.columns if c not in drop]
    if arrival is None:
        arr = [F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("string"),
               F.lit(None).cast("int")]
    else:
        arr = [F.col(arrival[0]).cast("timestamp_ntz"), F.col(arrival[1]).cast("string"),
               F.col(arrival[2]).cast("int")]
    return df.select(*[F.col(c) for c in payload], seq.alias(SEQ),
                     *[a.alias(n) for a, n in zip(arr, ARRIVAL)])


def _write_buckets(df: DataFrame, path: str, spread_by: Column | None = None) -> None:
    """Write ``df`` by bucket to a new folder.

    Rows are routed so each bucket is written by one task (one file per
    bucket rather than per task). ``spread_by`` splits a bucket further - for
    histories, where one hot key may hold a large share of all rows - so that
    such a bucket is written by several tasks, one file each.
    """
    routed = df.repartition(BUCKET) if spread_by is None else df.repartition(BUCKET, spread_by)
    routed.write.partitionBy(BUCKET).parquet(path)


def _by_day(col: str) -> Column:
    return F.date_trunc("day", F.col(col).cast("timestamp_ntz"))


def _order() -> list[Column]:
    return [F.col(SEQ), *[F.col(c) for c in ARRIVAL]]


class Listing(NamedTuple):
    """How many buckets a table has, its schema, and folder and bytes of each bucket."""

    count: int
    schema: StructType | None
    held: dict[int, tuple[str, int]]


class _BucketedTable:
    """``buckets`` is the layout of a new table; an existing one has its own."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int = MIN_BUCKETS):
        self.spark, self.path, self.keys, self.first_buckets = spark, path, keys, buckets
        self.current = f"{path}/_current"

    def _listed(self) -> Listing:
        """The table's list: one small file, read at once however many buckets there are."""
        text = fs.read_text(self.spark, self.current)
        if not text:
            return Listing(self.first_buckets, None, {})
        count, schema, *rows = text.split("\n")
        held = (row.split(" ") for row in rows)
        return Listing(int(count), StructType.fromJson(json.loads(schema)), {int(b): (folder, int(size)) for b, folder, size in held})

    def bucket_count(self) -> int:
        return self._listed().count

    def exists(self) -> bool:
        return fs.exists(self.spark, self.current)

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of the buckets in ``only``."""
        listed = self._listed()
        held = {b: folder for b, (folder, _) in listed.held.items() if only is None or b in set(only)}
        if not held:
            return self.spark.createDataFrame([], listed.schema)
        # With the schema of the last write, which has all columns, no file needs to be opened for planning.
        rows = (self.spark.read.schema(StructType(listed.schema.fields).add(BATCH, StringType())).option("basePath", self.path)
                .parquet(*sorted({f"{self.path}/{BATCH}={folder}" for folder in held.values()})))
        current = [f"{folder}/{bucket}" for bucket, folder in held.items()]
        return rows.where(F.concat_ws("/", BATCH, BUCKET).isin(current)).drop(BATCH)

    def replace(self, touched: list[int], rows: DataFrame, spread_by: Column | None = None) -> None:
        """Make ``rows`` the whole content of the touched buckets; those without rows become empty."""
        listed, gone = self._listed(), set(touched)
        self._switch({b: held for b, held in listed.held.items() if b not in gone}, touched, rows, listed.count, spread_by)

    def rewrite(self, rows: DataFrame, count: int, spread_by: Column | None = None) -> None:
        """Make ``rows`` the whole table, in ``count`` buckets."""
        self._switch({}, list(range(count)), self.placed(rows, count), count, spread_by)

    def _switch(self, kept: dict[int, tuple[str, int]], fresh: list[int], rows: DataFrame, count: int,
                spread_by: Column | None) -> None:
        folder = f"b{uuid.uuid4().hex}"
        written = f"{self.path}/{BATCH}={folder}"
        _write_buckets(rows, written, spread_by)
        # Keys are hashed, so buckets written together are about equally large. One without rows has no files.
        size = fs.size_bytes(self.spark, written)
        kept = kept | {bucket: (folder, size // len(fresh)) for bucket in fresh if size}
        fs.write_text(self.spark, self.current, "\n".join(
            [str(count), rows.schema.json(), *(f"{b} {f} {size}" for b, (f, size) in sorted(kept.items()))]))

    def placed(self, rows: DataFrame, count: int | None = None) -> DataFrame:
        return rows.withColumn(BUCKET, bucket_of(self.keys, count or self.bucket_count()))

    def outgrown(self, bucket_bytes: int = BUCKET_BYTES) -> int | None:
        """The bucket count that the table needs by now, if its buckets have become
        more than twice as large as they should be."""
        listed = self._listed()
        size, count = sum(size for _, size in listed.held.values()), listed.count
        if size <= 2 * count * bucket_bytes:
            return None
        while size > count * bucket_bytes:
            count *= 2
        return count

    def _touched(self, changes: DataFrame) -> tuple[list[int], DataFrame | None]:
        """The buckets to write anew and their rows. A new table is written whole, so changes need not be searched."""
        if not self.exists():
            return list(range(self.bucket_count())), None
        touched = [r[0] for r in changes.select(BUCKET).distinct().collect()]
        return touched, self.read(touched)


class Scd1Table(_BucketedTable):
    """Latest row per key; tombstones are ordinary rows."""

    def fit(self, bucket_bytes: int = BUCKET_BYTES) -> None:
        """Deal the rows into more buckets when the table has outgrown those it has."""
        count = self.outgrown(bucket_bytes)
        if count:
            self.rewrite(self.read(), count)

    def merge(self, changes: DataFrame) -> None:
        changes = self.placed(changes)
        touched, prior = self._touched(changes)
        if not touched and self.exists():
            return
        rows = changes if prior is None else prior.unionByName(changes, allowMissingColumns=True)
        self.replace(touched, latest_by_key(rows, self.keys, _order()))


class _TimedTable(_BucketedTable):
    """Buckets by key and by period of ``time``. Those that one key may fall into are neighbours, a group."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], time: str, buckets: int = MIN_BUCKETS):
        super().__init__(spark, path, keys, buckets)
        self.time = time

    @staticmethod
    def group_size(count: int) -> int:
        return max(1, min(MOST_PERIODS, count // 4))

    def period(self, rows: DataFrame) -> Column:
        kind = rows.schema[self.time].dataType.typeName()
        if kind.startswith("timestamp") or kind == "date":
            return _by_day(self.time)
        return F.floor(F.col(self.time) / F.lit(1024))

    def placed(self, rows: DataFrame, count: int | None = None) -> DataFrame:
        count = count or self.bucket_count()
        size = self.group_size(count)
        part = F.pmod(F.xxhash64(*self.keys, self.period(rows)), F.lit(size))
        return rows.withColumn(BUCKET, (bucket_of(self.keys, count // size) * size + part).cast("int"))

    def groups_of(self, buckets: list[int]) -> list[int]:
        """All buckets that keys of the given ones may fall into."""
        size = self.group_size(self.bucket_count())
        return [first * size + i for first in sorted({b // size for b in buckets}) for i in range(size)]


class Scd2Table:
    """Change log (one change per key and sequence) plus the history derived from it, in equal buckets.

    A change alters its own version and the end of the one before it. Only the buckets of these are
    written; of the others that their keys fall into, only keys and times are read.
    """

    def __init__(self, spark: SparkSession, log_path: str, history_path: str,
                 keys: list[str], delete_when: str | None, buckets: int = MIN_BUCKETS):
        self.log = _TimedTable(spark, log_path, keys, SEQ, buckets)
        self.history = _TimedTable(spark, history_path, keys, START, buckets)
        self.keys, self.delete_when = keys, delete_when

    def fit(self, bucket_bytes: int = BUCKET_BYTES) -> None:
        """Deal the rows into more buckets when the log has outgrown those it has. A
        history left behind by a stop in between is brought in line as well."""
        count = self.log.outgrown(bucket_bytes)
        if count:
            log = self.log.read()
            self.log.rewrite(log, count, self.log.period(log))
        if self.log.exists() and self.history.bucket_count() != self.log.bucket_count():
            versions = self._versions(self.log.read())
            self.history.rewrite(versions, self.log.bucket_count(), self.history.period(versions))

    def _versions(self, log: DataFrame) -> DataFrame:
        return versions_of_changes(log, self.keys, SEQ, self.delete_when)

    def _times(self, buckets: list[int]) -> DataFrame:
        return self.log.read(buckets).select(*self.keys, SEQ, BUCKET)

    def merge(self, changes: DataFrame) -> None:
        changes = self.log.placed(changes)
        touched, prior = self.log._touched(changes)
        if not touched and self.log.exists():
            return
        rows = changes if prior is None else prior.unionByName(changes, allowMissingColumns=True)
        self.log.replace(touched, latest_by_key(rows, [*self.keys, SEQ], [F.col(c) for c in ARRIVAL]),
                         self.log.period(rows))
        near = self.log.groups_of(touched)
        stale = set(touched)
        if len(stale) < len(near):
            changed = changes.select(*self.keys, F.col(SEQ).alias(END))
            before = next_in_key(self._times(near), self.keys, SEQ, END).join(changed, [*self.keys, END], "left_semi")
            stale |= {row[0] for row in before.select(BUCKET).distinct().collect()}
        log = self.log.read(sorted(stale))
        others = [b for b in near if b not in stale]
        if others:
            log = log.unionByName(self._times(others), allowMissingColumns=True)
        versions = self._versions(log).where(F.col(BUCKET).isin(sorted(stale)))
        self.history.replace(sorted(stale), versions, self.history.period(versions))

    def read(self) -> DataFrame:
        return self.history.read()


def read_target(spark: SparkSession, path: str) -> DataFrame:
    """Current rows of the keyed target at ``path``."""
    return _BucketedTable(spark, path, []).read()


def current_files(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Rows of the keyed target at ``path``, and ``folder/bucket`` of each bucket that has rows."""
    table = _BucketedTable(spark, path, [])
    return table.read(), [f"{folder}/{bucket}" for bucket, (folder, _) in sorted(table._listed().held.items())]
