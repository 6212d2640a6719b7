"""Applying change records to keyed tables.

* :func:`latest_by_key` (SCD1): the greatest ordering wins whole, NULLs
  included, whatever the arrival order. It is a ``max_by`` aggregate, so each
  map task first reduces its own rows per key (partial aggregation) and a hot
  key holding a third of all rows reaches the shuffle as one row per task.
* :func:`history_by_key` (SCD2): one version per non-delete change, valid
  ``[__start_at, __end_at)``; a delete closes the previous version and opens
  none. Neighbours are found per key *and* time bucket, so a hot key is
  spread over many tasks; only the small per-bucket minima cross buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

START, END = "__start_at", "__end_at"


def latest_by_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, all columns kept."""
    rest = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order))
    return (df.groupBy(*keys).agg(winner.alias("_winner"))
            .select(*keys, "_winner.*").select(*df.columns))


def is_delete(condition: str | None) -> Column:
    """The delete condition as a column; NULL results (e.g. NULL operation) are not deletes."""
    if not condition:
        return F.lit(False)
    return F.coalesce(F.expr(condition), F.lit(False))


def live_rows(df: DataFrame, delete_when: str | None) -> DataFrame:
    """Hide rows whose (latest) change meets the delete condition."""
    return df.where(~is_delete(delete_when))


def _default_split(df: DataFrame, seq: str) -> Column:
    dtype = df.schema[seq].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return F.date_trunc("hour", F.col(seq))
    return F.floor(F.col(seq) / F.lit(1024))


def next_in_key(df: DataFrame, keys: list[str], seq: str, out: str,
                split: Column | None = None) -> DataFrame:
    """Add ``out`` = the least greater ``seq`` of the same key (NULL for the last).

    Rows are windowed per (key, bucket of ``seq``); the first ``seq`` of the
    next non-empty bucket fills in at bucket ends. Assumes ``seq`` is unique
    per key.
    """
    split = _default_split(df, seq) if split is None else split
    staged = df.withColumn("_split", split)
    inner = Window.partitionBy(*keys, "_split").orderBy(F.col(seq))
    staged = staged.withColumn("_next", F.lead(F.col(seq)).over(inner))
    firsts = staged.groupBy(*keys, "_split").agg(F.min(seq).alias("_first"))
    across = Window.partitionBy(*keys).orderBy("_split")
    firsts = firsts.select(*keys, "_split",
                           F.lead("_first").over(across).alias("_next_bucket_first"))
    joined = staged.join(firsts, on=[*keys, "_split"], how="left")
    return (joined.withColumn(out, F.coalesce(F.col("_next"), F.col("_next_bucket_first")))
            .drop("_split", "_next", "_next_bucket_first"))


def history_by_key(df: DataFrame, keys: list[str], seq: str, tie_break: list[Column],
                   delete_when: str | None = None, split: Column | None = None) -> DataFrame:
    """SCD2 versions from change rows.

    Per key and ``seq`` one change is kept (greatest ``tie_break``). Each kept
    change that is not a delete opens ``[seq, next change's seq)``, open-ended
    (NULL) when it is the key's last change. Output: the change's columns
    except ``seq``, then ``__start_at`` and ``__end_at``.
    """
    return versions_of_changes(latest_by_key(df, [*keys, seq], tie_break), keys, seq, delete_when, split)


def versions_of_changes(changes: DataFrame, keys: list[str], seq: str, delete_when: str | None = None,
                        split: Column | None = None) -> DataFrame:
    """The versions of :func:`history_by_key` from changes that are already one per key and ``seq``."""
    versions = next_in_key(changes, keys, seq, END, split).where(~is_delete(delete_when))
    return versions.select(*[c for c in changes.columns if c != seq], F.col(seq).alias(START), F.col(END))


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions of an SCD2 table (``__end_at`` is NULL)."""
    return history.where(F.col(END).isNull())
