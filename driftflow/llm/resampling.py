"""Choice of documents that resemble a target text collection, by importance resampling.

Word n-grams fall into hashed buckets. A bucket's gain is the logarithm of how much
more common it is in the target than in the documents; a document's weight is the mean
gain of its n-grams. Adding Gumbel noise to the weights and taking the highest sums
draws documents without replacement, likelier ones first.

Each batch interns its n-grams in an open-addressed NumPy table, so that a distinct
n-gram is hashed into its bucket once and every occurrence looks its gain up by slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftflow.llm.common import stored, table
from driftflow.llm.words import word_slices

BUCKETS = 10_000


class GramTable:
    """Distinct n-grams of a batch: ``bucket`` and ``count`` per slot, and the ``slot`` of every occurrence.

    A slot is found from the n-gram's 64-bit hash; on a clash the next one is tried. N-grams are the same only
    if their bytes are, whatever their hashes.
    """

    def __init__(self, grams: list[bytes], buckets: int = BUCKETS,
                 key: Callable[[bytes], int] = xxhash.xxh64_intdigest) -> None:
        size = 1 << (2 * len(grams)).bit_length()
        keys = np.fromiter(map(key, grams), np.uint64, len(grams))
        names = np.empty(len(grams), dtype=object)
        names[:] = grams
        self.slot = (keys & np.uint64(size - 1)).astype(np.int64)
        holder = np.full(size, -1)
        waiting = np.arange(len(grams))
        while len(waiting):  # equal n-grams try the same slots at the same time
            at = self.slot[waiting]
            free = holder[at] < 0
            holder[at[free]] = waiting[free]
            other = keys[holder[at]] != keys[waiting]
            alike = np.flatnonzero(~other)
            other[alike] = names[holder[at[alike]]] != names[waiting[alike]]
            waiting = waiting[other]
            self.slot[waiting] = (self.slot[waiting] + 1) & (size - 1)
        taken = np.flatnonzero(holder >= 0)
        self.count = np.bincount(self.slot, minlength=size)
        self.bucket = np.zeros(size, dtype=np.int64)
        self.bucket[taken] = [zlib.crc32(name) % buckets for name in names[holder[taken]]]


def grams_of(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` words, joined by single spaces."""
    return words + [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]


def _tables(texts: pd.Series, longest: int, buckets: int) -> Iterator[tuple[list[list[bytes]], np.ndarray, GramTable]]:
    """(words per text, n-grams per text, table of the n-grams) for a range of texts at a time."""
    for _, _, words in word_slices(texts.tolist()):
        grams = words if longest == 1 else [grams_of(own, longest) for own in words]
        sizes = np.array([len(own) for own in grams])
        yield words, sizes, GramTable(list(chain.from_iterable(grams)), buckets)


def _bytes(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for *_, grams in _tables(batch["text"], longest, buckets):
                total += np.bincount(grams.bucket, grams.count, minlength=buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    found = texts.select(_bytes(text).alias("text")).mapInPandas(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for row in found.collect():  # one row per bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of every bucket's share in the target to that in the source, one count added."""
    wanted, given = target.astype(np.float64), source.astype(np.float64)
    size = len(target)
    ratio = (wanted + 1) * (given.sum() + size) / ((given + 1) * (wanted.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text", longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; null texts and those without words weigh 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for words, sizes, grams in _tables(texts, longest, len(shared.value)):
                own = shared.value[grams.bucket][grams.slot]
                ends = np.concatenate([[0], np.cumsum(own)])[np.concatenate([[0], np.cumsum(sizes)])]
                yield pd.DataFrame({"n_words": [len(w) for w in words], "n_features": sizes,
                                    "weight": np.diff(ends) // np.maximum(sizes, 1)})

    return docs.select(doc_id, run.asNondeterministic()(_bytes(text)).alias("__own")).select(doc_id, "__own.*")


def gumbel(doc_id: str, seed: int) -> Column:
    """Thousandths of Gumbel noise, the same for the same id and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null for those not drawn.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are drawn, rounded down: those with
    the highest scores, ties to the smaller id. A null id has no score and is never drawn. Rows with equal ids are
    documents of their own that share one noise.

    Scores are whole thousandths of a logarithm, so there are few different ones at any input size. Ranks
    come from the number of documents per score, and only equal scores are sorted together.
    """
    gains = bucket_gains(bucket_counts(target, text, longest, buckets), bucket_counts(docs, text, longest, buckets))
    scored = stored(weigh(docs, gains, doc_id, text, longest).withColumn("score", F.col("weight") + gumbel(doc_id, seed)),
                    "scored")
    taking_part = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    sizes = stored(scored.where(taking_part).groupBy("score").agg(F.count("*").alias("n")), "sizes")
    drawn = percent * (sizes.agg(F.sum("n")).first()[0] or 0) // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = sizes.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("__above")).where(F.col("__above") < drawn)
    joined = scored.join(F.broadcast(above), "score", "left")
    chosen = taking_part & F.col("__above").isNotNull()
    rank = F.col("__above") + F.row_number().over(Window.partitionBy("score").orderBy(doc_id))
    first = joined.where(chosen).withColumn("rank", rank)
    first = first.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = joined.where(~chosen).withColumn("rank", F.lit(None).cast("long"))
    return first.unionByName(rest).select(doc_id, "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn to resemble the texts of ``benchmark``."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), seed=2024)
