"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are scaled to unit length, where the nearest by distance have the
largest cosine. Each hash table cuts a few random projections into cells. A
query visits its own bucket and then the buckets in whose direction it lies
closest to a cell's border, in the order in which they are likeliest to hold a
near vector. The candidates of all tables are merged and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftflow.llm.common import stored, table


@dataclass(frozen=True)
class Index:
    """Random projections of ``tables`` hash tables with ``functions`` each; cells are ``width`` wide."""

    dimension: int
    tables: int = 12
    functions: int = 6
    width: float = 1.5
    probes: int = 50
    seed: int = 7

    def projections(self) -> tuple[np.ndarray, np.ndarray]:
        random = np.random.default_rng(self.seed)
        return (random.standard_normal((self.dimension, self.tables * self.functions)),
                random.uniform(0, self.width, self.tables * self.functions))

    def cells(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(cell numbers, distances to the cells' lower borders) per vector, table and function."""
        directions, shift = self.projections()
        place = (unit @ directions + shift) / self.width
        cell = np.floor(place)
        shape = (len(unit), self.tables, self.functions)
        return cell.astype(np.int64).reshape(shape), ((place - cell) * self.width).reshape(shape)


def _key(cells: np.ndarray) -> np.ndarray:
    key = np.zeros(cells.shape[:-1], dtype=np.int64)
    for i in range(cells.shape[-1]):
        key = key * 1_000_003 + cells[..., i] + 500_000
    return key


def _unit(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    raw = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    return raw, raw / np.linalg.norm(raw, axis=1, keepdims=True)


def probes(index: Index, unit: np.ndarray) -> np.ndarray:
    """Keys of the buckets each query visits in each table, likeliest first.

    A step over a border costs the squared distance to it, the logarithm of how unlikely a near
    vector lies behind it; a bucket costs the sum of its steps.
    """
    cell, low = index.cells(unit)
    steps = np.array(list(product((-1, 0, 1), repeat=index.functions)))
    cost = np.stack([low, np.zeros_like(low), index.width - low], axis=-1) ** 2
    total = sum(cost[:, :, i, :][:, :, steps[:, i] + 1] for i in range(index.functions))
    order = np.argsort(total, axis=2, kind="stable")[:, :, :index.probes]
    return _key(cell[:, :, None, :] + steps[order])


def candidates(index: Index, wanted: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Which of the vectors ``unit`` (columns) share a visited bucket with each query (rows)."""
    keys = _key(index.cells(unit)[0])
    found = np.zeros((len(wanted), len(unit)), dtype=bool)
    for i in range(index.tables):
        buckets, inside = np.unique(keys[:, i], return_inverse=True)
        place = np.minimum(np.searchsorted(buckets, wanted[:, i]), len(buckets) - 1)
        visited = np.zeros((len(wanted), len(buckets)), dtype=bool)
        row, column = np.nonzero(buckets[place] == wanted[:, i])
        visited[row, place[row, column]] = True
        found |= visited[:, inside]
    return found


def nearest(queries: DataFrame, vectors: DataFrame, neighbours: int = 5, vec_id: str = "vec_id",
            embedding: str = "embedding", index: Index | None = None, block: int = 5_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's nearest vectors by cosine, itself left out.

    Vectors stay where they are; every task hashes its own and probes them with one ``block`` of
    queries at a time, so neither side has to fit in memory and no bucket is gathered anywhere. Ties go to
    the smaller id. Null and zero vectors and those with a null or non-finite component, or of
    another length than most, take no part. A query that finds fewer than ``neighbours`` in the buckets
    it visits goes on to all buckets, so it has fewer only if there are no more vectors.
    """
    def usable(rows: DataFrame) -> DataFrame:
        number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
        return (rows.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("v"))
                .where(F.forall("v", number) & F.exists("v", lambda x: x != 0)))

    base, wanted = usable(vectors), usable(queries)
    common = base.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimension = common["n"] if common else 1
    index = index or Index(dimension)
    base, wanted = (rows.where(F.size("v") == dimension) for rows in (base, wanted))
    near = stored(_search(wanted, base, neighbours, index, block, everywhere=False), "near")
    enough = near.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= neighbours)
    few = stored(wanted.join(enough, "id", "left_anti"), "few")
    if few.isEmpty():
        return near
    kept = near.join(few.select(F.col("id").alias("query_id")), "query_id", "left_anti")
    return kept.select(near.columns).unionByName(_search(few, base, neighbours, index, block, everywhere=True))


def _search(wanted: DataFrame, base: DataFrame, neighbours: int, index: Index, block: int, everywhere: bool) -> DataFrame:
    """Ranked neighbours among the vectors of visited buckets or, ``everywhere``, among all."""
    blocks = max(1, -(-wanted.count() // block))
    context, found = base.sparkSession.sparkContext, None
    for number in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).collect()
        shared = context.broadcast((np.array([r["id"] for r in rows]), [r["v"] for r in rows]))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            ids, vectors_ = shared.value
            if not len(ids):
                return
            raw, unit = _unit(vectors_)
            keys = None if everywhere else probes(index, unit)
            for batch in batches:
                for low in range(0, len(batch), 4096):
                    part = batch.iloc[low:low + 4096]
                    yield _best(index, neighbours, ids, raw, unit, keys, part["id"].to_numpy(), part["v"].tolist())

        near = base.mapInPandas(search, "query_id long, vec_id long, score double")
        found = near if found is None else found.unionByName(near)
    order = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def _best(index: Index, neighbours: int, ids: np.ndarray, raw: np.ndarray, unit: np.ndarray, keys: np.ndarray | None,
          others: np.ndarray, vectors: list) -> pd.DataFrame:
    """The nearest candidates of each query among some vectors."""
    other_raw, other_unit = _unit(vectors)
    allowed = ids[:, None] != others
    if keys is not None:
        allowed &= candidates(index, keys, other_unit)
    # Rounded, so that equal vectors tie whatever the order of summation.
    score = np.where(allowed, np.round(unit @ other_unit.T, 12), -np.inf)
    cut = max(0, score.shape[1] - neighbours)
    least = np.partition(score, cut, axis=1)[:, cut]
    query, other = np.nonzero((score >= least[:, None]) & allowed)
    order = np.lexsort((others[other], -score[query, other], query))
    query, other = query[order], other[order]
    nth = np.arange(len(query)) - np.searchsorted(query, query)
    query, other = query[nth < neighbours], other[nth < neighbours]
    a, b = raw[query], other_raw[other]
    exact = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    return pd.DataFrame({"query_id": ids[query], "vec_id": others[other], "score": exact})


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors)
