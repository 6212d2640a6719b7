"""Ranked lexical search over all documents, with exact scores.

A term's impact on a document grows with how often it occurs there and how rare it is
elsewhere; a document's score for an item is the sum of the impacts of the item's terms.
Impacts of a document fold into a sketch: terms are hashed to coordinates, and each
coordinate keeps the largest impact. Looking an item's terms up in the sketches of many
documents gives upper bounds of their scores at once. Exact scores are then computed from
the highest bound down, until no bound reaches the lowest score among the best so far.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from driftflow.llm.common import stored, table
from driftflow.llm.words import plain_words, word_slices

#: Coordinates of a sketch, documents whose sketches are held at once, and documents scored exactly at once.
WIDTH = 2048
HELD = 2000
STEP = 64
#: Bytes of item texts answered in one pass over the documents.
BLOCK = 4_000_000


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[Row]]:
    """Items with their terms' bytes, in blocks of bounded size; the driver holds one block at a time."""
    block, size = [], 0
    for row in items.select(F.col(item_id).alias("item"), F.coalesce(text, F.lit("")).alias("text")).distinct().toLocalIterator():
        block.append(row)
        size += len(row["text"]) + 100
        if size > BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """``doc, size, terms, times`` of documents with words: their number, and which ``vocabulary`` terms occur how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("size long, terms array<int>, times array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for texts in batches:
            for _, _, words in word_slices(texts.tolist()):
                sizes = np.array([len(own) for own in words])
                terms = np.fromiter(map(number, chain.from_iterable(words), repeat(-1)), np.int64, sizes.sum())
                doc = np.repeat(np.arange(len(words)), sizes)[terms >= 0]
                pairs, times = np.unique(doc << 32 | terms[terms >= 0], return_counts=True)
                cuts = np.searchsorted(pairs >> 32, np.arange(1, len(words)))
                yield pd.DataFrame({"size": sizes,
                                    "terms": pd.Series(np.split((pairs & 0xFFFFFFFF).astype(np.int32), cuts), dtype=object),
                                    "times": pd.Series(np.split(times.astype(np.int32), cuts), dtype=object)})

    own = count.asNondeterministic()(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    return docs.select(F.col(doc_id).alias("doc"), own.alias("__own")).select("doc", "__own.*").where("size > 0")


class Best:
    """The ``most`` best documents of one item so far."""

    def __init__(self, most: int) -> None:
        self.most = most
        self.scores = np.zeros(0, dtype=np.int64)
        self.docs = np.zeros(0, dtype=object)

    @property
    def least(self) -> int:
        """The lowest score that can still enter; equal scores can, by a smaller id."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        order = np.argsort(docs, kind="stable")
        order = order[np.argsort(-scores[order], kind="stable")][:self.most]
        self.scores, self.docs = scores[order], docs[order]


class Scorer:
    """Scores documents for a block of items, given the weight of each term."""

    def __init__(self, terms: list[bytes], items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray,
                 documents: int, words: int) -> None:
        self.coordinate = np.array([zlib.crc32(term) % WIDTH for term in terms], dtype=np.int64)
        self.items, self.weights, self.documents, self.words = items, weights, documents, words

    def impacts(self, sizes: np.ndarray, doc: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        length = 100 - 25 + 25 * sizes * self.documents // self.words
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))

    def search(self, rows: pd.DataFrame, best: list[Best]) -> None:
        """Let documents enter the lists of the items that they suit."""
        counts = np.array([len(own) for own in rows["terms"]])
        doc = np.repeat(np.arange(len(rows)), counts)
        terms = np.concatenate(rows["terms"].tolist()).astype(np.int64)
        impacts = self.impacts(rows["size"].to_numpy(), doc, terms, np.concatenate(rows["times"].tolist()).astype(np.int64))
        sketch = np.zeros((WIDTH, len(rows)), dtype=np.int64)
        np.maximum.at(sketch, (self.coordinate[terms], doc), impacts)
        pairs = np.append(doc << 32 | terms, np.iinfo(np.int64).max)
        impacts = np.append(impacts, 0)
        ids = rows["doc"].to_numpy(dtype=object)
        for (own, repeats), top in zip(self.items, best):
            bounds = repeats @ sketch[self.coordinate[own]]
            likely = np.flatnonzero(bounds >= top.least)
            likely = likely[np.argsort(-bounds[likely], kind="stable")]
            for start in range(0, len(likely), STEP):
                some = likely[start:start + STEP]
                some = some[bounds[some] >= top.least]
                if not len(some):
                    break
                wanted = some[:, None] << 32 | own
                at = np.searchsorted(pairs, wanted)
                scores = np.where(pairs[at] == wanted, impacts[at], 0) @ repeats
                enter = scores >= top.least
                if enter.any():
                    top.add(scores[enter], ids[some[enter]])


def _search_block(docs: DataFrame, block: list[Row], item_kind: str, most: int, doc_id: str, text: str) -> DataFrame:
    counts = [Counter(plain_words(row["text"].encode())) for row in block]
    terms = sorted(set(chain.from_iterable(counts)))
    vocabulary = {term: number for number, term in enumerate(terms)}
    found = stored(term_counts(docs, vocabulary, doc_id, text), "terms")
    total = found.agg(F.count("*").alias("documents"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    holders = np.zeros(len(terms))
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * total["documents"] + 2) / (2 * holders + 1))).astype(np.int64)
    items = [(np.array([vocabulary[term] for term in own], dtype=np.int64), np.array(list(own.values()), dtype=np.int64))
             for own in counts]
    shared = docs.sparkSession.sparkContext.broadcast(
        ([row["item"] for row in block], Scorer(terms, items, weights, total["documents"], total["words"])))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, scorer = shared.value
        best = [Best(most) for _ in names]
        for batch in batches:
            for start in range(0, len(batch), HELD):
                scorer.search(batch.iloc[start:start + HELD], best)
        for name, top in zip(names, best):
            if len(top.docs):
                yield pd.DataFrame({"item": [name] * len(top.docs), "doc": top.docs, "score": top.scores})

    kind = found.schema["doc"].dataType.simpleString()
    return found.where("doc is not null and size(terms) > 0").mapInPandas(run, f"item {item_kind}, doc {kind}, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 20, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` highest-scoring documents of every item, ranked from 1.

    Equal scores rank by document id. Documents that share no term with an item are not listed, so an item can
    have fewer rows or none. Null texts have no terms, and documents without id are counted but not listed. Rows with
    equal document ids are documents of their own. Equal items are answered once; items with one id but different
    texts share one list. Every document is compared with every item, in blocks of items.
    """
    item_kind = items.schema[item_id].dataType.simpleString()
    kind = docs.schema[doc_id].dataType.simpleString()
    parts = [_search_block(docs, block, item_kind, most, doc_id, text) for block in item_blocks(items, item_id, item_text)]
    empty = docs.sparkSession.createDataFrame([], f"item {item_kind}, doc {kind}, score long")
    found = reduce(DataFrame.unionByName, parts, empty)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(F.col("item").alias(item_id), "rank", F.col("doc").alias(doc_id), "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that suit each item of ``benchmark`` best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


#: What ``documents_for_benchmark`` returns.
DOCUMENTS_FOR_BENCHMARK_SQL = r"""
WITH words AS (
    SELECT 'document' AS side, doc_id AS id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+')) AS term
    FROM documents
    UNION ALL
    SELECT 'item', item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'))
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), sizes AS (SELECT id, count(*) AS n FROM words WHERE side = 'document' GROUP BY id),
total AS (SELECT count(*) AS documents, sum(n)::BIGINT AS words FROM sizes),
times AS (SELECT id, term, count(*) AS tf FROM words WHERE side = 'document' GROUP BY id, term),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w
            FROM times, total GROUP BY term),
scores AS (
    SELECT i.id AS item_id, t.id AS doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * documents) // words))))::BIGINT AS score
    FROM words i JOIN times t USING (term) JOIN weights USING (term) JOIN sizes s ON s.id = t.id, total
    WHERE i.side = 'item' GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
