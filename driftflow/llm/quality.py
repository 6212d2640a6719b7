"""Quality classifier: supervised subword embeddings.

Every word, pair of words and character n-gram is hashed to a learned vector. A
document is the average of its vectors; a softmax layer over it gives the
probability of good quality. Training is plain stochastic gradient descent in
numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftflow.llm.common import bounded_sample, id_remainder, slices, table

#: Hashed vectors, and the lengths of character n-grams in bytes.
BUCKETS = 1 << 16
GRAMS = (2, 3, 5)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _bucket(code: np.ndarray, kind: int) -> np.ndarray:
    code = (code ^ np.uint64(kind * 0x51ED2701)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((code ^ (code >> np.uint64(29))) * _STEP >> np.uint64(48)).astype(np.int32)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every n-gram, word and word pair.

    Whole texts count, in UTF-8; each ends with a mark, so that even an empty one has a feature.
    """
    raw = [b" " + text.encode() + b" \x03" for text in texts]
    sizes = np.array([len(r) for r in raw])
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    wide = data.astype(np.uint64) + np.uint64(1)
    rows, buckets, code = [], [], wide
    for n in range(2, max(GRAMS) + 1):
        code = code[:-1] * _STEP + wide[n - 1:]
        if n in GRAMS:
            inside = text[:len(code)] == text[n - 1:]
            rows.append(text[:len(code)][inside])
            buckets.append(_bucket(code[inside], n))
    # A word's hash is a difference of running sums, whatever its length.
    space = data <= 32
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edge[0::2], edge[1::2]
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _STEP)]))
    total = np.concatenate([[np.uint64(0)], np.cumsum(wide * power[:-1])])
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _BACK)]))
    word = (total[end] - total[start]) * back[start]
    pair = word[1:] - word[:-1]  # the same for every word that repeats itself
    near = text[start[1:]] == text[start[:-1]]
    return (np.concatenate([*rows, text[start], text[start[1:]][near]]),
            np.concatenate([*buckets, _bucket(word, 20), _bucket(pair[near], 21)]))


def train(rows: pd.DataFrame, size: int = 8, epochs: int = 6, batch: int = 32, rate: float = 4.0,
          seed: int = 3) -> np.ndarray:
    """Weight of each bucket for good quality, then the bias, from documents' features and labels.

    ``rows`` has ``buckets`` and ``shares`` (each feature's part of the document) and ``label``. The
    embeddings and the output layer are learned together; as averaging is linear, their product is
    all that scoring needs. Without both labels the weights are 0 and the bias tells the label.
    """
    labels = rows["label"].to_numpy()
    if not len(labels) or labels.min() == labels.max():
        return np.append(np.zeros(BUCKETS), 0.0 if not len(labels) else 20.0 * labels[0] - 10)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, size)) / size
    output, bias = random.standard_normal((size, 2)) / np.sqrt(size), np.zeros(2)
    buckets = [np.frombuffer(b, dtype=np.uint16).astype(np.int64) for b in rows["buckets"]]
    shares = [np.frombuffer(s, dtype=np.float32) for s in rows["shares"]]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = random.permutation(len(labels))
        for low in range(0, len(order), batch):
            for i in order[low:low + batch]:
                own, part = buckets[i], shares[i]
                mean = part @ vectors[own]
                logits = mean @ output + bias
                chance = np.exp(logits - logits.max())
                error = chance / chance.sum()
                error[labels[i]] -= 1
                back = output @ error
                output -= 0.05 * step * np.outer(mean, error)
                bias -= 0.01 * step * error
                vectors[own] -= step * part[:, None] * back
    return np.append(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0])


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct features of each document, as bytes."""
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = batch.iloc[low:high]
            row, bucket = features(part["text"].tolist())
            key, times = np.unique(row.astype(np.int64) * BUCKETS + bucket, return_counts=True)
            row, cuts = key // BUCKETS, np.searchsorted(key // BUCKETS, np.arange(1, len(part)))
            share = (times / np.bincount(row, times)[row]).astype(np.float32)
            yield pd.DataFrame({
                "label": part["label"].to_numpy(),
                "buckets": [b.tobytes() for b in np.split((key % BUCKETS).astype(np.uint16), cuts)],
                "shares": [s.tobytes() for s in np.split(share, cuts)]})


def learn(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id",
          samples: int = 4000) -> np.ndarray:
    """Train on about ``samples`` rows with a label of 0 or 1; null text counts as empty."""
    rows = bounded_sample(labelled.where(F.col(label).isin(0, 1)), key, samples)
    rows = rows.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    return train(rows.mapInPandas(_pack, "label int, buckets binary, shares binary").toPandas())


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "quality") -> DataFrame:
    """Add ``into``: the probability of good quality. Null text counts as empty; a column ``into`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for batch in batches:
            texts, out = batch.fillna("").tolist(), [np.zeros(0)]
            for low, high in slices(texts):
                row, bucket = features(texts[low:high])
                size = high - low
                mean = np.bincount(row, own[bucket], minlength=size) / np.bincount(row, minlength=size)
                out.append(1 / (1 + np.exp(-np.clip(mean + own[-1], -30, 30))))
            yield pd.Series(np.concatenate(out))

    return docs.withColumn(into, run.asNondeterministic()(F.col(text)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn(
        "held_out", id_remainder("doc_id", 4) == 2)
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    # The sample is drawn from the labels, so only its documents' texts are moved.
    known = labels.where(id_remainder("doc_id", 4) != 2).where("label is not null")
    weights = learn(docs.join(F.broadcast(bounded_sample(known, "doc_id", 4000)), "doc_id"), samples=1 << 40)
    return score(docs, weights, into="score").select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
