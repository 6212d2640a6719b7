"""Language-model scores by logistic context mixing.

The model predicts a text bit by bit. For each of several context lengths, a
hashed table of counts tells how often the next bit was 1 after the same bytes.
The predictions are mixed in the logistic domain, with weights chosen by how many
of the contexts are known, and refined by a table of how often bits came true at
each mixed prediction. Tasks learn online: they predict a stretch of text, correct
the weights, and only then count it. Their tables are summed and their weights
averaged; scoring uses the finished model, so a score does not depend on order.

Beside it stands a plain unigram score over words, from exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftflow.llm.common import heaviest, id_remainder, slices, stored, table

#: Bytes of context of each predictor, and the size of its table.
ORDERS = (1, 2, 3, 5)
BITS = 18
SLOTS = 1 << BITS
#: Added to both counts of a slot.
SMALL = np.float32(0.05)
#: Mixed predictions fall into so many classes, from a logit of -12 to 12.
CLASSES = 33
#: Slots that travel together when tables are summed.
CHUNK = 1 << 13
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
#: The token after the last word of a text.
END = 3


def contexts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct six-byte windows, the window of each byte, and the text it belongs to.

    A text counts in UTF-8, with an end mark after it and zeros before it.
    """
    raw = [b"\0" * 5 + text.encode() + b"\x03" for text in texts]
    data = np.frombuffer(b"".join(raw), dtype=np.uint8).astype(np.int64)
    sizes = np.array([len(r) for r in raw])
    window = data[5:].copy()
    for back in range(1, 6):
        window |= data[5 - back:-back] << (8 * back)
    text = np.repeat(np.arange(len(texts)), sizes)[5:]
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    real = place[5:] >= 5
    codes, windows = pd.factorize(window[real])
    return windows, codes, text[real]


@dataclass
class Mixer:
    """Counts of 0 and 1 per context slot, mixing weights, and outcomes per predicted class."""

    counts: np.ndarray = field(default_factory=lambda: np.zeros((len(ORDERS), 2, SLOTS), dtype=np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.full((len(ORDERS) + 1, len(ORDERS)), 0.3))
    seen: np.ndarray = field(default_factory=lambda: np.zeros((len(ORDERS) + 1, CLASSES, 2)))

    #: Logits of all slots once learning is over; NaN where nothing was counted.
    finished: np.ndarray | None = None

    def finish(self) -> Mixer:
        no, yes = self.counts[:, 0], self.counts[:, 1]
        logits = np.where(no + yes > 0, np.log((yes + SMALL) / (no + SMALL)), np.nan).astype(np.float32)
        return Mixer(np.zeros(0, dtype=np.float32), self.weights, self.seen, logits)

    def slots(self, windows: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """Slot of each order for one bit of the last byte, and that bit."""
        last = windows & 255
        node = ((1 << bit) | (last >> (8 - bit))).astype(np.uint64)
        out = np.empty((len(ORDERS), len(windows)), dtype=np.int64)
        for i, order in enumerate(ORDERS):
            context = ((windows >> 8) & ((1 << 8 * order) - 1)).astype(np.uint64)
            code = (context * np.uint64(256) + node + np.uint64(1)) * np.uint64(_STEP)
            code = (code ^ (code >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
            out[i] = (code >> np.uint64(64 - BITS)).astype(np.int64)
        return out, (last >> (7 - bit)) & 1

    def predict(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(logits of the predictors, known contexts, mixed logit, its class)."""
        logits = np.empty(slots.shape, dtype=np.float32)
        known = np.zeros(slots.shape[1], dtype=np.int64)
        for i in range(len(ORDERS)):
            if self.finished is not None:
                logits[i] = self.finished[i][slots[i]]
                known += ~np.isnan(logits[i])
            else:
                no, yes = self.counts[i][0][slots[i]], self.counts[i][1][slots[i]]
                logits[i] = np.log((yes + SMALL) / (no + SMALL))
                known += no + yes > 0
        if self.finished is not None:
            np.nan_to_num(logits, copy=False)
        weights = self.weights.astype(np.float32)
        mixed = sum(logits[i] * weights[:, i][known] for i in range(len(ORDERS)))
        mixed = np.clip(mixed, -12, 12)
        return logits, known, mixed, np.rint((mixed + 12) / 24 * (CLASSES - 1)).astype(np.int64)

    def learn(self, windows: np.ndarray, times: np.ndarray, rate: float = 0.02) -> None:
        """Predict all bits of the windows, correct weights and classes, then count the bits."""
        for bit in range(8):
            slots, value = self.slots(windows, bit)
            logits, known, mixed, group = self.predict(slots)
            error = (value - 1 / (1 + np.exp(-mixed))) * times
            share = np.maximum(np.bincount(known, times, minlength=len(self.weights)), 1)
            for i in range(len(ORDERS)):
                step = np.bincount(known, error * logits[i], minlength=len(self.weights)) / share
                self.weights[:, i] += rate * np.clip(step, -5, 5)
            np.add.at(self.seen, (known, group, value), times)
            for i in range(len(ORDERS)):
                np.add.at(self.counts[i].reshape(-1), slots[i] + value * SLOTS, times.astype(np.float32))

    def log10(self, windows: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each window's last byte after the others."""
        total = np.zeros(len(windows))
        refined = (self.seen[..., 1] + 0.5) / (self.seen.sum(axis=-1) + 1)
        trust = self.seen.sum(axis=-1) > 100
        for bit in range(8):
            slots, value = self.slots(windows, bit)
            _, known, mixed, group = self.predict(slots)
            chance = 1 / (1 + np.exp(-mixed))
            chance = np.where(trust[known, group], (chance + refined[known, group]) / 2, chance)
            total += np.log10(np.where(value == 1, chance, 1 - chance))
        return total


def _tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One task's model, cut into parts of equal size that can be added up."""
    mixer, size = Mixer(), 0
    for batch in batches:
        for low, high in slices(batch["text"], 4_000_000):
            windows, codes, _ = contexts(batch["text"].iloc[low:high].tolist())
            times = np.bincount(codes).astype(np.float64)
            size += len(codes)
            for start in range(0, len(windows), 1 << 16):
                mixer.learn(windows[start:start + (1 << 16)], times[start:start + (1 << 16)])
    if size:
        small = np.concatenate([(mixer.weights * size).ravel(), [size], mixer.seen.ravel()])
        parts = [small, *mixer.counts.reshape(-1, 2 * CHUNK)]
        yield pd.DataFrame({"part": range(len(parts)), "lot": int(size) % 997,
                            "sums": [p.astype(np.float64 if i == 0 else np.float32).tobytes() for i, p in enumerate(parts)]})


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    kind = np.float64 if rows["part"].iloc[0] == 0 else np.float32
    total = sum(np.frombuffer(s, dtype=kind).astype(np.float64) for s in rows["sums"])
    return pd.DataFrame({"part": rows["part"].iloc[:1], "lot": rows["lot"].iloc[:1], "sums": [total.astype(kind).tobytes()]})


def train(docs: DataFrame, text: str = "text") -> Mixer:
    """Learn from all texts. Tasks' tables are added up in two steps, so that no group grows with the input."""
    schema = "part int, lot int, sums binary"
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(_tables, schema)
    rows = rows.groupBy("part", "lot").applyInPandas(_add, schema).groupBy("part").applyInPandas(_add, schema)
    parts = [row["sums"] for row in sorted(rows.collect(), key=lambda row: row["part"])]
    mixer = Mixer()
    if parts:
        small = np.frombuffer(parts[0], dtype=np.float64)
        cut = mixer.weights.size
        mixer.weights = small[:cut].reshape(mixer.weights.shape) / small[cut]
        mixer.seen = small[cut + 1:].reshape(mixer.seen.shape)
        mixer.counts = np.frombuffer(b"".join(parts[1:]), dtype=np.float32).reshape(mixer.counts.shape)
    return mixer.finish()


def word_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, 64-bit code) of every token: words with A-Z in lower case, then one end per text."""
    raw = [b" " + text.encode().translate(LOWER) + b" " for text in texts]
    sizes = np.array([len(r) for r in raw])
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    space = (data == 32) | (data >= 9) & (data <= 13)
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edge[0::2], edge[1::2]
    grow = lambda factor: np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), np.uint64(factor))]))
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * grow(_STEP)[:-1])])
    code = ((total[end] - total[start]) * grow(_BACK)[start]).view(np.int64)
    row = np.repeat(np.arange(len(texts)), sizes)[start]
    return np.concatenate([row, np.arange(len(texts))]), np.concatenate([code, np.full(len(texts), END)])


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for low, high in slices(batch["text"], 8_000_000):
            codes, words = pd.factorize(word_codes(batch["text"].iloc[low:high].tolist())[1])
            yield pd.DataFrame({"word": words, "n": np.bincount(codes)})


def score(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text",
          common: int = 200_000) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` of every text.

    ``base_score`` is the unigram score over words, ``score`` the mixed model's; both are log10
    probabilities of the whole text. Null text counts as empty: only its end is scored. Counts of up to
    ``common`` most frequent words travel to all tasks; all other words meet their counts by shuffle,
    where none holds much more than 1/``common`` of all words.
    """
    texts = lambda rows: rows.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = stored(texts(training).mapInPandas(_count_words, "word long, n long").groupBy("word")
                    .agg(F.sum("n").alias("n")), "words")
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, distinct = sums["n"], sums["v"]
    top = heaviest(counts, "n", common).toPandas().sort_values("word")
    shared = docs.sparkSession.sparkContext.broadcast((
        train(training, text), np.append(top["word"].to_numpy(np.int64), np.iinfo(np.int64).max),
        np.append(top["n"].to_numpy(np.int64), 0)))
    part = total + 0.5 * (distinct + 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer, words, times = shared.value
        for batch in batches:
            for low, high in slices(batch["text"], 4_000_000):
                rows = batch.iloc[low:high]
                own = rows["text"].tolist()
                windows, codes, row = contexts(own)
                logs = np.concatenate([mixer.log10(windows[i:i + (1 << 16)]) for i in range(0, len(windows), 1 << 16)])
                scores = np.bincount(row, logs[codes], minlength=len(own))
                sizes = np.bincount(row, minlength=len(own))
                row, code = word_codes(own)
                place = np.searchsorted(words, code)
                known = (words[place] == code) & (times[place] > 0)
                base = np.bincount(row[known], np.log10((times[place[known]] + 0.5) / part), minlength=len(own))
                rare, of = code[~known], row[~known]
                order = np.argsort(of, kind="stable")
                cuts = np.searchsorted(of[order], np.arange(1, len(own)))
                yield pd.DataFrame({
                    "doc": rows["doc"].to_numpy(), "n_tokens": np.bincount(row, minlength=len(own)),
                    "known": np.bincount(row[known], minlength=len(own)), "base": base, "score": scores,
                    "bits": -scores / np.log10(2) / sizes, "rare": np.split(rare[order], cuts)})

    kind = docs.schema[doc_id].dataType.simpleString()
    scored = stored(docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(
        run, f"doc {kind}, n_tokens long, known long, base double, score double, bits double, rare array<long>"), "scored")
    rest = (scored.select("doc", F.explode("rare").alias("word")).groupBy("word", "doc").agg(F.count("*").alias("times"))
            .join(counts, "word", "left").groupBy("doc").agg(
                F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more"),
                F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / part)).alias("other")))
    return scored.drop("rare").join(rest, "doc", "left").select(
        F.col("doc").alias(doc_id), "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("other", F.lit(0.0))).alias("base_score"),
        "score", F.col("bits").alias("bits_per_byte"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = score(docs, docs.where(id_remainder("doc_id", 5) != 1))
    return found.select("doc_id", (id_remainder("doc_id", 5) == 1).alias("held_out"), *found.columns[1:])
