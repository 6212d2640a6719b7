"""Language identification by segmentation-marginalised unigrams.

Each language has its own probabilities for the pieces of one fixed public
vocabulary. A word's probability in a language is the sum over all ways to cut
it into pieces, found by the forward algorithm; a text's is the product over
its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftflow.llm.common import bounded_sample, id_remainder, normalise, slices, table
from driftflow.llm.pieces import SPACE, Edges, Pieces

VOCABULARY = "piece_bpe_32k.model"
_LOADED: dict[str, Pieces] = {}


def pieces_at(path: str) -> Pieces:
    """The vocabulary in ``path``, read once per Python process."""
    if path not in _LOADED:
        _LOADED[path] = Pieces(path)
    return _LOADED[path]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


#: Characters worked on at a time: the more, the fewer words are scored again.
SLICE = 4_000_000
#: Longer words, such as texts without spaces, are scored in windows of this size, so that products of piece
#: probabilities stay within the range of a double. Windows overlap by as much as nearly all pieces are long.
LONGEST = 24
OVERLAP = 16
LEAST_LOG = -28.0


def _forward(edges: Edges, lengths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums over all segmentations of each word up to each position, for several sets of weights.

    ``weights``: probability of each edge per set. Also returns the places of each edge's two ends.
    """
    begin = np.cumsum(lengths + 1) - lengths - 1
    sums = np.zeros((int((lengths + 1).sum()), weights.shape[1]))
    sums[begin] = 1
    source, target = begin[edges.word] + edges.start, begin[edges.word] + edges.end
    for low, high in edges.steps:
        sums[target[low:high]] += sums[source[low:high]] * weights[low:high]
    return sums, source, target


def _windows(word: str) -> list[tuple[str, int]]:
    """Parts of a word and how often each counts. What two windows share counts once less: a word's probability is
    that of each window, given the part before it, so that segmentations may run across windows."""
    out = [(word[:LONGEST], 1)]
    for end in range(LONGEST, len(word), LONGEST - OVERLAP):
        out += [(word[end - OVERLAP:end], -1), (word[end - OVERLAP:end - OVERLAP + LONGEST], 1)]
    return out


def _words(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct lower-case words, and for each occurrence its word, its text and how often it counts."""
    own = [normalise(text).split() if text else [] for text in texts]
    codes, names = pd.factorize(np.array([w for words in own for w in words], dtype=object))
    text = np.repeat(np.arange(len(texts)), [len(w) for w in own])
    names = [SPACE + name for name in names]
    if max(map(len, names), default=0) <= LONGEST:
        return names, codes, text, np.ones(len(codes))
    parts = [_windows(name) for name in names]
    sizes = np.array([len(p) for p in parts])
    first, times = np.cumsum(sizes) - sizes, sizes[codes]
    at = np.repeat(first[codes], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    part, distinct = pd.factorize(np.array([name for own in parts for name, _ in own], dtype=object))
    sign = np.array([sign for own in parts for _, sign in own], dtype=float)
    return list(distinct), part[at], np.repeat(text, times), sign[at]


@dataclass
class LanguageModel:
    languages: list[str]
    #: Log probability of each language and of each piece (rows) in it; the last row is for other characters.
    prior: np.ndarray
    pieces: np.ndarray
    vocabulary: str

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Log probability of each text in each language."""
        total = np.tile(self.prior, (len(texts), 1))
        words, codes, text, sign = _words(texts)
        if words:
            weights = np.exp(np.maximum(self.pieces, LEAST_LOG))
            logs = []
            for edges, lengths, _ in pieces_at(self.vocabulary).lattices(words):
                sums, _, _ = _forward(edges, lengths, weights[edges.piece])
                logs.append(np.log(sums[np.cumsum(lengths + 1) - 1]))
            logs = np.concatenate(logs)
            for i in range(len(self.languages)):
                total[:, i] += np.bincount(text, logs[codes, i] * sign, minlength=len(texts))
        return total


def train(docs: DataFrame, text: str = "text", lang: str = "lang", vocabulary: str | None = None) -> LanguageModel:
    """Piece probabilities of each language from labelled texts.

    One expectation step from the vocabulary's own prior: each piece counts with the share
    of a word's segmentations, weighted by probability, that use it. Tasks send one row per language and
    piece. Rows without text or language teach nothing.
    """
    path = vocabulary or default_vocabulary()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = pieces_at(path)
        prior = np.exp(-np.append(pieces.cost, pieces.byte_cost))[:, None]
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for low, high in slices(batch["text"], SLICE):
                part = batch.iloc[low:high]
                words, codes, row, sign = _words(part["text"].tolist())
                if not words:
                    continue
                of, names = pd.factorize(part["lang"])
                times = np.bincount(of[row] * len(words) + codes, sign, minlength=len(names) * len(words)).reshape(-1, len(words))
                done = 0
                for edges, lengths, _ in pieces.lattices(words):
                    share = _posterior(edges, lengths, prior[edges.piece])
                    for i, name in enumerate(names):
                        own = np.bincount(np.where(edges.piece < 0, pieces.size, edges.piece),
                                          share * times[i, done + edges.word], minlength=pieces.size + 1)
                        sums[name] = sums.get(name, 0) + own
                    done += len(lengths)
        for name, own in sums.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": name, "piece": used, "n": own[used]})

    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = (known.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
              .mapInPandas(count, "lang string, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
              .toPandas())
    languages = sorted(counts["lang"].unique())
    size = pieces_at(path).size + 1
    table_ = np.zeros((size, len(languages)))
    for i, name in enumerate(languages):
        own = counts[counts["lang"] == name]
        table_[own["piece"], i] = own["n"]
    table_ = np.maximum(table_, 0) + 0.1
    return LanguageModel(languages, np.zeros(len(languages)), np.log(table_ / table_.sum(axis=0)), path)


def _posterior(edges: Edges, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Share of each word's weighted segmentations that use each edge."""
    sums, source, target = _forward(edges, lengths, weights)
    raw = sums[source, 0] * weights[:, 0] / sums[target, 0]
    # Backwards, the part of a position's sum that an edge brought gets the same part of its share.
    share, reach = np.zeros(len(raw)), np.zeros(len(sums))
    reach[np.cumsum(lengths + 1) - 1] = 1
    for low, high in reversed(edges.steps):
        share[low:high] = reach[target[low:high]] * raw[low:high]
        reach[source[low:high]] += share[low:high]
    return share


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add ``into``: a struct of ``lang`` and ``score``, the model's certainty from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text when
    no language was learned; equally likely languages go by name. An existing column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [_predict(shared.value, batch.iloc[low:high].tolist()) for low, high in slices(batch.fillna(""), SLICE)]
            yield pd.concat(out) if out else pd.DataFrame({"lang": [], "score": []})

    return docs.withColumn(into, predict.asNondeterministic()(F.col(text)))


def _predict(model: LanguageModel, texts: list[str | None]) -> pd.DataFrame:
    letters = np.array([bool(text) and any(c.isalpha() for c in text) for text in texts])
    if not model.languages:
        return pd.DataFrame({"lang": ["und"] * len(texts), "score": 0.0})
    logs = model.score(texts)
    best = logs.argmax(axis=1)
    certain = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
    return pd.DataFrame({"lang": np.where(letters, np.array(model.languages, dtype=object)[best], "und"),
                         "score": np.where(letters, certain, 0.0)})


def document_languages(spark: SparkSession, folder: str, samples: int = 20_000) -> DataFrame:
    """Language of every document, learned from about ``samples`` of three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", id_remainder("doc_id", 4) == 2)
    model = train(bounded_sample(docs.where("not held_out and lang is not null"), "doc_id", samples))
    return identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")
