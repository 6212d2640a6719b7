"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The sentencepiece library normalises texts by the model's rules first. The transducer
is the composition of the model's pieces with a cost each, and the fallback
from a character to its UTF-8 bytes. A text's token
ids are the output of the cheapest path through it (tropical semiring: costs
add along a path, and the smallest sum wins). No piece spans two words, so the
paths of distinct words are found once and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftflow.llm.common import slices, table
from driftflow.llm.language import default_vocabulary
from driftflow.llm.pieces import SPACE, Pieces, split_words


class Tokenizer:
    """Encodes texts to ids and decodes ids, by the pieces of a SentencePiece model file."""

    def __init__(self, path: str) -> None:
        self.pieces = Pieces(path)
        self.normaliser = sentencepiece.SentencePieceNormalizer(model_file=path)
        spoken = [name.encode() for name in self.pieces.names]
        for byte, number in enumerate(self.pieces.byte_ids):
            spoken[number] = bytes([byte])
        self.spoken = np.array(spoken, dtype=object)

    def _shortest(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each word has: those on the cheapest path of each word; of equally cheap ones, that with the longest last piece."""
        out, sizes = [], []
        costs = np.append(self.pieces.cost, self.pieces.byte_cost)
        for edges, lengths, chars in self.pieces.lattices(words):
            begin = np.cumsum(lengths + 1) - lengths - 1
            source, target = begin[edges.word] + edges.start, begin[edges.word] + edges.end
            total = np.full(int((lengths + 1).sum()), np.inf)
            total[begin] = 0
            last = np.zeros(len(total), dtype=np.int64)
            weight = costs[edges.piece]
            for low, high in edges.steps:
                cost, at = total[source[low:high]] + weight[low:high], target[low:high]
                better = cost <= total[at]
                total[at[better]] = cost[better]
                last[at[better]] = np.flatnonzero(better) + low
            at, word = begin + lengths, np.arange(len(lengths))
            taken, owner = [], []
            while len(at):
                edge = last[at]
                taken.append(edge)
                owner.append(word)
                more = source[edge] > begin[word]
                at, word = source[edge][more], word[more]
            taken, owner = np.concatenate(taken[::-1]), np.concatenate(owner[::-1])
            order = np.argsort(owner, kind="stable")
            taken, owner = taken[order], owner[order]
            ids = edges.piece[taken]
            other = np.flatnonzero(ids < 0)
            if len(other):  # characters without a piece become their bytes
                first = np.cumsum(lengths) - lengths
                spelled = [self.pieces.byte_ids[list(chr(c).encode())] for c in chars[
                    first[owner[other]] + edges.start[taken[other]]]]
                times = np.ones(len(ids), dtype=np.int64)
                times[other] = [len(s) for s in spelled]
                ids, owner = np.repeat(ids, times), np.repeat(owner, times)
                ids[ids < 0] = np.concatenate(spelled)
            out.append(ids)
            sizes.append(np.bincount(owner, minlength=len(lengths)))
        return np.concatenate(out), np.concatenate(sizes)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        own = [split_words(text) for text in self.normaliser.normalize(texts)]
        codes, names = pd.factorize(np.array([w for words in own for w in words], dtype=object))
        if not len(names):
            return [np.zeros(0, dtype=np.int32) for _ in texts]
        flat, sizes = self._shortest(list(names))
        first = np.cumsum(sizes) - sizes
        times = sizes[codes]
        ends = np.cumsum(times)
        every = flat[np.repeat(first[codes] - (ends - times), times) + np.arange(times.sum())]
        words = np.cumsum([len(words) for words in own])
        return np.split(every, np.append(0, ends)[words][:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, without the space put before every text."""
        text = b"".join(self.spoken[ids]).decode(errors="replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


_LOADED: dict[str, Tokenizer] = {}


def tokenizer_at(path: str) -> Tokenizer:
    """The tokenizer in ``path``, compiled once per Python process."""
    if path not in _LOADED:
        _LOADED[path] = Tokenizer(path)
    return _LOADED[path]


def encode(docs: DataFrame, text: str = "text", into: str = "tokens", vocabulary: str | None = None) -> DataFrame:
    """Add ``into``: a struct of ``ids`` and ``exact``, whether decoding them gives the text again.

    Null and empty texts have no ids. Only texts that the normaliser changes, or that hold its
    mark for a space, are not exact. An existing column ``into`` is replaced.
    """
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("ids array<int>, exact boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_at(path)
        for batch in batches:
            texts = batch.fillna("").tolist()
            for low, high in slices(texts, 2_000_000):  # answers may come in smaller parts than texts
                ids = tokenizer.encode(texts[low:high])
                exact = [tokenizer.decode(own) == text for own, text in zip(ids, texts[low:high])]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "exact": pd.Series(exact, dtype=bool)})

    return docs.withColumn(into, run.asNondeterministic()(F.col(text)))


def decode(rows: DataFrame, ids: str = "ids", into: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Add ``into``: the text of each row's ids; null ids give ''. An existing column is replaced."""
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = tokenizer_at(path)
        for batch in batches:
            yield pd.Series([tokenizer.decode(own) if own is not None and len(own) else "" for own in batch], dtype=object)

    return rows.withColumn(into, run.asNondeterministic()(F.col(ids)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode(docs).select("doc_id", F.size("tokens.ids").alias("n_tokens"), "tokens.ids", "tokens.exact")
