"""Substring dedup by hashing lines and stretches of words.

Lines are cut after sentences. Units are normalised and hashed; of each digest, the
occurrence in the document with the smallest id stays. Later occurrences go when they
follow each other over enough words to be a copied passage; a short phrase that many
texts happen to share is left alone.

A passage pasted into running text need not hold whole units. Therefore every stretch of
as many words as a passage needs is compared too, wherever it begins. Each has an anchor, a few
of its words chosen by the stretch alone, so a stretch without a repeated anchor is not repeated.
Neighbours mostly share their anchor and are compared together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftflow.llm.common import join_skewed, slices, stored, table


def units_of(text: str, least: int = 4) -> list[tuple[int, int, int, int]]:
    """(digest, start, end, words) of each unit; a sentence under ``least`` words joins the next.

    Whether a unit ends after a sentence depends on that sentence alone. Two copies of a
    passage therefore have the same units, but for the first and the last one.
    """
    out = []
    for line in re.finditer(r"[^\n]+", text):
        words: list[str] = []
        begin = None
        pieces = re.split(r"(?<=[.!?])(?=\s)", line[0])
        at = line.start()
        for i, piece in enumerate(pieces):
            own = piece.lower().split()
            if own and begin is None:
                begin = at + len(piece) - len(piece.lstrip())
            words += own
            at += len(piece)
            if words and (len(own) >= least or i == len(pieces) - 1):
                digest = xxhash.xxh64_intdigest(" ".join(words)) - (1 << 63)
                out.append((digest, begin, at, len(words)))
                words, begin = [], None
    return out


#: Words of an anchor.
ANCHOR = 8


#: Whether a character is white space; all beyond the last entry are not.
SPACE = np.array([chr(c).isspace() for c in range(0x3002)])


class _Digests(dict):
    """Digests of words, each computed when first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = digest = xxhash.xxh64_intdigest(word)
        return digest


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, place in its text, words from there to the text's end) of every word of all texts."""
    words = [text.lower().split() for text in texts]
    counts = np.array([len(own) for own in words], dtype=np.int64)
    hashes = np.fromiter(map(_Digests().__getitem__, chain.from_iterable(words)), np.uint64, counts.sum())
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    return hashes, place, np.repeat(counts, counts) - place


def _word_spans(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of every word of all texts, in characters of its text."""
    chars = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), dtype=np.uint32)
    edges = np.flatnonzero(np.diff(SPACE[np.minimum(chars, len(SPACE) - 1)]))
    starts, ends = edges[::2], edges[1::2]
    begin = np.cumsum([0] + [len(text) + 1 for text in texts])
    own = begin[np.searchsorted(begin, starts, side="right") - 1]
    return starts - own, ends - own


def _stretches(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; those that pass a text's end mean nothing."""
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    out = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + padded[i:i + len(hashes)]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def blocks_of(texts: list[str], least: int) -> tuple[np.ndarray, ...]:
    """(text number, first word, stretches, anchor's digest, digest) of the blocks of all texts.

    The anchor of ``least`` words is the stretch in them with the smallest hash. A block is all stretches of
    ``least`` words, one after another, that share their anchor. Its digest is the sum of theirs.
    """
    hashes, place, left = _word_hashes(texts)
    size = min(ANCHOR, least)
    digest = _stretches(hashes, size)
    best, at = digest.copy(), np.arange(len(digest))
    for i in range(1, least - size + 1):
        smaller = np.flatnonzero(digest[i:] < best[:len(best) - i])
        best[smaller], at[smaller] = digest[smaller + i], smaller + i
    whole = np.flatnonzero(left >= least)
    opens = np.flatnonzero(np.diff(at[whole], prepend=-1))
    begin = whole[opens]
    sums = np.add.reduceat(_stretches(hashes, least)[whole], opens) if len(opens) else digest[:0]
    return ((np.cumsum(place == 0) - 1)[begin], place[begin], np.diff(opens, append=len(whole)),
            digest[at[begin]].view(np.int64), sums.view(np.int64))


def _unit_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = batch.iloc[low:high]
            units = [units_of(text) for text in part["text"]]
            flat = np.array([unit for own in units for unit in own], dtype=np.int64).reshape(-1, 4)
            counts = [len(own) for own in units]
            yield pd.DataFrame({
                "doc": np.repeat(part["doc"].to_numpy(), counts),
                "place": np.concatenate([np.arange(n) for n in counts]).astype(np.int32),
                "digest": flat[:, 0], "start": flat[:, 1], "end": flat[:, 2], "words": flat[:, 3],
                "word": np.concatenate([np.cumsum([0] + [u[3] for u in own])[:-1] for own in units])})


def _spelled(part: pd.DataFrame, least: int) -> Iterator[pd.DataFrame]:
    """Runs of repeated blocks, and the single stretches of blocks that are repeated in part at most."""
    texts = part["text"].tolist()
    hashes, place, left = _word_hashes(texts)
    start, end = _word_spans(texts)
    digest = _stretches(hashes, least)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(digest)])
    sizes = part["word"].map(len).to_numpy()
    row = np.repeat(np.arange(len(part)), sizes)
    word, count, block, alone, kept = (np.concatenate(part[c].to_list()) for c in ("word", "count", "block", "alone", "kept_in"))
    first = np.searchsorted(np.cumsum(place == 0), np.arange(len(part)) + 1)
    # Texts may share an id. Each then gets the blocks of all, and takes those that it has.
    has = word + count + least - 1 <= (left[first])[row]
    row, word, count, block, alone, kept = (x[has] for x in (row, word, count, block, alone, kept))
    at = first[row] + word
    alone = alone.astype(bool)
    ready = np.flatnonzero(alone & (sums[at + count] - sums[at] == block.view(np.uint64)))
    ready = ready[np.argsort(at[ready], kind="stable")]
    until = at[ready] + count[ready] + least - 1
    opens = np.ones(len(ready), bool)
    opens[1:] = (at[ready][1:] > until[:-1]) | (row[ready][1:] != row[ready][:-1])
    closes = np.append(opens[1:], True)[:len(ready)]
    head, last = ready[opens], until[closes] - 1
    doc = part["doc"].to_numpy()
    yield pd.DataFrame({"doc": doc[row[head]], "word": word[head], "until": place[last] + 1, "digest": 0,
                        "start": start[at[head]], "end": end[last], "kept_in": kept[head], "ready": True})
    at, count, row = at[~alone], count[~alone], row[~alone]
    begin = np.repeat(at - np.cumsum(count) + count, count) + np.arange(count.sum())
    begin, once = np.unique(begin, return_index=True)
    own = doc[np.repeat(row, count)[once]]
    yield pd.DataFrame({"doc": own, "word": place[begin], "until": place[begin] + least, "digest": digest[begin].view(np.int64),
                        "start": start[begin], "end": end[begin + least - 1], "kept_in": own, "ready": False})


def _repeated_stretches(whole: DataFrame, kind: str, least: int) -> DataFrame:
    """``doc, word, until, start, end, kept_in`` of runs of words that are covered by repeated stretches.

    Where an anchor has the same block wherever it occurs, the block is compared as a whole. Only the
    others, around the ends of passages, are spelled out stretch by stretch."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.iloc[low:high]
                part = part[[not text.isspace() for text in part["text"]]]
                if len(part):
                    row, word, count, digest, block = blocks_of(part["text"].tolist(), least)
                    yield pd.DataFrame({"doc": part["doc"].to_numpy()[row], "word": word, "count": count,
                                        "digest": digest, "block": block})

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.iloc[low:high]
                part = part[[not text.isspace() for text in part["text"]]]
                if len(part):
                    yield from _spelled(part, least)

    whole = whole.where("doc is not null")
    found = stored(whole.mapInPandas(find, f"doc {kind}, word int, count int, digest long, block long"), "blocks", True)
    often = stored(found.groupBy("digest").agg(
        F.count("*").alias("n"), F.min("block").alias("block"), (F.min("block") == F.max("block")).alias("alone"),
        F.min(F.struct("doc", "word")).alias("first")).where("n > 1"), "anchors", True)
    # Within one text, a stretch that overlaps its first occurrence does not repeat it.
    later = f"(doc > first.doc or word >= first.word + {least})"
    fields = ["word", "count", "block", "alone", "kept_in"]
    places = stored(join_skewed(found.drop("block"), often, "digest", "n", "doc")
                    .where(f"n is not null and (not alone or {later})").withColumn("kept_in", F.col("first.doc"))
                    .groupBy("doc").agg(F.collect_list(F.struct(*fields)).alias("all"))
                    .select("doc", *[F.col("all")[c].alias(c) for c in fields]), "places", True)
    rows = stored(whole.join(places, "doc").mapInPandas(
        spell, f"doc {kind}, word int, until int, digest long, start int, end int, kept_in {kind}, ready boolean"),
        "stretches", True)
    single = rows.where("not ready").drop("kept_in", "ready", "until")
    first = stored(single.groupBy("digest").agg(F.min(F.struct("doc", "word")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1"), "first_stretches", True)
    repeated = stored(join_skewed(single, first, "digest", "n", "doc").where(f"first is not null and {later}").select(
        "doc", "word", (F.col("word") + least).alias("until"), "start", "end", F.col("first.doc").alias("kept_in")),
        "later_stretches", True)
    return rows.where("ready").select(repeated.columns).unionByName(repeated)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      least: int = 20) -> DataFrame:
    """Passages to remove: ``doc_id, start, end, words, kept_in``, one row per passage.

    A passage is a run of ``least`` words or more that occurs earlier: in a document with a smaller
    id, or further up in the same one. So is a run of consecutive units of as many words in all, each
    of which occurs earlier. Passages that touch are one. ``kept_in`` is the document that keeps
    the first part. Offsets count characters of the original text, ``end`` is exclusive. Null
    and empty texts have no passages.
    """
    whole = docs.where(F.col(text) != "").select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = stored(whole.mapInPandas(
        _unit_rows, f"doc {kind}, place int, digest long, start int, end int, words int, word int"), "units", True)
    first = stored(rows.groupBy("digest").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1"), "first_units", True)
    later = (join_skewed(rows, first, "digest", "n", "doc")
             .where("first is not null and (doc > first.doc or start > first.start)"))
    run = F.col("place") - F.row_number().over(Window.partitionBy("doc").orderBy("place"))
    units = (later.select("*", run.alias("run")).groupBy("doc", "run")
             .agg(F.min("word").alias("word"), F.sum("words").alias("words"), F.min("start").alias("start"),
                  F.max("end").alias("end"), F.min(F.struct("place", "first.doc"))["doc"].alias("kept_in"))
             .where(F.col("words") >= least).select("doc", "word", (F.col("word") + F.col("words")).alias("until"),
                                                    "start", "end", "kept_in"))
    stretches = _repeated_stretches(whole, kind, least).withColumn("until", F.col("until").cast("long"))
    order = Window.partitionBy("doc").orderBy("word", "until", "kept_in")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("word") <= F.col("before"), 0).otherwise(1)
    return (units.unionByName(stretches).withColumn("before", before).withColumn("run", F.sum(opens).over(order))
            .groupBy("doc", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max("until") - F.min("word")).alias("words"), F.min(F.struct("word", "kept_in"))["kept_in"].alias("kept_in"))
            .select(F.col("doc").alias(doc_id), "start", "end", "words", "kept_in"))


def remove_passages(docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the given passages; what remains keeps its order and other columns."""
    spans = passages.groupBy(doc_id).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__spans"))
    whole = F.col(text)
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    kept = F.aggregate("__spans", begin, lambda s, x: F.struct(x["end"].alias("at"), F.concat(
        s["out"], F.substring(whole, s["at"] + 1, x["start"] - s["at"])).alias("out")),
        lambda s: F.concat(s["out"], F.substring(whole, s["at"] + 1, F.length(whole))))
    return (docs.join(spans, doc_id, "left").withColumn(text, F.when(F.col("__spans").isNull(), whole).otherwise(kept))
            .select(docs.columns))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that repeat an earlier one."""
    return repeated_passages(table(spark, folder, "documents"))
