"""Benchmark decontamination by pigeonhole edit matching.

A test item that occurs in a document with at most k character edits leaves at
least one of k + 1 pieces of it untouched. Documents are searched for all
pieces at once; Myers' bit-parallel edit distance then checks the surroundings
of each hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftflow.llm.common import normalise, table


def best_match(pattern: str, masks: dict[str, int], text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any substring of ``text``, and where the first ends.

    ``masks``: for each character the bits of its places in the pattern.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = full, 0, size
    best, end = size, 0
    for i, char in enumerate(text, 1):
        match = masks.get(char, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~((match | minus) | up) & full
        minus = up & (match | minus)
        if score < best:
            best, end = score, i
    return best, end


def masks_of(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    return dict(masks)


class Finder:
    """Finds a block of test items, given as (id, text), in documents."""

    def __init__(self, items: list[tuple[object, str]], error_share: float, least: int) -> None:
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for key, raw in items:
            text = normalise(raw)
            if len(text) < least:
                continue
            budget = int(len(text) * error_share)
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((len(self.items), start))
            self.items.append((key, text, budget, masks_of(text), masks_of(text[::-1])))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, raw: str | None) -> Iterator[tuple[object, int, int, int]]:
        """(item id, start, end, distance) of each item found; offsets in the normalised text."""
        if not raw or not self.items:
            return
        text = normalise(raw)
        done: set[int] = set()
        tried: set[tuple[int, int]] = set()
        for last, (size, places) in self.automaton.iter(text):
            for number, offset in places:
                if number in done:
                    continue
                key, item, budget, masks, reverse = self.items[number]
                # One check serves all begins of a stretch, so that nearby hits share it.
                stretch = (last + 1 - size - offset) // (budget + 1)
                if (number, stretch) in tried:
                    continue
                tried.add((number, stretch))
                begin = stretch * (budget + 1)
                low = max(0, begin - budget)
                window = text[low:max(0, begin + len(item) + 2 * budget)]
                distance, end = best_match(item, masks, window)
                if not budget and not self._whole_words(text, begin, begin + len(item)):
                    continue
                if distance <= budget:
                    done.add(number)
                    back = best_match(item[::-1], reverse, window[:end][::-1])[1]
                    yield key, low + end - back, low + end, distance

    @staticmethod
    def _whole_words(text: str, start: int, end: int) -> bool:
        return text[start - 1:start] in ("", " ") and text[end:end + 1] in ("", " ")


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", error_share: float = 0.06,
               least: int = 1, block: int = 20_000) -> DataFrame:
    """Test items found in documents: ``doc_id, item_id, start, end, distance``.

    One row per document and item, for the first occurrence; ``start`` and ``end`` are offsets in
    the normalised text. An item may differ by ``error_share`` of its characters; one too short
    for any error must occur as whole words. Items of fewer than ``least`` normalised characters, null or
    empty ones are not searched.
    A task holds one ``block`` of items at a time, so the item table may have any size.
    """
    known = items.where(F.col(item_text).isNotNull()).select(item_id, item_text).distinct()
    blocks = max(1, -(-known.count() // block))
    schema = f"`{doc_id}` {docs.schema[doc_id].dataType.simpleString()}, " \
             f"`{item_id}` {items.schema[item_id].dataType.simpleString()}, start int, end int, distance int"
    found = None
    for number in range(blocks):
        part = known.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == number)
        shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in part.collect()])

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            finder = Finder(shared.value, error_share, least)
            for batch in batches:
                rows = [(key, *hit) for key, body in zip(batch.iloc[:, 0], batch.iloc[:, 1])
                        for hit in finder.find(body)]
                yield pd.DataFrame(rows, columns=[doc_id, item_id, "start", "end", "distance"])

        hits = docs.select(doc_id, text).mapInPandas(search, schema)
        found = hits if found is None else found.unionByName(hits)
    return found


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, almost unchanged."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
