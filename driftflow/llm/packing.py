"""Packing of tokenised documents into sequences of a fixed length.

Lengths are all that matters for packing, so the plan is made from their histogram,
which has at most one row per possible length however many documents there are:

1. enumerate patterns of one to three lengths that fill a sequence exactly;
2. fit how often to use each pattern to the histogram by non-negative least squares;
3. round a share of the counts, and pack what the patterns leave over by best fit.

Every piece then finds its place from its length and its rank among pieces of that
length. Ranks come from counts per task, so equal lengths never meet in one task.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftflow.llm.common import slices, stored, table

#: Tokens of a sequence, and the id that ends every document.
CAPACITY = 2048
END_ID = 0
#: Share of the fitted counts that is used. The rest keeps its mix of lengths, which best fit needs to fill sequences.
SHARE = 0.8
#: How byte-level vocabularies divide a text before merging bytes.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

_LOADED: dict[str, tiktoken.Encoding] = {}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding_at(path: str) -> tiktoken.Encoding:
    """Byte-pair encoding from a file of base64 tokens and ranks, loaded once per Python process."""
    if path not in _LOADED:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _LOADED[path] = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return _LOADED[path]


def token_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                 vocabulary: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's ids and an end id, in pieces that fit a sequence.

    ``ids`` are little-endian unsigned 32-bit numbers. Only documents longer than ``capacity`` are cut; their
    first piece takes the remainder, so that all others fill a sequence. Null texts count as empty and give the
    end id alone. Strings that spell a special token are ordinary text.
    """
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("array<binary>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = encoding_at(path)
        for texts in batches:
            for low, high in slices(texts, 2_000_000):  # answers may come in smaller parts than texts
                found = []
                for own in texts.iloc[low:high]:
                    ids = np.array([*encoding.encode_ordinary(own), END_ID], dtype="<u4")
                    first = (len(ids) - 1) % capacity + 1
                    found.append([part.tobytes() for part in np.split(ids, np.arange(first, len(ids), capacity))])
                yield pd.Series(found, dtype=object)

    parts = docs.select(doc_id, cut.asNondeterministic()(F.coalesce(F.col(text), F.lit(""))).alias("__parts"))
    size = lambda ids: (F.octet_length(ids) / 4).cast("long")
    rows = parts.select(doc_id, size(F.col("__parts")[0]).alias("__first"), F.posexplode("__parts").alias("piece", "ids"))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("__first") + (F.col("piece") - 1) * capacity)
    return rows.select(doc_id, "piece", start.cast("long").alias("start"), size("ids").alias("length"), "ids")


def patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill a sequence exactly with two or three of ``lengths``: rows of three, the last 0 if unused."""
    known = np.zeros(capacity + 1, dtype=bool)
    known[lengths] = True
    known[0] = True
    found = []
    for first in lengths:
        second = np.arange(-(-(capacity - first) // 2), min(first, capacity - first) + 1)
        third = capacity - first - second
        keep = known[second] & known[third] & (second > 0)
        found.append(np.stack([np.full(keep.sum(), first), second[keep], third[keep]], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)


def fit_counts(ways: np.ndarray, histogram: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that lengths add up to ``histogram``.

    Multiplicative steps keep all counts positive and never increase the squared error.
    """
    target = histogram.astype(np.float64)
    target[0] = 0

    def transposed(values: np.ndarray) -> np.ndarray:
        return values[ways[:, 0]] + values[ways[:, 1]] + values[ways[:, 2]]

    def total(counts: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(ways[:, i], counts, minlength=len(target)) for i in range(3))
        out[0] = 0
        return out

    counts = np.full(len(ways), target.sum() / max(1, 3 * len(ways)))
    wanted = transposed(target)
    for _ in range(steps):
        counts *= wanted / np.maximum(transposed(total(counts)), 1e-12)
    return counts


def rounded(ways: np.ndarray, counts: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Whole counts that never use more of a length than there is; fractions carry over to the next pattern."""
    whole = np.diff(np.floor(np.cumsum(counts) + 0.5), prepend=0).astype(np.int64)
    left = histogram.copy()
    for i in np.flatnonzero(whole):
        own = [int(length) for length in ways[i] if length]
        most = min(left[length] // own.count(length) for length in own)
        whole[i] = min(whole[i], most)
        for length in own:
            left[length] -= whole[i]
    return whole


def best_fit(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and their counts for what is left: longest first, each where least room stays free.

    Equal lengths go together, so the work depends on the number of lengths and not of pieces.
    """
    open_at: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    room = np.zeros(capacity + 1, dtype=bool)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        while left:
            fits = np.flatnonzero(room[length:])
            if not len(fits):
                each = min(capacity // length, left)
                entry, free = ((length,) * each, left // each), capacity - each * length
                left -= each * (left // each)
            else:
                free = int(fits[0]) + length
                own, times = open_at[free].pop()
                each = min(free // length, left)
                used = min(times, left // each)
                if times > used:
                    open_at[free].append((own, times - used))
                room[free] = bool(open_at[free])
                entry, free = (own + (length,) * each, used), free - each * length
                left -= each * used
            open_at.setdefault(free, []).append(entry)
            room[free] = True
    return [entry for entries in open_at.values() for entry in entries]


@dataclass
class Plan:
    """Places of pieces: those of one length take its slots in order, ``times`` pieces each."""

    keys: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    #: A slot's key is its length shifted by so many bits, plus the rank of its first piece.
    SHIFT = 48

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length << self.SHIFT) + rank
        slot = np.searchsorted(self.keys, key, side="right") - 1
        return self.sequence[slot] + key - self.keys[slot], self.offset[slot]


def plan(histogram: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """Where to put ``histogram[length]`` pieces of every length up to ``capacity``."""
    left = histogram.astype(np.int64)
    ways = patterns(np.flatnonzero(left[:capacity]), capacity)
    whole = rounded(ways, SHARE * fit_counts(ways, left[:capacity]), left)
    ways, whole = ways[whole > 0], whole[whole > 0]
    for i in range(3):
        np.subtract.at(left, ways[:, i], np.where(ways[:, i] > 0, whole, 0))
    rest = best_fit(left, capacity)
    used = [*zip(map(tuple, ways.tolist()), whole.tolist()), *rest]
    rows, sequence = [], 0
    for own, times in used:
        offset = 0
        for length in own:
            if length:
                rows.append((length, sequence, offset, times))
                offset += length
        sequence += times
    slots = pd.DataFrame(rows, columns=["length", "sequence", "offset", "times"], dtype=np.int64).sort_values("length", kind="stable")
    first = slots.groupby("length")["times"].cumsum() - slots["times"]
    return Plan((slots["length"] * (1 << Plan.SHIFT) + first).to_numpy(np.int64),
                slots["sequence"].to_numpy(np.int64), slots["offset"].to_numpy(np.int64), sequence)


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: pieces of one sequence follow each other without gaps.

    Pieces are never cut, dropped or merged; equal rows are separate pieces. A length that is null, below 1 or
    above ``capacity`` has no place: both columns are null. All columns of ``pieces`` are shuffled once, so leave
    out wide ones that can be joined later.
    """
    rows = stored(pieces.withColumn("__order", F.monotonically_increasing_id()), "pieces")
    task = F.shiftright("__order", 33).alias("__task")
    fits = F.col(length).between(1, capacity)
    counts = stored(rows.where(fits).groupBy(F.col(length).cast("long").alias("__length"), task)
                    .agg(F.count("*").alias("__n")), "lengths")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("__length").agg(F.sum("__n").alias("n")).collect():
        histogram[row["__length"]] = row["n"]
    shared = rows.sparkSession.sparkContext.broadcast(plan(histogram, capacity))

    @F.pandas_udf("sequence long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sequence, offset = shared.value.place(lengths.to_numpy(np.int64), ranks.to_numpy(np.int64))
        return pd.DataFrame({"sequence": sequence, "offset": offset})

    earlier = Window.partitionBy("__length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("__length", "__task", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    own = Window.partitionBy("__length", "__task").orderBy("__order")
    ranked = (rows.where(fits).select("*", F.col(length).cast("long").alias("__length"), task)
              .withColumn("__nth", F.row_number().over(own) - 1).join(before, ["__length", "__task"])
              .withColumn("__place", place("__length", F.col("__before") + F.col("__nth"))))
    none = F.lit(None).cast("long")
    return ranked.select(*pieces.columns, F.col("__place.sequence").alias("sequence_id"), "__place.offset").unionByName(
        rows.where(~F.coalesce(fits, F.lit(False))).select(*pieces.columns, none.alias("sequence_id"), none.alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the finished sequences of packed pieces that still hold their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.reduce(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.where("sequence_id is not null").groupBy("sequence_id").agg(joined.alias("ids"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(table(spark, folder, "documents"))
    placed = pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
