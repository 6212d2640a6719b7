"""Near-duplicate documents by DartMinHash.

A document is a weighted set of five-word shingles, the weight being how often
a shingle occurs. Every unit of weight of every element has its own sequence of
hashed darts, the same in all documents, each with a rank and one of the
signature's coordinates. A document throws only as many darts at its weight as
it takes to reach all coordinates, and keeps the earliest rank in each. Two
documents agree in a coordinate with a probability equal to their weighted
Jaccard similarity. Bands of coordinates then bring similar documents together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftflow.llm.common import join_skewed, normalise, slices, stored, table

SHINGLE = 5
BANDS, ROWS = 20, 6
COORDINATES = BANDS * ROWS
#: Documents of a bucket that all others in it are compared with, which connects most of a group of copies.
CENTRAL = 8
#: Neighbouring classes of sizes differ by this factor, and shingles are counted in so many counters.
STEP, COUNTERS = 1.03, 1 << 18
#: Numbers of 64 bits in a text's parity bits.
PARITY = 8
#: Keys of a document that tell whether another one has met it already.
FIRST = 8


def _mix(x: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each number: the finaliser of SplitMix64."""
    x = x + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weight_units(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each unit of weight: the n-th occurrence of a shingle in a text.

    A text of fewer than five words is one shingle; one without any word is taken as it is.
    """
    words = [normalise(text).split() or [text] for text in texts]
    counts = np.array([len(own) for own in words])
    codes, names = pd.factorize(np.array([w for own in words for w in own], dtype=object))
    hashes = np.array([xxhash.xxh64_intdigest(name.encode()) for name in names], dtype=np.uint64)[codes]
    ends = np.cumsum(counts)
    place = np.arange(len(hashes)) - np.repeat(ends - counts, counts)
    left = np.repeat(counts, counts) - place
    padded = np.concatenate([hashes, np.zeros(SHINGLE, dtype=np.uint64)])
    shingle = hashes * np.uint64(3)
    for i in range(1, SHINGLE):
        shingle = shingle * np.uint64(0x9E3779B97F4A7C15) + np.where(left > i, padded[i:i + len(hashes)], np.uint64(0))
    whole = (left >= SHINGLE) | (place == 0)
    # Row number above, 40 bits of the hash below: one plain sort brings equal shingles together.
    keys = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)[whole] << np.uint64(40)
    keys = np.sort(keys | (_mix(shingle[whole], 1) >> np.uint64(24)))
    at = np.arange(len(keys))
    nth = at - np.maximum.accumulate(np.where(np.concatenate([[True], keys[1:] != keys[:-1]]), at, 0))
    return (keys >> np.uint64(40)).astype(np.int64), _mix((keys << np.uint64(24)) + nth.astype(np.uint64), 11)


def signatures(row: np.ndarray, unit: np.ndarray, texts: int) -> np.ndarray:
    """Earliest dart of each coordinate, one row of COORDINATES numbers per text."""
    weight = np.bincount(row, minlength=texts)
    # Expected darts that reach every coordinate but for a few texts, which throw twice as many.
    darts = np.full(texts, COORDINATES * (np.log(COORDINATES) + 3))
    out = np.full((texts, COORDINATES), np.inf)
    todo = np.ones(texts, dtype=bool)
    while todo.any():
        limit = darts / weight
        mine = todo[row]
        rows, units, rank = row[mine], unit[mine], np.zeros(mine.sum())
        out[todo] = np.inf
        throw = 0
        while len(rows):
            throw += 1
            dart = _mix(units, 100 + throw)
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) / 2**53)
            hit = rank <= limit[rows]
            rows, units, rank = rows[hit], units[hit], rank[hit]
            coordinate = (_mix(dart[hit], 7) % np.uint64(COORDINATES)).astype(np.int64)
            np.minimum.at(out.reshape(-1), rows * COORDINATES + coordinate, rank)
        todo = np.isinf(out).any(axis=1)
        darts = np.where(todo, darts * 2, darts)
    return _mix(out.view(np.uint64), 5)


def _units(texts: list[str]) -> list[bytes]:
    """32-bit hashes of each text's units of weight."""
    row, unit = weight_units(texts)
    ends = np.cumsum(np.bincount(row, minlength=len(texts)))
    return [own.tobytes() for own in np.split((unit >> np.uint64(32)).astype(np.uint32), ends[:-1])]


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = batch.iloc[low:high]
            row, unit = weight_units(part["text"].tolist())
            marks = signatures(row, unit, len(part))
            bands = np.zeros((len(part), BANDS), dtype=np.uint64)
            for i in range(ROWS):
                bands = _mix(bands ^ marks[:, i * BANDS:(i + 1) * BANDS], i + 1)
            ends = np.cumsum(np.bincount(row, minlength=len(part)))
            same = [xxhash.xxh64_intdigest(own.tobytes()) - (1 << 63) for own in np.split(unit, ends[:-1])]
            yield pd.DataFrame({"doc": part["doc"].to_numpy(), "bands": list(bands.view(np.int64)), "same": same})


def _list_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = batch.iloc[low:high]
            yield pd.DataFrame({"doc": part["doc"].to_numpy(), "units": _units(part["text"].tolist())})


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two texts, given the hashes of their units of weight."""
    left, right = np.frombuffer(a, dtype=np.uint32), np.frombuffer(b, dtype=np.uint32)
    if min(len(left), len(right)) < 0.5 * max(len(left), len(right)):
        return min(len(left), len(right)) / max(len(left), len(right))  # an upper bound
    shared = len(np.intersect1d(left, right))
    return shared / (len(left) + len(right) - shared)


def _verified(pairs: DataFrame, listed: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` of documents that are truly similar."""
    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) >= least for x, y in zip(a, b)], dtype=bool)

    units = lambda side: listed.select(F.col("doc").alias(side), F.col("units").alias(f"{side}_units"))
    return (pairs.join(units("a"), "a").join(units("b"), "b")
            .where(close.asNondeterministic()("a_units", "b_units")).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """``doc, root`` for every document with a link ``a, b``; ``root`` is the smallest connected one.

    Each round first links every document's larger neighbours to its smallest one, then its
    smaller neighbours; the longest path shrinks by a constant factor a round. Links are
    partially aggregated and never gathered at a document, nor at the driver.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        small = both.groupBy("a").agg(F.min("b").alias("root"), F.count("*").alias("n"))
        star = (join_skewed(both, small, "a", "n", "b").select("b", F.least("a", "root").alias("root"))
                .where("b > root").distinct())
        least = star.groupBy("b").agg(F.min("root").alias("root"), F.count("*").alias("n"))
        joined = join_skewed(star.withColumnRenamed("root", "r"), least, "b", "n", "r")
        after = (joined.select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(joined.where("r > root").select(F.col("r").alias("a"), F.col("root").alias("b")))
                 .distinct())
        after = stored(after, "links")
        # Done when every document has one link, to a document that has none itself.
        ends = after.select(F.col("b").alias("a")).distinct()
        if (after.groupBy("a").count().where("count > 1").isEmpty()
                and after.join(ends, "a", "left_semi").isEmpty()):
            return after.select(F.col("a").alias("doc"), F.col("b").alias("root"))
        links = after


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    if links.isEmpty():
        return roots
    return components(links.unionByName(roots.select(F.col("doc").alias("a"), F.col("root").alias("b"))))


def _apart(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``bucket, doc, weight, size, root, n`` of all buckets whose documents are not all connected yet."""
    parts = stored(rows.join(roots, "doc", "left").withColumn("root", F.coalesce("root", "doc")), "parts")
    mixed = (parts.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("n"))
             .where("x < y").select("bucket", "n"))
    return stored(join_skewed(parts, mixed, "bucket", "n", "doc").where("n is not null"), "apart")


def _central_links(parts: DataFrame, listed: DataFrame, least: float) -> DataFrame:
    """Links of each bucket's most central documents, those that share the most buckets, with all others in it."""
    order = Window.partitionBy("bucket").orderBy(F.desc("weight"), "doc")
    central = (parts.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= CENTRAL)
               .groupBy("bucket").agg(F.collect_list(F.struct("doc", "root", "size")).alias("central"), F.max("n").alias("most")))
    met = join_skewed(parts.select("bucket", "doc", "root", "size"), central, "bucket", "most", "doc")
    # No two texts are more similar than the shorter is long in proportion to the longer.
    others = F.filter("central", lambda c: (c["root"] != F.col("root")) & (
        F.least(c["size"], "size") >= least * F.greatest(c["size"], "size")))
    pairs = met.select(F.col("doc").alias("a"), F.explode(others["doc"]).alias("b"))
    return _verified(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), listed, least)


def size_class(size: np.ndarray) -> np.ndarray:
    return np.floor(np.log(size) / np.log(STEP) + 1e-9).astype(np.int64)


def rare_keys(units: bytes, times: np.ndarray, least: float) -> np.ndarray:
    """Keys of which two texts share one if they have a similarity of ``least`` or more.

    Texts of x and y units that are so similar share at least ``least / (1 + least) * (x + y)`` of them. If
    every text sorts its units the same way, rare ones first, two such texts share one of the first
    ``x + 1`` less that number. It depends on both sizes, so there are keys for each class of sizes of
    the other text. Edited copies that are less similar begin with what only they have.
    """
    own = np.frombuffer(units, dtype=np.uint32)
    own = own[np.lexsort((own, times[own % COUNTERS]))].astype(np.uint64)
    mine = int(size_class(np.array([len(own)]))[0])
    sizes = np.arange(int(np.ceil(least * len(own) - 1e-9)), int(len(own) / least + 1e-9) + 1)
    classes, first = np.unique(size_class(sizes), return_index=True)
    shared = np.ceil(least / (1 + least) * (len(own) + sizes[first]) - 1e-9).astype(np.int64)
    found = []
    for other, most in zip(classes.tolist(), (len(own) - shared + 1).tolist()):
        found.append(_mix(own[:max(most, 1)], 1000 + min(mine, other) * 2048 + max(mine, other)))
    return np.concatenate(found).view(np.int64)


def parity_bits(units: bytes) -> np.ndarray:
    """For each of 64 * PARITY classes of units, whether the text has an odd number of them.

    A unit that only one of two texts has changes one bit: they differ in at least as many units as bits.
    """
    classes = np.frombuffer(units, dtype=np.uint32) % np.uint32(64 * PARITY)
    odd = np.bincount(classes, minlength=64 * PARITY) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def pairs_that_meet(keyed: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` of documents that share a key, have different roots and may be similar by size and parity bits.

    ``keyed`` has ``doc, root, key``; ``known`` has ``doc, size, bits``. Two edited copies share hundreds of keys but
    are paired at one: the first in an order that is the same for all documents, the most common keys first. Each
    document knows its ``FIRST`` first keys. Only pairs that have none of these in common are made more than once.
    """
    mark = F.xxhash64("doc")
    mixed = (keyed.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("n"),
                                      F.sum(F.shiftright(mark, 32)).alias("high"),
                                      F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")).where("x < y")
             # Of the keys that the same documents have, one is enough.
             .groupBy("n", "high", "low").agg(F.min("key").alias("key")).select("key", "n"))
    own = Window.partitionBy("doc")
    nth = F.dense_rank().over(own.orderBy(F.desc("n"), "key"))
    first = F.collect_set(F.when(F.col("nth") <= FIRST, F.struct("nth", "key"))).over(own)
    before = F.slice(F.sort_array(first)["key"], F.lit(1), F.least(F.col("nth") - 1, F.lit(FIRST)))
    some = (join_skewed(keyed, mixed, "key", "n", "doc").where("n is not null")
            .withColumn("nth", nth).withColumn("before", before).join(known, "doc"))
    some = stored(some.select("key", "doc", "root", "size", "before", *[F.col("bits")[i].alias(f"p{i}") for i in range(PARITY)]), "shared")
    a, b = some.alias("x"), some.alias("y")
    differ = sum((F.bit_count(F.col(f"x.p{i}").bitwiseXOR(F.col(f"y.p{i}"))) for i in range(PARITY)), F.lit(0))
    # So many units may differ between two texts of a similarity of ``least``.
    most = (1 - least) / (1 + least) * (F.col("x.size") + F.col("y.size")) + 1e-6
    pairs = a.join(b, (F.col("x.key") == F.col("y.key")) & (F.col("x.root") < F.col("y.root")) & (differ <= most)
                   & ~F.arrays_overlap("x.before", "y.before"))
    return pairs.select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))


def _rare_links(parts: DataFrame, listed: DataFrame, least: float) -> DataFrame:
    """All links between documents of ``parts`` that are not connected yet."""
    docs = stored(parts.select("doc", "root").distinct().join(listed, "doc"), "unconnected")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for own in batch["units"]:
                times += np.bincount(np.frombuffer(own, dtype=np.uint32) % COUNTERS, minlength=COUNTERS)
        used = np.flatnonzero(times)
        yield pd.DataFrame({"counter": used, "n": times[used]})

    times = np.zeros(COUNTERS, dtype=np.int64)
    counted = docs.select("units").mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    times[counted["counter"]] = counted["n"]
    shared = docs.sparkSession.sparkContext.broadcast(times)

    @F.pandas_udf("array<long>")
    def keys(units: pd.Series) -> pd.Series:
        return pd.Series([rare_keys(own, shared.value, least) for own in units], dtype=object)

    @F.pandas_udf("array<long>")
    def bits(units: pd.Series) -> pd.Series:
        return pd.Series([parity_bits(own) for own in units], dtype=object)

    keyed = stored(docs.select("doc", "root", F.explode(keys.asNondeterministic()("units")).alias("key")), "keys")
    known = stored(docs.select("doc", (F.length("units") / 4).alias("size"), bits.asNondeterministic()("units").alias("bits")), "bits")
    pairs = pairs_that_meet(keyed, known, least)
    return _verified(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), listed, least)


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           least: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` of every document; a class is named by its smallest document id.

    Documents of a similarity of ``least`` or more are linked, and linked documents share a class.
    Case and punctuation do not count. Null and empty texts are classes of their own.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    whole = docs.where(F.col(text) != "").select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    signed = stored(whole.mapInPandas(_sign, f"doc {kind}, bands array<long>, same long"), "signed")
    # Equal documents share all bands: one of them stands for the others.
    rows = (signed.select("doc", "same", F.posexplode("bands").alias("band", "bucket"))
            .groupBy("bucket", "band", "same").agg(F.min("doc").alias("doc"))
            .select(F.xxhash64("bucket", "band").alias("bucket"), "doc"))
    buckets = (rows.groupBy("bucket").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("*").alias("n"))
               .where("n > 1"))
    rows = stored(join_skewed(rows, buckets, "bucket", "n", "doc").where("n > 1"), "buckets")
    # Shingles are listed only for documents that meet others.
    weight = stored(rows.groupBy("doc").agg(F.sum("n").alias("weight")), "weights")
    listed = stored(whole.join(weight.select("doc"), "doc", "left_semi").mapInPandas(_list_units, f"doc {kind}, units binary"), "units")
    centre = F.explode(F.array("first", "last")).alias("b")
    pairs = rows.select(F.col("doc").alias("a"), centre).where("a != b")
    roots = components(_verified(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                                 listed, least))
    # Two documents are compared already; larger buckets may hold more links.
    sized = weight.join(listed.select("doc", (F.length("units") / 4).alias("size")), "doc")
    left = stored(rows.where("n > 3").select("bucket", "doc").join(sized, "doc"), "left")
    for links in (_central_links, _rare_links):
        parts = _apart(left, roots)
        if parts.isEmpty():
            break
        roots = _merged(roots, stored(links(parts, listed, least), "links"))
    joined = roots
    # Back from the documents that stood for equal ones to all.
    equal = signed.groupBy("same").agg(F.min("doc").alias("first"), F.count("*").alias("n"))
    named = equal.join(joined, F.col("first") == F.col("doc"), "left").select(
        "same", F.coalesce("root", "first").alias("class"), "n")
    found = join_skewed(signed.select("doc", "same"), named, "same", "n", "doc").select(
        F.col("doc").alias(doc_id), F.col("class").alias("class_id"))
    empty = docs.where(F.coalesce(F.col(text), F.lit("")) == "")
    return found.unionByName(empty.select(doc_id, F.col(doc_id).alias("class_id")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))
