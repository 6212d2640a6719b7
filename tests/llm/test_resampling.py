"""Resampling against plain counting, on rows made up for the test."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np

from driftflow.llm import resampling
from driftflow.llm.words import plain_words


def expected_draw(docs, target, percent, least, buckets, seed, longest=1):
    features = lambda text: resampling.grams_of(plain_words((text or "").encode()), longest)
    bucket = lambda gram: zlib.crc32(gram) % buckets
    given, wanted = (Counter(bucket(g) for text in side for g in features(text)) for side in ([t for _, t in docs], target))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1.0) * (sum(given.values()) + buckets)
                                                / ((given[b] + 1.0) * (sum(wanted.values()) + buckets))))
    rows, drawn = {}, []
    for i, text in docs:
        own = features(text)
        weight = sum(gain(bucket(g)) for g in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if len(plain_words((text or "").encode())) >= least:
            drawn.append((-rows[i][2], i))
    for rank, (_, i) in enumerate(sorted(drawn)[:percent * len(drawn) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


def made_up_docs():
    pick = random.Random(4)
    text = lambda size: " ".join(pick.choice("abcdefg") + pick.choice("xyzé") for _ in range(size))
    docs = [(i, text(pick.randint(0, 60))) for i in range(400)] + [(1000 + i, "one text of many copies " * 6) for i in range(200)]
    return docs + [(5000, None), (5001, ""), (5002, "!?"), (5003, "ax " * 100_000)], [text(30) for _ in range(10)] + [None, ""]


def test_draw_equals_plain_counting(spark):
    docs, target = made_up_docs()
    rows = spark.createDataFrame([(i, text, 1, "x") for i, text in docs], "doc_id long, text string, score int, rank string")
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    for longest, buckets in ((1, 50), (2, 1000)):
        found = resampling.resample(rows.repartition(6), wanted, percent=30, buckets=buckets, seed=7, longest=longest)
        assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == expected_draw(docs, target, 30, 20, buckets, 7, longest)


def test_clashing_hashes_do_not_merge_words():
    grams = [random.Random(i).choice([b"a", b"b", b"cc", b"ddd"]) for i in range(500)]
    for key in (lambda gram: 5, lambda gram: len(gram), lambda gram: 2**64 - 1):
        table = resampling.GramTable(grams, 1000, key)
        assert len(set(zip(grams, table.slot.tolist()))) == len(set(grams)) == len(set(table.slot.tolist()))
        assert all(table.bucket[s] == zlib.crc32(g) % 1000 and table.count[s] == grams.count(g)
                   for g, s in zip(grams, table.slot))


def test_no_documents_and_no_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    docs = spark.createDataFrame([(i, "a b c " * 10) for i in range(10)] + [(None, "a " * 30)], "doc_id long, text string")
    found = resampling.resample(docs, none, percent=20).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2] and len(found) == 11
    assert np.array_equal(resampling.bucket_gains(np.zeros(3), np.zeros(3)), np.zeros(3))
