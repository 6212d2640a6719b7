"""Classes of near-duplicates against all pairs compared one by one, on texts made up for the test."""

import random

import numpy as np

from driftflow.llm import near_duplicates as nd


def edited(words, pick, times):
    words = list(words)
    for _ in range(times):
        at = pick.randrange(len(words))
        kind = pick.random()
        if kind < 0.4:
            del words[at]
        elif kind < 0.7:
            words[at] = pick.choice(words) + "x"
        else:
            words.insert(at, pick.choice(words))
    return " ".join(words)


def crowd():
    """Two texts with many more or less edited copies each, some of them copied exactly, and unrelated ones."""
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 6)))
    texts = []
    for size, copies in ((150, 250), (60, 120)):
        base = [word() for _ in range(size)]
        texts += [edited(base, pick, pick.randint(0, 9)) for _ in range(copies)]
    texts += [" ".join(word() for _ in range(80)) for _ in range(60)]
    return texts + texts[:40]


def all_links(texts, least):
    own = [set(np.frombuffer(units, dtype=np.uint32).tolist()) for units in nd._units(texts)]
    return [(i, j) for i in range(len(own)) for j in range(i)
            if len(own[i] & own[j]) >= least * len(own[i] | own[j])]


def test_classes_equal_all_pairs(spark):
    texts = crowd()
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in all_links(texts, 0.8):
        a, b = sorted((find(i), find(j)))
        root[b] = a
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: r["class_id"] for r in nd.near_duplicate_classes(docs).collect()}
    expected = {i: find(i) for i in range(len(texts))}
    # Buckets are drawn by chance: a text with a single link right at the limit may be missed.
    assert sum(found[i] != expected[i] for i in expected) <= 2


def test_similar_texts_share_a_rare_key_and_few_bits_differ():
    texts = crowd()[:300:2]
    units = nd._units(texts)
    times = np.bincount(np.concatenate([np.frombuffer(own, dtype=np.uint32) for own in units]) % nd.COUNTERS, minlength=nd.COUNTERS)
    keys = [set(nd.rare_keys(own, times, 0.8).tolist()) for own in units]
    bits = [nd.parity_bits(own) for own in units]
    links = all_links(texts, 0.8)
    assert len(links) > 500 and all(keys[i] & keys[j] for i, j in links)
    for i, j in links:
        differ = sum(bin(int(x)).count("1") for x in (bits[i] ^ bits[j]).view(np.uint64))
        assert differ <= 0.2 / 1.8 * (len(units[i]) + len(units[j])) / 4


def test_texts_with_many_common_keys_are_paired_once(spark):
    # Made-up keys: 30 texts of three groups have 60 to 100 of 100 common keys; two others share one rare key.
    pick = random.Random(3)
    rows = [(doc, doc % 3, key) for doc in range(30) for key in pick.sample(range(100), pick.randint(60, 100))]
    rows += [(doc, doc, key) for doc in (40, 41) for key in [500, *range(doc * 100, doc * 100 + 20)]]
    keyed = spark.createDataFrame(rows, "doc long, root long, key long")
    known = keyed.select("doc").distinct().selectExpr("doc", "100D AS size", f"array_repeat(0L, {nd.PARITY}) AS bits")
    met = [tuple(sorted(pair)) for pair in nd.pairs_that_meet(keyed, known, 0.8).collect()]
    assert set(met) == {(a, b) for b in range(30) for a in range(b) if a % 3 != b % 3} | {(40, 41)}
    assert len(met) < 2 * len(set(met))
