"""Ranked search against SQL on given tables and against plain counting on rows made up for the test."""

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from driftflow.llm import search
from driftflow.llm.words import plain_words, word_slices


def listed(rows):
    return sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in rows)


def test_words_are_runs_of_letters_digits_and_other_characters():
    for text in ["", "A, b!c", "Über–weiß_x «é» 12a", "日本、東京", "\x00a\tb\x1cC", "É"]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        expected = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        assert [word.decode() for word in plain_words(text.encode())] == expected


def test_slices_cover_all_texts_in_order():
    texts = [b"a b", b"", b"c " * 30, b"d", b"e", b"f"]
    found = list(word_slices(texts, limit=10, most=2))
    assert [i for low, high, _ in found for i in range(low, high)] == list(range(6))
    assert [own for _, _, words in found for own in words] == [text.split() for text in texts]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_search_equals_sql(spark, sf_small, scale):
    folder = sf_small.replace("sf0.001", scale)
    with duckdb.connect() as db:
        for name in ("documents", "benchmark"):
            db.execute(f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')")
        expected = sorted(db.execute(search.DOCUMENTS_FOR_BENCHMARK_SQL).fetchall())
    assert listed(search.documents_for_benchmark(spark, folder).collect()) == expected and expected


def count_scores(docs, items, most):
    words = {i: [w.decode() for w in plain_words((text or "").encode())] for i, text in docs}
    words = {i: own for i, own in words.items() if own}
    total, out = sum(map(len, words.values())), []
    for item, text in items:
        scores = Counter()
        for term in plain_words((text or "").encode()):
            holders = [i for i, own in words.items() if term.decode() in own]
            weight = math.floor(1000 * math.log((2 * len(words) + 2) / (2 * len(holders) + 1)))
            for i in holders:
                times, length = words[i].count(term.decode()), 75 + 25 * len(words[i]) * len(words) // total
                scores[i] += weight * (10**9 * times // (1000 * times + 12 * length))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:most]
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


def test_ties_copies_nulls_and_clashing_columns(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 150)  # several blocks of items
    pick = random.Random(3)
    text = lambda size: " ".join(pick.choice("abcdefghijklmnopqrstuvwxyz") * 2 for _ in range(size))
    docs = [(i, text(pick.randint(1, 40))) for i in range(300)]
    docs += [(1000 + i, "same copy of one text") for i in range(60)] + [(2000, None), (2001, ""), (2002, "... !"), (2003, "aa " * 50_000)]
    items = [(1, "copy of one"), (2, text(9)), (3, None), (4, "unknown"), (5, "aa aa bb"), (6, text(30)), (6, text(30))]
    rows = spark.createDataFrame([(i, own, "x", 1) for i, own in docs], "doc_id long, text string, item string, size int")
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    single = [item for item in items if item[0] != 6]
    found = listed(search.search(rows.repartition(5), asked, most=7).collect())
    assert [row for row in found if row[0] != 6] == count_scores(docs, single, 7)
    assert [row[2] for row in found if row[0] == 1] == list(range(1000, 1007))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(none, items).count() == 0
    assert search.search(items.toDF("doc_id", "text"), items.limit(0)).count() == 0
