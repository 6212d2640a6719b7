"""Packing: every piece has one place, sequences are gapless and few, and ids give the texts again."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from driftflow.llm import packing

ODD_TEXTS = [None, "", " ", "  a  b\n\n c ", "it's we'll", "<|endoftext|> x", "日本語 東京", "x" * 50_000, "\n" * 9000 + "a",
             "word " * 4000, "é̈ 　 b"]


def same_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_hold_the_ids_of_the_tokenizer(spark):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(ODD_TEXTS)], "doc_id long, text string, length int")
    own = defaultdict(list)
    for row in sorted(packing.token_pieces(docs, capacity=256).collect(), key=lambda r: (r["doc_id"], r["piece"])):
        ids = np.frombuffer(row["ids"], dtype="<u4").tolist()
        assert row["start"] == len(own[row["doc_id"]]) and row["length"] == len(ids)
        assert len(ids) == 256 or row["piece"] == 0
        own[row["doc_id"]] += ids
    assert dict(own) == {i: same_ids(text) for i, text in enumerate(ODD_TEXTS)}


@pytest.mark.parametrize("shape", ["mixed", "short", "long", "one length"])
def test_few_gapless_sequences(spark, shape):
    pick = random.Random(6)
    length = {"mixed": lambda: min(512, int(pick.lognormvariate(4.5, 1)) + 1), "short": lambda: pick.randint(1, 9),
              "long": lambda: pick.randint(300, 512), "one length": lambda: 200}[shape]
    lengths = [length() for _ in range(5000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long").repartition(7)
    rows = packing.pack(pieces, capacity=512).collect()
    assert sorted((r["id"], r["length"]) for r in rows) == list(enumerate(lengths))
    least = {"long": 5000, "one length": 2500}.get(shape, -(-sum(lengths) // 512))
    assert least <= check_places(rows, 512) <= least * 1.002 + 1


def test_lengths_without_a_place_and_no_rows(spark):
    rows = packing.pack(spark.createDataFrame([(n,) for n in (None, 0, -1, 9, 8, 3, 3, 3)], "length int"), capacity=8).collect()
    assert sorted(r["length"] for r in rows if r["sequence_id"] is not None) == [3, 3, 3, 8]
    assert len(rows) == 8 and check_places([r for r in rows if r["sequence_id"] is not None], 8) == 3
    assert packing.pack(spark.createDataFrame([], "length int")).count() == 0


def test_patterns_fill_a_sequence():
    ways = packing.patterns(np.array([1, 2, 3, 5, 6]), 8)
    assert sorted(map(tuple, ways.tolist())) == [(3, 3, 2), (5, 2, 1), (5, 3, 0), (6, 1, 1), (6, 2, 0)]


def test_finished_sequences_hold_all_ids(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    pieces = packing.token_pieces(docs)
    total = pieces.selectExpr("sum(length)").first()[0]
    found = [len(r["ids"]) // 4 for r in packing.sequences(packing.pack(pieces)).collect()]
    assert sum(found) == total and max(found) <= 2048 and len(found) <= -(-total // 2048) * 1.01 + 1
