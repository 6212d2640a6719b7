"""Each text operator on small rows made up for the test, odd ones included."""

import itertools
import random
import re

import numpy as np
import pytest

from driftflow.llm import (html_text, language, leaks, near_duplicates, neighbours, perplexity, quality,
                           repeats, secrets, tokens)
from driftflow.llm.common import heaviest, join_skewed, normalise

ENGLISH = "the house and the river with that other thing which was there before the winter came again"
GERMAN = "das Haus und der Fluss mit dem anderen Ding welches nicht immer dort war bevor der Winter kam"


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def sentence(seed, words=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(3, 8))) for _ in range(words))


def test_normalise_agrees_with_words_of_a_pattern():
    for text in ["", "A, b!c", "Über–weiß_x «é»", "日本、東京", "\x00a\tb"]:
        assert normalise(text) == " ".join(re.findall(r"\w+", text.lower()))


def test_skewed_join_keeps_every_row(spark):
    rows = frame(spark, [(i, "hot" if i % 3 else f"k{i}") for i in range(60)], "id long, key string")
    values = rows.groupBy("key").count().where("key != 'k0'")
    found = {r["id"]: r["count"] for r in join_skewed(rows, values, "key", "count", "id", hot=1).collect()}
    assert len(found) == 60 and found[0] is None and found[1] == 40 and found[3] == 1


def test_heaviest_rows_are_cut_off_between_weights(spark):
    rows = frame(spark, [(i, n) for i, n in enumerate([1] * 20 + [2] * 5 + [3, 900, 1000, 1 << 40])], "id long, n long")
    weights = lambda most: sorted(r["n"] for r in heaviest(rows, "n", most).collect())
    assert weights(5) == [3, 900, 1000, 1 << 40] and weights(9) == [2] * 5 + weights(5) and len(weights(99)) == 29
    assert weights(0) == [] == heaviest(rows.limit(0), "n", 5).collect()


# --- language -----------------------------------------------------------------------------------

def test_language_is_recognised_and_odd_texts_are_undetermined(spark):
    rows = [(i, " ".join(random.Random(i).sample(text.split(), 8)), lang) for i, (text, lang) in enumerate(
        itertools.product([ENGLISH], ["en"] * 20))] + [
        (100 + i, " ".join(random.Random(i).sample(GERMAN.split(), 8)), "de") for i in range(20)]
    odd = [(200, None, "en"), (201, "", None), (202, "123 !!", "de"), (203, "the " * 5000, None), (204, "x" * 5000, None)]
    docs = frame(spark, rows + odd, "doc_id long, text string, lang string").withColumnRenamed("lang", "language")
    model = language.train(docs, lang="language")
    found = {r["doc_id"]: r["language"] for r in language.identify(docs, model).collect()}
    assert all(found[i]["lang"] == lang for i, _, lang in rows)
    assert [found[i]["lang"] for i in (200, 201, 202, 203)] == ["und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_words_sum_all_segmentations_however_long_they_are(spark):
    docs = frame(spark, [(i, t, "en") for i, t in enumerate([ENGLISH, ENGLISH.replace(" ", "")])], "doc_id long, text string, lang string")
    model = language.train(docs)
    pieces = language.pieces_at(model.vocabulary)
    weight = model.pieces[:, 0].clip(language.LEAST_LOG)
    for text in ["winter", ENGLISH.replace(" ", ""), ENGLISH.replace(" ", "") * 20]:
        word = "▁" + text
        total = [0.0] + [-np.inf] * len(word)
        numbers = {name: i for i, name in enumerate(pieces.names)}
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - 40), end):
                if word[start:end] in numbers:
                    total[end] = np.logaddexp(total[end], total[start] + weight[numbers[word[start:end]]])
        assert model.score([text])[0, 0] == pytest.approx(total[-1], rel=2e-3)


def test_language_without_training_rows(spark):
    docs = frame(spark, [(1, "hello")])
    model = language.train(docs.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert language.identify(docs, model).first()["language"]["lang"] == "und"


# --- leaks --------------------------------------------------------------------------------------

def distance_to_substring(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_bit_parallel_distance_equals_the_table_method():
    pick = random.Random(1)
    for _ in range(300):
        pattern = "".join(pick.choice("abc") for _ in range(pick.randint(1, 12)))
        text = "".join(pick.choice("abc") for _ in range(pick.randint(0, 30)))
        assert leaks.best_match(pattern, leaks.masks_of(pattern), text)[0] == distance_to_substring(pattern, text)


def test_leaks_are_found_despite_edits(spark):
    item = sentence(5, 30)
    edited = item.replace(item.split()[10], "zz", 1)
    docs = frame(spark, [(1, f"{sentence(1)} {item.upper()}! {sentence(2)}"), (2, f"{edited}"), (3, sentence(3)),
                         (4, None), (5, ""), (6, item), (6, item)])
    items = frame(spark, [(7, item), (7, item), (8, None), (9, "tiny")], "item_id long, text string")
    found = leaks.find_leaks(docs, items, block=1)
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 2, 6, 6]
    hit = found.where("doc_id = 1").first()
    assert hit["distance"] == 0 and normalise(docs.first()["text"])[hit["start"]:hit["end"]] == normalise(item)
    assert leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_items_with_recurring_pieces_are_found_like_by_brute_force():
    pick = random.Random(9)
    items, texts = [], []
    for number in range(250):
        part = "".join(pick.choice("abc") for _ in range(pick.randint(2, 6)))
        item = "".join(pick.choice([part, part, part[::-1], "ab"]) for _ in range(pick.randint(12, 25)))[:90]
        body = list(item)
        for _ in range(pick.randint(0, int(len(item) * 0.06) + 2)):
            body[pick.randrange(len(body))] = pick.choice("abcd")
        items.append((number, item))
        texts.append(part * pick.randint(0, 9) + "".join(body) + part * pick.randint(0, 9))
    for (number, item), text in zip(items, texts):
        found = [hit[0] for hit in leaks.Finder([(number, item)], 0.06, 1).find(text)]
        assert found == [number] * (distance_to_substring(item, text) <= int(len(item) * 0.06)), (item, text)


def test_short_items_must_be_whole_words():
    finder = leaks.Finder([(1, "Is it?"), (2, "it")], 0.06, 1)
    assert sorted(hit[:3] for hit in finder.find("This item: is it so")) == [(1, 10, 15), (2, 13, 15)]
    assert [hit[0] for hit in finder.find("this item is item")] == []


# --- near-duplicates ----------------------------------------------------------------------------

def test_classes_equal_exact_similarity(spark):
    base = [sentence(i, 80) for i in range(12)]
    texts = base + [t.upper() for t in base[:4]] + [" ".join(t.split()[:78]) for t in base[4:8]] + [
        " ".join(t.split()[:40] + sentence(99 + i, 40).split()) for i, t in enumerate(base[8:])]
    texts += ["", None, "!!!", "!!!", "a b", "A, b", "w " * 3000]
    docs = frame(spark, list(enumerate(texts)))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    want = {i: i for i in range(len(texts))} | {12 + i: i for i in range(8)} | {27: 26, 29: 28}
    assert found == want


def test_copies_meet_in_a_bucket_of_many_other_texts(spark, monkeypatch):
    sign = near_duplicates._sign

    def one_bucket(batches):
        for part in sign(batches):
            yield part.assign(bands=[[1]] * len(part))

    monkeypatch.setattr(near_duplicates, "_sign", one_bucket)
    texts = [sentence(i) for i in range(200)]
    texts[21], texts[150] = texts[20] + " more", texts[140] + " more"
    found = near_duplicates.near_duplicate_classes(frame(spark, list(enumerate(texts)))).collect()
    assert {r["doc_id"]: r["class_id"] for r in found if r["doc_id"] != r["class_id"]} == {21: 20, 150: 140}


def test_no_documents_no_classes(spark):
    assert near_duplicates.near_duplicate_classes(frame(spark, [])).count() == 0


# --- repeats ------------------------------------------------------------------------------------

def test_a_passage_inside_a_line_goes_from_the_later_text(spark):
    passage = " ".join(sentence(40 + i, 9).capitalize() + "." for i in range(8))
    texts = [f"Start here now please. {passage} End.", f"{sentence(1, 9)} and {passage}\n{sentence(2, 9)}", sentence(3), None, ""]
    docs = frame(spark, list(enumerate(texts)))
    found = repeats.repeated_passages(docs)
    row = found.collect()
    assert [(r["doc_id"], r["kept_in"]) for r in row] == [(1, 0)] and row[0]["words"] >= 60
    clean = {r["doc_id"]: r["text"] for r in repeats.remove_passages(docs, found).collect()}
    assert clean[1] == texts[1][:row[0]["start"]] + texts[1][row[0]["end"]:]
    assert all(clean[i] == texts[i] for i in (0, 2, 3, 4))


def test_words_pasted_into_a_sentence_go_exactly(spark):
    long, short = sentence(50, 60), sentence(51, 20)
    texts = [f"{sentence(4, 9)} {long} {sentence(5, 9)}. {short} {sentence(6, 5)}", f"{sentence(7, 7)} {long.upper()} {sentence(8, 3)}",
             f"{sentence(9, 30)}\n{short} {sentence(10, 4)}", " ".join(short.split()[:19]), " \n "]
    found = repeats.repeated_passages(frame(spark, list(enumerate(texts)))).collect()
    assert {(r["doc_id"], texts[r["doc_id"]][r["start"]:r["end"]], r["words"], r["kept_in"]) for r in found} == {
        (1, long.upper(), 60, 0), (2, short, 20, 0)}


def test_repeated_stretches_are_those_of_a_plain_search(spark):
    pick = random.Random(3)
    phrases = [sentence(60 + i, n) for i, n in enumerate([3, 9, 14, 21, 33, 90])] + ["so " * 30, "to and fro " * 12]
    texts = [(i, " ".join(pick.choice(phrases) for _ in range(5))) for i in range(25)]
    docs = texts + [(100, texts[3][1]), (101, texts[3][1] + "  x"), (102, sentence(70, 40)), (103, "a\n b")]
    places = {}
    for doc, text in docs:
        words = text.split()
        for at in range(len(words) - 19):
            places.setdefault(tuple(words[at:at + 20]), []).append((doc, at))
    expected = {(doc, at + i) for found in places.values() for doc, at in found
                if doc > found[0][0] or at >= found[0][1] + 20 for i in range(20)}
    rows = repeats._repeated_stretches(frame(spark, docs, "doc long, text string"), "bigint", 20).collect()
    assert {(r["doc"], word) for r in rows for word in range(r["word"], r["until"])} == expected
    text = dict(docs)
    assert all(text[r["doc"]][r["start"]:r["end"]].split() == text[r["doc"]].split()[r["word"]:r["until"]] for r in rows)


def test_a_copied_text_is_not_spelled_out_stretch_by_stretch(spark):
    copies = frame(spark, [(i, sentence(80, 500)) for i in range(3)], "doc long, text string")
    rows = repeats._repeated_stretches(copies, "bigint", 20).collect()
    assert sorted((r["doc"], r["word"], r["until"], r["kept_in"]) for r in rows) == [(1, 0, 500, 0), (2, 0, 500, 0)]


def test_different_texts_with_one_id_keep_their_own_passages(spark):
    one, other = sentence(90, 40), sentence(91, 25)
    docs = frame(spark, [(1, one), (2, other), (5, f"x {one}"), (5, f"{other} y"), (None, one)])
    found = {(r["doc_id"], r["start"], r["end"]) for r in repeats.repeated_passages(docs).where("doc_id is not null").collect()}
    assert found == {(5, 0, len(one) + 2)}


# --- secrets ------------------------------------------------------------------------------------

def test_fixed_patterns_follow_the_rules_and_random_strings_are_added(spark):
    # All credentials here are made up for the test.
    key, digest = "AKIA" + "ABCDEFGH12345678", "0123456789abcdef" * 2
    texts = [f'é password = "hunter2hunter2" {key} x', "token= secret: abcdefgh", digest, None, "",
             "see qZ8xK2vW9pL4mT7rB3nY6cJ1 there"]
    docs = frame(spark, list(enumerate(texts)))
    pick = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    samples = frame(spark, [("".join(pick.choice(letters) for _ in range(40)), True) for _ in range(300)]
                    + [("".join(ENGLISH.split()), False)] * 30 + [(None, True)], "token string, random boolean")
    found = {r["doc_id"]: r["secrets"] for r in secrets.find_secrets(docs, secrets.train(samples)).collect()}
    assert [(secrets.KINDS[s["kind"]], texts[0][s["start"]:s["end"]]) for s in found[0]] == [
        ("assign", 'password = "hunter2hunter2'), ("access", key)]
    assert not found[1] and not found[3] and not found[4]
    assert [secrets.KINDS[s["kind"]] for s in found[2]] == ["hex"]
    assert [s["value"] for s in found[5]] == ["qZ8xK2vW9pL4mT7rB3nY6cJ1"]
    clean = secrets.redact(secrets.find_secrets(docs, secrets.train(samples)), "secrets").orderBy("doc_id").collect()
    assert clean[0]["text"] == 'é [secret]" [secret] x' and clean[3]["text"] is None


# --- pages --------------------------------------------------------------------------------------

def test_main_text_leaves_furniture_out(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=x>Home</a></ul></nav>"
            "<div class='ad'>Buy, now.</div><article><h1>Head &amp; line</h1><p><b>One,\n two.<br><p>Three; four, five. "
            "Six.</p></article><div id=comments><p>Nice, great, good.</p></div><footer>&copy; me</footer>")
    docs = frame(spark, [(1, page), (2, None), (3, ""), (4, "plain text, no tags"), (5, "<<<p")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(docs).collect()}
    assert found[1] == "Head & line\n\nOne, two.\n\nThree; four, five. Six."
    assert found[2] == "" and found[3] == "" and found[4] == "plain text, no tags"


@pytest.mark.parametrize("paragraphs", [1, 10, 40])
def test_lists_and_links_of_an_article_stay_however_long_it_is(paragraphs):
    items = [sentence(i, 9) for i in range(12)]
    text = [f"{sentence(i, 30)}, {sentence(i + 99, 30)}." for i in range(paragraphs)]
    page = ("<body><nav>Home</nav><article>" + "".join(f"<p>{t}</p>" for t in text) + "<ul>"
            + "".join(f"<li>{t}</li>" for t in items) + "</ul><p><a href='x'>Source of it</a></p></article></body>")
    assert html_text.main_blocks(page) == [*text, *items, "Source of it"]


@pytest.mark.parametrize("around", [
    "<div class='content has-sidebar'>{}</div>", "<article class='post comments-open'>{}</article>", "<form>{}</form>",
    "<article><svg/>{}</article>", "<form><div class=page-banner><main>{}</main></div></form>", "<article>{}</article>",
    "<div>{}</div>", "<section id=related-work>{}</section>"])
def test_the_article_is_found_whatever_wraps_it(around):
    text = [f"{sentence(i, 30)}, {sentence(i + 99, 30)}." for i in range(6)]
    inner = f"<p>{text[0]}</p><section id='related-work'><p>{text[1]}</p></section>" + "".join(f"<p>{t}</p>" for t in text[2:])
    page = ("<body><nav><a href=x>Home</a></nav><div class=ad><p>Buy it now, or never.</p></div>" + around.format(inner)
            + "<div id=comments><article><p>" + f"{sentence(7, 90)}, yes. " * 9 + "</p></article></div>"
            + "<div><p>An unrelated paragraph, which stands elsewhere.</p></div><footer>Bye.</footer></body>")
    assert html_text.main_blocks(page) == text


def test_a_headline_above_the_article_stays():
    text = [f"{sentence(i, 30)}, {sentence(i + 99, 30)}." for i in range(3)]
    page = "<h1>Title</h1><div>" + "".join(f"<p>{t}</p>" for t in text) + "</div><div><p>Else, where.</p></div>"
    assert html_text.main_blocks(page) == ["Title", *text]


# --- neighbours ---------------------------------------------------------------------------------

def test_neighbours_reach_the_recall_of_brute_force(spark):
    data = np.random.default_rng(1).standard_normal((600, 16)).astype(float)
    data[5] = data[4]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16),
                                                             (903, [None] + [1.0] * 15)]
    vectors = frame(spark, rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors.where("vec_id % 20 = 0 or vec_id = 903"), vectors).toPandas()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -2
        hits += len(set(np.argsort(-score, kind="stable")[:5]) & set(own["vec_id"]))
        assert np.allclose(own.sort_values("rank")["score"], score[own.sort_values("rank")["vec_id"]])
    assert found["query_id"].nunique() == 30 and hits / 150 >= 0.9
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_small_tables_give_all_neighbours(spark):
    for size in (1, 2, 4, 7):
        data = np.random.default_rng(size).standard_normal((size, 64))
        vectors = frame(spark, [(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
        found = neighbours.nearest(vectors, vectors).toPandas()
        assert len(found) == size * min(5, size - 1)
        assert all(sorted(own["rank"]) == list(range(1, len(own) + 1)) for _, own in found.groupby("query_id"))


# --- quality ------------------------------------------------------------------------------------

def test_quality_separates_held_out_texts(spark):
    good = [(i, sentence(i, 40), 1) for i in range(80)]
    bad = [(100 + i, " ".join([w + "$$$" for w in sentence(i, 40).split()]), 0) for i in range(80)]
    rows = frame(spark, good + bad + [(300, None, 1), (301, "", None)], "doc_id long, text string, label int")
    weights = quality.learn(rows.where("doc_id % 2 = 0"))
    found = quality.score(rows, weights).collect()
    assert all((r["quality"] >= 0.5) == (r["label"] == 1) for r in found if r["doc_id"] < 300)
    assert all(0 <= r["quality"] <= 1 for r in found)
    assert quality.learn(rows.limit(0)).any() == 0


# --- language model -----------------------------------------------------------------------------

def test_scores_of_known_and_unknown_text(spark):
    texts = [(i, " ".join(random.Random(i).sample(ENGLISH.split(), 12))) for i in range(200)]
    docs = frame(spark, texts + [(900, "qzj xkv " * 10), (901, None), (902, "")])
    found = {r["doc_id"]: r for r in perplexity.score(docs, docs.where("doc_id < 150")).collect()}
    assert found[199]["bits_per_byte"] < 2.5 < found[900]["bits_per_byte"]
    assert found[901]["n_tokens"] == 1 and found[901]["base_score"] == pytest.approx(found[902]["base_score"])
    assert found[0]["n_tokens"] == found[0]["n_known"] == 13 and found[900]["n_known"] == 1
    total = sum(len(t.split()) + 1 for _, t in texts[:150])
    words = len(set(ENGLISH.split())) + 1
    assert found[901]["base_score"] == pytest.approx(np.log10(150.5 / (total + 0.5 * (words + 1))))


# --- tokens -------------------------------------------------------------------------------------

def test_tokens_decode_to_the_text_on_the_cheapest_path(spark):
    texts = ["", "Hello world", " two  spaces\n\n日本 xҖy\t", "é\x00z 𝒳", "a" * 3000, None, "same", "same"]
    docs = frame(spark, list(enumerate(texts)))
    coded = tokens.encode(docs).select("doc_id", "text", "tokens.*")
    back = {r["doc_id"]: r for r in tokens.decode(coded, into="again").collect()}
    assert all(back[i]["again"] == (t or "") and back[i]["exact"] for i, t in enumerate(texts))
    pieces = tokens.tokenizer_at(language.default_vocabulary()).pieces
    numbers = {name: i for i, name in enumerate(pieces.names)}
    text = "▁shortest▁path"
    best = [0.0] + [np.inf] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(end):
            if text[start:end] in numbers:
                best[end] = min(best[end], best[start] + pieces.cost[numbers[text[start:end]]])
    ids = tokens.tokenizer_at(language.default_vocabulary()).encode(["shortest path"])[0]
    assert pieces.cost[ids].sum() == pytest.approx(best[-1])


