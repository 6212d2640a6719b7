"""Secret scan: fixed credential patterns plus character Markov models.

The patterns find assigned credentials, cloud access keys and long hexadecimal
runs. Two first-order Markov models over characters, one of random strings and
one of ordinary identifiers, then judge every other long token by the mean
log-likelihood ratio of its character pairs. Everything runs as SQL functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftflow.llm.common import table

ASSIGN = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
#: A token the Markov models judge; shorter ones carry too little evidence.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
#: Tokens are written in characters from '+' (43) to 'z' (122).
FIRST, WIDTH = 43, 80


def _matches(text: Column, pattern: str, kind: int, may: Column, value: Column | None = None,
             least: int = 0) -> Column:
    """Spans of all matches, in order: what lies between the matches gives their offsets.

    ``may``: a cheap test that every text with a match passes; it spares the others the pattern.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if value is None else value
    between = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,kind:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, row: Column) -> Column:
        begin = state["at"] + F.length(row["gap"])
        end = begin + F.length(row["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        row["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    rows = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("match"),
                        values.alias("value"))
    spans = F.aggregate(rows, start, step, lambda state: state["spans"])
    kept = F.filter(spans, lambda s: F.length(s["value"]) >= least)
    return F.when(may & text.rlike(pattern), kept).otherwise(none)


def base_spans(text: Column, long: Column) -> Column:
    """Spans of the fixed patterns by start, then kind: ``array<struct<start,end,kind,value>>``.

    Offsets count code points, ``end`` is exclusive, ``value`` is the secret itself.
    Matches of a kind do not overlap; those with too short a value are left out. ``long``
    tells whether the text has a token as long as the shortest hexadecimal secret.
    """
    low = F.lower(text)
    named = low.contains("passw") | low.contains("secret") | low.contains("token") | low.contains("api")
    assigned = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    return F.array_sort(F.concat(
        _matches(text, ASSIGN, 0, named, assigned, 8),
        _matches(text, ACCESS, 1, text.contains("AKIA"), least=16), _matches(text, HEX, 2, long)))


def labelled_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Samples for the models: values the patterns found (random) and all other long tokens."""
    whole = F.coalesce(F.col(text), F.lit(""))
    tokens = F.regexp_extract_all(whole, F.lit(r"[A-Za-z0-9+/_=-]{12,}"), F.lit(0))
    known = base_spans(F.col("text"), F.exists("tokens", lambda t: F.length(t) >= 32))
    found = (docs.select(whole.alias("text"), tokens.alias("tokens"))
             .select("tokens", F.transform(known, lambda s: s["value"]).alias("known")))
    plain = F.filter("tokens", lambda t: ~F.exists("known", lambda k: t.contains(k) | k.contains(t)))
    labelled = lambda values, random: F.transform(values, lambda v: F.struct(
        v.alias("token"), F.lit(random).alias("random")))
    return (found.select(F.explode(F.concat(labelled(F.col("known"), True), labelled(plain, False))).alias("t"))
            .select("t.*"))


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of character pairs, from rows ``token``, ``random``.

    Pairs are counted by Spark; at most 2 x 80 x 80 counts reach the driver. Rare
    pairs lean on how common their second character is. Null tokens or labels are ignored;
    without any sample all ratios are 0, and nothing is judged random.
    """
    chars = F.split("token", "")
    pairs = (samples.where("token is not null and random is not null")
             .select("random", F.explode(F.zip_with(chars, F.slice(chars, 2, 1 << 30), lambda a, b: F.concat(a, b))).alias("pair"))
             .where(F.col("pair").rlike(r"^[+-z][+-z]\z")).groupBy("random", "pair").count().collect())
    counts = np.zeros((2, WIDTH, WIDTH))
    for row in pairs:
        counts[int(row["random"]), ord(row["pair"][0]) - FIRST, ord(row["pair"][1]) - FIRST] += row["count"]
    single = counts.sum(axis=1, keepdims=True) + 0.1
    single /= single.sum(axis=2, keepdims=True)
    model = np.log((counts + 5 * single) / (counts.sum(axis=2, keepdims=True) + 5))
    return (model[1] - model[0]).ravel()


def find_secrets(docs: DataFrame, ratios: np.ndarray, text: str = "text", into: str = "secrets",
                 threshold: float = 0.5) -> DataFrame:
    """Add ``into``: all spans by start, then kind, as ``array<struct<start,end,kind,value>>``.

    ``kind`` indexes KINDS. A token is ``random`` when the mean ratio of its character
    pairs exceeds ``threshold`` and no fixed pattern covers part of it. Null text counts
    as empty and has no spans; an existing column ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    table_ = F.lit(ratios)

    def score(token: Column) -> Column:
        codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST)
        pairs = F.zip_with(codes, F.slice(codes, 2, 1 << 30), lambda a, b: F.get(table_, a * WIDTH + b))
        total = F.aggregate(pairs, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
        return total / (F.length(token) - 1)

    known = F.col("__known")
    clear = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    judged = F.filter(_matches(whole, TOKEN, 3, F.col("__long")), lambda s: clear(s) & (score(s["value"]) > threshold))
    return (docs.withColumn("__long", whole.rlike(TOKEN))
            .withColumn("__known", base_spans(whole, F.col("__long")))
            .withColumn(into, F.array_sort(F.concat(known, judged))).drop("__long", "__known"))


def redact(docs: DataFrame, spans: str, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every span's text by ``mark``; overlapping spans share one mark."""
    whole = F.col(text)
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        ahead = span["start"] >= state["at"]
        gap = F.substring(whole, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(ahead, F.concat(state["out"], gap, F.lit(mark)))
                        .otherwise(state["out"]).alias("out"))

    clean = F.aggregate(F.col(spans), begin, step, lambda s: F.concat(
        s["out"], F.substring(whole, s["at"] + 1, F.length(whole))))
    return docs.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(whole))


def _names(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of their spans, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train(labelled_tokens(docs)))
    of = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"),
                        F.sha2(_names(base), 256).alias("base_sha256"), _names(F.col("secrets")).alias("spans"))
