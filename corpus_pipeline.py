"""Cleaning pipeline for a text corpus: five stages over the table ``documents``.

Each stage takes ``(spark, docs, folder)`` and returns the rows that go on, as
``documents`` has them; the last one adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftflow.llm import language, leaks, near_duplicates, secrets, tokens
from driftflow.llm.common import bounded_sample, stored, table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is recognised: not ``und``, and likelier than all others together."""
    model = language.train(bounded_sample(docs.where("lang is not null"), "doc_id", 20_000))
    found = language.identify(docs, model, into="__language")
    return found.where("__language.lang != 'und' and __language.score >= 0.5").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti")


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    found = leaks.find_leaks(docs, table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def no_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blank out secrets; the documents stay."""
    ratios = secrets.train(secrets.labelled_tokens(docs))
    clean = secrets.redact(secrets.find_secrets(docs, ratios, into="__secrets"), "__secrets")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids."""
    return tokens.encode(docs, into="__tokens").select(*docs.columns, F.col("__tokens.ids").alias("token_ids"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmark", no_benchmark),
    ("secrets", no_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
