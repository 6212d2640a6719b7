"""The corpus pipeline over the smallest tables."""

import corpus_pipeline


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    after = corpus_pipeline.run(spark, sf_small)
    assert after.columns == [*docs.columns, "token_ids"]
    kept = {r["doc_id"]: r["text"] for r in after.collect()}
    assert 0.5 * len(before) < len(kept) < len(before)
    assert all(text == before[i] or "[secret]" in text for i, text in kept.items())
