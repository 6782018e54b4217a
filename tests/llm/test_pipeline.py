"""The pipeline on made-up tables: every stage's decisions show in the result."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    rng = random.Random(3)
    words = [f"w{i}x" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(300)]
    texts += [t + " zorkelig" for t in texts[:60]]  # a made-up insult
    texts += [texts[100].upper(), texts[101], None, ""]
    docs = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = [(i, 1, int(i >= 300)) for i in range(360)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = after
        kept[name] = sorted({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept["toxicity"] == [*range(300), 360, 361, 362, 363]
    assert kept["exact_dedup"] == [i for i in kept["toxicity"] if i not in (100, 101, 362)]
    assert len(kept["near_dedup"]) >= 295
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in encoded.select("doc_id").collect()} == set(kept["mixing"])
    assert encoded.where("n_tokens != size(ids)").count() == 0
