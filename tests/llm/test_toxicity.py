"""Toxicity scores on made-up texts whose insults are invented words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from contrail.llm.toxicity import add_score, drop_toxic, features, held_out, train

WORDS = "river table green window paper morning silver garden letter bridge".split()


@pytest.fixture(scope="module")
def sample(spark):
    """Every fifth text holds a made-up insult, short or inflected."""
    rng, rows, labels = random.Random(5), [], []
    for i in range(600):
        words = rng.choices(WORDS, k=rng.randint(5, 60))
        if i % 5 == 0:
            insult = "gub" if i % 3 == 0 else "zorkel" + rng.choice(["n", "heit", "ig", "te"])
            words.insert(rng.randrange(len(words)), insult)
        elif i % 7 == 0:
            words.append("gubel")  # harmless, though it begins like an insult
        rows.append((i, " ".join(words).capitalize()))
        labels.append((i, int(i % 5 == 0)))
    odd = [(None, "zorkeln"), (1000, None), (1001, ""), (1002, "river " * 50_000), (1, rows[1][1])]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string").withColumns(
        {"score": F.lit("kept"), "features": F.lit(1)}  # names the model also uses
    )
    return docs, spark.createDataFrame(labels + [(5, 1), (7, None), (None, 1)], "doc_id long, toxic int")


def test_finds_held_out_insults(sample):
    docs, labels = sample
    model = train(docs, labels)
    assert model.stems == ["gub ", "zork"]
    rows = add_score(docs, model, "chance").where(held_out(F.col("doc_id"))).select("doc_id", "chance").collect()
    assert len(rows) > 80
    assert all((r.chance >= 0.5) == (r.doc_id < 600 and r.doc_id % 5 == 0) for r in rows)


def test_reruns_agree(sample):
    docs, labels = sample
    scores = [
        {(r.doc_id, r.text): r.chance for r in add_score(d, train(d, labels), "chance").select("doc_id", "text", "chance").collect()}
        for d in (docs, docs.repartition(5, "text"))
    ]
    assert scores[0] == scores[1]


def test_drops_only_toxic_rows(sample):
    docs, labels = sample
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.select("doc_id").collect()) == sorted(
        [str(i) for i in range(600) if i % 5] + ["1", "1000", "1001", "1002"]
    )


def test_without_labels_nothing_is_toxic(sample):
    docs, labels = sample
    assert drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert drop_toxic(docs.limit(0), labels).count() == 0


def test_features(spark):
    """Made-up insult near a pronoun, capitals, punctuation and disguised spelling."""
    row = spark.createDataFrame([("You are a ZORK!! z0rk",), ("",)], "text string").select(features(F.col("text"), ["zork"]))
    loud, empty = (r[0] for r in row.collect())
    assert all(v > 0 for v in loud) and not any(empty)
