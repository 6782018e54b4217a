"""Language labels against sums over all labellings, and on made-up languages."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from contrail.llm import language_id
from contrail.llm.language_id import forward_backward, identify, label_texts, labelled_passages, train

# Made up for these tests: syllables that three invented languages build words from.
SYLLABLES = {"aa": ["ka", "mo", "tis", "ren"], "bb": ["schu", "ber", "lig", "ot"], "cc": ["éo", "qua", "mo", "lle"]}


def sentence(draw: random.Random, language: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def model():
    draw = random.Random(1)
    labels = [draw.choice("abc") * 2 for _ in range(300)]
    return train([sentence(draw, language, 12) for language in labels], labels)


def test_forward_backward_sums_over_all_labellings(monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK_WORDS", 3)
    draw = np.random.default_rng(2)
    fit, follows, sizes = draw.random((9, 2)) + 0.01, draw.random((2, 2)) + 0.1, np.array([5, 0, 1, 3])
    got, at = forward_backward(fit, follows, sizes)[0], 0
    for size in sizes:
        wanted = np.zeros((size, 2))
        for labels in itertools.product(range(2), repeat=int(size)):
            weight = np.prod([fit[at + i, label] for i, label in enumerate(labels)])
            weight *= np.prod([follows[a, b] for a, b in itertools.pairwise(labels)])
            wanted[range(size), labels] += weight
        assert np.allclose(got[at : at + size], wanted / wanted.sum(1, keepdims=True))
        at += size


def test_labels_words_of_mixed_texts(model):
    draw = random.Random(3)
    right = words = 0
    for _ in range(40):
        labels = draw.sample(sorted(SYLLABLES), 3)
        text = ", ".join(sentence(draw, language, 8) for language in labels)
        chance, _ = label_texts(model, [text])
        truth = np.repeat([model.languages.index(language) for language in labels], 8)
        right, words = right + (chance.argmax(1) == truth).sum(), words + len(truth)
    assert right / words > 0.95


def test_odd_rows(spark, make_documents, model, monkeypatch):
    """NULL and empty texts, texts without letters, repeated rows, and a text of several pieces."""
    monkeypatch.setattr(language_id, "PIECE_CHARS", 50)
    long = sentence(random.Random(4), "aa", 200) + " 12 " + sentence(random.Random(5), "bb", 400)
    rows = [(1, None, "a"), (2, "", "a"), (3, "12 – !\n", "a"), (4, "Schuber ligot", None), (4, "Schuber ligot", None), (None, long, "a")]
    got = {r.doc_id: r for r in identify(make_documents(rows), model).collect()}
    assert [tuple(got[i])[1:] for i in (1, 2, 3)] == [("und", 0.0, [])] * 3
    assert got[4].language == "bb" and [tuple(p) for p in got[4].passages] == [("bb", 2)] and 0.5 < got[4].score <= 1
    assert got[None].language == "bb" and abs(got[None].score - 2 / 3) < 0.05
    assert sum(p.words for p in got[None].passages) == 600
    assert identify(make_documents(rows), model).count() == len(rows)
    assert identify(make_documents([]), model).count() == 0


def test_learns_from_labelled_rows_only(make_documents):
    docs = make_documents([(i, "some words here", "a") for i in range(20)] + [(None, None, None), (30, "", "a")])
    passages, labels = labelled_passages(docs)
    assert passages == ["some words here"] * 20 and set(labels) == {"en"}
    nothing = train(*labelled_passages(docs.where("lang IS NULL")))
    assert {r.language for r in identify(docs, nothing).collect()} == {"und"}
