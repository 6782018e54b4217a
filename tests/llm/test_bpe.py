"""Chunked BPE against encoding whole texts with the reference library."""

from __future__ import annotations

import hashlib
import random

import pytest
import tokenizers
from pyspark.sql import functions as F

from contrail.llm.bpe import Tokenizer, chunk_cuts, default_tokenizer, encoding_report, tokenizer_functions

rng = random.Random(2)
PARTS = ["word", " Wort", "é", " ñ", "\n", "  ", "\t", "'s", "'ll", " 123", "!?", " ", " ", "日本", "🙂", "<|endoftext|>", "<|endof", "\0", "á", "\x1f "]
SHARED = "".join(rng.choices(PARTS, k=3000))
TEXTS = ["", " ", "\n\n ", "x" * 40_000, " " * 9000 + "end", "ä" * 5000, SHARED, "before " + SHARED + " after", SHARED * 3] + [
    "".join(rng.choices(PARTS, k=rng.choice([3, 40, 2000]))) for _ in range(300)
]


@pytest.fixture(scope="module")
def whole():
    library = tokenizers.Tokenizer.from_file(default_tokenizer())
    library.no_truncation()
    library.no_padding()
    return library


def chunked(**kwargs):
    with open(default_tokenizer(), encoding="utf-8") as file:
        return Tokenizer(file.read(), **kwargs)


@pytest.mark.parametrize("stored", [10, 8_000_000])
def test_equals_encoding_of_whole_text(whole, stored):
    tokenizer = chunked(stored_tokens=stored)
    for text in TEXTS:
        expected = whole.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode(text).tolist() == expected
        assert tokenizer.decode(expected) == whole.decode(expected, skip_special_tokens=False) == text


def test_endless_white_space(whole):
    """Stretches too long for a pattern with a look-ahead, before a word, a special token or nothing."""
    tokenizer, n = chunked(), 1_500_001
    for text in (" " * n, "\t" * n + "x", "\n" * n + " x", "a b" + "\n" * n + "<|endoftext|>", ("\u3000\n " * 20_000 + "é") * 3):
        assert tokenizer.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_shared_passages_share_chunks():
    assert len(chunk_cuts(SHARED.encode())) > 5
    tokenizer = chunked()
    tokenizer.encode(SHARED)
    before = len(tokenizer._chunks)
    tokenizer.encode("Something else first. " + SHARED)
    assert len(tokenizer._chunks) <= before + 2


def test_report(spark, make_documents, whole):
    rows = [(i, t, "a") for i, t in enumerate(TEXTS[:20])] + [(3, None, None), (None, "x", "a"), (3, None, None)]
    got = sorted(map(tuple, encoding_report(make_documents(rows), default_tokenizer()).drop("ids").collect()), key=str)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    ids = [whole.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    expected = [(r[0], len(i), sha(",".join(map(str, i))), sha(r[1] or "")) for r, i in zip(rows, ids)]
    assert got == sorted(expected, key=str)
    encode, decode = tokenizer_functions(spark, default_tokenizer())
    docs = make_documents(rows)
    assert docs.where(F.coalesce("text", F.lit("")) != decode(encode("text").ids)).count() == 0
    assert encoding_report(make_documents([]), default_tokenizer()).count() == 0
