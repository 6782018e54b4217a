"""Runs of repeated words against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np

from contrail.llm import periodic_runs
from contrail.llm.periodic_runs import find_runs, runs_report, search_texts


def by_brute_force(words: list) -> list[tuple[int, int, int]]:
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                runs.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapse(words: list, runs: list) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(seed: int) -> list[str]:
    """Random words, with stretches that repeat inside and across each other."""
    draw, texts = random.Random(seed), []
    for _ in range(60):
        words = []
        while len(words) < draw.choice([0, 5, 30, 200, 700]):
            part = [draw.choice("abcdefgh"[: draw.choice([1, 2, 3, 8])]) for _ in range(draw.randint(1, 12))]
            words += (part * draw.choice([1, 1, 2, 4, 5, 9]))[: draw.randint(1, 200)]
        texts.append(" ".join(words))
    return texts + texts[:10]


def thue_morse(n: int) -> str:
    """A sequence without runs, whose halves have equal hashes."""
    return " ".join("ab"[i.bit_count() % 2] for i in range(n))


def split_runs(counts, columns):
    rows = list(zip(*[c.tolist() for c in columns]))
    ends = np.cumsum(counts)
    return [rows[end - n : end] for n, end in zip(counts, ends)]


def test_equals_brute_force():
    for seed in range(15):
        texts = made_up_texts(seed)
        counts, columns, collapsed = search_texts([t.encode() for t in texts])
        for text, runs, left in zip(texts, split_runs(counts, columns), collapsed):
            wanted = by_brute_force(text.split())
            assert runs == wanted
            assert left.decode() == collapse(text.split(), wanted)


def test_equal_hashes_do_not_mislead():
    text = thue_morse(4096) + " c" * 9 + " " + thue_morse(2048)
    counts, columns, _ = search_texts([text.encode()])
    assert split_runs(counts, columns) == [[(4096, 9, 1)]]


def test_hashes_that_tell_nothing_apart(monkeypatch):
    monkeypatch.setattr(periodic_runs.Sequence, "alike", lambda self, at, shift, length: np.ones(len(at), bool))
    texts = made_up_texts(3)[:20]
    counts, columns, _ = search_texts([t.encode() for t in texts])
    assert split_runs(counts, columns) == [by_brute_force(t.split()) for t in texts]


def test_odd_rows(make_documents):
    """NULL, empty and blank texts, other white space than ASCII, repeated rows, one very long text."""
    long = "x y z " * 300_000
    rows = [(1, None, "a"), (2, "", "a"), (3, " \t\n", "a"), (4, "a\u00a0b " * 8, None), (4, "a\u00a0b " * 8, None), (None, long, "a")]
    got = {r.doc_id: r for r in find_runs(make_documents(rows), group_bytes=100).collect()}
    assert [got[i].runs for i in (1, 2, 3)] == [[]] * 3 and got[1].collapsed == ""
    assert [tuple(r) for r in got[4].runs] == [(0, 8, 1)] and got[4].collapsed == "a\u00a0b"
    assert [tuple(r) for r in got[None].runs] == [(0, 900_000, 3)] and got[None].collapsed == "x y z"
    report = {r.doc_id: r for r in runs_report(make_documents(rows)).collect()}
    assert (report[1].n_runs, report[1].start, report[1].exponent_milli) == (0, None, None)
    assert (report[4].n_runs, report[4].start, report[4].length, report[4].period, report[4].exponent_milli) == (1, 0, 8, 1, 8000)
    assert find_runs(make_documents([])).count() == 0
