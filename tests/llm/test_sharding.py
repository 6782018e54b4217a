"""Shards of made-up documents: equally heavy, complete and numbered without gaps."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from contrail.llm.sharding import shard_documents

rng = random.Random(4)
MANY = [(i, str(i) * rng.randint(1, 60), "a") for i in range(3000)] + [(i, "hot " * 20, "a") for i in range(3000, 5000)]
ODD = [(None, None, None), (None, "", "a"), (3, "x", "a"), (3, "x", "a"), (9, "é" * 5000, "b")]


@pytest.mark.parametrize("rows,shards", [(MANY + ODD, 7), (MANY, 40), (ODD, 40), ([], 4)])
def test_shards(make_documents, rows, shards):
    docs = make_documents(rows)
    sharded = shard_documents(docs, shards)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    got = sharded.select("doc_id", "text", "shard", "slot").collect()
    assert sorted(map(str, rows)) == sorted(str((r.doc_id, r.text, s[2])) for r, s in zip(
        sorted(got, key=lambda r: str((r.doc_id, r.text))), sorted(rows, key=lambda r: str((r[0], r[1])))))
    size, slots = defaultdict(int), defaultdict(list)
    for r in got:
        size[r.shard] += len((r.text or "").encode()) + 16
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(0 <= s < shards for s in size)
    mean, largest = sum(size.values()) / shards, max((len((t or "").encode()) + 16 for _, t, _ in rows), default=0)
    assert all(abs(size[s] - mean) <= 0.02 * mean + largest for s in range(shards))


def test_small_groups_of_copies_stay_together(make_documents):
    rows = [(i, f"text {i // 3} " * 5, "a") for i in range(9000)]
    places = defaultdict(set)
    for r in shard_documents(make_documents(rows), 5).select("text", "shard").collect():
        places[r.text].add(r.shard)
    assert all(len(p) == 1 for p in places.values())
