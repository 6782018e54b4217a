"""SimHash groups against comparing every pair of made-up documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from contrail.llm.simhash import (
    choose_parts, fingerprint, keep_one_per_group, near_duplicate_groups, similar_fingerprints,
)
from contrail.operators.components import connected_components
from tests.test_components import smallest_reachable


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(values, distance):
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
    return smallest_reachable(pairs)


@pytest.mark.parametrize("distance,crowded", [(1, 64), (2, 64), (2, 2), (3, 64), (3, 1)])
def test_links_match_all_pairs(spark, distance, crowded):
    """Random clusters: a few bits flipped around some centres, one of them large."""
    rng = random.Random(distance)
    values = set()
    for size in (150, 20, 5, 1, 1):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(size)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = similar_fingerprints(df, distance, crowded)
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= distance for r in links.collect())
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == components_of(signed, distance)


def test_parts_cover_the_distance():
    sample = np.random.default_rng(1).integers(0, 2**63, 500).astype(np.uint64)
    for rows in (500, 10**6, 10**10):
        parts = choose_parts(sample, 2, rows)
        assert sum(t + 1 for _, t in parts) == 3
        assert sum(m.bit_count() for m, _ in parts) == len({b for m, _ in parts for b in range(64) if m >> b & 1})


def test_documents(make_documents):
    words = [f"w{i}" for i in range(400)]
    rows = [(i, t, "a") for i, t in enumerate([
        " ".join(words), " ".join(words).upper(), " ".join(words[:-1]), "one", "One\x0btwo", "one two", None, "",
        " \n", "a b c", "a b c", "Ünï " * 30,
    ])] + [(None, "one", "a"), (3, "one", "b"), (None, "lonely words here now", "a")]
    got = near_duplicate_groups(make_documents(rows)).collect()
    assert len(got) == len(rows)
    prints = {(r[0], plain_fingerprint(r[1])) for r in rows}
    assert {(r.doc_id, int(r.fingerprint, 16)) for r in got} == prints
    reach = components_of({p for _, p in prints}, 2)
    members = {}
    for doc_id, value in prints:
        members.setdefault(reach.get(value, value), []).append(doc_id)
    for r in got:
        value = int(r.fingerprint, 16)
        assert r.component_id == min((i for i in members[reach.get(value, value)] if i is not None), default=None)
    kept = keep_one_per_group(make_documents(rows)).collect()
    assert len(kept) == len(members)


def test_empty_table_and_native_hash(spark, make_documents):
    assert near_duplicate_groups(make_documents([])).count() == 0
    assert fingerprint("Hello") == spark.range(1).select(F.xxhash64(F.lit("hello"))).first()[0]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_one_row_stays_where_ids_are_missing_or_repeated(spark, doc_id):
    words = " ".join(f"w{i}" for i in range(400))
    texts = [words, words.upper(), words.title(), "quite another text"]
    docs = spark.createDataFrame([(doc_id, text) for text in texts], "doc_id long, text string")
    kept = [r.text.lower() for r in keep_one_per_group(docs).collect()]
    assert sorted(kept) == ["quite another text", words]
