"""Source mixing against a plain re-sharing loop on made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contrail.llm.mixing import cycled_weights, mix, set_targets


def plain_targets(sizes, weights, most=3.0):
    """Share out by weight, fix what is above its limit, and share the rest again."""
    fixed, total = {}, sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in fixed]
        weight = sum(weights[s] for s in open_)
        shares = {s: (total - sum(fixed.values())) * weights[s] / weight for s in open_}
        above = {s: most * sizes[s] for s in open_ if shares[s] > most * sizes[s]}
        if not above:
            return fixed | shares
        fixed |= above


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 3, 40, 500, 9000]) + rng.randrange(5) for name in "zyxbac"} | {None: 77, "ä": 12}
    order = sorted((s for s in sizes if s is not None), key=str) + [None]
    weights = {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(order)}
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    rows = {r.source: r for r in set_targets(cycled_weights(totals)).collect()}
    for source, target in plain_targets(sizes, weights).items():
        assert rows[source].target == pytest.approx(target)
        assert rows[source].rate <= 3


def test_mix_comes_near_its_targets(make_documents):
    rng = random.Random(1)
    rows = [(i, "word " * rng.randint(1, 90), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    rows += [(None, None, "a"), (None, "", None), (3, rows[3][1], rows[3][2])]
    docs = make_documents(rows)
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    got = mixed.select("doc_id", "source", F.length("text") / 5).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, mix(docs).select("doc_id", "source", F.length("text") / 5).collect()))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text or "") // 5
    targets = plain_targets(sizes, {"a": 5.0, "b": 2.0, "c": 1.0, None: 5.0})
    for source, target in targets.items():
        assert sum(r[2] or 0 for r in got if r.source == source) == pytest.approx(target, rel=0.02)
    assert max(Counter(r.doc_id for r in got if r.doc_id not in (None, 3)).values()) <= 3


def test_empty_table(make_documents):
    assert mix(make_documents([])).count() == 0
