"""Tiled products against comparing all pairs of made-up vectors in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from contrail.llm.embedding_dedup import similar_vectors
from tests.test_components import smallest_reachable

NAN, INF = float("nan"), float("inf")


def made_up_vectors():
    rng = np.random.default_rng(7)
    rows = []
    for size, noise in ((60, 0.02), (20, 0.04), (8, 0.045), (300, 9.0)):  # from near copies to strangers
        centre = rng.normal(size=24)
        rows += [(centre / np.linalg.norm(centre) + noise * rng.normal(size=24)).astype("f4").tolist() for _ in range(size)]
    rows += [rows[0], rows[0], [2 * x for x in rows[0]], [1e30 * x for x in rows[70]]]
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [NAN] * 24, [INF] + [0.0] * 23, [1.0, 0.0], [2.0, 0.0]]
    return rows + odd


@pytest.mark.parametrize("tile", [40, 4096])
def test_matches_all_pairs(spark, tile):
    vectors = made_up_vectors()
    usable = lambda v: bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    units = [np.array(v, "f4").astype("f8") / np.linalg.norm(np.array(v, "f4").astype("f8")) if usable(v) else None for v in vectors]
    pairs = [(a, b) for a in range(len(units)) for b in range(a) if units[a] is not None and units[b] is not None
             and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.95]
    assert 500 < len(pairs)
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, node int")
    got = {r.vec_id: r for r in similar_vectors(df, tile=tile).collect()}
    reach = smallest_reachable(pairs)
    for i in range(len(vectors)):
        assert got[i].n_links == sum(i in p for p in pairs)
        assert got[i].component_id == reach.get(i, i)
        assert got[i].kept == (reach.get(i, i) == i)


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
