"""Near-duplicate embeddings by tiled products of int8 vectors.

Vectors are scaled to unit length and quantised to int8. Tiles of them are
multiplied with one another, and because the length of every vector's rounding
error is known, each product comes with a bound on how far it can be from the
true cosine. Only pairs that could reach the threshold are computed again in
double precision, so nothing is missed and nothing is linked wrongly.

Equal vectors collapse first. A product of two tiles gives counts per vector and
a few links that join all that is similar, never a list of all pairs, so a large
group of near copies stays small on the way. Tiles have about the same fixed
number of vectors at every scale, and their pairs are spread over all tasks. The
arithmetic grows with the square of the number of different vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.components import connected_components
from contrail.session import cut_lineage
from contrail.sources.tables import read_table

THRESHOLD = 0.95
TILE = 4096
# Rows of a tile multiplied at a time, to bound memory.
STRIP = 512
PAIRS = 1 << 17


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, safe for very large and small components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, their scale, and the length of each vector's rounding error."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(units - codes * scale[:, None], axis=1)


def linked_pairs(one: np.ndarray, two: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in two tiles of unit vectors with a cosine of at least ``threshold``, in order of the first."""
    (codes1, scale1, error1), (codes2, scale2, error2) = quantise(one), quantise(two)
    left = codes1.astype(np.float32) * scale1[:, None].astype(np.float32)
    right = (codes2.astype(np.float32) * scale2[:, None].astype(np.float32)).T
    # |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|, where |y| = 1 and |x'| <= 1 + |x - x'|;
    # the last part covers rounding of sums in single precision.
    slack = error1.max() + (1 + error1.max()) * error2 + 2.5e-7 * one.shape[1]
    least = (threshold - slack).astype(np.float32)
    for start in range(0, len(one), STRIP):
        a, b = np.nonzero(left[start : start + STRIP] @ right >= least)
        for part in range(0, len(a), PAIRS):
            i, j = a[part : part + PAIRS] + start, b[part : part + PAIRS]
            exact = np.einsum("ij,ij->i", one[i], two[j]) >= threshold
            yield i[exact], j[exact]


def multiply(tiles: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Link the vectors of two tiles, or of one tile among themselves.

    ``tiles`` has ``side`` (0 or 1), ``node, copies, vector``. Returns rows of
    ``node, links`` that count linked vectors with their copies, and rows of
    ``node, other`` that join all linked nodes."""
    first, second = tiles[tiles["side"] == 0], tiles[tiles["side"] == 1]
    alone = not (len(first) and len(second))
    if alone and tiles["within"].iloc[0]:
        second = first
    elif alone:
        return pd.DataFrame({"node": [], "links": [], "other": []}).astype("Int64")
    ids1, ids2 = (t["node"].to_numpy(np.int64) for t in (first, second))
    copies1, copies2 = (t["copies"].to_numpy(np.int64) for t in (first, second))
    one, two = (unit(np.stack(t["vector"].to_numpy()).astype(np.float64)) for t in (first, second))
    links1, links2 = np.zeros(len(one), np.int64), np.zeros(len(two), np.int64)
    lowest = np.full(len(two), len(one))  # the first vector each one on the right is linked with
    joins = [np.zeros((0, 2), np.int64)]
    for i, j in linked_pairs(one, two, threshold):
        if alone:
            i, j = i[i != j], j[i != j]
        links1 += np.bincount(i, copies2[j], len(one)).astype(np.int64)
        links2 += np.bincount(j, copies1[i], len(two)).astype(np.int64)
        # Whatever shares a partner on the right is joined through that partner's first.
        np.minimum.at(lowest, j, i)
        joins.append(np.unique(np.stack([i, lowest[j]], 1), axis=0))
    pairs = np.unique(np.concatenate(joins), axis=0)
    linked = np.flatnonzero(lowest < len(one))
    counted = [(ids1, links1)] if alone else [(ids1, links1), (ids2, links2)]
    parts = [pd.DataFrame({"node": ids[n > 0], "links": n[n > 0]}) for ids, n in counted]
    parts += [
        pd.DataFrame({"node": ids2[linked], "other": ids1[lowest[linked]]}),
        pd.DataFrame({"node": ids1[pairs[:, 0]], "other": ids1[pairs[:, 1]]}),
    ]
    return pd.concat([p.reindex(columns=["node", "links", "other"]).astype("Int64") for p in parts])


def link_vectors(nodes: DataFrame, threshold: float, tile: int = TILE) -> DataFrame:
    """``node, links, other`` from all pairs of tiles of ``nodes`` (``node, copies, vector``)."""
    count = max(1, -(-nodes.count() // tile))
    own = F.pmod(F.xxhash64("node"), F.lit(count)).cast("int")
    sides = (
        nodes.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
        .select(
            F.size("vector").alias("length"),  # vectors of different length are not compared
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
            (F.col("own") == F.col("other")).alias("within"),
            "node", "copies", "vector",
        )
    )
    return sides.groupBy("length", "low", "high").applyInPandas(
        lambda tiles: multiply(tiles, threshold), "node long, links long, other long"
    )


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id, embedding``) with its links and its group.

    Vectors are linked when their cosine is at least ``threshold``. Returns
    ``vec_id, n_links, component_id, kept``: how many other rows it is linked
    with, the smallest ``vec_id`` that links reach, and whether that is its own.

    Vectors that are NULL, empty or zero, or hold a NULL or non-finite
    component, are linked with nothing. Repeated rows are linked like different
    ones. A NULL ``vec_id`` names a group only when no other row can, and is then
    kept. Other columns are not read; an empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    has_direction = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(has_direction, F.col("embedding")).alias("vector"))
    nodes = cut_lineage(
        rows.where("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("smallest"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    found = cut_lineage(link_vectors(nodes.select("node", "copies", "vector"), threshold, tile))
    links = found.where("links IS NOT NULL").groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = cut_lineage(
        nodes.join(links, "node", "left").join(groups, "node", "left").select(
            "vector", "copies", "smallest", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "node").alias("component")
        )
    )
    names = known.groupBy("component").agg(F.min("smallest").alias("component_id"))
    known = cut_lineage(known.join(names, "component").drop("component", "smallest"))
    component = F.when(F.col("copies").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(known, "vector", "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all embeddings, whatever their labels."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
