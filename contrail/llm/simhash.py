"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits that change little when a text changes little. Which
fingerprints lie within a few bits of each other is found with a generalised
pigeonhole search: the bits are dealt into parts, correlated bits together, and
each part gets a threshold of its own, so that two fingerprints within the
distance must agree up to that threshold in at least one part. Parts and
thresholds are chosen by dynamic programming on the number of candidates they
would bring, estimated from a sample; the choice affects speed only.

Copies collapse first: all later steps work on distinct fingerprints. Where
very many distinct fingerprints agree in a part, comparing them pairwise would
grow with the square of their number. Those are linked through common
neighbours instead: two fingerprints within distance d have one that is at most
half as far from both, and few fingerprints fit around any one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.rows import keep_rows, row_key
from contrail.operators.components import connected_components
from contrail.session import cut_lineage
from contrail.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Fingerprints looked at to choose the parts, and shingles hashed at a time.
SAMPLE = 4000
SLICE = 1 << 18
# Up to so many fingerprints that share a part are compared pairwise.
CROWDED = 64
SEED = 42

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text`` as a signed 64-bit integer.

    Bit i is set when it is set in over half of the XXH64 values of all word
    shingles, repeats included. Shorter texts are one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    total = len(columns[-1])
    shingles = map(b" ".join, zip(*columns))
    set_bits = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, SLICE):
        size = min(SLICE, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), SEED) for _ in range(size)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``row_key, fingerprint`` for every row of ``docs``."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.select(row_key(), of("text").alias("fingerprint"))


def choose_parts(sample: np.ndarray, distance: int, rows: int) -> list[tuple[int, int]]:
    """``(bit mask, threshold)`` of each part to search.

    ``sample`` holds distinct fingerprints as unsigned integers, ``rows`` says
    how many there are in all. Thresholds plus one add up to ``distance`` plus
    one, which makes the search complete; parts that get none are not searched.
    """
    order = _bits_by_correlation(sample)
    scale = (rows / max(len(sample), 1)) ** 2
    best: tuple[float, list[tuple[int, int]]] = (np.inf, [])
    for parts in range(1, distance + 2):
        masks = [sum(1 << int(b) for b in chunk) for chunk in np.array_split(order, parts)]
        # costs[p][t + 1]: rows looked up plus candidates brought by part p at threshold t.
        costs = []
        for mask in masks:
            apart = np.bincount(_distances(sample & np.uint64(mask)), minlength=distance + 1)
            probes = [sum(comb(mask.bit_count(), k) for k in range(t + 1)) for t in range(distance + 1)]
            costs.append([0.0] + [rows * probes[t] + scale * apart[: t + 1].sum() for t in range(distance + 1)])
        # reach[s]: cheapest way for the parts so far to use s of the distance + 1 units.
        reach: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            options: dict[int, tuple[float, list[int]]] = {}
            for used, (so_far, chosen) in reach.items():
                for units in range(distance + 2 - used):
                    new = (so_far + cost[units], [*chosen, units - 1])
                    options[used + units] = min(options.get(used + units, (np.inf, [])), new)
            reach = options
        total, thresholds = reach[distance + 1]
        best = min(best, (total, [(m, t) for m, t in zip(masks, thresholds) if t >= 0]))
    return best[1]


def _bits_by_correlation(sample: np.ndarray) -> np.ndarray:
    """All bit numbers, each followed by the one most correlated with it among the rest."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = bits - bits.mean(axis=0) if len(sample) else np.zeros((1, BITS))
    alike = np.abs(centred.T @ centred)
    order = [0]
    while len(order) < BITS:
        row = alike[order[-1]].copy()
        row[order] = -1
        order.append(int(row.argmax()))
    return np.array(order)


def _distances(values: np.ndarray) -> np.ndarray:
    """Differing bits of every pair of ``values``."""
    return np.concatenate(
        [np.zeros(0, np.uint8), *(np.bitwise_count(values[i + 1 :] ^ values[i]) for i in range(len(values)))]
    ).astype(np.int64)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(mask: int, most: int) -> list[int]:
    """Every way to flip up to ``most`` bits of ``mask``, as signed integers to XOR with."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return [_signed(sum(chosen)) for k in range(most + 1) for chosen in combinations(bits, k)]


def similar_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``distance`` bits.

    ``distinct`` has each fingerprint once. Every link is between fingerprints
    within the distance; among crowded ones some links may be left out, but
    only where others join the same two.
    """
    rows = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"]
    parts = choose_parts(sample.to_numpy(np.int64).view(np.uint64), distance, rows)

    stored = _keys(distinct, [(mask, [0]) for mask, _ in parts])
    probes = _keys(distinct, [(mask, _flips(mask, threshold)) for mask, threshold in parts])
    full = cut_lineage(stored.groupBy("part", "value").count().where(F.col("count") > crowded).drop("count"))
    differ = F.bit_count(F.col("p.fingerprint").bitwiseXOR(F.col("s.fingerprint")))
    pairs = (
        probes.alias("p")
        .join(stored.join(full, ["part", "value"], "left_anti").alias("s"), ["part", "value"])
        .where((F.col("p.fingerprint") < F.col("s.fingerprint")) & (differ <= distance))
        .select(F.col("p.fingerprint").alias("a"), F.col("s.fingerprint").alias("b"))
        .distinct()
    )
    # Everything that would have been compared with a crowded part, once each.
    busy = probes.join(full, ["part", "value"], "left_semi").select("fingerprint").distinct()
    return pairs.unionByName(_through_neighbours(busy, distance))


def _keys(distinct: DataFrame, parts: list[tuple[int, list[int]]]) -> DataFrame:
    """``fingerprint, part, value``: a row for each part and each flip of its bits."""

    def of_part(number: int, mask: int, flips: list[int]) -> Column:
        own = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
        return F.transform(
            F.array(*[F.lit(f).cast("long") for f in flips]),
            lambda flip: F.struct(F.lit(number).alias("part"), own.bitwiseXOR(flip).alias("value")),
        )

    keys = F.concat(*[of_part(n, mask, flips) for n, (mask, flips) in enumerate(parts)])
    return distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")


def _through_neighbours(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links that join all ``fingerprints`` within ``distance``, without comparing pairs.

    Each one is listed under everything within half the distance. Around any
    value, all are linked to the nearest where both distances add up to no more
    than ``distance``."""
    flips = F.array(*[F.lit(f).cast("long") for f in _flips((1 << BITS) - 1, (distance + 1) // 2)])
    near = fingerprints.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"),
        F.struct(F.bit_count("flip").alias("far"), "fingerprint").alias("x"),
    )
    around = near.groupBy("middle").agg(F.collect_list("x").alias("all")).where(F.size("all") > 1)
    return (
        around.select(F.array_min("all").alias("first"), F.explode("all").alias("x"))
        .where((F.col("x.fingerprint") != F.col("first.fingerprint")) & (F.col("x.far") + F.col("first.far") <= distance))
        .select(F.col("first.fingerprint").alias("a"), F.col("x.fingerprint").alias("b"))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per row of ``docs`` with its fingerprint and its group.

    Fingerprints within ``distance`` bits are linked, and links join documents
    into groups, named by their smallest ``doc_id``.

    Returns ``doc_id, fingerprint, component_id, row_key``, the fingerprint as
    16 hexadecimal digits. NULL and wordless texts have fingerprint zero and are
    linked like any other. A NULL ``doc_id`` names a group only when all of its
    rows have none. Repeated rows each give a row. Other columns are not read;
    an empty table gives an empty result.
    """
    prints = cut_lineage(add_fingerprints(docs, shingle_words))
    joined = _components(prints, distance)
    names = _first_rows(joined).select("component", F.col("first.row_key.doc_id").alias("component_id"))
    named = cut_lineage(joined.join(names, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        "row_key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "row_key",
    )


def _components(prints: DataFrame, distance: int) -> DataFrame:
    """``fingerprint, first, component``: its first row, by ``doc_id`` with NULL last, and its group."""
    order = F.struct(F.col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min(order).alias("first")))
    groups = connected_components(similar_fingerprints(distinct.select("fingerprint"), distance))
    joined = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return cut_lineage(joined.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))


def _first_rows(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.min("first").alias("first"))


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row of ``docs`` for each group, with all its columns.

    It is the one with the smallest ``doc_id``, and of several texts with that
    id the one with the smallest hash. Rows without a ``doc_id`` come last."""
    prints = cut_lineage(add_fingerprints(docs, shingle_words))
    return keep_rows(docs, _first_rows(_components(prints, distance)).select("first.row_key"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).drop("row_key")
