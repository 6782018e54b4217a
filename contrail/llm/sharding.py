"""Sharding documents into equally heavy shards by histogram sort.

Documents are ordered by a hash of their text, so equal texts lie together.
Where to cut that order is found without sorting it: exact bytes below some
candidate keys are counted in all partitions at once, and new candidates are
set between the nearest two, until every cut is close enough to its place.
Then each document goes where it belongs in a single exchange.

Cuts between shards fall between texts, except in large groups of copies, which
are cut so that no group is too large for a shard. Each shard
is made of many blocks, cut in the same way, so that many tasks share the work
of numbering its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.rows import free_name
from contrail.session import cut_lineage
from contrail.sources.tables import read_table

SHARDS = 40
BLOCKS_PER_SHARD = 32
# How far a cut may be from its place, as a share of a shard.
TOLERANCE = 0.01
PROBES = 16
# Equal texts that take less than this share of a shard, or than two of the largest document, stay together.
SMALL_GROUP = 0.05
# Bytes that a document takes besides its text.
OVERHEAD = 16
COPY_BITS = 20
END = 1 << 63


def document_size() -> Column:
    """UTF-8 bytes of the text, if any, plus a fixed overhead."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long")


def order_key() -> Column:
    """Non-negative long that orders documents by text, and copies of a text by ``doc_id``."""
    text = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 1)
    low = (1 << COPY_BITS) - 1
    return text.bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(low)))


def count_below(facts: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows of ``facts`` (``key, size``) below each of the sorted ``probes``."""

    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = (np.zeros(len(probes) + 1, np.int64) for _ in range(2))
        for batch in batches:
            bucket = np.searchsorted(probes, batch["key"].to_numpy(np.int64), "right")
            np.add.at(size, bucket, batch["size"].to_numpy(np.int64))
            rows += np.bincount(bucket, minlength=len(rows))
        full = np.flatnonzero(rows)
        yield pd.DataFrame({"bucket": full, "size": size[full], "rows": rows[full]})

    found = facts.select("key", "size").mapInPandas(histogram, "bucket long, size long, rows long")
    found = found.groupBy("bucket").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).toPandas()
    below = np.zeros((2, len(probes) + 1), np.int64)
    below[:, found["bucket"].to_numpy(np.int64)] = found[["size", "rows"]].to_numpy(np.int64).T
    size, rows = below.cumsum(axis=1)[:, :-1]
    return size, rows


def find_cuts(facts: DataFrame, parts: int, allowed: float) -> tuple[np.ndarray, np.ndarray]:
    """``parts`` - 1 keys that cut ``facts`` into equally heavy parts, and the rows below each.

    A cut is at most ``allowed`` bytes from its place, or as near as a cut
    between two documents can be."""
    total, rows = facts.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    places = total * np.arange(1, parts) / parts
    keys, size, count = np.array([0, END - 1]), np.array([0, total]), np.array([0, rows])
    while True:
        after = np.clip(np.searchsorted(size, places), 1, len(keys) - 1)
        nearer = np.where(places - size[after - 1] <= size[after] - places, after - 1, after)
        low, high = keys[after - 1], keys[after]
        is_open = (np.abs(size[nearer] - places) > allowed) & (count[after] - count[after - 1] > 1) & (high - low > 1)
        if not is_open.any():
            return keys[nearer], count[nearer]
        steps = np.arange(1, PROBES + 1)
        gaps = np.unique(np.stack([low, high], 1)[is_open], axis=0)
        probes = gaps[:, :1] + np.maximum((gaps[:, 1:] - gaps[:, :1]) // (PROBES + 1), 1) * steps
        wide = gaps[:, 1:] - gaps[:, :1] > (2 * PROBES) << COPY_BITS
        probes = np.where(wide, probes >> COPY_BITS << COPY_BITS, probes)  # between texts while there is room
        probes = np.setdiff1d(probes[(probes > gaps[:, :1]) & (probes < gaps[:, 1:])], keys)
        more_size, more_count = count_below(facts, probes)
        order = np.argsort(merged := np.concatenate([keys, probes]))
        keys = merged[order]
        size, count = np.concatenate([size, more_size])[order], np.concatenate([count, more_count])[order]


def spare_groups(facts: DataFrame, cuts: np.ndarray, below: np.ndarray, every: int, small: float) -> tuple[np.ndarray, np.ndarray]:
    """Move each cut between two shards out of a small group of equal texts.

    A group of less than ``small`` bytes goes whole to the nearer side. Cuts blocks that this passes move along, so their order stays."""
    at = np.arange(every - 1, len(cuts), every)
    at = at[cuts[at] % (1 << COPY_BITS) > 0]
    start = cuts[at] >> COPY_BITS << COPY_BITS
    keys = np.unique(np.concatenate([start, cuts[at], start + (1 << COPY_BITS)]))
    if not len(at):
        return cuts, below
    size, rows = count_below(facts, keys)
    for cut, low in zip(at, start):
        one, here, two = np.searchsorted(keys, [low, cuts[cut], low + (1 << COPY_BITS)])
        if size[two] - size[one] < small:
            nearer = one if size[here] - size[one] <= size[two] - size[here] else two
            for values, new in ((cuts, keys[nearer]), (below, rows[nearer])):
                values[: cut + 1] = np.minimum(values[: cut + 1], new)
                values[cut:] = np.maximum(values[cut:], new)
    return cuts, below


def shard_documents(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with its ``shard`` from 0 and its ``slot`` in the shard from 0, without gaps.

    Shards differ in bytes by no more than the tolerance, one document and half a
    small group of equal texts, which is never split. NULL texts count as empty
    and lie with the empty ones, a NULL ``doc_id`` is ordered like any other, and
    repeated rows get slots of their own. With fewer documents than shards some
    shards are empty. Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    facts = cut_lineage(docs.select(order_key().alias("key"), document_size().alias("size")))
    blocks = shards * BLOCKS_PER_SHARD
    total, largest = facts.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    cuts, below = find_cuts(facts, blocks, tolerance * total / shards)
    cuts, below = spare_groups(facts, cuts, below, BLOCKS_PER_SHARD, max(SMALL_GROUP * total / shards, 2 * largest))
    first = np.concatenate([[0], below])

    @F.pandas_udf("int")
    def block_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(np.int64), "right"), dtype="int32")

    key, block, before = (free_name(docs, name) for name in ("order_key", "block", "rows_before"))
    starts = [(b, b // BLOCKS_PER_SHARD, int(first[b] - first[b - b % BLOCKS_PER_SHARD])) for b in range(blocks)]
    starts = spark.createDataFrame(starts, f"{block} int, shard int, {before} long")
    place = F.row_number().over(Window.partitionBy(block).orderBy(key, "doc_id"))
    return (
        docs.withColumn(key, order_key())
        .withColumn(block, block_of(key))
        .withColumn("slot", place.cast("long") - 1)
        .join(F.broadcast(starts), block)
        .withColumn("slot", F.col("slot") + F.col(before))
        .select(*[F.col(f"`{c}`") for c in docs.columns], "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard at ``path``, which must not exist yet."""
    sharded.write.mode("errorifexists").partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, tables_dir, "documents").withColumns({"size": document_size(), "text_crc32": checksum})
    return shard_documents(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
