"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of a fixed size. Distinct blocks are sorted and
numbered, so a block's number is its name; then neighbouring names are paired
and the pairs are numbered in turn, until one number names each whole text.
Two texts get the same name exactly when they are equal: names come from
comparing contents, not from trusting a hash.

Only grouped counts and narrow tables of names are shuffled after the first
grouping of blocks, which Spark combines before the shuffle, so thousands of
copies of one text cost no more there than one copy per task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.rows import keep_rows, row_key
from contrail.session import cut_lineage
from contrail.sources.tables import read_table

BLOCK_CHARS = 8192


def fold_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _number(distinct: DataFrame, *keys: str) -> DataFrame:
    """Sort distinct keys and add their place in that order as ``name``. The
    table is written, so a name never changes once given."""
    return cut_lineage(distinct.sort(*keys).withColumn("name", F.monotonically_increasing_id()))


def _name_blocks(rows: DataFrame, texts: DataFrame, digest) -> DataFrame:
    """``(row, place, name)`` of every block of ``rows``.

    Rows carry a short digest of each block, and names are looked up by it.
    Grouping the full blocks shows which digests stand for more than one
    content; their blocks are looked up by content instead.
    """
    contents = texts.select(F.explode("blocks").alias("block")).groupBy("block").agg(F.lit(0))
    digests = cut_lineage(contents.select(digest(F.col("block")).alias("digest")))
    counted = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("contents"))
    places = rows.select("row", F.posexplode("digests").alias("place", "digest"))
    names = _number(counted.where("contents = 1").select("digest"), "digest")
    named = places.join(names, "digest").select("row", "place", "name")

    clashing = counted.where("contents > 1").select("digest")
    if clashing.isEmpty():
        return named
    clashing = cut_lineage(clashing)
    blocks = (
        texts.select("row_key", F.posexplode("blocks").alias("place", "block"))
        .withColumn("digest", digest(F.col("block")))
        .join(clashing, "digest", "left_semi")
    )
    by_content = _number(blocks.select("block").distinct(), "block").withColumn("name", -1 - F.col("name"))
    found = (
        blocks.join(by_content, "block")
        .select("row_key", "place", "name")
        .distinct()
    )
    return named.unionByName(rows.join(found, "row_key").select("row", "place", "name"))


def _name_texts(blocks: DataFrame) -> DataFrame:
    """``(row, depth, name)``: pair neighbouring names until one is left per row.

    ``depth`` is the number of pairings; texts are equal when both agree."""
    left, done, depth = cut_lineage(blocks), [], 0
    while True:
        sized = left.groupBy("row").agg(F.max("place").alias("last"), F.first("name").alias("name"))
        done.append(sized.where("last = 0").select("row", F.lit(depth).alias("depth"), "name"))
        longer = sized.where("last > 0").select("row")
        if longer.isEmpty():
            break
        pair = F.col("place") % 2
        pairs = (
            left.join(longer, "row", "left_semi")
            .groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("place"))
            .agg(
                F.max(F.when(pair == 0, F.col("name"))).alias("one"),
                F.max(F.when(pair == 1, F.col("name"))).alias("two"),
            )
            # A last block without a neighbour is paired with a name no block has.
            .withColumn("two", F.coalesce("two", F.lit(-(2**63)).cast("long")))
        )
        pairs = cut_lineage(pairs)
        names = _number(pairs.select("one", "two").distinct(), "one", "two")
        left, depth = cut_lineage(pairs.join(names, ["one", "two"]).select("row", "place", "name")), depth + 1
    named = done[0]
    for more in done[1:]:
        named = named.unionByName(more)
    return named


def duplicate_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS, digest=F.xxhash64) -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts it belongs to.

    Texts are equal when they are identical after lower-casing A-Z. Of each
    group the row with the largest ``doc_id`` stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, row_key``. A NULL text
    counts as empty, and empty texts form a group like any other. A NULL
    ``doc_id`` is smaller than all others. Of repeated rows with the same
    ``doc_id`` and text one is kept. Other columns are not read; an empty table
    gives an empty result. ``digest`` shortens a block for lookups and affects
    speed only.
    """
    body = fold_case(F.col("text"))
    texts = docs.select(
        row_key(),
        F.sha2(body, 256).alias("text_sha256"),
        F.regexp_extract_all(body, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)).alias("blocks"),
    )
    rows = cut_lineage(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "row_key",
            "text_sha256",
            F.transform("blocks", lambda block: digest(block)).alias("digests"),
        )
    )
    names = _name_texts(_name_blocks(rows, texts, digest))
    named = cut_lineage(
        rows.select("row", "row_key", "text_sha256")
        .join(names, "row", "left")
        .fillna({"depth": -1, "name": 0})  # texts without a block are all empty
    )
    # Written first, so the join below reads both sides plainly and Spark can split a large group.
    groups = cut_lineage(
        named.groupBy("depth", "name").agg(
            F.max(F.struct("row_key.doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
        )
    )
    return named.join(groups, ["depth", "name"]).select(
        "row_key.doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def keep_one_per_text(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`duplicate_groups` keeps, with all their columns."""
    return keep_rows(docs, duplicate_groups(docs).where("kept"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, and which row of each stays."""
    return duplicate_groups(read_table(spark, tables_dir, "documents")).drop("row_key")
