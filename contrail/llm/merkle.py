"""A Merkle manifest: one digest that vouches for every document of a dataset.

Documents are leaves, three neighbours are hashed into their parent, and so on
up to one root per source and one root over all sources. Whoever holds the root
can check a single document with the digests beside its path alone.

Leaves are grouped into aligned blocks. A block keeps each of its levels as one
string of hexadecimal digests of fixed width: a parent is the hash of the
substring that its children fill, and the siblings of a node are the substrings
on both sides of it within that. What is left at the top of the blocks forms the
leaves of the next round of blocks, until each tree has one root. A block is
never larger than its fixed number of leaves, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.numbering import number_rows
from contrail.session import cut_lineage
from contrail.sources.tables import read_table

FANOUT = 3
BLOCK_LEVELS = 5
BLOCK = FANOUT**BLOCK_LEVELS
WIDTH = 64  # characters of a digest
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values. Each is written with its length in bytes, NULL
    as ``-``, so no two different rows are written alike."""
    written = [
        F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
        for v in values
    ]
    return F.sha2(F.concat(*written), 256)


def _parents(level: Column) -> Column:
    """The level above: hashes of the substrings of up to three digests."""
    run = FANOUT * WIDTH
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(run)), 256)), "").cast("binary")


def _siblings(levels: Column, place: Column) -> Column:
    """What stands before and after a leaf's ancestor in its run, on every level but the last."""

    def beside(level: Column, height: Column) -> Column:
        at = F.floor(place / F.element_at(F.array(*[F.lit(FANOUT**i) for i in range(BLOCK_LEVELS)]), height + 1))
        in_run = at % FANOUT
        before = F.substring(level, ((at - in_run) * WIDTH + 1).cast("int"), (in_run * WIDTH).cast("int"))
        after = F.substring(level, ((at + 1) * WIDTH + 1).cast("int"), ((FANOUT - 1 - in_run) * WIDTH).cast("int"))
        return F.struct(before.cast("string").alias("before"), after.cast("string").alias("after"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree, block, blocks, members, levels`` from ``tree, place, total, member``.

    ``member.node`` is the digest of the node at ``place``, from 0, of its tree.
    A level holds the digests of one height, the last one the block's top."""
    height = F.size(F.filter(F.array(*[F.lit(FANOUT**i) for i in range(BLOCK_LEVELS)]), lambda n: n < F.col("total")))
    first = F.array(F.array_join(F.transform("members", lambda m: m["member"]["node"]), "").cast("binary"))
    steps = F.slice(F.array(*[F.lit(i) for i in range(BLOCK_LEVELS)]), F.lit(1), height)
    grouped = nodes.groupBy("tree", "total", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "member"))).alias("members")
    )
    return cut_lineage(
        grouped.select(
            "tree",
            "block",
            F.ceil(F.col("total") / BLOCK).alias("blocks"),
            F.transform("members", lambda m: m["member"]).alias("members"),
            F.aggregate(steps, first, lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1))))).alias(
                "levels"
            ),
        )
    )


def _top(blocks: DataFrame) -> DataFrame:
    """The tops of blocks as nodes of the next round."""
    node = F.element_at("levels", -1).cast("string")
    return blocks.select("tree", F.col("block").alias("place"), F.col("blocks").alias("total"), F.struct(node.alias("node")).alias("member"))


def _climb(nodes: DataFrame) -> DataFrame:
    """``tree, place, path, root`` of every node: the siblings on its way up, and where it ends."""
    if nodes.where("total > 1").isEmpty():
        return nodes.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("member.node").alias("root"))
    blocks = _blocks(nodes)
    return _join_upper(blocks, _climb(_top(blocks))).select(
        "tree",
        F.posexplode(F.transform("members", lambda m, i: F.concat(_siblings(F.col("levels"), i), "path"))).alias("at", "path"),
        "root",
        "block",
    ).select("tree", (F.col("block") * BLOCK + F.col("at")).alias("place"), "path", "root")


def _join_upper(blocks: DataFrame, upper: DataFrame) -> DataFrame:
    """``blocks`` with the columns of ``upper`` for the block's top."""
    upper = upper.withColumnsRenamed({"tree": "_tree", "place": "_place"})
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_place"))
    return blocks.join(upper, same).drop("_tree", "_place")


def build_manifest(docs: DataFrame, found: Column | None = None) -> DataFrame:
    """The manifest of ``docs``, one row per row, checked against ``found``.

    ``found`` is the :func:`leaf_digest` of the same document as another copy of
    the dataset holds it; NULL, and by default every row, stands for the document
    itself. ``folded_root`` is recomputed from it and the siblings, and
    ``verified`` says whether it gives the root.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified,
    path``; ``path`` holds the digests before and after each ancestor, from the
    leaf up, and ``proof_sha256`` is the hash of all of them in that order.
    Leaves of a source are ordered by ``doc_id``, NULL first, equal ones by their
    digests; a NULL source is a source of its own and comes first. NULL and empty
    values differ. Repeated rows are leaves of their own. Other columns are not
    read, and an empty table gives an empty result."""
    leaves = cut_lineage(
        docs.select(
            F.col("source").alias("tree"),
            "doc_id",
            leaf_digest(*[F.col(c) for c in FIELDS]).alias("node"),
            (F.lit(None).cast("string") if found is None else found).alias("found"),
        )
    )
    placed = number_rows(leaves, ["doc_id", "node", "found"], "place", within=["tree"], total="total")
    blocks = _blocks(
        placed.select("tree", F.col("place") - 1, "total", F.struct("node", "doc_id", "found").alias("member")).toDF(
            "tree", "place", "total", "member"
        )
    )
    upper = cut_lineage(_climb(_top(blocks)).withColumnRenamed("root", "subroot"))

    sources = number_rows(upper.where("place = 0").select("tree", "subroot"), ["tree"], "place", total="total")
    sources = cut_lineage(sources.withColumn("place", F.col("place") - 1))
    tops = _climb(sources.select(F.lit("").alias("tree"), "place", "total", F.struct(F.col("subroot").alias("node")).alias("member")))
    tops = sources.select(F.col("tree").alias("_source"), "place").join(
        tops.select("place", F.col("path").alias("_rest"), "root"), "place"
    )
    upper = upper.join(tops.drop("place"), F.col("tree").eqNullSafe(F.col("_source"))).select(
        "tree", "place", "subroot", "root", F.concat("path", "_rest").alias("path")
    )

    member = F.transform(
        "members",
        lambda m, i: F.struct(
            m["doc_id"].alias("doc_id"),
            m["node"].alias("leaf"),
            m["found"].alias("found"),
            F.concat(_siblings(F.col("levels"), i), "path").alias("path"),
        ),
    )
    rows = _join_upper(blocks, upper).select("subroot", "root", F.explode(member).alias("member"))
    folded = F.aggregate(
        "member.path",
        F.coalesce("member.found", "member.leaf"),
        lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256),
    )
    proof = F.array_join(F.transform("member.path", lambda s: F.concat(s["before"], s["after"])), "")
    return rows.select(
        "member.doc_id",
        "member.leaf",
        "subroot",
        "root",
        F.sha2(proof, 256).alias("proof_sha256"),
        folded.alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
        "member.path",
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents."""
    return build_manifest(read_table(spark, tables_dir, "documents")).drop("path")
