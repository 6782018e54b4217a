"""Mixing document sources to target weights.

Sizes are added up per source, each source gets a share of the whole by its
weight, and the ratio of that target to the source's size is the rate at which
its documents repeat. A document is taken floor(rate) times, plus once more
with a chance equal to the fraction. That draw comes from a hash of the
document and a seed, so reruns agree and no rows need to meet.

Everything per document is a narrow pass. Only one row per source and task is
shuffled, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.rows import free_name
from contrail.session import bounded_broadcast, cut_lineage
from contrail.sources.tables import read_table

# No source is repeated more often than this.
MOST_REPEATS = 3.0
# Seeds tried per source; the one whose draw comes nearest to the target is used.
SEEDS = 32
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of words between spaces, tabs and line ends; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add a column ``weight``: the given weights in turn, sources in code-point order and NULL last.

    Works on one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def set_targets(weighted: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` and ``rate`` to rows of ``source, source_size, weight``.

    All sizes together are shared out by weight. No target exceeds ``most``
    times its source; what is over goes to the others by weight, until none is
    above. Sources are taken in the order in which they reach that limit, so
    running totals say what is left for the rest. A source without words, or
    with a weight of zero or NULL, gets nothing.
    """
    limit = F.when(F.col("weight") > 0, most * F.col("source_size")).otherwise(0.0)
    filled = Window.orderBy(F.coalesce(F.col("limit") / F.col("weight"), F.lit(0.0)), "source")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = F.coalesce(left / F.sum("weight").over(onward), F.lit(0.0))
    return (
        weighted.withColumn("weight", F.when(F.col("weight") > 0, F.col("weight")))
        .withColumn("limit", limit)
        .withColumn("level", level)
        .withColumn("full", F.coalesce(F.col("level") * F.col("weight") >= F.col("limit"), F.lit(True)))
        .withColumn("share", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("share") * F.col("weight")))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0))
        .select("source", "source_size", "target", "rate")
    )


def copies(draw: Column, rate: Column, seed: Column | int) -> Column:
    """How often to take a document: floor(rate), and once more with a chance of the fraction.

    ``draw`` is a hash of the document; mixing it with ``seed`` gives the draw."""
    chance = F.pmod(F.xxhash64(draw, F.lit(seed) if isinstance(seed, int) else seed), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def document_draw() -> Column:
    """Hash that decides a document's extra copy; equal rows draw alike."""
    return F.xxhash64("doc_id", "text")


def plan_mix(facts: DataFrame, weigh=cycled_weights, most: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target, rate, seed`` per source.

    ``facts`` has ``source, size, draw`` per document. ``weigh`` adds a column
    ``weight`` to the rows of ``source, source_size``.
    """
    totals = facts.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(set_targets(weigh(totals), most))
    # How many words each seed would take, all seeds in one pass.
    drawn = join_source(facts, targets).groupBy("source").agg(
        *[F.sum(F.col("size") * copies(F.col("draw"), F.col("rate"), seed)).alias(f"taken{seed}") for seed in range(SEEDS)]
    )
    off = F.array(*[F.struct(F.abs(F.col(f"taken{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed")) for s in range(SEEDS)])
    return cut_lineage(join_source(drawn, targets).select("source", "source_size", "target", "rate", F.array_min(off)["seed"].alias("seed")))


def join_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of ``sources`` to ``rows`` of the same source, NULL included."""
    other = free_name(rows, "other_source")
    sources = bounded_broadcast(sources.withColumnRenamed("source", other))
    return rows.join(sources, F.col("source").eqNullSafe(F.col(other))).drop(other)


def mix(docs: DataFrame, weigh=cycled_weights, most: float = MOST_REPEATS) -> DataFrame:
    """The mixed documents: rows of ``docs``, each as often as it is taken.

    A NULL source is a source like any other, NULL and wordless texts have size
    0 and follow their source's rate, repeated rows are taken alike, and an
    empty table gives an empty mix.
    """
    facts = cut_lineage(docs.select("source", word_count(F.col("text")).alias("size"), document_draw().alias("draw")))
    plan, times = plan_mix(facts, weigh, most).select("source", "rate", "seed"), free_name(docs, "times")
    names = {c: free_name(docs, c) for c in ("rate", "seed")}
    taken = copies(document_draw(), F.col(names["rate"]), F.col(names["seed"]))
    return (
        join_source(docs, plan.withColumnsRenamed(names))
        .withColumn(times, taken)
        .where(F.col(times) > 0)
        .withColumn(times, F.explode(F.array_repeat(F.lit(0), F.col(times).cast("int"))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its size, its source's size and target, and the words the mix takes of it."""
    docs = read_table(spark, tables_dir, "documents")
    facts = cut_lineage(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_draw().alias("draw"))
    )
    times = copies(F.col("draw"), F.col("rate"), F.col("seed"))
    return join_source(facts, plan_mix(facts)).select(
        "doc_id", "size", "source_size", "target", (times * F.col("size")).alias("taken"), "source", times.alias("copies")
    )
