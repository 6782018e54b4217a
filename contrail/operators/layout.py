"""A file layout in which lookups by either of two columns read few files.

Rows of a period are cut into bands by the first column, and each band is
walked through by the second one, forwards and backwards in turn, so that rows
near each other have close values of both. Cutting that walk into equal pieces
gives files with narrow ranges, and the smallest and largest values stored per
file tell which ones a lookup can leave out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.numbering import number_rows
from contrail.session import bounded_broadcast, cut_lineage


def _all_same(pairs: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in pairs])


def cluster_rows(df: DataFrame, by: Sequence[str], first: str, second: str, files: int, name: str) -> DataFrame:
    """``df`` with the file of each row, from 0, as column ``name``.

    Every period ``by`` fills ``files`` files evenly, or one for each row if it
    has fewer. Counts per value of ``first`` and the distinct values of
    ``second`` decide the order. Only rows of pairs that lie in several files are
    numbered, spread by a hash, so one frequent pair does not end in one task; all
    others are placed where they are read. ``df`` is read several times."""
    bands = max(1, round(math.sqrt(files)))
    period = Window.partitionBy(*by)
    up_to = period.orderBy(first).rowsBetween(Window.unboundedPreceding, 0)
    counted = df.groupBy(*by, first).agg(F.count(F.lit(1)).alias("_rows"))
    middle = F.sum("_rows").over(up_to) - F.col("_rows") / 2
    cut = counted.select(
        *[F.col(c).alias(f"_{c}") for c in (*by, first)], F.floor(bands * middle / F.sum("_rows").over(period)).alias("_band")
    )
    turns = number_rows(df.select(F.col(second).alias("_code")).distinct(), ["_code"], "_turn")
    placed = (
        df.join(bounded_broadcast(cut), _all_same([(c, f"_{c}") for c in (*by, first)]))
        .join(bounded_broadcast(turns), F.col(second).eqNullSafe(F.col("_code")))
        .withColumn("_turn", F.when(F.col("_band") % 2 == 0, F.col("_turn")).otherwise(-F.col("_turn")))
        .select(*df.columns, F.struct("_band", "_turn", F.col(first).alias("_first")).alias("_pair"))
    )

    def piece(rows_before: Column, total: Column) -> Column:
        return F.floor(rows_before * F.least(total, F.lit(files)) / total).cast("int")

    # Pairs of codes in the order of the walk; those in which a file begins place all rows up to the next such pair.
    before = F.coalesce(F.sum("_rows").over(period.orderBy("_pair").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    walk = placed.groupBy(*by, "_pair").agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(c).alias(f"_{c}") for c in by], "_pair", "_rows", before.alias("_before"), F.sum("_rows").over(period).alias("_total")
    )
    low, high = (piece(F.col("_before") + at, F.col("_total")) for at in (F.lit(0), F.col("_rows") - 1))
    begins = walk.where((F.col("_before") == 0) | (high > piece(F.col("_before") - 1, F.col("_total")))).groupBy(
        *[f"_{c}" for c in by]
    ).agg(F.array_sort(F.collect_list(F.struct("_pair", low.alias("low"), high.alias("high"), "_before", "_total"))).alias("_begins"))
    latest = F.element_at(F.filter("_begins", lambda begin: begin["_pair"] <= F.col("_pair")), -1)
    found = placed.join(bounded_broadcast(begins), _all_same([(c, f"_{c}") for c in by])).select(*df.columns, "_pair", latest.alias("_begin"))
    torn = (F.col("_begin._pair") == F.col("_pair")) & (F.col("_begin.low") < F.col("_begin.high"))
    whole = found.where(~torn).select(*df.columns, F.col("_begin.high").alias(name))
    spread = found.where(torn).select(*df.columns, "_begin", F.xxhash64(*df.columns).alias("_spread"))
    numbered = number_rows(spread, ["_spread"], "_place", within=[*by, first, second])
    place = piece(F.col("_begin._before") + F.col("_place") - 1, F.col("_begin._total"))
    return whole.unionByName(numbered.select(*df.columns, place.alias(name)))


def file_ranges(stored: DataFrame, first: str, second: str) -> DataFrame:
    """Smallest and largest value of both columns in each file of a stored table."""
    return stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(first).alias("first_low"), F.max(first).alias("first_high"),
        F.min(second).alias("second_low"), F.max(second).alias("second_high"),
    )


def lookup_costs(stored: DataFrame, ranges: DataFrame, first: str, second: str) -> DataFrame:
    """For each value of either column, and each pair of them that occurs, the
    rows it finds and the files whose ranges do not rule it out.

    Values are numbered in order, so a file's range is a range of numbers. Files
    are counted where ranges begin and end, not by comparing each with each value."""
    pairs = cut_lineage(stored.groupBy(F.col(first).alias("a"), F.col(second).alias("b")).agg(F.count(F.lit(1)).alias("flights")))
    numbers = {
        c: number_rows(pairs.where(f"{c} IS NOT NULL").select(c).distinct(), [c], "number") for c in ("a", "b")
    }
    for c, side in (("a", "first"), ("b", "second")):
        for end in ("low", "high"):
            known = numbers[c].select(F.col(c).alias("_code"), F.col("number").alias(f"{c}_{end}"))
            ranges = ranges.join(known, F.col(f"{side}_{end}") == F.col("_code"), "left").drop("_code")
    covering = {c: F.explode(F.sequence(f"{c}_low", f"{c}_high")).alias(f"{c}_number") for c in ("a", "b")}

    def alone(c: str) -> DataFrame:
        read = ranges.select(covering[c]).groupBy(f"{c}_number").agg(F.count(F.lit(1)).alias("files_read"))
        found = pairs.where(f"{c} IS NOT NULL").groupBy(c).agg(F.sum("flights").alias("flights"))
        found = found.join(numbers[c].withColumnRenamed("number", f"{c}_number"), c).join(read, f"{c}_number")
        codes = [F.col(x) if x == c else F.lit(None).cast("string").alias(x) for x in ("a", "b")]
        return found.select(*codes, "flights", "files_read")

    within = ranges.where("b_low IS NOT NULL").select(covering["a"], "b_low", "b_high")
    changes = within.select("a_number", F.inline(F.array(
        F.struct(F.col("b_low").alias("b_number"), F.lit(1).alias("change")),
        F.struct((F.col("b_high") + 1).alias("b_number"), F.lit(-1).alias("change")),
    )))
    wanted = (
        pairs.join(numbers["a"].withColumnRenamed("number", "a_number"), "a")
        .join(numbers["b"].withColumnRenamed("number", "b_number"), "b")
        .withColumn("change", F.lit(0))
    )
    so_far = Window.partitionBy("a_number").orderBy("b_number").rangeBetween(Window.unboundedPreceding, 0)
    both = (
        wanted.unionByName(changes, allowMissingColumns=True)
        .withColumn("files_read", F.sum("change").over(so_far))
        .where("a IS NOT NULL")
        .select("a", "b", "flights", "files_read")
    )
    return both.unionByName(alone("a")).unionByName(alone("b")).withColumnsRenamed({"a": first, "b": second})
