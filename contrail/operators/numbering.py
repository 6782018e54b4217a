"""Numbering rows without gaps in a total order.

Rows are sorted across partitions and written. Each partition then only needs
to know how many rows the partitions before it hold, which one small grouped
count tells. No task sees more than its share, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import cut_lineage

_ROW_BITS = 33  # monotonically increasing ids hold the partition above these bits, the row below


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str = "row_num", within: Sequence[str] = (), total: str | None = None
) -> DataFrame:
    """Add the place of each row, from 1, in the order of ``order_by``.

    With ``within``, every group of these columns is numbered on its own, NULL
    being a group like any other; ``total`` names a column for the group's
    number of rows. NULL sorts first. Rows equal in ``order_by`` are numbered in
    an arbitrary order, fixed once the result is returned. ``df`` is read twice.
    """
    placed = cut_lineage(
        df.sort(*within, *order_by)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", _ROW_BITS))
    )
    group = [F.lit(0), *within]
    counts = placed.groupBy(*within, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(within)],
        F.col("_part").alias("_of"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(*group)).alias("_total"),
    )
    same = [F.col(f"`{c}`").eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(within)]
    joined = placed.join(offsets, reduce(lambda a, b: a & b, same, F.col("_part") == F.col("_of")))
    added = [(F.col("_at") + F.col("_shift")).alias(name)]
    if total:
        added.append(F.col("_total").alias(total))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], *added)
