"""Flight-key numbering, duplicate detection, latest-version selection and
batch union.

The flight key (date, carrier, flight number, origin, destination) is never
enforced by the source: files are landed twice and flights are re-sent with
corrected figures. Keys are compared exactly, NULL matching NULL, as
grouping does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.schemas import FLIGHT_KEY

NUMBERED_COLUMNS = [*FLIGHT_KEY, "source_file", "ArrDelay"]
LATEST_COLUMNS = [*FLIGHT_KEY, "source_file", "ArrDelay", "ArrDelayMinutes", "Cancelled"]


def number_by_key(
    df: DataFrame,
    key: Sequence[str] = FLIGHT_KEY,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Add ``row_num`` 1, 2, ... within each key. The default order is the
    landed file, then ``ArrDelay`` with NULL first; pass a full order when
    rows must be told apart deterministically."""
    order_by = order_by or [F.asc("source_file"), F.asc_nulls_first("ArrDelay")]
    w = Window.partitionBy(*key).orderBy(*order_by)
    return df.withColumn("row_num", F.row_number().over(w))


def flight_key_numbering(raw: DataFrame) -> DataFrame:
    """Key columns, file, ``ArrDelay`` and ``row_num`` for every landed row."""
    return number_by_key(raw.select(*NUMBERED_COLUMNS))


def find_duplicates(
    df: DataFrame, key: Sequence[str] = FLIGHT_KEY, order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Every row after the first of its key: exact repeats and re-sent versions."""
    return number_by_key(df, key, order_by).where(F.col("row_num") > 1)


def duplicate_flight_rows(raw: DataFrame) -> DataFrame:
    """Numbered rows after the first of each flight key."""
    return flight_key_numbering(raw).where(F.col("row_num") > 1)


def latest_per_key(
    df: DataFrame,
    key: Sequence[str] = FLIGHT_KEY,
    preference: Sequence[str] = ("source_file", "ArrDelay"),
    payload: Sequence[str] = ("ArrDelayMinutes", "Cancelled"),
) -> DataFrame:
    """One row per key: the greatest ``preference`` tuple, NULL losing.

    This is a ``max`` over a struct, so Spark aggregates it map-side like a
    sum: no sort of all versions and no group gathered in one task. Struct
    ordering puts NULL fields first, so a NULL delay loses to any value,
    and identical rows collapse to one.
    """
    ordered = F.struct(*[F.col(c) for c in (*preference, *payload)])
    best = df.groupBy(*key).agg(F.max(ordered).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in (*preference, *payload)])


def latest_flight_per_key(raw: DataFrame) -> DataFrame:
    """Flights deduplicated to the version from the latest landed file."""
    return latest_per_key(raw).select(*LATEST_COLUMNS)


def union_batches(a: DataFrame, b: DataFrame) -> DataFrame:
    """``a`` followed by ``b`` by column position, duplicates kept."""
    return a.union(b)


def split_by_prefix(raw: DataFrame, prefix: str, column: str = "source_file") -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` starts with ``prefix``, and all other rows."""
    hit = F.coalesce(F.col(column).startswith(prefix), F.lit(False))
    return raw.where(hit), raw.where(~hit)
