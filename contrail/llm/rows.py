"""Carrying decisions about documents back to their full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_key() -> Column:
    """Tells rows apart by ``doc_id`` and text, also where a ``doc_id`` is NULL or repeated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``kept`` (column ``row_key``), with
    all their columns; one of them where several rows have the same key."""
    key, place = free_name(docs, "row_key"), free_name(docs, "place")
    first = Window.partitionBy(key).orderBy(key)
    return (
        docs.withColumn(key, row_key())
        .join(kept.select(F.col("row_key").alias(key)), key, "left_semi")
        .withColumn(place, F.row_number().over(first))
        .where(F.col(place) == 1)
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
