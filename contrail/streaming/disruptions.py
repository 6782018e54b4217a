"""A current list of episodes in which disrupted departures pile up at an airport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.expressions import is_true, upper_code
from contrail.operators.fleet import MICROS_PER_MINUTE
from contrail.session import cut_lineage
from contrail.sinks import publish_table, replace_partitions, switch_table
from contrail.streaming.ingest import read_landed_stream

EPISODE = ["airport_code", "started_at", "ended_at", "cancelled_departures", "late_departures", "delay_minutes"]

# Episodes are stored by the span of days in which they started.
SPAN, SPAN_DAYS = "started_span", 30


def _span(moment: str) -> Column:
    return F.floor(F.unix_seconds(moment) / (SPAN_DAYS * 86400)).cast("int")


def disrupted_departures(legs: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Cancelled legs and those that left ``late_minutes`` late or more, each as
    an episode of its own with its ``leg_id``."""
    delay = (F.unix_micros("actual_departure") - F.unix_micros("scheduled_departure")) / MICROS_PER_MINUTE
    cancelled = is_true(F.col("cancelled"))
    return legs.where(cancelled | (delay >= late_minutes)).select(
        "leg_id",
        upper_code("origin").alias("airport_code"),
        F.col("scheduled_departure").alias("started_at"),
        F.col("scheduled_departure").alias("ended_at"),
        cancelled.cast("long").alias("cancelled_departures"),
        (~cancelled).cast("long").alias("late_departures"),
        F.when(cancelled, 0.0).otherwise(delay).alias("delay_minutes"),
    )


def _join_within(parts: DataFrame, gap: int, by: list[str]) -> DataFrame:
    in_order = Window.partitionBy(*by).orderBy("started_at", "ended_at")
    reached = F.max(F.unix_micros("ended_at")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = reached.isNull() | (F.unix_micros("started_at") > reached + gap * MICROS_PER_MINUTE)
    numbered = parts.withColumn("_starts", starts).withColumn("_episode", F.count_if("_starts").over(in_order))
    return numbered.groupBy(*by, "_episode").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(c).alias(c) for c in EPISODE[3:]],
    )


def join_episodes(parts: DataFrame, gap: int = 120) -> DataFrame:
    """Episodes of one airport joined wherever the pause between them is at most
    ``gap`` minutes.

    They are joined within each span of days first, so a busy airport is spread
    over several tasks and only its episodes meet in one.
    """
    within = _join_within(parts.withColumn(SPAN, _span("started_at")), gap, ["airport_code", SPAN])
    return _join_within(within, gap, ["airport_code"]).select(*EPISODE)


def merge_episodes(batch: DataFrame, batch_id: int, table: str, root: str, gap: int = 120) -> None:
    """Bring the stored episodes up to date with newly disrupted departures.

    Departures only ever extend or connect episodes, so stored ones are merged as
    they are and no earlier departure is read. Only spans with an episode near a
    new one are rewritten. Each row names the batch that wrote it: a batch that
    is repeated after a failure is recognised and changes nothing.
    """
    spark = batch.sparkSession
    new = cut_lineage(join_episodes(batch, gap))
    stamped = lambda episodes: episodes.withColumns({"batch": F.lit(batch_id).cast("long"), SPAN: _span("started_at")})
    if not spark.catalog.tableExists(table):
        publish_table(stamped(new), table, root, [SPAN])
        return
    stored = spark.table(table)
    first, last = new.agg(F.min("started_at"), F.max("ended_at")).first()
    applied = stored.agg(F.max("batch")).first()[0]
    if first is None or (applied is not None and applied >= batch_id):
        return
    pause = F.make_dt_interval(mins=F.lit(gap))
    near = stored.where((F.col("ended_at") >= F.lit(first) - pause) & (F.col("started_at") <= F.lit(last) + pause))
    spans = [r[0] for r in near.select(SPAN).union(new.select(_span("started_at"))).distinct().collect()]
    merged = join_episodes(stored.where(F.col(SPAN).isin(spans)).select(*EPISODE).union(new), gap)
    switch_table(spark, table, replace_partitions(stamped(merged), table, root, [SPAN], [(s,) for s in spans]))


def episodes_stream(
    spark: SparkSession,
    src: str,
    table: str,
    root: str,
    schema: T.StructType,
    checkpoint: str,
    gap: int = 120,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep ``table`` equal to the episodes of all legs that have arrived under ``src``.

    A leg that arrives again counts once, however much later: the checkpoint
    holds the ids of all disrupted legs. No leg is too late to be counted.
    """
    legs = read_landed_stream(spark, src, schema, max_files=max_files)
    writer = (
        disrupted_departures(legs)
        .dropDuplicates(["leg_id"])
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: merge_episodes(batch, batch_id, table, root, gap))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_episodes(spark: SparkSession, table: str) -> DataFrame:
    """The stored episodes without the columns that organise their storage."""
    return spark.table(table).select(*EPISODE)
