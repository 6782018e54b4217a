"""Incremental loads with Structured Streaming.

Landed files are read as a file stream; the checkpoint records which files
were taken, so a stopped load resumes where it stopped and never loads a
file twice. Sinks are either Spark's file sink (exactly-once through its
metadata log) or ``foreachBatch`` writers that are idempotent per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.expressions import parse_iso_date, upper_code
from contrail.operators.dedup import latest_per_key
from contrail.operators.layers import bronze_flights
from contrail.schemas import FLIGHT_KEY, PARTITION_COLUMNS
from contrail.sinks import publish_table, replace_partitions, switch_table


def read_landed_stream(
    spark: SparkSession, src: str, schema: T.StructType, fmt: str = "parquet", max_files: int | None = None
) -> DataFrame:
    """New files under ``src`` as a stream, oldest first, with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(src)


def match_by_name(df: DataFrame, target: T.StructType) -> DataFrame:
    """Columns of ``target`` taken from ``df`` by name ignoring case and
    order, cast to the target types; missing ones NULL, extra ones dropped."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in target.fields:
        src = by_lower.get(f.name.lower())
        value = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def auto_ingest(
    spark: SparkSession,
    src: str,
    target: str,
    schema: T.StructType,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append each newly landed file under ``src`` to the serving table at
    ``target``, matching columns by name. Exactly once: the file sink's
    metadata log and the checkpoint agree on what was committed."""
    stream = read_landed_stream(spark, src, schema, fmt)
    shaped = match_by_name(stream, schema)
    writer = (
        shaped.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def refresh_ingest(
    spark: SparkSession, src: str, target: str, schema: T.StructType, checkpoint: str, fmt: str = "parquet"
) -> StreamingQuery:
    """Load the files already present and not yet loaded, then stop."""
    q = auto_ingest(spark, src, target, schema, checkpoint, fmt, available_now=True)
    q.awaitTermination()
    return q


def ingest_status(query: StreamingQuery) -> dict:
    """A load's id, name and what it is doing now."""
    return {"id": str(query.id), "name": query.name, "status": query.status}


def load_progress(spark: SparkSession, src: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """Every file that the load with this checkpoint has taken from ``src``:
    ``batch_id, file, rows``.

    The checkpoint names the files of all batches since the load began, however
    many there were; their rows are counted where they lie.
    """
    plain = lambda path: F.regexp_replace(path, "^file:/+", "/")  # local paths are written in two ways
    entry = F.from_json("value", "path string, batchId long")
    taken = (
        spark.read.text(f"{checkpoint}/sources/0")
        .where(F.col("value").startswith("{"))
        .select(entry.alias("entry"))
        .select(F.col("entry.batchId").alias("batch_id"), plain("entry.path").alias("file"))
        .distinct()
    )
    landed = spark.read.format(fmt).load(src)
    counted = landed.groupBy(plain("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return taken.join(counted, "file", "left").select("batch_id", "file", F.coalesce("rows", F.lit(0)).alias("rows"))


def bronze_stream(
    spark: SparkSession,
    src: str,
    target: str,
    schema: T.StructType,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stream newly landed flight files into bronze, partitioned by year and
    month, with the same columns and rules as the batch bronze build."""
    stream = read_landed_stream(spark, src, schema, max_files=max_files)
    writer = (
        bronze_flights(stream)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*PARTITION_COLUMNS)
        .outputMode("append")
    )
    return _trigger(writer, available_now, None).start()


def monthly_counts(flights: DataFrame) -> DataFrame:
    """Running flights, cancellations and arrival-delayed flights per
    flight month and airline. No watermark: a late row updates its month
    however late it arrives; state is bounded by months x airlines."""
    d = parse_iso_date("FlightDate")
    return (
        flights.select(
            F.year(d).alias("flight_year"),
            F.month(d).alias("flight_month"),
            upper_code("IATA_CODE_Reporting_Airline").alias("airline_code"),
            "Cancelled",
            "ArrDelayMinutes",
        )
        .groupBy("flight_year", "flight_month", "airline_code")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
            F.count_if(F.col("ArrDelayMinutes") > 0).alias("delayed"),
        )
    )


def monthly_counts_stream(
    spark: SparkSession,
    src: str,
    table: str,
    root: str,
    schema: T.StructType,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep table ``table`` equal to the running monthly counts: after every
    micro-batch the (small) complete result is published as a new snapshot."""
    counts = monthly_counts(read_landed_stream(spark, src, schema, max_files=max_files))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, table, root)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, None).start()


MERGE_PERIOD = "merge_period"


def _merge_period() -> "F.Column":
    d = parse_iso_date("FlightDate")
    return F.coalesce(F.date_format(d, "yyyy-MM"), F.lit("invalid"))


def merge_latest(
    batch: DataFrame,
    table: str,
    root: str,
    key: Sequence[str] = FLIGHT_KEY,
    preference: Sequence[str] = ("source_file", "ArrDelay"),
    payload: Sequence[str] = ("ArrDelayMinutes", "Cancelled"),
) -> None:
    """Upsert a batch into the deduplicated table ``table``.

    Only the flight months present in the batch are read, merged and
    written (to a new folder, then swapped in partition by partition), so
    the cost of a merge follows the batch, not the table, and nothing is
    overwritten in place.
    """
    spark = batch.sparkSession
    cols = [*key, *preference, *payload]
    incoming = batch.select(*cols).withColumn(MERGE_PERIOD, _merge_period())
    if not spark.catalog.tableExists(table):
        merged = latest_per_key(incoming, [*key, MERGE_PERIOD], preference, payload)
        publish_table(merged, table, root, [MERGE_PERIOD])
        return
    periods = [r[0] for r in incoming.select(MERGE_PERIOD).distinct().collect()]
    existing = spark.table(table).where(F.col(MERGE_PERIOD).isin(periods)).select(*cols, MERGE_PERIOD)
    merged = latest_per_key(existing.unionByName(incoming), [*key, MERGE_PERIOD], preference, payload)
    switch_table(spark, table, replace_partitions(merged, table, root, [MERGE_PERIOD], [(p,) for p in periods]))


def upsert_stream(
    spark: SparkSession,
    src: str,
    table: str,
    root: str,
    schema: T.StructType,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Merge each arriving file into the deduplicated flight table: a later
    file's version of a flight replaces the stored one. Re-running a batch
    after a failure gives the same table, so the merge is idempotent."""
    stream = read_landed_stream(spark, src, schema, max_files=max_files)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _id: merge_latest(batch, table, root)
    )
    return _trigger(writer, available_now, None).start()


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The deduplicated table without its internal period column."""
    return spark.table(table).drop(MERGE_PERIOD)
