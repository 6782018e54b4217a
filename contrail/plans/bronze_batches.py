"""Bronze filled batch by batch, whose later batches may bring new columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.layers import bronze_flights
from contrail.schemas import PARTITION_COLUMNS
from contrail.session import output_root
from contrail.sinks import current_version, publish_table, replace_partitions, stored_folders, switch_table

TABLE = "bronze_batches"
PLACE = [*PARTITION_COLUMNS, "batch"]


def load_batch(
    spark: SparkSession,
    flights: DataFrame,
    batch: str,
    extra: Sequence[str] = (),
    root: str | None = None,
    table: str = TABLE,
) -> DataFrame:
    """Add landed flights to the stored bronze ``table`` as ``batch``; returns the table.

    ``extra`` names raw columns to keep besides those of bronze. Batches stored
    earlier read NULL in columns they lack, and their files are not touched, also
    in months that gain rows. A batch that is already stored is not loaded again."""
    rows, current = bronze_flights(flights, extra).withColumn("batch", F.lit(batch)), current_version(spark, table)
    if current is None:
        publish_table(rows, table, output_root(spark, root), PLACE)
    elif all(values[-1] != batch for values in stored_folders(spark, current, PLACE)):
        switch_table(spark, table, replace_partitions(rows, table, output_root(spark, root), PLACE, []))
    return spark.table(table)


def taxi_minutes(bronze: DataFrame, batch: str) -> DataFrame:
    """Per month: all rows, those that ``batch`` brought, and minutes of taxiing."""
    return bronze.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("batch") == batch).alias("rows_added"),
        F.sum("TaxiOut").alias("taxi_out_minutes"),
        F.sum("TaxiIn").alias("taxi_in_minutes"),
    )
