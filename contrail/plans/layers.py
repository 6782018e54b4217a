"""Building the bronze, airport and silver layers straight from landed tables.

These are lazy: nothing runs until a job acts on the returned frame, so
callers that only need a few silver columns get a pruned Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.layers import bronze_flights, silver_flights, silver_without_places, us_airports
from contrail.sources import tables


def load_us_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated, de-duplicated US airport list."""
    return us_airports(tables.airports(spark, tables_dir))


def load_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze over every landed flight row."""
    return bronze_flights(tables.flight_records(spark, tables_dir))


def load_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver over every landed flight row, with US airport coordinates."""
    return silver_flights(load_bronze(spark, tables_dir), load_us_airports(spark, tables_dir))


def load_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver without coordinates and distance, for reports that use neither.

    Flights are not joined to airports. The airport list is still checked
    first, so a report over a list with clashing codes fails as silver does.
    """
    load_us_airports(spark, tables_dir).write.format("noop").mode("overwrite").save()
    return silver_without_places(load_bronze(spark, tables_dir))
