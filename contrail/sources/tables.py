"""Reading the landed tables the pipeline starts from.

Each input is one Parquet dataset named ``<name>.parquet`` under a folder
given by the caller. Reading Parquet keeps column pruning and predicate
pushdown available to every query that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_RECORDS = "flight_records"
FLIGHT_CSV_LINES = "flight_csv_lines"
LANDED_FILES = "landed_files"
AIRPORTS = "airports"
AIRLINE_SNAPSHOTS = "airline_snapshots"
FLEET_LEGS = "fleet_legs"


def table_path(tables_dir: str, name: str) -> str:
    """Where the dataset ``name`` lies under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the dataset ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed flight rows: 53 typed data columns plus ``source_file``."""
    return read_table(spark, tables_dir, FLIGHT_RECORDS)


def flight_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text of landed CSV files: ``source_file, line_number, line``."""
    return read_table(spark, tables_dir, FLIGHT_CSV_LINES)


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival log of the landing area: ``path, file_kind, size_bytes, landed_at``."""
    return read_table(spark, tables_dir, LANDED_FILES)


def airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport reference records as read from the airport JSON."""
    return read_table(spark, tables_dir, AIRPORTS)


def airline_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily airline staging extracts for the airline dimension."""
    return read_table(spark, tables_dir, AIRLINE_SNAPSHOTS)


def fleet_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled aircraft legs with planned and actual times."""
    return read_table(spark, tables_dir, FLEET_LEGS)
