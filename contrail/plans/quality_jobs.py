"""Jobs over the raw landed rows: ingestion with lineage, bronze,
quarantine and profiles."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import quality
from contrail.operators.layers import bronze_flights
from contrail.plans.published import publish
from contrail.plans.refresh import raw_to_gold_refresh
from contrail.session import output_root
from contrail.sinks import publish_table
from contrail.sources import tables


def raw_flight_ingest_job(spark: SparkSession, tables_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    """Landed rows with lineage: load time (``at``, default the query's
    start time, the same on every row), source file and an empty
    corrupt-record column."""
    return quality.add_lineage(tables.flight_records(spark, tables_dir), at=at)


def bronze_flights_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bronze over every landed row, published partitioned by year and month
    as catalog table ``bronze_flights`` and returned as read back."""
    return publish(bronze_flights(tables.flight_records(spark, tables_dir)), "bronze_flights", root)


def incomplete_row_quarantine_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Landed rows lacking a flight number, date, distance or arrival delay,
    written apart (table ``incomplete_flight_rows``) for review, with their
    number (table ``incomplete_flight_row_count``); bronze still keeps them.
    Returns the quarantined rows as written."""
    marked = quality.mark_incomplete(tables.flight_records(spark, tables_dir))
    held = quality.quarantine(marked)
    publish_table(held, "incomplete_flight_rows", output_root(spark, root))
    held = spark.table("incomplete_flight_rows")
    publish_table(held.agg(F.count(F.lit(1)).alias("rows")), "incomplete_flight_row_count", output_root(spark, root))
    return held


def null_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL percentage of six key columns, one row per column, one pass."""
    return quality.null_report(tables.flight_records(spark, tables_dir))


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row NULL profile of distance, delays and carrier."""
    return quality.null_profile(tables.flight_records(spark, tables_dir))


def null_count_single_job(spark: SparkSession, tables_dir: str, column: str = "ArrDelay") -> DataFrame:
    """One column's NULL count and share."""
    return quality.null_count(tables.flight_records(spark, tables_dir), column)


def date_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span of flight dates, years and months, each independently."""
    return quality.date_coverage(tables.flight_records(spark, tables_dir))


def distinct_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month pairs present, in calendar order, with row counts."""
    return quality.distinct_periods(tables.flight_records(spark, tables_dir))


def null_flag_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze row, how many of flight date and origin are missing."""
    raw = tables.flight_records(spark, tables_dir)
    flagged = quality.sum_null_flags(quality.flag_nulls(raw, ("FlightDate", "Origin")))
    return flagged.select("FlightDate", "Origin", "source_file", "result_sum")


def cause_sum_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operated delayed flights whose cause minutes miss the arrival delay."""
    return quality.cause_sum_mismatch(tables.flight_records(spark, tables_dir))


def misfiled_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed in a month folder other than their flight month."""
    return quality.misfiled_rows(tables.flight_records(spark, tables_dir))


def union_batches_job(spark: SparkSession, tables_dir: str, prefix: str = "data/2021/") -> DataFrame:
    """Rows landed under ``prefix`` followed by all other rows, by position."""
    from contrail.operators.dedup import split_by_prefix, union_batches

    a, b = split_by_prefix(tables.flight_records(spark, tables_dir), prefix)
    return union_batches(a, b)


def layer_row_counts_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rows of the raw input and of the bronze and silver tables written from
    it, and the flight totals of three gold tables, each checked against the raw count."""
    written = {r.table_name: r.rows for r in raw_to_gold_refresh(spark, tables_dir, root).collect()}

    def total(table: str, column: str) -> int:
        return spark.table(table).agg(F.sum(column)).first()[0] or 0

    counts = {
        "raw": tables.flight_records(spark, tables_dir).count(),
        "bronze": written["bronze_flights"],
        "silver": written["silver_flights"],
        "monthly_total": total("monthly_airline_kpis", "total_number_of_flights"),
        "route_total": total("annual_route_kpis", "number_of_flights"),
        "departure_total": total("airport_departure_kpis", "total_departure"),
    }
    rows = [(layer, n, n == counts["raw"]) for layer, n in counts.items()]
    return spark.createDataFrame(rows, "layer string, rows bigint, matches_raw boolean")
