"""Row-level data-quality flags, quarantine and column profiling.

Flags are plain projections (no shuffle). Profiles are computed in a single
aggregate pass however many columns they cover, so a 100 TB table is scanned
once, reading only the profiled columns.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import (
    null_flag,
    out_of_range_flag,
    parse_iso_date,
    same_value_flag,
)
from contrail.schemas import CORRUPT_COLUMN

# Columns whose absence marks a landed row as incomplete.
REQUIRED_COLUMNS = ("Flight_Number_Reporting_Airline", "FlightDate", "Distance", "ArrDelay")
NULL_FLAG_COLUMNS = ("FlightDate", "Reporting_Airline", "Origin", "Dest")
NULL_REPORT_COLUMNS = ("Distance", "DepDelay", "Reporting_Airline", "Origin", "Cancelled", "Dest")
NULL_PROFILE_COLUMNS = {
    "distance_null_pct": "Distance",
    "arr_delay_null_pct": "ArrDelay",
    "dep_delay_null_pct": "DepDelay",
    "airline_null_pct": "Reporting_Airline",
}


# ---------------------------------------------------------------- flags


def null_flag_columns(cols: Sequence[str] = NULL_FLAG_COLUMNS) -> dict[str, Column]:
    """``<col>_null`` 0/1 indicators for each column."""
    return {f"{c}_null": null_flag(c) for c in cols}


def flag_nulls(df: DataFrame, cols: Sequence[str] = NULL_FLAG_COLUMNS) -> DataFrame:
    """Add 0/1 ``<col>_null`` for each column, in one projection."""
    return df.withColumns(null_flag_columns(cols))


def sum_null_flags(df: DataFrame, flags: Sequence[str] = ("FlightDate_null", "Origin_null")) -> DataFrame:
    """Add ``result_sum``, the number of the given null flags that are set."""
    total = F.lit(0)
    for f in flags:
        total = total + F.col(f)
    return df.withColumn("result_sum", total.cast("int"))


def flag_delay_range(df: DataFrame, lo: float = -120, hi: float = 1440) -> DataFrame:
    """``dep_delay_flag``: 0 if ``DepDelay`` is within [lo, hi], else 1 (NULL gives 1)."""
    return df.withColumn("dep_delay_flag", out_of_range_flag("DepDelay", lo, hi))


def flag_same_airport(df: DataFrame) -> DataFrame:
    """``same_origin_destination``: 1 if ``Origin = Dest`` exactly; NULL gives 0."""
    return df.withColumn("same_origin_destination", same_value_flag("Origin", "Dest"))


def flag_distance_range(df: DataFrame, lo: float = 1, hi: float = 10000) -> DataFrame:
    """``is_domestic_flag``: 0 if ``Distance`` is within [lo, hi], else 1 (NULL gives 1)."""
    return df.withColumn("is_domestic_flag", out_of_range_flag("Distance", lo, hi))


def mark_incomplete(raw: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Add ``_corrupt_record_new``: the row's non-NULL values joined by commas
    when any required column is NULL, otherwise NULL. Removes no row."""
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    text = F.concat_ws(",", *[F.col(f"`{c}`").cast("string") for c in raw.columns])
    return raw.withColumn("_corrupt_record_new", F.when(any_null, text))


def quarantine(marked: DataFrame) -> DataFrame:
    """The rows :func:`mark_incomplete` marked, for review."""
    return marked.where(F.col("_corrupt_record_new").isNotNull())


def add_lineage(raw: DataFrame, at: _dt.datetime | None = None, source: Column | None = None) -> DataFrame:
    """Add ``ingestion_time``, ``source_file`` and, if absent, a NULL
    ``_corrupt_record``; data columns are left as they are.

    ``source`` defaults to an existing ``source_file`` column, else the file
    each row was read from.
    """
    when = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    if source is None:
        source = F.col("source_file") if "source_file" in raw.columns else F.col("_metadata.file_path")
    data_cols = [c for c in raw.columns if c not in ("source_file", CORRUPT_COLUMN)]
    corrupt = F.col(CORRUPT_COLUMN) if CORRUPT_COLUMN in raw.columns else F.lit(None).cast("string")
    return raw.select(
        *[F.col(f"`{c}`") for c in data_cols],
        when.alias("ingestion_time"),
        source.alias("source_file"),
        corrupt.alias(CORRUPT_COLUMN),
    )


# ---------------------------------------------------------------- profiling


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``rows``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def distinct_periods(raw: DataFrame, year: str = "Year", month: str = "Month") -> DataFrame:
    """Year and month pairs present, in calendar order, with their row counts."""
    return raw.groupBy(year, month).agg(F.count(F.lit(1)).alias("rows")).orderBy(year, month)


def null_count(df: DataFrame, column: str) -> DataFrame:
    """One column's NULL count and unrounded percentage; the name is matched
    ignoring case and reported as stored."""
    stored = next((c for c in df.columns if c.lower() == column.lower()), None)
    if stored is None:
        raise ValueError(f"no column named {column!r}")
    total = F.count(F.lit(1))
    nulls = F.count_if(F.col(f"`{stored}`").isNull())
    return df.agg(total.alias("total_rows"), nulls.alias("null_count")).select(
        F.lit(stored).alias("column_name"),
        "total_rows",
        "null_count",
        (F.try_divide(F.col("null_count"), F.col("total_rows")) * 100).alias("null_percentage"),
    )


def null_profile(df: DataFrame, cols: dict[str, str] | None = None) -> DataFrame:
    """One row of NULL percentages, one output column per input column."""
    cols = cols or NULL_PROFILE_COLUMNS
    n = F.count(F.lit(1))
    return df.agg(
        *[
            (F.try_divide(F.count_if(F.col(src).isNull()), n) * 100).alias(out)
            for out, src in cols.items()
        ]
    )


def null_report(df: DataFrame, cols: Sequence[str] = NULL_REPORT_COLUMNS) -> DataFrame:
    """One row per column with its NULL count and unrounded percentage,
    computed in a single aggregate pass and then unpivoted."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    long = wide.unpivot("__rows", list(cols), "column_name", "null_count")
    return long.select(
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        (F.try_divide(F.col("null_count"), F.col("__rows")) * 100).alias("null_percentage"),
    )


def date_coverage(df: DataFrame) -> DataFrame:
    """Min and max of the parsed flight date, of ``Year`` and of ``Month``,
    each over its own column."""
    d = parse_iso_date("FlightDate")
    return df.agg(
        F.min(d).alias("min_flight_date"),
        F.max(d).alias("max_flight_date"),
        F.min("Year").alias("min_year"),
        F.max("Year").alias("max_year"),
        F.min("Month").alias("min_month"),
        F.max("Month").alias("max_month"),
    )


# ---------------------------------------------------------------- row audits

CAUSE_COLUMNS = ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")


def cause_sum_mismatch(raw: DataFrame) -> DataFrame:
    """Operated flights delayed 15+ minutes whose cause minutes (NULL as 0;
    all NULL gives NULL) do not add up to ``ArrDelayMinutes``."""
    any_cause = F.lit(False)
    total = F.lit(0.0)
    for c in CAUSE_COLUMNS:
        any_cause = any_cause | F.col(c).isNotNull()
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    cause_total = F.when(any_cause, total)
    operated_late = F.coalesce(F.col("Cancelled") != 1, F.lit(True)) & (F.col("ArrDelayMinutes") >= 15)
    out = raw.where(operated_late).withColumn("cause_total", cause_total)
    return out.where(
        F.col("cause_total").isNull() | (F.col("cause_total") != F.col("ArrDelayMinutes"))
    ).select(
        "FlightDate",
        "Reporting_Airline",
        "Flight_Number_Reporting_Airline",
        "Origin",
        "Dest",
        "source_file",
        "ArrDelayMinutes",
        "cause_total",
        (F.col("ArrDelayMinutes") - F.col("cause_total")).alias("difference"),
    )


FOLDER_PERIOD = r"^data/([0-9]{4})/([0-9]{2})/"


def folder_period(path: Column) -> tuple[Column, Column]:
    """Year and month of a ``data/YYYY/MM/...`` landing path, NULL otherwise."""
    y = F.regexp_extract(path, FOLDER_PERIOD, 1)
    m = F.regexp_extract(path, FOLDER_PERIOD, 2)
    return (
        F.when(y != "", y.cast("int")),
        F.when(m != "", m.cast("int")),
    )


def misfiled_rows(raw: DataFrame) -> DataFrame:
    """Counts of rows whose flight month differs from the month folder they
    were landed in, with how many months late (negative if early)."""
    fy, fm = folder_period(F.col("source_file"))
    d = parse_iso_date("FlightDate")
    periods = raw.select(
        fy.alias("folder_year"),
        fm.alias("folder_month"),
        F.year(d).alias("flight_year"),
        F.month(d).alias("flight_month"),
    ).where(F.col("flight_year").isNotNull())
    differs = ~(
        (F.col("folder_year") == F.col("flight_year")) & (F.col("folder_month") == F.col("flight_month"))
    )
    return (
        periods.where(F.coalesce(differs, F.lit(True)))
        .groupBy("folder_year", "folder_month", "flight_year", "flight_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn(
            "months_late",
            (
                (F.col("folder_year") * 12 + F.col("folder_month"))
                - (F.col("flight_year") * 12 + F.col("flight_month"))
            ).cast("int"),
        )
    )
