"""How a month's figures changed after it was closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import is_true, parse_iso_date, percentage
from contrail.schemas import FLIGHT_KEY
from contrail.session import bounded_broadcast

MICROS_PER_DAY = 86_400_000_000


def _on_time(version: str) -> Column:
    """The version was neither cancelled nor late."""
    return ~is_true(F.col(f"{version}.Cancelled") == 1) & ~is_true(F.col(f"{version}.ArrDelayMinutes") > 0)


def month_close_restatement(raw: DataFrame, landed: DataFrame, close_days: int = 30) -> DataFrame:
    """Flights and punctuality per airline-month as known at the month's close
    and as known now.

    A month closes at 00:00 UTC, ``close_days`` days after the next month
    begins. A flight's version comes from the file that arrived last; both
    versions are maxima over one ordered struct, so a single aggregate with
    map-side combining finds them. Rows without a valid date, or from files
    that never arrived, are left out.
    """
    arrivals = landed.groupBy(F.col("path").alias("source_file")).agg(F.min("landed_at").alias("_landed_at"))
    day = parse_iso_date("FlightDate")
    next_month = F.add_months(F.trunc(day, "month"), 1)
    closes = (F.unix_date(next_month) + close_days).cast("long") * MICROS_PER_DAY
    rows = (
        raw.where(day.isNotNull())
        .select(*FLIGHT_KEY, "source_file", "ArrDelayMinutes", "Cancelled")
        .join(bounded_broadcast(arrivals), "source_file")
    )
    version = F.struct("_landed_at", "source_file", "ArrDelayMinutes", "Cancelled")
    flights = rows.groupBy(*FLIGHT_KEY).agg(
        F.max(F.when(F.unix_micros("_landed_at") < closes, version)).alias("closed"),
        F.max(version).alias("final"),
    )
    known = F.col("closed").isNotNull()
    counts = flights.groupBy(
        F.year(day).alias("flight_year"), F.month(day).alias("flight_month"), "Reporting_Airline"
    ).agg(
        F.count_if(known).alias("closed_flights"),
        F.count_if(known & _on_time("closed")).alias("_closed_on_time"),
        F.count(F.lit(1)).alias("final_flights"),
        F.count_if(_on_time("final")).alias("_final_on_time"),
    )
    return counts.select(
        "flight_year",
        "flight_month",
        "Reporting_Airline",
        "closed_flights",
        percentage("_closed_on_time", "closed_flights").alias("closed_on_time_percentage"),
        "final_flights",
        percentage("_final_on_time", "final_flights").alias("final_on_time_percentage"),
    )
