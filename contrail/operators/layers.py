"""Bronze, US-airport and silver layers.

Bronze and silver are pure projections of the landed rows plus two
broadcast lookups of airport coordinates, so each is a single map-only
stage: no shuffle of flight rows, and every flight row is kept (repeats
included) so the layers reconcile with the raw count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import (
    cancellation_reason,
    clock_minutes,
    clock_minutes_raw,
    delay_bucket,
    flight_number_extract,
    great_circle_km,
    is_true,
    parse_flight_date,
    parse_iso_date,
    upper_code,
)
from contrail.operators.quality import null_flag_columns
from contrail.functions.expressions import out_of_range_flag, same_value_flag
from contrail.schemas import BRONZE_COLUMNS, BRONZE_KEPT_COLUMNS, CORRUPT_COLUMN
from contrail.session import MAX_BROADCAST_ROWS


# ---------------------------------------------------------------- bronze


def select_required(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The 35 raw columns bronze keeps, plus ``_corrupt_record`` (NULL when
    the input has none) and ``extra`` ones."""
    corrupt = F.col(CORRUPT_COLUMN) if CORRUPT_COLUMN in raw.columns else F.lit(None).cast("string")
    return raw.select(*BRONZE_KEPT_COLUMNS, corrupt.alias(CORRUPT_COLUMN), *extra)


def add_partition_columns(df: DataFrame) -> DataFrame:
    """``year`` and ``month`` of ``FlightDate`` read as an ISO date (NULL if
    invalid); the raw ``Year``/``Month`` columns are not used."""
    d = parse_iso_date("FlightDate")
    return df.withColumns({"year": F.year(d), "month": F.month(d)})


def bronze_flights(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Bronze: kept raw columns, row-level quality flags and partition
    columns, in one projection. No row is removed. ``extra`` names further raw
    columns to keep, at the end."""
    d = parse_iso_date("FlightDate")
    kept = select_required(raw, extra)
    return kept.select(
        *BRONZE_KEPT_COLUMNS,
        CORRUPT_COLUMN,
        *[v.alias(k) for k, v in null_flag_columns().items()],
        out_of_range_flag("DepDelay", -120, 1440).alias("dep_delay_flag"),
        same_value_flag("Origin", "Dest").alias("same_origin_destination"),
        out_of_range_flag("Distance", 1, 10000).alias("is_domestic_flag"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        *extra,
    )


# ---------------------------------------------------------------- airports


def filter_country(airports: DataFrame, country: str = "US") -> DataFrame:
    """Keep airports of one country, by case-sensitive equality."""
    return airports.where(F.col("country") == F.lit(country))


def us_airports(airports: DataFrame, country: str = "US") -> DataFrame:
    """Distinct airport records of one country.

    Two different records sharing a non-empty ``iata`` would multiply the
    flights joined to them, so the plan raises instead of returning rows.
    """
    kept = filter_country(airports, country).dropDuplicates()
    per_code = Window.partitionBy("iata")
    counted = kept.withColumn("_records", F.count(F.lit(1)).over(per_code))
    clash = (F.col("_records") > 1) & F.col("iata").isNotNull() & (F.col("iata") != "")
    ok = F.when(
        clash,
        F.raise_error(F.concat(F.lit("airport list has several records for iata "), F.col("iata"))),
    ).otherwise(F.lit(True))
    return counted.where(ok.cast("boolean")).select(*airports.columns)


def airport_lookup(airports: DataFrame) -> DataFrame:
    """Airports that can be matched by code: non-NULL, non-empty ``iata``."""
    return airports.where(F.col("iata").isNotNull() & (F.col("iata") != ""))


def airport_coordinates(airports: DataFrame, role: str) -> DataFrame:
    """``<role>_iata, <role>_lat, <role>_lon`` for a coordinate lookup."""
    return airport_lookup(airports).select(
        F.col("iata").alias(f"{role}_iata"),
        F.col("lat").alias(f"{role}_lat"),
        F.col("lon").alias(f"{role}_lon"),
    )


def _broadcastable(df: DataFrame, max_rows: int) -> bool:
    return df.count() <= max_rows


def _maybe_broadcast(df: DataFrame, ok: bool) -> DataFrame:
    return F.broadcast(df) if ok else df


def add_origin_coordinates(flights: DataFrame, airports: DataFrame, broadcast_ok: bool = True) -> DataFrame:
    """Add or replace ``origin_lat, origin_lon`` by raw ``Origin``; NULL if unmatched."""
    coords = _maybe_broadcast(airport_coordinates(airports, "origin"), broadcast_ok)
    base = flights.drop("origin_lat", "origin_lon")
    return base.join(coords, base["Origin"] == coords["origin_iata"], "left").drop("origin_iata")


def add_dest_coordinates(flights: DataFrame, airports: DataFrame, broadcast_ok: bool = True) -> DataFrame:
    """Add or replace ``dest_lat, dest_lon`` by raw ``Dest``; NULL if unmatched."""
    coords = _maybe_broadcast(airport_coordinates(airports, "dest"), broadcast_ok)
    base = flights.drop("dest_lat", "dest_lon")
    return base.join(coords, base["Dest"] == coords["dest_iata"], "left").drop("dest_iata")


# ---------------------------------------------------------------- silver


def clock_columns() -> dict:
    """Scheduled times as minutes after midnight, both conventions for 2400."""
    return {
        "crsdeptime_total_minutes": clock_minutes_raw("CRSDepTime"),
        "crs_arrtime_total_minutes": clock_minutes_raw("CRSArrTime"),
        "crs_departure_time_minutes": clock_minutes("CRSDepTime"),
        "crs_arrival_time_minutes": clock_minutes("CRSArrTime"),
    }


def status_flag_columns() -> dict:
    """Boolean status flags; a NULL indicator or delay gives false."""
    return {
        "is_cancelled": is_true(F.col("Cancelled").cast("int") == 1),
        "is_divarted": is_true(F.col("Diverted").cast("int") == 1),
        "is_departure_delay": is_true(F.col("DepDelay") > 0),
        "is_arrival_delayed": is_true(F.col("ArrDelayMinutes") > 0),
    }


def date_part_columns(col: str = "FlightDate") -> dict:
    """Year, month, quarter and weekday (Sunday is 1) of a date column."""
    d = F.col(col)
    return {
        "flight_year": F.year(d),
        "flight_month": F.month(d),
        "flight_quarter": F.quarter(d),
        "day_of_week": F.dayofweek(d),
    }


def code_columns() -> dict:
    """Upper-cased carrier, origin and destination codes (not trimmed)."""
    return {
        "airline_code": upper_code("IATA_CODE_Reporting_Airline"),
        "origin_code": upper_code("Origin"),
        "destination_code": upper_code("Dest"),
    }


def add_status_flags(df: DataFrame) -> DataFrame:
    """Add ``is_cancelled, is_divarted, is_departure_delay, is_arrival_delayed``."""
    return df.withColumns(status_flag_columns())


def add_date_parts(df: DataFrame, col: str = "FlightDate") -> DataFrame:
    """Add ``flight_year, flight_month, flight_quarter, day_of_week``."""
    return df.withColumns(date_part_columns(col))


def normalize_codes(df: DataFrame) -> DataFrame:
    """Add ``airline_code, origin_code, destination_code``, upper-cased."""
    return df.withColumns(code_columns())


def silver_derived_columns() -> list:
    """The 18 derived columns computed before the airport lookups, in order."""
    derived = {
        **clock_columns(),
        **status_flag_columns(),
        "arrival_delay_category_bucket": delay_bucket("Cancelled", "ArrDelayMinutes"),
        **date_part_columns(),
        **code_columns(),
        "cancellation_reason": cancellation_reason("CancellationCode"),
        "flight_number_extract": flight_number_extract("Flight_Number_Reporting_Airline"),
    }
    return [c.alias(name) for name, c in derived.items()]


def silver_without_places(bronze: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Silver's columns that need no airport list, in order, then ``extra`` ones of bronze. Same rows as bronze."""
    dated = bronze.select(*BRONZE_COLUMNS, *extra).withColumn("FlightDate", parse_flight_date("FlightDate"))
    return dated.select(*BRONZE_COLUMNS, *silver_derived_columns(), *extra)


def silver_flights(
    bronze: DataFrame, airports: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS, extra: Sequence[str] = ()
) -> DataFrame:
    """Silver: bronze with ``FlightDate`` as a date plus times in minutes,
    status flags, delay bucket, calendar parts, upper-cased codes,
    cancellation reason, flight-number characters, airport coordinates and
    great-circle distance. Same rows as bronze.

    ``airports`` is the US airport list; it is broadcast to both lookups
    after its size is checked, so flight rows never shuffle. ``extra`` names
    further columns of ``bronze`` to keep, at the end.
    """
    lookup = airport_lookup(airports).select("iata", "lat", "lon")
    ok = _broadcastable(lookup, max_broadcast_rows)
    located = add_dest_coordinates(add_origin_coordinates(bronze, lookup, ok), lookup, ok)
    places = ["origin_lat", "origin_lon", "dest_lat", "dest_lon"]
    derived = silver_without_places(located, [*places, *extra])
    return derived.select(
        *[c for c in derived.columns if c not in (*places, *extra)],
        *places,
        great_circle_km(*places).alias("haversine_distance_km"),
        *extra,
    )
