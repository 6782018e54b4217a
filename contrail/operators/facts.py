"""The flight fact table and the keys that tie it to its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import parse_iso_date
from contrail.operators.dedup import latest_per_key
from contrail.operators.layers import airport_lookup
from contrail.operators.numbering import number_rows
from contrail.schemas import FLIGHT_KEY
from contrail.session import bounded_broadcast, cut_lineage

MEASURES = ("DepDelayMinutes", "ArrDelayMinutes", "AirTime", "Distance", "Cancelled")


def airport_dimension(airports: DataFrame) -> DataFrame:
    """``airports`` that have a code, with ``airport_key`` from 1 in the order of their codes."""
    return number_rows(airport_lookup(airports), ["iata"], "airport_key")


def flight_facts(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """One numbered row per flight key, from its latest landed version.

    ``airports`` is an :func:`airport_dimension`. An airport that it lacks has
    key 0, a flight date that is no date is NULL. Numbers follow the flight key,
    so they do not depend on the order in which files were read."""
    latest = latest_per_key(raw, payload=MEASURES)
    flights = number_rows(cut_lineage(latest.select(*FLIGHT_KEY, *MEASURES)), FLIGHT_KEY, "flight_id")
    codes = airports.select("iata", "airport_key")
    for code, key in (("Origin", "origin_key"), ("Dest", "destination_key")):
        known = bounded_broadcast(codes.select(F.col("iata").alias(f"_{code}"), F.col("airport_key").alias(f"_{key}")))
        flights = flights.join(known, F.col(code) == F.col(f"_{code}"), "left")
    return flights.select(
        "flight_id",
        parse_iso_date("FlightDate").alias("full_date"),
        "Reporting_Airline",
        "Flight_Number_Reporting_Airline",
        *[F.coalesce(f"_{key}", F.lit(0)).cast("long").alias(key) for key in ("origin_key", "destination_key")],
        *MEASURES,
    )
