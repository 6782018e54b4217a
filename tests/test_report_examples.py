"""Reports on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.operators import analytics, quality
from contrail.operators.layers import bronze_flights, silver_flights, silver_without_places, us_airports
from contrail.plans import quality_jobs
from contrail.schemas import FLIGHT_RECORD_SCHEMA
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import scale_dir

AIRPORTS = (
    "city string, code string, country string, elevation bigint, iata string, icao string, "
    "lat double, lon double, name string, state string, tz string"
)


def flights(spark, *rows: dict):
    """Landed rows with the given values; all other columns are NULL or harmless."""
    usual = {"FlightDate": "2022-01-08", "Reporting_Airline": "AA", "IATA_CODE_Reporting_Airline": "AA",
             "Flight_Number_Reporting_Airline": 1, "Origin": "JFK", "Dest": "BOS", "Distance": 200.0,
             "ArrDelay": 0.0, "ArrDelayMinutes": 0.0, "DepDelay": 0.0, "Cancelled": 0.0, "Diverted": 0.0,
             "source_file": "data/2022/01/a.csv"}
    names = FLIGHT_RECORD_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple({**usual, **row}.get(n) for n in names) for row in rows], FLIGHT_RECORD_SCHEMA)


def airport(iata, country="US", lat=0.0, lon=0.0, name="Field"):
    return ("City", iata, country, 1, iata, None, lat, lon, name, "NY", "UTC")


def test_silver_keeps_unknown_airports_without_a_distance(spark):
    raw = flights(spark, {"CRSDepTime": 2400, "ArrDelayMinutes": 50.0}, {"Dest": "XXX"}, {"FlightDate": "2022-02-30"})
    airports = spark.createDataFrame([airport("JFK"), airport("BOS", lon=90.0)], AIRPORTS)
    silver = silver_flights(bronze_flights(raw), airports)
    rows = silver.select("FlightDate", "crsdeptime_total_minutes", "crs_departure_time_minutes",
                         "arrival_delay_category_bucket", F.round("haversine_distance_km", -3))
    day = dt.date(2022, 1, 8)
    assert_same_rows(rows_of_spark(rows), [
        (day, 1440, 0, "Major Delay", 10000.0), (day, None, None, "On Time", None), (None, None, None, "On Time", 10000.0)])
    assert len(silver.columns) == 68


def test_us_airports_keeps_one_of_equal_records_and_rejects_two_different_ones(spark):
    rows = [airport("JFK"), airport("JFK"), airport("LHR", "GB"), airport("", lat=1.0), airport("", lat=2.0), airport("X", "us")]
    kept = us_airports(spark.createDataFrame(rows, AIRPORTS))
    assert sorted((r.iata, r.lat) for r in kept.collect()) == [("", 1.0), ("", 2.0), ("JFK", 0.0)]
    with pytest.raises(Exception, match="several records for iata JFK"):
        us_airports(spark.createDataFrame([*rows, airport("JFK", lat=3.0)], AIRPORTS)).collect()


def test_lineage_changes_no_value(spark):
    raw, at = flights(spark, {}, {}, {"Origin": None}), dt.datetime(2022, 5, 1, 12)
    loaded = quality.add_lineage(raw, at=at)
    assert {(r.ingestion_time, r._corrupt_record) for r in loaded.collect()} == {(at, None)}
    back = loaded.select(*raw.columns)
    assert back.schema == raw.schema and back.exceptAll(raw).isEmpty() and raw.exceptAll(back).isEmpty()


def test_rows_lacking_a_value_are_set_aside(spark):
    raw = flights(spark, {}, {"ArrDelay": None, "Cancelled": 1.0}, {"Distance": None}, {"FlightDate": ""})
    held = quality.quarantine(quality.mark_incomplete(raw)).collect()
    assert sorted((r.ArrDelay is None, r.Distance is None) for r in held) == [(False, True), (True, False)]
    assert all(r._corrupt_record_new.startswith("2022-01-08,AA,AA,1,JFK,BOS,") for r in held)


def test_quarantine_is_written_with_its_count(spark, scratch):
    held = quality_jobs.incomplete_row_quarantine_job(spark, scale_dir("sf0.001"), f"{scratch}/quarantine")
    assert held.count() == spark.table("incomplete_flight_row_count").first().rows > 0


def test_destinations_leave_out_cancelled_flights(spark):
    raw = flights(spark, {}, {"Dest": "bos"}, {"Dest": "ORD"}, {"Dest": None}, {"Dest": "LAX", "Cancelled": 1.0})
    rows = analytics.approx_destinations_per_airport(silver_without_places(bronze_flights(raw)))
    assert_same_rows(rows_of_spark(rows), [(2022, "JFK", 2, 4)])
