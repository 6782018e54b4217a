"""Declared schemas and column lists for every layer of the flight pipeline.

Declaring schemas up front avoids a full pass of type inference over the raw
files and makes the CSV reader bind columns by position, the way monthly
on-time CSV extracts are laid out.
"""

from __future__ import annotations

from pyspark.sql import types as T

_INT = T.IntegerType()
_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_STRING = T.StringType()
_DATE = T.DateType()
_BOOL = T.BooleanType()

# The 53 data columns of a landed on-time CSV file, in file order.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("Year", _INT),
    ("Quarter", _INT),
    ("Month", _INT),
    ("DayofMonth", _INT),
    ("DayOfWeek", _INT),
    ("FlightDate", _STRING),
    ("Reporting_Airline", _STRING),
    ("DOT_ID_Reporting_Airline", _INT),
    ("IATA_CODE_Reporting_Airline", _STRING),
    ("Tail_Number", _STRING),
    ("Flight_Number_Reporting_Airline", _INT),
    ("OriginAirportID", _INT),
    ("Origin", _STRING),
    ("OriginCityName", _STRING),
    ("OriginState", _STRING),
    ("DestAirportID", _INT),
    ("Dest", _STRING),
    ("DestCityName", _STRING),
    ("DestState", _STRING),
    ("CRSDepTime", _INT),
    ("DepTime", _INT),
    ("DepDelay", _DOUBLE),
    ("DepDelayMinutes", _DOUBLE),
    ("DepDel15", _DOUBLE),
    ("DepartureDelayGroups", _INT),
    ("DepTimeBlk", _STRING),
    ("TaxiOut", _DOUBLE),
    ("WheelsOff", _INT),
    ("WheelsOn", _INT),
    ("TaxiIn", _DOUBLE),
    ("CRSArrTime", _INT),
    ("ArrTime", _INT),
    ("ArrDelay", _DOUBLE),
    ("ArrDelayMinutes", _DOUBLE),
    ("ArrDel15", _DOUBLE),
    ("ArrivalDelayGroups", _INT),
    ("ArrTimeBlk", _STRING),
    ("Cancelled", _DOUBLE),
    ("CancellationCode", _STRING),
    ("Diverted", _DOUBLE),
    ("CRSElapsedTime", _DOUBLE),
    ("ActualElapsedTime", _DOUBLE),
    ("AirTime", _DOUBLE),
    ("Flights", _DOUBLE),
    ("Distance", _DOUBLE),
    ("DistanceGroup", _INT),
    ("CarrierDelay", _DOUBLE),
    ("WeatherDelay", _DOUBLE),
    ("NASDelay", _DOUBLE),
    ("SecurityDelay", _DOUBLE),
    ("LateAircraftDelay", _DOUBLE),
    ("DivAirportLandings", _DOUBLE),
    ("Div1Airport", _STRING),
]
FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_FIELDS]
FLIGHT_TYPES: dict[str, T.DataType] = dict(FLIGHT_FIELDS)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Data columns only: what a landed CSV holds before the trailing empty field.
FLIGHT_SCHEMA = _struct(FLIGHT_FIELDS)

# Landed rows as stored after ingestion: the data columns plus their file.
FLIGHT_RECORD_SCHEMA = _struct(FLIGHT_FIELDS + [("source_file", _STRING)])

# Every landed line ends with a comma, so the reader sees one more, empty field.
TRAILING_FIELD = "_c109"
CORRUPT_COLUMN = "_corrupt_record"
CSV_FLIGHT_SCHEMA = _struct(FLIGHT_FIELDS + [(TRAILING_FIELD, _STRING)])
CSV_FLIGHT_SCHEMA_WITH_CORRUPT = _struct(
    FLIGHT_FIELDS + [(TRAILING_FIELD, _STRING), (CORRUPT_COLUMN, _STRING)]
)

# Airport reference list, one JSON object per airport.
AIRPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("city", _STRING),
    ("code", _STRING),
    ("country", _STRING),
    ("elevation", _LONG),
    ("iata", _STRING),
    ("icao", _STRING),
    ("lat", _DOUBLE),
    ("lon", _DOUBLE),
    ("name", _STRING),
    ("state", _STRING),
    ("tz", _STRING),
]
AIRPORT_SCHEMA = _struct(AIRPORT_FIELDS)

# Raw columns carried into bronze, in bronze order (signed ArrDelay is not kept).
BRONZE_KEPT_COLUMNS: list[str] = [
    "FlightDate",
    "Reporting_Airline",
    "IATA_CODE_Reporting_Airline",
    "Tail_Number",
    "Flight_Number_Reporting_Airline",
    "Origin",
    "OriginCityName",
    "OriginState",
    "Dest",
    "DestCityName",
    "DestState",
    "CRSDepTime",
    "DepTime",
    "DepDelay",
    "DepDelayMinutes",
    "DepDel15",
    "DepartureDelayGroups",
    "CRSArrTime",
    "ArrTime",
    "ArrDelayMinutes",
    "ArrivalDelayGroups",
    "Cancelled",
    "CancellationCode",
    "Diverted",
    "CRSElapsedTime",
    "ActualElapsedTime",
    "AirTime",
    "Flights",
    "Distance",
    "DistanceGroup",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]
BRONZE_FLAG_COLUMNS: list[str] = [
    "FlightDate_null",
    "Reporting_Airline_null",
    "Origin_null",
    "Dest_null",
    "dep_delay_flag",
    "same_origin_destination",
    "is_domestic_flag",
]
PARTITION_COLUMNS: list[str] = ["year", "month"]
BRONZE_COLUMNS: list[str] = (
    BRONZE_KEPT_COLUMNS + [CORRUPT_COLUMN] + BRONZE_FLAG_COLUMNS + PARTITION_COLUMNS
)

# Columns silver adds after the bronze columns, in order.
SILVER_DERIVED_COLUMNS: list[str] = [
    "crsdeptime_total_minutes",
    "crs_arrtime_total_minutes",
    "crs_departure_time_minutes",
    "crs_arrival_time_minutes",
    "is_cancelled",
    "is_divarted",
    "is_departure_delay",
    "is_arrival_delayed",
    "arrival_delay_category_bucket",
    "flight_year",
    "flight_month",
    "flight_quarter",
    "day_of_week",
    "airline_code",
    "origin_code",
    "destination_code",
    "cancellation_reason",
    "flight_number_extract",
    "origin_lat",
    "origin_lon",
    "dest_lat",
    "dest_lon",
    "haversine_distance_km",
]
SILVER_COLUMNS: list[str] = BRONZE_COLUMNS + SILVER_DERIVED_COLUMNS

# The flight key used by deduplication; never enforced by the source.
FLIGHT_KEY: list[str] = [
    "FlightDate",
    "Reporting_Airline",
    "Flight_Number_Reporting_Airline",
    "Origin",
    "Dest",
]

# Group keys of the monthly airline tables.
MONTHLY_AIRLINE_KEYS: list[str] = [
    "flight_year",
    "flight_month",
    "airline_code",
    "reporting_airline",
]

MONTHLY_AIRLINE_KPI_SCHEMA = _struct(
    [
        ("flight_year", _INT),
        ("flight_month", _INT),
        ("airline_code", _STRING),
        ("reporting_airline", _STRING),
        ("total_number_of_flights", _LONG),
        ("total_delayed_flights", _LONG),
        ("total_flights_cancelled", _LONG),
        ("total_flights_diverted", _LONG),
        ("avg_arrival_delay_minutes", _DOUBLE),
        ("on_time_flight_percentage", _DOUBLE),
        ("non_cancelled_flight_percentage", _DOUBLE),
        ("cancelled_flight_percentage", _DOUBLE),
        ("median_arrival_delay", _DOUBLE),
        ("avg_carrier_delay", _DOUBLE),
        ("avg_weather_delay", _DOUBLE),
        ("avg_security_delay", _DOUBLE),
        ("avg_late_aircraft_delay", _DOUBLE),
        ("avg_distance_travelled", _DOUBLE),
        ("total_distance_travelled", _DOUBLE),
        ("monthly_rank", _INT),
    ]
)

ANNUAL_ROUTE_KPI_SCHEMA = _struct(
    [
        ("flight_year", _INT),
        ("route", _STRING),
        ("origin_code", _STRING),
        ("destination_code", _STRING),
        ("number_of_flights", _LONG),
        ("avg_arrival_delay", _DOUBLE),
        ("avg_distance_travelled", _DOUBLE),
        ("total_delayed_flights", _LONG),
        ("number_of_airlines_on_route", _LONG),
        ("on_time_percentage_airline_percentage", _DOUBLE),
    ]
)

AIRPORT_DEPARTURE_KPI_SCHEMA = _struct(
    [
        ("flight_year", _INT),
        ("flight_month", _INT),
        ("origin_code", _STRING),
        ("name", _STRING),
        ("city", _STRING),
        ("state", _STRING),
        ("lon", _DOUBLE),
        ("lat", _DOUBLE),
        ("total_departure", _LONG),
        ("total_cancelled_departure", _LONG),
        ("avg_delayed_departure", _DOUBLE),
        ("avg_route_distance", _DOUBLE),
        ("number_of_flights_operating", _LONG),
        ("avg_airtime", _DOUBLE),
        ("departure_on_time_percentage", _DOUBLE),
        ("year_month", _STRING),
    ]
)

DELAY_CAUSE_SCHEMA = _struct(
    [
        ("flight_year", _INT),
        ("flight_month", _INT),
        ("airline_code", _STRING),
        ("total_minutes_delayed", _DOUBLE),
        ("total_weather_delayed_minutes", _DOUBLE),
        ("total_carrier_delayed_minutes", _DOUBLE),
        ("total_security_delayed_minutes", _DOUBLE),
        ("total_late_aircraft_delayed_minutes", _DOUBLE),
        ("weather_delay_percentage", _DOUBLE),
        ("carrier_delay_percentage", _DOUBLE),
        ("security_delay_percentage", _DOUBLE),
        ("late_aircraft_delay_percentage", _DOUBLE),
    ]
)

# Type-2 airline dimension and its daily stage.
AIRLINE_STAGE_SCHEMA = _struct(
    [
        ("airline_code", _STRING),
        ("airline_name", _STRING),
        ("airport_name", _STRING),
        ("carrier_plane", _STRING),
        ("is_carrier_flight", _BOOL),
        ("effective_start_date", _DATE),
    ]
)
AIRLINE_DIMENSION_SCHEMA = _struct(
    [(f.name, f.dataType) for f in AIRLINE_STAGE_SCHEMA.fields]
    + [("effective_end_date", _DATE), ("is_current", _BOOL)]
)
