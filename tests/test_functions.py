"""Boundary values of the column rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions import expressions as X
from contrail.operators import quality
from contrail.operators.layers import status_flag_columns


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_clock_minutes_both_conventions(spark):
    vals = [5, 1230, 2359, 2400, None]
    assert _one(spark, vals, "t int", X.clock_minutes_raw("t")) == [5, 750, 1439, 1440, None]
    assert _one(spark, vals, "t int", X.clock_minutes("t")) == [5, 750, 1439, 0, None]


def test_great_circle_km(spark):
    rows = [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 90.0), (0.0, 0.0, 0.0, 180.0), (0.0, 0.0, 0.0, 0.0), (None, 0.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(X.great_circle_km("a", "b", "c", "d")).collect()]
    assert got == [111.19493, 10007.5434, 20015.0868, 0.0, None]


def test_identical_points_never_nan(spark):
    lats = [i * 0.01 for i in range(-9000, 9001, 7)]
    df = spark.createDataFrame([(v, 12.5) for v in lats], "lat double, lon double")
    bad = df.where(F.isnan(X.great_circle_km("lat", "lon", "lat", "lon"))).count()
    assert bad == 0


def test_status_flags_null_is_false(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, -1.0, -1.0), (1.0, 1.0, 0.0, 0.0), (None, None, 1.0, 1.0), (0.0, 0.0, None, None)],
        "Cancelled double, Diverted double, DepDelay double, ArrDelayMinutes double",
    )
    got = df.withColumns(status_flag_columns()).select(
        "is_cancelled", "is_divarted", "is_departure_delay", "is_arrival_delayed"
    ).collect()
    assert [tuple(r) for r in got] == [
        (False, False, False, False),
        (True, True, False, False),
        (False, False, True, True),
        (False, False, False, False),
    ]


def test_delay_bucket_edges(spark):
    rows = [(0.0, -1.0), (0.0, 0.0), (0.0, 14.0), (0.0, 14.5), (0.0, None), (0.0, 15.0), (0.0, 44.0),
            (0.0, 45.0), (0.0, 120.0), (0.0, 121.0), (1.0, 200.0)]
    df = spark.createDataFrame(rows, "c double, m double")
    got = [r[0] for r in df.select(X.delay_bucket("c", "m")).collect()]
    assert got == ["Early", "On Time", "On Time", None, None, "Minor Delay", "Minor Delay",
                   "Major Delay", "Major Delay", "Severe Delay", "Cancelled"]


def test_cancellation_reason_only_upper_a_to_d(spark):
    got = _one(spark, ["C", "a", "E", None, "A"], "c string", X.cancellation_reason("c"))
    assert got == ["National_Security", None, None, None, "Carrier"]


def test_range_and_same_airport_flags(spark):
    dep = spark.createDataFrame([(v,) for v in [-121.0, -120.0, 1440.0, 1441.0, None]], "DepDelay double")
    assert [r[0] for r in quality.flag_delay_range(dep).select("dep_delay_flag").collect()] == [1, 0, 0, 1, 1]
    dist = spark.createDataFrame([(v,) for v in [0.0, 1.0, 10000.0, 10001.0, None]], "Distance double")
    assert [r[0] for r in quality.flag_distance_range(dist).select("is_domestic_flag").collect()] == [1, 0, 0, 1, 1]
    same = spark.createDataFrame([("X", "X"), ("X", "Y"), (None, None), ("x", "X")], "Origin string, Dest string")
    assert [r[0] for r in quality.flag_same_airport(same).select("same_origin_destination").collect()] == [1, 0, 0, 0]


def test_null_flags_count_null_not_empty(spark):
    df = spark.createDataFrame([("", "A"), (None, "A"), (None, None)], "FlightDate string, Origin string")
    out = quality.sum_null_flags(quality.flag_nulls(df, ("FlightDate", "Origin")))
    assert [r.result_sum for r in out.collect()] == [0, 1, 2]


def test_flight_number_characters(spark):
    got = _one(spark, [7, 123, 1234, 1234567, None], "n int", X.flight_number_extract("n"))
    assert got == ["7", "1", "14", "147", None]


def test_weekdays_and_seasons(spark):
    sunday = spark.createDataFrame([(dt.date(2021, 1, 3),)], "d date")
    row = sunday.select(F.dayofweek("d"), X.iso_weekday("d"), X.weekend_flag("d")).first()
    assert tuple(row) == (1, 7, True)
    days = [dt.date(2021, m, 1) for m in (2, 3, 5, 8, 11, 12)]
    assert _one(spark, days, "d date", X.season("d")) == ["Winter", "Spring", "Summer", "Monsoon", "Monsoon", "Winter"]


def test_iso_dates_only(spark):
    vals = ["2021-01-05", "2022-02-30", "2021/01/05", "01/05/2021", "", None, "2021-1-5"]
    got = _one(spark, vals, "d string", X.parse_iso_date("d"))
    assert got == [dt.date(2021, 1, 5), None, None, None, None, None, None]


def test_iso_dates_are_cast_not_parsed_by_pattern(spark):
    days = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("2024-02-29\n",), (" 2024-02-29",), ("0000-01-01",)], "d string")
    parsed = days.select(X.parse_iso_date("d").alias("day"))
    assert [r[0] for r in parsed.select(F.col("day").cast("string")).collect()] == ["2024-02-29", None, None, None, "0000-01-01"]
    assert "timestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString().lower()


def test_percentage_divides_first(spark):
    df = spark.createDataFrame([(23, 160), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(X.percentage("a", "b")).collect()] == [14.37, None]


def test_airline_names_case_sensitive(spark):
    got = _one(spark, ["AA", "aa", None, "ZZ", "9E"], "c string", X.airline_name("c"))
    assert got == ["American Airlines", "Unknown Airline", "Unknown Airline", "Unknown Airline", "Endeavor Air"]


def test_labels(spark):
    df = spark.createDataFrame([(2021, 1), (2021, None)], "y int, m int")
    assert [r[0] for r in df.select(X.year_month_label("y", "m")).collect()] == ["2021-1", "2021"]
    d = spark.createDataFrame([(dt.date(2021, 1, 9),)], "d date")
    assert d.select(X.format_year_month("d")).first()[0] == "2021-01"
    r = spark.createDataFrame([("A", "B"), (None, "B"), (None, None)], "o string, d string")
    assert [x[0] for x in r.select(X.route_key("o", "d")).collect()] == ["A-B", "B", ""]
