"""Reports over aircraft legs and restated months: reference SQL and worked examples."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.operators import fleet
from contrail.operators import fleet_sql as S
from contrail.operators.itineraries import same_day_itineraries
from contrail.operators.restatement import month_close_restatement
from contrail.plans import fleet_jobs
from contrail.session import run_id
from contrail.streaming.disruptions import disrupted_departures, episodes_stream, merge_episodes, read_episodes
from tests.compare import assert_same_rows, rows_of_pandas, rows_of_spark
from tests.conftest import duck_for, scale_dir

CASES = {
    "delay_propagation": (fleet_jobs.delay_propagation_job, S.DELAY_PROPAGATION_SQL),
    "missed_connections": (fleet_jobs.missed_connections_job, S.MISSED_CONNECTIONS_SQL),
    "cancellation_streaks": (fleet_jobs.cancellation_streaks_job, S.CANCELLATION_STREAKS_SQL),
    "airport_ground_occupancy": (fleet_jobs.airport_ground_occupancy_job, S.AIRPORT_GROUND_OCCUPANCY_SQL),
    "same_day_itineraries": (fleet_jobs.same_day_itineraries_job, S.SAME_DAY_ITINERARIES_SQL),
    "disruption_episodes": (fleet_jobs.disruption_episodes_job, S.DISRUPTION_EPISODES_SQL),
    "month_close_restatement": (fleet_jobs.month_close_restatement_job, S.MONTH_CLOSE_RESTATEMENT_SQL),
}
LEGS = (
    "leg_id long, flight_date date, airline_code string, tail_number string, origin string, destination string, "
    "scheduled_departure timestamp, scheduled_arrival timestamp, actual_departure timestamp, actual_arrival timestamp, "
    "cancelled boolean, diverted boolean"
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    actual, expected = job(spark, scale_dir(scale)), duck_for(scale_dir(scale)).sql(sql).df()
    assert actual.columns == list(expected.columns)
    rows = rows_of_spark(actual)
    assert rows
    assert_same_rows(rows, rows_of_pandas(expected), abs_=1e-6)


def leg(n, origin, dest, departs, arrives, late=0, day=1, airline="AA", tail="N1", cancelled=False):
    """A made-up leg; times are hours of the day, ``late`` is in minutes and applies to both ends."""
    date = dt.date(2022, 1, day)
    at = [dt.datetime(2022, 1, day) + dt.timedelta(hours=h) for h in (departs, arrives)]
    actual = [None, None] if cancelled else [t + dt.timedelta(minutes=late) for t in at]
    return (n, date, airline, tail, origin, dest, *at, *actual, cancelled, False)


def test_chain_passes_on_only_through_the_airport_reached(spark):
    legs = [
        leg(1, "JFK", "BOS", 6, 7, late=20),
        leg(1, "JFK", "BOS", 6, 7, late=20),
        leg(2, "bos", "ORD", 8, 10, late=15, tail=" n1"),
        leg(3, "ORD", "LAX", 11, 15, late=14),
        leg(4, "LAX", "SFO", 16, 17, late=30, airline=None),
        leg(5, "SEA", "PDX", 18, 19, late=40),
    ]
    rows = rows_of_spark(fleet.delay_propagation(spark.createDataFrame(legs, LEGS)))
    assert_same_rows(
        rows,
        [("AA", "JFK", 1, 20.0, 1, 15.0, 2), (None, "LAX", 1, 30.0, 0, 0.0, 1), ("AA", "SEA", 1, 40.0, 0, 0.0, 1)],
    )


def test_connection_bounds_are_included(spark):
    legs = [
        leg(1, "JFK", "BOS", 6, 8, late=30),
        leg(2, "BOS", "ORD", 8 + 40 / 60, 10, tail="N2"),
        leg(3, "BOS", "MIA", 11, 14, tail="N3"),
        leg(4, "BOS", "SFO", 11 + 1 / 60, 15, tail="N4"),
        leg(5, "BOS", "JFK", 9, 11, tail="N5"),
        leg(6, "BOS", "DEN", 9, 11, tail="N6", cancelled=True),
    ]
    rows = rows_of_spark(fleet.missed_connections(spark.createDataFrame(legs, LEGS)))
    assert_same_rows(rows, [("AA", "BOS", 3, 1, 1, 33.33)])


def test_streak_ends_on_a_day_without_legs_or_at_the_exact_share(spark):
    legs = [leg(d, "JFK", "BOS", 6, 7, day=d, cancelled=True) for d in (1, 2, 4)]
    legs += [leg(10 + i, "JFK", "BOS", 6 + i, 7 + i, day=5, cancelled=i == 0) for i in range(4)]
    rows = rows_of_spark(fleet.cancellation_streaks(spark.createDataFrame(legs, LEGS)))
    day = lambda d: dt.date(2022, 1, d)
    assert_same_rows(rows, [("AA", "JFK", day(1), day(2), 2, 2, 2), ("AA", "JFK", day(4), day(4), 1, 1, 1)])


def test_aircraft_leaving_makes_room_for_the_next(spark):
    legs = [
        leg(1, "JFK", "BOS", 6, 8),
        leg(2, "bos", "ORD", 10, 12, tail=" n1 "),
        leg(3, "JFK", "BOS", 7, 10, tail="N2"),
        leg(4, "BOS", "ORD", 11, 13, tail="N2"),
        leg(5, "DEN", "BOS", 7, 9, tail="N3"),
        leg(6, "MIA", "ORD", 11, 13, tail="N3"),
        leg(7, "JFK", "BOS", 7, 9, tail=None),
        leg(8, "BOS", "ORD", 10, 12, tail=None),
    ]
    rows = rows_of_spark(fleet.ground_occupancy(spark.createDataFrame(legs, LEGS)))
    assert_same_rows(rows, [("BOS", dt.date(2022, 1, 1), 2, 180.0, 1, dt.datetime(2022, 1, 1, 8))])


def test_fastest_and_shortest_itinerary_may_differ(spark):
    legs = [
        leg(1, "A", "D", 6, 16),
        leg(2, "A", "B", 8, 9),
        leg(3, "B", "C", 9 + 40 / 60, 10.5),
        leg(4, "C", "D", 12, 13),
        leg(5, "B", "D", 9.5, 10),
        leg(6, "D", "A", 1, 1),
        leg(7, "D", "E", 9, 10, day=2),
    ]
    found = {r[:2]: r[2:] for r in rows_of_spark(same_day_itineraries(spark.createDataFrame(legs, LEGS)))}
    assert found[("A", "D")] == (1, 1, 300.0)
    assert found[("A", "C")] == (1, 2, 150.0)
    assert set(found) == {("A", "B"), ("A", "C"), ("A", "D"), ("B", "C"), ("B", "D"), ("C", "D"), ("D", "E")}


def test_itineraries_of_an_empty_feed(spark):
    assert same_day_itineraries(spark.createDataFrame([], LEGS)).count() == 0


def test_episodes_join_in_any_order_of_arrival_and_across_restarts(spark, tmp_path):
    legs = [
        leg(1, "JFK", "BOS", 6, 7, late=15),
        leg(2, "jfk", "ORD", 8, 9, cancelled=True),
        leg(3, "JFK", "LAX", 10, 12, late=30),
        leg(4, "JFK", "LAX", 12.1, 15, late=20),
        leg(5, "JFK", "SEA", 11, 15, late=14),
        leg(6, "BOS", "SEA", 23.5, 24, day=30, late=60),
        leg(7, "BOS", "SEA", 0.5, 3, day=31, late=15),
    ]
    source, root, table = str(tmp_path / "legs"), str(tmp_path / "tables"), f"episodes_{run_id()}"
    schema = spark.createDataFrame([], LEGS).schema
    # legs 1 and 3 are apart until leg 2 arrives between them; leg 1 arrives again in every file
    for arrived in ([0, 2, 5], [0, 4], [0, 1, 3, 6], [0]):
        spark.createDataFrame([legs[i] for i in arrived], LEGS).coalesce(1).write.mode("append").parquet(source)
        episodes_stream(spark, source, table, root, schema, str(tmp_path / "checkpoint")).awaitTermination()
    at = lambda hour, day=1: dt.datetime(2022, 1, day) + dt.timedelta(hours=hour)
    expected = [
        ("JFK", at(6), at(10), 1, 2, 45.0),
        ("JFK", at(12.1), at(12.1), 0, 1, 20.0),
        ("BOS", at(23.5, 30), at(0.5, 31), 0, 2, 75.0),
    ]
    assert_same_rows(rows_of_spark(read_episodes(spark, table)), expected)
    repeated = disrupted_departures(spark.createDataFrame(legs[6:], LEGS))
    merge_episodes(repeated, 2, table, root)
    assert_same_rows(rows_of_spark(read_episodes(spark, table)), expected)


def test_file_landing_at_the_close_counts_only_afterwards(spark):
    flights = spark.createDataFrame(
        [
            ("2022-01-05", "AA", 1, "JFK", "BOS", "early", 0.0, 0.0),
            ("2022-01-05", "AA", 1, "JFK", "BOS", "late", 9.0, 0.0),
            ("2022-01-06", "AA", 2, "JFK", "BOS", "late", None, 0.0),
            ("2022-01-07", "AA", 3, "JFK", "BOS", "never", 0.0, 0.0),
            ("2022-02-30", "AA", 3, "JFK", "BOS", "early", 0.0, 0.0),
        ],
        "FlightDate string, Reporting_Airline string, Flight_Number_Reporting_Airline int, Origin string, Dest string, "
        "source_file string, ArrDelayMinutes double, Cancelled double",
    )
    landed = spark.createDataFrame(
        [("early", dt.datetime(2022, 2, 1)), ("late", dt.datetime(2022, 3, 3)), ("late", dt.datetime(2022, 3, 9))],
        "path string, landed_at timestamp",
    )
    assert_same_rows(
        rows_of_spark(month_close_restatement(flights, landed)), [(2022, 1, "AA", 1, 100.0, 2, 50.0)]
    )
