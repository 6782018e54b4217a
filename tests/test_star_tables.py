"""Facts, period figures, the lookup layout and batches with new columns,
against plain SQL over the same tables."""

from __future__ import annotations

import os
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.operators import layout
from contrail.operators.numbering import number_rows
from contrail.plans import bronze_batches
from contrail.plans.layers import load_silver
from tests.conftest import scale_dir


def test_numbers_groups_without_gaps(spark):
    rows = [(g, v) for g, n in (("a", 700), (None, 40), ("b", 1)) for v in range(n)]
    numbered = number_rows(spark.createDataFrame(rows, "g string, v int").repartition(13), ["v"], "n", ["g"], "total")
    sizes = Counter(g for g, _ in rows)
    assert all(r.n == r.v + 1 and r.total == sizes[r.g] for r in numbered.collect())


def ranks_allowed(values: list, share: float) -> tuple[float, float]:
    rank = -(-len(values) * share // 1)
    low, high = rank - 0.01 * len(values), rank + 0.01 * len(values)
    return values[max(0, int(-(-low // 1)) - 1)], values[min(len(values), int(high)) - 1]


def check_rollup(rollup, silver):
    flights, routes, delays = Counter(), defaultdict(set), defaultdict(list)
    for r in silver.where("flight_year IS NOT NULL").collect():
        for period in (("month", r.flight_month), ("quarter", (r.flight_month - 1) // 3 * 3 + 1), ("year", 1)):
            key = (period[0], r.flight_year, period[1], r.airline_code)
            flights[key] += 1
            if r.origin_code is not None and r.destination_code is not None:
                routes[key].add((r.origin_code, r.destination_code))
            if not r.is_cancelled and r.ArrDelayMinutes is not None:
                delays[key].append(r.ArrDelayMinutes)
    got = rollup.collect()
    assert len(got) == len(flights)
    for r in got:
        key = (r.period_type, r.period_start.year, r.period_start.month, r.airline_code)
        assert (r.flights, r.routes, r.period_start.day) == (flights[key], len(routes[key]), 1)
        values = sorted(delays[key])
        for value, share in ((r.median_arrival_delay, 0.5), (r.p90_arrival_delay, 0.9)):
            if not values:
                assert value is None
            else:
                low, high = ranks_allowed(values, share)
                assert low <= value <= high


def rows_by_code(silver) -> dict:
    counts = Counter()
    for r in silver.groupBy("airline_code", "origin_code").count().collect():
        a, b = r.airline_code, r.origin_code
        if a is not None:
            counts[a, None] += r["count"]
        if b is not None:
            counts[None, b] += r["count"]
        if a is not None and b is not None:
            counts[a, b] += r["count"]
    return dict(counts)


def test_later_batches_add_columns(spark, scratch):
    root, table = f"{scratch}/batches", "bronze_batches_probe"
    flights = spark.read.parquet(os.path.join(scale_dir("sf0.001"), "flight_records.parquet"))
    earlier = F.col("source_file") < "data/2022/07"
    first = bronze_batches.load_batch(spark, flights.where(earlier), "first", root=root, table=table)
    assert len(first.columns) == 46
    stored = set(first.inputFiles())
    wider = flights.where(~earlier).withColumn("Flight_Number_Reporting_Airline", F.col("Flight_Number_Reporting_Airline").cast("long"))
    for _ in range(2):
        both = bronze_batches.load_batch(spark, wider, "second", ["TaxiOut", "TaxiIn"], root, table)
        assert len(both.columns) == 48 and both.count() == flights.count() and stored < set(both.inputFiles())
    assert both.where("batch = 'first' AND (TaxiOut IS NOT NULL OR TaxiIn IS NOT NULL)").isEmpty()
    assert both.agg(F.sum("Flight_Number_Reporting_Airline")).first() == flights.agg(F.sum("Flight_Number_Reporting_Airline")).first()
    taxi = bronze_batches.taxi_minutes(both, "second").agg(F.sum("taxi_out_minutes"), F.sum("rows_added")).first()
    assert tuple(taxi) == pytest.approx(tuple(flights.where(~earlier).agg(F.sum("TaxiOut"), F.count("*")).first()))


def test_only_pairs_that_lie_in_several_files_are_numbered(spark, monkeypatch):
    numbered = []

    def counted(df, order_by, name="row_num", within=(), total=None):
        if within:
            numbered.append(df.count())
        return number_rows(df, order_by, name, within, total)

    monkeypatch.setattr(layout, "number_rows", counted)
    rows = [(1, "AA", "ATL", i) for i in range(13)] + [(1, "BB" if i % 2 else None, f"X{i:02d}", i) for i in range(27)]
    flights = spark.createDataFrame(rows, "month int, airline string, origin string, id int")
    placed = layout.cluster_rows(flights, ["month"], "airline", "origin", 4, "part").collect()
    assert numbered == [13]
    assert [sum(r.part == part for r in placed) for part in range(4)] == [10, 10, 10, 10]
    assert sorted((r.origin, r.id) for r in placed) == sorted((r[2], r[3]) for r in rows)
