"""The gold tables on one hand-made airline-month."""

from __future__ import annotations

import datetime as dt

import pytest
from contrail.schemas import FLIGHT_RECORD_SCHEMA
from contrail.operators.layers import bronze_flights, silver_flights


def _flights(spark, rows):
    """Made-up flights: only the columns the reports read are filled."""
    names = FLIGHT_RECORD_SCHEMA.fieldNames()
    full = []
    for r in rows:
        rec = dict.fromkeys(names)
        rec.update(r)
        full.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(full, FLIGHT_RECORD_SCHEMA)


def _airports(spark):
    from contrail.schemas import AIRPORT_SCHEMA

    return spark.createDataFrame(
        [("Here", None, "US", None, "AAA", None, 30.0, -90.0, "Here Field", "LA", None)], AIRPORT_SCHEMA
    )


BASE = dict(FlightDate="2021-03-10", Reporting_Airline="XX", IATA_CODE_Reporting_Airline="XX", Origin="AAA", Dest="BBB")


@pytest.fixture()
def one_month(spark):
    spec = [
        (0.0, 0.0, 0.0, None, None, None, 100.0),
        (0.0, 0.0, 10.0, None, None, None, 200.0),
        (0.0, 0.0, 60.0, 30.0, 20.0, 10.0, 300.0),
        (1.0, 0.0, None, None, None, None, 400.0),
        (0.0, 1.0, None, None, None, None, 500.0),
    ]
    rows = [
        dict(BASE, Cancelled=c, Diverted=v, ArrDelayMinutes=m, CarrierDelay=cd, WeatherDelay=wd, NASDelay=nd, Distance=d)
        for c, v, m, cd, wd, nd, d in spec
    ]
    return silver_flights(bronze_flights(_flights(spark, rows)), _airports(spark))


def test_layers_keep_every_row(spark, one_month):
    assert one_month.count() == 5
    assert one_month.first()["FlightDate"] == dt.date(2021, 3, 10)
    assert len(one_month.columns) == 68
