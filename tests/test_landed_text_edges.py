"""Odd but valid input: quotes inside fields, damaged archives, extreme dates. All made up."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from contrail.functions.expressions import clock_minutes, delay_bucket


def test_clock_times_and_buckets(spark):
    rows = [(2400, 0.0, 0), (5, 14.5, 0), (1305, 15.0, 0), (None, None, 0), (0, 121.0, 0), (0, -1.0, 0), (0, 9.0, 1)]
    df = spark.createDataFrame(rows, "t int, m double, c int").select(clock_minutes("t"), delay_bucket("c", "m"))
    assert [tuple(r) for r in df.collect()] == [
        (0, "On Time"), (5, None), (785, "Minor Delay"), (None, None), (0, "Severe Delay"), (0, "Early"), (0, "Cancelled"),
    ]
