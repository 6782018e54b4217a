"""Landing-log reports on a small made-up arrival log with worked answers."""

from __future__ import annotations

import datetime as dt

from contrail.sources import landing

T0 = dt.datetime(2022, 2, 1, 10, 0, 0)


def _log(spark, rows):
    return spark.createDataFrame(rows, "path string, file_kind string, size_bytes long, landed_at timestamp")


def test_manifest_latest_arrival_and_periods(spark):
    log = _log(spark, [
        ("data/2022/01/a.csv", "csv", 100, T0),
        ("data/2022/01/a.csv", "csv", 120, T0 + dt.timedelta(days=1)),
        ("data/2022/01/a.csv", "csv", 130, T0 + dt.timedelta(days=1)),
        ("data/2022/01/B.CSV", "csv", 50, T0),
        ("archive/ontime_2022_03_b1.zip", "zip", 999, T0),
        ("data/readme.txt", "txt", 5, T0),
    ])
    got = {r.path: r for r in landing.landed_file_manifest(log).collect()}
    a = got["data/2022/01/a.csv"]
    assert (a.size_bytes, a.arrivals, a.latest_landed_at, a.period_year, a.period_month, a.is_data) == (
        130, 3, T0 + dt.timedelta(days=1), 2022, 1, True
    )
    assert got["data/2022/01/B.CSV"].is_data is False
    assert (got["archive/ontime_2022_03_b1.zip"].period_year, got["archive/ontime_2022_03_b1.zip"].period_month) == (2022, 3)
    assert got["data/readme.txt"].period_year is None


def test_pending_archive_periods(spark):
    log = _log(spark, [
        ("archive/ontime_2022_01_b1.zip", "zip", 10, T0),
        ("data/2022/01/a.csv", "csv", 100, T0),
        ("archive/ontime_2022_02_b1.zip", "zip", 20, T0),
        ("archive/ontime_2022_02_b1.zip", "zip", 25, T0 + dt.timedelta(hours=1)),
        ("archive/ontime_2022_02_b2.zip", "zip", 5, T0 + dt.timedelta(hours=2)),
        ("data/2022/02/x.CSV", "csv", 1, T0),
        ("data/2022/02/.tmp_x.csv.part", "part", 1, T0),
    ])
    rows = [tuple(r) for r in landing.pending_archive_periods(log).collect()]
    assert rows == [(2022, 2, 2, 30, T0 + dt.timedelta(hours=2))]


def test_reloaded_files(spark):
    log = _log(spark, [
        ("data/2022/01/a.csv", "csv", 100, T0),
        ("data/2022/01/a.csv", "csv", 100, T0 + dt.timedelta(days=2)),
        ("data/2022/01/b.csv", "csv", 10, T0),
        ("data/2022/01/b.csv", "csv", 11, T0 + dt.timedelta(days=1)),
        ("data/2022/01/c.csv", "csv", 10, T0),
    ])
    flights = spark.createDataFrame([("data/2022/01/a.csv",), ("data/2022/01/a.csv",), ("data/2022/01/c.csv",)], "source_file string")
    got = {r.path: (r.arrivals, r.size_changed, r.flight_rows) for r in landing.reloaded_files(log, flights).collect()}
    assert got == {"data/2022/01/a.csv": (2, False, 2), "data/2022/01/b.csv": (2, True, 0)}


def test_file_listing_and_archive_todo(spark, scratch):
    import os

    root = os.path.join(scratch, "landing_area")
    for rel, size in (("data/2022/01/a.csv", 7), ("archive/ontime_2022_01_b1.zip", 3), ("archive/ontime_2022_02_b1.zip", 4)):
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"x" * size)
    listing = landing.file_manifest(spark, root)
    sizes = {r.path.split("landing_area/")[1]: r.length for r in listing.collect()}
    assert sizes == {"data/2022/01/a.csv": 7, "archive/ontime_2022_01_b1.zip": 3, "archive/ontime_2022_02_b1.zip": 4}
    relative = listing.selectExpr("regexp_extract(path, 'landing_area/(.*)$', 1) AS path", "length")
    todo = landing.pending_archives(relative, relative.where("path LIKE 'data/%'"))
    assert [r.path for r in todo.collect()] == ["archive/ontime_2022_02_b1.zip"]
