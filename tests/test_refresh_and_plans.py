"""The whole batch chain, the single-month rebuild, and the shape of the plans."""

from __future__ import annotations

import os
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from contrail.plans.layers import load_silver
from contrail.sinks import table_location, write_version
from tests.conftest import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _files(path: str) -> dict[str, float]:
    out = {}
    for base, _, names in os.walk(path.replace("file:", "")):
        for n in names:
            p = os.path.join(base, n)
            out[p] = os.path.getmtime(p)
    return out


def test_silver_rows_are_placed_before_they_get_their_further_columns(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")  # plans name all columns
    try:
        final, join, earlier = _plan(load_silver(spark, scale_dir("sf0.001"))).partition("BroadcastHashJoin")
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert join and "airline_code" in final and "airline_code" not in earlier


def test_tables_are_written_by_code_that_the_jvm_compiles(spark, scratch):
    limit, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(limit)
    save = DataFrameWriter.save

    def watched(writer, *args, **more):
        seen.append(spark.conf.get(limit))
        return save(writer, *args, **more)

    with mock.patch.object(DataFrameWriter, "save", watched):
        write_version(spark.range(3), "compiled_rows", f"{scratch}/compiled")
    assert seen == ["8000"] and spark.conf.get(limit) == before


def test_silver_has_no_python_and_broadcasts_airports(spark):
    silver = load_silver(spark, scale_dir("sf0.01"))
    plan = _plan(silver)
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_month_rebuild_pushes_date_prefix(spark):
    from contrail.functions.expressions import parse_iso_date
    from contrail.sources import tables

    d = parse_iso_date("FlightDate")
    rows = tables.flight_records(spark, scale_dir("sf0.01")).where(
        F.col("FlightDate").startswith("2022-03-") & (F.year(d) == 2022) & (F.month(d) == 3)
    )
    assert "StringStartsWith(FlightDate,2022-03-)" in _plan(rows)
