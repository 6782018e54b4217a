"""Publishing, partition replacement, loads by name, CSV landing and
checkpointed file streams."""

from __future__ import annotations

import os

from contrail import sinks
from contrail.plans import file_loads
from contrail.schemas import FLIGHT_RECORD_SCHEMA
from contrail.streaming import ingest, serving


def test_publish_keeps_old_snapshot_until_switch(spark, scratch):
    root = f"{scratch}/publish"
    first = sinks.publish_table(spark.range(3), "publish_probe", root)
    assert spark.table("publish_probe").count() == 3
    second = sinks.publish_table(spark.range(5), "publish_probe", root)
    assert first != second
    assert spark.table("publish_probe").count() == 5
    assert spark.read.parquet(first).count() == 3
    assert sinks.table_location(spark, "publish_probe").endswith(second.split("/")[-1])


def test_replaced_partitions_leave_all_others_stored(spark, scratch):
    root, by, columns = f"{scratch}/months", ["year", "month"], "v int, year int, month int"
    rows = [(1, 2021, 1), (2, 2021, 2), (3, 2021, 3), (4, None, None)]
    first = sinks.publish_table(spark.createDataFrame(rows, columns), "months_probe", root, by)
    new = spark.createDataFrame([(20, 2021, 2), (40, 2021, 4)], columns)
    version = sinks.replace_partitions(new, "months_probe", root, by, [(2021, 2), (2021, 3), (2021, 4)])
    assert sorted(r.v for r in spark.table("months_probe").collect()) == [1, 2, 3, 4]
    sinks.switch_table(spark, "months_probe", version)
    kept = spark.table("months_probe")
    assert sorted(r.v for r in kept.collect()) == [1, 4, 20, 40]
    assert all(f.startswith(f"file://{first}") for f in kept.where("v < 10").inputFiles() if "month=1" in f)
    again = sinks.replace_partitions(new.where("false"), "months_probe", root, by, [(None, None), (2021, 4)])
    sinks.switch_table(spark, "months_probe", again)
    assert sorted(r.v for r in spark.table("months_probe").collect()) == [1, 20]


def test_each_file_is_loaded_by_the_first_run_that_finds_it(spark, scratch):
    found = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "source_file string, v int")
    for part in (found.where("source_file = 'a'"), found, found):
        file_loads.load_new_files(spark, part, "file_loads_probe", f"{scratch}/file_loads")
    history = file_loads.load_history(spark, "file_loads_probe")
    assert sorted(tuple(r) for r in history.collect()) == [("a", 1, 2), ("b", 2, 1)]


def test_loaded_rows_are_not_gathered_in_one_task(spark, scratch):
    found = spark.range(0, 400, numPartitions=4).selectExpr("concat('f', id % 5) AS source_file", "id")
    file_loads.load_new_files(spark, found, "spread_loads_probe", f"{scratch}/spread_loads")
    assert len(spark.table("spread_loads_probe").inputFiles()) == 4


def test_a_new_publication_replaces_the_served_rows(spark, scratch):
    base, schemas = f"{scratch}/serving", {"probe_kpis": spark.range(1).schema}
    for publication, rows in (("one", 3), ("two", 5)):
        spark.range(rows).withColumnRenamed("id", "ID").write.parquet(f"{base}/landing/{publication}/probe_kpis")
        for _ in range(2):
            serving.load_publication(spark, f"{base}/landing", publication, schemas, f"{base}/tables")
            assert spark.table("probe_kpis_serving").count() == rows


def test_load_by_name_matches_any_case(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()), T.StructField("c", T.DoubleType())])
    sinks.create_typed_table(spark, "by_name_probe", schema, f"{scratch}/by_name_probe")
    assert spark.table("by_name_probe").count() == 0
    src = spark.createDataFrame([(1.5, "x", 7)], "C double, B string, EXTRA int").withColumnRenamed("EXTRA", "extra")
    sinks.load_by_name(src, "by_name_probe")
    out = spark.table("by_name_probe")
    assert out.schema == schema
    assert [tuple(r) for r in out.collect()] == [(None, "x", 1.5)]


def test_auto_ingest_loads_each_file_once(spark, scratch):
    base = f"{scratch}/ingest"
    src, target, ckpt = f"{base}/landing", f"{base}/serving", f"{base}/ckpt"
    schema = spark.range(1).selectExpr("CAST(id AS INT) AS id", "'x' AS name").schema
    spark.createDataFrame([(1, "a"), (2, "b")], schema).coalesce(1).write.mode("append").parquet(src)
    ingest.refresh_ingest(spark, src, target, schema, ckpt)
    assert spark.read.parquet(target).count() == 2
    ingest.refresh_ingest(spark, src, target, schema, ckpt)
    assert spark.read.parquet(target).count() == 2
    # The same rows landed again in a new file are a new file: they load again.
    spark.createDataFrame([(1, "a"), (2, "b")], schema).coalesce(1).write.mode("append").parquet(src)
    q = ingest.refresh_ingest(spark, src, target, schema, ckpt)
    assert spark.read.parquet(target).count() == 4
    assert ingest.ingest_status(q)["id"] == str(q.id)
    progress = ingest.load_progress(spark, src, ckpt).collect()
    assert sorted((r.batch_id, r.rows) for r in progress) == [(0, 2), (1, 2)]
    assert len({r.file for r in progress}) == 2


def test_upsert_merge_keeps_latest_version(spark, scratch):
    root = f"{scratch}/merge_probe"
    names = FLIGHT_RECORD_SCHEMA.fieldNames()

    def flight(src, arr):
        rec = dict.fromkeys(names)
        rec.update(FlightDate="2021-05-01", Reporting_Airline="AA", Flight_Number_Reporting_Airline=1,
                   Origin="X", Dest="Y", source_file=src, ArrDelay=arr, ArrDelayMinutes=arr, Cancelled=0.0)
        return tuple(rec[n] for n in names)

    ingest.merge_latest(spark.createDataFrame([flight("data/2021/05/a.csv", 5.0)], FLIGHT_RECORD_SCHEMA), "merge_probe", root)
    later = spark.createDataFrame([flight("data/2021/06/b.csv", None), flight("data/2021/06/b.csv", 9.0)], FLIGHT_RECORD_SCHEMA)
    ingest.merge_latest(later, "merge_probe", root)
    ingest.merge_latest(later, "merge_probe", root)
    rows = ingest.read_merged(spark, "merge_probe").collect()
    assert len(rows) == 1 and rows[0].source_file == "data/2021/06/b.csv" and rows[0].ArrDelay == 9.0


def test_catalog_helpers(spark, scratch):
    df = spark.range(3).withColumnRenamed("id", "n")
    sinks.register_view(df, "cached_probe", cache=True)
    assert spark.catalog.isCached("cached_probe")
    # A view alone caches nothing (the cache is keyed by plan, so use another frame).
    sinks.register_view(spark.range(5), "plain_probe")
    assert not spark.catalog.isCached("plain_probe")
    sinks.create_table_as(df, "ctas_probe", root=f"{scratch}/ctas")
    assert spark.table("ctas_probe").count() == 3
    assert [r.tableName for r in sinks.find_tables(spark, "ctas*probe").collect()] == ["ctas_probe"]
    described = [tuple(r) for r in sinks.describe_schema(spark.table("ctas_probe")).collect()]
    assert described == [(1, "n", "bigint")]
    current = spark.catalog.currentDatabase()
    sinks.use_namespace(spark, "contrail_probe_db")
    assert spark.catalog.currentDatabase() == "contrail_probe_db"
    spark.catalog.setCurrentDatabase(current)
