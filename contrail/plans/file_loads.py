"""Loading each landed flight file once, with a lasting record of the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import bounded_broadcast
from contrail.sinks import current_version, publish_table, replace_partitions, switch_table

RUN = "load_run"


def load_history(spark: SparkSession, table: str) -> DataFrame:
    """Every file loaded into ``table`` with the run that took it and its rows.

    It is counted from the loaded rows themselves, so it cannot disagree with
    them, and only two columns are read.
    """
    loads = spark.table(table).groupBy("source_file", F.col(RUN).alias("run"))
    return loads.agg(F.count(F.lit(1)).alias("rows_loaded"))


def load_new_files(spark: SparkSession, found: DataFrame, table: str, root: str) -> None:
    """Append to ``table`` the rows of all files in ``found`` that no earlier run took.

    A run's rows form one partition, shown to readers in one step: a run that
    was stopped left nothing and is simply repeated. A run that finds no new
    file changes nothing. Rows are written by the tasks that read them, so no task
    gathers more than its share of a run.
    """
    if not current_version(spark, table):
        publish_table(found.withColumn(RUN, F.lit(1)), table, root, [RUN], balanced=False)
        return
    taken = spark.table(table).select("source_file").distinct()
    new = found.join(bounded_broadcast(taken), "source_file", "left_anti").select(*found.columns)
    if new.isEmpty():
        return
    run = spark.table(table).agg(F.max(RUN)).first()[0] + 1
    version = replace_partitions(new.withColumn(RUN, F.lit(run)), table, root, [RUN], [(run,)], balanced=False)
    switch_table(spark, table, version)
