"""Serving tables loaded from published gold files.

A publication is a folder with one sub-folder of Parquet files per table. Each
publication is loaded into folders of its own, and readers move to it once all
its tables are loaded, so a full rebuild replaces the rows served before.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from contrail.sinks import create_version, switch_table, table_location
from contrail.streaming.ingest import refresh_ingest


def load_publication(
    spark: SparkSession, landing: str, publication: str, schemas: Mapping[str, T.StructType], root: str
) -> None:
    """Load the files of ``landing/publication/<table>`` into serving tables
    ``<table>_serving`` with the given columns, matched by name in any case.

    Checkpoints belong to the publication: a load that was stopped resumes
    without loading a file twice, and loading the same publication again adds
    only files that are new in it.
    """
    targets = {table: f"{root}/{table}_serving/{publication}" for table in schemas}
    for table, schema in schemas.items():
        refresh_ingest(
            spark,
            f"{landing}/{publication}/{table}",
            targets[table],
            schema,
            f"{root}/_checkpoints/{table}/{publication}",
        )
    for table, schema in schemas.items():
        name = f"{table}_serving"
        if not (table_location(spark, name) or "").endswith(targets[table]):
            switch_table(spark, name, create_version(spark, name, schema, targets[table]))
        spark.catalog.refreshTable(name)
