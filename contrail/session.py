"""Session-level helpers: where to write, where to checkpoint, when to broadcast."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows of a dimension we are willing to ship to every executor.
# Airports are a real-world list (tens of thousands at most); anything larger
# is joined with a shuffle instead.
MAX_BROADCAST_ROWS = 200_000


def shared_folder(spark: SparkSession) -> str:
    """Folder for intermediate tables, reachable by every executor.

    The session's ``spark.checkpoint.dir`` when a cluster names one, otherwise
    the warehouse folder.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder under which pipeline tables are written.

    An explicit ``root`` wins; otherwise the session's warehouse folder is used,
    which on a cluster is the shared location managed tables live in.
    """
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/contrail"


def run_id() -> str:
    """A unique, sortable-enough name for one run's snapshot folders."""
    return uuid.uuid4().hex


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size.

    Counting a dimension is one cheap job; if it is over ``max_rows`` the
    frame is returned unhinted and Spark plans a shuffle join (or converts it
    at run time under adaptive execution if it turns out small).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


@contextmanager
def compilable_code(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark runs a stage operator by operator if its joint code is too long to compile.

    The JVM compiles no method of more than 8,000 bytes. A stage over many
    computed columns has longer ones, which would be interpreted for every row.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "8000")
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return a frame that reads it back.

    What follows starts from the written table, so neither a long plan nor the
    loss of an executor makes earlier steps run again. Parquet keeps columns
    prunable and takes less room than a checkpoint of whole rows.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/contrail/{run_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
