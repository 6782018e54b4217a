"""Writers and catalog helpers.

Tables are plain Parquet. The name readers use is a view of one version: a
catalog table over a snapshot folder. A table is replaced by writing a complete
new version and then altering the view, in one catalog operation, so a run that
stops at any step leaves the previous version readable and nobody sees a
half-written table. A version that replaces some partitions writes only those
and refers to the stored folders of all others. Nothing is ever overwritten or
deleted: every write goes to a folder that did not exist before, and old
versions are left for the storage lifecycle policy to expire.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import compilable_code, run_id


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def overwrite_layer(df: DataFrame, name: str, root: str, fmt: str = "parquet") -> str:
    """Replace the rows of table ``name`` with a new snapshot; the stored
    columns must not change (use :func:`overwrite_schema` for that)."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        existing = [f.name.lower() for f in spark.table(name).schema.fields]
        if existing != [f.name.lower() for f in df.schema.fields]:
            raise ValueError(f"columns of {name} would change; use overwrite_schema to replace them")
    return publish_table(df, name, root, fmt=fmt)


def overwrite_schema(df: DataFrame, name: str, root: str, fmt: str = "parquet") -> str:
    """Replace both the rows and the columns of table ``name`` with a new snapshot."""
    return publish_table(df, name, root, fmt=fmt)


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str] = ("year", "month"), fmt: str = "parquet"
) -> None:
    """Write a new dataset at ``path`` with one folder per partition value
    (the path must not hold data yet).

    The ``rebalance`` hint lets adaptive execution split a large month into
    several evenly sized write tasks instead of one task per month.
    """
    df.hint("rebalance", *by).write.format(fmt).mode("errorifexists").partitionBy(*by).save(path)


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_spec(values: Sequence, fields: Sequence[T.StructField]) -> str:
    """``col = value, ...`` as partition clauses of SQL statements want it."""

    def literal(value, kind: T.DataType) -> str:
        if value is None:
            return "null"
        return "'" + str(value).replace("'", "\\'") + "'" if isinstance(kind, T.StringType) else str(value)

    return ", ".join(f"`{f.name}` = {literal(v, f.dataType)}" for v, f in zip(values, fields))


def _partition_values(shown: str) -> tuple:
    """Values of a partition from its ``a=1/b=2`` name; all as text, NULL as None."""
    texts = [unquote(part.split("=", 1)[1]) for part in shown.split("/")]
    return tuple(None if t == NULL_PARTITION else t for t in texts)


def _described(spark: SparkSession, table: str, entry: str, clause: str = "") -> str | None:
    """One entry of a table's or partition's extended description."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)} {clause}").collect()
    return next((r[1] for r in rows if r[0] == entry), None)


def stored_folders(spark: SparkSession, table: str, by: Sequence[str]) -> dict[tuple, str]:
    """Folder of each partition of ``table`` that has files, by its values as text."""
    found = {}
    for file in spark.table(table).inputFiles():
        folder = unquote(file).rsplit("/", 1)[0]
        found[_partition_values("/".join(folder.split("/")[-len(by) :]))] = folder
    return found


def replace_partitions(
    df: DataFrame,
    name: str,
    root: str,
    by: Sequence[str],
    periods: Sequence[tuple],
    fmt: str = "parquet",
    balanced: bool = True,
) -> str:
    """Write a version of table ``name`` in which ``df`` holds all rows of the
    partitions ``periods``, and return the version's name.

    A listed period without rows ends up empty. All other partitions keep their
    stored files. Columns may be added or get a wider type: stored rows read NULL
    in columns that ``df`` adds, and its rows in those it lacks. Readers see the
    version after :func:`switch_table`. ``balanced`` is as in :func:`write_version`.
    """
    spark = df.sparkSession
    current = current_version(spark, name)
    stored = spark.table(current).schema
    lacking = {f.name: F.lit(None).cast(f.dataType) for f in stored if f.name not in df.columns}
    df = df.withColumns(lacking) if lacking else df
    order = [f.name for f in stored if f.name not in by]
    version, _ = write_version(df.select(*order, *[c for c in df.columns if c not in order]), name, root, by, fmt, balanced=balanced)
    fields = [spark.table(version).schema[c] for c in by]
    replaced = {tuple(None if v is None else str(v) for v in period) for period in periods}
    kept = [
        f"PARTITION ({_partition_spec(values, fields)}) LOCATION '{folder}'"
        for values, folder in stored_folders(spark, current, by).items()
        if values not in replaced
    ]
    if kept:
        spark.sql(f"ALTER TABLE {_quote(version)} ADD {' '.join(kept)}")
    return version


def register_external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Name existing files as a table if not yet named, and load its partitions."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} USING {fmt} LOCATION '{path}'")
    if _is_partitioned(spark, name):
        spark.catalog.recoverPartitions(name)


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def _forget_table(spark: SparkSession, name: str) -> None:
    """Remove a table name from the catalog without touching its files.
    Only tables over external locations are released; a managed table's
    files would go with its name, so it is refused."""
    if not spark.catalog.tableExists(name):
        return
    if (spark.catalog.getTable(name).tableType or "").upper() == "MANAGED":
        raise ValueError(f"{name} is a managed table; refusing to drop it and its files")
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def current_version(spark: SparkSession, name: str) -> str | None:
    """The version table that ``name`` shows, or None if nothing is published."""
    if not spark.catalog.tableExists(name):
        return None
    text = _described(spark, name, "View Text")
    if text is None:
        raise ValueError(f"{name} is a table, not a view of published versions")
    return text.split(" FROM ", 1)[1].replace("`", "")


def table_location(spark: SparkSession, name: str) -> str | None:
    """Folder of the version that ``name`` shows, or None if nothing is published."""
    version = current_version(spark, name)
    return _described(spark, version, "Location") if version else None


def create_version(
    spark: SparkSession, name: str, schema: T.StructType, path: str, by: Sequence[str] = (), fmt: str = "parquet"
) -> str:
    """Name the files at ``path`` as a new version of ``name``; returns the version's name."""
    version = f"{name}__{run_id()}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in by)})" if by else ""
    spark.sql(f"CREATE TABLE {_quote(version)} ({columns}) USING {fmt} {partitioned} LOCATION '{path}'")
    if by:
        spark.catalog.recoverPartitions(version)
    return version


def write_version(
    df: DataFrame,
    name: str,
    root: str,
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    label: str | None = None,
    balanced: bool = True,
) -> tuple[str, str]:
    """Write ``df`` as a new version of table ``name`` that readers do not see
    yet. Returns the version's name and its folder.

    Large partitions are split into files of even size, unless ``balanced`` is
    false, which writes the rows in the partitions that ``df`` has.

    ``label`` is appended to the folder name, which lets a table carry one fact
    about its rows (such as the last day applied) that changes together with them.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    suffix = f"--{label}" if label else ""
    path = f"{root.rstrip('/')}/{name}/snapshot={stamp}-{run_id()[:12]}{suffix}"
    writer = (df.hint("rebalance", *partition_by) if partition_by and balanced else df).write.format(fmt).mode("errorifexists")
    with compilable_code(df.sparkSession):
        (writer.partitionBy(*partition_by) if partition_by else writer).save(path)
    return create_version(df.sparkSession, name, df.schema, path, partition_by or (), fmt), path


def switch_table(spark: SparkSession, name: str, version: str) -> None:
    """Let readers of ``name`` see ``version`` from now on."""
    verb = "ALTER" if current_version(spark, name) else "CREATE"
    spark.sql(f"{verb} VIEW {_quote(name)} AS SELECT * FROM {_quote(version)}")


def publish_table(
    df: DataFrame,
    name: str,
    root: str,
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    label: str | None = None,
    balanced: bool = True,
) -> str:
    """Write ``df`` as a new version of table ``name`` and show it to readers.
    Returns the version's folder. ``balanced`` is as in :func:`write_version`."""
    version, path = write_version(df, name, root, partition_by, fmt, label, balanced)
    switch_table(df.sparkSession, name, version)
    return path


# How landed CSV is written: a header, values kept exactly (no trimming of
# padded text such as tail numbers), quotes doubled inside quoted fields, NULL
# as an empty field and empty text as "". Read it back with
# ``contrail.sources.files.read_landed_csv``.
LANDED_CSV_WRITE_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
}


def land_by_period(
    df: DataFrame, root: str, year_col: str = "land_year", month_col: str = "land_month"
) -> None:
    """File rows as headed CSV under ``year/month`` folders of a new folder ``root``.

    Each row is routed by its own period columns; ``partitionBy`` removes them
    from the files, so the files keep exactly the flight columns in order.
    """
    (
        df.hint("rebalance", year_col, month_col)
        .write.mode("errorifexists")
        .options(**LANDED_CSV_WRITE_OPTIONS)
        .partitionBy(year_col, month_col)
        .csv(root)
    )


def load_by_name(df: DataFrame, target: str) -> None:
    """Append ``df`` to an existing typed table, matching columns by name in
    any case and order: extra columns are dropped, missing ones become NULL
    and values are cast to the target types. The target schema is unchanged."""
    spark = df.sparkSession
    target_schema = spark.table(target).schema
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in target_schema.fields:
        src = by_lower.get(field.name.lower())
        value = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    df.select(*cols).write.insertInto(target)


def insert_select(df: DataFrame, table: str) -> None:
    """Append a query result to ``table`` by column position."""
    df.write.insertInto(table)


def create_table_as(df: DataFrame, name: str, root: str | None = None, temporary: bool = False) -> None:
    """Create or replace a table (a new snapshot under ``root``), or a cached
    temporary view, from a query."""
    if temporary:
        df.createOrReplaceTempView(name)
        df.sparkSession.catalog.cacheTable(name)
    else:
        from contrail.session import output_root

        publish_table(df, name, output_root(df.sparkSession, root))


def create_typed_table(spark: SparkSession, name: str, schema: T.StructType, root: str) -> str:
    """Create or replace an empty Parquet table with the given columns, over a
    new folder under ``root``. Returns the table's location."""
    _forget_table(spark, name)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{root.rstrip('/')}/{name}/snapshot={stamp}-{run_id()[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING parquet LOCATION '{path}'")
    return path


def use_namespace(spark: SparkSession, name: str, replace: bool = False) -> None:
    """Create a database if needed and make it current. With ``replace`` an
    existing database is dropped first, which Spark allows only when it is
    empty, so no table and no file is ever removed by it."""
    if replace:
        spark.sql(f"DROP DATABASE IF EXISTS {_quote(name)} RESTRICT")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}")
    spark.catalog.setCurrentDatabase(name)


def register_view(df: DataFrame, name: str, cache: bool = False) -> None:
    """Expose ``df`` to SQL; with ``cache`` the rows are really kept in memory
    (a temporary view alone caches nothing)."""
    df.createOrReplaceTempView(name)
    if cache:
        df.sparkSession.catalog.cacheTable(name)


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name and Spark SQL type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def find_tables(spark: SparkSession, pattern: str) -> DataFrame:
    """Tables of the current database whose names match a SQL LIKE-style pattern."""
    return spark.sql(f"SHOW TABLES LIKE '{pattern}'")
