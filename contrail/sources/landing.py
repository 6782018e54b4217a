"""The landing area: file listings, arrival logs and period bookkeeping.

Landed CSV data lives under ``data/YYYY/MM/<name>.csv`` and monthly archives
under ``archive/ontime_YYYY_MM_<batch>.zip``. These helpers turn an arrival
log (or a live listing) into manifests and to-do lists with ordinary
aggregates and anti-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATA_PATH = r"^data/([0-9]{4})/([0-9]{2})/[^/]*\.csv$"
ARCHIVE_PATH = r"^archive/ontime_([0-9]{4})_([0-9]{2})_[^/]*\.zip$"
_DATA_PERIOD = r"^data/([0-9]{4})/([0-9]{2})/"
_ARCHIVE_PERIOD = r"^archive/ontime_([0-9]{4})_([0-9]{2})_"


def file_manifest(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List the files under ``root`` as ``path, modificationTime, length``.

    Uses the ``binaryFile`` source without selecting ``content``, so only
    the listing is read, in parallel across the cluster.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", "modificationTime", "length")


def _period(path: Column, pattern: str) -> tuple[Column, Column]:
    y = F.regexp_extract(path, pattern, 1)
    m = F.regexp_extract(path, pattern, 2)
    return F.when(y != "", y.cast("int")), F.when(m != "", m.cast("int"))


def path_period(path: Column) -> tuple[Column, Column]:
    """Year and month named by a data or archive path, NULL for other paths."""
    dy, dm = _period(path, _DATA_PERIOD)
    ay, am = _period(path, _ARCHIVE_PERIOD)
    return F.coalesce(dy, ay), F.coalesce(dm, am)


def landed_file_manifest(landed: DataFrame) -> DataFrame:
    """One row per path: its latest arrival (the larger size on a tie), the
    number of arrivals, its period and whether it is CSV data."""
    latest = F.max(F.struct("landed_at", "size_bytes", "file_kind"))
    agg = landed.groupBy("path").agg(latest.alias("_l"), F.count(F.lit(1)).alias("arrivals"))
    y, m = path_period(F.col("path"))
    return agg.select(
        "path",
        F.col("_l.file_kind").alias("file_kind"),
        F.col("_l.size_bytes").alias("size_bytes"),
        F.col("_l.landed_at").alias("latest_landed_at"),
        "arrivals",
        y.alias("period_year"),
        m.alias("period_month"),
        F.col("path").endswith(".csv").alias("is_data"),
    )


def pending_archive_periods(landed: DataFrame) -> DataFrame:
    """Periods with a landed archive but no landed CSV data yet: distinct
    archives, bytes of each archive's latest arrival, and the last arrival."""
    archives = landed.where((F.col("file_kind") == "zip") & F.col("path").rlike(ARCHIVE_PATH))
    ay, am = _period(F.col("path"), _ARCHIVE_PERIOD)
    per_path = archives.groupBy("path").agg(
        F.max(F.struct("landed_at", "size_bytes")).alias("_l")
    ).select(
        ay.alias("period_year"),
        am.alias("period_month"),
        "path",
        F.col("_l.size_bytes").alias("size_bytes"),
        F.col("_l.landed_at").alias("landed_at"),
    )
    dy, dm = _period(F.col("path"), _DATA_PERIOD)
    data_periods = (
        landed.where(F.col("path").rlike(DATA_PATH))
        .select(dy.alias("period_year"), dm.alias("period_month"))
        .distinct()
    )
    pending = per_path.join(data_periods, ["period_year", "period_month"], "left_anti")
    return pending.groupBy("period_year", "period_month").agg(
        F.count(F.lit(1)).alias("archives"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.max("landed_at").alias("last_landed_at"),
    )


def pending_archives(manifest: DataFrame, landed_data: DataFrame) -> DataFrame:
    """Archive paths of a listing whose period has no extracted data yet."""
    ay, am = _period(F.col("path"), _ARCHIVE_PERIOD)
    archives = manifest.where(F.col("path").rlike(ARCHIVE_PATH)).withColumns(
        {"period_year": ay, "period_month": am}
    )
    dy, dm = _period(F.col("path"), _DATA_PERIOD)
    done = landed_data.select(dy.alias("period_year"), dm.alias("period_month")).distinct()
    return archives.join(done, ["period_year", "period_month"], "left_anti")


def reloaded_files(landed: DataFrame, flights: DataFrame) -> DataFrame:
    """Paths that landed more than once, with their first and last arrival,
    whether the size changed, and how many flight rows came from them.

    Flight rows are counted per file before the join, so only one row per
    file meets the (small) list of reloaded paths.
    """
    again = (
        landed.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            (F.count_distinct("size_bytes") > 1).alias("size_changed"),
        )
        .where(F.col("arrivals") >= 2)
    )
    per_file = flights.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("flight_rows"))
    return again.join(per_file, "path", "left").select(
        "path",
        "arrivals",
        "first_landed_at",
        "last_landed_at",
        "size_changed",
        F.coalesce(F.col("flight_rows"), F.lit(0)).cast("long").alias("flight_rows"),
    )
