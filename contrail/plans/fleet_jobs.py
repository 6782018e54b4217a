"""Jobs over aircraft legs and over the arrival history of flight files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import fleet
from contrail.operators.itineraries import same_day_itineraries
from contrail.operators.restatement import month_close_restatement
from contrail.session import output_root, run_id
from contrail.sources import tables
from contrail.streaming.disruptions import episodes_stream, read_episodes


def delay_propagation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where chains of late arrivals start and how much delay they cause later in the day."""
    return fleet.delay_propagation(tables.fleet_legs(spark, tables_dir))


def missed_connections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled connections that were broken or missed, per airline and airport."""
    return fleet.missed_connections(tables.fleet_legs(spark, tables_dir))


def cancellation_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days with many cancellations, per airline and airport."""
    return fleet.cancellation_streaks(tables.fleet_legs(spark, tables_dir))


def airport_ground_occupancy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many aircraft stand at each airport at the same time, per day."""
    return fleet.ground_occupancy(tables.fleet_legs(spark, tables_dir))


def same_day_itineraries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well any two airports are connected within a day."""
    return same_day_itineraries(tables.fleet_legs(spark, tables_dir))


def disruption_episodes_job(spark: SparkSession, tables_dir: str, load: str | None = None) -> DataFrame:
    """Episodes of late and cancelled departures per airport, from the legs read as a stream.

    ``load`` names a load to continue: it takes only files that arrived since its
    last run. Without a name, a new load starts and takes all files."""
    load = load or f"disruption_episodes_{run_id()}"
    root, legs = output_root(spark), tables.fleet_legs(spark, tables_dir)
    source = tables.table_path(tables_dir, tables.FLEET_LEGS) + "*"  # a pattern may also name a single file
    episodes_stream(spark, source, load, root, legs.schema, f"{root}/checkpoints/{load}").awaitTermination()
    return read_episodes(spark, load)


def month_close_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline-months as known when they were closed and as known now."""
    return month_close_restatement(tables.flight_records(spark, tables_dir), tables.landed_files(spark, tables_dir))
