"""Jobs for deduplication and the further flight analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import analytics, dedup, gold
from contrail.plans.dimension_jobs import flight_calendar
from contrail.plans.layers import load_bronze, load_flights, load_silver, load_us_airports
from contrail.sources import tables


def flight_key_numbering_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row numbered within its flight key."""
    return dedup.flight_key_numbering(tables.flight_records(spark, tables_dir))


def duplicate_flight_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows after the first of their flight key."""
    return dedup.duplicate_flight_rows(tables.flight_records(spark, tables_dir))


def latest_flight_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight key, from the latest landed file."""
    return dedup.latest_flight_per_key(tables.flight_records(spark, tables_dir))


def delay_bucket_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly flights and share per arrival-delay bucket and airline."""
    return analytics.delay_bucket_distribution(load_flights(spark, tables_dir))


def cancellation_reason_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cancellations per airline by reason."""
    return analytics.cancellation_reason_breakdown(load_flights(spark, tables_dir))


def hourly_departure_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and punctuality by scheduled hour, airline and year."""
    return analytics.hourly_departure_profile(load_flights(spark, tables_dir))


def day_of_week_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time and cancellation shares by weekday, airline and year."""
    return analytics.day_of_week_performance(load_flights(spark, tables_dir))


def season_weekend_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuality by season and weekend flag, through the calendar."""
    return analytics.season_weekend_performance(
        load_flights(spark, tables_dir), flight_calendar(spark, tables_dir)
    )


def route_carrier_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airline's share of each directed route per year."""
    return analytics.route_carrier_share(load_flights(spark, tables_dir))


def top_delayed_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most delayed routes with at least 50 flights, per year."""
    return analytics.top_delayed_routes(gold.annual_route_kpis(load_flights(spark, tables_dir)))


def tail_daily_rotation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aircraft's daily legs in order, linked to the previous leg."""
    return analytics.tail_daily_rotation(load_flights(spark, tables_dir))


def monthly_rank_movement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each airline's flights and rank."""
    return analytics.monthly_rank_movement(gold.monthly_airline_kpis(load_flights(spark, tables_dir)))


def delay_percentiles_airport_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate departure-delay percentiles per origin airport and year."""
    return analytics.delay_percentiles_airport(load_flights(spark, tables_dir))


def approx_distinct_tails_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct aircraft per airline and year."""
    return analytics.approx_distinct_tails(load_flights(spark, tables_dir))


def approx_destinations_per_airport_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct destinations per origin airport and year."""
    return analytics.approx_destinations_per_airport(load_flights(spark, tables_dir))


def distance_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported against great-circle route distances."""
    return analytics.distance_consistency(load_silver(spark, tables_dir))


def origin_join_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left and inner join counts of flights to US airports on origin."""
    return analytics.origin_join_coverage(load_bronze(spark, tables_dir), load_us_airports(spark, tables_dir))


def airport_coverage_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport codes flights use that the US airport list cannot resolve."""
    return analytics.airport_coverage_gaps(
        tables.flight_records(spark, tables_dir),
        load_us_airports(spark, tables_dir),
        tables.airports(spark, tables_dir),
    )


def route_network_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports grouped into connected networks per year."""
    from contrail.operators.network import route_network_components

    return route_network_components(load_flights(spark, tables_dir))


def delay_risk_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arrival model trained before mid-2022 and scored after it."""
    from contrail.operators.risk import delay_risk_model

    return delay_risk_model(tables.flight_records(spark, tables_dir))


def taxi_time_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly taxi-out and taxi-in minutes per airport and airline."""
    return analytics.taxi_time_profile(tables.flight_records(spark, tables_dir))


def diversion_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly diverted flights per airline with the usual diversion airport."""
    return analytics.diversion_report(tables.flight_records(spark, tables_dir))


def aircraft_turnarounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly scheduled aircraft turnarounds per airline."""
    return analytics.aircraft_turnarounds(tables.flight_records(spark, tables_dir))
