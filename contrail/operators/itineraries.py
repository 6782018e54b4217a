"""How well airports are connected within a day, over any number of legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import upper_code
from contrail.operators.fleet import MICROS_PER_MINUTE
from contrail.session import cut_lineage

TRIP = ["flight_date", "origin_code", "destination_code"]


def _useful(trips: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The ``trips`` that no other trip between the same airports on that day
    beats by leaving no earlier and arriving no later; ``known`` ones win ties."""
    compared = trips.withColumn("_new", F.lit(True))
    if known is not None:
        compared = compared.unionByName(known.withColumn("_new", F.lit(False)))
    later_first = Window.partitionBy(*TRIP).orderBy(F.desc("_left"), "_arrived", "_new")
    earliest = F.min("_arrived").over(later_first.rowsBetween(Window.unboundedPreceding, -1))
    kept = compared.withColumn("_earliest", earliest).where(
        F.col("_new") & (F.col("_earliest").isNull() | (F.col("_arrived") < F.col("_earliest")))
    )
    return kept.drop("_new", "_earliest")


def same_day_itineraries(legs: DataFrame, connection: int = 40) -> DataFrame:
    """Per pair of airports with a scheduled way from the first to the second
    within a day: days served, fewest legs and minutes of the fastest trip.

    Each step adds one leg to the trips found by the step before, at least
    ``connection`` minutes after their arrival, and goes on only with trips that
    no earlier one beats. A trip's start can always be replaced by one that beats
    it, so neither the fewest legs nor the fastest trip is lost, while the trips
    kept per pair and day are at most the departures from the first airport.
    Every step is written before the next; the search ends when a step finds
    nothing new. Repeated legs count once.
    """
    flights = cut_lineage(
        legs.where((F.col("scheduled_arrival") > F.col("scheduled_departure")) & (upper_code("origin") != upper_code("destination")))
        .dropDuplicates(["leg_id"])
        .select(
            "flight_date",
            upper_code("origin").alias("origin_code"),
            upper_code("destination").alias("destination_code"),
            F.unix_micros("scheduled_departure").alias("_left"),
            F.unix_micros("scheduled_arrival").alias("_arrived"),
        )
    )
    onward = flights.select(
        "flight_date",
        F.col("origin_code").alias("_via"),
        F.col("destination_code").alias("_to"),
        (F.col("_left") - connection * MICROS_PER_MINUTE).alias("_be_there"),
        F.col("_arrived").alias("_then"),
    )
    count = 1
    latest = found = cut_lineage(_useful(flights).withColumn("_legs", F.lit(count)))
    while not latest.isEmpty():
        count += 1
        longer = (
            latest.withColumnRenamed("destination_code", "_via")
            .join(onward, ["flight_date", "_via"])
            .where((F.col("_arrived") <= F.col("_be_there")) & (F.col("_to") != F.col("origin_code")))
            .groupBy("flight_date", "origin_code", F.col("_to").alias("destination_code"), "_left")
            .agg(F.min("_then").alias("_arrived"))
        )
        latest = cut_lineage(_useful(longer, found.drop("_legs")).withColumn("_legs", F.lit(count)))
        found = found.unionByName(latest)
    return found.groupBy("origin_code", "destination_code").agg(
        F.count_distinct("flight_date").alias("days"),
        F.min("_legs").cast("long").alias("fewest_legs"),
        (F.min(F.col("_arrived") - F.col("_left")) / MICROS_PER_MINUTE).alias("fastest_minutes"),
    )
