"""Reports over an operations feed of scheduled aircraft legs: how delays
travel with an aircraft, which connections break, and where cancellations
cluster.

The feed sends some legs twice, identical; each leg counts once. Codes are
compared upper-cased and not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import is_true, percentage, upper_code

MICROS_PER_MINUTE = 60_000_000


def _minutes_between(start: str, end: str) -> Column:
    """Minutes from one timestamp column to another, with fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_MINUTE


def delay_propagation(legs: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Chains of late arrivals along each aircraft's day, by the airline and
    airport where they start.

    A late leg continues the chain of the leg right before it when that leg is
    late too and ended where this one starts. Legs without a tail number are
    left out. One shuffle by aircraft and day serves the removal of repeated
    legs, the ordering and the chains.
    """
    day = ["_tail", "flight_date"]
    flown = (
        legs.where(F.col("tail_number").isNotNull())
        .select(
            F.upper(F.trim("tail_number")).alias("_tail"),
            "flight_date",
            "leg_id",
            "scheduled_departure",
            upper_code("airline_code").alias("airline_code"),
            upper_code("origin").alias("airport_code"),
            upper_code("destination").alias("_destination"),
            _minutes_between("scheduled_arrival", "actual_arrival").alias("_delay"),
        )
        .repartition(*day)
        .dropDuplicates([*day, "leg_id"])
    )
    in_order = Window.partitionBy(*day).orderBy("scheduled_departure", "leg_id")
    late = is_true(F.col("_delay") >= late_minutes)
    after_late = is_true(F.lag(late).over(in_order)) & is_true(
        F.lag("_destination").over(in_order) == F.col("airport_code")
    )
    marked = flown.select("*", late.alias("_late"), (late & ~after_late).alias("_first"))
    numbered = marked.withColumn("_chain", F.count_if("_first").over(in_order)).where("_late")
    first = F.col("_first")
    chains = numbered.groupBy(*day, "_chain").agg(
        F.max(F.when(first, F.col("airline_code"))).alias("airline_code"),
        F.max(F.when(first, F.col("airport_code"))).alias("airport_code"),
        F.sum(F.when(first, F.col("_delay"))).alias("_root"),
        F.sum(F.when(~first, F.col("_delay")).otherwise(0.0)).alias("_knock_on"),
        F.count(F.lit(1)).alias("_legs"),
    )
    return chains.groupBy("airline_code", "airport_code").agg(
        F.count(F.lit(1)).alias("chains"),
        F.sum("_root").alias("root_minutes"),
        F.sum(F.col("_legs") - 1).alias("knock_on_legs"),
        F.sum("_knock_on").alias("knock_on_minutes"),
        F.max("_legs").alias("longest_chain"),
    )


def missed_connections(legs: DataFrame, shortest: int = 40, longest: int = 180, transfer: int = 20) -> DataFrame:
    """Scheduled connections per airline and airport, with those broken by a
    cancellation or diversion and those missed through delay.

    A connection joins two legs of one airline at one airport whose scheduled
    gap is ``shortest`` to ``longest`` minutes. Time is cut into slots as wide
    as that range, so an arrival meets only the departures of its next two
    slots and a busy hub is spread over many join keys.
    """
    slot = max(longest - shortest, 1) * MICROS_PER_MINUTE
    once = legs.dropDuplicates(["leg_id"]).select(
        upper_code("airline_code").alias("airline_code"),
        upper_code("origin").alias("_from"),
        upper_code("destination").alias("_to"),
        F.unix_micros("scheduled_departure").alias("_departs"),
        F.unix_micros("scheduled_arrival").alias("_arrives"),
        F.unix_micros("actual_departure").alias("_departed"),
        F.unix_micros("actual_arrival").alias("_arrived"),
        "cancelled",
    )
    earliest = F.col("_arrives") + shortest * MICROS_PER_MINUTE
    latest = F.col("_arrives") + longest * MICROS_PER_MINUTE
    inbound = once.select(
        "airline_code",
        F.col("_to").alias("airport_code"),
        F.col("_from").alias("_came_from"),
        earliest.alias("_earliest"),
        latest.alias("_latest"),
        "_arrived",
        F.col("cancelled").alias("_in_cancelled"),
        F.explode(F.sequence(F.floor(earliest / slot), F.floor(latest / slot))).alias("_slot"),
    )
    outbound = once.select(
        "airline_code",
        F.col("_from").alias("airport_code"),
        F.col("_to").alias("_goes_to"),
        "_departs",
        "_departed",
        F.col("cancelled").alias("_out_cancelled"),
        F.floor(F.col("_departs") / slot).alias("_slot"),
    )
    pairs = inbound.join(outbound, ["airline_code", "airport_code", "_slot"]).where(
        F.col("_departs").between(F.col("_earliest"), F.col("_latest")) & ~is_true(F.col("_goes_to") == F.col("_came_from"))
    )
    broken = (
        is_true(F.col("_in_cancelled")) | is_true(F.col("_out_cancelled"))
        | F.col("_arrived").isNull() | F.col("_departed").isNull()
    )
    too_late = is_true(F.col("_departed") < F.col("_arrived") + transfer * MICROS_PER_MINUTE)
    counts = pairs.groupBy("airline_code", "airport_code").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(broken).alias("broken"),
        F.count_if(~broken & too_late).alias("missed"),
    )
    return counts.withColumn("missed_percentage", percentage("missed", "connections"))


def cancellation_streaks(legs: DataFrame, share: float = 0.25) -> DataFrame:
    """Longest runs of consecutive days on which an airline cancelled more than
    ``share`` of its legs from an airport.

    Legs are counted per day first, so runs are found over days, not legs: in
    an unbroken run the date less the day's rank stays the same.
    """
    place = ["airline_code", "airport_code"]
    days = (
        legs.dropDuplicates(["leg_id"])
        .groupBy(
            upper_code("airline_code").alias("airline_code"), upper_code("origin").alias("airport_code"), "flight_date"
        )
        .agg(F.count(F.lit(1)).alias("_legs"), F.count_if("cancelled").alias("_cancelled"))
        .where(F.col("_cancelled") / F.col("_legs") > share)
    )
    rank = F.row_number().over(Window.partitionBy(*place).orderBy("flight_date"))
    runs = days.withColumn("_run", F.date_sub("flight_date", rank)).groupBy(*place, "_run")
    return runs.agg(
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("_legs").alias("flights"),
        F.sum("_cancelled").alias("cancelled_flights"),
    ).drop("_run")


def ground_occupancy(legs: DataFrame) -> DataFrame:
    """Aircraft standing at each airport per day: stands, their minutes, and the
    most aircraft at one moment with the first moment that many stood there.

    An aircraft stands between two flown legs in a row if it left from where it
    had arrived. Arrivals and departures are netted per moment before they are
    summed up in order of time, so an aircraft leaving just as another comes in
    makes room for it.
    """
    day, place = ["_tail", "flight_date"], ["airport_code", "flight_date"]
    flown = (
        legs.where(F.col("tail_number").isNotNull() & ~is_true(F.col("cancelled")))
        .select(
            F.upper(F.trim("tail_number")).alias("_tail"),
            "flight_date",
            "leg_id",
            "scheduled_departure",
            upper_code("origin").alias("_origin"),
            upper_code("destination").alias("airport_code"),
            F.unix_micros("actual_departure").alias("_departed"),
            F.unix_micros("actual_arrival").alias("_from"),
        )
        .repartition(*day)
        .dropDuplicates([*day, "leg_id"])
    )
    in_order = Window.partitionBy(*day).orderBy("scheduled_departure", "leg_id")
    stands = flown.select(
        *place,
        "_from",
        F.lead("_departed").over(in_order).alias("_until"),
        F.lead("_origin").over(in_order).alias("_left_from"),
    ).where((F.col("_left_from") == F.col("airport_code")) & (F.col("_until") > F.col("_from")))
    comes = F.struct(F.col("_from").alias("at"), F.lit(1).alias("change"), (F.col("_until") - F.col("_from")).alias("stay"))
    goes = F.struct(F.col("_until").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("stay"))
    moments = (
        stands.select(*place, F.explode(F.array(comes, goes)).alias("_event"))
        .groupBy(*place, F.col("_event.at").alias("_at"))
        .agg(
            F.sum("_event.change").alias("_change"),
            F.count_if(F.col("_event.change") > 0).alias("_stands"),
            F.sum("_event.stay").alias("_stay"),
        )
    )
    present = F.sum("_change").over(Window.partitionBy(*place).orderBy("_at"))
    peak = F.max(F.struct("_present", (-F.col("_at")).alias("_earliest")))
    days = moments.withColumn("_present", present).groupBy(*place).agg(
        F.sum("_stands").alias("stands"), (F.sum("_stay") / MICROS_PER_MINUTE).alias("ground_minutes"), peak.alias("_peak")
    )
    return days.select(
        *place,
        "stands",
        "ground_minutes",
        F.col("_peak._present").alias("peak_aircraft"),
        F.timestamp_micros(-F.col("_peak._earliest")).alias("peak_start"),
    )
