"""Further flight analytics over silver: distributions, profiles, shares,
rankings, rotations, percentiles, approximate distinct counts and airport
coverage checks.

Each report aggregates flights first and applies windows or lookups to the
aggregated rows, so shuffles carry partial aggregates, not flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import percentage, route_key
from contrail.operators.gold import K_COLUMNS, departed_on_time, on_time, operated, operated_mean
from contrail.operators.layers import airport_lookup
from contrail.session import MAX_BROADCAST_ROWS, bounded_broadcast


def _n():
    return F.count(F.lit(1))


def _share_within(df: DataFrame, count_col: str, keys: list[str], out: str = "share_percentage") -> DataFrame:
    """Add each row's percentage of its group's total of ``count_col``."""
    total = F.sum(count_col).over(Window.partitionBy(*keys))
    return df.withColumn(out, percentage(F.col(count_col), total))


def delay_bucket_distribution(silver: DataFrame) -> DataFrame:
    """Monthly flights and share per arrival-delay bucket for each airline."""
    keys = ["flight_year", "flight_month", "airline_code"]
    counts = silver.groupBy(*keys, "arrival_delay_category_bucket").agg(_n().alias("flights"))
    return _share_within(counts, "flights", keys)


def cancellation_reason_breakdown(silver: DataFrame) -> DataFrame:
    """Monthly cancellations per airline by reason; unknown or invalid codes
    form a NULL-reason group."""
    keys = ["flight_year", "flight_month", "airline_code"]
    counts = (
        silver.where(F.col("is_cancelled"))
        .groupBy(*keys, "cancellation_reason")
        .agg(_n().alias("cancellations"))
    )
    return _share_within(counts, "cancellations", keys)


def hourly_departure_profile(silver: DataFrame) -> DataFrame:
    """Departures and punctuality by scheduled hour (2400 is hour 0), per
    airline and year."""
    hour = F.floor(F.col("crs_departure_time_minutes") / 60).cast("int")
    agg = silver.withColumn("dep_hour", hour).groupBy("flight_year", "airline_code", "dep_hour").agg(
        _n().alias("flights"),
        F.count_if(departed_on_time()).alias("_on_time"),
        F.round(operated_mean("DepDelayMinutes"), 2).alias("avg_dep_delay"),
    )
    return agg.select(
        "flight_year",
        "airline_code",
        "dep_hour",
        "flights",
        percentage("_on_time", "flights").alias("departure_on_time_percentage"),
        "avg_dep_delay",
    )


def day_of_week_performance(silver: DataFrame) -> DataFrame:
    """On-time and cancellation shares by weekday (Sunday is 1) per airline and year."""
    agg = silver.groupBy("flight_year", "airline_code", "day_of_week").agg(
        _n().alias("flights"),
        F.count_if(on_time()).alias("_on_time"),
        F.count_if("is_cancelled").alias("_cancelled"),
    )
    return agg.select(
        "flight_year",
        "airline_code",
        "day_of_week",
        "flights",
        percentage("_on_time", "flights").alias("on_time_flight_percentage"),
        percentage("_cancelled", "flights").alias("cancelled_flight_percentage"),
    )


def season_weekend_performance(silver: DataFrame, dates: DataFrame) -> DataFrame:
    """Punctuality by calendar season and weekend flag; flights join the
    date dimension on the date (unknown or out-of-range dates drop). The
    calendar has one row per day; it is broadcast unless a mistyped year has
    made it very long."""
    cal = bounded_broadcast(dates.select("full_date", "year_number", "season_weather", "weekend_flag"))
    joined = silver.join(cal, silver["FlightDate"] == cal["full_date"], "inner")
    agg = joined.groupBy("year_number", "season_weather", "weekend_flag").agg(
        _n().alias("flights"),
        F.round(operated_mean("ArrDelayMinutes"), 2).alias("avg_arrival_delay"),
        F.count_if(on_time()).alias("_on_time"),
    )
    return agg.select(
        "year_number",
        "season_weather",
        "weekend_flag",
        "flights",
        "avg_arrival_delay",
        percentage("_on_time", "flights").alias("on_time_flight_percentage"),
    )


def route_carrier_share(silver: DataFrame) -> DataFrame:
    """Each airline's flights, share and rank on each directed route per year."""
    counts = (
        silver.withColumn("route", route_key("origin_code", "destination_code"))
        .groupBy("flight_year", "route", "airline_code")
        .agg(_n().alias("flights"))
    )
    w = Window.partitionBy("flight_year", "route")
    return counts.select(
        "flight_year",
        "route",
        "airline_code",
        "flights",
        F.sum("flights").over(w).alias("route_flights"),
        percentage(F.col("flights"), F.sum("flights").over(w)).alias("share_percentage"),
        F.dense_rank().over(w.orderBy(F.desc("flights"))).alias("carrier_rank"),
    )


def top_delayed_routes(route_kpis: DataFrame, min_flights: int = 50, top: int = 10) -> DataFrame:
    """Per year, the ``top`` routes with the worst mean arrival delay among
    routes with at least ``min_flights`` flights (a top-k report)."""
    qualified = route_kpis.where(
        (F.col("number_of_flights") >= min_flights) & F.col("avg_arrival_delay").isNotNull()
    )
    w = Window.partitionBy("flight_year").orderBy(
        F.desc("avg_arrival_delay"), F.desc("number_of_flights"), F.asc("route")
    )
    ranked = qualified.withColumn("delay_rank", F.row_number().over(w))
    return ranked.where(F.col("delay_rank") <= top).select(
        "flight_year", "route", "number_of_flights", "avg_arrival_delay", "delay_rank"
    )


def tail_daily_rotation(silver: DataFrame) -> DataFrame:
    """Each aircraft's legs within a day, numbered in scheduled order, with
    the previous leg's destination and whether this leg starts there."""
    legs = silver.where(
        F.col("Tail_Number").isNotNull()
        & F.col("FlightDate").isNotNull()
        & F.col("crs_departure_time_minutes").isNotNull()
    )
    w = Window.partitionBy("Tail_Number", "FlightDate").orderBy(
        "crsdeptime_total_minutes", "origin_code", "destination_code"
    )
    prev = F.lag("destination_code").over(w)
    return legs.select(
        "Tail_Number",
        "FlightDate",
        F.row_number().over(w).alias("leg_number"),
        "origin_code",
        "destination_code",
        prev.alias("prev_destination"),
    ).withColumn("origin_matches_prev", F.col("origin_code") == F.col("prev_destination"))


def monthly_rank_movement(monthly: DataFrame) -> DataFrame:
    """Change in each airline's flight count and monthly rank against its
    immediately preceding calendar month (NULL if that month has no row)."""
    idx = F.col("flight_year") * 12 + F.col("flight_month")
    w = Window.partitionBy("airline_code", "reporting_airline").orderBy(idx)
    with_prev = monthly.select(
        *K_COLUMNS,
        "total_number_of_flights",
        "monthly_rank",
        idx.alias("_idx"),
        F.lag(idx).over(w).alias("_prev_idx"),
        F.lag("total_number_of_flights").over(w).alias("_prev_flights"),
        F.lag("monthly_rank").over(w).alias("_prev_rank"),
    )
    adjacent = F.col("_prev_idx") == F.col("_idx") - 1
    return with_prev.select(
        *K_COLUMNS,
        "total_number_of_flights",
        "monthly_rank",
        F.when(adjacent, F.col("_prev_flights")).alias("prev_flights"),
        F.when(adjacent, F.col("_prev_rank")).alias("prev_rank"),
        F.when(adjacent, F.col("total_number_of_flights") - F.col("_prev_flights")).alias("flights_change"),
    )


def delay_percentiles_airport(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of departure delay of
    operated flights per origin airport and year. The sketch merges
    map-side, so a hub's many flights never meet in one task; its rank error
    is at most 1/``accuracy`` of the group."""
    vals = F.when(operated(), F.col("DepDelayMinutes"))
    agg = silver.groupBy("flight_year", "origin_code").agg(
        F.count(vals).alias("measured"),
        F.percentile_approx(vals, [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return agg.where(F.col("measured") > 0).select(
        "flight_year",
        "origin_code",
        "measured",
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"),
    )


def approx_distinct_tails(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct aircraft per airline and year (HyperLogLog++)."""
    return silver.groupBy("flight_year", "airline_code").agg(
        F.approx_count_distinct("Tail_Number", rsd).alias("tails"),
        _n().alias("exact_flights"),
    )


def approx_destinations_per_airport(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct destinations served per origin airport and year."""
    return (
        silver.where(operated())
        .groupBy("flight_year", "origin_code")
        .agg(
            F.approx_count_distinct("destination_code", rsd).alias("destinations"),
            _n().alias("flights"),
        )
    )


MILES_TO_KM = 1.609344


def distance_consistency(silver: DataFrame) -> DataFrame:
    """Reported route distances against the great-circle distance between
    the airports, per directed route."""
    located = silver.where(F.col("haversine_distance_km").isNotNull())
    agg = located.groupBy("origin_code", "destination_code").agg(
        _n().alias("flights"),
        F.min("Distance").alias("min_distance"),
        F.max("Distance").alias("max_distance"),
        F.max("haversine_distance_km").alias("great_circle_km"),
    )
    return agg.withColumn(
        "ratio",
        F.round(F.try_divide(F.col("great_circle_km"), F.col("max_distance") * MILES_TO_KM), 4),
    )


def origin_join_coverage(bronze: DataFrame, us_airports: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows kept by left and inner joins of flights to US airports on raw
    ``Origin``, the unmatched rows and the distinct unmatched codes."""
    lookup = airport_lookup(us_airports).select(F.col("iata")).distinct()
    side = bounded_broadcast(lookup, max_rows)
    joined = bronze.select("Origin").join(side, F.col("Origin") == side["iata"], "left")
    matched = F.col("iata").isNotNull()
    return joined.agg(
        _n().alias("left_rows"),
        F.count_if(matched).alias("inner_rows"),
        F.count_if(~matched).alias("unmatched_rows"),
        F.count_distinct(F.when(~matched, F.col("Origin"))).alias("unmatched_codes"),
    )


def airport_coverage_gaps(raw: DataFrame, us_airports: DataFrame, all_airports: DataFrame) -> DataFrame:
    """Airport codes used by flights that the US list cannot resolve, with
    their use as origin and destination and whether any airport, of any
    country, has that code. Codes are counted before the lookups, so the
    joins see one row per code."""
    uses = raw.select(
        F.explode(
            F.array(
                F.struct(F.col("Origin").alias("code"), F.lit(1).alias("o"), F.lit(0).alias("d")),
                F.struct(F.col("Dest").alias("code"), F.lit(0).alias("o"), F.lit(1).alias("d")),
            )
        ).alias("u")
    ).select("u.*").where(F.col("code").isNotNull())
    counts = uses.groupBy("code").agg(
        F.sum("o").cast("long").alias("as_origin"), F.sum("d").cast("long").alias("as_destination")
    )
    us_codes = airport_lookup(us_airports).select(F.col("iata").alias("code")).distinct()
    all_codes = all_airports.where(F.col("iata").isNotNull()).select(F.col("iata").alias("code")).distinct()
    unresolved = counts.join(us_codes, "code", "left_anti")
    return unresolved.join(
        all_codes.withColumn("in_full_list", F.lit(True)), "code", "left"
    ).select("code", "as_origin", "as_destination", F.coalesce("in_full_list", F.lit(False)).alias("in_full_list"))


# ---------------------------------------------------------------- further reports on landed rows


def _flight_period(raw: DataFrame) -> DataFrame:
    """Landed rows with flight year and month, normalised codes and status flags."""
    from contrail.functions.expressions import parse_iso_date, upper_code

    d = parse_iso_date("FlightDate")
    return raw.withColumns(
        {
            "flight_year": F.year(d),
            "flight_month": F.month(d),
            "airline_code": upper_code("IATA_CODE_Reporting_Airline"),
            "origin_code": upper_code("Origin"),
            "destination_code": upper_code("Dest"),
            "_operated": F.coalesce(F.col("Cancelled").cast("int") != 1, F.lit(True)),
            "_diverted": F.coalesce(F.col("Diverted").cast("int") == 1, F.lit(False)),
        }
    )


def taxi_time_profile(raw: DataFrame) -> DataFrame:
    """Monthly taxi times per airport and airline: taxi-out of operated
    departures and taxi-in of operated, completed arrivals at the airport.
    Each flight contributes one departure row and one arrival row, which are
    aggregated map-side, so a hub's flights never meet in one task."""
    f = _flight_period(raw)
    legs = f.select(
        "flight_year",
        "flight_month",
        "airline_code",
        F.explode(
            F.array(
                F.struct(
                    F.col("origin_code").alias("airport_code"),
                    F.col("_operated").alias("departure"),
                    F.lit(False).alias("arrival"),
                    F.col("TaxiOut").alias("taxi_out"),
                    F.lit(None).cast("double").alias("taxi_in"),
                ),
                F.struct(
                    F.col("destination_code").alias("airport_code"),
                    F.lit(False).alias("departure"),
                    (F.col("_operated") & ~F.col("_diverted")).alias("arrival"),
                    F.lit(None).cast("double").alias("taxi_out"),
                    F.col("TaxiIn").alias("taxi_in"),
                ),
            )
        ).alias("leg"),
    ).select("flight_year", "flight_month", "airline_code", "leg.*")
    agg = legs.where(F.col("airport_code").isNotNull()).groupBy(
        "flight_year", "flight_month", "airport_code", "airline_code"
    ).agg(
        F.count_if("departure").alias("departures"),
        F.round(F.avg(F.when(F.col("departure"), F.col("taxi_out"))), 2).alias("avg_taxi_out"),
        F.count_if("arrival").alias("arrivals"),
        F.round(F.avg(F.when(F.col("arrival"), F.col("taxi_in"))), 2).alias("avg_taxi_in"),
    )
    return agg.where((F.col("departures") > 0) | (F.col("arrivals") > 0))


def diversion_report(raw: DataFrame) -> DataFrame:
    """Monthly diverted flights per airline, their share of all flights, how
    many landed somewhere, and the most common first diversion airport
    (ties go to the smallest code)."""
    f = _flight_period(raw)
    keys = ["flight_year", "flight_month", "airline_code"]
    totals = f.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if("_diverted").alias("diverted_flights"),
        F.count_if(F.col("_diverted") & (F.col("DivAirportLandings") > 0)).alias("diverted_with_landing"),
    )
    per_airport = (
        f.where(F.col("_diverted") & F.col("Div1Airport").isNotNull())
        .groupBy(*keys, "Div1Airport")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc("Div1Airport"))
    top = (
        per_airport.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(*keys, F.col("Div1Airport").alias("top_diversion_airport"), F.col("n").alias("top_diversion_flights"))
    )
    joined = totals.join(top, [totals[k].eqNullSafe(top[k]) for k in keys], "left")
    return joined.select(
        *[totals[k] for k in keys],
        "flights",
        "diverted_flights",
        percentage("diverted_flights", "flights").alias("diverted_percentage"),
        "diverted_with_landing",
        "top_diversion_airport",
        "top_diversion_flights",
    ).where(F.col("diverted_flights") > 0)


SHORT_TURNAROUND_MINUTES = 30


def aircraft_turnarounds(raw: DataFrame, short: int = SHORT_TURNAROUND_MINUTES) -> DataFrame:
    """Monthly scheduled turnarounds per airline. Legs of one aircraft and
    day are ordered by scheduled departure; every leg after the first forms
    a pair with the leg before it. A pair connects when the leg leaves from
    where the previous one arrived; for connecting pairs the turnaround is
    the scheduled departure minus the previous scheduled arrival, in minutes.
    Reports pairs, connecting pairs, the mean turnaround (non-negative ones),
    short ones (under ``short`` minutes) and negative ones (schedule
    conflicts)."""
    from contrail.functions.expressions import clock_minutes, clock_minutes_raw, parse_iso_date

    f = _flight_period(raw).where(
        F.col("Tail_Number").isNotNull() & parse_iso_date("FlightDate").isNotNull() & F.col("CRSDepTime").isNotNull()
    ).select(
        "Tail_Number",
        "FlightDate",
        "flight_year",
        "flight_month",
        "airline_code",
        "origin_code",
        "destination_code",
        clock_minutes_raw("CRSDepTime").alias("_dep_order"),
        clock_minutes("CRSDepTime").alias("dep_minutes"),
        clock_minutes("CRSArrTime").alias("arr_minutes"),
        "Flight_Number_Reporting_Airline",
    )
    # A total order, so pairs (and the carrier they count for) do not depend
    # on how ties happen to fall.
    w = Window.partitionBy("Tail_Number", "FlightDate").orderBy(
        "_dep_order", "origin_code", "destination_code", "airline_code", "Flight_Number_Reporting_Airline", "arr_minutes"
    )
    pairs = f.select(
        "*",
        F.lag("destination_code").over(w).alias("_prev_dest"),
        F.lag("arr_minutes").over(w).alias("_prev_arr"),
        F.row_number().over(w).alias("_leg"),
    ).where(F.col("_leg") > 1)
    connects = F.coalesce(F.col("origin_code") == F.col("_prev_dest"), F.lit(False))
    gap = F.when(connects, F.col("dep_minutes") - F.col("_prev_arr"))
    return pairs.groupBy("flight_year", "flight_month", "airline_code").agg(
        F.count(F.lit(1)).alias("leg_pairs"),
        F.count_if(connects).alias("connecting_pairs"),
        F.round(F.avg(F.when(gap >= 0, gap)), 2).alias("avg_turnaround_minutes"),
        F.count_if((gap >= 0) & (gap < short)).alias("short_turnarounds"),
        F.count_if(gap < 0).alias("negative_turnarounds"),
    )
