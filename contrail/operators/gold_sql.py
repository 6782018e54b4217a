"""Reference SQL (DuckDB dialect) for the silver-based reports.

Each constant is a complete query over the landed tables registered as
views under their own names (``flight_records``, ``airports``, ...). They
restate what each report returns in plain SQL, so tests can compare the
Spark jobs with an independent engine. Rounding goes through a decimal
cast so both engines round the shortest decimal form half up.
"""

from __future__ import annotations


def r(expr: str, places: int) -> str:
    """Half-up rounding of a double's decimal value."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


def pct(part: str, whole: str) -> str:
    """``round(part / whole * 100, 2)``, dividing first; NULL for a zero whole."""
    return r(f"CAST({part} AS DOUBLE) / NULLIF({whole}, 0) * 100", 2)


# Bronze and silver over every landed row, with the US airport lookup.
SILVER_CTE = """
us_airports AS (SELECT DISTINCT * FROM airports WHERE country = 'US'),
airport_lookup AS (SELECT * FROM us_airports WHERE iata IS NOT NULL AND iata <> ''),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(FlightDate AS DATE) END AS flight_date
  FROM flight_records
),
silver AS (
  SELECT f.*,
    CAST(year(flight_date) AS INTEGER) AS flight_year,
    CAST(month(flight_date) AS INTEGER) AS flight_month,
    CAST(quarter(flight_date) AS INTEGER) AS flight_quarter,
    CAST(dayofweek(flight_date) + 1 AS INTEGER) AS day_of_week,
    COALESCE(CAST(trunc(Cancelled) AS INTEGER) = 1, false) AS is_cancelled,
    COALESCE(CAST(trunc(Diverted) AS INTEGER) = 1, false) AS is_divarted,
    COALESCE(DepDelay > 0, false) AS is_departure_delay,
    COALESCE(ArrDelayMinutes > 0, false) AS is_arrival_delayed,
    CASE WHEN Cancelled = 1 THEN 'Cancelled'
         WHEN ArrDelayMinutes < 0 THEN 'Early'
         WHEN ArrDelayMinutes >= 0 AND ArrDelayMinutes <= 14 THEN 'On Time'
         WHEN ArrDelayMinutes >= 15 AND ArrDelayMinutes <= 44 THEN 'Minor Delay'
         WHEN ArrDelayMinutes >= 45 AND ArrDelayMinutes <= 120 THEN 'Major Delay'
         WHEN ArrDelayMinutes > 120 THEN 'Severe Delay' END AS arrival_delay_category_bucket,
    upper(IATA_CODE_Reporting_Airline) AS airline_code,
    upper(Origin) AS origin_code,
    upper(Dest) AS destination_code,
    CASE CancellationCode WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
         WHEN 'C' THEN 'National_Security' WHEN 'D' THEN 'Security_Concern' END AS cancellation_reason,
    CAST(floor(CRSDepTime / 100) * 60 + CRSDepTime % 100 AS BIGINT) AS crsdeptime_total_minutes,
    CASE WHEN CRSDepTime = 2400 THEN 0
         ELSE CAST(floor(CRSDepTime / 100) * 60 + CRSDepTime % 100 AS BIGINT) END AS crs_departure_time_minutes,
    o.lat AS origin_lat, o.lon AS origin_lon, d.lat AS dest_lat, d.lon AS dest_lon
  FROM dated f
  LEFT JOIN airport_lookup o ON f.Origin = o.iata
  LEFT JOIN airport_lookup d ON f.Dest = d.iata
)
"""

_OPERATED = "NOT is_cancelled"
_ON_TIME = "(NOT is_cancelled AND NOT is_arrival_delayed)"

MONTHLY_AIRLINE_KPIS_SQL = f"""
WITH {SILVER_CTE},
agg AS (
  SELECT flight_year, flight_month, airline_code, Reporting_Airline AS reporting_airline,
    count(*) AS n,
    count(*) FILTER (WHERE is_arrival_delayed) AS total_delayed_flights,
    count(*) FILTER (WHERE is_cancelled) AS total_flights_cancelled,
    count(*) FILTER (WHERE is_divarted) AS total_flights_diverted,
    avg(ArrDelayMinutes) FILTER (WHERE {_OPERATED}) AS avg_arr,
    count(*) FILTER (WHERE {_ON_TIME}) AS on_time,
    count(*) FILTER (WHERE {_OPERATED}) AS operated,
    quantile_disc(ArrDelayMinutes, 0.5) FILTER (WHERE {_OPERATED}) AS median_arrival_delay,
    avg(CarrierDelay) AS c, avg(WeatherDelay) AS w, avg(SecurityDelay) AS s, avg(LateAircraftDelay) AS l,
    avg(Distance) AS ad, sum(Distance) AS td
  FROM silver GROUP BY ALL
)
SELECT flight_year, flight_month, airline_code, reporting_airline,
  n AS total_number_of_flights, total_delayed_flights, total_flights_cancelled, total_flights_diverted,
  {r("avg_arr", 4)} AS avg_arrival_delay_minutes,
  {pct("on_time", "n")} AS on_time_flight_percentage,
  {pct("operated", "n")} AS non_cancelled_flight_percentage,
  {pct("n - operated", "n")} AS cancelled_flight_percentage,
  median_arrival_delay,
  {r("c", 2)} AS avg_carrier_delay, {r("w", 2)} AS avg_weather_delay,
  {r("s", 2)} AS avg_security_delay, {r("l", 2)} AS avg_late_aircraft_delay,
  {r("ad", 2)} AS avg_distance_travelled, {r("td", 2)} AS total_distance_travelled,
  CAST(dense_rank() OVER (PARTITION BY flight_year, flight_month ORDER BY n DESC) AS INTEGER) AS monthly_rank
FROM agg
"""

ANNUAL_ROUTE_KPIS_SQL = f"""
WITH {SILVER_CTE},
agg AS (
  SELECT flight_year, concat_ws('-', origin_code, destination_code) AS route, origin_code, destination_code,
    count(*) AS n,
    avg(ArrDelayMinutes) FILTER (WHERE {_OPERATED}) AS avg_arr,
    avg(Distance) AS ad,
    count(*) FILTER (WHERE is_arrival_delayed) AS total_delayed_flights,
    count(DISTINCT airline_code) AS number_of_airlines_on_route,
    count(*) FILTER (WHERE {_ON_TIME}) AS on_time
  FROM silver GROUP BY ALL
)
SELECT flight_year, route, origin_code, destination_code, n AS number_of_flights,
  {r("avg_arr", 2)} AS avg_arrival_delay, {r("ad", 2)} AS avg_distance_travelled,
  total_delayed_flights, number_of_airlines_on_route,
  {pct("on_time", "n")} AS on_time_percentage_airline_percentage
FROM agg
"""

AIRPORT_DEPARTURE_KPIS_SQL = f"""
WITH {SILVER_CTE},
agg AS (
  SELECT s.flight_year, s.flight_month, s.origin_code, a.name, a.city, a.state, a.lon, a.lat,
    count(*) AS n,
    count(*) FILTER (WHERE s.is_cancelled) AS total_cancelled_departure,
    avg(s.DepDelayMinutes) FILTER (WHERE NOT s.is_cancelled) AS add,
    avg(s.Distance) AS ard,
    avg(s.AirTime) FILTER (WHERE NOT s.is_cancelled) AS aat,
    count(*) FILTER (WHERE NOT s.is_cancelled AND NOT s.is_departure_delay) AS dep_on_time
  FROM silver s JOIN airport_lookup a ON s.Origin = a.iata
  GROUP BY ALL
)
SELECT flight_year, flight_month, origin_code, name, city, state, lon, lat,
  n AS total_departure, total_cancelled_departure,
  {r("add", 2)} AS avg_delayed_departure, {r("ard", 2)} AS avg_route_distance,
  n AS number_of_flights_operating, {r("aat", 2)} AS avg_airtime,
  {pct("dep_on_time", "n")} AS departure_on_time_percentage,
  concat_ws('-', CAST(flight_year AS VARCHAR), CAST(flight_month AS VARCHAR)) AS year_month
FROM agg
"""

DELAY_CAUSE_BREAKDOWN_SQL = f"""
WITH {SILVER_CTE},
agg AS (
  SELECT flight_year, flight_month, airline_code,
    {r("sum(ArrDelayMinutes)", 2)} AS total_minutes_delayed,
    {r("sum(WeatherDelay)", 2)} AS total_weather_delayed_minutes,
    {r("sum(CarrierDelay)", 2)} AS total_carrier_delayed_minutes,
    {r("sum(SecurityDelay)", 2)} AS total_security_delayed_minutes,
    {r("sum(LateAircraftDelay)", 2)} AS total_late_aircraft_delayed_minutes
  FROM silver WHERE NOT is_cancelled AND ArrDelayMinutes > 0
  GROUP BY ALL
)
SELECT *,
  {pct("total_weather_delayed_minutes", "total_minutes_delayed")} AS weather_delay_percentage,
  {pct("total_carrier_delayed_minutes", "total_minutes_delayed")} AS carrier_delay_percentage,
  {pct("total_security_delayed_minutes", "total_minutes_delayed")} AS security_delay_percentage,
  {pct("total_late_aircraft_delayed_minutes", "total_minutes_delayed")} AS late_aircraft_delay_percentage
FROM agg
"""

AIRLINE_SUMMARY_SQL = f"""
WITH {SILVER_CTE}
SELECT flight_year, flight_month, airline_code, Reporting_Airline,
  count(*) AS total_flights,
  count(*) FILTER (WHERE is_arrival_delayed) AS delayed_flights,
  count(*) FILTER (WHERE is_cancelled) AS total_flights_cancelled,
  sum(DepDelayMinutes) AS total_delay_minutes,
  count(*) FILTER (WHERE is_divarted) AS total_diverted,
  {r("avg(ArrDelayMinutes) FILTER (WHERE NOT is_cancelled)", 5)} AS avg_arr_delay_minutes
FROM silver GROUP BY ALL
"""

MEDIAN_DELAY_ALL_FLIGHTS_SQL = f"""
WITH {SILVER_CTE}
SELECT flight_year, flight_month, airline_code, Reporting_Airline AS reporting_airline,
  quantile_disc(ArrDelayMinutes, 0.5) AS is_medium_arrival_delay
FROM silver GROUP BY ALL
"""

ON_TIME_RATE_SQL = f"""
WITH {SILVER_CTE},
agg AS (
  SELECT flight_year, flight_month, airline_code, Reporting_Airline AS reporting_airline,
    count(*) AS total_flights, count(*) FILTER (WHERE {_ON_TIME}) AS on_time_flights
  FROM silver GROUP BY ALL
)
SELECT *, {pct("on_time_flights", "total_flights")} AS on_time_flight_percentage FROM agg
"""

CANCELLATION_RATE_SQL = f"""
WITH {SILVER_CTE},
agg AS (
  SELECT flight_year, flight_month, airline_code, Reporting_Airline AS reporting_airline,
    count(*) AS total_flights, count(*) FILTER (WHERE is_cancelled) AS total_flights_cancelled
  FROM silver GROUP BY ALL
)
SELECT *, {pct("total_flights_cancelled", "total_flights")} AS cancelled_flight_percentage FROM agg
"""

CLEAN_FLIGHT_LABELS_SQL = f"""
WITH {SILVER_CTE}
SELECT flight_date AS FlightDate, airline_code, origin_code, destination_code, is_cancelled, is_arrival_delayed,
  CASE WHEN NOT is_cancelled AND NOT is_arrival_delayed THEN 'Not Cancelled and Not Delayed'
       ELSE 'Cancelled or Delayed' END AS is_clean_flight
FROM silver
"""

CLEAN_FLIGHT_COUNT_SQL = f"""
WITH {SILVER_CTE}
SELECT count(*) FILTER (WHERE NOT is_cancelled AND NOT is_arrival_delayed) AS clean_flights,
       count(*) AS total_flights
FROM silver
"""

FLIGHTS_PER_YEAR_SQL = f"""
WITH {SILVER_CTE}
SELECT flight_year, count(*) AS flights FROM silver GROUP BY ALL
"""

CANCELLATIONS_PER_MONTH_SQL = f"""
WITH {SILVER_CTE}
SELECT flight_year, flight_month, count(*) AS total_flights, sum(Cancelled) AS total_cancelled
FROM silver GROUP BY ALL
"""

DELAY_BUCKET_DISTRIBUTION_SQL = f"""
WITH {SILVER_CTE},
c AS (
  SELECT flight_year, flight_month, airline_code, arrival_delay_category_bucket, count(*) AS flights
  FROM silver GROUP BY ALL
)
SELECT *, {pct("flights", "sum(flights) OVER (PARTITION BY flight_year, flight_month, airline_code)")}
  AS share_percentage
FROM c
"""

CANCELLATION_REASON_BREAKDOWN_SQL = f"""
WITH {SILVER_CTE},
c AS (
  SELECT flight_year, flight_month, airline_code, cancellation_reason, count(*) AS cancellations
  FROM silver WHERE is_cancelled GROUP BY ALL
)
SELECT *, {pct("cancellations", "sum(cancellations) OVER (PARTITION BY flight_year, flight_month, airline_code)")}
  AS share_percentage
FROM c
"""

HOURLY_DEPARTURE_PROFILE_SQL = f"""
WITH {SILVER_CTE},
agg AS (
  SELECT flight_year, airline_code, CAST(floor(crs_departure_time_minutes / 60) AS INTEGER) AS dep_hour,
    count(*) AS flights,
    count(*) FILTER (WHERE NOT is_cancelled AND NOT is_departure_delay) AS ok,
    avg(DepDelayMinutes) FILTER (WHERE NOT is_cancelled) AS add
  FROM silver GROUP BY ALL
)
SELECT flight_year, airline_code, dep_hour, flights,
  {pct("ok", "flights")} AS departure_on_time_percentage, {r("add", 2)} AS avg_dep_delay
FROM agg
"""

DAY_OF_WEEK_PERFORMANCE_SQL = f"""
WITH {SILVER_CTE},
agg AS (
  SELECT flight_year, airline_code, day_of_week, count(*) AS flights,
    count(*) FILTER (WHERE {_ON_TIME}) AS ok, count(*) FILTER (WHERE is_cancelled) AS cx
  FROM silver GROUP BY ALL
)
SELECT flight_year, airline_code, day_of_week, flights,
  {pct("ok", "flights")} AS on_time_flight_percentage, {pct("cx", "flights")} AS cancelled_flight_percentage
FROM agg
"""

ROUTE_CARRIER_SHARE_SQL = f"""
WITH {SILVER_CTE},
c AS (
  SELECT flight_year, concat_ws('-', origin_code, destination_code) AS route, airline_code, count(*) AS flights
  FROM silver GROUP BY ALL
)
SELECT flight_year, route, airline_code, flights,
  sum(flights) OVER (PARTITION BY flight_year, route) AS route_flights,
  {pct("flights", "sum(flights) OVER (PARTITION BY flight_year, route)")} AS share_percentage,
  CAST(dense_rank() OVER (PARTITION BY flight_year, route ORDER BY flights DESC) AS INTEGER) AS carrier_rank
FROM c
"""

TOP_DELAYED_ROUTES_SQL = f"""
WITH routes_src AS ({ANNUAL_ROUTE_KPIS_SQL}),
ranked AS (
  SELECT flight_year, route, number_of_flights, avg_arrival_delay,
    CAST(row_number() OVER (PARTITION BY flight_year
         ORDER BY avg_arrival_delay DESC, number_of_flights DESC, route ASC) AS INTEGER) AS delay_rank
  FROM routes_src WHERE number_of_flights >= 50 AND avg_arrival_delay IS NOT NULL
)
SELECT * FROM ranked WHERE delay_rank <= 10
"""

APPROX_DISTINCT_TAILS_EXACT_SQL = f"""
WITH {SILVER_CTE}
SELECT flight_year, airline_code, count(DISTINCT Tail_Number) AS tails, count(*) AS exact_flights
FROM silver GROUP BY ALL
"""

APPROX_DESTINATIONS_PER_AIRPORT_EXACT_SQL = f"""
WITH {SILVER_CTE}
SELECT flight_year, origin_code, count(DISTINCT destination_code) AS destinations, count(*) AS flights
FROM silver WHERE NOT is_cancelled GROUP BY ALL
"""

MONTHLY_RANK_MOVEMENT_SQL = f"""
WITH kpis AS ({MONTHLY_AIRLINE_KPIS_SQL})
SELECT k.flight_year, k.flight_month, k.airline_code, k.reporting_airline,
  k.total_number_of_flights, k.monthly_rank,
  p.total_number_of_flights AS prev_flights, p.monthly_rank AS prev_rank,
  k.total_number_of_flights - p.total_number_of_flights AS flights_change
FROM kpis k LEFT JOIN kpis p
  ON k.airline_code IS NOT DISTINCT FROM p.airline_code
 AND k.reporting_airline IS NOT DISTINCT FROM p.reporting_airline
 AND k.flight_year * 12 + k.flight_month - 1 = p.flight_year * 12 + p.flight_month
"""

TAIL_DAILY_ROTATION_SQL = f"""
WITH {SILVER_CTE},
legs AS (
  SELECT Tail_Number, flight_date AS FlightDate, crsdeptime_total_minutes, origin_code, destination_code
  FROM silver
  WHERE Tail_Number IS NOT NULL AND flight_date IS NOT NULL AND crs_departure_time_minutes IS NOT NULL
)
SELECT Tail_Number, FlightDate,
  CAST(row_number() OVER w AS INTEGER) AS leg_number, origin_code, destination_code,
  lag(destination_code) OVER w AS prev_destination,
  origin_code = lag(destination_code) OVER w AS origin_matches_prev
FROM legs
WINDOW w AS (PARTITION BY Tail_Number, FlightDate
             ORDER BY crsdeptime_total_minutes NULLS FIRST, origin_code NULLS FIRST, destination_code NULLS FIRST)
"""
