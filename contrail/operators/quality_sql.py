"""Reference SQL (DuckDB dialect) for the raw-row reports, deduplication
and the bronze layer, over the landed tables registered under their names."""

from __future__ import annotations

from contrail.operators.gold_sql import SILVER_CTE, r

_ISO = "CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END"

BRONZE_FLIGHTS_SQL = f"""
SELECT FlightDate, Reporting_Airline, IATA_CODE_Reporting_Airline, Tail_Number,
  Flight_Number_Reporting_Airline, Origin, OriginCityName, OriginState, Dest, DestCityName, DestState,
  CRSDepTime, DepTime, DepDelay, DepDelayMinutes, DepDel15, DepartureDelayGroups, CRSArrTime, ArrTime,
  ArrDelayMinutes, ArrivalDelayGroups, Cancelled, CancellationCode, Diverted, CRSElapsedTime,
  ActualElapsedTime, AirTime, Flights, Distance, DistanceGroup, CarrierDelay, WeatherDelay, NASDelay,
  SecurityDelay, LateAircraftDelay, CAST(NULL AS VARCHAR) AS _corrupt_record,
  CAST(FlightDate IS NULL AS INTEGER) AS FlightDate_null,
  CAST(Reporting_Airline IS NULL AS INTEGER) AS Reporting_Airline_null,
  CAST(Origin IS NULL AS INTEGER) AS Origin_null,
  CAST(Dest IS NULL AS INTEGER) AS Dest_null,
  CASE WHEN DepDelay BETWEEN -120 AND 1440 THEN 0 ELSE 1 END AS dep_delay_flag,
  CASE WHEN Origin = Dest THEN 1 ELSE 0 END AS same_origin_destination,
  CASE WHEN Distance BETWEEN 1 AND 10000 THEN 0 ELSE 1 END AS is_domestic_flag,
  CAST(year({_ISO}) AS INTEGER) AS year, CAST(month({_ISO}) AS INTEGER) AS month
FROM flight_records
"""

NULL_REPORT_SQL = """
SELECT column_name, null_count,
  CAST(null_count AS DOUBLE) / NULLIF(total, 0) * 100 AS null_percentage
FROM (
  SELECT 'Distance' AS column_name, count(*) FILTER (WHERE Distance IS NULL) AS null_count, count(*) AS total FROM flight_records
  UNION ALL SELECT 'DepDelay', count(*) FILTER (WHERE DepDelay IS NULL), count(*) FROM flight_records
  UNION ALL SELECT 'Reporting_Airline', count(*) FILTER (WHERE Reporting_Airline IS NULL), count(*) FROM flight_records
  UNION ALL SELECT 'Origin', count(*) FILTER (WHERE Origin IS NULL), count(*) FROM flight_records
  UNION ALL SELECT 'Cancelled', count(*) FILTER (WHERE Cancelled IS NULL), count(*) FROM flight_records
  UNION ALL SELECT 'Dest', count(*) FILTER (WHERE Dest IS NULL), count(*) FROM flight_records
)
"""

NULL_PROFILE_SQL = """
SELECT
  CAST(count(*) FILTER (WHERE Distance IS NULL) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS distance_null_pct,
  CAST(count(*) FILTER (WHERE ArrDelay IS NULL) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS arr_delay_null_pct,
  CAST(count(*) FILTER (WHERE DepDelay IS NULL) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS dep_delay_null_pct,
  CAST(count(*) FILTER (WHERE Reporting_Airline IS NULL) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS airline_null_pct
FROM flight_records
"""

NULL_COUNT_SINGLE_SQL = """
SELECT 'ArrDelay' AS column_name, count(*) AS total_rows,
  count(*) FILTER (WHERE ArrDelay IS NULL) AS null_count,
  CAST(count(*) FILTER (WHERE ArrDelay IS NULL) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS null_percentage
FROM flight_records
"""

DATE_COVERAGE_SQL = f"""
SELECT min({_ISO}) AS min_flight_date, max({_ISO}) AS max_flight_date,
  min(Year) AS min_year, max(Year) AS max_year, min(Month) AS min_month, max(Month) AS max_month
FROM flight_records
"""

DISTINCT_PERIODS_SQL = """
SELECT Year, Month, count(*) AS rows FROM flight_records GROUP BY ALL ORDER BY Year, Month
"""

NULL_FLAG_SUM_SQL = """
SELECT FlightDate, Origin, source_file,
  CAST(CAST(FlightDate IS NULL AS INTEGER) + CAST(Origin IS NULL AS INTEGER) AS INTEGER) AS result_sum
FROM flight_records
"""

CAUSE_SUM_MISMATCH_SQL = """
WITH t AS (
  SELECT *, CASE WHEN CarrierDelay IS NULL AND WeatherDelay IS NULL AND NASDelay IS NULL
                      AND SecurityDelay IS NULL AND LateAircraftDelay IS NULL THEN NULL
                 ELSE coalesce(CarrierDelay, 0) + coalesce(WeatherDelay, 0) + coalesce(NASDelay, 0)
                      + coalesce(SecurityDelay, 0) + coalesce(LateAircraftDelay, 0) END AS cause_total
  FROM flight_records
  WHERE (Cancelled IS NULL OR Cancelled <> 1) AND ArrDelayMinutes >= 15
)
SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, source_file,
  ArrDelayMinutes, cause_total, ArrDelayMinutes - cause_total AS difference
FROM t WHERE cause_total IS NULL OR cause_total <> ArrDelayMinutes
"""

MISFILED_ROWS_SQL = f"""
WITH p AS (
  SELECT CAST(regexp_extract(source_file, '^data/([0-9]{{4}})/([0-9]{{2}})/', 1) AS INTEGER) AS folder_year,
         CAST(regexp_extract(source_file, '^data/([0-9]{{4}})/([0-9]{{2}})/', 2) AS INTEGER) AS folder_month,
         CAST(year({_ISO}) AS INTEGER) AS flight_year, CAST(month({_ISO}) AS INTEGER) AS flight_month
  FROM flight_records
)
SELECT folder_year, folder_month, flight_year, flight_month, count(*) AS rows,
  CAST((folder_year * 12 + folder_month) - (flight_year * 12 + flight_month) AS INTEGER) AS months_late
FROM p
WHERE flight_year IS NOT NULL AND NOT (folder_year = flight_year AND folder_month = flight_month)
GROUP BY ALL
"""

UNION_BATCHES_SQL = """
SELECT * FROM flight_records WHERE starts_with(source_file, 'data/2021/')
UNION ALL
SELECT * FROM flight_records WHERE NOT starts_with(source_file, 'data/2021/')
"""

FLIGHT_KEY_NUMBERING_SQL = """
SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, source_file, ArrDelay,
  CAST(row_number() OVER (PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest
                          ORDER BY source_file ASC, ArrDelay ASC NULLS FIRST) AS INTEGER) AS row_num
FROM flight_records
"""

DUPLICATE_FLIGHT_ROWS_SQL = f"SELECT * FROM ({FLIGHT_KEY_NUMBERING_SQL}) WHERE row_num > 1"

LATEST_FLIGHT_PER_KEY_SQL = """
SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest,
  source_file, ArrDelay, ArrDelayMinutes, Cancelled
FROM (
  SELECT *, row_number() OVER (PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest
        ORDER BY source_file DESC, ArrDelay DESC NULLS LAST, ArrDelayMinutes DESC NULLS LAST,
                 Cancelled DESC NULLS LAST) AS rn
  FROM flight_records
) WHERE rn = 1
"""

INCOMPLETE_ROW_COUNT_SQL = """
SELECT count(*) AS rows FROM flight_records
WHERE Flight_Number_Reporting_Airline IS NULL OR FlightDate IS NULL OR Distance IS NULL OR ArrDelay IS NULL
"""

ORIGIN_JOIN_COVERAGE_SQL = f"""
WITH {SILVER_CTE},
j AS (SELECT f.Origin, a.iata FROM flight_records f LEFT JOIN (SELECT DISTINCT iata FROM airport_lookup) a ON f.Origin = a.iata)
SELECT count(*) AS left_rows, count(iata) AS inner_rows, count(*) - count(iata) AS unmatched_rows,
  count(DISTINCT CASE WHEN iata IS NULL THEN Origin END) AS unmatched_codes
FROM j
"""

AIRPORT_COVERAGE_GAPS_SQL = f"""
WITH {SILVER_CTE},
uses AS (
  SELECT Origin AS code, 1 AS o, 0 AS d FROM flight_records
  UNION ALL SELECT Dest, 0, 1 FROM flight_records WHERE Dest IS NOT NULL
),
c AS (SELECT code, CAST(sum(o) AS BIGINT) AS as_origin, CAST(sum(d) AS BIGINT) AS as_destination FROM uses GROUP BY code)
SELECT code, as_origin, as_destination,
  code IN (SELECT iata FROM airports WHERE iata IS NOT NULL) AS in_full_list
FROM c WHERE code NOT IN (SELECT iata FROM airport_lookup)
"""

DISTANCE_CONSISTENCY_SQL = f"""
WITH {SILVER_CTE},
g AS (
  SELECT *, round(acos(CASE WHEN x > 1 OR (origin_lat = dest_lat AND origin_lon = dest_lon) THEN 1 WHEN x < -1 THEN -1 ELSE x END) * 6371.0, 5) AS km
  FROM (SELECT *, sin(radians(origin_lat)) * sin(radians(dest_lat))
                  + cos(radians(origin_lat)) * cos(radians(dest_lat)) * cos(radians(dest_lon) - radians(origin_lon)) AS x
        FROM silver)
),
agg AS (
  SELECT origin_code, destination_code, count(*) AS flights, min(Distance) AS min_distance,
    max(Distance) AS max_distance, max(km) AS great_circle_km
  FROM g WHERE km IS NOT NULL GROUP BY ALL
)
SELECT *, {r("great_circle_km / NULLIF(max_distance * 1.609344, 0)", 4)} AS ratio FROM agg
"""

_PERIOD_ROWS = f"""
  SELECT *, CAST(year(d) AS INTEGER) AS fy, CAST(month(d) AS INTEGER) AS fm,
    upper(IATA_CODE_Reporting_Airline) AS ac, upper(Origin) AS oc, upper(Dest) AS dc,
    COALESCE(CAST(trunc(Cancelled) AS INTEGER) <> 1, true) AS op,
    COALESCE(CAST(trunc(Diverted) AS INTEGER) = 1, false) AS dv
  FROM (SELECT *, {_ISO} AS d FROM flight_records)
"""

TAXI_TIME_PROFILE_SQL = f"""
WITH f AS ({_PERIOD_ROWS}),
legs AS (
  SELECT fy, fm, ac, oc AS airport_code, op AS departure, false AS arrival,
         TaxiOut AS taxi_out, CAST(NULL AS DOUBLE) AS taxi_in FROM f
  UNION ALL
  SELECT fy, fm, ac, dc, false, op AND NOT dv, CAST(NULL AS DOUBLE), TaxiIn FROM f
),
agg AS (
  SELECT fy AS flight_year, fm AS flight_month, airport_code, ac AS airline_code,
    count(*) FILTER (WHERE departure) AS departures,
    {r("avg(taxi_out) FILTER (WHERE departure)", 2)} AS avg_taxi_out,
    count(*) FILTER (WHERE arrival) AS arrivals,
    {r("avg(taxi_in) FILTER (WHERE arrival)", 2)} AS avg_taxi_in
  FROM legs WHERE airport_code IS NOT NULL GROUP BY ALL
)
SELECT * FROM agg WHERE departures > 0 OR arrivals > 0
"""

DIVERSION_REPORT_SQL = f"""
WITH f AS ({_PERIOD_ROWS}),
totals AS (
  SELECT fy, fm, ac, count(*) AS flights, count(*) FILTER (WHERE dv) AS diverted,
    count(*) FILTER (WHERE dv AND DivAirportLandings > 0) AS landed
  FROM f GROUP BY ALL
),
per AS (SELECT fy, fm, ac, Div1Airport, count(*) AS n FROM f WHERE dv AND Div1Airport IS NOT NULL GROUP BY ALL),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fy, fm, ac ORDER BY n DESC, Div1Airport ASC) AS rn FROM per)
  WHERE rn = 1
)
SELECT t.fy AS flight_year, t.fm AS flight_month, t.ac AS airline_code, t.flights,
  t.diverted AS diverted_flights,
  {r("CAST(t.diverted AS DOUBLE) / NULLIF(t.flights, 0) * 100", 2)} AS diverted_percentage,
  t.landed AS diverted_with_landing, p.Div1Airport AS top_diversion_airport, p.n AS top_diversion_flights
FROM totals t LEFT JOIN top p
  ON t.fy IS NOT DISTINCT FROM p.fy AND t.fm IS NOT DISTINCT FROM p.fm AND t.ac IS NOT DISTINCT FROM p.ac
WHERE t.diverted > 0
"""

AIRCRAFT_TURNAROUNDS_SQL = f"""
WITH f AS (
  SELECT Tail_Number, FlightDate, fy, fm, ac, oc, dc, Flight_Number_Reporting_Airline AS fn,
    CAST(floor(CRSDepTime / 100) * 60 + CRSDepTime % 100 AS BIGINT) AS dep_order,
    CASE WHEN CRSDepTime = 2400 THEN 0 ELSE CAST(floor(CRSDepTime / 100) * 60 + CRSDepTime % 100 AS BIGINT) END AS dep_minutes,
    CASE WHEN CRSArrTime = 2400 THEN 0 ELSE CAST(floor(CRSArrTime / 100) * 60 + CRSArrTime % 100 AS BIGINT) END AS arr_minutes
  FROM ({_PERIOD_ROWS})
  WHERE Tail_Number IS NOT NULL AND d IS NOT NULL AND CRSDepTime IS NOT NULL
),
l AS (
  SELECT *, lag(dc) OVER w AS prev_dest, lag(arr_minutes) OVER w AS prev_arr, row_number() OVER w AS leg FROM f
  WINDOW w AS (PARTITION BY Tail_Number, FlightDate ORDER BY dep_order NULLS FIRST, oc NULLS FIRST, dc NULLS FIRST,
               ac NULLS FIRST, fn NULLS FIRST, arr_minutes NULLS FIRST)
),
g AS (
  SELECT *, COALESCE(oc = prev_dest, false) AS connects,
    CASE WHEN COALESCE(oc = prev_dest, false) THEN dep_minutes - prev_arr END AS gap
  FROM l WHERE leg > 1
)
SELECT fy AS flight_year, fm AS flight_month, ac AS airline_code, count(*) AS leg_pairs,
  count(*) FILTER (WHERE connects) AS connecting_pairs,
  {r("avg(gap) FILTER (WHERE gap >= 0)", 2)} AS avg_turnaround_minutes,
  count(*) FILTER (WHERE gap >= 0 AND gap < 30) AS short_turnarounds,
  count(*) FILTER (WHERE gap < 0) AS negative_turnarounds
FROM g GROUP BY ALL
"""
