"""Reference SQL of the flight fact table, for tests."""

FLIGHT_FACTS_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (
    PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest
    ORDER BY source_file DESC, ArrDelay DESC NULLS LAST, DepDelayMinutes DESC NULLS LAST, ArrDelayMinutes DESC NULLS LAST,
             AirTime DESC NULLS LAST, Distance DESC NULLS LAST, Cancelled DESC NULLS LAST) AS place
  FROM flight_records
), codes AS (
  SELECT iata, row_number() OVER (ORDER BY iata) AS airport_key
  FROM (SELECT DISTINCT * FROM airports WHERE country = 'US' AND iata <> '')
)
SELECT row_number() OVER (ORDER BY FlightDate NULLS FIRST, Reporting_Airline NULLS FIRST,
                          Flight_Number_Reporting_Airline NULLS FIRST, Origin NULLS FIRST, Dest NULLS FIRST) AS flight_id,
       CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(FlightDate AS DATE) END AS full_date,
       Reporting_Airline, Flight_Number_Reporting_Airline, coalesce(o.airport_key, 0) AS origin_key,
       coalesce(d.airport_key, 0) AS destination_key,
       DepDelayMinutes, ArrDelayMinutes, AirTime, Distance, Cancelled
FROM latest LEFT JOIN codes o ON Origin = o.iata LEFT JOIN codes d ON Dest = d.iata
WHERE place = 1
"""
