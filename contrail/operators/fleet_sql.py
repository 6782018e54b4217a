"""Reference SQL (DuckDB) for the reports over aircraft legs and restated months."""

DELAY_PROPAGATION_SQL = """
WITH RECURSIVE leg AS (
  SELECT DISTINCT leg_id, upper(trim(tail_number)) AS tail, flight_date, scheduled_departure,
    upper(airline_code) AS airline, upper(origin) AS org, upper(destination) AS dst,
    epoch_us(actual_arrival) / 6e7 - epoch_us(scheduled_arrival) / 6e7 AS delay
  FROM fleet_legs WHERE tail_number IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tail, flight_date ORDER BY scheduled_departure, leg_id) AS n FROM leg
), chain AS (
  SELECT b.tail, b.flight_date, b.n, b.n AS root, b.airline, b.org AS airport, b.dst, b.delay
  FROM ranked b LEFT JOIN ranked a ON a.tail = b.tail AND a.flight_date = b.flight_date AND a.n = b.n - 1
  WHERE b.delay >= 15 AND NOT coalesce(a.delay >= 15 AND a.dst = b.org, false)
  UNION ALL
  SELECT c.tail, c.flight_date, r.n, c.root, c.airline, c.airport, r.dst, r.delay
  FROM chain c JOIN ranked r ON r.tail = c.tail AND r.flight_date = c.flight_date AND r.n = c.n + 1
  WHERE r.delay >= 15 AND r.org = c.dst
), whole AS (
  SELECT airline, airport, count(*) AS legs, sum(delay) FILTER (n = root) AS first_delay,
    coalesce(sum(delay) FILTER (n > root), 0) AS later_delay
  FROM chain GROUP BY tail, flight_date, root, airline, airport
)
SELECT airline AS airline_code, airport AS airport_code, count(*) AS chains, sum(first_delay) AS root_minutes,
  sum(legs - 1)::BIGINT AS knock_on_legs, sum(later_delay) AS knock_on_minutes, max(legs) AS longest_chain
FROM whole GROUP BY ALL
"""

MISSED_CONNECTIONS_SQL = """
WITH leg AS (SELECT DISTINCT ON (leg_id) * FROM fleet_legs), pair AS (
  SELECT upper(i.airline_code) AS airline_code, upper(o.origin) AS airport_code,
    i.cancelled OR o.cancelled OR i.actual_arrival IS NULL OR o.actual_departure IS NULL AS broken,
    o.actual_departure < i.actual_arrival + INTERVAL 20 MINUTE AS late
  FROM leg i JOIN leg o ON upper(i.airline_code) = upper(o.airline_code) AND upper(i.destination) = upper(o.origin)
  WHERE upper(o.destination) IS DISTINCT FROM upper(i.origin)
    AND o.scheduled_departure BETWEEN i.scheduled_arrival + INTERVAL 40 MINUTE AND i.scheduled_arrival + INTERVAL 180 MINUTE
)
SELECT airline_code, airport_code, count(*) AS connections, count(*) FILTER (broken) AS broken,
  count(*) FILTER (NOT broken AND late) AS missed,
  round(count(*) FILTER (NOT broken AND late) / count(*) * 100, 2) AS missed_percentage
FROM pair GROUP BY ALL
"""

CANCELLATION_STREAKS_SQL = """
WITH leg AS (SELECT DISTINCT ON (leg_id) * FROM fleet_legs), day AS (
  SELECT upper(airline_code) AS airline_code, upper(origin) AS airport_code, flight_date,
    count(*) AS legs, count(*) FILTER (cancelled) AS gone
  FROM leg GROUP BY ALL HAVING count(*) FILTER (cancelled) > 0.25 * count(*)
), marked AS (
  SELECT *, coalesce(flight_date - lag(flight_date) OVER w > 1, true) AS opens
  FROM day WINDOW w AS (PARTITION BY airline_code, airport_code ORDER BY flight_date)
), run AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY airline_code, airport_code ORDER BY flight_date) AS k FROM marked
)
SELECT airline_code, airport_code, min(flight_date) AS first_date, max(flight_date) AS last_date, count(*) AS days,
  sum(legs)::BIGINT AS flights, sum(gone)::BIGINT AS cancelled_flights
FROM run GROUP BY airline_code, airport_code, k
"""

MONTH_CLOSE_RESTATEMENT_SQL = """
WITH arrival AS (SELECT path, min(landed_at) AS landed_at FROM landed_files GROUP BY path),
version AS (
  SELECT f.*, a.landed_at, try_cast(FlightDate AS DATE) AS d,
    (date_trunc('month', try_cast(FlightDate AS DATE)) + INTERVAL 1 MONTH + INTERVAL 30 DAY)::TIMESTAMPTZ AS closes
  FROM flight_records f JOIN arrival a ON a.path = f.source_file
  WHERE regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(FlightDate AS DATE) IS NOT NULL
), chosen AS (
  SELECT moment, d, Reporting_Airline, coalesce(Cancelled <> 1, true) AND coalesce(ArrDelayMinutes <= 0, true) AS on_time
  FROM version, (VALUES ('closed'), ('final')) AS m(moment)
  WHERE moment = 'final' OR landed_at < closes
  QUALIFY row_number() OVER (
    PARTITION BY moment, FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest
    ORDER BY landed_at DESC, source_file DESC, ArrDelayMinutes DESC NULLS LAST, Cancelled DESC NULLS LAST) = 1
)
SELECT year(d)::INT AS flight_year, month(d)::INT AS flight_month, Reporting_Airline,
  count(*) FILTER (moment = 'closed') AS closed_flights,
  round(count(*) FILTER (moment = 'closed' AND on_time) / nullif(count(*) FILTER (moment = 'closed'), 0) * 100, 2)
    AS closed_on_time_percentage,
  count(*) FILTER (moment = 'final') AS final_flights,
  round(count(*) FILTER (moment = 'final' AND on_time) / count(*) FILTER (moment = 'final') * 100, 2)
    AS final_on_time_percentage
FROM chosen GROUP BY ALL
"""

AIRPORT_GROUND_OCCUPANCY_SQL = """
WITH leg AS (
  SELECT DISTINCT leg_id, upper(trim(tail_number)) AS tail, flight_date, scheduled_departure,
    upper(origin) AS org, upper(destination) AS dst, actual_departure, actual_arrival
  FROM fleet_legs WHERE tail_number IS NOT NULL AND NOT cancelled
), paired AS (
  SELECT dst AS airport_code, flight_date, actual_arrival AS a, lead(actual_departure) OVER w AS d, lead(org) OVER w AS left_from
  FROM leg WINDOW w AS (PARTITION BY tail, flight_date ORDER BY scheduled_departure, leg_id)
), stand AS (SELECT * FROM paired WHERE left_from = airport_code AND d > a
), together AS (
  SELECT s.airport_code, s.flight_date, s.a, count(*) AS n
  FROM (SELECT DISTINCT airport_code, flight_date, a FROM stand) s
  JOIN stand o ON o.airport_code = s.airport_code AND o.flight_date = s.flight_date AND o.a <= s.a AND o.d > s.a
  GROUP BY ALL
), peak AS (SELECT airport_code, flight_date, n, a FROM together
  QUALIFY row_number() OVER (PARTITION BY airport_code, flight_date ORDER BY n DESC, a) = 1
)
SELECT airport_code, flight_date, count(*) AS stands, sum(epoch_us(d) - epoch_us(s.a)) / 6e7 AS ground_minutes,
  any_value(p.n) AS peak_aircraft, any_value(p.a) AS peak_start
FROM stand s JOIN peak p USING (airport_code, flight_date) GROUP BY ALL
"""

SAME_DAY_ITINERARIES_SQL = """
WITH RECURSIVE leg AS (
  SELECT DISTINCT leg_id, flight_date AS day, upper(origin) AS org, upper(destination) AS dst,
    scheduled_departure AS dep, scheduled_arrival AS arr
  FROM fleet_legs WHERE scheduled_arrival > scheduled_departure
), trip AS (
  SELECT day, org, dst, dep, arr, 1 AS n FROM leg
  UNION
  SELECT t.day, t.org, l.dst, t.dep, l.arr, n + 1
  FROM trip t JOIN leg l ON l.day = t.day AND l.org = t.dst AND l.dep >= t.arr + INTERVAL 40 MINUTE
)
SELECT org AS origin_code, dst AS destination_code, count(DISTINCT day) AS days, min(n)::BIGINT AS fewest_legs,
  min(epoch_us(arr) - epoch_us(dep)) / 6e7 AS fastest_minutes
FROM trip WHERE org <> dst GROUP BY ALL
"""

DISRUPTION_EPISODES_SQL = """
WITH leg AS (
  SELECT DISTINCT leg_id, upper(origin) AS airport_code, scheduled_departure AS due, cancelled,
    (epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 6e7 AS delay
  FROM fleet_legs
), disrupted AS (
  SELECT *, coalesce(due > lag(due) OVER (PARTITION BY airport_code ORDER BY due, leg_id) + INTERVAL 120 MINUTE, true) AS starts
  FROM leg WHERE cancelled OR delay >= 15
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY airport_code ORDER BY due, leg_id) AS episode FROM disrupted
)
SELECT airport_code, min(due) AS started_at, max(due) AS ended_at, count(*) FILTER (cancelled) AS cancelled_departures,
  count(*) FILTER (NOT cancelled) AS late_departures, coalesce(sum(delay) FILTER (NOT cancelled), 0) AS delay_minutes
FROM numbered GROUP BY airport_code, episode
"""
