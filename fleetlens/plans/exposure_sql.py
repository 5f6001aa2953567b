"""DuckDB expected-result SQL of the place and time risk jobs."""

EXPOSURE_ADJUSTED_RISK_SQL = """
WITH seen AS (
  SELECT DISTINCT event_seq, driverid, trim(city) AS city, trim(state) AS state, hour(event_time) AS hour,
         CASE WHEN event_ind = 1 THEN 1 ELSE 0 END AS risky
  FROM geolocation WHERE driverid IS NOT NULL AND event_ind IS NOT NULL),
rated AS (SELECT driverid, risky, avg(risky) OVER (PARTITION BY city, state, hour) AS rate FROM seen)
SELECT driverid, count(*) AS observations, CAST(sum(risky) AS BIGINT) AS risky_events,
       sum(rate) AS expected_events, sum(risky) / nullif(sum(rate), 0) AS risk_ratio
FROM rated GROUP BY driverid"""

ROUTE_RISK_SQL = """
WITH seen AS (
  SELECT DISTINCT event_seq, event_time, driverid, trim(city) AS city, trim(state) AS state, event_ind
  FROM geolocation WHERE driverid IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL),
moves AS (
  SELECT driverid, event_ind, city AS to_city, state AS to_state,
         lag(city) OVER w AS from_city, lag(state) OVER w AS from_state
  FROM seen WINDOW w AS (PARTITION BY driverid ORDER BY event_time, event_seq))
SELECT from_city, from_state, to_city, to_state, count(*) AS trips, count(DISTINCT driverid) AS drivers,
       count(*) FILTER (event_ind = 1) AS risky_trips,
       count(*) FILTER (event_ind = 1) * 100.0::DOUBLE / count(*) AS risk_percentage
FROM moves WHERE from_city <> to_city OR from_state <> to_state
GROUP BY from_city, from_state, to_city, to_state"""
