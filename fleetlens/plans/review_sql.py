"""DuckDB expected-result SQL of the monthly driver review."""

from fleetlens.plans.common_sql import LONG, SERIES, TRUCKS_D, with_ctes

MONTHLY_DRIVER_REVIEW_SQL = with_ctes(
    [
        TRUCKS_D,
        LONG,
        SERIES,
        """seen AS (SELECT DISTINCT driverid, event_seq, event_ind, date_trunc('month', event_time) AS start
  FROM geolocation)""",
        """months AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM seen)""",
        """counted AS (
  SELECT t.driverid, m.start, count(s.event_seq) AS observations,
         count(s.event_seq) FILTER (s.event_ind = 1) AS risky_events
  FROM trucks_d t CROSS JOIN months m LEFT JOIN seen s ON s.driverid = t.driverid AND s.start = m.start
  GROUP BY t.driverid, m.start)""",
    ],
    """SELECT c.driverid, strftime(c.start, '%Y-%m') AS year_month, c.observations, c.risky_events,
       s.miles, s.gas, s.mpg, c.risky_events * 1000.0::DOUBLE / s.miles AS events_per_1000_miles,
       s.mpg - p.mpg AS mpg_change,
       c.risky_events - lag(c.risky_events) OVER (PARTITION BY c.driverid ORDER BY c.start) AS risky_events_change
FROM counted c
LEFT JOIN series s ON s.driverid = c.driverid AND s.date = c.start
LEFT JOIN series p ON p.driverid = c.driverid AND p.date = c.start - INTERVAL 1 MONTH""",
)
