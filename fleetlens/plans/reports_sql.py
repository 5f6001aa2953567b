"""DuckDB expected-result SQL of the fleet reports (the approximate-quantile report has none)."""

from fleetlens.plans.common_sql import DRIVER_MPG, DRIVER_RISK_D, TRUCKS_D, half_up, with_ctes

DRIVER_RANKING_SQL = with_ctes(
    [
        TRUCKS_D,
        DRIVER_RISK_D,
        DRIVER_MPG,
        """cand AS (SELECT r.driverid, t.model, r.risky_event_count, m.avg_mpg
  FROM driver_risk_d r JOIN driver_mpg m ON r.driverid = m.driverid JOIN trucks_d t ON r.driverid = t.driverid)""",
        """kept AS (SELECT * FROM cand
  ORDER BY risky_event_count ASC NULLS FIRST, avg_mpg DESC NULLS LAST, driverid ASC LIMIT 20)""",
    ],
    """SELECT driverid, model, risky_event_count, avg_mpg,
       CAST(rank() OVER (ORDER BY risky_event_count ASC NULLS FIRST, avg_mpg DESC NULLS LAST) AS INTEGER)
         AS performance_rank
FROM kept""",
)

GEO_HOTSPOTS_SQL = with_ctes(
    [
        """p AS (SELECT city, state, count(*) AS total_events,
         CAST(sum(event_ind) AS BIGINT) AS risky_events,
         avg(velocity) AS avg_velocity,
         CAST(sum(idling_ind) AS BIGINT) AS idling_events
  FROM geolocation GROUP BY city, state HAVING sum(event_ind) > 0)""",
        """k AS (SELECT * FROM p ORDER BY risky_events DESC, city ASC NULLS FIRST, state ASC NULLS FIRST LIMIT 20)""",
    ],
    f"""SELECT k.city, k.state, k.total_events, k.risky_events,
       {half_up("CAST(k.risky_events AS DOUBLE) * 100.0 / k.total_events")} AS risk_percentage,
       k.avg_velocity, k.idling_events, c.risky_event_count AS city_total_risk
FROM k LEFT JOIN city_risk c ON k.city = c.city""",
)

DRIVER_EVENT_MIX_SQL = with_ctes(
    [
        TRUCKS_D,
        DRIVER_RISK_D,
        """g AS (SELECT driverid,
         CAST(count(*) FILTER (WHERE event = 'overspeed') AS BIGINT) AS overspeed_count,
         CAST(count(*) FILTER (WHERE event = 'lane departure') AS BIGINT) AS lane_departure_count,
         CAST(count(*) FILTER (WHERE event = 'unsafe following distance') AS BIGINT) AS unsafe_following_count,
         CAST(count(*) FILTER (WHERE event = 'unsafe tail distance') AS BIGINT) AS unsafe_tail_count,
         count(*) AS total_risky_events
  FROM geolocation WHERE event_ind = 1 AND driverid IS NOT NULL GROUP BY driverid)""",
    ],
    """SELECT g.driverid, t.model, g.overspeed_count, g.lane_departure_count, g.unsafe_following_count,
       g.unsafe_tail_count, g.total_risky_events, r.risky_event_count AS reported_risk_count
FROM g JOIN trucks_d t ON g.driverid = t.driverid JOIN driver_risk_d r ON g.driverid = r.driverid
ORDER BY g.total_risky_events DESC, g.driverid ASC LIMIT 20""",
)

MPG_BY_RISK_GROUP_SQL = with_ctes(
    [DRIVER_RISK_D, DRIVER_MPG],
    f"""SELECT CASE WHEN r.risky_event_count >= 7 THEN 'High Risk (7+)'
            WHEN r.risky_event_count >= 4 THEN 'Medium Risk (4-6)' ELSE 'Low Risk (0-3)' END AS risk_group,
       count(*) AS driver_count,
       {half_up("avg(m.avg_mpg)")} AS avg_mpg,
       {half_up("min(m.avg_mpg)")} AS min_mpg,
       {half_up("max(m.avg_mpg)")} AS max_mpg,
       {half_up("stddev_pop(m.avg_mpg)")} AS stddev_mpg
FROM driver_risk_d r JOIN driver_mpg m ON r.driverid = m.driverid
GROUP BY 1""",
)

VELOCITY_BY_EVENT_EXACT_SQL = f"""
SELECT event, count(*) AS event_count,
       {half_up("avg(velocity)")} AS avg_velocity,
       min(velocity) AS min_velocity, max(velocity) AS max_velocity,
       CAST(quantile_cont(velocity, 0.5) AS DOUBLE) AS median_velocity,
       CAST(quantile_cont(velocity, 0.95) AS DOUBLE) AS p95_velocity
FROM geolocation WHERE event_ind = 1 GROUP BY event"""

IDLING_REPORT_SQL = with_ctes(
    [
        TRUCKS_D,
        DRIVER_RISK_D,
        """p AS (SELECT driverid, city, count(*) AS total_observations, CAST(sum(idling_ind) AS BIGINT) AS idling_count
  FROM geolocation WHERE driverid IS NOT NULL GROUP BY driverid, city HAVING sum(idling_ind) > 5)""",
    ],
    f"""SELECT p.driverid, t.model, p.city, p.total_observations, p.idling_count,
       {half_up("CAST(p.idling_count AS DOUBLE) * 100.0 / p.total_observations")} AS idling_percentage,
       r.risky_event_count
FROM p JOIN trucks_d t ON p.driverid = t.driverid JOIN driver_risk_d r ON p.driverid = r.driverid
ORDER BY p.idling_count DESC, p.driverid ASC, p.city ASC NULLS FIRST LIMIT 20""",
)

STATE_SUMMARY_SQL = f"""
SELECT state,
       count(DISTINCT driverid) AS unique_drivers,
       count(DISTINCT city) AS unique_cities,
       count(*) AS total_events,
       CAST(sum(event_ind) AS BIGINT) AS risky_events,
       {half_up("CAST(sum(event_ind) AS DOUBLE) * 100.0 / count(*)")} AS risk_percentage,
       {half_up("avg(velocity)")} AS avg_velocity
FROM geolocation GROUP BY state"""

FLEET_OVERVIEW_SQL = with_ctes(
    [TRUCKS_D, DRIVER_RISK_D, DRIVER_MPG],
    f"""SELECT 'Total Drivers' AS metric, CAST(count(DISTINCT driverid) AS DOUBLE) AS value FROM trucks_d
UNION ALL SELECT 'Total Risky Events', CAST(sum(risky_event_count) AS DOUBLE) FROM driver_risk_d
UNION ALL SELECT 'Average MPG', {half_up("avg(avg_mpg)")} FROM driver_mpg
UNION ALL SELECT 'Total Geolocation Events', CAST(count(*) AS DOUBLE) FROM geolocation
UNION ALL SELECT 'Risky Geolocation Events', CAST(sum(event_ind) AS DOUBLE) FROM geolocation""",
)
