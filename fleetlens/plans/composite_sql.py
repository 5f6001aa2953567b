"""DuckDB expected-result SQL of the 0-to-100 composite score jobs."""

from fleetlens.plans.common_sql import DRIVER_MPG, DRIVER_RISK_D, TRUCKS_D, int_part, safe_ratio, with_ctes
from fleetlens.plans.risk_sql import RISK_CTES

BEHAVIOR = f"""beh AS (
  SELECT driverid, risky_event_count,
         {int_part(safe_ratio("risky_event_count", "s.top") + " * 100.0")} AS behavior_score
  FROM driver_risk_d CROSS JOIN (SELECT max(risky_event_count) AS top FROM driver_risk_d) s)"""

EFFICIENCY = f"""eff AS (
  SELECT driverid, avg_mpg, {int_part(safe_ratio("s.hi - avg_mpg", "s.hi - s.lo") + " * 100.0")} AS efficiency_score
  FROM driver_mpg CROSS JOIN (SELECT max(avg_mpg) AS hi, min(avg_mpg) AS lo FROM driver_mpg) s)"""

GEO = f"""geo AS (
  SELECT driverid, count(*) AS geo_risky_events, count(DISTINCT city) AS risky_cities_count,
         avg(velocity) AS avg_velocity_during_events
  FROM geolocation WHERE event_ind = 1 AND driverid IS NOT NULL GROUP BY driverid),
geos AS (
  SELECT geo.*, {int_part(safe_ratio("geo_risky_events", "s.top") + " * 100.0")} AS geo_risk_score
  FROM geo CROSS JOIN (SELECT max(geo_risky_events) AS top FROM geo) s)"""

VEHICLE = f"""veh AS (
  SELECT t.driverid, t.model, {int_part(safe_ratio("mr.risky_event_count", "s.top") + " * 100.0")} AS vehicle_risk_score
  FROM trucks_d t LEFT JOIN model_risk mr ON t.model = mr.model
  CROSS JOIN (SELECT max(risky_event_count) AS top FROM model_risk) s)"""

COMPOSITE = f"""joined AS (
  SELECT b.driverid, b.behavior_score, b.risky_event_count, e.efficiency_score, e.avg_mpg,
         coalesce(g.geo_risk_score, 0) AS geo_risk_score,
         coalesce(g.geo_risky_events, 0) AS geo_risky_events,
         coalesce(g.risky_cities_count, 0) AS risky_cities_count,
         v.model, v.vehicle_risk_score
  FROM beh b LEFT JOIN eff e ON b.driverid = e.driverid
  LEFT JOIN geos g ON b.driverid = g.driverid
  LEFT JOIN veh v ON b.driverid = v.driverid),
composite AS (
  SELECT joined.*,
         {int_part("behavior_score * 0.40::DOUBLE + efficiency_score * 0.20::DOUBLE + geo_risk_score * 0.25::DOUBLE + vehicle_risk_score * 0.15::DOUBLE")}
           AS composite_risk_score
  FROM joined),
scores AS (
  SELECT driverid, behavior_score, risky_event_count, efficiency_score, avg_mpg, geo_risk_score, geo_risky_events,
         risky_cities_count, model, vehicle_risk_score, composite_risk_score,
         CASE WHEN composite_risk_score >= 70 THEN 'HIGH RISK' WHEN composite_risk_score >= 40 THEN 'MEDIUM RISK'
              ELSE 'LOW RISK' END AS risk_category
  FROM composite)"""

COMPOSITE_CTES = [TRUCKS_D, DRIVER_RISK_D, DRIVER_MPG, BEHAVIOR, EFFICIENCY, GEO, VEHICLE, COMPOSITE]

BEHAVIOR_SCORE_SQL = with_ctes([DRIVER_RISK_D, BEHAVIOR], "SELECT * FROM beh")

EFFICIENCY_SCORE_SQL = with_ctes([DRIVER_MPG, EFFICIENCY], "SELECT * FROM eff")

GEO_RISK_SCORE_SQL = with_ctes([GEO], "SELECT * FROM geos")

VEHICLE_RISK_SCORE_SQL = with_ctes([TRUCKS_D, VEHICLE], "SELECT * FROM veh")

COMPOSITE_RISK_SQL = with_ctes(COMPOSITE_CTES, "SELECT * FROM scores")

COMPOSITE_EXTREMES_SQL = with_ctes(
    COMPOSITE_CTES
    + [
        """hi AS (SELECT 'highest' AS list, driverid, composite_risk_score, risk_category FROM scores
  ORDER BY composite_risk_score DESC NULLS LAST, driverid ASC LIMIT 10)""",
        """lo AS (SELECT 'lowest' AS list, driverid, composite_risk_score, risk_category FROM scores
  ORDER BY composite_risk_score ASC NULLS FIRST, driverid ASC LIMIT 10)""",
    ],
    "SELECT * FROM hi UNION ALL SELECT * FROM lo",
)

COMPOSITE_DISTRIBUTION_SQL = with_ctes(
    COMPOSITE_CTES, "SELECT risk_category, count(*) AS driver_count FROM scores GROUP BY risk_category"
)

COMPOSITE_STATS_SQL = with_ctes(
    COMPOSITE_CTES,
    """SELECT avg(composite_risk_score) AS avg_risk, min(composite_risk_score) AS min_risk,
       max(composite_risk_score) AS max_risk, stddev_samp(composite_risk_score) AS stddev_risk FROM scores""",
)

RISK_SCORE_COMPARISON_SQL = with_ctes(
    RISK_CTES
    + COMPOSITE_CTES[3:]
    + [
        "ids AS (SELECT DISTINCT driverid FROM driver_risk WHERE driverid IS NOT NULL)",
        "rf AS (SELECT driverid, max(risk_factor) AS risk_factor FROM scored GROUP BY driverid)",
        "cs AS (SELECT driverid, max(composite_risk_score) AS composite_risk_score FROM scores GROUP BY driverid)",
    ],
    """SELECT i.driverid, rf.risk_factor, cs.composite_risk_score,
       coalesce(rf.risk_factor >= 7, false) AS factor_high,
       coalesce(cs.composite_risk_score >= 70, false) AS composite_high,
       coalesce(rf.risk_factor >= 7, false) AND coalesce(cs.composite_risk_score >= 70, false) AS both_high,
       coalesce(rf.risk_factor >= 7, false) <> coalesce(cs.composite_risk_score >= 70, false) AS disagree
FROM ids i LEFT JOIN rf ON i.driverid = rf.driverid LEFT JOIN cs ON i.driverid = cs.driverid""",
)
