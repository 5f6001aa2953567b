"""DuckDB expected-result SQL of the 1-to-10 risk factor jobs."""

from fleetlens.plans.common_sql import DRIVER_RISK_D, half_even, safe_ratio, with_ctes
from fleetlens.plans.fuel_sql import FUEL_WARNINGS_CTES

PRIMARY_CITY = """city_counts AS (
  SELECT driverid, city, count(*) AS n FROM geolocation
  WHERE driverid IS NOT NULL AND city IS NOT NULL GROUP BY driverid, city),
pcity AS (
  SELECT driverid, city AS primary_city FROM (
    SELECT driverid, city, row_number() OVER (PARTITION BY driverid ORDER BY n DESC, city ASC) AS rn
    FROM city_counts) WHERE rn = 1),
drivers AS (SELECT DISTINCT driverid FROM geolocation WHERE driverid IS NOT NULL)"""

LAST_LOCATION = """last_loc AS (
  SELECT driverid,
         arg_max(latitude, event_seq) FILTER (WHERE latitude IS NOT NULL) AS last_latitude,
         arg_max(longitude, event_seq) FILTER (WHERE longitude IS NOT NULL) AS last_longitude,
         arg_max(city, event_seq) FILTER (WHERE city IS NOT NULL) AS last_city,
         arg_max(state, event_seq) FILTER (WHERE state IS NOT NULL) AS last_state
  FROM geolocation WHERE driverid IS NOT NULL GROUP BY driverid)"""

PROFILE = """profile AS (
  SELECT r.driverid, r.risky_event_count, fw.model, fw.total_miles, fw.total_gas, fw.avg_mpg, fw.hist_mean,
         fw.z_score_personal, fw.pct_dev_personal, fw.alert_level, fw.needs_attention,
         CAST(mr.risky_event_count AS BIGINT) AS model_risky_events,
         l.last_latitude, l.last_longitude, l.last_city, l.last_state, p.primary_city,
         CAST(coalesce(cr.risky_event_count, 0) AS BIGINT) AS city_risky_events
  FROM driver_risk_d r
  LEFT JOIN fw ON r.driverid = fw.driverid
  LEFT JOIN model_risk mr ON fw.model = mr.model
  LEFT JOIN last_loc l ON r.driverid = l.driverid
  LEFT JOIN pcity p ON r.driverid = p.driverid
  LEFT JOIN city_risk cr ON p.primary_city = cr.city)"""

SCORED = f"""scales AS (SELECT max(risky_event_count) AS m, max(model_risky_events) AS n FROM profile),
comp AS (
  SELECT profile.*,
         1.0 + {safe_ratio("risky_event_count", "scales.m")} * 7.0 AS base_event_risk,
         CASE WHEN z_score_personal IS NULL THEN 0.0 ELSE least(abs(z_score_personal), 2.0) END AS fuel_penalty,
         coalesce({safe_ratio("model_risky_events", "scales.n")}, 0.0) AS model_penalty
  FROM profile CROSS JOIN scales),
raw AS (SELECT comp.*, base_event_risk + fuel_penalty + model_penalty AS risk_factor_raw FROM comp),
factor AS (
  SELECT raw.*,
         CASE WHEN risk_factor_raw IS NULL THEN NULL
              ELSE {half_even("least(greatest(risk_factor_raw, 1.0), 10.0)", 2)} END AS risk_factor
  FROM raw),
scored AS (
  SELECT factor.*,
         CASE WHEN risk_factor >= 7 THEN 'HIGH RISK' WHEN risk_factor >= 5 THEN 'MEDIUM RISK' ELSE 'LOW RISK' END
           AS risk_level,
         coalesce(risk_factor >= 7, false) AS high_risk_flag,
         coalesce(alert_level IN ('CRITICAL', 'WARNING', 'WATCH', 'MONITOR'), false) AS fuel_alert,
         coalesce(risk_factor >= 7, false)
           AND coalesce(alert_level IN ('CRITICAL', 'WARNING', 'WATCH', 'MONITOR'), false) AS dual_concern
  FROM factor)"""

RISK_CTES = FUEL_WARNINGS_CTES + [DRIVER_RISK_D, PRIMARY_CITY, LAST_LOCATION, PROFILE, SCORED]

PRIMARY_CITY_SQL = with_ctes(
    [PRIMARY_CITY], "SELECT d.driverid, p.primary_city FROM drivers d LEFT JOIN pcity p ON d.driverid = p.driverid"
)

LAST_LOCATION_SQL = with_ctes([LAST_LOCATION], "SELECT * FROM last_loc")

DRIVER_PROFILE_SQL = with_ctes(FUEL_WARNINGS_CTES + [DRIVER_RISK_D, PRIMARY_CITY, LAST_LOCATION, PROFILE], "SELECT * FROM profile")

RISK_COMPONENTS_SQL = with_ctes(
    RISK_CTES,
    """SELECT driverid, risky_event_count, z_score_personal, model_risky_events, base_event_risk, fuel_penalty,
       model_penalty FROM scored""",
)

RISK_FACTOR_SQL = with_ctes(
    RISK_CTES,
    """SELECT driverid, base_event_risk, fuel_penalty, model_penalty, risk_factor_raw, risk_factor, risk_level
FROM scored""",
)

COMPREHENSIVE_RISK_SQL = with_ctes(
    RISK_CTES,
    """SELECT driverid, model, total_miles, total_gas, avg_mpg, hist_mean, z_score_personal, pct_dev_personal,
       alert_level, risky_event_count, base_event_risk, fuel_penalty, model_penalty, risk_factor, risk_level,
       high_risk_flag, fuel_alert, dual_concern, primary_city, last_state, last_latitude, last_longitude,
       model_risky_events, city_risky_events FROM scored""",
)

MODEL_PENALTIES_SQL = with_ctes(
    RISK_CTES,
    """SELECT model, max(model_risky_events) AS model_risky_events, max(model_penalty) AS model_penalty
FROM scored WHERE model IS NOT NULL GROUP BY model ORDER BY model_penalty DESC NULLS LAST, model ASC""",
)

TOP_DRIVERS_BY_EVENTS_SQL = with_ctes(
    RISK_CTES,
    """SELECT driverid, risky_event_count, base_event_risk FROM scored
ORDER BY risky_event_count DESC NULLS LAST, driverid ASC LIMIT 5""",
)

TOP_DRIVERS_BY_FUEL_PENALTY_SQL = with_ctes(
    RISK_CTES,
    """SELECT driverid, z_score_personal, fuel_penalty FROM scored
ORDER BY fuel_penalty DESC NULLS LAST, driverid ASC, z_score_personal ASC NULLS LAST LIMIT 5""",
)

TOP_DRIVERS_BY_RISK_FACTOR_SQL = with_ctes(
    RISK_CTES,
    """SELECT driverid, risky_event_count, base_event_risk, fuel_penalty, model_penalty, risk_factor_raw, risk_factor
FROM scored ORDER BY risk_factor DESC NULLS LAST, driverid ASC, risk_factor_raw DESC NULLS LAST LIMIT 5""",
)

LARGEST_FUEL_DEVIATION_SQL = with_ctes(
    RISK_CTES,
    """SELECT driverid, model, avg_mpg, hist_mean, z_score_personal, fuel_penalty FROM scored
WHERE z_score_personal IS NOT NULL
ORDER BY abs(z_score_personal) DESC, driverid ASC, z_score_personal ASC LIMIT 1""",
)

RISK_LEVEL_DISTRIBUTION_SQL = with_ctes(
    RISK_CTES,
    """SELECT risk_level, count(*) AS driver_count,
       CAST(count(*) AS DOUBLE) * 100.0 / sum(count(*)) OVER () AS percentage
FROM scored GROUP BY risk_level""",
)

RISK_SUMMARY_SQL = with_ctes(
    RISK_CTES,
    """SELECT count(*) AS total_drivers,
       count(*) FILTER (WHERE risk_factor >= 7) AS high_risk,
       count(*) FILTER (WHERE risk_factor >= 5 AND risk_factor < 7) AS medium_risk,
       count(*) FILTER (WHERE risk_factor < 5) AS low_risk,
       count(*) FILTER (WHERE fuel_alert) AS fuel_alerts,
       count(*) FILTER (WHERE NOT fuel_alert) AS no_fuel_alerts,
       count(*) FILTER (WHERE dual_concern) AS dual_concerns,
       count(*) FILTER (WHERE NOT dual_concern) AS no_dual_concerns,
       avg(risk_factor) AS avg_risk_factor,
       max(risk_factor) AS max_risk_factor
FROM scored""",
)

RISK_WATCHLIST_SQL = with_ctes(
    RISK_CTES,
    """SELECT driverid, model, risk_factor, base_event_risk, fuel_penalty, model_penalty, risky_event_count, avg_mpg,
       hist_mean, pct_dev_personal, alert_level, fuel_alert, dual_concern, primary_city, last_state
FROM scored WHERE high_risk_flag ORDER BY risk_factor DESC NULLS LAST, driverid ASC""",
)

DUAL_CONCERN_WATCHLIST_SQL = with_ctes(
    RISK_CTES,
    """SELECT driverid, model, risk_factor, risky_event_count, avg_mpg, hist_mean, pct_dev_personal, alert_level,
       primary_city, last_state, total_miles
FROM scored WHERE dual_concern ORDER BY risk_factor DESC NULLS LAST, driverid ASC""",
)

EXPLAIN_DRIVER_SQL = with_ctes(
    RISK_CTES,
    """SELECT driverid, risky_event_count, base_event_risk, fuel_penalty, model_penalty, risk_factor_raw, risk_factor
FROM scored WHERE driverid = 'A7'""",
)
