"""DuckDB expected-result SQL of the fuel anomaly jobs."""

from fleetlens.plans.common_sql import DRIVER_MPG, HISTORY, LONG, TRUCKS_D, half_even, ieee_ratio, with_ctes

BASELINE = f"""baseline AS (
  SELECT driverid,
         {half_even("avg(mpg)")} AS hist_mean,
         {half_even("stddev_samp(mpg)")} AS hist_std,
         {half_even("min(mpg)")} AS hist_min,
         {half_even("max(mpg)")} AS hist_max,
         {half_even("quantile_cont(mpg, 0.5)")} AS hist_median,
         {half_even("quantile_cont(mpg, 0.25)")} AS hist_q1,
         {half_even("quantile_cont(mpg, 0.75)")} AS hist_q3
  FROM history GROUP BY driverid)"""

FENCES = """fences AS (
  SELECT *, hist_q3 - hist_q1 AS hist_iqr,
         hist_q1 - 1.5 * (hist_q3 - hist_q1) AS iqr_lower,
         hist_q3 + 1.5 * (hist_q3 - hist_q1) AS iqr_upper
  FROM baseline)"""

MODEL_BASE = f"""model_base AS (
  SELECT model, {half_even("avg(mpg)")} AS model_mean, {half_even("stddev_samp(mpg)")} AS model_std
  FROM history WHERE model IS NOT NULL GROUP BY model)"""

FLEET = "fleet AS (SELECT avg(mpg) AS fleet_mean, stddev_samp(mpg) AS fleet_std FROM history)"

CURRENT = """cur AS (
  SELECT m.driverid, m.truckid, m.model, m.total_miles, m.total_gas, m.avg_mpg,
         f.hist_mean, f.hist_std, f.hist_min, f.hist_max, f.hist_median, f.hist_q1, f.hist_q3,
         mb.model_mean, mb.model_std, f.iqr_lower, f.iqr_upper
  FROM driver_mpg m LEFT JOIN fences f ON m.driverid = f.driverid LEFT JOIN model_base mb ON m.model = mb.model)"""

DEVIATION = f"""dev AS (
  SELECT cur.*,
         {ieee_ratio("avg_mpg - hist_mean", "hist_std")} AS z_score_personal,
         {ieee_ratio("avg_mpg - model_mean", "model_std")} AS z_score_model,
         {ieee_ratio("avg_mpg - fleet.fleet_mean", "fleet.fleet_std")} AS z_score_fleet,
         {ieee_ratio("avg_mpg - hist_mean", "hist_mean")} * 100.0 AS pct_dev_personal,
         {ieee_ratio("avg_mpg - model_mean", "model_mean")} * 100.0 AS pct_dev_model
  FROM cur CROSS JOIN fleet)"""

WARNINGS = """warn AS (
  SELECT dev.*,
         hist_mean + 2.0 * hist_std AS upper_2sigma,
         hist_mean - 2.0 * hist_std AS lower_2sigma,
         hist_mean + 1.5 * hist_std AS upper_1_5sigma,
         hist_mean - 1.5 * hist_std AS lower_1_5sigma,
         coalesce(avg_mpg < iqr_lower OR avg_mpg > iqr_upper, false) AS outside_iqr,
         CASE WHEN abs(z_score_personal) >= 2.5 THEN 'CRITICAL'
              WHEN abs(z_score_personal) >= 2 THEN 'WARNING'
              WHEN abs(z_score_personal) >= 1.5 THEN 'WATCH'
              WHEN abs(z_score_personal) >= 1 THEN 'MONITOR' ELSE 'NORMAL' END AS alert_level,
         CASE WHEN z_score_personal < -1 THEN 'LOW' WHEN z_score_personal > 1 THEN 'HIGH' ELSE 'NORMAL' END
           AS direction
  FROM dev),
fw AS (SELECT *, direction || ' - ' || alert_level AS alert_full, alert_level <> 'NORMAL' AS needs_attention
  FROM warn)"""

FUEL_WARNINGS_CTES = [TRUCKS_D, LONG, HISTORY, DRIVER_MPG, BASELINE, FENCES, MODEL_BASE, FLEET, CURRENT, DEVIATION, WARNINGS]

FUEL_WARNINGS_COLUMNS_SQL = """driverid, truckid, model, total_miles, total_gas, avg_mpg, hist_mean, hist_std,
  hist_min, hist_max, hist_median, hist_q1, hist_q3, model_mean, model_std, z_score_personal, z_score_model,
  z_score_fleet, pct_dev_personal, pct_dev_model, upper_2sigma, lower_2sigma, upper_1_5sigma, lower_1_5sigma,
  iqr_lower, iqr_upper, outside_iqr, alert_level, direction, alert_full, needs_attention"""

MPG_HISTORY_SQL = with_ctes([TRUCKS_D, LONG, HISTORY], "SELECT * FROM history")

DRIVER_BASELINE_SQL = with_ctes([TRUCKS_D, LONG, HISTORY, BASELINE, FENCES], "SELECT * FROM fences")

MODEL_BASELINE_SQL = with_ctes([TRUCKS_D, LONG, HISTORY, MODEL_BASE], "SELECT * FROM model_base")

FLEET_BASELINE_SQL = with_ctes([TRUCKS_D, LONG, HISTORY, FLEET], "SELECT * FROM fleet")

FUEL_DEVIATION_SQL = with_ctes(
    FUEL_WARNINGS_CTES,
    """SELECT driverid, truckid, model, avg_mpg, hist_mean, hist_std, model_mean, model_std, z_score_personal,
       z_score_model, z_score_fleet, pct_dev_personal, pct_dev_model FROM fw""",
)

CONTROL_LIMITS_SQL = with_ctes(
    FUEL_WARNINGS_CTES,
    """SELECT driverid, truckid, model, avg_mpg, upper_2sigma, lower_2sigma, upper_1_5sigma, lower_1_5sigma,
       iqr_lower, iqr_upper, outside_iqr FROM fw""",
)

FUEL_ALERTS_SQL = with_ctes(
    FUEL_WARNINGS_CTES,
    "SELECT driverid, truckid, model, z_score_personal, alert_level, direction, alert_full, needs_attention FROM fw",
)

FUEL_WARNINGS_SQL = with_ctes(FUEL_WARNINGS_CTES, f"SELECT {FUEL_WARNINGS_COLUMNS_SQL} FROM fw")

FUEL_ALERT_DISTRIBUTION_SQL = with_ctes(
    FUEL_WARNINGS_CTES,
    """SELECT 'alert_level' AS grouping, alert_level AS label, count(*) AS driver_count FROM fw GROUP BY alert_level
UNION ALL SELECT 'direction', direction, count(*) FROM fw GROUP BY direction
UNION ALL SELECT 'all', 'total', count(*) FROM fw
UNION ALL SELECT 'all', 'needs_attention', count(*) FILTER (WHERE needs_attention) FROM fw""",
)

FLAGGED_DRIVERS_SQL = with_ctes(
    FUEL_WARNINGS_CTES,
    """SELECT driverid, truckid, model, avg_mpg, hist_mean, z_score_personal, pct_dev_personal, alert_level,
       direction, alert_full
FROM fw WHERE needs_attention
ORDER BY z_score_personal ASC NULLS LAST, driverid ASC NULLS FIRST, truckid ASC NULLS FIRST, model ASC NULLS FIRST""",
)

BASELINE_SUMMARY_SQL = with_ctes(
    [TRUCKS_D, LONG, HISTORY, BASELINE],
    """SELECT count(*) AS driver_count, avg(hist_mean) AS avg_hist_mean, avg(hist_std) AS avg_hist_std
FROM baseline""",
)
