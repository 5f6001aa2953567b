"""DuckDB expected-result SQL of the summary tables."""

from fleetlens.plans.common_sql import DRIVER_MPG, TRUCKS_D, safe_ratio, with_ctes

DRIVER_RISK_COUNTS_SQL = """
SELECT driverid, count(*) AS risky_event_count FROM geolocation WHERE event_ind = 1 GROUP BY driverid"""

CITY_RISK_COUNTS_SQL = """
SELECT city, count(*) AS risky_event_count FROM geolocation WHERE event_ind = 1 GROUP BY city"""

EVENT_TYPE_RISK_COUNTS_SQL = """
SELECT event, count(*) AS risky_event_count FROM geolocation WHERE event_ind = 1 GROUP BY event"""

MODEL_RISK_COUNTS_SQL = with_ctes(
    [TRUCKS_D],
    """SELECT t.model, count(*) AS risky_event_count
FROM geolocation g JOIN trucks_d t ON g.driverid = t.driverid
WHERE g.event_ind = 1 GROUP BY t.model""",
)

DRIVER_MPG_SQL = with_ctes([DRIVER_MPG], "SELECT * FROM driver_mpg")

DRIVER_MPG_DECLARED_SQL = f"""
SELECT driverid, {safe_ratio("sum(Miles)", "sum(Gas)")} AS avg_mpg FROM fuel_log GROUP BY driverid"""

TRUCK_MPG_SQL = f"""
SELECT truckid,
       CASE WHEN sum(Miles) IS NULL THEN NULL ELSE {safe_ratio("sum(Miles)", "sum(Gas)")} END AS avg_mpg
FROM fuel_log GROUP BY truckid"""



def count_check_sql(reported: str, computed: str, key: str) -> str:
    """Reported beside computed counts, joined on ``key``."""
    return f"""WITH rep AS (SELECT {key}, risky_event_count AS reported_count FROM ({reported}) WHERE {key} IS NOT NULL),
comp AS (SELECT {key}, risky_event_count AS computed_count FROM ({computed}) WHERE {key} IS NOT NULL)
SELECT coalesce(r.{key}, c.{key}) AS {key},
       r.reported_count,
       coalesce(c.computed_count, 0) AS computed_count,
       coalesce(c.computed_count, 0) - r.reported_count AS difference,
       coalesce(r.reported_count = coalesce(c.computed_count, 0), false) AS matches
FROM rep r FULL OUTER JOIN comp c ON r.{key} = c.{key}"""


RISK_COUNT_CHECK_SQL = count_check_sql("SELECT DISTINCT * FROM driver_risk", DRIVER_RISK_COUNTS_SQL, "driverid")

MODEL_RISK_COUNT_CHECK_SQL = count_check_sql("SELECT * FROM model_risk", MODEL_RISK_COUNTS_SQL, "model")

CITY_RISK_COUNT_CHECK_SQL = count_check_sql("SELECT * FROM city_risk", CITY_RISK_COUNTS_SQL, "city")

EVENT_TYPE_COUNT_CHECK_SQL = count_check_sql("SELECT * FROM event_type_counts", EVENT_TYPE_RISK_COUNTS_SQL, "event")

FLEET_MPG_BY_MODEL_SQL = f"""
SELECT model, count(DISTINCT driverid) AS drivers,
       CAST(sum(Miles) AS BIGINT) AS total_miles, CAST(sum(Gas) AS BIGINT) AS total_gas,
       {safe_ratio("sum(Miles)", "sum(Gas)")} AS avg_mpg
FROM fuel_log GROUP BY model"""
