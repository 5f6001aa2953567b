"""DuckDB expected-result SQL of the source and load-check jobs."""

from fleetlens.sources.schemas import FLEET_TABLES

TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in FLEET_TABLES
)

GEOLOCATION_PREVIEW_SQL = "SELECT * FROM geolocation ORDER BY event_seq LIMIT 3"

GEOLOCATION_PROFILE_SQL = """
SELECT count(*) AS row_count, 12 AS column_count,
       count(DISTINCT driverid) AS distinct_drivers, count(DISTINCT truckid) AS distinct_trucks,
       coalesce(list_sort(list(DISTINCT event) FILTER (WHERE event IS NOT NULL)), []::VARCHAR[]) AS event_labels
FROM geolocation"""

READ_FUEL_LOG_SQL = r"""
SELECT driverid, truckid, model,
       CASE WHEN regexp_full_match(Date, '\d{1,2}/\d{1,2}/\d{4}')
            THEN CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) END AS date,
       Miles AS miles, Gas AS gas
FROM fuel_log"""


def _repaired(column: str, table: str, listed: str) -> str:
    """The repaired spelling of a feed column, as a scalar subquery."""
    same_form = f"SELECT DISTINCT {listed} AS v FROM {table} WHERE lower({listed}) = lower(trim(g.{column}))"
    return f"""CASE WHEN trim(g.{column}) IN (SELECT {listed} FROM {table}) THEN trim(g.{column})
            ELSE coalesce((SELECT CASE WHEN count(*) = 1 THEN min(v) END FROM ({same_form})), trim(g.{column})) END"""


REPAIR_FEED_KEYS_SQL = f"""
WITH repaired AS (
  SELECT {_repaired("truckid", "trucks", "truckid")} AS truckid,
         {_repaired("driverid", "trucks", "driverid")} AS driverid,
         {_repaired("event", "event_type_counts", "event")} AS event,
         latitude, longitude,
         {_repaired("city", "city_risk", "city")} AS city,
         state, velocity, event_ind, idling_ind, event_seq, event_time
  FROM (SELECT DISTINCT * FROM geolocation) g)
SELECT * FROM repaired WHERE driverid IN (SELECT driverid FROM trucks)"""
