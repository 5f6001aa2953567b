"""DuckDB expected-result SQL of the final state of the streaming jobs."""

from fleetlens.plans.common_sql import with_ctes
from fleetlens.plans.risk_sql import LAST_LOCATION

GEOLOCATION_STREAM_INGEST_SQL = """
SELECT DISTINCT * FROM geolocation WHERE driverid IS NOT NULL AND event_ind IS NOT NULL"""

GEOLOCATION_QUARANTINE_SQL = """
SELECT * FROM geolocation WHERE driverid IS NULL OR event_ind IS NULL"""

STREAMING_DRIVER_RISK_SQL = """
SELECT driverid, count(DISTINCT event_seq) AS risky_event_count
FROM geolocation WHERE event_ind = 1 AND driverid IS NOT NULL GROUP BY driverid"""

STREAMING_LAST_LOCATION_SQL = with_ctes([LAST_LOCATION], "SELECT * FROM last_loc")
