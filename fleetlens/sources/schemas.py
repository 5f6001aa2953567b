"""Declared schemas of the fleet tables.

The wide ``trucks`` history holds one ``<mon><yy>_miles`` / ``<mon><yy>_gas`` column pair per
month, newest month first. The declared layout spans June 2013 back to January 2009.
"""

from __future__ import annotations

from pyspark.sql import types as T

from fleetlens.functions.months import month_column_prefix, months_between

# The seven fleet tables, in load order.
FLEET_TABLES = (
    "trucks",
    "geolocation",
    "fuel_log",
    "driver_risk",
    "model_risk",
    "city_risk",
    "event_type_counts",
)

# First and last month of the declared wide history.
DECLARED_FIRST_MONTH = (2009, 1)
DECLARED_LAST_MONTH = (2013, 6)


def declared_months() -> list[tuple[int, int]]:
    """(year, month) of each declared month column pair, newest first."""
    return list(reversed(months_between(DECLARED_FIRST_MONTH, DECLARED_LAST_MONTH)))


def trucks_schema(months: list[tuple[int, int]] | None = None) -> T.StructType:
    """Schema of the wide trucks table for the given months (declared months by default)."""
    fields = [
        T.StructField("driverid", T.StringType()),
        T.StructField("truckid", T.StringType()),
        T.StructField("model", T.StringType()),
    ]
    for year, month in months or declared_months():
        prefix = month_column_prefix(year, month)
        fields.append(T.StructField(f"{prefix}_miles", T.IntegerType()))
        fields.append(T.StructField(f"{prefix}_gas", T.IntegerType()))
    return T.StructType(fields)


GEOLOCATION_SCHEMA = T.StructType(
    [
        T.StructField("truckid", T.StringType()),
        T.StructField("driverid", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("velocity", T.IntegerType()),
        T.StructField("event_ind", T.IntegerType()),
        T.StructField("idling_ind", T.IntegerType()),
        T.StructField("event_seq", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
    ]
)

FUEL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("driverid", T.StringType()),
        T.StructField("truckid", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Miles", T.IntegerType()),
        T.StructField("Gas", T.IntegerType()),
    ]
)


def _count_schema(key: str) -> T.StructType:
    return T.StructType(
        [T.StructField(key, T.StringType()), T.StructField("risky_event_count", T.IntegerType())]
    )


DRIVER_RISK_SCHEMA = _count_schema("driverid")
MODEL_RISK_SCHEMA = _count_schema("model")
CITY_RISK_SCHEMA = _count_schema("city")
EVENT_TYPE_COUNTS_SCHEMA = _count_schema("event")


def declared_schema(name: str) -> T.StructType:
    """Declared schema of a fleet table by name."""
    schemas = {
        "trucks": trucks_schema(),
        "geolocation": GEOLOCATION_SCHEMA,
        "fuel_log": FUEL_LOG_SCHEMA,
        "driver_risk": DRIVER_RISK_SCHEMA,
        "model_risk": MODEL_RISK_SCHEMA,
        "city_risk": CITY_RISK_SCHEMA,
        "event_type_counts": EVENT_TYPE_COUNTS_SCHEMA,
    }
    return schemas[name]
