"""Risk by place and time: drivers against the fleet at the same places and hours, and risky routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import ratio
from fleetlens.operators.aggregates import materialize

CELL = ("city", "state", "hour")
PLACE = ("city", "state")


def exposure_adjusted_risk(geo: DataFrame) -> DataFrame:
    """Each driver's risky events beside those the fleet would have had in the same cells.

    A cell is a city, state and hour of the day (NULL is a place of its own), and its rate the risky
    share of all its observations. Copies of an observation count once; rows without a driver or
    an indicator are left out. The feed is reduced to one row per driver and cell before the cells'
    rates are joined to it.
    """
    seen = geo.where("driverid is not null and event_ind is not null").select(
        "event_seq",
        "driverid",
        *(F.trim(name).alias(name) for name in PLACE),
        F.hour("event_time").alias("hour"),
        (F.col("event_ind") == 1).cast("int").alias("risky"),
    )
    shares = materialize(
        seen.dropDuplicates(["event_seq"])
        .groupBy("driverid", *CELL)
        .agg(F.count(F.lit(1)).alias("observations"), F.sum("risky").alias("risky_events"))
    )
    cells = shares.groupBy(*(F.col(name).alias(f"cell_{name}") for name in CELL)).agg(
        ratio(F.sum("risky_events"), F.sum("observations")).alias("rate")
    )
    same_cell = [F.col(name).eqNullSafe(F.col(f"cell_{name}")) for name in CELL]
    per_driver = shares.join(cells, same_cell).groupBy("driverid").agg(
        F.sum("observations").alias("observations"),
        F.sum("risky_events").alias("risky_events"),
        F.sum(F.col("observations") * F.col("rate")).alias("expected_events"),
    )
    return per_driver.withColumn("risk_ratio", ratio(F.col("risky_events"), F.col("expected_events")))


def _trips(pairs: DataFrame, before: Column, after: Column) -> DataFrame:
    """The pairs of consecutive observations that lie in different places."""
    moved = (before["city"] != after["city"]) | (before["state"] != after["state"])
    return pairs.where(moved).select(
        "driverid",
        *(before[name].alias(f"from_{name}") for name in PLACE),
        *(after[name].alias(f"to_{name}") for name in PLACE),
        F.coalesce(after["event_ind"] == 1, F.lit(False)).cast("int").alias("risky"),
    )


def route_risk(geo: DataFrame) -> DataFrame:
    """Trips between places, the drivers that made them, and how many ended in a risky event.

    A trip joins two consecutive observations of a driver in different places. Observations are put
    in order within each driver's day, so that a driver with much of the feed is spread over many
    tasks; the last observation of a day is then joined to the first of the driver's next one.
    Copies of an observation need no removal: they follow each other in the same place.
    """
    seen = geo.dropna(subset=["driverid", *PLACE]).select(
        "driverid",
        F.to_date("event_time").alias("day"),
        F.struct("event_time", "event_seq", *(F.trim(name).alias(name) for name in PLACE), "event_ind").alias("now"),
    )
    in_day = Window.partitionBy("driverid", "day").orderBy("now.event_time", "now.event_seq")
    within = seen.withColumn("before", F.lag("now").over(in_day))
    days = seen.groupBy("driverid", "day").agg(F.min("now").alias("now"), F.max("now").alias("last"))
    across = days.withColumn("before", F.lag("last").over(Window.partitionBy("driverid").orderBy("day")))
    trips = _trips(within, F.col("before"), F.col("now")).unionByName(_trips(across, F.col("before"), F.col("now")))
    route = [f"{end}_{name}" for end in ("from", "to") for name in PLACE]
    per_driver = trips.groupBy(*route, "driverid").agg(F.count(F.lit(1)).alias("trips"), F.sum("risky").alias("risky"))
    return (
        per_driver.groupBy(*route)
        .agg(
            F.sum("trips").alias("trips"),
            F.count(F.lit(1)).alias("drivers"),
            F.sum("risky").alias("risky_trips"),
        )
        .withColumn("risk_percentage", ratio(F.col("risky_trips") * 100, F.col("trips")))
    )
