"""Summary tables derived from the raw feeds.

Risk counts come from the telematics feed: a risky observation is a row with ``event_ind = 1``
(NULL is not risky) and repeated rows count each time. Mileage summaries come from the current
fuel file: every row counts, whatever its date says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import flag, ratio


def risky_rows(geo: DataFrame) -> DataFrame:
    """Observations flagged risky."""
    return geo.filter(F.col("event_ind") == 1)


def driver_risk_counts(geo: DataFrame) -> DataFrame:
    """Risky observations per ``driverid`` (NULL driverid is a group of its own)."""
    return risky_rows(geo).groupBy("driverid").agg(F.count(F.lit(1)).alias("risky_event_count"))


def city_risk_counts(geo: DataFrame) -> DataFrame:
    """Risky observations per city name, across states."""
    return risky_rows(geo).groupBy("city").agg(F.count(F.lit(1)).alias("risky_event_count"))


def event_type_risk_counts(geo: DataFrame) -> DataFrame:
    """Risky observations per event label, exact text."""
    return risky_rows(geo).groupBy("event").agg(F.count(F.lit(1)).alias("risky_event_count"))


def model_risk_counts(geo: DataFrame, trucks: DataFrame) -> DataFrame:
    """Risky observations per truck model through each driver's trucks row.

    The feed is reduced to one count per driver before the join, so the join moves one row per
    driver instead of one per observation; the result is the same because ``trucks`` has one
    row per driver.
    """
    per_driver = (
        risky_rows(geo)
        .filter(F.col("driverid").isNotNull())
        .groupBy("driverid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_driver.join(trucks.select("driverid", "model"), "driverid")
        .groupBy("model")
        .agg(F.sum("n").alias("risky_event_count"))
    )


def driver_mpg(fuel_log: DataFrame) -> DataFrame:
    """Current-period totals and miles per gallon per ``(driverid, truckid, model)``.

    Sums ignore NULLs and keep negative values; ``avg_mpg`` is NULL when the gas total is 0 or
    NULL.
    """
    return (
        fuel_log.groupBy("driverid", "truckid", "model")
        .agg(
            F.sum(F.col("Miles").cast("long")).alias("total_miles"),
            F.sum(F.col("Gas").cast("long")).alias("total_gas"),
        )
        .withColumn("avg_mpg", ratio(F.col("total_miles"), F.col("total_gas")))
    )


def driver_mpg_declared(fuel_log: DataFrame) -> DataFrame:
    """Current-period miles per gallon per driver over all their trucks and models: ratio of the sums."""
    return fuel_log.groupBy("driverid").agg(
        ratio(F.sum(F.col("Miles").cast("long")), F.sum(F.col("Gas").cast("long"))).alias("avg_mpg")
    )


def truck_mpg(fuel_log: DataFrame) -> DataFrame:
    """Current-period miles per gallon per truck: ratio of the miles and gas sums."""
    return fuel_log.groupBy("truckid").agg(
        ratio(F.sum(F.col("Miles").cast("long")), F.sum(F.col("Gas").cast("long"))).alias("avg_mpg")
    )


def count_check(reported: DataFrame, computed: DataFrame, key: str) -> DataFrame:
    """Reported counts beside counts computed from the feed, one row per non-NULL ``key``.

    ``reported`` and ``computed`` have ``key`` and ``risky_event_count`` with at most one row
    per key. ``computed_count`` is 0 for a key with no risky observation; ``difference`` is
    computed minus reported (NULL without a reported count); ``matches`` is true only when a
    reported count exists and equals the computed one.
    """
    left = reported.filter(F.col(key).isNotNull()).select(key, F.col("risky_event_count").alias("reported_count"))
    right = computed.filter(F.col(key).isNotNull()).select(key, F.col("risky_event_count").alias("computed_count"))
    joined = left.join(right, key, "full_outer")
    computed_count = F.coalesce(F.col("computed_count"), F.lit(0).cast("long"))
    return joined.select(
        key,
        "reported_count",
        computed_count.alias("computed_count"),
        (computed_count - F.col("reported_count").cast("long")).alias("difference"),
        flag(F.col("reported_count").cast("long") == computed_count).alias("matches"),
    )


def risk_count_check(driver_risk: DataFrame, geo: DataFrame) -> DataFrame:
    """Reported risky-event counts beside those counted from the feed, per driver."""
    return count_check(driver_risk, driver_risk_counts(geo), "driverid")


def model_risk_count_check(model_risk: DataFrame, geo: DataFrame, trucks: DataFrame) -> DataFrame:
    """Reported risky-event counts per model beside those counted through the trucks rows."""
    return count_check(model_risk, model_risk_counts(geo, trucks), "model")


def city_risk_count_check(city_risk: DataFrame, geo: DataFrame) -> DataFrame:
    """Reported risky-event counts per city name beside those counted from the feed."""
    return count_check(city_risk, city_risk_counts(geo), "city")


def event_type_count_check(event_type_counts: DataFrame, geo: DataFrame) -> DataFrame:
    """Reported counts per risky label beside those counted from the feed."""
    return count_check(event_type_counts, event_type_risk_counts(geo), "event")


def fleet_mpg_by_model(fuel_log: DataFrame) -> DataFrame:
    """Current-period drivers, miles, gas and miles per gallon per truck model.

    Every fuel row counts; ``model`` is exact text and NULL is a group of its own. ``avg_mpg`` is
    the ratio of the sums, NULL when the gas total is 0 or NULL.
    """
    return (
        fuel_log.groupBy("model")
        .agg(
            F.count_distinct("driverid").alias("drivers"),
            F.sum(F.col("Miles").cast("long")).alias("total_miles"),
            F.sum(F.col("Gas").cast("long")).alias("total_gas"),
        )
        .withColumn("avg_mpg", ratio(F.col("total_miles"), F.col("total_gas")))
    )
