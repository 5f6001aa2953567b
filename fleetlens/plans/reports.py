"""The ten fleet reports.

Conventions shared by the reports: ``trucks`` and ``driver_risk`` arrive with one row per driver
(see ``fleetlens.sources.tables``); ``driver_mpg`` is ``fleetlens.plans.summaries.driver_mpg``;
keys match as exact text and NULL never matches. Reports over the telematics feed aggregate the
feed to its report grain before joining anything to it, which is exact because every dimension
joined afterwards has one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.bands import (
    DRIVER_RISK_GROUP_DEFAULT,
    DRIVER_RISK_GROUPS,
    MODEL_RISK_CATEGORIES,
    MODEL_RISK_DEFAULT,
    band_above,
    band_at_least,
)
from fleetlens.functions.numeric import round_half_up
from fleetlens.operators.feed_counts import count_of, is_counted, mean_speed, observations
from fleetlens.operators.topk import top_k
from fleetlens.plans.summaries import risky_rows

# Risky event labels counted separately in the event mix report.
RISKY_LABELS = (
    ("overspeed", "overspeed_count"),
    ("lane departure", "lane_departure_count"),
    ("unsafe following distance", "unsafe_following_count"),
    ("unsafe tail distance", "unsafe_tail_count"),
)


def _share(part: str, whole: str):
    return F.col(part) * F.lit(100.0) / F.col(whole)


def driver_ranking(driver_risk: DataFrame, driver_mpg: DataFrame, trucks: DataFrame, k: int = 20) -> DataFrame:
    """Drivers with the fewest reported risky events, then the best fuel economy.

    Ranks with gaps after ties (1, 1, 3) on (events, MPG) among the kept rows. The rank depends
    only on rows ahead in the order, so limiting before ranking is exact and the window sees at
    most ``k`` rows.
    """
    candidates = (
        driver_risk.select("driverid", "risky_event_count")
        .join(driver_mpg.select("driverid", "avg_mpg"), "driverid")
        .join(trucks.select("driverid", "model"), "driverid")
    )
    kept = top_k(
        candidates,
        k,
        F.col("risky_event_count").asc_nulls_first(),
        F.col("avg_mpg").desc_nulls_last(),
        F.col("driverid").asc(),
    )
    rank_order = Window.orderBy(F.col("risky_event_count").asc_nulls_first(), F.col("avg_mpg").desc_nulls_last())
    return kept.select(
        "driverid",
        "model",
        "risky_event_count",
        "avg_mpg",
        F.rank().over(rank_order).cast("int").alias("performance_rank"),
    ).orderBy("performance_rank", F.col("driverid").asc())


def model_performance(
    trucks: DataFrame, driver_risk: DataFrame, driver_mpg: DataFrame, model_risk: DataFrame
) -> DataFrame:
    """Per truck model: drivers, mean reported events, mean MPG, the model's reported risk."""
    joined = (
        trucks.select("driverid", "model")
        .join(driver_risk.select("driverid", "risky_event_count"), "driverid", "left")
        .join(driver_mpg.select("driverid", "avg_mpg"), "driverid", "left")
    )
    per_model = joined.groupBy("model").agg(
        F.count_distinct("driverid").alias("driver_count"),
        F.avg("risky_event_count").alias("avg_risk_events"),
        F.avg("avg_mpg").alias("avg_fuel_efficiency"),
    )
    reported = model_risk.select("model", F.col("risky_event_count").alias("total_model_risk"))
    return (
        per_model.join(reported, "model", "left")
        .select(
            "model",
            "driver_count",
            "avg_risk_events",
            "avg_fuel_efficiency",
            "total_model_risk",
            band_above(F.col("avg_risk_events"), MODEL_RISK_CATEGORIES, MODEL_RISK_DEFAULT).alias("risk_category"),
        )
        .orderBy(F.col("avg_risk_events").desc_nulls_last(), F.col("model").asc_nulls_first())
    )


def geo_hotspots(geo: DataFrame, city_risk: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (city, state) pairs with most risky observations, with the city's reported risk."""
    per_place = (
        observations(geo)
        .groupBy("city", "state")
        .agg(
            F.sum("observations").alias("total_events"),
            count_of("event_ind").alias("risky_events"),
            mean_speed().alias("avg_velocity"),
            count_of("idling_ind").alias("idling_events"),
        )
        .filter(F.col("risky_events") > 0)
    )
    kept = top_k(
        per_place,
        k,
        F.col("risky_events").desc(),
        F.col("city").asc_nulls_first(),
        F.col("state").asc_nulls_first(),
    )
    reported = city_risk.select("city", F.col("risky_event_count").alias("city_total_risk"))
    return (
        kept.join(reported, "city", "left")
        .select(
            "city",
            "state",
            "total_events",
            "risky_events",
            round_half_up(_share("risky_events", "total_events"), 2).alias("risk_percentage"),
            "avg_velocity",
            "idling_events",
            "city_total_risk",
        )
        .orderBy(F.col("risky_events").desc(), F.col("city").asc_nulls_first(), F.col("state").asc_nulls_first())
    )


def driver_event_mix(geo: DataFrame, trucks: DataFrame, driver_risk: DataFrame, k: int = 20) -> DataFrame:
    """Per driver, counts of each risky label beside the reported count; top ``k`` by total."""
    per_driver = (
        risky_rows(observations(geo))
        .filter(F.col("driverid").isNotNull())
        .groupBy("driverid")
        .agg(
            *[
                F.sum(F.when(F.col("event") == F.lit(label), F.col("observations")).otherwise(0)).alias(name)
                for label, name in RISKY_LABELS
            ],
            F.sum("observations").alias("total_risky_events"),
        )
    )
    joined = per_driver.join(trucks.select("driverid", "model"), "driverid").join(
        driver_risk.select("driverid", F.col("risky_event_count").alias("reported_risk_count")), "driverid"
    )
    kept = top_k(joined, k, F.col("total_risky_events").desc(), F.col("driverid").asc())
    return kept.select(
        "driverid",
        "model",
        *[name for _, name in RISKY_LABELS],
        "total_risky_events",
        "reported_risk_count",
    ).orderBy(F.col("total_risky_events").desc(), F.col("driverid").asc())


def mpg_by_risk_group(driver_risk: DataFrame, driver_mpg: DataFrame, sample: bool = False) -> DataFrame:
    """Fuel economy statistics of drivers grouped by reported risk (population spread by default)."""
    spread = F.stddev_samp if sample else F.stddev_pop
    members = driver_risk.select("driverid", "risky_event_count").join(
        driver_mpg.select("driverid", "avg_mpg"), "driverid"
    )
    grouped = members.groupBy(
        band_at_least(F.col("risky_event_count"), DRIVER_RISK_GROUPS, DRIVER_RISK_GROUP_DEFAULT).alias("risk_group")
    ).agg(
        F.count(F.lit(1)).alias("driver_count"),
        round_half_up(F.avg("avg_mpg"), 2).alias("avg_mpg"),
        round_half_up(F.min("avg_mpg"), 2).alias("min_mpg"),
        round_half_up(F.max("avg_mpg"), 2).alias("max_mpg"),
        round_half_up(spread("avg_mpg"), 2).alias("stddev_mpg"),
    )
    return grouped.orderBy(F.col("avg_mpg").desc_nulls_last(), F.col("risk_group"))


def velocity_by_event(geo: DataFrame, exact: bool = False, accuracy: int = 10000) -> DataFrame:
    """Speed profile of each risky event label with median and 95th percentile.

    ``exact=False`` uses the mergeable approximate quantile sketch (rank error 1/accuracy) on the feed,
    and the speed at the quantile's place on a table of speed counts; ``exact=True`` interpolates
    linearly between order statistics. The exact aggregate keeps a count per distinct velocity, so its
    buffer is bounded by the speed range, not the row count.
    """
    levels = (0.5, 0.95)
    rows = risky_rows(observations(geo))
    n = F.when(F.col("velocity").isNotNull(), F.col("observations"))
    if exact:
        q = F.percentile(F.col("velocity"), F.array(*map(F.lit, levels)), F.col("observations"))
    elif is_counted(geo):
        # One row per label and speed, so a label's rows are few.
        label = Window.partitionBy("event")
        up_to = F.sum(n).over(label.orderBy(F.col("velocity").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0))
        rows = rows.withColumns({"up_to": up_to, "known": F.sum(n).over(label)})
        q = F.array(*[F.min(F.when(F.col("up_to") >= F.ceil(F.lit(level) * F.col("known")), F.col("velocity"))) for level in levels])
    else:
        q = F.percentile_approx(F.col("velocity"), F.array(*map(F.lit, levels)), accuracy)
    grouped = rows.groupBy("event").agg(
        F.sum("observations").alias("event_count"),
        F.try_divide(F.sum(F.col("velocity") * n), F.sum(n)).alias("_avg"),
        F.min("velocity").alias("min_velocity"),
        F.max("velocity").alias("max_velocity"),
        q.alias("_q"),
    )
    return grouped.select(
        "event",
        "event_count",
        round_half_up(F.col("_avg"), 2).alias("avg_velocity"),
        "min_velocity",
        "max_velocity",
        F.col("_q")[0].alias("median_velocity"),
        F.col("_q")[1].alias("p95_velocity"),
    ).orderBy(F.col("avg_velocity").desc_nulls_last(), F.col("event").asc_nulls_first())


def idling_report(
    geo: DataFrame, trucks: DataFrame, driver_risk: DataFrame, min_idle: int = 5, k: int = 20
) -> DataFrame:
    """Driver and city pairs with more than ``min_idle`` idling observations; top ``k``."""
    per_pair = (
        observations(geo)
        .filter(F.col("driverid").isNotNull())
        .groupBy("driverid", "city")
        .agg(
            F.sum("observations").alias("total_observations"),
            count_of("idling_ind").alias("idling_count"),
        )
        .filter(F.col("idling_count") > min_idle)
    )
    joined = per_pair.join(trucks.select("driverid", "model"), "driverid").join(
        driver_risk.select("driverid", "risky_event_count"), "driverid"
    )
    order = (F.col("idling_count").desc(), F.col("driverid").asc(), F.col("city").asc_nulls_first())
    kept = top_k(joined, k, *order)
    return kept.select(
        "driverid",
        "model",
        "city",
        "total_observations",
        "idling_count",
        round_half_up(_share("idling_count", "total_observations"), 2).alias("idling_percentage"),
        "risky_event_count",
    ).orderBy(*order)


def state_summary(geo: DataFrame) -> DataFrame:
    """Per state: distinct drivers and cities, observations, risky share and mean speed."""
    grouped = observations(geo).groupBy("state").agg(
        F.count_distinct("driverid").alias("unique_drivers"),
        F.count_distinct("city").alias("unique_cities"),
        F.sum("observations").alias("total_events"),
        count_of("event_ind").alias("risky_events"),
        mean_speed().alias("_avg"),
    )
    return grouped.select(
        "state",
        "unique_drivers",
        "unique_cities",
        "total_events",
        "risky_events",
        round_half_up(_share("risky_events", "total_events"), 2).alias("risk_percentage"),
        round_half_up(F.col("_avg"), 2).alias("avg_velocity"),
    ).orderBy(F.col("risky_events").desc_nulls_last(), F.col("state").asc_nulls_first())


def driver_model_mismatch(
    trucks: DataFrame, driver_risk: DataFrame, model_risk: DataFrame, driver_mpg: DataFrame, k: int = 20
) -> DataFrame:
    """Drivers whose own or whose model's reported risk is high, with a recommendation."""
    joined = (
        trucks.select("driverid", "model")
        .join(driver_risk.select("driverid", F.col("risky_event_count").alias("driver_risk")), "driverid")
        .join(model_risk.select("model", F.col("risky_event_count").alias("model_risk")), "model")
        .join(driver_mpg.select("driverid", "avg_mpg"), "driverid")
    )
    driver_high = F.col("driver_risk") > 6
    model_high = F.col("model_risk") > 50
    scored = joined.select(
        "driverid",
        "model",
        "driver_risk",
        "model_risk",
        (F.col("driver_risk") + F.col("model_risk")).alias("combined_risk"),
        "avg_mpg",
        F.when(driver_high & model_high, F.lit("CRITICAL - Reassign Vehicle"))
        .when(driver_high | model_high, F.lit("HIGH - Monitor Closely"))
        .otherwise(F.lit("ACCEPTABLE"))
        .alias("recommendation"),
    )
    order = (F.col("combined_risk").desc_nulls_last(), F.col("driverid").asc(), F.col("avg_mpg").asc_nulls_first())
    return top_k(scored, k, *order)


def fleet_overview(trucks: DataFrame, driver_risk: DataFrame, driver_mpg: DataFrame, geo: DataFrame) -> DataFrame:
    """Five headline figures as ``metric, value`` rows; each table is aggregated in one pass."""

    def metric(df: DataFrame, name: str, value) -> DataFrame:
        return df.agg(value.cast("double").alias("value")).select(F.lit(name).alias("metric"), "value")

    geo_totals = observations(geo).agg(
        F.coalesce(F.sum("observations"), F.lit(0)).cast("double").alias("n"),
        count_of("event_ind").cast("double").alias("r"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("Total Geolocation Events").alias("metric"), F.col("n").alias("value")),
                F.struct(F.lit("Risky Geolocation Events").alias("metric"), F.col("r").alias("value")),
            )
        )
    )
    return (
        metric(trucks, "Total Drivers", F.count_distinct("driverid"))
        .unionByName(metric(driver_risk, "Total Risky Events", F.sum("risky_event_count")))
        .unionByName(metric(driver_mpg, "Average MPG", round_half_up(F.avg("avg_mpg"), 2)))
        .unionByName(geo_totals)
    )
