"""Driver risk factor on a 1-to-10 scale.

A profile row joins each reported driver to their current fuel warnings (one row per fuel row,
or one row with NULL fuel columns), their model's and primary city's reported risk and their
last known location. Three components are summed and clipped:

* ``base_event_risk = 1 + risky_event_count / M * 7`` with ``M`` the largest reported count;
* ``fuel_penalty = min(|z_score_personal|, 2)``, 0 without a z-score;
* ``model_penalty = model_risky_events / N`` with ``N`` the largest model count on the profile
  rows, 0 when missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.bands import (
    ALERTING_LEVELS,
    RISK_FACTOR_DEFAULT,
    RISK_FACTOR_HIGH,
    RISK_FACTOR_LEVELS,
    band_at_least,
)
from fleetlens.functions.numeric import clip, flag, ratio, round_half_even
from fleetlens.operators.aggregates import global_scalar
from fleetlens.operators.feed_counts import observations
from fleetlens.operators.topk import top_k

PROFILE_COLUMNS = (
    "driverid",
    "risky_event_count",
    "model",
    "total_miles",
    "total_gas",
    "avg_mpg",
    "hist_mean",
    "z_score_personal",
    "pct_dev_personal",
    "alert_level",
    "needs_attention",
    "model_risky_events",
    "last_latitude",
    "last_longitude",
    "last_city",
    "last_state",
    "primary_city",
    "city_risky_events",
)

# Column order of the published comprehensive risk export.
COMPREHENSIVE_RISK_COLUMNS = (
    "driverid",
    "model",
    "total_miles",
    "total_gas",
    "avg_mpg",
    "hist_mean",
    "z_score_personal",
    "pct_dev_personal",
    "alert_level",
    "risky_event_count",
    "base_event_risk",
    "fuel_penalty",
    "model_penalty",
    "risk_factor",
    "risk_level",
    "high_risk_flag",
    "fuel_alert",
    "dual_concern",
    "primary_city",
    "last_state",
    "last_latitude",
    "last_longitude",
    "model_risky_events",
    "city_risky_events",
)


def driver_locations(geo: DataFrame) -> DataFrame:
    """Per non-NULL driver, in one pass over the feed: primary city and last known location.

    ``primary_city`` is the non-NULL city on most rows, ties to the smallest name; each
    ``last_*`` column is taken separately from the largest ``event_seq`` where it is not NULL.

    The feed is reduced in three steps, each keeping a fixed-size buffer per group so that a
    driver owning a large share of the feed is combined map-side before any shuffle:

    1. per ``(driverid, city, state)``: row count, latest sequence number, and latitude and
       longitude at their latest known sequence number (numeric buffers only, so this step over
       the raw feed runs as a code-generated hash aggregate);
    2. per ``(driverid, city)``: the same merged, plus the state at its latest sequence number;
    3. per driver: the most frequent city and each column's latest known value.

    Rows sharing an ``event_seq`` are copies, so the value at the largest sequence number is
    the same whichever copy a step saw.
    """
    per_place = (
        observations(geo)
        .filter(F.col("driverid").isNotNull())
        .groupBy("driverid", "city", "state")
        .agg(
            F.sum("observations").alias("n"),
            F.max("event_seq").alias("seq"),
            F.max_by("latitude", "latitude_seq").alias("lat"),
            F.max("latitude_seq").alias("lat_seq"),
            F.max_by("longitude", "longitude_seq").alias("lon"),
            F.max("longitude_seq").alias("lon_seq"),
        )
    )
    state_seq = F.when(F.col("state").isNotNull(), F.col("seq"))
    per_city = per_place.groupBy("driverid", "city").agg(
        F.sum("n").alias("n"),
        F.max("seq").alias("city_seq"),
        F.max_by("lat", F.col("lat_seq")).alias("lat"),
        F.max("lat_seq").alias("lat_seq"),
        F.max_by("lon", F.col("lon_seq")).alias("lon"),
        F.max("lon_seq").alias("lon_seq"),
        F.max_by("state", state_seq).alias("state"),
        F.max(state_seq).alias("state_seq"),
    )
    city_known = F.col("city").isNotNull()
    city_pick = F.when(city_known, F.struct((-F.col("n")).alias("n"), F.col("city").alias("c")))
    return per_city.groupBy("driverid").agg(
        F.min_by(F.col("city"), city_pick).alias("primary_city"),
        F.max_by("lat", F.col("lat_seq")).alias("last_latitude"),
        F.max_by("lon", F.col("lon_seq")).alias("last_longitude"),
        F.max_by("city", F.when(city_known, F.col("city_seq"))).alias("last_city"),
        F.max_by("state", F.col("state_seq")).alias("last_state"),
    )


def primary_city(geo: DataFrame) -> DataFrame:
    """Each driver's most frequent non-NULL city over all observations."""
    return driver_locations(geo).select("driverid", "primary_city")


def last_location(geo: DataFrame) -> DataFrame:
    """Each driver's latest non-NULL latitude, longitude, city and state, column by column."""
    return driver_locations(geo).select("driverid", "last_latitude", "last_longitude", "last_city", "last_state")


def driver_profile(
    driver_risk: DataFrame,
    warnings: DataFrame,
    model_risk: DataFrame,
    city_risk: DataFrame,
    geo: DataFrame,
) -> DataFrame:
    """One row per reported driver and each of their fuel warning rows, with location and context."""
    fuel = warnings.select(
        "driverid",
        "model",
        "total_miles",
        "total_gas",
        "avg_mpg",
        "hist_mean",
        "z_score_personal",
        "pct_dev_personal",
        "alert_level",
        "needs_attention",
    )
    models = model_risk.select("model", F.col("risky_event_count").cast("long").alias("model_risky_events"))
    cities = city_risk.select(
        F.col("city").alias("primary_city"), F.col("risky_event_count").cast("long").alias("_city_events")
    )
    profile = (
        driver_risk.select("driverid", "risky_event_count")
        .join(fuel, "driverid", "left")
        .join(models, "model", "left")
        .join(driver_locations(geo), "driverid", "left")
        .join(cities, "primary_city", "left")
        .withColumn("city_risky_events", F.coalesce(F.col("_city_events"), F.lit(0).cast("long")))
    )
    return profile.select(*PROFILE_COLUMNS)


def risk_scales(driver_risk: DataFrame, warnings: DataFrame, model_risk: DataFrame) -> tuple[Column, Column]:
    """The two maxima the components scale by, as scalar columns.

    ``M`` is the largest reported count: every reported driver has a profile row, so this equals
    the maximum over profile rows. ``N`` is the largest model count over models that appear on
    a reported driver's fuel rows.
    """
    max_events = global_scalar(driver_risk, F.max("risky_event_count"))
    on_profile = warnings.select("driverid", "model").join(driver_risk.select("driverid"), "driverid", "left_semi")
    max_model_events = global_scalar(
        model_risk.join(on_profile, "model", "left_semi"), F.max(F.col("risky_event_count").cast("long"))
    )
    return max_events, max_model_events


def with_risk_factor(profile: DataFrame, max_events: Column, max_model_events: Column) -> DataFrame:
    """Add the three components, the raw sum, the clipped 2dp factor, its level and the flags."""
    z = F.col("z_score_personal")
    scored = profile.withColumns(
        {
            "base_event_risk": F.lit(1.0) + ratio(F.col("risky_event_count"), max_events) * F.lit(7.0),
            "fuel_penalty": F.when(z.isNull(), F.lit(0.0)).otherwise(F.least(F.abs(z), F.lit(2.0))),
            "model_penalty": F.coalesce(ratio(F.col("model_risky_events"), max_model_events), F.lit(0.0)),
        }
    )
    scored = scored.withColumn(
        "risk_factor_raw", F.col("base_event_risk") + F.col("fuel_penalty") + F.col("model_penalty")
    ).withColumn("risk_factor", round_half_even(clip(F.col("risk_factor_raw"), 1.0, 10.0), 2))
    high = flag(F.col("risk_factor") >= F.lit(RISK_FACTOR_HIGH))
    fuel_alert = flag(F.col("alert_level").isin(*ALERTING_LEVELS))
    return scored.withColumns(
        {
            "risk_level": band_at_least(F.col("risk_factor"), RISK_FACTOR_LEVELS, RISK_FACTOR_DEFAULT),
            "high_risk_flag": high,
            "fuel_alert": fuel_alert,
            "dual_concern": high & fuel_alert,
        }
    )


def scored_profile(
    driver_risk: DataFrame,
    warnings: DataFrame,
    model_risk: DataFrame,
    city_risk: DataFrame,
    geo: DataFrame,
) -> DataFrame:
    """Profile rows with every risk column: the base of the risk factor queries."""
    profile = driver_profile(driver_risk, warnings, model_risk, city_risk, geo)
    return with_risk_factor(profile, *risk_scales(driver_risk, warnings, model_risk))


def risk_components(scored: DataFrame) -> DataFrame:
    """The three components per profile row."""
    return scored.select(
        "driverid",
        "risky_event_count",
        "z_score_personal",
        "model_risky_events",
        "base_event_risk",
        "fuel_penalty",
        "model_penalty",
    )


def risk_factor(scored: DataFrame) -> DataFrame:
    """Raw sum, clipped and rounded factor, and level per profile row."""
    return scored.select(
        "driverid",
        "base_event_risk",
        "fuel_penalty",
        "model_penalty",
        "risk_factor_raw",
        "risk_factor",
        "risk_level",
    )


def comprehensive_risk(scored: DataFrame) -> DataFrame:
    """The published 24-column risk table."""
    return scored.select(*COMPREHENSIVE_RISK_COLUMNS)


def model_penalties(scored: DataFrame) -> DataFrame:
    """Each model's reported events and penalty (constant per model), highest penalty first."""
    return (
        scored.filter(F.col("model").isNotNull())
        .groupBy("model")
        .agg(F.max("model_risky_events").alias("model_risky_events"), F.max("model_penalty").alias("model_penalty"))
        .orderBy(F.col("model_penalty").desc_nulls_last(), F.col("model").asc())
    )


def top_drivers_by_events(scored: DataFrame, k: int = 5) -> DataFrame:
    return top_k(
        scored, k, F.col("risky_event_count").desc_nulls_last(), F.col("driverid").asc()
    ).select("driverid", "risky_event_count", "base_event_risk")


def top_drivers_by_fuel_penalty(scored: DataFrame, k: int = 5) -> DataFrame:
    return top_k(
        scored,
        k,
        F.col("fuel_penalty").desc_nulls_last(),
        F.col("driverid").asc(),
        F.col("z_score_personal").asc_nulls_last(),
    ).select("driverid", "z_score_personal", "fuel_penalty")


def top_drivers_by_risk_factor(scored: DataFrame, k: int = 5) -> DataFrame:
    return top_k(
        scored,
        k,
        F.col("risk_factor").desc_nulls_last(),
        F.col("driverid").asc(),
        F.col("risk_factor_raw").desc_nulls_last(),
    ).select(
        "driverid",
        "risky_event_count",
        "base_event_risk",
        "fuel_penalty",
        "model_penalty",
        "risk_factor_raw",
        "risk_factor",
    )


def largest_fuel_deviation(scored: DataFrame) -> DataFrame:
    """The profile row with the largest |z_score_personal|; ties to the smallest driverid, then z."""
    known = scored.filter(F.col("z_score_personal").isNotNull())
    return top_k(
        known,
        1,
        F.abs(F.col("z_score_personal")).desc(),
        F.col("driverid").asc(),
        F.col("z_score_personal").asc(),
    ).select("driverid", "model", "avg_mpg", "hist_mean", "z_score_personal", "fuel_penalty")


def risk_level_distribution(scored: DataFrame) -> DataFrame:
    """Rows and share of rows per risk level (the window runs over at most three rows)."""
    counts = scored.groupBy("risk_level").agg(F.count(F.lit(1)).alias("driver_count"))
    total = F.sum("driver_count").over(Window.partitionBy(F.lit(0)))
    return counts.select("risk_level", "driver_count", (F.col("driver_count") * F.lit(100.0) / total).alias("percentage"))


def risk_summary(scored: DataFrame) -> DataFrame:
    """One-row summary of a risk factor run."""
    rf = F.col("risk_factor")
    return scored.agg(
        F.count(F.lit(1)).alias("total_drivers"),
        F.count_if(rf >= 7).alias("high_risk"),
        F.count_if((rf >= 5) & (rf < 7)).alias("medium_risk"),
        F.count_if(rf < 5).alias("low_risk"),
        F.count_if(F.col("fuel_alert")).alias("fuel_alerts"),
        F.count_if(~F.col("fuel_alert")).alias("no_fuel_alerts"),
        F.count_if(F.col("dual_concern")).alias("dual_concerns"),
        F.count_if(~F.col("dual_concern")).alias("no_dual_concerns"),
        F.avg(rf).alias("avg_risk_factor"),
        F.max(rf).alias("max_risk_factor"),
    )


def risk_watchlist(scored: DataFrame) -> DataFrame:
    """High-risk rows, highest factor first, with the facts behind each."""
    return (
        scored.filter(F.col("high_risk_flag"))
        .select(
            "driverid",
            "model",
            "risk_factor",
            "base_event_risk",
            "fuel_penalty",
            "model_penalty",
            "risky_event_count",
            "avg_mpg",
            "hist_mean",
            "pct_dev_personal",
            "alert_level",
            "fuel_alert",
            "dual_concern",
            "primary_city",
            "last_state",
        )
        .orderBy(F.col("risk_factor").desc_nulls_last(), F.col("driverid").asc())
    )


def dual_concern_watchlist(scored: DataFrame) -> DataFrame:
    """Rows that are both high risk and under a fuel alert."""
    return (
        scored.filter(F.col("dual_concern"))
        .select(
            "driverid",
            "model",
            "risk_factor",
            "risky_event_count",
            "avg_mpg",
            "hist_mean",
            "pct_dev_personal",
            "alert_level",
            "primary_city",
            "last_state",
            "total_miles",
        )
        .orderBy(F.col("risk_factor").desc_nulls_last(), F.col("driverid").asc())
    )


def explain_driver(scored: DataFrame, driverid: str = "A7") -> DataFrame:
    """One driver's components, raw sum and final factor (exact text match)."""
    return scored.filter(F.col("driverid") == F.lit(driverid)).select(
        "driverid",
        "risky_event_count",
        "base_event_risk",
        "fuel_penalty",
        "model_penalty",
        "risk_factor_raw",
        "risk_factor",
    )
