"""Fuel-efficiency anomaly detection.

Each driver's current-period MPG (``driver_mpg``) is compared with their own monthly history,
their truck model's history and the whole fleet's. Baseline statistics are rounded to four
decimals with halves to even before any later step uses them; the fleet baseline is not rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.bands import ALERT_LEVELS, ALERT_NORMAL, band_at_least
from fleetlens.functions.months import month_pairs
from fleetlens.functions.numeric import flag, ieee_ratio, round_half_even
from fleetlens.operators.aggregates import global_scalar

# Column order of the published fuel warnings export.
FUEL_WARNINGS_COLUMNS = (
    "driverid",
    "truckid",
    "model",
    "total_miles",
    "total_gas",
    "avg_mpg",
    "hist_mean",
    "hist_std",
    "hist_min",
    "hist_max",
    "hist_median",
    "hist_q1",
    "hist_q3",
    "model_mean",
    "model_std",
    "z_score_personal",
    "z_score_model",
    "z_score_fleet",
    "pct_dev_personal",
    "pct_dev_model",
    "upper_2sigma",
    "lower_2sigma",
    "upper_1_5sigma",
    "lower_1_5sigma",
    "iqr_lower",
    "iqr_upper",
    "outside_iqr",
    "alert_level",
    "direction",
    "alert_full",
    "needs_attention",
)


def mpg_history(long: DataFrame) -> DataFrame:
    """Every driver-month with ``mpg = miles / gas`` when gas > 0 and miles is known, else NULL.

    Unlike the trend series nothing is dropped, so a month with 0 miles and some gas has MPG 0.
    """
    usable = (F.col("gas") > 0) & F.col("miles").isNotNull()
    return long.withColumn(
        "mpg", F.when(usable, F.col("miles").cast("double") / F.col("gas").cast("double"))
    )


def mpg_profiles(trucks: DataFrame) -> DataFrame:
    """Each driver's usable monthly MPG values, summed up within the wide row.

    Rows that repeat a driver are copies and count once.
    """
    usable = [
        F.when((F.col(gas) > 0) & F.col(miles).isNotNull(), F.col(miles).cast("double") / F.col(gas).cast("double"))
        for _, miles, gas in month_pairs(trucks.columns)
    ]
    return profiles(trucks.select("driverid", "model", F.array(*usable).cast("array<double>").alias("mpgs")))


def profiles(monthly: DataFrame) -> DataFrame:
    """One row per driver with a ``profile`` of ``mpgs``: number, mean, squared deviations, extremes and quartiles.

    Everything, the driver's id too, is in one column, so that all that is built on it shares one
    exchange and with it one scan of the history. Quartiles interpolate linearly at position q*(n-1).
    """
    values = F.array_sort(F.array_compact("mpgs"))
    rows = monthly.select("driverid", "model", values.alias("mpgs")).withColumn("n", F.size("mpgs"))
    total = F.aggregate("mpgs", F.lit(0.0), lambda s, x: s + x)
    rows = rows.withColumn("mean", F.try_divide(total, F.col("n")))
    squares = F.aggregate("mpgs", F.lit(0.0), lambda s, x: s + (x - F.col("mean")) * (x - F.col("mean")))

    def quantile(q: float) -> Column:
        place = F.lit(q) * (F.col("n") - 1)
        below, above = F.floor(place), F.ceil(place)
        low, high = (F.get("mpgs", at.cast("int")) for at in (below, above))
        return F.when(below == above, low).otherwise((above - place) * low + (place - below) * high)

    profile = F.struct(
        "driverid",
        "model",
        "n",
        "mean",
        squares.alias("squares"),
        F.get("mpgs", F.lit(0)).alias("lowest"),
        F.get("mpgs", F.col("n") - 1).alias("highest"),
        *[quantile(q).alias(name) for name, q in (("median", 0.5), ("q1", 0.25), ("q3", 0.75))],
    )
    return rows.groupBy("driverid").agg(F.first(profile).alias("profile")).select("profile")


def _merged() -> tuple[Column, Column]:
    """Mean and sample spread of all values of a group of profiles."""
    n, mean = F.col("profile.n"), F.col("profile.mean")
    count = F.sum(n)
    whole_mean = F.try_divide(F.sum(n * mean), count)
    squares = F.sum(F.col("profile.squares") + n * mean * mean) - count * whole_mean * whole_mean
    # Equal values have no spread; sums would leave a rounding error.
    constant = F.min("profile.lowest") == F.max("profile.highest")
    squares = F.when(constant, F.lit(0.0)).otherwise(F.greatest(squares, F.lit(0.0)))
    return whole_mean, F.when(count > 1, F.sqrt(squares / (count - 1)))


def driver_baseline(history: DataFrame, fence: float = 1.5) -> DataFrame:
    """Each driver's historical MPG profile, rounded to 4dp, with interquartile fences."""
    of = {name: F.col(f"profile.{name}") for name in ("n", "mean", "squares", "lowest", "highest", "median", "q1", "q3")}
    spread = F.when(of["n"] > 1, F.when(of["lowest"] == of["highest"], 0.0).otherwise(F.sqrt(of["squares"] / (of["n"] - 1))))
    rounded = history.select(
        F.col("profile.driverid").alias("driverid"),
        round_half_even(of["mean"], 4).alias("hist_mean"),
        round_half_even(spread, 4).alias("hist_std"),
        round_half_even(of["lowest"], 4).alias("hist_min"),
        round_half_even(of["highest"], 4).alias("hist_max"),
        round_half_even(of["median"], 4).alias("hist_median"),
        round_half_even(of["q1"], 4).alias("hist_q1"),
        round_half_even(of["q3"], 4).alias("hist_q3"),
    )
    iqr = F.col("hist_q3") - F.col("hist_q1")
    return rounded.withColumns(
        {
            "hist_iqr": iqr,
            "iqr_lower": F.col("hist_q1") - F.lit(fence) * iqr,
            "iqr_upper": F.col("hist_q3") + F.lit(fence) * iqr,
        }
    )


def model_baseline(history: DataFrame) -> DataFrame:
    """Historical MPG mean and sample spread per non-NULL model over all its driver-months (4dp)."""
    mean, spread = _merged()
    return (
        history.filter(F.col("profile.model").isNotNull())
        .groupBy(F.col("profile.model").alias("model"))
        .agg(round_half_even(mean, 4).alias("model_mean"), round_half_even(spread, 4).alias("model_std"))
    )


def fleet_baseline(history: DataFrame) -> DataFrame:
    """Unrounded fleet-wide MPG mean and sample spread over all driver-months."""
    mean, spread = _merged()
    return history.agg(mean.alias("fleet_mean"), spread.alias("fleet_std"))


def fuel_deviation_full(driver_mpg: DataFrame, history: DataFrame, own: DataFrame | None = None) -> DataFrame:
    """Current rows with every baseline attached and the five deviation measures.

    ``history`` has the drivers' profiles. If ``driver_mpg`` covers a few drivers only, ``own`` may hold
    the profiles of just these, so that their filter reaches the scan.
    """
    fleet = global_scalar(fleet_baseline(history), F.struct("fleet_mean", "fleet_std"))
    fleet_mean, fleet_std = fleet["fleet_mean"], fleet["fleet_std"]
    personal = driver_baseline(history if own is None else own)
    current = driver_mpg.join(personal, "driverid", "left").join(model_baseline(history), "model", "left")
    gap_personal = F.col("avg_mpg") - F.col("hist_mean")
    gap_model = F.col("avg_mpg") - F.col("model_mean")
    return current.withColumns(
        {
            "z_score_personal": ieee_ratio(gap_personal, F.col("hist_std")),
            "z_score_model": ieee_ratio(gap_model, F.col("model_std")),
            "z_score_fleet": ieee_ratio(F.col("avg_mpg") - fleet_mean, fleet_std),
            "pct_dev_personal": ieee_ratio(gap_personal, F.col("hist_mean")) * F.lit(100.0),
            "pct_dev_model": ieee_ratio(gap_model, F.col("model_mean")) * F.lit(100.0),
        }
    )


def with_control_limits(deviation: DataFrame) -> DataFrame:
    """Add the 2- and 1.5-sigma limits and the strict interquartile fence test."""
    mean, std, mpg = F.col("hist_mean"), F.col("hist_std"), F.col("avg_mpg")
    return deviation.withColumns(
        {
            "upper_2sigma": mean + F.lit(2.0) * std,
            "lower_2sigma": mean - F.lit(2.0) * std,
            "upper_1_5sigma": mean + F.lit(1.5) * std,
            "lower_1_5sigma": mean - F.lit(1.5) * std,
            "outside_iqr": flag((mpg < F.col("iqr_lower")) | (mpg > F.col("iqr_upper"))),
        }
    )


def with_alerts(deviation: DataFrame) -> DataFrame:
    """Grade ``z_score_personal`` into an alert level and a direction (NULL z is NORMAL)."""
    z = F.col("z_score_personal")
    level = band_at_least(F.abs(z), ALERT_LEVELS, ALERT_NORMAL)
    direction = F.when(z < -1, F.lit("LOW")).when(z > 1, F.lit("HIGH")).otherwise(F.lit("NORMAL"))
    return (
        deviation.withColumns({"alert_level": level, "direction": direction})
        .withColumn("alert_full", F.concat_ws(" - ", F.col("direction"), F.col("alert_level")))
        .withColumn("needs_attention", F.col("alert_level") != F.lit(ALERT_NORMAL))
    )


def fuel_deviation(driver_mpg: DataFrame, history: DataFrame) -> DataFrame:
    """z-scores and percentage deviations of current MPG from personal, model and fleet history."""
    return fuel_deviation_full(driver_mpg, history).select(
        "driverid",
        "truckid",
        "model",
        "avg_mpg",
        "hist_mean",
        "hist_std",
        "model_mean",
        "model_std",
        "z_score_personal",
        "z_score_model",
        "z_score_fleet",
        "pct_dev_personal",
        "pct_dev_model",
    )


def control_limits(driver_mpg: DataFrame, history: DataFrame) -> DataFrame:
    """Per current row, the driver's control limits and the interquartile fence test."""
    return with_control_limits(fuel_deviation_full(driver_mpg, history)).select(
        "driverid",
        "truckid",
        "model",
        "avg_mpg",
        "upper_2sigma",
        "lower_2sigma",
        "upper_1_5sigma",
        "lower_1_5sigma",
        "iqr_lower",
        "iqr_upper",
        "outside_iqr",
    )


def fuel_alerts(driver_mpg: DataFrame, history: DataFrame) -> DataFrame:
    """Per current row, the alert level, direction and whether it needs attention."""
    return with_alerts(fuel_deviation_full(driver_mpg, history)).select(
        "driverid",
        "truckid",
        "model",
        "z_score_personal",
        "alert_level",
        "direction",
        "alert_full",
        "needs_attention",
    )


def fuel_warnings(driver_mpg: DataFrame, history: DataFrame, own: DataFrame | None = None) -> DataFrame:
    """The full fuel warnings table: 31 columns, one row per ``driver_mpg`` row."""
    full = with_alerts(with_control_limits(fuel_deviation_full(driver_mpg, history, own)))
    return full.select(*FUEL_WARNINGS_COLUMNS)


def fuel_alert_distribution(warnings: DataFrame) -> DataFrame:
    """Row counts per alert level and per direction, plus the total and those needing attention.

    The warnings are reduced once to counts per (level, direction, attention); the four views
    are taken from that small frame, whose exchange Spark reuses across the union branches.
    """
    cells = warnings.groupBy("alert_level", "direction", "needs_attention").agg(F.count(F.lit(1)).alias("n"))
    by_level = cells.groupBy(F.col("alert_level").alias("label")).agg(F.sum("n").alias("driver_count"))
    by_direction = cells.groupBy(F.col("direction").alias("label")).agg(F.sum("n").alias("driver_count"))
    totals = cells.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(F.col("needs_attention"), F.col("n"))), F.lit(0)).alias("attention"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("total").alias("label"), F.col("total").alias("driver_count")),
                F.struct(F.lit("needs_attention").alias("label"), F.col("attention").alias("driver_count")),
            )
        )
    )
    return (
        by_level.select(F.lit("alert_level").alias("grouping"), "label", "driver_count")
        .unionByName(by_direction.select(F.lit("direction").alias("grouping"), "label", "driver_count"))
        .unionByName(totals.select(F.lit("all").alias("grouping"), "label", "driver_count"))
        .withColumn("driver_count", F.col("driver_count").cast("long"))
    )


def flagged_drivers(warnings: DataFrame) -> DataFrame:
    """Current rows needing attention, most negative personal z-score first."""
    return (
        warnings.filter(F.col("needs_attention"))
        .select(
            "driverid",
            "truckid",
            "model",
            "avg_mpg",
            "hist_mean",
            "z_score_personal",
            "pct_dev_personal",
            "alert_level",
            "direction",
            "alert_full",
        )
        .orderBy(
            F.col("z_score_personal").asc_nulls_last(),
            F.col("driverid").asc_nulls_first(),
            F.col("truckid").asc_nulls_first(),
            F.col("model").asc_nulls_first(),
        )
    )


def baseline_summary(baseline: DataFrame) -> DataFrame:
    """Drivers with a baseline and the fleet means of their historical mean and spread."""
    return baseline.agg(
        F.count(F.lit(1)).alias("driver_count"),
        F.avg("hist_mean").alias("avg_hist_mean"),
        F.avg("hist_std").alias("avg_hist_std"),
    )
