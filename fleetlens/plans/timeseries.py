"""Monthly time series of the wide mileage history and the trend reports built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import flag, ratio, round_half_up
from fleetlens.operators.topk import top_k
from fleetlens.operators.unpivot import unpivot_month_pairs
from fleetlens.sources.files import parse_day_first_date

SERIES_COLUMNS = (
    "driverid",
    "truckid",
    "model",
    "year_month",
    "miles",
    "gas",
    "mpg",
    "date",
    "year",
    "month",
    "quarter",
)


def unpivot_months(trucks: DataFrame) -> DataFrame:
    """One row per trucks row and month: ``driverid, truckid, model, year_month, miles, gas``."""
    return unpivot_month_pairs(trucks, ("driverid", "truckid", "model"))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``date`` (first of ``year_month``), ``year``, ``month`` and ``quarter``."""
    year = F.substring("year_month", 1, 4).cast("int")
    month = F.substring("year_month", 6, 2).cast("int")
    return df.withColumns(
        {
            "date": F.make_date(year, month, F.lit(1)),
            "year": year,
            "month": month,
            "quarter": ((month - 1) / 3).cast("int") + 1,
        }
    )


def monthly_series(long: DataFrame) -> DataFrame:
    """Driver-months with miles > 0 and gas > 0, with ``mpg`` and calendar parts."""
    kept = long.filter((F.col("miles") > 0) & (F.col("gas") > 0)).withColumn(
        "mpg", F.col("miles").cast("double") / F.col("gas").cast("double")
    )
    return with_calendar(kept).select(*SERIES_COLUMNS)


def usable_sheet() -> Column:
    """Whether a fuel sheet names a driver, a valid day and positive miles and gas."""
    dated = parse_day_first_date(F.col("Date")).isNotNull()
    return flag(F.col("driverid").isNotNull() & dated & (F.col("Miles") > 0) & (F.col("Gas") > 0))


def fuel_history_update(trucks: DataFrame, series: DataFrame, fuel_log: DataFrame) -> DataFrame:
    """The monthly history with the usable fuel sheets added to the months of their dates.

    ``trucks`` has one row per driver and gives the truck and model, also for months that only the
    sheets have. Repeated sheets count each time.
    """
    sheets = fuel_log.where(usable_sheet()).select(
        "driverid",
        F.date_format(parse_day_first_date(F.col("Date")), "yyyy-MM").alias("year_month"),
        F.col("Miles").alias("miles"),
        F.col("Gas").alias("gas"),
    )
    totals = (
        series.select("driverid", "year_month", "miles", "gas")
        .unionByName(sheets)
        .groupBy("driverid", "year_month")
        .agg(F.sum("miles").alias("miles"), F.sum("gas").alias("gas"))
        .withColumn("mpg", ratio(F.col("miles"), F.col("gas")))
    )
    named = totals.join(trucks.select("driverid", "truckid", "model"), "driverid", "left")
    return with_calendar(named).select(*SERIES_COLUMNS)


def monthly_report(series: DataFrame) -> DataFrame:
    """Per month: distinct active drivers, totals, fleet MPG and the spread of driver MPG (2dp)."""
    return (
        series.groupBy("year_month")
        .agg(
            F.count_distinct("driverid").alias("active_drivers"),
            F.sum(F.col("miles").cast("long")).alias("total_miles"),
            F.sum(F.col("gas").cast("long")).alias("total_gas"),
            F.avg("mpg").alias("_avg"),
            F.min("mpg").alias("_min"),
            F.max("mpg").alias("_max"),
        )
        .select(
            "year_month",
            "active_drivers",
            "total_miles",
            "total_gas",
            round_half_up(ratio(F.col("total_miles"), F.col("total_gas")), 2).alias("fleet_mpg"),
            round_half_up(F.col("_avg"), 2).alias("avg_driver_mpg"),
            round_half_up(F.col("_min"), 2).alias("min_mpg"),
            round_half_up(F.col("_max"), 2).alias("max_mpg"),
        )
        .orderBy("year_month")
    )


def yearly_report(series: DataFrame) -> DataFrame:
    """Per year: distinct drivers, mean driver-month MPG (2dp), total miles and gas."""
    return (
        series.groupBy("year")
        .agg(
            F.count_distinct("driverid").alias("drivers"),
            round_half_up(F.avg("mpg"), 2).alias("avg_mpg"),
            F.sum(F.col("miles").cast("long")).alias("total_miles"),
            F.sum(F.col("gas").cast("long")).alias("total_gas"),
        )
        .orderBy("year")
    )


def best_worst_months(series: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` months with the highest and the ``k`` with the lowest mean driver MPG (2dp)."""
    per_month = series.groupBy("year_month").agg(round_half_up(F.avg("mpg"), 2).alias("avg_mpg"))
    best = top_k(per_month, k, F.col("avg_mpg").desc_nulls_last(), F.col("year_month").asc()).select(
        F.lit("Best Months").alias("category"), "year_month", "avg_mpg"
    )
    worst = top_k(per_month, k, F.col("avg_mpg").asc_nulls_last(), F.col("year_month").asc()).select(
        F.lit("Worst Months").alias("category"), "year_month", "avg_mpg"
    )
    return best.unionByName(worst)


def fleet_monthly(series: DataFrame) -> DataFrame:
    """Unrounded fleet aggregates per month; ``active_drivers`` counts driver-month rows."""
    return (
        series.groupBy("year_month", "date", "year", "month", "quarter")
        .agg(
            F.sum(F.col("miles").cast("long")).alias("total_miles"),
            F.sum(F.col("gas").cast("long")).alias("total_gas"),
            F.avg("mpg").alias("avg_mpg"),
            F.count(F.lit(1)).alias("active_drivers"),
            F.stddev_samp("mpg").alias("mpg_stddev"),
        )
        .withColumn("fleet_mpg", ratio(F.col("total_miles"), F.col("total_gas")))
        .orderBy("date")
    )


def yearly_trends(monthly: DataFrame) -> DataFrame:
    """Per year: mean of monthly fleet MPG (each month weighs the same) and yearly totals."""
    return (
        monthly.groupBy("year")
        .agg(
            F.avg("fleet_mpg").alias("avg_yearly_mpg"),
            F.sum("total_miles").alias("total_yearly_miles"),
            F.sum("total_gas").alias("total_yearly_gas"),
        )
        .orderBy("year")
    )


def seasonal_patterns(monthly: DataFrame) -> DataFrame:
    """Per calendar quarter across years: mean monthly fleet MPG and mean monthly miles."""
    return (
        monthly.groupBy("quarter")
        .agg(
            F.avg("fleet_mpg").alias("avg_quarterly_mpg"),
            F.avg("total_miles").cast("double").alias("avg_quarterly_miles"),
        )
        .orderBy("quarter")
    )
