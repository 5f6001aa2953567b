"""Monthly performance review of each driver, and a forecast of their risky events from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import ratio
from fleetlens.operators.aggregates import materialize
from fleetlens.plans.forecast import fit_linear_model, regression_metrics

RISKY_FEATURES = ("risky_lag1", "risky_lag2", "risky_lag3", "observations_lag1")


def monthly_driver_review(trucks: DataFrame, series: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per driver of ``trucks`` and month of the feed, with the change from the month before.

    Months without observations are there, too. ``series`` has the driver-months with miles and gas;
    the month before the feed's first is read along, since its fuel economy gives the first change.
    """
    month = F.date_format("event_time", "yyyy-MM").alias("year_month")
    counts = (
        geo.where("driverid is not null")
        .select("event_seq", "driverid", month, (F.col("event_ind") == 1).alias("risky"))
        .dropDuplicates(["event_seq"])
        .groupBy("driverid", "year_month")
        .agg(F.count(F.lit(1)).alias("observations"), F.count_if("risky").alias("risky_events"))
    )
    first = geo.select(F.trunc(F.min("event_time"), "month")).scalar()
    last = geo.select(F.trunc(F.max("event_time"), "month")).scalar()
    months = F.sequence(F.add_months(first, -1), last, F.expr("interval 1 month"))
    spine = trucks.select("driverid", F.explode(months).alias("start"))
    spine = spine.withColumn("year_month", F.date_format("start", "yyyy-MM"))
    rows = (
        spine.join(counts, ["driverid", "year_month"], "left")
        .join(series.select("driverid", "year_month", "miles", "gas", "mpg"), ["driverid", "year_month"], "left")
        .fillna(0, ["observations", "risky_events"])
    )
    in_order = Window.partitionBy("driverid").orderBy("year_month")
    reviewed = F.col("start") >= first
    before = F.lag(F.when(reviewed, F.col("risky_events"))).over(in_order)
    return (
        rows.withColumns(
            {
                "events_per_1000_miles": ratio(F.col("risky_events") * 1000, F.col("miles")),
                "mpg_change": F.col("mpg") - F.lag("mpg").over(in_order),
                "risky_events_change": F.col("risky_events") - before,
            }
        )
        .where(reviewed)
        .select(
            "driverid",
            "year_month",
            "observations",
            "risky_events",
            "miles",
            "gas",
            "mpg",
            "events_per_1000_miles",
            "mpg_change",
            "risky_events_change",
        )
    )


def risky_event_forecast(review: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each driver's expected risky events in the month after the review's last, and the test metrics.

    The model learns a month's risky events from the three months before it. The latest month is
    kept for the test. Without an earlier month that has three before it there is no forecast.
    """
    in_order = Window.partitionBy("driverid").orderBy("year_month")
    lags = {f"risky_lag{n}": F.lag("risky_events", n).over(in_order) for n in (1, 2, 3)}
    lags["observations_lag1"] = F.lag("observations").over(in_order)
    months = materialize(review.select("driverid", "year_month", "risky_events", "observations").withColumns(lags))
    latest = months.select(F.max("year_month")).scalar()
    examples = months.where("risky_lag3 is not null")
    fitted = fit_linear_model(examples.where(F.col("year_month") < latest), RISKY_FEATURES, "risky_events")

    predicted = fitted.prediction({name: F.col(name) for name in RISKY_FEATURES})
    tested = examples.where(F.col("year_month") == latest).withColumn("error", F.col("risky_events") - predicted)
    # The coming month's lags are the latest month's own figures and its first two lags.
    coming = {
        "risky_lag1": F.col("risky_events"),
        "risky_lag2": F.col("risky_lag1"),
        "risky_lag3": F.col("risky_lag2"),
        "observations_lag1": F.col("observations"),
    }
    next_month = F.date_format(F.add_months(F.to_date("year_month", "yyyy-MM"), 1), "yyyy-MM")
    forecast = months.where((F.col("year_month") == latest) & F.lit(fitted.intercept is not None)).select(
        "driverid", next_month.alias("year_month"), fitted.prediction(coming).alias("forecasted_risky_events")
    )
    return forecast, regression_metrics(tested, "risky_events")
