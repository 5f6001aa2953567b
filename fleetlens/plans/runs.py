"""End-to-end runs with their writes: exports, saved tables and the nightly sequence.

Each run takes explicit output locations. Exports are CSV with a header in the published column
order; saved tables are published through ``fleetlens.sources.catalog.publish_table``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.aggregates import materialize
from fleetlens.operators.feed_counts import feed_and_speed_counts
from fleetlens.plans import composite, forecast, fuel, reports, risk, summaries, timeseries
from fleetlens.sources.catalog import land_tables, publish_table, register_tables
from fleetlens.sources.files import read_csv_inferred, write_csv
from fleetlens.sources.schemas import FLEET_TABLES
from fleetlens.sources.tables import distinct_drivers


def export_fuel_warnings(warnings: DataFrame, path: str) -> None:
    """Write the 31-column fuel warnings export."""
    write_csv(warnings, path, fuel.FUEL_WARNINGS_COLUMNS)


def export_comprehensive_risk(scored: DataFrame, path: str) -> None:
    """Write the 24-column comprehensive risk export (from scored rows or the 24-column table)."""
    write_csv(scored, path, risk.COMPREHENSIVE_RISK_COLUMNS)


def save_composite_risk(spark: SparkSession, scores: DataFrame, table_root: str, export_path: str) -> DataFrame:
    """Save the composite scores as table ``driver_risk_scores`` and export them as CSV.

    The export is written from the saved table, so the scores are computed once.
    """
    saved = publish_table(spark, scores, "driver_risk_scores", table_root)
    write_csv(saved, export_path, composite.COMPOSITE_COLUMNS)
    return saved


def time_series_prep(spark: SparkSession, trucks: DataFrame, table_root: str) -> tuple[DataFrame, dict]:
    """Rebuild table ``trucks_time_series`` from the wide history and run the trend reports on it.

    Returns the saved table and a dict with its row count and the three trend reports, which are
    computed from the saved table rather than recomputed from the wide history.
    """
    series = timeseries.monthly_series(timeseries.unpivot_months(trucks))
    calendar = ["year", "month", "date", "quarter"]
    series = series.select(*[c for c in series.columns if c not in calendar], *calendar)
    saved = publish_table(spark, series, "trucks_time_series", table_root)
    checks = {
        "row_count": saved.count(),
        "monthly_report": timeseries.monthly_report(saved),
        "yearly_report": timeseries.yearly_report(saved),
        "best_worst_months": timeseries.best_worst_months(saved),
    }
    return saved, checks


def forecast_from_trucks(trucks: DataFrame, test_year: int = 2013, horizon: int = 6) -> dict:
    """Monthly series, features, split, model, test predictions, metrics, trends and forecast.

    The monthly frame has one row per month and is materialized once: it feeds the fit and
    every result.
    """
    monthly = materialize(timeseries.fleet_monthly(timeseries.monthly_series(timeseries.unpivot_months(trucks))))
    features = forecast.lag_features(monthly)
    split = forecast.time_split(features, test_year)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    fitted = forecast.fit_mpg_model(train)
    predictions = forecast.predict_mpg(fitted, test)
    metrics = forecast.regression_metrics(predictions)
    trends = timeseries.yearly_trends(monthly)
    projection = forecast.forecast_mpg(fitted, features, horizon)
    return {
        "monthly": monthly,
        "features": features,
        "fitted": fitted,
        "predictions": predictions,
        "metrics": metrics,
        "trends": trends,
        "forecast": projection,
    }


def fuel_forecast(spark: SparkSession, trucks: DataFrame, table_root: str, export_root: str) -> tuple[DataFrame, dict]:
    """The catalog forecast: save and export predictions, forecast and yearly trends.

    Returns the forecast rows and the run's parts, including test ``rmse``, ``r2`` and ``mae``.
    """
    run = forecast_from_trucks(trucks)
    predictions = run["predictions"].select("year_month", "fleet_mpg", "predicted_mpg", "total_miles", "total_gas")
    saved = {
        "fuel_predictions": publish_table(spark, predictions, "fuel_predictions", table_root),
        "fuel_forecast": publish_table(spark, run["forecast"], "fuel_forecast", table_root),
        "yearly_trends": publish_table(spark, run["trends"], "yearly_trends", table_root),
    }
    for name, table in saved.items():
        write_csv(table, f"{export_root.rstrip('/')}/{name}")
    run["metric_values"] = run["metrics"].first().asDict()
    return saved["fuel_forecast"], run


def fuel_forecast_standalone(spark: SparkSession, trucks_csv: str, export_root: str) -> tuple[DataFrame, dict]:
    """The forecast straight from a wide trucks CSV with inferred types; CSV results only.

    Month columns are found by name; the forecast starts after the latest month present.
    """
    trucks = distinct_drivers(read_csv_inferred(spark, trucks_csv))
    run = forecast_from_trucks(trucks)
    root = export_root.rstrip("/")
    predictions = run["predictions"].select("year_month", "fleet_mpg", "predicted_mpg", "total_miles", "total_gas")
    write_csv(predictions, f"{root}/predictions")
    write_csv(run["forecast"], f"{root}/forecast")
    write_csv(run["trends"], f"{root}/yearly_trends")
    run["metric_values"] = run["metrics"].first().asDict()
    return run["forecast"], run


def fleet_report_frames(
    trucks: DataFrame,
    counts: DataFrame,
    speeds: DataFrame,
    fuel_log: DataFrame,
    driver_risk: DataFrame,
    model_risk: DataFrame,
    city_risk: DataFrame,
) -> dict[str, DataFrame]:
    """The ten fleet reports by name.

    ``counts`` and ``speeds`` are the feed counted by ``feed_and_speed_counts``.
    """
    mpg = summaries.driver_mpg(fuel_log)
    return {
        "driver_ranking": reports.driver_ranking(driver_risk, mpg, trucks),
        "model_performance": reports.model_performance(trucks, driver_risk, mpg, model_risk),
        "geo_hotspots": reports.geo_hotspots(counts, city_risk),
        "driver_event_mix": reports.driver_event_mix(counts, trucks, driver_risk),
        "mpg_by_risk_group": reports.mpg_by_risk_group(driver_risk, mpg),
        "velocity_by_event": reports.velocity_by_event(speeds),
        "idling_report": reports.idling_report(counts, trucks, driver_risk),
        "state_summary": reports.state_summary(counts),
        "driver_model_mismatch": reports.driver_model_mismatch(trucks, driver_risk, model_risk, mpg),
        "fleet_overview": reports.fleet_overview(trucks, driver_risk, mpg, counts),
    }


def print_reports(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Print every row of each report (all are bounded: top-k or one row per model, state, month or label).

    Returns ``report, row_count`` per report.
    """
    counts = []
    for name, frame in frames.items():
        rows = frame.collect()
        print(f"== {name} ({len(rows)} rows)")
        print(" | ".join(frame.columns))
        for row in rows:
            print(" | ".join("NULL" if v is None else str(v) for v in row))
        counts.append((name, len(rows)))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def registered_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The registered fleet tables read through the catalog, copies removed where defined."""
    tables = {name: spark.table(f"{database}.{name}") for name in FLEET_TABLES}
    tables["trucks"] = distinct_drivers(tables["trucks"])
    tables["driver_risk"] = distinct_drivers(tables["driver_risk"])
    return tables


def nightly_run(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    landing_root: str,
    table_root: str,
    export_root: str,
    database: str = "fleet_analytics",
    names: Sequence[str] = FLEET_TABLES,
) -> DataFrame:
    """Land, register, report, warn, score twice and forecast, with all writes; one row per step."""
    steps = []
    landed = land_tables(spark, sources, landing_root, names)
    steps.append(("land_fleet_files", landed.count()))
    register_tables(spark, database, landing_root, names)
    steps.append(("register_fleet_tables", len(list(names))))
    t = registered_tables(spark, database)
    counts, speeds = feed_and_speed_counts(t["geolocation"])
    frames = fleet_report_frames(
        t["trucks"], counts, speeds, t["fuel_log"], t["driver_risk"], t["model_risk"], t["city_risk"]
    )
    printed = print_reports(spark, frames)
    steps.append(("fleet_reports", printed.count()))
    export = export_root.rstrip("/")
    mpg = summaries.driver_mpg(t["fuel_log"])
    warnings = materialize(fuel.fuel_warnings(mpg, fuel.mpg_profiles(t["trucks"])))
    export_fuel_warnings(warnings, f"{export}/fuel_warnings")
    steps.append(("fuel_warnings", warnings.count()))
    scored = materialize(
        risk.scored_profile(t["driver_risk"], warnings, t["model_risk"], t["city_risk"], counts)
    )
    export_comprehensive_risk(scored, f"{export}/comprehensive_risk")
    steps.append(("comprehensive_risk", scored.count()))
    scores = composite.composite_risk(t["driver_risk"], mpg, counts, t["trucks"], t["model_risk"])
    saved_scores = save_composite_risk(spark, scores, table_root, f"{export}/driver_risk_scores")
    steps.append(("composite_risk", saved_scores.count()))
    projection, _ = fuel_forecast(spark, t["trucks"], table_root, f"{export}/forecast")
    steps.append(("fuel_forecast", projection.count()))
    return spark.createDataFrame(steps, "step string, row_count bigint")
