"""Runnable jobs: each takes a SparkSession and a table folder and returns a DataFrame.

A table folder holds the fleet tables as ``<table>.parquet``. Jobs that write (exports, saved
tables, landed copies, stream state) put their output under the session's output root, in a
fresh folder per run (see ``fleetlens.sources.locations``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.aggregates import materialize
from fleetlens.operators.feed_counts import feed_and_speed_counts
from fleetlens.plans import composite, exposure, forecast, fuel, reports, review, risk, runs, summaries, timeseries
from fleetlens.sources import catalog, files, inspect, locations, repair
from fleetlens.sources.schemas import FLEET_TABLES
from fleetlens.sources.tables import FleetTables, read_table, table_path
from fleetlens.streaming import feed

#: Where the printed reports register their input folder, apart from the landed tables.
REPORT_DATABASE = "fleet_report_inputs"


def _t(spark: SparkSession, base: str) -> FleetTables:
    return FleetTables(spark, base)


def _driver_mpg(t: FleetTables) -> DataFrame:
    return summaries.driver_mpg(t.fuel_log)


def _history(t: FleetTables) -> DataFrame:
    return fuel.mpg_profiles(t.table("trucks"))


def _warnings(t: FleetTables) -> DataFrame:
    return fuel.fuel_warnings(_driver_mpg(t), _history(t))


def _scored(t: FleetTables) -> DataFrame:
    return risk.scored_profile(t.driver_risk, _warnings(t), t.model_risk, t.city_risk, t.geolocation)


def _series(t: FleetTables) -> DataFrame:
    return timeseries.monthly_series(timeseries.unpivot_months(t.trucks))


def _monthly(t: FleetTables) -> DataFrame:
    return timeseries.fleet_monthly(_series(t))


def _composite(t: FleetTables) -> DataFrame:
    return composite.composite_risk(t.driver_risk, _driver_mpg(t), t.geolocation, t.trucks, t.model_risk)


def _run_dir(spark: SparkSession, label: str) -> str:
    return locations.new_run_dir(locations.output_root(spark), label)


# Summary tables


def driver_risk_counts(spark: SparkSession, base: str) -> DataFrame:
    """Risky observations per driver, counted from the event feed."""
    return summaries.driver_risk_counts(_t(spark, base).geolocation)


def model_risk_counts(spark: SparkSession, base: str) -> DataFrame:
    """Risky observations per truck model, through each driver's trucks row."""
    t = _t(spark, base)
    return summaries.model_risk_counts(t.geolocation, t.trucks)


def city_risk_counts(spark: SparkSession, base: str) -> DataFrame:
    """Risky observations per city name."""
    return summaries.city_risk_counts(_t(spark, base).geolocation)


def event_type_risk_counts(spark: SparkSession, base: str) -> DataFrame:
    """Risky observations per event label."""
    return summaries.event_type_risk_counts(_t(spark, base).geolocation)


def driver_mpg(spark: SparkSession, base: str) -> DataFrame:
    """Current-period miles, gas and MPG per driver, truck and model."""
    return _driver_mpg(_t(spark, base))


def driver_mpg_declared(spark: SparkSession, base: str) -> DataFrame:
    """Current-period miles per gallon per driver, in two columns."""
    return summaries.driver_mpg_declared(_t(spark, base).fuel_log)


def truck_mpg(spark: SparkSession, base: str) -> DataFrame:
    """Current-period MPG per truck."""
    return summaries.truck_mpg(_t(spark, base).fuel_log)


def fleet_mpg_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Current-period miles, gas and MPG per truck model."""
    return summaries.fleet_mpg_by_model(_t(spark, base).fuel_log)


def risk_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Reported against computed risky-event counts per driver."""
    t = _t(spark, base)
    return summaries.risk_count_check(t.driver_risk, t.geolocation)


def model_risk_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Reported against computed risky-event counts per truck model."""
    t = _t(spark, base)
    return summaries.model_risk_count_check(t.model_risk, t.geolocation, t.trucks)


def city_risk_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Reported against computed risky-event counts per city name."""
    t = _t(spark, base)
    return summaries.city_risk_count_check(t.city_risk, t.geolocation)


def event_type_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Reported against computed counts per risky event label."""
    t = _t(spark, base)
    return summaries.event_type_count_check(t.event_type_counts, t.geolocation)


# Fleet reports


def driver_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Top twenty drivers by fewest reported risky events, then best MPG."""
    t = _t(spark, base)
    return reports.driver_ranking(t.driver_risk, _driver_mpg(t), t.trucks)


def model_performance(spark: SparkSession, base: str) -> DataFrame:
    """Per model: drivers, mean reported events and MPG, reported model risk and category."""
    t = _t(spark, base)
    return reports.model_performance(t.trucks, t.driver_risk, _driver_mpg(t), t.model_risk)


def geo_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """The twenty city and state pairs with most risky observations."""
    t = _t(spark, base)
    return reports.geo_hotspots(t.geolocation, t.city_risk)


def driver_event_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per driver, risky observations by label beside the reported count; top twenty."""
    t = _t(spark, base)
    return reports.driver_event_mix(t.geolocation, t.trucks, t.driver_risk)


def mpg_by_risk_group(spark: SparkSession, base: str) -> DataFrame:
    """MPG statistics by reported risk group."""
    t = _t(spark, base)
    return reports.mpg_by_risk_group(t.driver_risk, _driver_mpg(t))


def velocity_by_event(spark: SparkSession, base: str) -> DataFrame:
    """Speed profile per risky label with approximate quantiles."""
    return reports.velocity_by_event(_t(spark, base).geolocation)


def velocity_by_event_exact(spark: SparkSession, base: str) -> DataFrame:
    """Speed profile per risky label with exact interpolated quantiles."""
    return reports.velocity_by_event(_t(spark, base).geolocation, exact=True)


def idling_report(spark: SparkSession, base: str) -> DataFrame:
    """Driver and city pairs with more than five idling observations; top twenty."""
    t = _t(spark, base)
    return reports.idling_report(t.geolocation, t.trucks, t.driver_risk)


def state_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per state: drivers, cities, observations, risky share and mean speed."""
    return reports.state_summary(_t(spark, base).geolocation)


def driver_model_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Drivers whose own or model risk is high, with a recommendation; top twenty."""
    t = _t(spark, base)
    return reports.driver_model_mismatch(t.trucks, t.driver_risk, t.model_risk, _driver_mpg(t))


def fleet_overview(spark: SparkSession, base: str) -> DataFrame:
    """Five headline fleet figures."""
    t = _t(spark, base)
    return reports.fleet_overview(t.trucks, t.driver_risk, _driver_mpg(t), t.geolocation)


def fleet_reports(spark: SparkSession, base: str) -> DataFrame:
    """Print the ten reports read through the catalog.

    The table folder is registered in place, without a copy, in a database of its own.
    """
    catalog.register_locations(spark, REPORT_DATABASE, {name: table_path(base, name) for name in FLEET_TABLES})
    r = runs.registered_tables(spark, REPORT_DATABASE)
    counts, speeds = feed_and_speed_counts(r["geolocation"])
    frames = runs.fleet_report_frames(
        r["trucks"], counts, speeds, r["fuel_log"], r["driver_risk"], r["model_risk"], r["city_risk"]
    )
    return runs.print_reports(spark, frames)


# Monthly time series


def unpivot_months(spark: SparkSession, base: str) -> DataFrame:
    """One row per driver and month of the wide history."""
    return timeseries.unpivot_months(_t(spark, base).trucks)


def monthly_series(spark: SparkSession, base: str) -> DataFrame:
    """Driver-months with miles and gas, with MPG and calendar parts."""
    return _series(_t(spark, base))


def monthly_report(spark: SparkSession, base: str) -> DataFrame:
    """Per month: distinct drivers, totals and MPG figures (2dp)."""
    return timeseries.monthly_report(_series(_t(spark, base)))


def yearly_report(spark: SparkSession, base: str) -> DataFrame:
    """Per year: distinct drivers, mean driver-month MPG and totals."""
    return timeseries.yearly_report(_series(_t(spark, base)))


def best_worst_months(spark: SparkSession, base: str) -> DataFrame:
    """Five best and five worst months by mean driver MPG."""
    return timeseries.best_worst_months(_series(_t(spark, base)))


def fleet_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Unrounded fleet aggregates per month."""
    return _monthly(_t(spark, base))


def yearly_trends(spark: SparkSession, base: str) -> DataFrame:
    """Per year: mean monthly fleet MPG and totals."""
    return timeseries.yearly_trends(_monthly(_t(spark, base)))


def seasonal_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Per quarter across years: mean monthly fleet MPG and miles."""
    return timeseries.seasonal_patterns(_monthly(_t(spark, base)))


def time_series_prep(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild table trucks_time_series; print its row count and the trend reports taken from it."""
    saved, checks = runs.time_series_prep(spark, _t(spark, base).trucks, _run_dir(spark, "tables"))
    print(f"trucks_time_series: {checks['row_count']} rows")
    runs.print_reports(spark, {name: checks[name] for name in ("monthly_report", "yearly_report", "best_worst_months")})
    return saved


def fuel_history_update(spark: SparkSession, base: str) -> DataFrame:
    """Add the current fuel sheets to table fuel_history; unusable ones go to fuel_sheet_quarantine."""
    t = _t(spark, base)
    root = _run_dir(spark, "tables")
    catalog.publish_table(spark, t.fuel_log.where(~timeseries.usable_sheet()), "fuel_sheet_quarantine", root)
    updated = timeseries.fuel_history_update(t.trucks, _series(t), t.fuel_log)
    return catalog.publish_table(spark, updated, "fuel_history", root)


def monthly_driver_review(spark: SparkSession, base: str) -> DataFrame:
    """Observations, risky events, mileage and MPG per driver and month, with monthly changes."""
    t = _t(spark, base)
    return review.monthly_driver_review(t.trucks, _series(t), t.geolocation)


# Forecasting


def risky_event_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's expected risky events in the coming month; print the model's test metrics."""
    expected, metrics = review.risky_event_forecast(monthly_driver_review(spark, base))
    print("test " + " ".join(f"{name}={value}" for name, value in metrics.first().asDict().items()))
    return expected


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Monthly fleet rows with MPG lags and last month's totals."""
    return forecast.lag_features(_monthly(_t(spark, base)))


def time_split(spark: SparkSession, base: str) -> DataFrame:
    """Train and test labels of the feature months."""
    return forecast.time_split(lag_features(spark, base)).select("year_month", "split")


def _forecast_run(spark: SparkSession, base: str) -> dict:
    return runs.forecast_from_trucks(_t(spark, base).trucks)


def fit_mpg_model(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients, intercept and training fit of the fleet MPG model."""
    return forecast.model_terms(spark, _forecast_run(spark, base)["fitted"])


def predict_mpg(spark: SparkSession, base: str) -> DataFrame:
    """Test-month predictions from actual lags."""
    return _forecast_run(spark, base)["predictions"]


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Test RMSE, R squared and MAE."""
    return _forecast_run(spark, base)["metrics"]


def forecast_mpg(spark: SparkSession, base: str) -> DataFrame:
    """Six-month recursive forecast of fleet MPG."""
    return _forecast_run(spark, base)["forecast"]


def forecast_insights(spark: SparkSession, base: str) -> DataFrame:
    """Yearly trend, fit quality and forecast direction."""
    run = _forecast_run(spark, base)
    return forecast.forecast_insights(run["trends"], run["metrics"], run["forecast"])


def fuel_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The catalog forecast run with its saved tables and CSV exports."""
    root = _run_dir(spark, "fuel_forecast")
    projection, run = runs.fuel_forecast(spark, _t(spark, base).trucks, f"{root}/tables", f"{root}/exports")
    metrics = run["metric_values"]
    print(f"test rmse={metrics['rmse']} r2={metrics['r2']} mae={metrics['mae']}")
    return projection


# Fuel anomaly detection


def mpg_history(spark: SparkSession, base: str) -> DataFrame:
    """MPG of every driver-month, keeping months without a usable ratio."""
    return fuel.mpg_history(timeseries.unpivot_months(_t(spark, base).trucks))


def driver_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's historical MPG profile."""
    return fuel.driver_baseline(_history(_t(spark, base)))


def model_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Historical MPG mean and spread per model."""
    return fuel.model_baseline(_history(_t(spark, base)))


def fleet_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Fleet-wide historical MPG mean and spread."""
    return fuel.fleet_baseline(_history(_t(spark, base)))


def fuel_deviation(spark: SparkSession, base: str) -> DataFrame:
    """Deviation of current MPG from personal, model and fleet history."""
    t = _t(spark, base)
    return fuel.fuel_deviation(_driver_mpg(t), _history(t))


def control_limits(spark: SparkSession, base: str) -> DataFrame:
    """Control limits and interquartile fence test per current row."""
    t = _t(spark, base)
    return fuel.control_limits(_driver_mpg(t), _history(t))


def fuel_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert level and direction per current row."""
    t = _t(spark, base)
    return fuel.fuel_alerts(_driver_mpg(t), _history(t))


def fuel_warnings(spark: SparkSession, base: str) -> DataFrame:
    """The 31-column fuel warnings, also exported as CSV."""
    warnings = materialize(_warnings(_t(spark, base)))
    runs.export_fuel_warnings(warnings, _run_dir(spark, "fuel_warnings"))
    return warnings


def fuel_alert_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per alert level and direction, total and needing attention."""
    return fuel.fuel_alert_distribution(_warnings(_t(spark, base)))


def flagged_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Current rows needing attention, most negative z first."""
    return fuel.flagged_drivers(_warnings(_t(spark, base)))


def baseline_summary(spark: SparkSession, base: str) -> DataFrame:
    """Number of driver baselines and their mean historical mean and spread."""
    return fuel.baseline_summary(fuel.driver_baseline(_history(_t(spark, base))))


# Risk factor


def primary_city(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's most frequent city."""
    return risk.primary_city(_t(spark, base).geolocation)


def last_location(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's last known position, column by column."""
    return risk.last_location(_t(spark, base).geolocation)


def driver_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile rows before scoring."""
    t = _t(spark, base)
    return risk.driver_profile(t.driver_risk, _warnings(t), t.model_risk, t.city_risk, t.geolocation)


def risk_components(spark: SparkSession, base: str) -> DataFrame:
    """The three risk-factor components per profile row."""
    return risk.risk_components(_scored(_t(spark, base)))


def risk_factor(spark: SparkSession, base: str) -> DataFrame:
    """Raw component sum, clipped and rounded risk factor, and level per profile row."""
    return risk.risk_factor(_scored(_t(spark, base)))


def comprehensive_risk(spark: SparkSession, base: str) -> DataFrame:
    """The 24-column risk factor table, also exported as CSV."""
    table = materialize(risk.comprehensive_risk(_scored(_t(spark, base))))
    runs.export_comprehensive_risk(table, _run_dir(spark, "comprehensive_risk"))
    return table


def model_penalties(spark: SparkSession, base: str) -> DataFrame:
    """Reported events and model penalty per truck model, highest penalty first."""
    return risk.model_penalties(_scored(_t(spark, base)))


def top_drivers_by_events(spark: SparkSession, base: str) -> DataFrame:
    """The five profile rows with most reported risky events."""
    return risk.top_drivers_by_events(_scored(_t(spark, base)))


def top_drivers_by_fuel_penalty(spark: SparkSession, base: str) -> DataFrame:
    """The five profile rows with the largest fuel penalty."""
    return risk.top_drivers_by_fuel_penalty(_scored(_t(spark, base)))


def top_drivers_by_risk_factor(spark: SparkSession, base: str) -> DataFrame:
    """The five profile rows with the highest risk factor."""
    return risk.top_drivers_by_risk_factor(_scored(_t(spark, base)))


def largest_fuel_deviation(spark: SparkSession, base: str) -> DataFrame:
    """The profile row whose current MPG deviates most from its history."""
    return risk.largest_fuel_deviation(_scored(_t(spark, base)))


def risk_level_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows and share of rows per risk level."""
    return risk.risk_level_distribution(_scored(_t(spark, base)))


def risk_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of the risk factor run."""
    return risk.risk_summary(_scored(_t(spark, base)))


def risk_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """High-risk profile rows, highest factor first."""
    return risk.risk_watchlist(_scored(_t(spark, base)))


def dual_concern_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Profile rows both high risk and under a fuel alert."""
    return risk.dual_concern_watchlist(_scored(_t(spark, base)))


def explain_driver(spark: SparkSession, base: str) -> DataFrame:
    """Driver A7's risk-factor components, raw sum and factor.

    Only the scales need all drivers. The rest is built for this one, so that the filter reaches the scans.
    """
    t, driver = _t(spark, base), "A7"
    own = F.col("driverid") == driver
    mpg = _driver_mpg(t)
    warnings = fuel.fuel_warnings(mpg.where(own), _history(t), fuel.mpg_profiles(t.table("trucks").where(own)))
    profile = risk.driver_profile(t.driver_risk.where(own), warnings, t.model_risk, t.city_risk, t.geolocation)
    scales = risk.risk_scales(t.driver_risk, mpg, t.model_risk)
    return risk.explain_driver(risk.with_risk_factor(profile, *scales), driver)


# Places and hours


def exposure_adjusted_risk(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's risky events against the fleet's at the same places and hours."""
    return exposure.exposure_adjusted_risk(_t(spark, base).geolocation)


def route_risk(spark: SparkSession, base: str) -> DataFrame:
    """Trips between cities and how often they end in a risky event."""
    return exposure.route_risk(_t(spark, base).geolocation)


# Composite score


def behavior_score(spark: SparkSession, base: str) -> DataFrame:
    """Reported risky events scaled 0-100 per driver."""
    return composite.behavior_score(_t(spark, base).driver_risk)


def efficiency_score(spark: SparkSession, base: str) -> DataFrame:
    """Current MPG scored 0 (best) to 100 (worst)."""
    return composite.efficiency_score(_driver_mpg(_t(spark, base)))


def geo_risk_score(spark: SparkSession, base: str) -> DataFrame:
    """Risky observations, cities and a 0-100 location score per driver."""
    return composite.geo_risk_score(_t(spark, base).geolocation)


def vehicle_risk_score(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's model scored 0-100 by its reported risk."""
    t = _t(spark, base)
    return composite.vehicle_risk_score(t.trucks, t.model_risk)


def composite_risk(spark: SparkSession, base: str) -> DataFrame:
    """Composite scores, saved as table driver_risk_scores and exported as CSV."""
    root = _run_dir(spark, "composite_risk")
    return runs.save_composite_risk(spark, _composite(_t(spark, base)), f"{root}/tables", f"{root}/export")


def composite_extremes(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest and ten lowest composite scores."""
    return composite.composite_extremes(_composite(_t(spark, base)))


def composite_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Composite-score rows per risk category."""
    return composite.composite_distribution(_composite(_t(spark, base)))


def composite_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, extremes and spread of the composite score."""
    return composite.composite_stats(_composite(_t(spark, base)))


def risk_score_comparison(spark: SparkSession, base: str) -> DataFrame:
    """1-to-10 risk factor beside the 0-to-100 composite score per reported driver."""
    t = _t(spark, base)
    return composite.risk_score_comparison(t.driver_risk, risk.comprehensive_risk(_scored(t)), _composite(t))


# Sources, sinks and load checks


def read_fuel_log(spark: SparkSession, base: str) -> DataFrame:
    """The fuel file with its day-first dates typed."""
    return files.read_fuel_log(_t(spark, base).fuel_log)


def repair_feed_keys(spark: SparkSession, base: str) -> DataFrame:
    """The feed with repaired keys; rows without a known driver go to table feed_key_quarantine."""
    t = _t(spark, base)
    listed = {
        "driverid": t.table("trucks").select("driverid"),
        "truckid": t.table("trucks").select("truckid"),
        "event": t.event_type_counts.select("event"),
        "city": t.city_risk.select("city"),
    }
    repaired, strangers = repair.repair_feed_keys(t.geolocation, listed)
    catalog.publish_table(spark, strangers, "feed_key_quarantine", _run_dir(spark, "tables"))
    return repaired


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows stored in each of the seven fleet tables."""
    return inspect.table_row_counts({name: read_table(spark, base, name) for name in FLEET_TABLES})


def geolocation_preview(spark: SparkSession, base: str) -> DataFrame:
    """First three observations of the feed in sequence order."""
    return inspect.table_preview(_t(spark, base).geolocation, "event_seq", 3)


def geolocation_profile(spark: SparkSession, base: str) -> DataFrame:
    """Size, distinct drivers and trucks, and the labels of the feed."""
    return inspect.feed_profile(_t(spark, base).geolocation)


def land_fleet_files(spark: SparkSession, base: str) -> DataFrame:
    """Land the seven tables under a fresh folder of the output root and report them."""
    sources = {name: read_table(spark, base, name) for name in FLEET_TABLES}
    return catalog.land_tables(spark, sources, _run_dir(spark, "landed"), FLEET_TABLES)


def register_fleet_tables(spark: SparkSession, base: str) -> DataFrame:
    """Land the tables, then register them in database fleet_analytics."""
    sources = {name: read_table(spark, base, name) for name in FLEET_TABLES}
    root = _run_dir(spark, "landed")
    catalog.land_tables(spark, sources, root, FLEET_TABLES).collect()
    return catalog.register_tables(spark, "fleet_analytics", root, FLEET_TABLES)


def fleet_nightly_run(spark: SparkSession, base: str) -> DataFrame:
    """Landing, registration, reports, fuel warnings, both risk scores and the forecast."""
    root = _run_dir(spark, "nightly")
    sources = {name: read_table(spark, base, name) for name in FLEET_TABLES}
    return runs.nightly_run(spark, sources, f"{root}/landed", f"{root}/tables", f"{root}/exports")


# Streaming


def _stream_ingest(spark: SparkSession, base: str) -> feed.IngestResult:
    root = _run_dir(spark, "stream_ingest")
    ckpt = locations.new_run_dir(locations.checkpoint_root(spark), "stream_ingest")
    return feed.ingest(spark, feed.feed_source(spark, base), f"{root}/observations", f"{root}/quarantine", ckpt)


def geolocation_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the feed into a clean observations table and a quarantine table; return the former."""
    return _stream_ingest(spark, base).observations


def streaming_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Stream the feed as geolocation_stream_ingest does; return the observations it could not use."""
    return _stream_ingest(spark, base).quarantine


def streaming_driver_risk(spark: SparkSession, base: str) -> DataFrame:
    """Running risky-observation counts per driver from the streamed feed."""
    root = _run_dir(spark, "stream_driver_risk")
    ckpt = locations.new_run_dir(locations.checkpoint_root(spark), "stream_driver_risk")
    return feed.running_driver_risk(spark, feed.feed_source(spark, base), f"{root}/state", ckpt)


def streaming_last_location(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's last known position maintained from the streamed feed."""
    root = _run_dir(spark, "stream_last_location")
    ckpt = locations.new_run_dir(locations.checkpoint_root(spark), "stream_last_location")
    return feed.running_last_location(spark, feed.feed_source(spark, base), f"{root}/state", ckpt)

