"""Each job's rows equal those stated by its DuckDB expected-result SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from fleetlens import jobs
from fleetlens.plans import (
    composite_sql,
    exposure_sql,
    fuel_sql,
    reports_sql,
    review_sql,
    risk_sql,
    summaries_sql,
    timeseries_sql,
)
from fleetlens.sources import sources_sql
from fleetlens.streaming import feed_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import tables

CASES = {
    "driver_risk_counts": (jobs.driver_risk_counts, summaries_sql.DRIVER_RISK_COUNTS_SQL),
    "model_risk_counts": (jobs.model_risk_counts, summaries_sql.MODEL_RISK_COUNTS_SQL),
    "city_risk_counts": (jobs.city_risk_counts, summaries_sql.CITY_RISK_COUNTS_SQL),
    "event_type_risk_counts": (jobs.event_type_risk_counts, summaries_sql.EVENT_TYPE_RISK_COUNTS_SQL),
    "driver_mpg": (jobs.driver_mpg, summaries_sql.DRIVER_MPG_SQL),
    "truck_mpg": (jobs.truck_mpg, summaries_sql.TRUCK_MPG_SQL),
    "fleet_mpg_by_model": (jobs.fleet_mpg_by_model, summaries_sql.FLEET_MPG_BY_MODEL_SQL),
    "risk_count_check": (jobs.risk_count_check, summaries_sql.RISK_COUNT_CHECK_SQL),
    "model_risk_count_check": (jobs.model_risk_count_check, summaries_sql.MODEL_RISK_COUNT_CHECK_SQL),
    "city_risk_count_check": (jobs.city_risk_count_check, summaries_sql.CITY_RISK_COUNT_CHECK_SQL),
    "event_type_count_check": (jobs.event_type_count_check, summaries_sql.EVENT_TYPE_COUNT_CHECK_SQL),
    "driver_ranking": (jobs.driver_ranking, reports_sql.DRIVER_RANKING_SQL),
    "geo_hotspots": (jobs.geo_hotspots, reports_sql.GEO_HOTSPOTS_SQL),
    "driver_event_mix": (jobs.driver_event_mix, reports_sql.DRIVER_EVENT_MIX_SQL),
    "mpg_by_risk_group": (jobs.mpg_by_risk_group, reports_sql.MPG_BY_RISK_GROUP_SQL),
    "velocity_by_event_exact": (jobs.velocity_by_event_exact, reports_sql.VELOCITY_BY_EVENT_EXACT_SQL),
    "idling_report": (jobs.idling_report, reports_sql.IDLING_REPORT_SQL),
    "state_summary": (jobs.state_summary, reports_sql.STATE_SUMMARY_SQL),
    "fleet_overview": (jobs.fleet_overview, reports_sql.FLEET_OVERVIEW_SQL),
    "unpivot_months": (jobs.unpivot_months, timeseries_sql.UNPIVOT_MONTHS_SQL),
    "monthly_series": (jobs.monthly_series, timeseries_sql.MONTHLY_SERIES_SQL),
    "monthly_report": (jobs.monthly_report, timeseries_sql.MONTHLY_REPORT_SQL),
    "yearly_report": (jobs.yearly_report, timeseries_sql.YEARLY_REPORT_SQL),
    "best_worst_months": (jobs.best_worst_months, timeseries_sql.BEST_WORST_MONTHS_SQL),
    "fleet_monthly": (jobs.fleet_monthly, timeseries_sql.FLEET_MONTHLY_SQL),
    "yearly_trends": (jobs.yearly_trends, timeseries_sql.YEARLY_TRENDS_SQL),
    "seasonal_patterns": (jobs.seasonal_patterns, timeseries_sql.SEASONAL_PATTERNS_SQL),
    "lag_features": (jobs.lag_features, timeseries_sql.LAG_FEATURES_SQL),
    "time_split": (jobs.time_split, timeseries_sql.TIME_SPLIT_SQL),
    "time_series_prep": (jobs.time_series_prep, timeseries_sql.TIME_SERIES_PREP_SQL),
    "mpg_history": (jobs.mpg_history, fuel_sql.MPG_HISTORY_SQL),
    "driver_baseline": (jobs.driver_baseline, fuel_sql.DRIVER_BASELINE_SQL),
    "model_baseline": (jobs.model_baseline, fuel_sql.MODEL_BASELINE_SQL),
    "fleet_baseline": (jobs.fleet_baseline, fuel_sql.FLEET_BASELINE_SQL),
    "fuel_deviation": (jobs.fuel_deviation, fuel_sql.FUEL_DEVIATION_SQL),
    "control_limits": (jobs.control_limits, fuel_sql.CONTROL_LIMITS_SQL),
    "fuel_alerts": (jobs.fuel_alerts, fuel_sql.FUEL_ALERTS_SQL),
    "fuel_warnings": (jobs.fuel_warnings, fuel_sql.FUEL_WARNINGS_SQL),
    "fuel_alert_distribution": (jobs.fuel_alert_distribution, fuel_sql.FUEL_ALERT_DISTRIBUTION_SQL),
    "flagged_drivers": (jobs.flagged_drivers, fuel_sql.FLAGGED_DRIVERS_SQL),
    "baseline_summary": (jobs.baseline_summary, fuel_sql.BASELINE_SUMMARY_SQL),
    "primary_city": (jobs.primary_city, risk_sql.PRIMARY_CITY_SQL),
    "last_location": (jobs.last_location, risk_sql.LAST_LOCATION_SQL),
    "driver_profile": (jobs.driver_profile, risk_sql.DRIVER_PROFILE_SQL),
    "risk_components": (jobs.risk_components, risk_sql.RISK_COMPONENTS_SQL),
    "risk_factor": (jobs.risk_factor, risk_sql.RISK_FACTOR_SQL),
    "comprehensive_risk": (jobs.comprehensive_risk, risk_sql.COMPREHENSIVE_RISK_SQL),
    "model_penalties": (jobs.model_penalties, risk_sql.MODEL_PENALTIES_SQL),
    "top_drivers_by_events": (jobs.top_drivers_by_events, risk_sql.TOP_DRIVERS_BY_EVENTS_SQL),
    "top_drivers_by_fuel_penalty": (jobs.top_drivers_by_fuel_penalty, risk_sql.TOP_DRIVERS_BY_FUEL_PENALTY_SQL),
    "top_drivers_by_risk_factor": (jobs.top_drivers_by_risk_factor, risk_sql.TOP_DRIVERS_BY_RISK_FACTOR_SQL),
    "largest_fuel_deviation": (jobs.largest_fuel_deviation, risk_sql.LARGEST_FUEL_DEVIATION_SQL),
    "risk_level_distribution": (jobs.risk_level_distribution, risk_sql.RISK_LEVEL_DISTRIBUTION_SQL),
    "risk_summary": (jobs.risk_summary, risk_sql.RISK_SUMMARY_SQL),
    "risk_watchlist": (jobs.risk_watchlist, risk_sql.RISK_WATCHLIST_SQL),
    "dual_concern_watchlist": (jobs.dual_concern_watchlist, risk_sql.DUAL_CONCERN_WATCHLIST_SQL),
    "explain_driver": (jobs.explain_driver, risk_sql.EXPLAIN_DRIVER_SQL),
    "behavior_score": (jobs.behavior_score, composite_sql.BEHAVIOR_SCORE_SQL),
    "efficiency_score": (jobs.efficiency_score, composite_sql.EFFICIENCY_SCORE_SQL),
    "geo_risk_score": (jobs.geo_risk_score, composite_sql.GEO_RISK_SCORE_SQL),
    "vehicle_risk_score": (jobs.vehicle_risk_score, composite_sql.VEHICLE_RISK_SCORE_SQL),
    "composite_risk": (jobs.composite_risk, composite_sql.COMPOSITE_RISK_SQL),
    "composite_extremes": (jobs.composite_extremes, composite_sql.COMPOSITE_EXTREMES_SQL),
    "composite_distribution": (jobs.composite_distribution, composite_sql.COMPOSITE_DISTRIBUTION_SQL),
    "composite_stats": (jobs.composite_stats, composite_sql.COMPOSITE_STATS_SQL),
    "risk_score_comparison": (jobs.risk_score_comparison, composite_sql.RISK_SCORE_COMPARISON_SQL),
    "table_row_counts": (jobs.table_row_counts, sources_sql.TABLE_ROW_COUNTS_SQL),
    "geolocation_preview": (jobs.geolocation_preview, sources_sql.GEOLOCATION_PREVIEW_SQL),
    "geolocation_profile": (jobs.geolocation_profile, sources_sql.GEOLOCATION_PROFILE_SQL),
    "read_fuel_log": (jobs.read_fuel_log, sources_sql.READ_FUEL_LOG_SQL),
    "geolocation_stream_ingest": (jobs.geolocation_stream_ingest, feed_sql.GEOLOCATION_STREAM_INGEST_SQL),
    "streaming_driver_risk": (jobs.streaming_driver_risk, feed_sql.STREAMING_DRIVER_RISK_SQL),
    "streaming_last_location": (jobs.streaming_last_location, feed_sql.STREAMING_LAST_LOCATION_SQL),
    "driver_mpg_declared": (jobs.driver_mpg_declared, summaries_sql.DRIVER_MPG_DECLARED_SQL),
    "exposure_adjusted_risk": (jobs.exposure_adjusted_risk, exposure_sql.EXPOSURE_ADJUSTED_RISK_SQL),
    "route_risk": (jobs.route_risk, exposure_sql.ROUTE_RISK_SQL),
    "monthly_driver_review": (jobs.monthly_driver_review, review_sql.MONTHLY_DRIVER_REVIEW_SQL),
    "fuel_history_update": (jobs.fuel_history_update, timeseries_sql.FUEL_HISTORY_UPDATE_SQL),
    "repair_feed_keys": (jobs.repair_feed_keys, sources_sql.REPAIR_FEED_KEYS_SQL),
    "streaming_quarantine": (jobs.streaming_quarantine, feed_sql.GEOLOCATION_QUARANTINE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    base = tables(folder)
    df = job(spark, base)
    columns, expected = duckdb_rows(base, sql)
    assert df.columns == columns, f"{name}: columns {df.columns} != {columns}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, f"{name} on {folder}")
