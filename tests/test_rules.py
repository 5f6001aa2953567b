"""Hand-worked cases for thresholds, rounding, NULL handling and ties, on small built frames."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import functions as F

from fleetlens.functions.numeric import ieee_ratio, int_part, ratio, round_half_even, round_half_up
from fleetlens.plans import forecast, fuel, reports, risk, summaries, timeseries
from fleetlens.plans.forecast import FEATURES, FittedModel
from fleetlens.sources.files import read_fuel_log


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_alert_levels_and_directions(spark):
    zs = [(0.99,), (1.0,), (1.5,), (2.0,), (-2.5,), (float("inf"),), (float("-inf"),), (None,), (-1.2,)]
    df = spark.createDataFrame(zs, "z_score_personal double")
    out = {r[0]: r[1:] for r in rows(fuel.with_alerts(df), "z_score_personal", "alert_level", "direction", "alert_full", "needs_attention")}
    assert out[0.99] == ("NORMAL", "NORMAL", "NORMAL - NORMAL", False)
    assert out[1.0] == ("MONITOR", "NORMAL", "NORMAL - MONITOR", True)
    assert out[1.5][0] == "WATCH"
    assert out[2.0][0] == "WARNING"
    assert out[-2.5] == ("CRITICAL", "LOW", "LOW - CRITICAL", True)
    assert out[float("inf")][:2] == ("CRITICAL", "HIGH")
    assert out[float("-inf")][:2] == ("CRITICAL", "LOW")
    assert out[None] == ("NORMAL", "NORMAL", "NORMAL - NORMAL", False)
    assert out[-1.2][:2] == ("MONITOR", "LOW")


def test_driver_baseline_quartiles_and_fences(spark):
    df = spark.createDataFrame([("A1", float(v)) for v in (1, 2, 3, 4)] + [("A2", None)], "driverid string, mpg double")
    monthly = df.groupBy("driverid").agg(F.collect_list("mpg").alias("mpgs")).withColumn("model", F.lit("m"))
    out = {r.driverid: r for r in fuel.driver_baseline(fuel.profiles(monthly)).collect()}
    a1 = out["A1"]
    assert (a1.hist_mean, a1.hist_std, a1.hist_q1, a1.hist_median, a1.hist_q3) == (2.5, 1.291, 1.75, 2.5, 3.25)
    assert (a1.iqr_lower, a1.iqr_upper) == (-0.5, 5.5)
    assert out["A2"].hist_mean is None and out["A2"].hist_std is None


def test_zero_denominators(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, 2.0)], "n double, d double")
    got = rows(df.select(ieee_ratio(F.col("n"), F.col("d")).alias("r"), ratio(F.col("n"), F.col("d")).alias("s")), "r", "s")
    assert got[0] == (math.inf, None)
    assert got[1] == (-math.inf, None)
    assert got[2] == (None, None)
    assert got[3] == (None, None)
    assert got[4] == (1.5, 1.5)


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1.005,), (1.015,), (2.5,), (-2.5,), (28.999999999999996,)], "x double")
    got = rows(
        df.select(
            round_half_up(F.col("x"), 2).alias("up"), round_half_even(F.col("x"), 2).alias("even"), int_part(F.col("x")).alias("i")
        ),
        "up",
        "even",
        "i",
    )
    assert got[0][0] == 1.01
    assert got[1][1] == 1.01
    assert [g[2] for g in got] == [1, 1, 2, -2, 28]


def test_risk_components_worked_examples(spark):
    profile = spark.createDataFrame(
        [("A1", 0, None, 80), ("A2", 6, 3.0, 10), ("A3", 12, -0.5, None), ("A4", None, float("-inf"), 80)],
        "driverid string, risky_event_count int, z_score_personal double, model_risky_events bigint",
    ).withColumn("alert_level", F.lit("NORMAL"))
    scored = risk.with_risk_factor(profile, F.lit(12), F.lit(80))
    out = {r.driverid: r for r in scored.collect()}
    assert [out[d].base_event_risk for d in ("A1", "A2", "A3")] == [1.0, 4.5, 8.0]
    assert out["A4"].base_event_risk is None and out["A4"].risk_factor is None
    assert out["A4"].risk_level == "LOW RISK" and out["A4"].high_risk_flag is False
    assert [out[d].fuel_penalty for d in ("A1", "A2", "A3", "A4")] == [0.0, 2.0, 0.5, 2.0]
    assert [out[d].model_penalty for d in ("A1", "A2", "A3")] == [1.0, 0.125, 0.0]


def test_risk_factor_clip_and_level(spark):
    # With M = 7 the base risk is 1 + count, so these counts give raw sums 11, 6.996 and 0.2.
    df = spark.createDataFrame([("A1", 10.0), ("A2", 5.996), ("A3", -0.8)], "driverid string, base double")
    profile = df.select(
        "driverid",
        F.col("base").alias("risky_event_count"),
        F.lit(None).cast("double").alias("z_score_personal"),
        F.lit(None).cast("bigint").alias("model_risky_events"),
        F.lit(None).cast("string").alias("alert_level"),
    )
    scored = risk.with_risk_factor(profile, F.lit(7.0), F.lit(1))
    out = {r.driverid: (r.risk_factor, r.risk_level) for r in scored.collect()}
    assert out["A1"] == (10.0, "HIGH RISK")
    assert out["A2"] == (7.0, "HIGH RISK")
    assert out["A3"] == (1.0, "LOW RISK")


def test_ranking_ties_leave_gaps(spark):
    dr = spark.createDataFrame([("A1", 0), ("A2", 0), ("A3", 1)], "driverid string, risky_event_count int")
    mpg = spark.createDataFrame([("A1", 5.0), ("A2", 5.0), ("A3", 6.0)], "driverid string, avg_mpg double")
    trucks = spark.createDataFrame([("A1", "m"), ("A2", "m"), ("A3", "m")], "driverid string, model string")
    out = rows(reports.driver_ranking(dr, mpg, trucks), "driverid", "performance_rank")
    assert sorted(out) == [("A1", 1), ("A2", 1), ("A3", 3)]


def test_model_category_bounds(spark):
    trucks = spark.createDataFrame([("A1", "x"), ("A2", "y"), ("A3", "z")], "driverid string, model string")
    dr = spark.createDataFrame([("A1", 5), ("A2", 3), ("A3", 6)], "driverid string, risky_event_count int")
    mpg = spark.createDataFrame([], "driverid string, avg_mpg double")
    mr = spark.createDataFrame([("x", 1)], "model string, risky_event_count int")
    out = dict(rows(reports.model_performance(trucks, dr, mpg, mr), "model", "risk_category"))
    assert out == {"x": "Medium Risk", "y": "Low Risk", "z": "High Risk"}


def test_idling_needs_more_than_five(spark):
    geo_rows = [("A1", "c1", 1)] * 5 + [("A2", "c1", 1)] * 6
    geo = spark.createDataFrame(geo_rows, "driverid string, city string, idling_ind int")
    trucks = spark.createDataFrame([("A1", "m"), ("A2", "m")], "driverid string, model string")
    dr = spark.createDataFrame([("A1", 1), ("A2", 2)], "driverid string, risky_event_count int")
    out = rows(reports.idling_report(geo, trucks, dr), "driverid", "idling_count", "idling_percentage")
    assert out == [("A2", 6, 100.0)]


def test_mismatch_recommendations(spark):
    trucks = spark.createDataFrame([("A1", "a"), ("A2", "a"), ("A3", "b")], "driverid string, model string")
    dr = spark.createDataFrame([("A1", 6), ("A2", 7), ("A3", 7)], "driverid string, risky_event_count int")
    mr = spark.createDataFrame([("a", 50), ("b", 51)], "model string, risky_event_count int")
    mpg = spark.createDataFrame([("A1", 1.0), ("A2", 1.0), ("A3", 1.0)], "driverid string, avg_mpg double")
    out = dict(rows(reports.driver_model_mismatch(trucks, dr, mr, mpg), "driverid", "recommendation"))
    assert out == {"A1": "ACCEPTABLE", "A2": "HIGH - Monitor Closely", "A3": "CRITICAL - Reassign Vehicle"}


def test_zero_mileage_months(spark):
    trucks = spark.createDataFrame(
        [("A1", "A1", "m", 100, 0, 0, 20, 100, 20)],
        "driverid string, truckid string, model string, jun13_miles int, jun13_gas int, may13_miles int, "
        "may13_gas int, apr13_miles int, apr13_gas int",
    )
    long = timeseries.unpivot_months(trucks)
    assert dict(rows(fuel.mpg_history(long), "year_month", "mpg")) == {"2013-06": None, "2013-05": 0.0, "2013-04": 5.0}
    series = timeseries.monthly_series(long).collect()
    assert [(r.year_month, r.mpg, r.quarter, r.date) for r in series] == [("2013-04", 5.0, 2, datetime.date(2013, 4, 1))]


def test_unpivot_finds_pairs_and_keeps_totals(spark):
    trucks = spark.createDataFrame(
        [("A1", "A1", "m", 1, 2, 3, None, 9), ("A2", "A2", None, None, 0, 5, 6, 9)],
        "driverid string, truckid string, model string, jan10_miles int, jan10_gas int, feb10_miles int, "
        "feb10_gas int, mar10_miles int",
    )
    long = timeseries.unpivot_months(trucks)
    assert long.count() == 4
    totals = long.agg(F.sum("miles"), F.sum("gas")).first()
    assert tuple(totals) == (1 + 3 + 5, 2 + 0 + 6)


def test_last_location_and_primary_city(spark):
    geo = spark.createDataFrame(
        [
            ("A1", 1, 10.0, 20.0, "Bree", "S1"),
            ("A1", 2, 11.0, None, "Ash", "S1"),
            ("A1", 3, None, 22.0, "Ash", None),
            ("A1", 4, None, None, None, None),
            ("A1", 5, 12.0, None, "Bree", "S2"),
            ("A2", 1, None, None, None, None),
        ],
        "driverid string, event_seq long, latitude double, longitude double, city string, state string",
    )
    out = {r.driverid: r for r in risk.driver_locations(geo).collect()}
    a1 = out["A1"]
    assert (a1.last_latitude, a1.last_longitude, a1.last_city, a1.last_state) == (12.0, 22.0, "Bree", "S2")
    assert a1.primary_city == "Ash"
    assert out["A2"].primary_city is None and out["A2"].last_city is None


def test_day_first_dates(spark):
    texts = ["3/7/2013", "03/07/2013", "2013-07-03", "7/13/2013", "31/02/2013", None, "", "15/7/13"]
    df = spark.createDataFrame(
        [("A1", "A1", "m", t, 1, 1) for t in texts],
        "driverid string, truckid string, model string, Date string, Miles int, Gas int",
    )
    got = [r.date for r in read_fuel_log(df).collect()]
    july3 = datetime.date(2013, 7, 3)
    assert got == [july3, july3, None, None, None, None, None, None]


def test_recursive_forecast_feeds_predictions_back(spark):
    coefficients = {name: 0.0 for name in FEATURES}
    coefficients["mpg_lag1"] = 0.5
    fitted = FittedModel(coefficients=coefficients, intercept=1.0, train_rmse=0.0, train_r2=1.0)
    features = spark.createDataFrame(
        [(datetime.date(2013, 6, 1), 4.0, 3.0, 2.0, 100, 20, 5)],
        "date date, fleet_mpg double, mpg_lag1 double, mpg_lag2 double, total_miles bigint, total_gas bigint, active_drivers bigint",
    )
    out = rows(forecast.forecast_mpg(fitted, features, 4), "year_month", "forecasted_mpg")
    assert out == [("2013-07", 3.0), ("2013-08", 2.5), ("2013-09", 2.25), ("2013-10", 2.125)]


def test_risk_count_check_flags(spark):
    dr = spark.createDataFrame([("A1", 2), ("A2", None), ("A3", 1)], "driverid string, risky_event_count int")
    geo = spark.createDataFrame(
        [("A1", 1), ("A1", 1), ("A2", 1), ("A4", 1), ("A4", 0), (None, 1)], "driverid string, event_ind int"
    )
    out = {r[0]: r[1:] for r in rows(summaries.risk_count_check(dr, geo), "driverid", "reported_count", "computed_count", "difference", "matches")}
    assert out == {
        "A1": (2, 2, 0, True),
        "A2": (None, 1, None, False),
        "A3": (1, 0, -1, False),
        "A4": (None, 1, None, False),
    }
