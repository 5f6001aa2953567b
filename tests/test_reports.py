"""Hand-worked rows of the model reports, printed reports, and jobs on empty or faulty input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.plans import forecast, reports, runs, timeseries
from fleetlens.sources.catalog import land_tables, publish_table
from fleetlens.sources.files import parse_day_first_date
from fleetlens.streaming.feed import GEOLOCATION_SCHEMA, _read_or_empty
from tests.conftest import tables


@pytest.fixture(scope="module")
def fleet(spark):
    trucks = [("A1", "Volvo"), ("A2", "Volvo"), ("A3", "ford"), ("A4", None), ("A5", "Navistar")]
    risk = [("A1", 10), ("A2", 4), ("A3", None), ("A4", 5), ("A5", 7)]
    mpg = [("A1", 4.0), ("A1", 8.0), ("A2", 6.0), ("A3", None), ("A5", 5.0)]
    models = [("Volvo", 60), ("Ford", 9), ("ford", None), ("Navistar", 50)]
    return (
        spark.createDataFrame(trucks, "driverid string, model string"),
        spark.createDataFrame(risk, "driverid string, risky_event_count int"),
        spark.createDataFrame(mpg, "driverid string, avg_mpg double"),
        spark.createDataFrame(models, "model string, risky_event_count int"),
    )


def test_model_performance(fleet):
    trucks, risk, mpg, models = fleet
    found = [tuple(r) for r in reports.model_performance(trucks, risk, mpg, models).collect()]
    # A1 has two fuel rows, so its 10 events weigh twice: (10 + 10 + 4) / 3.
    assert found == [
        ("Volvo", 2, 8.0, 6.0, 60, "High Risk"),
        ("Navistar", 1, 7.0, 5.0, 50, "High Risk"),
        (None, 1, 5.0, None, None, "Medium Risk"),
        ("ford", 1, None, None, None, "Low Risk"),
    ]


def test_driver_model_mismatch(fleet):
    trucks, risk, mpg, models = fleet
    found = [tuple(r) for r in reports.driver_model_mismatch(trucks, risk, models, mpg).collect()]
    assert found == [
        ("A1", "Volvo", 10, 60, 70, 4.0, "CRITICAL - Reassign Vehicle"),
        ("A1", "Volvo", 10, 60, 70, 8.0, "CRITICAL - Reassign Vehicle"),
        ("A2", "Volvo", 4, 60, 64, 6.0, "HIGH - Monitor Closely"),
        ("A5", "Navistar", 7, 50, 57, 5.0, "HIGH - Monitor Closely"),
        ("A3", "ford", None, None, None, None, "ACCEPTABLE"),
    ]


def test_every_report_row_is_printed(spark, capsys):
    counts = runs.print_reports(spark, {"numbers": spark.range(50)})
    assert counts.first().row_count == 50
    assert capsys.readouterr().out.split("\n")[2:52] == [str(i) for i in range(50)]


def test_only_a_missing_path_is_an_empty_stream_table(spark, scratch_dir):
    assert _read_or_empty(spark, f"{scratch_dir}/none", GEOLOCATION_SCHEMA).count() == 0
    with pytest.raises(Exception, match="nosuchfs"):
        _read_or_empty(spark, "nosuchfs://there/table", GEOLOCATION_SCHEMA)


def test_forecast_without_history(spark):
    trucks = spark.read.parquet(tables("sf0.001") + "/trucks.parquet").limit(0)
    run = runs.forecast_from_trucks(trucks)
    assert run["forecast"].count() == 0 and run["predictions"].count() == 0
    assert [tuple(r) for r in run["metrics"].collect()] == [(None, None, None)]


def test_forecast_with_no_horizon(spark):
    trucks = spark.read.parquet(tables("sf0.001") + "/trucks.parquet")
    features = forecast.lag_features(timeseries.fleet_monthly(timeseries.monthly_series(timeseries.unpivot_months(trucks))))
    fitted = forecast.fit_mpg_model(features)
    assert forecast.forecast_mpg(fitted, features, horizon=0).count() == 0


def test_landed_empty_table_has_a_size(spark, scratch_dir):
    landed = land_tables(spark, {"nothing": spark.range(0)}, scratch_dir).first()
    assert landed.row_count == 0 and landed.size_bytes > 0


def test_date_text_ends_with_the_year(spark):
    dates = spark.createDataFrame([("3/7/2013",), ("3/7/2013\n",)], "d string").select(parse_day_first_date(F.col("d")))
    assert [r[0] is None for r in dates.collect()] == [False, True]


def test_publishing_another_schema_replaces_the_table(spark, scratch_dir):
    publish_table(spark, spark.range(3), "changing_table", scratch_dir)
    assert publish_table(spark, spark.range(2).select(F.lit("x").alias("y")), "changing_table", scratch_dir).columns == ["y"]
    assert [t.name for t in spark.catalog.listTables() if "changing_table" in t.name] == ["changing_table"]


def test_fuel_baselines_read_the_history_where_it_lies(spark):
    plan = jobs.fuel_deviation(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    files = [line for line in plan.split("\n") if "FileScan" in line]
    assert files and all("/sf0.001/" in line for line in files)
