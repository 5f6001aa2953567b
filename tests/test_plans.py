"""Plan shape: the wide history is scanned once, filters reach the scans, no Python UDF runs."""

from __future__ import annotations

import pytest

from fleetlens import jobs
from tests.conftest import tables

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "unpivot_months",
        "monthly_report",
        "fuel_warnings",
        "comprehensive_risk",
        "composite_extremes",
        "geo_hotspots",
        "driver_event_mix",
        "state_summary",
        "velocity_by_event",
        "lag_features",
        "risk_score_comparison",
    ],
)
def test_no_python_in_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables("sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_wide_history_scanned_once(spark):
    plan = _plan(jobs.unpivot_months(spark, tables("sf0.001")))
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1


def test_risky_filter_reaches_the_scan(spark):
    plan = _plan(jobs.driver_risk_counts(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(event_ind), EqualTo(event_ind,1)]" in plan
    assert "ReadSchema: struct<driverid:string,event_ind:int>" in plan


@pytest.mark.parametrize("name", ["fuel_deviation", "fuel_alerts"])
def test_fuel_baselines_scan_the_history_once(spark, name):
    found = getattr(jobs, name)(spark, tables("sf0.001"))
    found.collect()
    scans, ended_at = 0, None
    for line in found._jdf.queryExecution().executedPlan().toString().splitlines():
        place = len(line) - len(line.lstrip(" :+-"))
        ended_at = None if ended_at is not None and place < ended_at else ended_at
        if ended_at is None and "== Initial Plan ==" in line:
            ended_at = place  # what is nested below was planned, but not run
        scans += ended_at is None and "FileScan" in line and "_miles" in line
    assert scans == 1
