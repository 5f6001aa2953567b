"""Reports give the same rows from the counted feed as from the feed itself."""

from __future__ import annotations

import math

import pytest

from fleetlens import jobs
from tests.conftest import tables


def test_one_drivers_explanation_reads_one_drivers_history(spark):
    plan = jobs.explain_driver(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "_miles" in line]
    assert any("EqualTo(driverid,A7)" in scan for scan in scans)
