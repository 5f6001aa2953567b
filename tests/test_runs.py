"""End-to-end runs: the nightly sequence writes every export and saved table it promises."""

from __future__ import annotations

import os

from fleetlens.plans import runs
from fleetlens.sources.schemas import FLEET_TABLES
from fleetlens.sources.tables import read_table
from tests.conftest import tables


def test_nightly_run_writes_everything(spark, scratch_dir):
    base = tables("sf0.001")
    sources = {name: read_table(spark, base, name) for name in FLEET_TABLES}
    steps = dict(
        (r.step, r.row_count)
        for r in runs.nightly_run(
            spark, sources, f"{scratch_dir}/landed", f"{scratch_dir}/tables", f"{scratch_dir}/exports", "fleet_nightly_test"
        ).collect()
    )
    assert list(steps) == [
        "land_fleet_files",
        "register_fleet_tables",
        "fleet_reports",
        "fuel_warnings",
        "comprehensive_risk",
        "composite_risk",
        "fuel_forecast",
    ]
    assert steps["fleet_reports"] == 10 and steps["fuel_forecast"] == 6
    for export in ("fuel_warnings", "comprehensive_risk", "driver_risk_scores"):
        header = spark.read.option("header", "true").csv(f"{scratch_dir}/exports/{export}").columns
        assert header and os.path.isdir(f"{scratch_dir}/exports/{export}")
    assert len(spark.read.option("header", "true").csv(f"{scratch_dir}/exports/fuel_warnings").columns) == 31
    assert len(spark.read.option("header", "true").csv(f"{scratch_dir}/exports/comprehensive_risk").columns) == 24
    for table in ("driver_risk_scores", "fuel_predictions", "fuel_forecast", "yearly_trends"):
        assert spark.table(table).count() > 0
    for export in ("fuel_predictions", "fuel_forecast", "yearly_trends"):
        assert spark.read.option("header", "true").csv(f"{scratch_dir}/exports/forecast/{export}").count() > 0
