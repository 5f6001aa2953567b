"""Landing, registration and publishing: round trips, stops, reruns and self-replacing tables."""

from __future__ import annotations

import pytest

from fleetlens.plans import runs, timeseries
from fleetlens.sources import catalog
from fleetlens.sources.schemas import FLEET_TABLES
from fleetlens.sources.tables import FleetTables, read_table
from tests.compare import assert_same_rows
from tests.conftest import tables


def _sources(spark, folder="odd"):
    return {name: read_table(spark, tables(folder), name) for name in FLEET_TABLES}


def test_landed_tables_read_back_equal(spark, scratch_dir):
    sources = _sources(spark)
    report = {r.table_name: r for r in catalog.land_tables(spark, sources, scratch_dir).collect()}
    assert list(report) == list(FLEET_TABLES)
    for name, df in sources.items():
        landed = spark.read.parquet(catalog.landed_path(scratch_dir, name))
        assert landed.schema == df.schema
        assert report[name].row_count == df.count() and report[name].size_bytes > 0
        assert_same_rows([tuple(r) for r in landed.collect()], [tuple(r) for r in df.collect()], name)


def test_landing_stops_at_first_failure_and_rerun_is_idempotent(spark, scratch_dir):
    sources = _sources(spark)
    order = ["trucks", "no_such_table", "driver_risk"]
    with pytest.raises(catalog.LandingError, match="no_such_table"):
        catalog.land_tables(spark, sources, scratch_dir, order)
    assert spark.read.parquet(catalog.landed_path(scratch_dir, "trucks")).count() == sources["trucks"].count()
    with pytest.raises(Exception):
        spark.read.parquet(catalog.landed_path(scratch_dir, "driver_risk")).count()
    first = catalog.land_tables(spark, sources, scratch_dir, ["trucks", "driver_risk"]).collect()
    second = catalog.land_tables(spark, sources, scratch_dir, ["trucks", "driver_risk"]).collect()
    assert [(r.table_name, r.row_count) for r in first] == [(r.table_name, r.row_count) for r in second]


def test_register_twice_gives_same_state(spark, scratch_dir):
    sources = _sources(spark)
    catalog.land_tables(spark, sources, scratch_dir).collect()
    catalog.register_tables(spark, "fleet_test", scratch_dir, FLEET_TABLES)
    out = catalog.register_tables(spark, "fleet_test", scratch_dir, FLEET_TABLES).collect()
    assert sorted(r.table_name for r in out) == sorted(FLEET_TABLES)
    listed = sorted(t.name for t in spark.catalog.listTables("fleet_test"))
    assert listed == sorted(FLEET_TABLES)
    for name, df in sources.items():
        assert spark.table(f"fleet_test.{name}").count() == df.count()


def test_publish_table_may_read_itself(spark, scratch_dir):
    trucks = FleetTables(spark, tables("sf0.001")).trucks
    saved, checks = runs.time_series_prep(spark, trucks, scratch_dir)
    first_count = checks["row_count"]
    assert first_count == saved.count() > 0
    again = catalog.publish_table(spark, spark.table("trucks_time_series"), "trucks_time_series", scratch_dir)
    assert again.count() == first_count
    monthly = timeseries.monthly_report(again).count()
    assert monthly > 0
