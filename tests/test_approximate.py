"""The approximate speed quantiles against a brute-force ranking of every risky velocity."""

from __future__ import annotations

import math

import pytest

from fleetlens import jobs
from fleetlens.sources.tables import read_table
from tests.conftest import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, folder):
    base = tables(folder)
    geo = read_table(spark, base, "geolocation").filter("event_ind = 1").select("event", "velocity").toPandas()
    report = {r.event: r for r in jobs.velocity_by_event(spark, base).collect()}
    groups = {key: frame for key, frame in geo.groupby("event", dropna=False)}
    assert len(report) == len(groups)
    for key, frame in groups.items():
        label = None if (isinstance(key, float) and math.isnan(key)) else key
        row = report[label]
        speeds = sorted(int(v) for v in frame["velocity"].dropna())
        assert row.event_count == len(frame)
        if not speeds:
            assert row.median_velocity is None and row.p95_velocity is None
            continue
        n = len(speeds)
        for q, got in ((0.5, row.median_velocity), (0.95, row.p95_velocity)):
            target = math.ceil(q * n)
            allowed = {speeds[i - 1] for i in range(1, n + 1) if abs(i - target) <= 0.01 * n}
            assert got in allowed
        assert row.min_velocity == speeds[0] and row.max_velocity == speeds[-1]
