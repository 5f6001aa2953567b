"""Property checks on generated inputs: reshaping keeps totals, scores stay in range, and results
do not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.plans import summaries, timeseries
from fleetlens.sources.tables import read_table
from tests.conftest import tables

cell = st.one_of(st.none(), st.integers(min_value=0, max_value=5000))
wide_rows = st.lists(st.tuples(cell, cell, cell, cell), min_size=0, max_size=8)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(wide_rows)
def test_unpivot_keeps_every_cell(spark, data):
    rows = [(f"A{i}", f"A{i}", "m", *cells) for i, cells in enumerate(data)]
    wide = spark.createDataFrame(
        rows, "driverid string, truckid string, model string, jan10_miles int, jan10_gas int, feb10_miles int, feb10_gas int"
    )
    long = timeseries.unpivot_months(wide)
    assert long.count() == 2 * len(rows)
    totals = long.agg(F.sum("miles").alias("m"), F.sum("gas").alias("g")).first()
    miles = [v for r in data for v in (r[0], r[2]) if v is not None]
    gas = [v for r in data for v in (r[1], r[3]) if v is not None]
    assert totals.m == (sum(miles) if miles else None)
    assert totals.g == (sum(gas) if gas else None)


counts = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=10_000)), min_size=1, max_size=12)


def test_feed_aggregates_do_not_depend_on_partitioning(spark):
    geo = read_table(spark, tables("odd"), "geolocation")
    reshuffled = geo.repartition(13, "city").sortWithinPartitions(F.rand(seed=3))
    from fleetlens.plans import risk

    for build in (summaries.driver_risk_counts, summaries.city_risk_counts, risk.driver_locations):
        assert sorted(map(repr, build(geo).collect())) == sorted(map(repr, build(reshuffled).collect()))


def test_one_row_per_reported_driver_without_fuel_fanout(spark):
    from fleetlens import jobs

    base = tables("odd")
    scores = jobs.composite_risk(spark, base)
    reported = read_table(spark, base, "driver_risk").dropDuplicates(["driverid"]).count()
    fuel_rows = jobs.driver_mpg(spark, base).groupBy("driverid").count().filter("count > 1").count()
    assert scores.count() >= reported
    if fuel_rows == 0:
        assert scores.count() == reported


profiles = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=0, max_value=500)),
        st.one_of(st.none(), st.floats(min_value=-50, max_value=50), st.just(float("inf")), st.just(float("-inf"))),
        st.one_of(st.none(), st.integers(min_value=0, max_value=500)),
    ),
    min_size=1,
    max_size=10,
)


@SETTINGS
@given(profiles)
def test_risk_factor_stays_in_range(spark, data):
    from fleetlens.plans import risk

    df = spark.createDataFrame(
        [(f"A{i}", *row, "NORMAL") for i, row in enumerate(data)],
        "driverid string, risky_event_count int, z_score_personal double, model_risky_events bigint, alert_level string",
    )
    top_events = max([r[0] for r in data if r[0] is not None], default=None)
    top_model = max([r[2] for r in data if r[2] is not None], default=None)
    scored = risk.with_risk_factor(df, F.lit(top_events).cast("int"), F.lit(top_model).cast("bigint"))
    for row in scored.collect():
        assert 0.0 <= row.fuel_penalty <= 2.0 and 0.0 <= row.model_penalty <= 1.0
        if row.risk_factor is not None:
            assert 1.0 <= row.risk_factor <= 10.0
            assert row.risk_level in ("HIGH RISK", "MEDIUM RISK", "LOW RISK")
        else:
            assert row.risk_level == "LOW RISK" and row.high_risk_flag is False
