"""The risky-event forecast against an independent solution, and the trip rules on hand-worked rows."""

from __future__ import annotations

import datetime

import numpy as np

from fleetlens import jobs
from fleetlens.plans.exposure import exposure_adjusted_risk, route_risk
from fleetlens.plans.review import risky_event_forecast
from fleetlens.sources.schemas import GEOLOCATION_SCHEMA
from tests.conftest import tables
from tests.test_forecast import coordinate_descent


def test_forecast_matches_exact_minimiser(spark):
    base = tables("sf0.01")
    review = jobs.monthly_driver_review(spark, base).toPandas().sort_values(["driverid", "year_month"])
    risky = review.pivot(index="driverid", columns="year_month", values="risky_events").to_numpy(float)
    seen = review.pivot(index="driverid", columns="year_month", values="observations").to_numpy(float)

    def lags(month: int) -> np.ndarray:
        return np.column_stack([risky[:, month - 1], risky[:, month - 2], risky[:, month - 3], seen[:, month - 1]])

    months = risky.shape[1]
    training = range(3, months - 1)
    x = np.vstack([lags(m) for m in training])
    beta, intercept = coordinate_descent(x, np.concatenate([risky[:, m] for m in training]))
    expected = dict(zip(sorted(review["driverid"].unique()), lags(months) @ beta + intercept))
    got = {r.driverid: r.forecasted_risky_events for r in jobs.risky_event_forecast(spark, base).collect()}
    assert got.keys() == expected.keys()
    assert np.allclose([got[d] for d in expected], list(expected.values()), rtol=1e-3, atol=1e-3)


def test_no_forecast_from_few_months(spark):
    rows = [("A1", f"2013-0{m}", 2, 5) for m in range(1, 5)]
    columns = "driverid string, year_month string, risky_events long, observations long"
    forecast, metrics = risky_event_forecast(spark.createDataFrame(rows, columns))
    assert forecast.collect() == []
    assert metrics.first().rmse is None


def test_equal_labels_are_predicted_as_they_are(spark):
    rows = [(d, f"2013-0{m}", 2, 5 + m) for m in range(1, 7) for d in ("A1", "A2")]
    columns = "driverid string, year_month string, risky_events long, observations long"
    forecast, _ = risky_event_forecast(spark.createDataFrame(rows, columns))
    assert {tuple(r) for r in forecast.collect()} == {("A1", "2013-07", 2.0), ("A2", "2013-07", 2.0)}


def feed(spark, rows):
    """Observations from (driver, hours since the first day, city, indicator)."""
    start = datetime.datetime(2013, 1, 1)
    return spark.createDataFrame(
        [
            ("A1", driver, "normal", 1.0, 1.0, city, "CA", 50, risky, 0, i, start + datetime.timedelta(hours=hours))
            for i, (driver, hours, city, risky) in enumerate(rows)
        ],
        GEOLOCATION_SCHEMA,
    )


def test_trips_join_days_and_skip_late_arrival(spark):
    rows = [("A1", 50, "Reno", 1), ("A1", 1, "Napa", 0), ("A1", 2, "Napa ", 1), ("A1", 51, "Napa", None)]
    got = {(r.from_city, r.to_city, r.trips, r.drivers, r.risky_trips) for r in route_risk(feed(spark, rows)).collect()}
    assert got == {("Napa", "Reno", 1, 1, 1), ("Reno", "Napa", 1, 1, 0)}


def test_driver_alone_in_a_cell_has_ratio_one(spark):
    rows = [("A1", 1, "Napa", 1), ("A1", 1, "Napa", 0), ("A2", 1, None, 0), ("A2", 25, None, 0)]
    got = {r.driverid: (r.expected_events, r.risk_ratio) for r in exposure_adjusted_risk(feed(spark, rows)).collect()}
    assert got == {"A1": (1.0, 1.0), "A2": (0.0, None)}
