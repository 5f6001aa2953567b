"""The fleet model against an independent solution of its objective, and the metrics by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.plans import forecast, runs
from fleetlens.plans.forecast import FEATURES
from fleetlens.sources.tables import FleetTables
from tests.conftest import tables


def coordinate_descent(x: np.ndarray, y: np.ndarray, reg: float = 0.1, alpha: float = 0.5, sweeps: int = 20000):
    """Minimise sum((u - Zw)^2)/(2n) + (reg/s)*(alpha*|w|_1 + (1-alpha)/2*|w|^2) on standardised data."""
    n = len(y)
    mean_x, std_x = x.mean(axis=0), x.std(axis=0)
    mean_y, std_y = y.mean(), y.std()
    keep = std_x > 0
    z = np.zeros_like(x)
    z[:, keep] = (x[:, keep] - mean_x[keep]) / std_x[keep]
    u = (y - mean_y) / std_y
    l1 = reg / std_y * alpha
    l2 = reg / std_y * (1 - alpha)
    w = np.zeros(x.shape[1])
    for _ in range(sweeps):
        previous = w.copy()
        for j in np.flatnonzero(keep):
            residual = u - z @ w + z[:, j] * w[j]
            rho = z[:, j] @ residual / n
            w[j] = np.sign(rho) * max(abs(rho) - l1, 0.0) / (z[:, j] @ z[:, j] / n + l2)
        if np.max(np.abs(w - previous)) < 1e-14:
            break
    beta = np.zeros_like(w)
    beta[keep] = w[keep] * std_y / std_x[keep]
    return beta, mean_y - beta @ mean_x


@pytest.fixture(scope="module")
def run(spark):
    return runs.forecast_from_trucks(FleetTables(spark, tables("sf0.01")).trucks)


def test_fit_matches_exact_minimiser(run):
    train = run["features"].filter(F.col("year") < 2013).toPandas()
    x = train[list(FEATURES)].to_numpy(dtype=float)
    y = train["fleet_mpg"].to_numpy(dtype=float)
    beta, intercept = coordinate_descent(x, y)
    fitted = run["fitted"]
    got = np.array([fitted.coefficients[name] for name in FEATURES])
    for b, g in zip(beta, got):
        if b == 0:
            assert abs(g) < 1e-6
        else:
            assert g == pytest.approx(b, rel=1e-3)
    assert fitted.intercept == pytest.approx(intercept, rel=1e-3)
    predicted = x @ beta + intercept
    assert np.allclose(x @ got + fitted.intercept, predicted, rtol=1e-6)


def test_split_sizes_for_full_history(run):
    counts = {r.split: r["count"] for r in forecast.time_split(run["features"]).groupBy("split").count().collect()}
    assert counts == {"train": 45, "test": 6}


def test_metrics_agree_with_evaluator(run):
    predictions = run["predictions"]
    metrics = run["metrics"].first()
    for name in ("rmse", "r2", "mae"):
        evaluator = RegressionEvaluator(labelCol="fleet_mpg", predictionCol="predicted_mpg", metricName=name)
        assert metrics[name] == pytest.approx(evaluator.evaluate(predictions), rel=1e-9)


def test_predictions_equal_mllib_transform(run):
    model = run["fitted"].model
    test = run["features"].filter(F.col("year") == 2013)
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(test)
    expected = {r.year_month: r.prediction for r in model.transform(assembled).collect()}
    got = {r.year_month: r.predicted_mpg for r in run["predictions"].collect()}
    assert got.keys() == expected.keys()
    for month, value in expected.items():
        assert got[month] == pytest.approx(value, rel=1e-9)


def test_forecast_is_six_months_after_latest(spark, run):
    months = [r.year_month for r in run["forecast"].collect()]
    assert months == [f"2013-{m:02d}" for m in range(7, 13)]
    insights = forecast.forecast_insights(run["trends"], run["metrics"], run["forecast"]).first()
    assert (insights.first_year, insights.last_year) == (2009, 2013)
    assert insights.trend in ("IMPROVED", "DECLINED")
    assert insights.fit_quality == ("Good" if insights.r2 > 0.7 else "Needs Improvement")


def test_model_terms_rows(spark):
    terms = {r.term: r.value for r in jobs.fit_mpg_model(spark, tables("sf0.01")).collect()}
    assert set(terms) == set(FEATURES) | {"intercept", "train_rmse", "train_r2"}
