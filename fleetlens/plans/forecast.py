"""Fleet fuel-economy regression and recursive forecast.

The heavy work is building the monthly fleet series (``fleetlens.plans.timeseries``); from there
on every frame has one row per calendar month. The model is MLlib's elastic-net linear
regression, fitted on the months before the test year.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.numeric import ratio

FEATURES = (
    "mpg_lag1",
    "mpg_lag2",
    "mpg_lag3",
    "miles_lag1",
    "gas_lag1",
    "month_num",
    "quarter_num",
    "active_drivers",
)
LABEL = "fleet_mpg"

# Solver settings of the fleet model.
MAX_ITER = 100
REG_PARAM = 0.1
ELASTIC_NET_PARAM = 0.5
TOLERANCE = 1e-6


def lag_features(monthly: DataFrame) -> DataFrame:
    """Lags of fleet MPG (1-3 rows back) and of last month's totals, in date order.

    Lags count rows, not calendar months. Rows with a NULL in any column are dropped afterwards,
    so the first three months and single-row months (NULL spread) go. The window sees one row
    per month.
    """
    order = Window.partitionBy(F.lit(0)).orderBy("date")
    featured = monthly.withColumns(
        {
            "mpg_lag1": F.lag("fleet_mpg", 1).over(order),
            "mpg_lag2": F.lag("fleet_mpg", 2).over(order),
            "mpg_lag3": F.lag("fleet_mpg", 3).over(order),
            "miles_lag1": F.lag("total_miles", 1).over(order),
            "gas_lag1": F.lag("total_gas", 1).over(order),
            "month_num": F.col("month").cast("double"),
            "quarter_num": F.col("quarter").cast("double"),
        }
    )
    return featured.dropna(how="any").orderBy("date")


def time_split(features: DataFrame, test_year: int = 2013) -> DataFrame:
    """Feature rows up to ``test_year`` labelled ``train`` (earlier years) or ``test``."""
    return features.filter(F.col("year") <= test_year).withColumn(
        "split", F.when(F.col("year") < test_year, F.lit("train")).otherwise(F.lit("test"))
    )


@dataclass
class FittedModel:
    """Coefficients of a fitted linear model by feature, and its training fit."""

    coefficients: dict[str, float | None]
    intercept: float | None
    train_rmse: float | None
    train_r2: float | None
    model: LinearRegressionModel | None = None

    def prediction(self, values: dict[str, Column]) -> Column:
        """The model's prediction as a native expression over the given feature columns."""
        expr = F.lit(self.intercept).cast("double")
        for name, coefficient in self.coefficients.items():
            expr = expr + F.lit(coefficient) * values[name].cast("double")
        return expr


def fit_mpg_model(train: DataFrame) -> FittedModel:
    """Fit the elastic-net regression of ``fleet_mpg`` on the eight features."""
    return fit_linear_model(train, FEATURES, LABEL)


def fit_linear_model(train: DataFrame, features: Sequence[str], label: str) -> FittedModel:
    """Fit the elastic-net regression of ``label`` on ``features``.

    MLlib standardises features and label by their population spread (constant features get
    weight 0) and minimises ``sum((u - Zw)^2)/(2n) + (0.1/s) * (0.5*|w|_1 + 0.25*|w|^2)``.
    Without training rows there is no model: its terms and predictions are NULL.
    """
    if train.isEmpty():
        return FittedModel(dict.fromkeys(features), None, None, None)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    data = assembler.transform(train.select(*features, F.col(label).cast("double").alias(label)))
    regression = LinearRegression(
        featuresCol="features",
        labelCol=label,
        maxIter=MAX_ITER,
        regParam=REG_PARAM,
        elasticNetParam=ELASTIC_NET_PARAM,
        tol=TOLERANCE,
    )
    model = regression.fit(data)
    coefficients = dict(zip(features, [float(c) for c in model.coefficients.toArray()]))
    summary = model.summary
    return FittedModel(
        coefficients=coefficients,
        intercept=float(model.intercept),
        train_rmse=float(summary.rootMeanSquaredError),
        train_r2=float(summary.r2),
        model=model,
    )


def model_terms(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    """One ``term, value`` row per coefficient, the intercept and the training fit."""
    rows = [(name, fitted.coefficients[name]) for name in FEATURES]
    rows += [("intercept", fitted.intercept), ("train_rmse", fitted.train_rmse), ("train_r2", fitted.train_r2)]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("value", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def predict_mpg(fitted: FittedModel, test: DataFrame) -> DataFrame:
    """One-step-ahead predictions from each test month's actual lags, with errors."""
    predicted = fitted.prediction({name: F.col(name) for name in FEATURES})
    return (
        test.select(
            "year_month",
            F.col("fleet_mpg"),
            predicted.alias("predicted_mpg"),
            "total_miles",
            "total_gas",
        )
        .withColumn("error", F.col("fleet_mpg") - F.col("predicted_mpg"))
        .select("year_month", "fleet_mpg", "predicted_mpg", "error", "total_miles", "total_gas")
        .orderBy("year_month")
    )


def regression_metrics(predictions: DataFrame, label: str = LABEL) -> DataFrame:
    """Root mean squared error, R squared and mean absolute error over rows of ``label`` and ``error``."""
    mean_label = predictions.select(F.avg(label)).scalar()
    return predictions.agg(
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        (
            F.lit(1.0)
            - ratio(
                F.sum(F.col("error") * F.col("error")),
                F.sum((F.col(label) - mean_label) * (F.col(label) - mean_label)),
            )
        ).alias("r2"),
        F.avg(F.abs(F.col("error"))).alias("mae"),
    )


def forecast_mpg(fitted: FittedModel, features: DataFrame, horizon: int = 6) -> DataFrame:
    """Recursive forecast of ``horizon`` months after the latest feature month.

    Each prediction becomes the next ``mpg_lag1``; month and quarter advance with the calendar;
    last month's miles, gas and active rows stay fixed. Without a model or a horizon there are no
    rows. The recursion is a fold over ``sequence(1, horizon)`` in one expression, evaluated on the
    single latest row.
    """
    latest = features.agg(
        F.max_by(
            F.struct("date", "fleet_mpg", "mpg_lag1", "mpg_lag2", "total_miles", "total_gas", "active_drivers"),
            F.col("date"),
        ).alias("last")
    ).filter(F.col("last").isNotNull() & F.lit(fitted.intercept is not None and horizon > 0))
    last = F.col("last")

    def step(acc: Column, i: Column) -> Column:
        month = F.add_months(last["date"], i)
        values = {
            "mpg_lag1": acc["l1"],
            "mpg_lag2": acc["l2"],
            "mpg_lag3": acc["l3"],
            "miles_lag1": last["total_miles"],
            "gas_lag1": last["total_gas"],
            "month_num": F.month(month).cast("double"),
            "quarter_num": F.quarter(month).cast("double"),
            "active_drivers": last["active_drivers"],
        }
        prediction = fitted.prediction(values)
        return F.struct(
            prediction.alias("l1"),
            acc["l1"].alias("l2"),
            acc["l2"].alias("l3"),
            F.array_append(acc["preds"], prediction).alias("preds"),
        )

    start = F.struct(
        last["fleet_mpg"].cast("double").alias("l1"),
        last["mpg_lag1"].cast("double").alias("l2"),
        last["mpg_lag2"].cast("double").alias("l3"),
        F.array().cast("array<double>").alias("preds"),
    )
    folded = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, step)
    return (
        latest.select(last["date"].alias("_date"), F.posexplode(folded["preds"]).alias("_i", "forecasted_mpg"))
        .select(
            F.date_format(F.add_months(F.col("_date"), F.col("_i") + 1), "yyyy-MM").alias("year_month"),
            "forecasted_mpg",
        )
        .orderBy("year_month")
    )


def forecast_insights(trends: DataFrame, metrics: DataFrame, forecast: DataFrame) -> DataFrame:
    """Trend between first and last year, fit quality and the forecast's direction, in one row."""
    years = trends.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("avg_yearly_mpg", "year").alias("first_year_mpg"),
        F.max_by("avg_yearly_mpg", "year").alias("last_year_mpg"),
    )
    r2 = metrics.select(F.max("r2")).scalar()
    avg_forecast = forecast.select(F.avg("forecasted_mpg")).scalar()
    return years.select(
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
        "first_year_mpg",
        "last_year_mpg",
        ratio(F.col("last_year_mpg") - F.col("first_year_mpg"), F.col("first_year_mpg")).alias("_c"),
    ).select(
        "first_year",
        "last_year",
        "first_year_mpg",
        "last_year_mpg",
        (F.col("_c") * F.lit(100.0)).alias("mpg_change_pct"),
        F.when(F.col("_c") > 0, F.lit("IMPROVED")).otherwise(F.lit("DECLINED")).alias("trend"),
        r2.alias("r2"),
        F.when(r2 > 0.7, F.lit("Good")).otherwise(F.lit("Needs Improvement")).alias("fit_quality"),
        avg_forecast.alias("avg_forecast_mpg"),
        F.when(avg_forecast > F.col("last_year_mpg"), F.lit("Improving"))
        .otherwise(F.lit("Declining"))
        .alias("forecast_trend"),
    )
