"""Monthly price forecasts with ARIMA(1,1,1), all regions or other series in one job.

The JVM reduces the listings to one point per region and month
(``monthly_avg_series``), so the only rows that cross to Python workers are
those monthly points, grouped by region through one shuffle.  Each group is
at most one row per calendar month, however many listings a region holds.
Forecasts, intervals and holdout scores are closed-form Spark expressions
over the one-row-per-region fits.
"""

from __future__ import annotations

import sys
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casavista.operators import arima

# Workers receive the fitting code with the task, so they need no copy of
# this package on their path.
cloudpickle.register_pickle_by_value(arima)

MIN_POINTS = 24
TRAIN_FRACTION = 0.8
STEPS = 24
MODEL_NAME = "ARIMA(1,1,1)"

_FIT_VALUES = ("phi double, theta double, sigma2 double, n_train int, "
               "last_month date, last_level double, next_diff double")
FIT_SCHEMA = f"region string, {_FIT_VALUES}"


def monthly_avg_series(listings: DataFrame, keys: tuple[str, ...] = ("region",)) -> DataFrame:
    """Monthly mean price per series with 1-based positions and the series length.

    Months without priced rows are absent, so positions skip gaps.
    """
    keys = list(keys)
    points = (listings.where(F.col("price").isNotNull())
              .groupBy(*keys, F.trunc("date", "month").alias("month"))
              .agg(F.try_divide(F.sum("price").cast("double"), F.count("price")).alias("avg_price")))
    w = Window.partitionBy(*keys).orderBy("month")
    return (points.withColumn("position", F.row_number().over(w))
            .withColumn("n_points", F.count("*").over(Window.partitionBy(*keys)).cast("int")))


def forecast_eligible_series(series: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Series with at least ``min_points`` observed months, unchanged."""
    return series.where(F.col("n_points") >= min_points)


def chronological_split(series: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Label the first ``floor(train_fraction * n)`` points 'train' and the rest 'test'."""
    frac = F.lit(Decimal(str(train_fraction)))
    n_train = F.floor(frac * F.col("n_points"))
    return series.withColumn("segment", F.when(F.col("position") <= n_train, "train")
                             .otherwise("test"))


def _fit_group(pdf: pd.DataFrame, keys: tuple[str, ...]) -> pd.DataFrame:
    pdf = pdf.sort_values("position")
    fit = arima.fit_arima111(pdf["avg_price"].to_numpy(dtype=float))
    return pd.DataFrame({
        **{k: [pdf[k].iloc[0]] for k in keys}, "phi": [fit.phi], "theta": [fit.theta],
        "sigma2": [fit.sigma2], "n_train": [np.int32(len(pdf))],
        "last_month": [pdf["month"].iloc[-1]], "last_level": [float(pdf["avg_price"].iloc[-1])],
        "next_diff": [fit.next_diff],
    })


def spread_by_series(train: DataFrame, keys: tuple[str, ...] = ("region",)) -> DataFrame:
    """Hash the series over a fixed number of partitions.

    The fit's cost is per series, not per row, so the few monthly rows must
    not be coalesced into one task by adaptive execution; an explicit
    partition count is kept as it is, and the grouped step reuses it.
    The count differs from the session's shuffle partitions so the planner
    cannot fold it into the window's own exchange on the same key.
    """
    sc = train.sparkSession.sparkContext
    shuffle = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = 2 * sc.defaultParallelism
    if parts == shuffle:
        parts += 1
    return train.repartition(parts, *keys)


def arima_fit(split: DataFrame, keys: tuple[str, ...] = ("region",)) -> DataFrame:
    """One ARIMA(1,1,1) fit per series over its 'train' points (grouped in Python)."""
    train = split.where(F.col("segment") == "train").select(*keys, "month", "avg_price", "position")
    schema = ", ".join([f"{k} string" for k in keys] + [_FIT_VALUES])
    return spread_by_series(train, keys).groupBy(*keys).applyInPandas(lambda pdf: _fit_group(pdf, keys), schema)


def _point(step: Column) -> Column:
    phi = F.col("phi")
    return F.col("last_level") + F.col("next_diff") * (1 - F.pow(phi, step)) / (1 - phi)


def arima_forecast(fits: DataFrame, steps: int = STEPS) -> DataFrame:
    """``steps`` monthly point forecasts per fitted region, after its training months."""
    out = fits.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    return out.select("region", "step",
                      F.add_months("last_month", F.col("step")).alias("month"),
                      _point(F.col("step")).alias("predicted_mean"))


def forecast_variance(step: Column) -> Column:
    """h-step forecast error variance of ARIMA(1,1,1): sigma2 * sum of squared psi weights.

    The integrated model's moving-average weights are
    ``1 + (phi + theta) * (1 - phi^j) / (1 - phi)`` for j = 0, 1, ...
    """
    phi, theta = F.col("phi"), F.col("theta")

    def add(acc, j):
        w = F.lit(1.0) + (phi + theta) * (F.lit(1.0) - F.pow(phi, j)) / (F.lit(1.0) - phi)
        return acc + w * w

    return F.col("sigma2") * F.aggregate(F.sequence(F.lit(0), step - 1), F.lit(0.0), add)


def interval_values(fits: DataFrame, steps: int = STEPS, z: float = 1.96) -> DataFrame:
    """Forecasts with the bounds of their prediction intervals, not yet in their storage types.

    Fits without a property_type are those of whole regions.
    """
    step = F.col("step")
    out = fits.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps)))) \
        .withColumns({"__value": F.round(_point(step), 2), "__half": F.lit(z) * F.sqrt(forecast_variance(step))})
    kind = F.col("property_type") if "property_type" in fits.columns else F.lit(None)
    return out.select(
        "region",
        F.add_months("last_month", step).alias("forecast_date"),
        F.lit("avg_price").alias("metric_type"),
        kind.cast("string").alias("property_type"),
        F.col("__value").alias("predicted_value"),
        F.round(F.col("__value") - F.col("__half"), 2).alias("lower_bound"),
        F.round(F.col("__value") + F.col("__half"), 2).alias("upper_bound"),
        F.lit(MODEL_NAME).alias("model_name"),
    )


def forecast_intervals(fits: DataFrame, steps: int = STEPS, z: float = 1.96,
                       level: str = "0.95") -> DataFrame:
    """Forecasts with prediction intervals, shaped as rows of the forecasts table."""
    values = interval_values(fits, steps, z)
    money = {c: F.col(c).cast("decimal(12,2)") for c in ("predicted_value", "lower_bound", "upper_bound")}
    return values.withColumns(money | {"confidence_level": F.lit(Decimal(level)).cast("decimal(4,2)")})


def with_type_series(listings: DataFrame, property_types: list[str]) -> DataFrame:
    """Each priced listing once for its region (property_type NULL), and once for its type if that is listed."""
    whole = F.lit(None).cast("string")
    series = F.when(F.col("property_type").isin(property_types), F.array(whole, F.col("property_type"))) \
        .otherwise(F.array(whole))
    return listings.where("price is not null") \
        .select("region", "date", "price", F.explode(series).alias("property_type"))


def storable_forecasts(values: DataFrame, level: str = "0.95") -> DataFrame:
    """Forecasts in the storage types of the forecasts table, with the reasons why a row can't be stored."""
    money = ["predicted_value", "lower_bound", "upper_bound"]
    rules = [(F.col(c).isNull(), f"{c} missing") for c in ("region", "forecast_date", "metric_type")]
    rules += [(F.length(c) > size, f"{c} over {size} characters")
              for c, size in (("region", 100), ("model_name", 100), ("metric_type", 50), ("property_type", 50))]
    rules += [(F.col(c).isNotNull() & F.col(c).try_cast("decimal(12,2)").isNull(), f"{c} does not fit its storage type")
              for c in money]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(label))
                                        for broken, label in rules]))
    return values.withColumn("reasons", reasons).withColumns(
        {c: F.col(c).try_cast("decimal(12,2)") for c in money}
        | {"confidence_level": F.lit(Decimal(level)).cast("decimal(4,2)")})


def forecast_overlay(split: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Training points then forecast points per fitted region, labelled by segment."""
    # Every eligible region is fitted, so its training rows are the fitted ones.
    train = (split.where(F.col("segment") == "train")
             .select("region", F.lit("train").alias("segment"), "month",
                     F.col("avg_price").alias("value")))
    fc = forecasts.select("region", F.lit("forecast").alias("segment"), "month",
                          F.col("predicted_mean").alias("value"))
    return train.unionByName(fc)


def forecast_holdout_score(split: DataFrame, fits: DataFrame) -> DataFrame:
    """Mean absolute, root mean squared and percentage errors on each region's test points."""
    test = split.where(F.col("segment") == "test").select("region", "position", "avg_price")
    j = test.join(fits, "region")
    k = F.col("position") - F.col("n_train")
    err = F.col("avg_price") - _point(k)
    j = j.withColumn("__err", err)
    return j.groupBy("region").agg(
        F.count("*").cast("int").alias("n_test"),
        F.avg(F.abs("__err")).alias("mae"),
        F.sqrt(F.avg(F.col("__err") * F.col("__err"))).alias("rmse"),
        F.avg(F.when(F.col("avg_price") != 0,
                     F.abs("__err") / F.abs("avg_price") * 100)).alias("mape"))


# --- seasonal variant ---------------------------------------------------------

SEASON = 12
SEASONAL_MODEL_NAME = "ARIMA(1,1,1)(0,1,0)12"
SEASONAL_SCHEMA = "region string, step int, month date, predicted_mean double"


def seasonal_values(points: pd.DataFrame, steps: int) -> np.ndarray:
    """Forecasts for the ``steps`` calendar months after the last of one region's points, given in order."""
    # A month without listings would shift the yearly difference, so it is filled in.
    observed = points.set_index(pd.PeriodIndex(points["month"], freq="M"))["avg_price"].astype(float)
    y = observed.reindex(pd.period_range(observed.index[0], observed.index[-1], freq="M")).interpolate().to_numpy()
    w = y[SEASON:] - y[:-SEASON]
    fit = arima.fit_arima111(w)
    w_hat = arima.arima111_forecast(w[-1], fit.next_diff, fit.phi, steps)
    hist = list(y)
    for h in range(steps):
        hist.append(w_hat[h] + hist[-SEASON])
    return np.array(hist[len(y):])


def _seasonal_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("position")
    last = pd.Timestamp(pdf["month"].iloc[-1])
    months = [(last + pd.DateOffset(months=h)).date() for h in range(1, STEPS + 1)]
    return pd.DataFrame({"region": pdf["region"].iloc[0], "step": np.arange(1, STEPS + 1, dtype=np.int32),
                         "month": months, "predicted_mean": seasonal_values(pdf, STEPS)})


def seasonal_forecast(split: DataFrame) -> DataFrame:
    """Forecasts from a seasonal ARIMA with a yearly difference, per region.

    The model differences each series at lag 12 and again at lag 1 and fits
    ARMA(1,1) to the result, on the same training points as the
    non-seasonal model.
    """
    train = split.where(F.col("segment") == "train").select("region", "month", "avg_price", "position")
    return spread_by_series(train).groupBy("region").applyInPandas(_seasonal_group, schema=SEASONAL_SCHEMA)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
