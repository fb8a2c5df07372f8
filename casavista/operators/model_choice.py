"""The forecast model that suits each region best, chosen by its held-out months.

A region holds at most one point per month, so one Python call per region compares all
models on the monthly points that Spark has reduced the listings to.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from casavista.operators import arima
from casavista.operators.forecast import STEPS, seasonal_values, spread_by_series

CHOICE_SCHEMA = ("region string, step int, month date, model_name string, holdout_rmse double, "
                 "predicted_value double")


def _arima(points: pd.DataFrame, ahead: np.ndarray) -> np.ndarray:
    levels = points["avg_price"].to_numpy(dtype=float)
    fit = arima.fit_arima111(levels)
    return arima.arima111_forecast(levels[-1], fit.next_diff, fit.phi, ahead.max())[ahead - 1]


def _seasonal(points: pd.DataFrame, ahead: np.ndarray) -> np.ndarray:
    return seasonal_values(points, ahead.max())[ahead - 1]


def _last(points: pd.DataFrame, ahead: np.ndarray) -> np.ndarray:
    return np.full(len(ahead), float(points["avg_price"].iloc[-1]))


#: Models in the order that decides between equal errors, and whether each counts calendar months
#: or observed ones. Each takes the known points and the steps after them to predict.
MODELS = {"ARIMA(1,1,1)": (_arima, False), "SARIMA": (_seasonal, True), "LAST": (_last, False)}


def _choose(points: pd.DataFrame) -> pd.DataFrame:
    points = points.sort_values("position")
    train, test = (points[points["segment"] == segment] for segment in ("train", "test"))
    month = pd.PeriodIndex(test["month"], freq="M")
    calendar = np.array([(m - pd.Period(train["month"].iloc[-1], freq="M")).n for m in month])
    observed = np.arange(1, len(test) + 1)
    errors = {}
    for name, (predict, by_calendar) in MODELS.items():
        missed = test["avg_price"].to_numpy(dtype=float) - predict(train, calendar if by_calendar else observed)
        errors[name] = float(np.sqrt(np.mean(missed ** 2)))
    steps = np.arange(1, STEPS + 1)
    fitted = [name for name, error in errors.items() if np.isfinite(error)]
    for name in sorted(fitted, key=errors.get):
        values = MODELS[name][0](points, steps)
        if np.isfinite(values).all():
            break
    newest = pd.Timestamp(points["month"].iloc[-1])
    return pd.DataFrame({"region": points["region"].iloc[0], "step": steps.astype(np.int32),
                         "month": [(newest + pd.DateOffset(months=int(s))).date() for s in steps],
                         "model_name": name, "holdout_rmse": errors[name], "predicted_value": values})


def select_forecast_model(split: DataFrame) -> DataFrame:
    """Forecasts of each region's best model for the 24 months after its newest one.

    ``split`` is what ``forecast.chronological_split`` returns for series that are long enough.
    Every model learns from the 'train' points and is scored by its root mean squared error on all
    'test' points; the best one is then fitted to the whole series.  A model that can't be
    fitted drops out.  An empty table gives no rows.
    """
    points = split.select("region", "month", "avg_price", "position", "segment")
    return spread_by_series(points).groupBy("region").applyInPandas(_choose, CHOICE_SCHEMA)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
