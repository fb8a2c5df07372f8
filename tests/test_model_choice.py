"""The chosen forecast model is the best one on the held-out months, refitted to everything."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from casavista.operators import forecast as fc
from casavista.operators.model_choice import select_forecast_model
from casavista.plans import forecasting

SERIES = "region string, month date, avg_price double, position int, n_points int"


def _series(region, values, skip=()):
    months = [d.date() for d in pd.date_range("2010-01-01", periods=len(values), freq="MS")]
    kept = [(m, float(v)) for i, (m, v) in enumerate(zip(months, values)) if i not in skip]
    return [(region, m, v, i, len(kept)) for i, (m, v) in enumerate(kept, 1)]


def test_each_kind_of_series_gets_its_model(spark):
    rng = np.random.default_rng(3)
    season = [100 * np.sin(i * np.pi / 6) + i + 1000 + rng.normal(0, 3) for i in range(72)]
    # It falls for as long as the model learns, and rests from then on.
    resting = [5000 - 50 * min(i, 47) + rng.normal(0, 1) * (i < 47) for i in range(60)]
    rows = _series("season", season) + _series("gap", season, skip={20, 21, 65}) + _series("rest", resting) \
        + _series("flat", [7.0] * 24)
    found = select_forecast_model(fc.chronological_split(spark.createDataFrame(rows, SERIES))).toPandas()
    best = found.groupby("region")["model_name"].unique().map(list).to_dict()
    assert best == {"season": ["SARIMA"], "gap": ["SARIMA"], "rest": ["LAST"], "flat": ["ARIMA(1,1,1)"]}
    assert (found.groupby("region")["step"].apply(list).map(lambda s: s == list(range(1, 25)))).all()
    by_region = {name: rows.sort_values("step") for name, rows in found.groupby("region")}
    assert by_region["season"]["month"].iloc[0] == dt.date(2016, 1, 1)
    ahead = [100 * np.sin(i * np.pi / 6) + i + 1000 for i in range(72, 96)]
    for region in ("season", "gap"):
        assert by_region[region]["predicted_value"].to_numpy() == pytest.approx(ahead, abs=40)
    assert set(by_region["rest"]["predicted_value"]) == {resting[-1]}
    assert set(by_region["flat"]["predicted_value"]) == {7.0} and set(by_region["flat"]["holdout_rmse"]) == {0.0}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_no_single_model_beats_the_choice(spark, request, folder):
    tables = request.getfixturevalue(folder)
    chosen = {r.region: r for r in forecasting.select_forecast_model(spark, tables).where("step = 1").collect()}
    arima = {r.region: r.rmse for r in forecasting.forecast_holdout_score(spark, tables).collect()}
    assert chosen.keys() == arima.keys() and chosen
    for region, points in forecasting.chronological_split(spark, tables).toPandas().groupby("region"):
        points = points.sort_values("position")
        train, test = (points[points.segment == s].avg_price.to_numpy() for s in ("train", "test"))
        last = np.sqrt(np.mean((test - train[-1]) ** 2))
        row = chosen[region]
        assert row.holdout_rmse <= min(arima[region], last) * (1 + 1e-9)
        assert row.month == (pd.Timestamp(points.month.iloc[-1]) + pd.DateOffset(months=1)).date()
        if row.model_name == "LAST":
            assert row.predicted_value == points.avg_price.iloc[-1]


def test_an_empty_table_has_no_forecasts(spark):
    assert select_forecast_model(fc.chronological_split(spark.createDataFrame([], SERIES))).isEmpty()
