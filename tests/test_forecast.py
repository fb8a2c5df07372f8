"""Forecasting: the fit recovers known parameters and the outputs obey their laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from casavista.operators import forecast as fc
from casavista.operators.arima import arma11_profile, fit_arima111


def _simulate(phi, theta, n, seed, scale=5.0):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, scale, n + 1)
    x = np.zeros(n)
    prev = 0.0
    for t in range(n):
        x[t] = phi * prev + e[t + 1] + theta * e[t]
        prev = x[t]
    return np.concatenate([[1000.0], 1000.0 + np.cumsum(x)])


def test_fit_recovers_known_parameters():
    y = _simulate(0.6, 0.3, 4000, seed=7)
    fit = fit_arima111(y)
    assert abs(fit.phi - 0.6) < 0.05 and abs(fit.theta - 0.3) < 0.05
    assert abs(fit.sigma2 - 25.0) / 25.0 < 0.08


def test_fit_reaches_the_likelihood_maximum():
    y = _simulate(-0.4, 0.5, 600, seed=11)
    fit = fit_arima111(y)
    grid = np.linspace(-0.9995, 0.9995, 500)
    p, t = np.meshgrid(grid, grid, indexing="ij")
    ll, _, _ = arma11_profile(np.diff(y), p.ravel(), t.ravel())
    assert fit.loglik >= ll.max() - 0.01


def test_constant_series_is_flat():
    fit = fit_arima111(np.full(30, 5.0))
    assert fit.next_diff == 0.0 and fit.sigma2 == 0.0


def _listings(spark, n_months, region="R", start=dt.date(2000, 1, 1), gap_at=None):
    rows = []
    y = _simulate(0.5, 0.2, n_months, seed=n_months, scale=1000.0)
    for i in range(n_months):
        if gap_at is not None and i == gap_at:
            continue
        d = pd.Timestamp(start) + pd.DateOffset(months=i)
        rows.append((f"{region}{i}", d.date(), region, float(100000 + y[i])))
    return spark.createDataFrame(rows, "listing_id string, date date, region string, price double")


def test_gate_split_and_forecast_laws(spark):
    listings = (_listings(spark, 23, "A").unionByName(_listings(spark, 24, "B"))
                .unionByName(_listings(spark, 309, "C", gap_at=100)))
    series = fc.monthly_avg_series(listings)
    eligible = fc.forecast_eligible_series(series)
    assert {r.region for r in eligible.select("region").distinct().collect()} == {"B", "C"}
    split = fc.chronological_split(eligible)
    counts = {r.region: r["count"] for r in
              split.where("segment = 'train'").groupBy("region").count().collect()}
    assert counts == {"B": 19, "C": 246}

    fits = fc.arima_fit(split)
    rows = {r.region: r for r in fits.collect()}
    assert rows["C"].n_train == 246 and abs(rows["C"].phi) < 1
    # Position 247 lies one month after position 246 across the gap at month 100.
    assert rows["C"].last_month == dt.date(2020, 7, 1)

    out = fc.arima_forecast(fits).where("region = 'C'").orderBy("step").toPandas()
    assert list(out["step"]) == list(range(1, 25))
    assert out["month"].iloc[0] == dt.date(2020, 8, 1)
    inc = np.diff(np.concatenate([[rows["C"].last_level], out["predicted_mean"].to_numpy()]))
    assert np.allclose(inc[1:], inc[:-1] * rows["C"].phi, rtol=1e-9, atol=1e-6)


def test_intervals_widen_and_start_at_sigma(spark):
    fits = spark.createDataFrame(
        [("R", 0.5, 0.2, 4.0, 10, dt.date(2020, 1, 1), 100.0, 1.0)], fc.FIT_SCHEMA)
    rows = fc.forecast_intervals(fits).orderBy("forecast_date").collect()
    widths = [float(r.upper_bound - r.lower_bound) for r in rows]
    assert all(b >= a for a, b in zip(widths, widths[1:]))
    assert abs(widths[0] - 3.92 * 2.0) <= 0.011
    assert all(r.lower_bound <= r.predicted_value <= r.upper_bound for r in rows)


def test_holdout_scores_against_closed_form(spark):
    fits = spark.createDataFrame(
        [("R", 0.5, 0.0, 1.0, 2, dt.date(2020, 2, 1), 10.0, 2.0)], fc.FIT_SCHEMA)
    split = spark.createDataFrame(
        [("R", dt.date(2020, 3, 1), 13.0, 3, 4, "test"), ("R", dt.date(2020, 4, 1), 0.0, 4, 4, "test")],
        "region string, month date, avg_price double, position int, n_points int, segment string")
    r = fc.forecast_holdout_score(split, fits).first()
    # Forecasts 12 and 13: errors 1 and -13.
    assert r.n_test == 2 and abs(r.mae - 7.0) < 1e-9
    assert abs(r.rmse - np.sqrt((1 + 169) / 2)) < 1e-9
    assert abs(r.mape - 100 / 13) < 1e-9


def test_stored_forecasts_keep_other_runs_and_replace_their_own(spark, sf0001, scratch):
    from casavista.plans import catalog, forecasting

    warehouse = f"{scratch}/warehouse"
    first, second = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = forecasting.store_forecasts(spark, sf0001, first, warehouse)
    n = rows.count()
    whole = rows.where("property_type is null").drop("created_at")
    intervals = forecasting.forecast_intervals(spark, sf0001)
    assert whole.count() == intervals.count() and whole.exceptAll(intervals).isEmpty()
    assert rows.where("property_type is not null").groupBy("region", "property_type").count() \
        .where("count <> 24").isEmpty()
    assert rows.where("lower_bound > predicted_value or predicted_value > upper_bound").isEmpty()
    forecasting.store_forecasts(spark, sf0001, second, warehouse)
    forecasting.store_forecasts(spark, sf0001, first, warehouse)
    assert forecasting.stored_forecasts(spark, warehouse).groupBy("created_at").count().orderBy("created_at") \
        .collect() == [(first, n), (second, n)]
    listed = {r.name: r.row_count for r in catalog.sql_catalog(spark, sf0001, warehouse).collect()}
    assert listed["forecasts"] == 2 * n


def test_forecasts_that_the_table_cannot_hold_are_named(spark):
    values = spark.createDataFrame(
        [("R", dt.date(2020, 1, 1), "avg_price", None, 1e11, 1.0, 2.0, "m"), ("R", None, "avg_price", None, 1.0, 0.0, 2.0, "m"),
         ("R", dt.date(2020, 1, 1), "avg_price", None, 1.0, 0.0, 2.0, "m")],
        "region string, forecast_date date, metric_type string, property_type string, predicted_value double, "
        "lower_bound double, upper_bound double, model_name string")
    assert [r.reasons for r in fc.storable_forecasts(values).collect()] == [
        ["predicted_value does not fit its storage type"], ["forecast_date missing"], []]


def test_exported_files_and_the_overlay_hold_the_forecasts(spark, sf0001, scratch):
    from casavista.plans import forecasting

    forecasts = forecasting.forecast_region_prices(spark, sf0001, "x", scratch).collect()
    regions = {r.region for r in forecasts}
    files = forecasting.export_forecast(spark, sf0001, "y", scratch).collect()
    assert {(r.region, r.row_count) for r in files} == {(region, 24) for region in regions}
    overlay = forecasting.forecast_overlay(spark, sf0001).where("segment = 'forecast'").collect()
    assert {(r.region, r.month): r.value for r in overlay} == {(r.region, r.month): r.predicted_mean for r in forecasts}
    split = forecasting.chronological_split(spark, sf0001).where("segment = 'train'")
    assert forecasting.forecast_overlay(spark, sf0001).where("segment = 'train'").count() == split.count()
