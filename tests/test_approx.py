"""Approximate medians stay within their rank band; other columns are exact."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from casavista.operators import reports as ops


def _within_band(values, median):
    """True when ``median`` is a value at a middle rank, or at a rank within 1% of it."""
    xs = sorted(values)
    n = len(xs)
    mid = (n + 1) / 2
    tol = max(0.01 * n, 0.5)
    return any(abs((i + 1) - mid) <= tol + 1e-9 and x == median for i, x in enumerate(xs))


def test_approx_yearly_trends_band_and_exact_columns(spark, sf001):
    listings = spark.read.parquet(os.path.join(sf001, "home_prices.parquet"))
    approx = {(r.region, r.year): r for r in ops.approx_yearly_price_trends(listings).collect()}
    exact = {(r.region, r.year): r for r in ops.yearly_price_trends(listings).collect()}
    assert approx.keys() == exact.keys()
    prices = {}
    for r in (listings.where("price is not null").select("region", F.year("date").alias("y"),
                                                         F.col("price").cast("double").alias("p"))
              .collect()):
        prices.setdefault((r.region, r.y), []).append(r.p)
    for k, a in approx.items():
        e = exact[k]
        assert (a.listing_count, a.min_price, a.max_price) == (e.listing_count, e.min_price, e.max_price)
        assert abs(a.avg_price - e.avg_price) <= 1e-6 * abs(e.avg_price)
        assert _within_band(prices[k], a.median_price)


def test_approx_top_regions_matches_exact_outside_band(spark, sf001):
    listings = spark.read.parquet(os.path.join(sf001, "home_prices.parquet"))
    got = [r.region for r in ops.approx_top_regions(listings).collect()]
    want = [r.region for r in ops.top_regions(listings).collect()]
    assert len(got) == len(want)
    assert len(set(got) ^ set(want)) <= 2


def test_small_groups_get_one_of_their_values(spark):
    df = spark.createDataFrame([("a", 1.01), ("a", 1.02), ("b", 3.0), ("b", 1.0), ("b", 2.0),
                                ("c", None)], "region string, price double")
    from casavista.operators.quantiles import grouped_approx_median
    got = {r.region: r.median_price for r in grouped_approx_median(df, ["region"], "price").collect()}
    assert got["a"] == 1.01 and got["b"] == 2.0 and got["c"] is None
