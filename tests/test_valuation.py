"""Estimated prices come from other homes only, and beat the median of the region and year."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from casavista.operators.valuation import value_listings
from casavista.plans import markets

HOMES = ("listing_id string, date date, region string, property_type string, bedrooms int, bathrooms double, "
         "sqft int, price double")


def _estimates(listings) -> dict[str, float]:
    return {r.listing_id: r.estimated_price for r in value_listings(listings).collect()}


def _error_of_medians(sales) -> float:
    """The mean error of taking the median of the other homes of the region and year, or else of all others."""
    prices = np.log(sales["price"].to_numpy(dtype=float))
    missed = []
    for rows in sales.reset_index(drop=True).groupby(["region", "year"]).indices.values():
        for i in rows:
            others = np.setdiff1d(rows, [i]) if len(rows) > 1 else np.delete(np.arange(len(prices)), i)
            missed.append(abs(np.log(np.median(np.exp(prices[others]))) - prices[i]))
    return float(np.mean(missed))


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_estimates_beat_the_median_of_region_and_year(spark, request, folder):
    tables = request.getfixturevalue(folder)
    sales = spark.read.parquet(f"{tables}/home_prices.parquet").where("sale_type = 'sale'")
    found = markets.value_listings(spark, tables)
    assert found.count() == sales.count()
    assert found.where("estimated_price is null or not estimated_price > 0").isEmpty()
    assert found.where("price is null and deviation_pct is not null").isEmpty()
    error = found.where("price > 0").agg(F.avg(F.abs(F.ln(F.col("estimated_price") / F.col("price"))))).first()[0]
    priced = sales.where("price > 0").select("region", F.year("date").alias("year"), "price").toPandas()
    assert error <= 0.95 * _error_of_medians(priced)


def test_a_price_never_enters_its_own_estimate(spark, sf0001):
    sales = spark.read.parquet(f"{sf0001}/home_prices.parquet").where("sale_type = 'sale'")
    before = _estimates(sales)
    for listing in [r.listing_id for r in sales.where("price > 0").orderBy("listing_id").limit(3).collect()]:
        dearer = F.when(F.col("listing_id") == listing, F.lit(99_999_999)).otherwise(F.col("price"))
        after = _estimates(sales.withColumn("price", dearer.cast("decimal(12,2)")))
        assert after[listing] == before[listing]
        assert after != before


def test_few_or_odd_homes_still_get_an_estimate(spark):
    def homes(*prices):
        return spark.createDataFrame([(f"h{i}", None, None, None, None, None, 0, p) for i, p in enumerate(prices)], HOMES)

    assert value_listings(homes()).isEmpty()
    assert _estimates(homes(None, 0.0)) == {"h0": 1.0, "h1": 1.0}
    alone = _estimates(homes(500.0, None))
    assert alone["h0"] == 1.0 and alone["h1"] == pytest.approx(500, rel=1e-5)
    pair = _estimates(homes(500.0, 700.0))
    assert pair == {"h0": pytest.approx(700, rel=1e-5), "h1": pytest.approx(500, rel=1e-5)}
    rows = value_listings(homes(100.0, 100.0, 100.0, 150.0, 0.0, None)).orderBy("listing_id").collect()
    assert rows[4].deviation_pct == -100 and rows[5].deviation_pct is None
    assert rows[3].deviation_pct == pytest.approx(50, rel=1e-3)
