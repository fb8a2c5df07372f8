"""The distributed exact median equals a brute-force median, hot groups included."""

from __future__ import annotations

import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from casavista.operators import quantiles
from casavista.operators.quantiles import grouped_median


@pytest.mark.parametrize("bound", [quantiles.BROADCAST_MAX_ROWS, 0],
                         ids=["broadcast-bounds", "shuffled-bounds"])
def test_median_matches_brute_force_on_skewed_groups(spark, monkeypatch, bound):
    # A bound of zero groups sends the bounds through a shuffle join instead.
    monkeypatch.setattr(quantiles, "BROADCAST_MAX_ROWS", bound)
    rng = random.Random(5)
    rows = []
    # One hot group holds most rows, with many ties; small groups, a NULL key
    # and a group without values are mixed in.
    for _ in range(30000):
        rows.append(("hot", float(rng.choice([100, 200, 250, 250, 300, 1000]) + rng.randint(0, 3))))
    for g in range(40):
        for _ in range(rng.randint(1, 9)):
            rows.append((f"g{g}", round(rng.uniform(0, 1e6), 2)))
    rows += [(None, 5.0), (None, 7.0), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(13)
    got = {r.k: r.median_price for r in
           grouped_median(df, ["k"], "v", aggs=[F.count("*").alias("n")]).collect()}
    want = {}
    for k, v in rows:
        want.setdefault(k, []).append(v)
    for k, vs in want.items():
        vals = [x for x in vs if x is not None]
        expected = statistics.median(vals) if vals else None
        assert (got[k] is None) == (expected is None), k
        if expected is not None:
            assert abs(got[k] - expected) < 1e-9, (k, got[k], expected)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "home_prices.parquet"))
    a = grouped_median(df, ["region"], "price").collect()
    b = grouped_median(df.repartition(37, "listing_id"), ["region"], "price").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from casavista.plans import loading, reports
    plan = loading.read_market_tracker(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(state_code), EqualTo(state_code,FL)]" in plan
    plan = reports.top_cities(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<region:string,city:string,price:decimal(12,2)>" in plan
    assert "EqualTo(region,FL)" in plan


def test_rows_are_not_shuffled_to_meet_the_band(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "home_prices.parquet"))
    plan = grouped_median(df, ["region"], "price")._jdf.queryExecution().sparkPlan().toString()
    # The checkpointed bounds are the broadcast side; the listing rows stream past them.
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan
    assert "Scan ExistingRDD" in plan


def test_median_without_group_keys(spark):
    vals = [3.0, 1.0, None, 4.0, 1.0, 5.0, 9.0, 2.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    [row] = grouped_median(df, [], "v", aggs=[F.count("*").alias("n")]).collect()
    assert row.n == 8
    assert row.median_price == statistics.median([v for v in vals if v is not None])
    # Only NULL values: the one overall row keeps its count and a NULL median.
    nulls = spark.createDataFrame([(None,), (None,)], "v double")
    [row] = grouped_median(nulls, [], "v", aggs=[F.count("*").alias("n")]).collect()
    assert row.n == 2 and row.median_price is None
