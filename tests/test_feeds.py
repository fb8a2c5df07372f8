"""Landing round trips, census parsing, summary lines and report exports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from casavista.operators.feeds import parse_census_payloads, rates_to_macro_rows
from casavista.plans import bundles, feeds


def test_landing_round_trip_and_day_replacement(spark, sf0001, scratch):
    out = feeds.land_raw_snapshots(spark, sf0001, scratch)
    rows = {(r.source, r.snapshot_date): r.row_count for r in out.collect()}
    tracker = spark.read.parquet(os.path.join(sf0001, "market_tracker_raw.parquet"))
    days = sorted(r[0] for r in tracker.select("snapshot_date").distinct().collect())
    for d in days:
        landed = spark.read.parquet(f"{scratch}/tracker/snapshot_day={d.isoformat()}")
        want = tracker.where(F.col("snapshot_date") == d)
        assert landed.columns == tracker.columns
        assert rows[("tracker", d)] == want.count()
        assert landed.exceptAll(want).count() == 0 and want.exceptAll(landed).count() == 0
    # Landing only the newest day again replaces that day and keeps the older one.
    newest = tracker.where(F.col("snapshot_date") == days[-1]).limit(5)
    feeds.land_feed(newest, "tracker", scratch)
    assert spark.read.parquet(f"{scratch}/tracker/snapshot_day={days[-1].isoformat()}").count() == 5
    assert spark.read.parquet(f"{scratch}/tracker/snapshot_day={days[0].isoformat()}").count() == \
        rows[("tracker", days[0])]


def test_census_payloads(spark):
    # Payloads made up for the test: a normal row, placeholders, header only, a repeated row.
    head = '["NAME","B25001_001E","B25002_001E","B25003_001E","B25003_002E","B25003_003E","state"]'
    rows = [
        (2020, "01", f'[{head},["Alabama","10","9","9","5","4","01"]]'),
        (2020, "02", f'[{head},["Alaska",null,"-666666666","x1","5","4","02"]]'),
        (2021, "04", f'[{head}]'),
        (2021, "05", f'[{head},["Ark","1","1","1","1","0","05"],["Ark","1","1","1","1","0","05"]]'),
    ]
    df = spark.createDataFrame(rows, "year int, state_fips string, payload string")
    out = parse_census_payloads(df).orderBy("state_fips").collect()
    assert [r.state_fips for r in out] == ["01", "02", "05", "05"]
    assert (out[0].housing_units, out[0].renter_occupied) == (10, 4)
    assert (out[1].housing_units, out[1].occupancy_total, out[1].tenure_total) == (None, None, None)


def test_rate_values(spark):
    obs = spark.createDataFrame(
        [("S", "florida", dt.datetime(2025, 1, 1), dt.date(2020, 1, 2), v, None)
         for v in ["6.5", "", ".", None, "6.855", "n/a"]],
        "series_id string, region_name string, fetched_at timestamp_ntz, date date, value string, rate double")
    lookup = spark.createDataFrame([("florida", "FL", ["a"], "12")],
                                   "name string, state string, cities array<string>, census_fips string")
    got = [(r.value, r.mortgage_rate, r.accepted) for r in rates_to_macro_rows(obs, lookup).collect()]
    from decimal import Decimal
    assert ("6.5", Decimal("6.50"), True) in got and ("", None, True) in got
    assert (None, None, True) in got and ("6.855", Decimal("6.86"), True) in got
    assert (".", None, False) in got and ("n/a", None, False) in got


def test_summary_lines(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [("a", dt.date(2023, 5, 1), "X", 100.0), ("b", dt.date(2023, 6, 1), "Y", 200.0),
            ("c", dt.date(2023, 6, 1), "Y", 200.0), ("d", dt.date(2023, 7, 1), "Y", 200.0),
            ("e", dt.date(2001, 7, 1), "Y", None)]
    df = spark.createDataFrame(rows, "listing_id string, date date, region string, price double") \
        .withColumn("price", F.col("price").cast("decimal(12,2)")).withColumn("created_at", F.lit(ts))
    got = [(r.line, r.label, r.value) for r in bundles.summary_lines(df).collect()]
    assert got == [(1, "Total Listings in Database", "5"), (2, "Total Regions", "2"),
                   (3, "Date Range", "2001-07-01 to 2023-07-01"), (4, "Latest Year", "2023"),
                   (5, "Average Price", "$150.00"), (6, "Median Price", "$150.00"),
                   (7, "Listings", "4")]
    empty = bundles.summary_lines(df.where("price is null"))
    assert [r.line for r in empty.collect()] == [1, 2, 3]


def test_export_writes_headers_for_empty_reports(spark, sf0001, scratch):
    out = {r.report: r for r in bundles.export_report_files(
        spark, sf0001, region="NO-SUCH-REGION", run_stamp="t", out_dir=scratch).collect()}
    assert set(out) == {"rent_own", "property_types", "ownership", "yearly_trends", "monthly_series"}
    assert all(r.row_count == 0 for r in out.values())
    assert out["yearly_trends"].columns[-1] == "yoy_growth_pct"


def test_export_counts_match_written_files(spark, sf0001, scratch):
    out = {r.report: r for r in bundles.export_report_files(
        spark, sf0001, run_stamp="c", out_dir=scratch).collect()}
    for name, r in out.items():
        back = spark.read.option("header", True).csv(f"{scratch}/run-c/{name}")
        assert back.count() == r.row_count > 0
        assert back.columns == r.columns


def test_bundle_numbers_rows_in_order_without_gathering_them(spark, scratch):
    def spread(df):
        return df.repartitionByRange(4, "id").sortWithinPartitions("id")

    out = bundles._bundle(spark, spark.range(1000), {"a": spread, "b": lambda df: spread(df.where("id > 989"))}, scratch)
    got = [(r.analysis, r.row, r.record) for r in out.collect()]
    assert got == [("a", i + 1, f'{{"id":{i}}}') for i in range(1000)] + \
        [("b", i + 1, f'{{"id":{i + 990}}}') for i in range(10)]
    assert spark.read.parquet(f"{scratch}/a").select(F.input_file_name()).distinct().count() == 4


def test_landing_writes_the_days_of_a_task_without_sorting_its_rows(spark, scratch):
    rows = spark.range(100, numPartitions=2).selectExpr("id", "date_add(DATE'2024-01-01', int(id % 5)) AS snapshot_date")
    before = spark.conf.get(feeds.OPEN_FILES)
    feeds.land_feed(rows, "tracker", scratch)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "snapshot_day" in plan and "Sort" not in plan
    assert spark.conf.get(feeds.OPEN_FILES) == before
    landed = spark.read.parquet(f"{scratch}/tracker")
    assert landed.where("snapshot_day = snapshot_date").count() == 100
    assert landed.select("id").distinct().count() == 100


def test_landed_rows_are_counted_before_their_days_are_looked_up(spark, sf0001, scratch):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        out = feeds.land_raw_snapshots(spark, sf0001, scratch)
        plan = out._jdf.queryExecution().optimizedPlan().toString()
        sources = {r.source for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sources == {"index", "tracker", "rates", "census"}
    assert plan.count("Join LeftSemi") == 4 and plan.index("Join LeftSemi") < plan.index("count(1)")
