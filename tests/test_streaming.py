"""Streaming jobs equal applying each arrival in order with the batch operators."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from casavista.operators import feeds as feed_ops
from casavista.operators.cleaning import clean_market_tracker
from casavista.operators.quality import validate_listings
from casavista.operators.upsert import upsert_listings, upsert_macro_rates
from casavista.schemas import LISTINGS, MACRO_INDICATORS
from casavista.sources.versioned import VersionedTable
from casavista.streaming.listings_stream import stream_tracker_to_listings
from casavista.streaming.rates_stream import stream_rate_updates


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tracker_stream_equals_sequential_loads(spark, sf0001, scratch):
    tracker = spark.read.parquet(os.path.join(sf0001, "market_tracker_raw.parquet"))
    table = spark.read.parquet(os.path.join(sf0001, "home_prices.parquet")).select(*LISTINGS.fieldNames())
    days = sorted(r[0] for r in tracker.select("snapshot_date").distinct().collect())
    for day in days:
        snap = tracker.where(F.col("snapshot_date") == day)
        checked = validate_listings(clean_market_tracker(snap)).where("accepted")
        table = upsert_listings(table, checked, dt.datetime(day.year, day.month, day.day),
                                order="row_seq").drop("__action")
        table = spark.createDataFrame(table.collect(), LISTINGS)
    got = stream_tracker_to_listings(spark, sf0001, scratch)
    _same(got.select(*LISTINGS.fieldNames()), table)
    assert VersionedTable(spark, f"{scratch}/tracker_updates/listings").current_version() == len(days)
    again = stream_tracker_to_listings(spark, sf0001, scratch)
    _same(again, got)


def test_rate_stream_equals_sequential_fetches(spark, sf0001, scratch):
    feed = spark.read.parquet(os.path.join(sf0001, "rate_feed.parquet"))
    lookup = spark.read.parquet(os.path.join(sf0001, "region_lookup.parquet"))
    table = (spark.read.parquet(os.path.join(sf0001, "macro_monthly.parquet"))
             .select(*MACRO_INDICATORS.fieldNames()))
    fetches = sorted((r.fetched_at, r.series_id) for r in
                     feed.select("fetched_at", "series_id").distinct().collect())
    for ts, series in fetches:
        one = feed.where((F.col("series_id") == series) & (F.col("fetched_at") == ts)).limit(1)
        rows = feed_ops.rates_to_macro_rows(feed_ops.explode_observations(one), lookup)
        table = upsert_macro_rates(table, rows.where("accepted"), ts).drop("__action")
        table = spark.createDataFrame(table.collect(), MACRO_INDICATORS)
    got = stream_rate_updates(spark, sf0001, scratch)
    _same(got, table)
    _same(stream_rate_updates(spark, sf0001, scratch), got)


def _feed_folder(spark, sf0001, folder, **changed):
    """A table folder with some tables replaced by rows that the test chose."""
    for name in ("market_tracker_raw", "home_prices", "rate_feed", "region_lookup", "macro_monthly"):
        table = changed.get(name)
        if table is None:
            table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_late_snapshot_keeps_newer_prices(spark, sf0001, scratch, tmp_path):
    tracker = spark.read.parquet(os.path.join(sf0001, "market_tracker_raw.parquet"))
    newest = tracker.agg(F.max("snapshot_date")).first()[0]
    none = _feed_folder(spark, sf0001, tmp_path / "none", market_tracker_raw=tracker.limit(0))
    seed = spark.read.parquet(f"{none}/home_prices.parquet").select(*LISTINGS.fieldNames())
    _same(stream_tracker_to_listings(spark, none, scratch), seed)
    only_new = _feed_folder(spark, sf0001, tmp_path / "new",
                            market_tracker_raw=tracker.where(F.col("snapshot_date") == newest))
    first = stream_tracker_to_listings(spark, only_new, scratch).select("listing_id", "price", "updated_at")
    touched = first.where(F.col("updated_at") == F.lit(newest).cast("timestamp_ntz"))
    assert touched.count() > 0
    late = stream_tracker_to_listings(spark, sf0001, scratch).select(*touched.columns)
    assert touched.exceptAll(late).count() == 0
    assert late.count() >= first.count()


def test_late_fetch_keeps_newer_rates(spark, sf0001, scratch, tmp_path):
    feed = spark.read.parquet(os.path.join(sf0001, "rate_feed.parquet"))
    newest = feed_ops.latest_fetches(feed)
    only_new = _feed_folder(spark, sf0001, tmp_path / "new", rate_feed=newest)
    first = stream_rate_updates(spark, only_new, scratch).select("region", "date", "mortgage_rate")
    given = feed_ops.rates_to_macro_rows(
        feed_ops.explode_observations(newest), spark.read.parquet(os.path.join(sf0001, "region_lookup.parquet")))
    touched = first.join(given.where("accepted").select("region", "date"), ["region", "date"], "left_semi")
    assert touched.count() > 0
    late = stream_rate_updates(spark, sf0001, scratch).select(*touched.columns)
    assert touched.exceptAll(late).count() == 0


def test_a_changed_start_begins_anew(spark, sf0001, scratch, tmp_path):
    stored = spark.read.parquet(os.path.join(sf0001, "macro_monthly.parquet"))
    changed = _feed_folder(spark, sf0001, tmp_path / "macro", macro_monthly=stored.withColumn("population", F.lit(7)))
    before = stream_rate_updates(spark, sf0001, scratch)
    after = stream_rate_updates(spark, changed, scratch)
    _same(after.drop("population"), before.drop("population"))
    keys = stored.select("region", "date").distinct()
    assert {r[0] for r in after.join(keys, ["region", "date"]).select("population").distinct().collect()} == {7}
    _same(stream_rate_updates(spark, sf0001, scratch), before)

    prices = spark.read.parquet(os.path.join(sf0001, "home_prices.parquet"))
    fewer = _feed_folder(spark, sf0001, tmp_path / "listings", home_prices=prices.where("region <> 'TX'"))
    stream_tracker_to_listings(spark, sf0001, scratch)
    _same(stream_tracker_to_listings(spark, fewer, scratch), stream_tracker_to_listings(spark, fewer, str(tmp_path / "new")))
