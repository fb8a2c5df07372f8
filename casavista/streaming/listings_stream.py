"""Keep the listings table upserted as tracker snapshots arrive.

Each arriving snapshot is cleaned, validated and upserted with the
snapshot's date at midnight as its run time; rejected rows go to a
quarantine folder per snapshot.  Waiting snapshots are applied in ascending
date order, each as one published table version noted with its date.  A
micro-batch replayed after a restart skips the snapshots that have a version.

Progress belongs to the stored table that the updates started from.  If that table has
changed, all snapshots are applied anew to what it holds now.

A snapshot that arrives after newer ones changes only listings that none of
the newer ones held, so prices never go back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casavista.operators.cleaning import clean_market_tracker
from casavista.operators.quality import validate_listings
from casavista.operators.upsert import upsert_listings
from casavista.plans.feeds import land_feed
from casavista.plans.loading import warehouse_for
from casavista.schemas import LISTINGS
from casavista.sources.tables import LISTINGS_TABLE, TRACKER_FEED, read_table
from casavista.sources.versioned import VersionedTable, fingerprint
from casavista.streaming import arrivals


def _note(day: dt.date) -> str:
    return f"tracker snapshot {day.isoformat()}"


def land_new_tracker_snapshots(spark: SparkSession, tracker: DataFrame, root: str) -> None:
    """Land the snapshots that are not announced yet and announce them."""
    landing = f"{root}/landing"
    known = arrivals.announced(spark, f"{root}/arrivals")
    days = tracker.select("snapshot_date").distinct()
    if known is not None:
        days = days.join(known.select("snapshot_date"), "snapshot_date", "left_anti")
    new_days = [r["snapshot_date"] for r in days.collect()]
    if not new_days:
        return
    land_feed(tracker.where(F.col("snapshot_date").isin(new_days)), "tracker", landing)
    arrivals.announce(f"{root}/arrivals", spark.createDataFrame(
        [(d, f"{landing}/tracker/snapshot_day={d.isoformat()}") for d in new_days],
        "snapshot_date date, path string"))


def apply_tracker_snapshot(spark: SparkSession, table: VersionedTable, seed: DataFrame,
                           snapshot: DataFrame, day: dt.date, root: str) -> None:
    """Clean, validate and upsert one snapshot as a new version; quarantine rejects."""
    checked = f"{root}/checked"
    validate_listings(clean_market_tracker(snapshot)).write.mode("overwrite") \
        .parquet(f"{checked}/day={day.isoformat()}")
    everything = spark.read.parquet(checked)
    staged = everything.where(F.col("day") == F.lit(day))
    staged.where(~F.col("accepted")).drop("day").write.mode("overwrite") \
        .parquet(f"{root}/quarantine/day={day.isoformat()}")
    newer = everything.where(F.col("accepted") & (F.col("day") > F.lit(day))).select("listing_id")
    accepted = staged.where("accepted").join(newer, "listing_id", "left_anti")
    target = table.read()
    merged = upsert_listings(seed if target is None else target, accepted,
                             dt.datetime.combine(day, dt.time()), order="row_seq")
    table.commit(merged.drop("__action"), note=_note(day))


def stream_tracker_to_listings(spark: SparkSession, tables_dir: str,
                               warehouse: str | None = None) -> DataFrame:
    """Apply every tracker snapshot, as it arrives, to the listings table; return it."""
    root = f"{warehouse or warehouse_for(spark, tables_dir)}/tracker_updates"
    land_new_tracker_snapshots(spark, read_table(spark, tables_dir, TRACKER_FEED), root)
    seed = read_table(spark, tables_dir, LISTINGS_TABLE).select(*LISTINGS.fieldNames())
    start = fingerprint(seed)
    table = VersionedTable(spark, f"{root}/listings", origin=start)
    progress = f"{root}/start={start}"

    if arrivals.announced(spark, f"{root}/arrivals") is None:
        return seed

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # One arrival row per snapshot: a handful per micro-batch.
        for day, path in sorted({(r["snapshot_date"], r["path"]) for r in batch.collect()}):
            notes = table.notes()
            if notes is None or notes.where(F.col("note") == _note(day)).isEmpty():
                apply_tracker_snapshot(spark, table, seed, spark.read.parquet(path), day, progress)

    arrivals.run_available(arrivals.arrival_stream(spark, f"{root}/arrivals"), apply_batch,
                           f"{progress}/_checkpoint")
    current = table.read()
    return current if current is not None else seed
