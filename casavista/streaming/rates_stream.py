"""Apply mortgage-rate fetches to the macro indicators table as they arrive.

Every fetch of a series whose region name resolves through the region
lookup is applied exactly as the batch load applies one fetch: observations
from 2000 on, numbers rounded to two decimals, empty values written as
NULL, other text rejected (the stored value stays).  All fetches of a
micro-batch are applied in one published version, which equals applying them
by ascending fetch time.  The version is noted with the micro-batch and its
number of rejected values, so a replayed micro-batch is skipped.

If the stored table that the updates started from has changed, all fetches are applied anew to it.

A fetch that arrives after newer ones never replaces a value that a newer one gave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casavista.operators import feeds as ops
from casavista.plans.feeds import apply_rate_rows, land_feed
from casavista.plans.loading import warehouse_for
from casavista.schemas import MACRO_INDICATORS
from casavista.sources.tables import MACRO_TABLE, RATE_FEED, REGION_LOOKUP_TABLE, read_table
from casavista.sources.versioned import VersionedTable, fingerprint
from casavista.streaming import arrivals


def land_new_fetches(spark: SparkSession, rate_feed: DataFrame, root: str) -> None:
    """Land the fetches that are not announced yet and announce them.

    A day's folder is replaced as a whole, so all fetches of its day land with a new one.
    """
    landing = f"{root}/landing"
    known = arrivals.announced(spark, f"{root}/arrivals")
    day = F.to_date("fetched_at")
    new = rate_feed.select("series_id", "fetched_at", day.alias("snapshot_date")).distinct()
    if known is not None:
        new = new.join(known.select("series_id", "fetched_at"), ["series_id", "fetched_at"], "left_anti")
    if new.isEmpty():
        return
    days = new.select(F.col("snapshot_date").alias("__day")).distinct()
    # The days are few; sent to every task, they spare moving the fetches of a day into one.
    land_feed(rate_feed.join(F.broadcast(days), day == F.col("__day"), "left_semi"), "rates", landing)
    arrivals.announce(f"{root}/arrivals", new.withColumn(
        "path", F.concat(F.lit(f"{landing}/rates/snapshot_day="), F.col("snapshot_date").cast("string"))))


def stream_rate_updates(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Apply every rate fetch, as it arrives, to the macro indicators table; return it."""
    warehouse = warehouse or warehouse_for(spark, tables_dir)
    root = f"{warehouse}/rate_updates"
    land_new_fetches(spark, read_table(spark, tables_dir, RATE_FEED), root)
    lookup = read_table(spark, tables_dir, REGION_LOOKUP_TABLE)
    seed = read_table(spark, tables_dir, MACRO_TABLE).select(*MACRO_INDICATORS.fieldNames())
    start = fingerprint(seed)
    table = VersionedTable(spark, f"{root}/macro_indicators", origin=start)
    progress = f"{root}/start={start}"

    def current() -> DataFrame:
        stored = table.read()
        return seed if stored is None else stored

    if arrivals.announced(spark, f"{root}/arrivals") is None:
        return current()

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        note = f"rate fetches of micro-batch {batch_id},"
        notes = table.notes()
        if notes is not None and not notes.where(F.col("note").startswith(note)).isEmpty():
            return
        paths = [r["path"] for r in batch.select("path").distinct().collect()]
        if not paths:
            return
        landed = spark.read.parquet(*paths).join(batch.select("series_id", "fetched_at"),
                                                 ["series_id", "fetched_at"], "left_semi")
        # Copies of one fetch collapse to one before their observations are read.
        fetches = landed.dropDuplicates(["series_id", "fetched_at"])
        rows = ops.rates_to_macro_rows(ops.explode_observations(fetches), lookup)
        runs = f"{progress}/fetches"
        earlier = None if notes is None else spark.read.option("basePath", runs) \
            .parquet(f"{runs}/batch=*/rates").where(F.col("batch") != batch_id)
        apply_rate_rows(table, current(), rows, None, f"{runs}/batch={batch_id}", note=note,
                        ts_col="fetched_at", earlier=earlier)

    arrivals.run_available(arrivals.arrival_stream(spark, f"{root}/arrivals"), apply_batch,
                           f"{progress}/_checkpoint")
    return current()
