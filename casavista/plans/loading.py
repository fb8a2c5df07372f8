"""Cleaning and loading jobs for the listings table.

``load_listings`` is the production load: it reads only the newest snapshot
of each price feed, cleans and validates the rows, writes rejected rows to a
quarantine with their reasons, upserts the accepted rows into the listings
table and publishes the new table version atomically, then records the load
audit.  The batch is staged once as Parquet in the run's folder, so the
quarantine, the upsert and the audit all read the same rows without
re-running the cleaning, and a restarted run starts from durable data.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casavista.operators import cleaning
from casavista.operators.quality import PRICE_REASON, VALIDATED_COLUMNS
from casavista.operators.quality import validate_listings as _validate
from casavista.operators.upsert import upsert_listings as upsert_op
from casavista.schemas import LISTINGS
from casavista.session import work_root
from casavista.sources.tables import (LISTINGS_TABLE, TRACKER_FEED,
                                      WIDE_INDEX_FEED, lookup_state_code, read_table)
from casavista.sources.versioned import VersionedTable


def warehouse_for(spark: SparkSession, tables_dir: str) -> str:
    """Default folder of the tables this library maintains for one source folder."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/warehouse/{digest}"


def _newest_days(wide: DataFrame, tracker: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Newest snapshot date of each price feed (two one-column aggregates)."""
    return (wide.agg(F.max("snapshot_date").alias("d")).first()["d"],
            tracker.agg(F.max("snapshot_date").alias("d")).first()["d"])


def _default_run_ts(days: tuple[dt.date | None, ...]) -> dt.datetime:
    """Midnight of the newest snapshot among the feeds: the default run time.

    Deriving it from the data makes a rerun on the same inputs write the
    same timestamps.
    """
    known = [d for d in days if d is not None]
    day = max(known) if known else dt.date(1970, 1, 1)
    return dt.datetime(day.year, day.month, day.day)


def _cleaned_batch(wide: DataFrame, tracker: DataFrame, days) -> DataFrame:
    return cleaning.combine_sources(cleaning.clean_wide_index(wide, newest=days[0]),
                                    cleaning.clean_market_tracker(tracker, newest=days[1]))


# --- single steps -----------------------------------------------------------

def latest_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest landed tracker snapshot, all columns unchanged."""
    return cleaning.latest_snapshot(read_table(spark, tables_dir, TRACKER_FEED))


def read_market_tracker(spark: SparkSession, tables_dir: str, region: str | None = "florida") -> DataFrame:
    """Tracker rows of one region's state code (exact match), or all rows.

    ``region`` is a lower-case region name; None or an unknown name keeps all.
    """
    tracker = read_table(spark, tables_dir, TRACKER_FEED)
    code = lookup_state_code(spark, tables_dir, region)
    if code is not None:
        tracker = tracker.where(F.col("state_code") == F.lit(code))
    return tracker.select("row_seq", "snapshot_date", "period_end", "region", "state_code",
                          "property_type", "median_sale_price")


def unpivot_wide_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide index as one row per area, snapshot and month with a numeric price."""
    return cleaning.unpivot_wide_index(read_table(spark, tables_dir, WIDE_INDEX_FEED))


def clean_wide_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows of the newest wide-index snapshot."""
    return cleaning.clean_wide_index(read_table(spark, tables_dir, WIDE_INDEX_FEED)).drop("region_id")


def clean_market_tracker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows of the newest tracker snapshot, one per listing id."""
    return cleaning.clean_market_tracker(read_table(spark, tables_dir, TRACKER_FEED))


def normalize_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw tracker property type with its stored value and acceptance."""
    return cleaning.normalize_property_type(read_table(spark, tables_dir, TRACKER_FEED))


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = read_table(spark, tables_dir, WIDE_INDEX_FEED)
    tracker = read_table(spark, tables_dir, TRACKER_FEED)
    return cleaning.combine_sources(cleaning.clean_wide_index(wide),
                                    cleaning.clean_market_tracker(tracker))


def combine_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned index rows followed by cleaned tracker rows, as one batch."""
    return _batch(spark, tables_dir).select(
        "source", "seq", "listing_id", "date", "region", "city", "property_type", "price",
        "sale_type", "ownership")


def validate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned row with its storage-typed values, acceptance and reasons."""
    return _validate(_batch(spark, tables_dir)).select(*VALIDATED_COLUMNS, "accepted", "reasons")


# --- loads ----------------------------------------------------------------------

@dataclass
class LoadResult:
    table: DataFrame
    audit: DataFrame
    quarantine: DataFrame
    version: int
    inserted: int
    updated: int


def _upsert_and_publish(table: VersionedTable, target: DataFrame, accepted: DataFrame,
                        run_ts: dt.datetime) -> tuple[int, int, int]:
    obs = Observation("upsert")
    merged = upsert_op(target, accepted, run_ts).observe(
        obs, F.count_if(F.col("__action") == "insert").alias("inserted"),
        F.count_if(F.col("__action") == "update").alias("updated"))
    def note() -> str:
        m = obs.get
        return (f"run_ts={run_ts.isoformat()} inserted={int(m.get('inserted') or 0)} "
                f"updated={int(m.get('updated') or 0)}")

    version = table.commit(merged.drop("__action"), note=note)
    m = obs.get
    return version, int(m.get("inserted") or 0), int(m.get("updated") or 0)


def run_listings_load(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                      warehouse: str | None = None) -> LoadResult:
    """Load the newest snapshots of both price feeds into the listings table.

    The target is the stored table as given, so equal inputs give an equal
    result whatever was loaded before.
    """
    warehouse = warehouse or warehouse_for(spark, tables_dir)
    wide = read_table(spark, tables_dir, WIDE_INDEX_FEED)
    tracker = read_table(spark, tables_dir, TRACKER_FEED)
    days = _newest_days(wide, tracker)
    run_ts = run_ts or _default_run_ts(days)
    run_dir = f"{warehouse}/listings_runs/run-{run_ts:%Y%m%dT%H%M%S}"

    batch = _cleaned_batch(wide, tracker, days)
    _validate(batch).write.mode("overwrite").parquet(f"{run_dir}/batch")
    staged = spark.read.parquet(f"{run_dir}/batch")

    rejected = staged.where(~F.col("accepted")).select(*VALIDATED_COLUMNS, "source", "seq", "reasons")
    rejected.write.mode("overwrite").parquet(f"{run_dir}/quarantine")

    table = VersionedTable(spark, f"{warehouse}/listings")
    target = read_table(spark, tables_dir, LISTINGS_TABLE).select(*LISTINGS.fieldNames())
    accepted = staged.where(F.col("accepted"))
    version, inserted, updated = _upsert_and_publish(table, target, accepted, run_ts)

    audit = _audit(staged, days)
    audit.write.mode("overwrite").parquet(f"{run_dir}/audit")
    return LoadResult(table=table.read(version), audit=spark.read.parquet(f"{run_dir}/audit"),
                      quarantine=spark.read.parquet(f"{run_dir}/quarantine"), version=version,
                      inserted=inserted, updated=updated)


def _audit(staged: DataFrame, days) -> DataFrame:
    """Rows received, removed, failed and loaded per source, plus a total row."""
    price_fail = F.array_contains("reasons", PRICE_REASON)
    per = staged.groupBy("source").agg(
        F.count("*").alias("received"),
        F.count_if(~F.col("accepted") & price_fail).alias("removed"),
        F.count_if(~F.col("accepted") & ~price_fail).alias("failed"),
        F.count_if(F.col("accepted")).alias("loaded"))
    has_wide, has_tracker = (int(d is not None) for d in days)
    spark = staged.sparkSession
    sources = spark.createDataFrame([("index", has_wide), ("tracker", has_tracker)],
                                    "source string, files_read int")
    per = sources.join(per, "source", "left").select(
        "source", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                    for c in ["received", "removed", "failed", "loaded"]], "files_read")
    total = per.agg(F.lit("total").alias("source"),
                    *[F.sum(c).cast("long").alias(c) for c in ["received", "removed", "failed", "loaded"]],
                    F.sum("files_read").cast("int").alias("files_read"))
    return per.unionByName(total)


def load_listings(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                  warehouse: str | None = None) -> DataFrame:
    """The listings table after loading the newest snapshots of both price feeds."""
    return run_listings_load(spark, tables_dir, run_ts, warehouse).table


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source counts of a listings load: received, removed, failed, loaded.

    The counts follow from the cleaned batch alone, so nothing is merged or published.
    """
    wide = read_table(spark, tables_dir, WIDE_INDEX_FEED)
    tracker = read_table(spark, tables_dir, TRACKER_FEED)
    days = _newest_days(wide, tracker)
    return _audit(_validate(_cleaned_batch(wide, tracker, days)), days).orderBy("source")


def upsert_listings(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                    warehouse: str | None = None) -> DataFrame:
    """The stored listings table with this batch's accepted rows merged in.

    The target is the stored table as given; the result is published as a
    new version of the ``upserted_listings`` table in the warehouse.
    """
    warehouse = warehouse or warehouse_for(spark, tables_dir)
    wide = read_table(spark, tables_dir, WIDE_INDEX_FEED)
    tracker = read_table(spark, tables_dir, TRACKER_FEED)
    days = _newest_days(wide, tracker)
    run_ts = run_ts or _default_run_ts(days)
    accepted = _validate(_cleaned_batch(wide, tracker, days)).where(F.col("accepted"))
    target = read_table(spark, tables_dir, LISTINGS_TABLE).select(*LISTINGS.fieldNames())
    table = VersionedTable(spark, f"{warehouse}/upserted_listings")
    version, _, _ = _upsert_and_publish(table, target, accepted, run_ts)
    return table.read(version)



# --- what the single steps return, in SQL ----------------------------------------

# Text of a finite number in plain decimal notation (as functions.columns).
_PLAIN = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"

LATEST_SNAPSHOT_ROWS_SQL = """
SELECT * FROM market_tracker_raw
WHERE snapshot_date = (SELECT max(snapshot_date) FROM market_tracker_raw)
"""

READ_MARKET_TRACKER_SQL = """
SELECT row_seq, snapshot_date, period_end, region, state_code, property_type, median_sale_price
FROM market_tracker_raw
WHERE state_code = (SELECT state FROM region_lookup WHERE name = 'florida')
"""

_NORMALIZED = """CASE lower(property_type)
         WHEN 'single family residential' THEN 'independent'
         WHEN 'condo/co-op' THEN 'condo'
         ELSE lower(property_type) END"""

NORMALIZE_PROPERTY_TYPE_SQL = f"""
SELECT raw_value, normalized,
       normalized IS NULL OR normalized IN ('apartment', 'independent', 'condo', 'townhouse', 'other')
         AS accepted,
       rows
FROM (SELECT property_type AS raw_value, {_NORMALIZED} AS normalized, count(*) AS rows
      FROM market_tracker_raw GROUP BY 1, 2)
"""

_UNPIVOTED = f"""u AS (
  SELECT region_id, size_rank, region_name, region_type, state_name, snapshot_date,
         CAST(strptime(substr(col, 3), '%Y_%m_%d') AS DATE) AS date,
         CAST(cell AS DOUBLE) AS price
  FROM (UNPIVOT (SELECT * FROM home_value_wide {{where}})
        ON COLUMNS('^m_') INTO NAME col VALUE cell)
  WHERE regexp_full_match(cell, {_PLAIN}))"""

UNPIVOT_WIDE_INDEX_SQL = "WITH " + _UNPIVOTED.format(where="") + "\nSELECT * FROM u\n"

CLEAN_WIDE_INDEX_SQL = "WITH " + _UNPIVOTED.format(
    where="WHERE snapshot_date = (SELECT max(snapshot_date) FROM home_value_wide)") + """
SELECT substr(md5('zillow_' || CAST(region_id AS VARCHAR) || '_' || strftime(date, '%Y-%m-%d')
                  || ' 00:00:00'), 1, 16) AS listing_id,
       date, state_name AS region, region_name AS city, 'condo' AS property_type, price,
       CAST(NULL AS DOUBLE) AS tax, 'sale' AS sale_type, 'unknown' AS ownership,
       CAST(NULL AS INTEGER) AS bedrooms, CAST(NULL AS DOUBLE) AS bathrooms,
       CAST(NULL AS INTEGER) AS sqft
FROM u
"""

CLEAN_MARKET_TRACKER_SQL = f"""
WITH s AS (
  SELECT *, CAST(try_strptime(period_end, '%Y-%m-%d') AS DATE) AS d
  FROM market_tracker_raw
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM market_tracker_raw)
    AND regexp_full_match(period_end, '\\d{{4}}-\\d{{2}}-\\d{{2}}')),
c AS (
  SELECT substr(md5('redfin_' || region || '_' || strftime(d, '%Y-%m-%d') || ' 00:00:00'), 1, 16)
           AS listing_id,
         d AS date, state_code AS region, region AS city, {_NORMALIZED} AS property_type,
         CASE WHEN regexp_full_match(median_sale_price, {_PLAIN})
              THEN CAST(median_sale_price AS DOUBLE) END AS price,
         row_seq
  FROM s WHERE d IS NOT NULL)
SELECT listing_id, date, region, city, property_type, price, CAST(NULL AS DOUBLE) AS tax,
       'sale' AS sale_type, 'unknown' AS ownership, CAST(NULL AS INTEGER) AS bedrooms,
       CAST(NULL AS DOUBLE) AS bathrooms, CAST(NULL AS INTEGER) AS sqft, row_seq
FROM c
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY row_seq) = 1
"""
