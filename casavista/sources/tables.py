"""Reading the stored tables of a table folder.

A table folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a directory of part files).  Reads are lazy: Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTINGS_TABLE = "home_prices"
MACRO_TABLE = "macro_monthly"
REGION_LOOKUP_TABLE = "region_lookup"
WIDE_INDEX_FEED = "home_value_wide"
TRACKER_FEED = "market_tracker_raw"
RATE_FEED = "rate_feed"
CENSUS_FEED = "census_payload"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def resolve_region(spark: SparkSession, tables_dir: str, region: str | None) -> str | None:
    """Turn a lower-case region name into its code through the region lookup.

    A value that is not a known name is taken to be a code already.  The
    lookup is a small fixed table; resolving to a literal lets the filter
    reach the Parquet scan of the large tables.
    """
    if region is None:
        return None
    lookup = read_table(spark, tables_dir, REGION_LOOKUP_TABLE)
    hit = lookup.where(F.col("name") == F.lit(region)).select("state").limit(1).collect()
    return hit[0]["state"] if hit else region


def lookup_state_code(spark: SparkSession, tables_dir: str, name: str | None) -> str | None:
    """The state code of a lower-case region name, or None when unknown."""
    if name is None:
        return None
    lookup = read_table(spark, tables_dir, REGION_LOOKUP_TABLE)
    hit = lookup.where(F.col("name") == F.lit(name)).select("state").limit(1).collect()
    return hit[0]["state"] if hit else None
