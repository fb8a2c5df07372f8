"""What changed between two snapshots of a price feed.

Both snapshots are reduced in one grouping by area, month and type, so each line is
read and moved once.  A NULL type is a type like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casavista.functions.columns import plain_decimal
from casavista.operators.cleaning import unpivot_wide_index
from casavista.schemas import PRICE_RANGE

KEYS = ["area", "month", "property_type"]


def newest_two(feed: DataFrame) -> tuple[object, object]:
    """The dates of the newest snapshot and of the one before it; None where there is none."""
    days = [r[0] for r in feed.select("snapshot_date").where("snapshot_date is not null").distinct()
            .orderBy(F.desc("snapshot_date")).limit(2).collect()]
    return tuple((days + [None, None])[:2])


def _in_range(price: Column) -> Column:
    return F.when(price.between(*PRICE_RANGE), price)


def index_prices(wide: DataFrame) -> DataFrame:
    """Prices of the home-value index: area, month, property_type, snapshot_date, seq, price.

    Months without a price have no rows.  Snapshots may differ in their month columns.
    """
    return unpivot_wide_index(wide).select(
        F.col("region_id").cast("string").alias("area"), F.trunc("date", "month").alias("month"),
        F.lit(None).cast("string").alias("property_type"), "snapshot_date", F.lit(0).cast("long").alias("seq"),
        _in_range(F.col("price")).alias("price"))


def tracker_prices(tracker: DataFrame) -> DataFrame:
    """Prices of the market tracker in the same columns; lines without a valid period are left out."""
    day = F.when(F.col("period_begin").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date("period_begin", "yyyy-MM-dd"))
    return tracker.select(
        F.col("region").alias("area"), F.trunc(day, "month").alias("month"),
        F.lower(F.trim("property_type")).alias("property_type"), "snapshot_date",
        F.col("row_seq").cast("long").alias("seq"), _in_range(plain_decimal("median_sale_price")).alias("price")) \
        .where("month is not null")


def price_revisions(prices: DataFrame, newest: object, previous: object) -> DataFrame:
    """Prices that are new, withdrawn or revised in the ``newest`` snapshot against the ``previous`` one.

    Of a snapshot's lines for one area, month and type the first counts, even if it has no price.
    Without a previous snapshot all prices are new.
    """
    def price_of(day: object) -> Column:
        mine = F.col("snapshot_date") == F.lit(day).cast("date")
        return F.min_by(F.struct("price"), F.when(mine, F.col("seq")))["price"]

    both = prices.where(F.col("snapshot_date").isin([d for d in (newest, previous) if d is not None])) \
        .groupBy(*KEYS).agg(price_of(previous).alias("old_price"), price_of(newest).alias("new_price"))
    old, new = F.col("old_price"), F.col("new_price")
    change = F.when(old.isNull() & new.isNotNull(), "new").when(old.isNotNull() & new.isNull(), "withdrawn") \
        .when(old != new, "revised")
    return both.withColumn("change", change).where("change is not null").select(
        *KEYS, "change", "old_price", "new_price",
        F.when(F.col("change") == "revised", F.try_divide(100 * (new - old), old)).alias("change_pct"))
