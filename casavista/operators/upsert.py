"""Set-based upserts of a batch into a stored table.

The batch is first reduced to one row per key (map-side partial
aggregation, so repeated keys never gather in one task).  A listings batch
within a checked number of keys is broadcast: the target's rows are updated
where they are scanned and never shuffled.  A larger one is joined once with
the target on the key.  The result is the whole new table, ready to be written
as a new version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casavista.operators.quantiles import materialized
from casavista.schemas import LISTINGS, MACRO_INDICATORS

LISTING_ATTRIBUTES = ["date", "region", "city", "property_type", "tax", "sale_type",
                      "ownership", "bedrooms", "bathrooms", "sqft"]
#: Most keys of a batch that is sent to every executor: about 100 bytes each, for the price and time alone.
BROADCAST_MAX_KEYS = 500_000


def _ts(run_ts: dt.datetime) -> Column:
    return F.lit(run_ts).cast("timestamp_ntz")


def upsert_listings(target: DataFrame, batch: DataFrame, run_ts: dt.datetime | None,
                    order: str | Column = "seq", ts_col: str | None = None,
                    max_keys: int = BROADCAST_MAX_KEYS) -> DataFrame:
    """Merge accepted listing rows into ``target`` by ``listing_id``.

    Per key, the batch's first row (smallest ``order``) gives every attribute
    and its last row gives the price.  A new key is inserted with
    ``created_at = updated_at = run_ts``; an existing key changes only
    ``price`` and ``updated_at``.  Target rows without batch rows stay as
    they are.  Returns the new table plus an ``__action`` column (insert,
    update or keep) for counting.

    With ``ts_col`` each batch row carries its own run time (a batch that
    stacks several snapshots): a new key is created at its first row's time
    and every key is updated at its last row's time, which equals applying
    the snapshots one after another.
    """
    ts_row = F.col(ts_col).cast("timestamp_ntz") if ts_col else _ts(run_ts)
    reduced = (batch.withColumn("__ts", ts_row).groupBy("listing_id")
               .agg(F.min_by(F.struct(*LISTING_ATTRIBUTES), order).alias("__first"),
                    F.max_by("price", order).alias("__price"),
                    F.min_by("__ts", order).alias("__created"),
                    F.max_by("__ts", order).alias("__updated")))
    reduced, keys = materialized(reduced)
    if keys <= max_keys:
        return _update_in_place(target, reduced)
    t = target.select(*[F.col(c).alias("t_" + c) for c in LISTINGS.fieldNames()])
    j = t.join(reduced, t["t_listing_id"] == reduced["listing_id"], "full_outer")
    in_t = F.col("t_listing_id").isNotNull()
    in_b = F.col("listing_id").isNotNull()

    cols = [F.coalesce("t_listing_id", "listing_id").alias("listing_id")]
    for c in LISTING_ATTRIBUTES:
        cols.append(F.when(in_t, F.col("t_" + c)).otherwise(F.col("__first." + c))
                    .cast(LISTINGS[c].dataType).alias(c))
    cols += [
        F.when(in_b, F.col("__price")).otherwise(F.col("t_price")).cast("decimal(12,2)").alias("price"),
        F.when(in_t, F.col("t_created_at")).otherwise(F.col("__created")).alias("created_at"),
        F.when(in_b, F.col("__updated")).otherwise(F.col("t_updated_at")).alias("updated_at"),
        F.when(in_t & in_b, "update").when(in_b, "insert").otherwise("keep").alias("__action"),
    ]
    return j.select(*cols).select(*LISTINGS.fieldNames(), "__action")


def _update_in_place(target: DataFrame, reduced: DataFrame) -> DataFrame:
    """Merge a batch that fits on every executor, without moving the target's rows.

    Only the few keys that the target already has come back from its scan, to tell
    which of the batch are new.
    """
    changes = F.broadcast(reduced.select("listing_id", "__price", "__updated"))
    hit = F.col("__updated").isNotNull()
    kept = target.join(changes, "listing_id", "left").select(
        "listing_id", *[F.col(c).cast(LISTINGS[c].dataType).alias(c) for c in LISTING_ATTRIBUTES],
        F.when(hit, F.col("__price")).otherwise(F.col("price")).cast("decimal(12,2)").alias("price"), "created_at",
        F.when(hit, F.col("__updated")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(hit, "update").otherwise("keep").alias("__action"))
    known = target.select("listing_id").join(F.broadcast(reduced.select("listing_id")), "listing_id", "left_semi")
    new = reduced.join(F.broadcast(known), "listing_id", "left_anti").select(
        "listing_id", *[F.col("__first." + c).cast(LISTINGS[c].dataType).alias(c) for c in LISTING_ATTRIBUTES],
        F.col("__price").cast("decimal(12,2)").alias("price"), F.col("__created").alias("created_at"),
        F.col("__updated").alias("updated_at"), F.lit("insert").alias("__action"))
    return kept.unionByName(new).select(*LISTINGS.fieldNames(), "__action")


def upsert_macro_rates(target: DataFrame, rates: DataFrame, run_ts: dt.datetime | None,
                       order: str | None = None, ts_col: str | None = None) -> DataFrame:
    """Upsert ``mortgage_rate`` into the macro table on (region, date).

    ``rates`` has region, date and mortgage_rate (NULL allowed, and it
    overwrites).  With ``order`` given, the row with the greatest order
    value wins per key.  A new key gets only region, date, mortgage_rate
    and ``created_at = run_ts``; an existing key changes only mortgage_rate.
    Repeated copies of a target key collapse to one row.  With ``ts_col``
    a new key is created at the time of its first row (several fetches
    applied in one pass).
    """
    ts_row = F.col(ts_col).cast("timestamp_ntz") if ts_col else _ts(run_ts)
    rates = rates.withColumn("__ts", ts_row)
    if order is None:
        reduced = rates.groupBy("region", "date").agg(F.first("mortgage_rate").alias("__rate"),
                                                      F.min("__ts").alias("__created"))
    else:
        reduced = rates.groupBy("region", "date").agg(F.max_by("mortgage_rate", order).alias("__rate"),
                                                      F.min_by("__ts", order).alias("__created"))
    cols = MACRO_INDICATORS.fieldNames()
    tgt = target.dropDuplicates(["region", "date"]).select(*[F.col(c).alias("t_" + c) for c in cols])
    j = tgt.join(reduced, (tgt["t_region"] == reduced["region"]) & (tgt["t_date"] == reduced["date"]),
                 "full_outer")
    in_t = F.col("t_region").isNotNull()
    in_b = F.col("region").isNotNull()
    out = [
        F.coalesce("t_region", "region").alias("region"),
        F.coalesce("t_date", "date").alias("date"),
        F.when(in_b, F.col("__rate")).otherwise(F.col("t_mortgage_rate")).cast("decimal(5,2)")
        .alias("mortgage_rate"),
    ]
    for c in ["cpi", "population", "unemployment_rate", "median_income"]:
        out.append(F.col("t_" + c).cast(MACRO_INDICATORS[c].dataType).alias(c))
    out += [
        F.when(in_t, F.col("t_created_at")).otherwise(F.col("__created")).alias("created_at"),
        F.when(in_t & in_b, "update").when(in_b, "insert").otherwise("keep").alias("__action"),
    ]
    return j.select(*out)
