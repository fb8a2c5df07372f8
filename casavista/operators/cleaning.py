"""Cleaning the landed price feeds into listing rows.

The wide index carries one column per month; the tracker carries one line
per area, period and property type.  Both become rows of the listings
layout with a hashed ``listing_id``.  All steps are narrow except the
tracker's keep-first-per-id, which is one aggregation on the id.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casavista.functions.columns import (listing_id_hash, normalized_property_type,
                                         plain_decimal)
from casavista.schemas import PROPERTY_TYPES

# Feed names that start the text hashed into listing ids; stored ids of
# earlier loads were made with them, so they must stay exactly as written.
INDEX_ID_PREFIX = "zillow"
TRACKER_ID_PREFIX = "redfin"

WIDE_ID_COLUMNS = ["region_id", "size_rank", "region_name", "region_type", "state_name",
                   "snapshot_date"]
_MONTH_COLUMN = re.compile(r"^m_(\d{4})_(\d{2})_(\d{2})$")

LISTING_ROW = [
    ("listing_id", "string"), ("date", "date"), ("region", "string"), ("city", "string"),
    ("property_type", "string"), ("price", "double"), ("tax", "double"),
    ("sale_type", "string"), ("ownership", "string"), ("bedrooms", "int"),
    ("bathrooms", "double"), ("sqft", "int"),
]


def latest_snapshot(df: DataFrame, column: str = "snapshot_date",
                    newest: dt.date | None = None) -> DataFrame:
    """Rows of the greatest snapshot only, with all their columns.

    The greatest value is found first by a one-column aggregate and then
    applied as a literal filter, so it reaches the scan: Parquet skips row
    groups (or whole partitions, for landed snapshot folders) of older
    snapshots.  An empty input gives an empty output.  A caller that already
    knows the newest value passes it as ``newest``.
    """
    if newest is None:
        newest = df.agg(F.max(column).alias("m")).first()["m"]
    if newest is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(newest))


def month_columns(columns: list[str], id_columns: list[str] = WIDE_ID_COLUMNS) -> list[tuple[str, dt.date]]:
    """The month columns of a wide header with their dates.

    Every column that is not an id column must be named ``m_yyyy_MM_dd`` with
    a valid date; anything else is a schema error and raises ``ValueError``.
    """
    out = []
    for c in columns:
        if c in id_columns:
            continue
        m = _MONTH_COLUMN.match(c)
        if not m:
            raise ValueError(f"wide index column {c!r} is not a month column")
        try:
            out.append((c, dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))))
        except ValueError as exc:
            raise ValueError(f"wide index column {c!r} is not a valid date") from exc
    return out


def index_cells(wide: DataFrame) -> DataFrame:
    """One row per area, snapshot and month column, with the text of its cell as ``cell``.

    The month dates come from the header, so they are literals in the plan, not parsed per row;
    ``stack`` turns each wide row into its month rows in one generator.
    """
    ids = [c for c in WIDE_ID_COLUMNS if c in wide.columns]
    months = month_columns(wide.columns, ids)
    if not months:
        return wide.select(*ids, F.lit(None).cast("date").alias("date"), F.lit(None).cast("string").alias("cell")).limit(0)
    # One SQL expression instead of hundreds of Column objects: the names
    # were checked against the month pattern above, so quoting them is safe.
    pairs = ", ".join(f"DATE'{d.isoformat()}', CAST(`{c}` AS STRING)" for c, d in months)
    return wide.select(*ids, F.expr(f"stack({len(months)}, {pairs}) AS (date, cell)"))


def unpivot_wide_index(wide: DataFrame) -> DataFrame:
    """One row per area, snapshot and month whose cell is a plain decimal number.

    NULL, empty, ``NaN`` and other text produce no row.
    """
    long = index_cells(wide)
    return (long.withColumn("price", plain_decimal("cell")).drop("cell")
            .where(F.col("price").isNotNull()))


def _typed_nulls(names: list[str]) -> list:
    types = dict(LISTING_ROW)
    return [F.lit(None).cast(types[n]).alias(n) for n in names]


def clean_wide_index(wide: DataFrame, newest: dt.date | None = None) -> DataFrame:
    """Listing rows of the newest wide-index snapshot: condo sales of unknown ownership."""
    long = unpivot_wide_index(latest_snapshot(wide, newest=newest))
    return long.select(
        listing_id_hash(INDEX_ID_PREFIX, "region_id", "date").alias("listing_id"),
        "date",
        F.col("state_name").alias("region"),
        F.col("region_name").alias("city"),
        F.lit("condo").alias("property_type"),
        F.col("price").cast("double").alias("price"),
        *_typed_nulls(["tax"]),
        F.lit("sale").alias("sale_type"),
        F.lit("unknown").alias("ownership"),
        *_typed_nulls(["bedrooms", "bathrooms", "sqft"]),
        # Kept for ordering a combined batch; dropped by the public query.
        F.col("region_id"),
    )


def parse_period_end(text: str) -> F.Column:
    """A ``yyyy-MM-dd`` text as a date; other shapes and impossible dates are NULL."""
    t = F.col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def clean_market_tracker(tracker: DataFrame, every_snapshot: bool = False,
                         newest: dt.date | None = None) -> DataFrame:
    """Listing rows of the newest tracker snapshot, one per listing id.

    The id hashes the area name and period, not the property type, so the
    first line in file order (smallest ``row_seq``) decides which property
    type survives per area and period.  With ``every_snapshot`` all
    snapshots are cleaned, each on its own, and ``snapshot_date`` is kept.
    """
    source = tracker if every_snapshot else latest_snapshot(tracker, newest=newest)
    rows = (source
            .withColumn("__date", parse_period_end("period_end"))
            .where(F.col("__date").isNotNull()))
    shaped = rows.select(
        listing_id_hash(TRACKER_ID_PREFIX, "region", "__date").alias("listing_id"),
        F.col("__date").alias("date"),
        F.col("state_code").alias("region"),
        F.col("region").alias("city"),
        normalized_property_type("property_type").alias("property_type"),
        plain_decimal("median_sale_price").alias("price"),
        *_typed_nulls(["tax"]),
        F.lit("sale").alias("sale_type"),
        F.lit("unknown").alias("ownership"),
        *_typed_nulls(["bedrooms", "bathrooms", "sqft"]),
        "row_seq",
        *(["snapshot_date"] if every_snapshot else []),
    )
    keys = ["snapshot_date", "listing_id"] if every_snapshot else ["listing_id"]
    rest = [c for c in shaped.columns if c not in keys]
    first = (shaped.groupBy(*keys)
             .agg(F.min_by(F.struct(*rest), "row_seq").alias("__r")))
    return first.select("listing_id", *[F.col("__r." + c).alias(c) for c in rest],
                        *(["snapshot_date"] if every_snapshot else []))


def normalize_property_type(tracker: DataFrame) -> DataFrame:
    """Each raw property-type text with its stored value, whether it is accepted, and its row count."""
    counts = tracker.groupBy(F.col("property_type").alias("raw_value")).agg(
        F.count("*").alias("rows"))
    norm = normalized_property_type("raw_value")
    return counts.select(
        "raw_value", norm.alias("normalized"),
        (norm.isNull() | norm.isin(PROPERTY_TYPES)).alias("accepted"),
        "rows")


# Index rows sort before every tracker row: their sequence numbers are
# negative, built from the area id and the month so they stay deterministic.
_INDEX_SEQ_BASE = -(2 ** 62)


def combine_sources(index_rows: DataFrame, tracker_rows: DataFrame) -> DataFrame:
    """Stack cleaned index rows before cleaned tracker rows into one listing batch.

    ``source`` is ``index`` or ``tracker``; ``seq`` orders the batch (index
    rows first, tracker rows in ``row_seq`` order).  Columns missing from one
    side are NULL there; no row is dropped or merged.
    """
    months = F.months_between(F.col("date"), F.lit(dt.date(1900, 1, 1))).cast("long")
    idx = index_rows.withColumns({
        "source": F.lit("index"),
        "seq": F.lit(_INDEX_SEQ_BASE) + F.col("region_id") * F.lit(4096) + months,
    }).drop("region_id")
    trk = tracker_rows.withColumns({"source": F.lit("tracker"),
                                    "seq": F.col("row_seq")}).drop("row_seq")
    cols = ["source", "seq"] + [n for n, _ in LISTING_ROW]
    return idx.select(*cols).unionByName(trk.select(*cols), allowMissingColumns=True)
