"""Validation of cleaned listing rows against the listings table's rules.

One pass over the batch marks every row accepted or rejected and lists the
reasons; nothing is dropped here, so accepted plus rejected is the input.
Range rules on size columns do not reject: out-of-range values become NULL.
Accepted rows come out in their storage types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casavista.schemas import (BATHROOMS_RANGE, BEDROOMS_RANGE, MAX_NAME_LENGTH, OWNERSHIPS,
                               PRICE_RANGE, PROPERTY_TYPES, SALE_TYPES, SQFT_RANGE)

# Reason label of the price rule; ``load_audit`` counts these rows as removed.
PRICE_REASON = "price missing or outside 0..100000000"

VALIDATED_COLUMNS = ["listing_id", "date", "region", "city", "property_type", "price", "tax",
                     "sale_type", "ownership", "bedrooms", "bathrooms", "sqft"]


def _num(c: str) -> Column:
    d = F.col(c).cast("double")
    return F.when(~F.isnan(d), d)


def _in_range(c: Column, bounds: tuple[float, float]) -> Column:
    return F.when(c.between(bounds[0], bounds[1]), c)


def validate_listings(batch: DataFrame) -> DataFrame:
    """Split cleaned rows into accepted and rejected, with reasons, in storage types.

    Other columns of ``batch`` (such as ``source`` and ``seq``) are kept.
    """
    price = _num("price")
    sqft = _in_range(_num("sqft"), SQFT_RANGE)
    bedrooms = _in_range(_num("bedrooms"), BEDROOMS_RANGE)
    bathrooms = _in_range(_num("bathrooms"), BATHROOMS_RANGE)
    tax = _num("tax")

    stored = {
        "price": F.round(price, 2).try_cast("decimal(12,2)"),
        "tax": F.round(tax, 2).try_cast("decimal(10,2)"),
        "bedrooms": bedrooms.try_cast("long").try_cast("int"),
        "bathrooms": F.round(bathrooms, 1).try_cast("decimal(3,1)"),
        "sqft": sqft.try_cast("long").try_cast("int"),
    }
    source_values = {"price": price, "tax": tax, "bedrooms": bedrooms,
                     "bathrooms": bathrooms, "sqft": sqft}

    def too_long(c: str) -> Column:
        return F.length(F.col(c)) > MAX_NAME_LENGTH

    rules: list[tuple[Column, str]] = [
        (price.isNull() | ~price.between(*PRICE_RANGE), PRICE_REASON),
        (F.col("listing_id").isNull(), "listing_id missing"),
        (too_long("listing_id"), "listing_id over 100 characters"),
        (F.col("date").isNull(), "date missing"),
        (F.col("region").isNull(), "region missing"),
        (too_long("region"), "region over 100 characters"),
        (too_long("city"), "city over 100 characters"),
        (F.col("property_type").isNotNull() & ~F.col("property_type").isin(PROPERTY_TYPES),
         "property_type not allowed"),
        (F.col("sale_type").isNotNull() & ~F.col("sale_type").isin(SALE_TYPES),
         "sale_type not allowed"),
        (F.col("ownership").isNotNull() & ~F.col("ownership").isin(OWNERSHIPS),
         "ownership not allowed"),
    ]
    for name, value in source_values.items():
        rules.append((value.isNotNull() & stored[name].isNull(),
                      f"{name} does not fit its storage type"))

    reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label))
                                        for cond, label in rules]))
    extra = [c for c in batch.columns if c not in VALIDATED_COLUMNS]
    return batch.select(
        "listing_id", "date", "region", "city", "property_type",
        stored["price"].alias("price"), stored["tax"].alias("tax"),
        "sale_type", "ownership",
        stored["bedrooms"].alias("bedrooms"), stored["bathrooms"].alias("bathrooms"),
        stored["sqft"].alias("sqft"),
        *extra, reasons.alias("reasons"),
    ).select(*VALIDATED_COLUMNS, (F.size("reasons") == 0).alias("accepted"), "reasons", *extra)
