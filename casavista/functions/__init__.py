"""Column expressions shared by the operators; all are Spark built-ins."""

from casavista.functions.columns import (
    listing_id_hash, normalized_property_type,
    pearson, percent_change, plain_decimal, share_percent,
)
