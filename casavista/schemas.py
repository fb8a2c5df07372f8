"""Storage schemas of the four stored tables and their value rules."""

from __future__ import annotations

from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("listing_id", T.StringType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("region", T.StringType(), False),
    T.StructField("city", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("tax", T.DecimalType(10, 2)),
    T.StructField("sale_type", T.StringType()),
    T.StructField("ownership", T.StringType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("bathrooms", T.DecimalType(3, 1)),
    T.StructField("sqft", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType(), False),
    T.StructField("updated_at", T.TimestampNTZType(), False),
])

MACRO_INDICATORS = T.StructType([
    T.StructField("region", T.StringType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("mortgage_rate", T.DecimalType(5, 2)),
    T.StructField("cpi", T.DecimalType(10, 2)),
    T.StructField("population", T.IntegerType()),
    T.StructField("unemployment_rate", T.DecimalType(5, 2)),
    T.StructField("median_income", T.DecimalType(12, 2)),
    T.StructField("created_at", T.TimestampNTZType(), False),
])

HOUSEHOLDS = T.StructType([
    T.StructField("region", T.StringType(), False),
    T.StructField("city", T.StringType()),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("family_type", T.StringType()),
    T.StructField("count", T.IntegerType()),
])

FORECASTS = T.StructType([
    T.StructField("region", T.StringType(), False),
    T.StructField("forecast_date", T.DateType(), False),
    T.StructField("metric_type", T.StringType(), False),
    T.StructField("property_type", T.StringType()),
    T.StructField("predicted_value", T.DecimalType(12, 2)),
    T.StructField("lower_bound", T.DecimalType(12, 2)),
    T.StructField("upper_bound", T.DecimalType(12, 2)),
    T.StructField("model_name", T.StringType()),
    T.StructField("confidence_level", T.DecimalType(4, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Allowed values of the listings table's checked text columns.
PROPERTY_TYPES = ["apartment", "independent", "condo", "townhouse", "other"]
SALE_TYPES = ["sale", "rent", "lease"]
FAMILY_TYPES = ["single", "independent", "joint", "other"]
OWNERSHIPS = ["local", "non-local", "unknown"]
# The three property types the comparison reports look at.
CORE_PROPERTY_TYPES = ["apartment", "independent", "condo"]

# Validation ranges: price rejects the row; the others are set to NULL.
PRICE_RANGE = (0, 100_000_000)
SQFT_RANGE = (100, 50_000)
BEDROOMS_RANGE = (0, 20)
BATHROOMS_RANGE = (0, 15)

# Longest text the listings table stores in its identifier and name columns.
MAX_NAME_LENGTH = 100
