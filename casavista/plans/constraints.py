"""Checking the stored tables against the rules of their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casavista.operators.constraints import Rule, count_violations, set_aside
from casavista.schemas import FAMILY_TYPES, MAX_NAME_LENGTH, OWNERSHIPS, PROPERTY_TYPES, SALE_TYPES
from casavista.session import new_run_dir
from casavista.sources.tables import LISTINGS_TABLE, MACRO_TABLE, read_table


def _named(kind: str, *columns: str, bound: object = None) -> list[Rule]:
    return [Rule((c,), kind, bound) for c in columns]


TABLE_RULES = {
    LISTINGS_TABLE: [
        *_named("required", "listing_id", "date", "region"),
        *_named("length", "listing_id", "region", "city", bound=MAX_NAME_LENGTH),
        Rule(("property_type",), "allowed", tuple(PROPERTY_TYPES)),
        Rule(("sale_type",), "allowed", tuple(SALE_TYPES)),
        Rule(("ownership",), "allowed", tuple(OWNERSHIPS)),
        *_named("minimum", "price", "bedrooms", "bathrooms", bound=0),
        Rule(("sqft",), "above", 0),
        Rule(("listing_id",), "unique"),
    ],
    MACRO_TABLE: [
        *_named("required", "region", "date"),
        *_named("length", "region", bound=MAX_NAME_LENGTH),
        Rule(("region", "date"), "unique"),
    ],
    "households": [
        *_named("required", "region", "year"),
        *_named("length", "region", "city", bound=MAX_NAME_LENGTH),
        Rule(("family_type",), "allowed", tuple(FAMILY_TYPES)),
        *_named("minimum", "count", bound=0),
        Rule(("region", "city", "year", "family_type"), "unique"),
    ],
}


def check_table_constraints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Violations per rule of every stored table.

    The offending rows are written to ``out_dir/<table>/rows`` with the rules that they break.
    """
    out_dir = out_dir or new_run_dir(spark, "constraints")
    result = None
    for table, rules in TABLE_RULES.items():
        rows = read_table(spark, tables_dir, table)
        set_aside(rows, rules, f"{out_dir}/{table}")
        part = count_violations(rows, rules).select(F.lit(table).alias("table_name"), "*")
        result = part if result is None else result.unionByName(part)
    return result


# --- what the check returns, in SQL ------------------------------------------------

CHECK_TABLE_CONSTRAINTS_SQL = """
WITH h AS (
  SELECT count(*) AS n, [
    ('listing_id', 'required', count(*) FILTER (listing_id IS NULL)),
    ('date', 'required', count(*) FILTER (date IS NULL)),
    ('region', 'required', count(*) FILTER (region IS NULL)),
    ('listing_id', 'length', count(*) FILTER (length(listing_id) > 100)),
    ('region', 'length', count(*) FILTER (length(region) > 100)),
    ('city', 'length', count(*) FILTER (length(city) > 100)),
    ('property_type', 'allowed', count(*) FILTER (
       property_type NOT IN ('apartment', 'independent', 'condo', 'townhouse', 'other'))),
    ('sale_type', 'allowed', count(*) FILTER (sale_type NOT IN ('sale', 'rent', 'lease'))),
    ('ownership', 'allowed', count(*) FILTER (ownership NOT IN ('local', 'non-local', 'unknown'))),
    ('price', 'minimum', count(*) FILTER (price < 0)),
    ('bedrooms', 'minimum', count(*) FILTER (bedrooms < 0)),
    ('bathrooms', 'minimum', count(*) FILTER (bathrooms < 0)),
    ('sqft', 'minimum', count(*) FILTER (sqft <= 0)),
    ('listing_id', 'unique', count(listing_id) - count(DISTINCT listing_id))] AS found
  FROM home_prices),
m AS (
  SELECT count(*) AS n, [
    ('region', 'required', count(*) FILTER (region IS NULL)),
    ('date', 'required', count(*) FILTER (date IS NULL)),
    ('region', 'length', count(*) FILTER (length(region) > 100)),
    ('region,date', 'unique', count(*) FILTER (region IS NOT NULL AND date IS NOT NULL)
       - count(DISTINCT (region, date)) FILTER (region IS NOT NULL AND date IS NOT NULL))] AS found
  FROM macro_monthly),
k AS (SELECT *, region IS NOT NULL AND city IS NOT NULL AND year IS NOT NULL AND family_type IS NOT NULL AS whole
      FROM households),
f AS (
  SELECT count(*) AS n, [
    ('region', 'required', count(*) FILTER (region IS NULL)),
    ('year', 'required', count(*) FILTER (year IS NULL)),
    ('region', 'length', count(*) FILTER (length(region) > 100)),
    ('city', 'length', count(*) FILTER (length(city) > 100)),
    ('family_type', 'allowed', count(*) FILTER (family_type NOT IN ('single', 'independent', 'joint', 'other'))),
    ('count', 'minimum', count(*) FILTER (count < 0)),
    ('region,city,year,family_type', 'unique', count(*) FILTER (whole)
       - count(DISTINCT (region, city, year, family_type)) FILTER (whole))] AS found
  FROM k),
r AS (SELECT 'home_prices' AS t, n, unnest(found) AS x FROM h
      UNION ALL SELECT 'macro_monthly', n, unnest(found) FROM m
      UNION ALL SELECT 'households', n, unnest(found) FROM f)
SELECT t AS table_name, x[1] AS column_name, x[2] AS rule, n AS row_count, x[3] AS violations FROM r
"""
