"""Jobs that compare years, snapshots and sources of the housing market."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casavista.operators import price_index
from casavista.operators.feeds import parse_census_payloads
from casavista.operators.joins import join_dimension
from casavista.operators.quantiles import grouped_median
from casavista.operators.revisions import index_prices, newest_two, price_revisions, tracker_prices
from casavista.operators.valuation import value_listings as estimate_prices
from casavista.sources.tables import (CENSUS_FEED, LISTINGS_TABLE, MACRO_TABLE, REGION_LOOKUP_TABLE, TRACKER_FEED,
                                      WIDE_INDEX_FEED, read_table)


def constant_quality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sale prices with the mix of regions, property types and sizes held constant."""
    sales = read_table(spark, tables_dir, LISTINGS_TABLE).where("sale_type = 'sale' and price > 0")
    return price_index.constant_quality_index(sales.withColumn("year", F.year("date")),
                                              ["region", "property_type", "bedrooms", "bathrooms"])


def value_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimated price for every home for sale, learned from the others, and how far its own price is off."""
    return estimate_prices(read_table(spark, tables_dir, LISTINGS_TABLE).where("sale_type = 'sale'"))


def snapshot_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices that the newest snapshot of either price feed added, withdrew or revised."""
    parts = []
    for source, table, prices in (("index", WIDE_INDEX_FEED, index_prices), ("tracker", TRACKER_FEED, tracker_prices)):
        feed = read_table(spark, tables_dir, table)
        newest, previous = newest_two(feed)
        recent = feed.where(F.col("snapshot_date").isin([d for d in (newest, previous) if d is not None]))
        parts.append(price_revisions(prices(recent), newest, previous).select(F.lit(source).alias("source"), "*"))
    return parts[0].unionByName(parts[1])


def _mean(column: str) -> Column:
    """The mean of the non-null values, whatever order they are added in."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column)).alias(column)


def region_year_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices, rents, tenure, households and macro indicators side by side, per region and year.

    Each source is reduced to one row per region and year before the sources meet, so rows of one
    never multiply those of another.  The sources are stacked and grouped, which keeps years that only one has.
    """
    keys = ["region", "year"]
    listings = read_table(spark, tables_dir, LISTINGS_TABLE)
    medians = grouped_median(listings.select("region", F.year("date").alias("year"), "sale_type", "price"),
                             [*keys, "sale_type"], "price", out="median")
    prices = medians.groupBy(*keys).agg(
        F.max(F.when(F.col("sale_type") == "sale", F.col("median"))).alias("median_sale_price"),
        F.max(F.when(F.col("sale_type") == "rent", F.col("median"))).alias("median_rent"))
    lookup = read_table(spark, tables_dir, REGION_LOOKUP_TABLE).select(F.col("state").alias("region"), "census_fips")
    census = parse_census_payloads(read_table(spark, tables_dir, CENSUS_FEED))
    both = F.col("owner_occupied").isNotNull() & F.col("tenure_total").isNotNull()
    tenure = join_dimension(census, lookup, F.col("state_fips") == F.col("census_fips")).groupBy(*keys).agg(
        (100 * F.try_divide(F.sum(F.when(both, F.col("owner_occupied"))).cast("double"),
                            F.sum(F.when(both, F.col("tenure_total"))))).alias("owner_share"))
    households = read_table(spark, tables_dir, "households").groupBy(*keys) \
        .agg(F.sum("count").cast("long").alias("household_count"))
    macro = read_table(spark, tables_dir, MACRO_TABLE).groupBy("region", F.year("date").alias("year")) \
        .agg(_mean("mortgage_rate"), _mean("median_income"))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (prices, tenure, households, macro))
    columns = [c for c in stacked.columns if c not in keys]
    return stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns]).select(
        *keys, "median_sale_price", "median_rent", "owner_share", "household_count", "mortgage_rate", "median_income",
        F.try_divide("median_sale_price", "median_income").alias("price_to_income"))


# --- what the jobs return, in SQL ---------------------------------------------------

_PLAIN = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

SNAPSHOT_REVISIONS_SQL = f"""
WITH i AS (
  SELECT 'index' AS source, CAST(region_id AS VARCHAR) AS area,
         CAST(date_trunc('month', strptime(substr(col, 3), '%Y_%m_%d')) AS DATE) AS month,
         CAST(NULL AS VARCHAR) AS property_type, snapshot_date, 0 AS row_seq, cell
  FROM (UNPIVOT home_value_wide ON COLUMNS('^m_') INTO NAME col VALUE cell)),
t AS (
  SELECT 'tracker' AS source, region AS area,
         CAST(date_trunc('month', try_strptime(period_begin, '%Y-%m-%d')) AS DATE) AS month,
         lower(trim(property_type)) AS property_type, snapshot_date, row_seq, median_sale_price AS cell
  FROM market_tracker_raw WHERE regexp_full_match(period_begin, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
a AS (
  SELECT *, CASE WHEN regexp_full_match(cell, {_PLAIN}) AND TRY_CAST(cell AS DOUBLE) BETWEEN 0 AND 100000000
                 THEN CAST(cell AS DOUBLE) END AS price,
         dense_rank() OVER (PARTITION BY source ORDER BY snapshot_date DESC) AS age
  FROM (SELECT * FROM i UNION ALL SELECT * FROM t)),
f AS (
  SELECT * FROM a WHERE age <= 2 AND month IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, age, area, month, property_type ORDER BY row_seq) = 1),
b AS (
  SELECT source, area, month, property_type, max(price) FILTER (age = 2) AS old_price,
         max(price) FILTER (age = 1) AS new_price
  FROM f GROUP BY ALL)
SELECT source, area, month, property_type,
       CASE WHEN old_price IS NULL THEN 'new' WHEN new_price IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
       old_price, new_price, 100 * (new_price - old_price) / nullif(old_price, 0) AS change_pct
FROM b WHERE old_price IS DISTINCT FROM new_price
"""

REGION_YEAR_PROFILE_SQL = """
WITH p AS (
  SELECT region, year(date) AS year, median(CAST(price AS DOUBLE)) FILTER (sale_type = 'sale') AS median_sale_price,
         median(CAST(price AS DOUBLE)) FILTER (sale_type = 'rent') AS median_rent
  FROM home_prices GROUP BY ALL),
j AS (SELECT year, CAST(payload AS JSON) AS a FROM census_payload),
r AS (SELECT year, CAST(a->0 AS VARCHAR[]) AS h, CAST(unnest(CAST(a AS JSON[])[2:]) AS VARCHAR[]) AS v FROM j),
n AS (
  SELECT year, v[list_position(h, 'state')] AS fips, v[list_position(h, 'B25003_002E')] AS o,
         v[list_position(h, 'B25003_001E')] AS t
  FROM r),
c AS (
  SELECT state AS region, year,
         100.0 * sum(CAST(o AS DOUBLE)) FILTER (regexp_full_match(o, '[0-9]+') AND regexp_full_match(t, '[0-9]+'))
         / nullif(sum(CAST(t AS DOUBLE)) FILTER (regexp_full_match(o, '[0-9]+') AND regexp_full_match(t, '[0-9]+')), 0)
           AS owner_share
  FROM n JOIN region_lookup ON census_fips = fips GROUP BY ALL),
h AS (SELECT region, year, sum(count) AS household_count FROM households GROUP BY ALL),
m AS (SELECT region, year(date) AS year, avg(CAST(mortgage_rate AS DOUBLE)) AS mortgage_rate,
             avg(CAST(median_income AS DOUBLE)) AS median_income
      FROM macro_monthly GROUP BY ALL)
SELECT region, year, median_sale_price, median_rent, owner_share, household_count, mortgage_rate, median_income,
       median_sale_price / nullif(median_income, 0) AS price_to_income
FROM p FULL JOIN c USING (region, year) FULL JOIN h USING (region, year) FULL JOIN m USING (region, year)
"""
