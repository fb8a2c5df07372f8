"""Monthly jobs on supply, seasons, affordability and households, and the index's landed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casavista.operators import market_trends as ops
from casavista.operators.cleaning import clean_wide_index, latest_snapshot
from casavista.session import new_run_dir
from casavista.sources.files import land_wide_index, read_wide_index_snapshots
from casavista.sources.tables import LISTINGS_TABLE, MACRO_TABLE, TRACKER_FEED, WIDE_INDEX_FEED, read_table


def read_wide_index(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Land the home-value index as one CSV folder per snapshot and read the whole history back."""
    folder = folder or new_run_dir(spark, "wide-index")
    land_wide_index(read_table(spark, tables_dir, WIDE_INDEX_FEED), folder)
    return read_wide_index_snapshots(spark, folder)


def market_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly homes sold, inventory and months of supply per state and property type."""
    return ops.market_supply(latest_snapshot(read_table(spark, tables_dir, TRACKER_FEED)))


def households_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households per region, year and family type; areas without a named city count too."""
    return read_table(spark, tables_dir, "households").groupBy("region", "year", "family_type") \
        .agg(F.sum("count").cast("long").alias("household_count"))


def seasonally_adjusted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly prices of each tracker area, with and without their seasonal pattern."""
    return ops.seasonally_adjusted(ops.area_prices(latest_snapshot(read_table(spark, tables_dir, TRACKER_FEED))))


def compare_price_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the two price feeds agree in level and growth, per state and month."""
    index = clean_wide_index(read_table(spark, tables_dir, WIDE_INDEX_FEED)) \
        .select(F.upper("region").alias("state"), F.trunc("date", "month").alias("month"), "price")
    return ops.compare_feeds(index, ops.area_prices(latest_snapshot(read_table(spark, tables_dir, TRACKER_FEED))))


def buy_or_rent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mortgage payments on a typical home against rents and incomes, per region and month."""
    return ops.buy_or_rent(read_table(spark, tables_dir, LISTINGS_TABLE), read_table(spark, tables_dir, MACRO_TABLE))


# --- what the jobs return, in SQL ---------------------------------------------------

READ_WIDE_INDEX_SQL = """
WITH c AS (FROM home_value_wide UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS('^m_'))))
SELECT region_id, snapshot_date, CAST(strptime(substr(col, 3), '%Y_%m_%d') AS DATE) AS date, size_rank,
       nullif(region_name, '') AS region_name, nullif(region_type, '') AS region_type,
       nullif(state_name, '') AS state_name, nullif(cell, '') AS value
FROM c QUALIFY count(cell) OVER (PARTITION BY snapshot_date, col) > 0
"""

_NEWEST_LINES = """
n AS (
  SELECT *, CAST(date_trunc('month', try_strptime(period_begin, '%Y-%m-%d')) AS DATE) AS month,
         lower(trim(property_type)) AS kind
  FROM market_tracker_raw
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM market_tracker_raw)
    AND regexp_full_match(period_begin, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
a AS (
  SELECT region, month, upper(state_code) AS state, TRY_CAST(median_sale_price AS DOUBLE) AS price
  FROM (FROM n WHERE kind = 'all residential' AND month IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY region, month ORDER BY row_seq) = 1)
  WHERE regexp_full_match(median_sale_price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND TRY_CAST(median_sale_price AS DOUBLE) > 0 AND TRY_CAST(median_sale_price AS DOUBLE) <= 100000000)"""

MARKET_SUPPLY_SQL = f"""
WITH {_NEWEST_LINES},
f AS (FROM n WHERE month IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY region, period_begin, kind ORDER BY row_seq) = 1),
v AS (SELECT *, coalesce(regexp_full_match(homes_sold, '[0-9]+') AND regexp_full_match(inventory, '[0-9]+'), false) AS ok
      FROM f),
s AS (SELECT upper(state_code) AS state, month, kind AS property_type, count(*) FILTER (ok) AS area_count,
             sum(TRY_CAST(homes_sold AS BIGINT)) FILTER (ok) AS homes_sold,
             sum(TRY_CAST(inventory AS BIGINT)) FILTER (ok) AS inventory
      FROM v GROUP BY ALL)
SELECT *, CAST(inventory AS DOUBLE) / nullif(homes_sold, 0) AS months_of_supply FROM s
"""

HOUSEHOLDS_BY_REGION_SQL = """
SELECT region, year, family_type, sum(count) AS household_count FROM households GROUP BY ALL
"""

SEASONALLY_ADJUSTED_PRICES_SQL = f"""
WITH {_NEWEST_LINES},
t AS (SELECT x.region, x.month, x.price,
             CASE WHEN count(*) = 13 THEN
               sum(y.price * CASE WHEN abs(date_diff('month', x.month, y.month)) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
      FROM a x JOIN a y ON x.region = y.region AND abs(date_diff('month', x.month, y.month)) <= 6 GROUP BY ALL),
m AS (SELECT region, month(month) AS season, avg(price / trend) AS ratio FROM t WHERE trend IS NOT NULL GROUP BY ALL),
r AS (SELECT region, avg(ratio) AS mean FROM m GROUP BY region HAVING count(*) = 12),
f AS (SELECT m.region, season, ratio / mean AS seasonal_factor FROM m JOIN r ON m.region = r.region)
SELECT t.region, t.month, price, trend, seasonal_factor, price / seasonal_factor AS adjusted_price
FROM t LEFT JOIN f ON t.region = f.region AND month(t.month) = season
"""

COMPARE_PRICE_FEEDS_SQL = f"""
WITH {_NEWEST_LINES},
i AS (
  SELECT upper(state_name) AS state, CAST(date_trunc('month', strptime(substr(col, 3), '%Y_%m_%d')) AS DATE) AS month,
         TRY_CAST(cell AS DOUBLE) AS price
  FROM (UNPIVOT home_value_wide ON COLUMNS('^m_') INTO NAME col VALUE cell)
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM home_value_wide)
    AND regexp_full_match(cell, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')),
p AS (SELECT state, month, median(price) AS index_price FROM i
      WHERE price > 0 AND price <= 100000000 AND state IS NOT NULL GROUP BY ALL),
q AS (SELECT state, month, median(price) AS tracker_price FROM a WHERE state IS NOT NULL GROUP BY ALL),
b AS (SELECT state, month, index_price, tracker_price FROM p FULL JOIN q USING (state, month))
SELECT b.state, b.month, b.index_price, b.tracker_price,
       100 * (b.tracker_price - b.index_price) / b.index_price AS gap_pct,
       100 * (b.index_price / o.index_price - 1) AS index_growth_pct,
       100 * (b.tracker_price / o.tracker_price - 1) AS tracker_growth_pct
FROM b LEFT JOIN b o ON b.state = o.state AND b.month = o.month + INTERVAL 1 YEAR
"""

BUY_OR_RENT_SQL = """
WITH p AS (
  SELECT region, CAST(date_trunc('month', date) AS DATE) AS month,
         median(CAST(price AS DOUBLE)) FILTER (sale_type = 'sale') AS sale_price,
         median(CAST(price AS DOUBLE)) FILTER (sale_type = 'rent') AS rent
  FROM home_prices WHERE price > 0 GROUP BY ALL),
k AS (
  SELECT p.region, month, sale_price, rent, arg_max(mortgage_rate, date) FILTER (mortgage_rate IS NOT NULL) AS mortgage_rate,
         arg_max(median_income, date) FILTER (median_income IS NOT NULL) AS median_income
  FROM p LEFT JOIN macro_monthly m ON m.region = p.region AND m.date <= last_day(month)
  WHERE sale_price IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(mortgage_rate AS DOUBLE) / 1200 AS i FROM k),
y AS (SELECT *, CASE WHEN i = 0 THEN sale_price / 360 WHEN i > 0 THEN sale_price * i / (1 - pow(1 + i, -360)) END
               AS monthly_payment FROM r)
SELECT region, month, sale_price, rent, mortgage_rate, median_income, monthly_payment,
       monthly_payment / rent AS payment_to_rent,
       CASE WHEN median_income > 0 THEN 1200 * monthly_payment / CAST(median_income AS DOUBLE) END AS payment_to_income_pct
FROM y
"""
