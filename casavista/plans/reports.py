"""Report jobs over the stored listings and macro tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casavista.operators import reports as ops
from casavista.sources.tables import (LISTINGS_TABLE, MACRO_TABLE, read_table,
                                      resolve_region)


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTINGS_TABLE)


def rent_vs_own(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    """Listings, mean and median price per region, year and sale type."""
    return ops.rent_vs_own(_listings(spark, tables_dir), region)


def property_type_comparison(spark: SparkSession, tables_dir: str,
                             region: str | None = None) -> DataFrame:
    """Price statistics of apartments, independent houses and condos per region."""
    return ops.property_type_comparison(_listings(spark, tables_dir), region)


def property_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and floor-area summary per region and property type (sqft > 0)."""
    return ops.property_type_stats(_listings(spark, tables_dir))


def yearly_price_trends(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    """Yearly price statistics per region over priced listings."""
    return ops.yearly_price_trends(_listings(spark, tables_dir), region)


def monthly_time_series(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    """Monthly count, mean and median per region since 2000."""
    return ops.monthly_time_series(_listings(spark, tables_dir), region)


def overall_yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median and count of prices per year since 2000."""
    return ops.overall_yearly_trend(_listings(spark, tables_dir))


def yearly_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price per year since 2000."""
    return ops.yearly_median_price(_listings(spark, tables_dir))


def property_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per property type with percentage shares."""
    return ops.property_type_distribution(_listings(spark, tables_dir))


def core_property_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced listings per core property type."""
    return ops.core_property_type_counts(_listings(spark, tables_dir))


def monthly_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average price and count per calendar month across all years."""
    return ops.monthly_seasonality(_listings(spark, tables_dir))


def region_year_heatmap(spark: SparkSession, tables_dir: str,
                        floor: dt.date | str = dt.date(2010, 1, 1)) -> DataFrame:
    """Median price per region and year since ``floor`` for cells of >= 10 priced rows."""
    return ops.region_year_heatmap(_listings(spark, tables_dir), floor)


def known_ownership_share(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    """Local versus non-local ownership share per region and year."""
    return ops.known_ownership_share(_listings(spark, tables_dir), region)


def ownership_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of every ownership value per region and year."""
    return ops.ownership_distribution(_listings(spark, tables_dir))


def sale_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale versus rent counts and shares."""
    return ops.sale_type_share(_listings(spark, tables_dir))


def annual_growth_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of the overall yearly median from the previous available year."""
    return ops.annual_growth_rate(ops.yearly_median_price(_listings(spark, tables_dir)))


def yoy_growth(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    """Yearly regional trends with the median's change from the previous available year."""
    return ops.yoy_growth(ops.yearly_price_trends(_listings(spark, tables_dir), region))


def top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen regions with the highest median price (> 100 priced listings)."""
    return ops.top_regions(_listings(spark, tables_dir))


def top_cities(spark: SparkSession, tables_dir: str, region: str = "FL") -> DataFrame:
    """Ten cities of a region with the highest median price (> 10 priced listings)."""
    return ops.top_cities(_listings(spark, tables_dir), region)


def five_year_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's yearly mean beside its mean five years earlier."""
    return ops.five_year_pairs(_listings(spark, tables_dir))


def latest_year_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly regional trend rows of the latest year in the table."""
    return ops.latest_year_rows(ops.yearly_price_trends(ops.of_latest_year(_listings(spark, tables_dir))))


def five_year_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen regions with the highest five-year growth of mean price."""
    return ops.five_year_growth(_listings(spark, tables_dir))


def latest_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest year's mean of regional means and medians, and total count."""
    return ops.latest_year_summary(
        ops.yearly_price_trends(ops.of_latest_year(_listings(spark, tables_dir))))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct regions and date range of the listings table."""
    return ops.dataset_summary(_listings(spark, tables_dir))


def join_macro_by_month(spark: SparkSession, tables_dir: str, region: str = "florida") -> DataFrame:
    """Listings of one region with price and tax, joined to that month's macro rows."""
    code = resolve_region(spark, tables_dir, region)
    joined = ops.join_macro_by_month(_listings(spark, tables_dir),
                                     read_table(spark, tables_dir, MACRO_TABLE), code)
    return joined.drop("region")


def correlation_matrix(spark: SparkSession, tables_dir: str, region: str = "florida") -> DataFrame:
    """Pearson matrix of price, tax, mortgage rate and population for one region."""
    code = resolve_region(spark, tables_dir, region)
    joined = ops.join_macro_by_month(_listings(spark, tables_dir),
                                     read_table(spark, tables_dir, MACRO_TABLE), code)
    return ops.correlation_matrix(joined).orderBy(ops.variable_position())


def regional_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation matrix of every region at once, in one aggregation."""
    joined = ops.join_macro_by_month(_listings(spark, tables_dir),
                                     read_table(spark, tables_dir, MACRO_TABLE))
    return ops.regional_correlations(joined).orderBy("region", ops.variable_position())


def approx_yearly_price_trends(spark: SparkSession, tables_dir: str,
                               region: str | None = None) -> DataFrame:
    """Yearly price statistics per region with a one-pass approximate median."""
    return ops.approx_yearly_price_trends(_listings(spark, tables_dir), region)


def approx_monthly_time_series(spark: SparkSession, tables_dir: str,
                               region: str | None = None) -> DataFrame:
    """Monthly regional counts, means and approximate medians since 2000."""
    return ops.approx_monthly_time_series(_listings(spark, tables_dir), region)


def approx_top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top fifteen regions by approximate median price (> 100 priced listings)."""
    return ops.approx_top_regions(_listings(spark, tables_dir))


# --- what each report returns, in SQL -------------------------------------

_AVG = "CAST(sum(price) AS DOUBLE) / count(price)"
_MEDIAN = "quantile_cont(CAST(price AS DOUBLE), 0.5)"
_YEAR = "CAST(year(date) AS INTEGER)"

RENT_VS_OWN_SQL = f"""
SELECT region, {_YEAR} AS year, sale_type, count(*) AS count,
       {_AVG} AS avg_price, {_MEDIAN} AS median_price
FROM home_prices
GROUP BY 1, 2, 3
ORDER BY region NULLS LAST, year NULLS LAST, sale_type NULLS LAST
"""

PROPERTY_TYPE_COMPARISON_SQL = f"""
SELECT region, property_type, count(*) AS count, min(price) AS min_price,
       max(price) AS max_price, {_AVG} AS avg_price, {_MEDIAN} AS median_price,
       avg(CASE WHEN price IS NOT NULL AND sqft > 0
                THEN CAST(price AS DOUBLE) / sqft END) AS price_per_sqft
FROM home_prices
WHERE property_type IN ('apartment', 'independent', 'condo')
GROUP BY 1, 2
ORDER BY region NULLS LAST, count DESC, property_type
"""

PROPERTY_TYPE_STATS_SQL = f"""
SELECT region, property_type, count(*) AS count, {_AVG} AS avg_price,
       avg(CAST(sqft AS DOUBLE)) AS avg_sqft,
       avg(CASE WHEN price IS NOT NULL THEN CAST(price AS DOUBLE) / sqft END) AS price_per_sqft
FROM home_prices
WHERE sqft > 0
GROUP BY 1, 2
"""

YEARLY_PRICE_TRENDS_SQL = f"""
SELECT region, {_YEAR} AS year, count(*) AS listing_count, {_AVG} AS avg_price,
       {_MEDIAN} AS median_price, min(price) AS min_price, max(price) AS max_price,
       stddev_samp(CAST(price AS DOUBLE)) AS price_stddev
FROM home_prices
WHERE price IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
"""

MONTHLY_TIME_SERIES_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, region, count(*) AS count,
       {_AVG} AS avg_price, {_MEDIAN} AS median_price
FROM home_prices
WHERE price IS NOT NULL AND date >= DATE '2000-01-01'
GROUP BY 1, 2
ORDER BY 1, 2
"""

OVERALL_YEARLY_TREND_SQL = f"""
SELECT {_YEAR} AS year, {_AVG} AS avg_price, {_MEDIAN} AS median_price,
       count(*) AS listing_count
FROM home_prices
WHERE price IS NOT NULL AND date >= DATE '2000-01-01'
GROUP BY 1
ORDER BY 1
"""

YEARLY_MEDIAN_PRICE_SQL = f"""
SELECT {_YEAR} AS year, {_MEDIAN} AS median_price
FROM home_prices
WHERE price IS NOT NULL AND date >= DATE '2000-01-01'
GROUP BY 1
ORDER BY 1
"""

PROPERTY_TYPE_DISTRIBUTION_SQL = """
WITH c AS (SELECT property_type, count(*) AS count FROM home_prices
           WHERE property_type IS NOT NULL GROUP BY 1)
SELECT property_type, count,
       CAST(round(100.0 * count / sum(count) OVER (), 1) AS DOUBLE) AS share
FROM c
ORDER BY count DESC, property_type
"""

CORE_PROPERTY_TYPE_COUNTS_SQL = """
SELECT property_type, count(*) AS count
FROM home_prices
WHERE price IS NOT NULL AND property_type IN ('apartment', 'independent', 'condo')
GROUP BY 1
ORDER BY count DESC, property_type
"""

MONTHLY_SEASONALITY_SQL = f"""
SELECT CAST(month(date) AS INTEGER) AS month, strftime(min(date), '%b') AS month_name,
       {_AVG} AS avg_price, count(*) AS listing_count
FROM home_prices
WHERE price IS NOT NULL
GROUP BY 1
ORDER BY 1
"""

REGION_YEAR_HEATMAP_SQL = f"""
SELECT region, {_YEAR} AS year, {_MEDIAN} AS median_price
FROM home_prices
WHERE price IS NOT NULL AND date >= DATE '2010-01-01'
GROUP BY 1, 2
HAVING count(*) >= 10
ORDER BY 1, 2
"""

_OWNERSHIP_SHARES = f"""
WITH c AS (SELECT region, {_YEAR} AS year, ownership, count(*) AS count
           FROM home_prices {{where}} GROUP BY 1, 2, 3)
SELECT region, year, ownership, count,
       CAST(round(100.0 * count / sum(count) OVER (PARTITION BY region, year), 2) AS DOUBLE)
         AS percentage
FROM c
"""

KNOWN_OWNERSHIP_SHARE_SQL = _OWNERSHIP_SHARES.format(
    where="WHERE ownership IS NOT NULL AND ownership <> 'unknown'") + "ORDER BY 1, 2, 3\n"

OWNERSHIP_DISTRIBUTION_SQL = _OWNERSHIP_SHARES.format(where="")

SALE_TYPE_SHARE_SQL = """
WITH c AS (SELECT sale_type, count(*) AS count FROM home_prices
           WHERE sale_type IN ('sale', 'rent') GROUP BY 1)
SELECT sale_type, count,
       CAST(round(100.0 * count / sum(count) OVER (), 2) AS DOUBLE) AS percentage
FROM c
ORDER BY sale_type
"""

ANNUAL_GROWTH_RATE_SQL = f"""
WITH y AS ({YEARLY_MEDIAN_PRICE_SQL.replace('ORDER BY 1', '')}),
g AS (SELECT year, median_price, lag(median_price) OVER (ORDER BY year) AS prev_year_price FROM y)
SELECT year, median_price, prev_year_price,
       CASE WHEN prev_year_price <> 0
            THEN (median_price - prev_year_price) / prev_year_price * 100 END AS growth_rate
FROM g
WHERE prev_year_price IS NOT NULL
ORDER BY year
"""

_TRENDS_CTE = YEARLY_PRICE_TRENDS_SQL.replace("ORDER BY 1, 2", "")

YOY_GROWTH_SQL = f"""
WITH t AS ({_TRENDS_CTE}),
g AS (SELECT *, lag(median_price) OVER (PARTITION BY region ORDER BY year) AS prev FROM t)
SELECT region, year, listing_count, avg_price, median_price, min_price, max_price, price_stddev,
       CASE WHEN prev <> 0 THEN (median_price - prev) / prev * 100 END AS yoy_growth_pct
FROM g
ORDER BY region, year
"""

TOP_REGIONS_SQL = f"""
WITH s AS (SELECT region, {_MEDIAN} AS median_price, count(*) AS listing_count
           FROM home_prices WHERE price IS NOT NULL
           GROUP BY region HAVING count(*) > 100)
SELECT CAST(row_number() OVER (ORDER BY median_price DESC, region) AS INTEGER) AS rank,
       region, median_price, listing_count
FROM s
ORDER BY rank
LIMIT 15
"""

TOP_CITIES_SQL = f"""
WITH s AS (SELECT city, {_MEDIAN} AS median_price, count(*) AS listing_count
           FROM home_prices
           WHERE price IS NOT NULL AND region = 'FL' AND city IS NOT NULL
           GROUP BY city HAVING count(*) > 10)
SELECT CAST(row_number() OVER (ORDER BY median_price DESC, city) AS INTEGER) AS rank,
       city, median_price, listing_count
FROM s
ORDER BY rank
LIMIT 10
"""

_MEANS_CTE = f"""m AS (SELECT region, {_YEAR} AS year, {_AVG} AS avg_price
       FROM home_prices WHERE price IS NOT NULL GROUP BY 1, 2)"""

FIVE_YEAR_PAIRS_SQL = f"""
WITH {_MEANS_CTE}
SELECT a.region, a.year, a.avg_price, b.year AS base_year, b.avg_price AS base_avg_price
FROM m a JOIN m b ON a.region = b.region AND a.year = b.year + 5
"""

FIVE_YEAR_GROWTH_SQL = f"""
WITH {_MEANS_CTE},
p AS (SELECT a.region, a.year, a.avg_price, b.avg_price AS base_avg_price
      FROM m a JOIN m b ON a.region = b.region AND a.year = b.year + 5
      WHERE a.year = (SELECT max(year) FROM m)),
g AS (SELECT region, year AS latest_year,
             round(CASE WHEN base_avg_price <> 0
                        THEN (avg_price - base_avg_price) / base_avg_price * 100 END, 2)
               AS growth_rate
      FROM p)
SELECT CAST(row_number() OVER (ORDER BY growth_rate DESC NULLS LAST, region) AS INTEGER) AS rank,
       region, latest_year, growth_rate,
       CASE WHEN growth_rate > 0 THEN 'positive' ELSE 'negative' END AS direction
FROM g
ORDER BY rank
LIMIT 15
"""

LATEST_YEAR_ROWS_SQL = f"""
WITH t AS ({_TRENDS_CTE})
SELECT * FROM t WHERE year = (SELECT max(year) FROM t)
"""

LATEST_YEAR_SUMMARY_SQL = f"""
WITH t AS ({_TRENDS_CTE})
SELECT year AS latest_year, avg(avg_price) AS avg_price,
       avg(median_price) AS mean_regional_median,
       CAST(sum(listing_count) AS BIGINT) AS listing_count
FROM t WHERE year = (SELECT max(year) FROM t)
GROUP BY year
"""

DATASET_SUMMARY_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT region) AS regions,
       min(date) AS first_date, max(date) AS last_date
FROM home_prices
"""

_JOINED_CTE = """j AS (
  SELECT l.listing_id, l.region, l.date, CAST(l.price AS DOUBLE) AS price,
         CAST(l.tax AS DOUBLE) AS tax, m.mortgage_rate, m.population
  FROM home_prices l
  LEFT JOIN macro_monthly m
    ON m.region = l.region AND date_trunc('month', m.date) = date_trunc('month', l.date)
  WHERE l.price IS NOT NULL AND l.tax IS NOT NULL {region_filter})"""

JOIN_MACRO_BY_MONTH_SQL = "WITH " + _JOINED_CTE.format(
    region_filter="AND l.region = (SELECT state FROM region_lookup WHERE name = 'florida')") + """
SELECT listing_id, date, price, tax, mortgage_rate, population FROM j
"""


def _pearson_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN regr_sxx({a}, {a}) > 0 THEN 1.0 END"
    return (f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")


def _matrix_sql(region_filter: str, with_region: bool) -> str:
    names = ops.CORRELATION_VARIABLES
    j = "CAST(mortgage_rate AS DOUBLE) AS mortgage_rate, CAST(population AS DOUBLE) AS population"
    selects = []
    for a in names:
        cells = ", ".join(f"{_pearson_sql(a, b)} AS {b}" for b in names)
        head = "region, " if with_region else ""
        selects.append(f"SELECT {head}'{a}' AS variable, {cells} FROM d GROUP BY region")
    return ("WITH " + _JOINED_CTE.format(region_filter=region_filter)
            + f", d AS (SELECT region, price, tax, {j} FROM j)\n"
            + "\nUNION ALL\n".join(selects))


CORRELATION_MATRIX_SQL = _matrix_sql(
    "AND l.region = (SELECT state FROM region_lookup WHERE name = 'florida')", False)
REGIONAL_CORRELATIONS_SQL = _matrix_sql("", True)
