"""Composite report jobs: the text summary, report bundles and CSV exports.

A bundle runs several reports over the listings table, each over its own columns and
rows.  Every report is written once into the run's folder, and the job returns the
written rows.  The exported reports take their medians from one shared pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from casavista.operators import reports as ops
from casavista.session import work_root
from casavista.sources.tables import LISTINGS_TABLE, read_table

SUMMARY_LABELS = ["Total Listings in Database", "Total Regions", "Date Range", "Latest Year",
                  "Average Price", "Median Price", "Listings"]


def _stamp(run_stamp: str | None) -> str:
    return run_stamp or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def summary_lines(listings: DataFrame) -> DataFrame:
    """The dataset summary as ordered (line, label, value) text rows.

    Money prints with thousands separators and two decimals after a dollar
    sign; the latest-year lines are absent when no listing has a price.
    The "Median Price" line is the mean of the regions' medians.
    """
    overview = ops.dataset_summary(listings)
    latest = ops.latest_year_summary(ops.yearly_price_trends(ops.of_latest_year(listings)))
    both = overview.withColumn("__k", F.lit(1)).join(latest.withColumn("__k", F.lit(1)), "__k", "left")

    def money(c: str):
        return F.concat(F.lit("$"), F.format_number(F.col(c), 2))

    values = [
        F.format_number(F.col("total_rows"), 0),
        F.col("regions").cast("string"),
        F.concat(F.date_format("first_date", "yyyy-MM-dd"), F.lit(" to "),
                 F.date_format("last_date", "yyyy-MM-dd")),
        F.col("latest_year").cast("string"),
        money("avg_price"),
        money("mean_regional_median"),
        F.format_number(F.col("listing_count"), 0),
    ]
    rows = F.array(*[F.struct(F.lit(i + 1).alias("line"), F.lit(label).alias("label"),
                              v.alias("value"))
                     for i, (label, v) in enumerate(zip(SUMMARY_LABELS, values))])
    out = both.select(F.col("latest_year").isNotNull().alias("__has_latest"), F.inline(rows))
    return (out.where((F.col("line") <= 3) | F.col("__has_latest"))
            .select("line", "label", "value").orderBy("line"))


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset summary as labelled lines: totals, regions, dates, latest year."""
    return summary_lines(read_table(spark, tables_dir, LISTINGS_TABLE))


def _bundle(spark: SparkSession, listings: DataFrame,
            analyses: dict[str, Callable[[DataFrame], DataFrame]], run_dir: str) -> DataFrame:
    """Run ``analyses``, each over its own columns and rows; return (analysis, row, record) rows."""
    for name, fn in analyses.items():
        df = fn(listings)
        (df.select(F.lit(name).alias("analysis"), F.monotonically_increasing_id().alias("place"),
                   F.to_json(F.struct(*df.columns)).alias("record"))
         .write.mode("overwrite").parquet(f"{run_dir}/{name}"))
    return _numbered(spark.read.parquet(*[f"{run_dir}/{n}" for n in analyses])).orderBy("analysis", "row")


def _numbered(rows: DataFrame) -> DataFrame:
    """Turn the place of each row, its partition and its position there, into a number from 1 for each analysis.

    Only the partitions' row counts are added up in order, so no task sees all rows.
    """
    rows = rows.withColumn("part", F.shiftright("place", 33))
    earlier = Window.partitionBy("analysis").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("analysis", "part").agg(F.count("*").alias("n")) \
        .select("analysis", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    position = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(starts), ["analysis", "part"]) \
        .select("analysis", (F.col("start") + position + 1).cast("int").alias("row"), "record")


MARKET_OVERVIEW = {
    "top_regions": ops.top_regions,
    "overall_yearly_trend": ops.overall_yearly_trend,
    "property_type_distribution": ops.property_type_distribution,
    "monthly_seasonality": ops.monthly_seasonality,
    "annual_growth_rate": lambda df: ops.annual_growth_rate(ops.yearly_median_price(df)),
    "top_cities": ops.top_cities,
}

CHART_DATA = {
    "sale_type_share": ops.sale_type_share,
    "core_property_type_counts": ops.core_property_type_counts,
    "yearly_median_price": ops.yearly_median_price,
    "region_year_heatmap": ops.region_year_heatmap,
    "five_year_growth": ops.five_year_growth,
}


def market_overview(spark: SparkSession, tables_dir: str, run_stamp: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """The six market-overview analyses over one shared read, by name."""
    out_dir = out_dir or f"{work_root(spark)}/market_overview"
    return _bundle(spark, read_table(spark, tables_dir, LISTINGS_TABLE), MARKET_OVERVIEW,
                   f"{out_dir}/run-{_stamp(run_stamp)}")


def chart_data_bundle(spark: SparkSession, tables_dir: str, run_stamp: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """The five chart queries over one shared read, by name."""
    out_dir = out_dir or f"{work_root(spark)}/chart_data"
    return _bundle(spark, read_table(spark, tables_dir, LISTINGS_TABLE), CHART_DATA,
                   f"{out_dir}/run-{_stamp(run_stamp)}")


def _reports(listings: DataFrame, region: str | None) -> dict[str, DataFrame]:
    shared = ops.standard_statistics(listings, region)
    return {
        "rent_own": shared["rent_vs_own"],
        "property_types": shared["property_type_comparison"],
        "ownership": ops.known_ownership_share(listings, region),
        "yearly_trends": ops.yoy_growth(shared["yearly_price_trends"]),
        "monthly_series": shared["monthly_time_series"].withColumn("month", F.date_format("month", "yyyy-MM")),
    }


def export_report_files(spark: SparkSession, tables_dir: str, region: str | None = None,
                        run_stamp: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the five standard reports as headed CSV files under one run folder.

    Returns, per report, the number of data rows written (counted as they
    pass into the files, without a second read) and the header; an empty
    report still gets its header.
    """
    out_dir = out_dir or f"{work_root(spark)}/reports"
    run_dir = f"{out_dir}/run-{_stamp(run_stamp)}"
    rows = []
    for name, df in _reports(read_table(spark, tables_dir, LISTINGS_TABLE), region).items():
        obs = Observation(name)
        (df.observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").option("header", True).csv(f"{run_dir}/{name}"))
        rows.append((name, int(obs.get.get("rows") or 0), df.columns))
    return spark.createDataFrame(rows, "report string, row_count bigint, columns array<string>")


# --- what the summary returns, in SQL ---------------------------------------------

_TRENDS = """SELECT region, CAST(year(date) AS INTEGER) AS year, count(*) AS listing_count,
         CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
         quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price
  FROM home_prices WHERE price IS NOT NULL GROUP BY 1, 2"""

SUMMARY_REPORT_SQL = f"""
WITH s AS (SELECT count(*) AS total_rows, count(DISTINCT region) AS regions,
                  min(date) AS first_date, max(date) AS last_date FROM home_prices),
t AS ({_TRENDS}),
l AS (SELECT year AS latest_year, avg(avg_price) AS avg_price,
             avg(median_price) AS mean_regional_median, sum(listing_count) AS listing_count
      FROM t WHERE year = (SELECT max(year) FROM t) GROUP BY year)
SELECT * FROM (
  SELECT 1 AS line, 'Total Listings in Database' AS label, format('{{:,}}', total_rows) AS value FROM s
  UNION ALL SELECT 2, 'Total Regions', CAST(regions AS VARCHAR) FROM s
  UNION ALL SELECT 3, 'Date Range',
         strftime(first_date, '%Y-%m-%d') || ' to ' || strftime(last_date, '%Y-%m-%d') FROM s
  UNION ALL SELECT 4, 'Latest Year', CAST(latest_year AS VARCHAR) FROM l
  UNION ALL SELECT 5, 'Average Price', '$' || format('{{:,.2f}}', avg_price) FROM l
  UNION ALL SELECT 6, 'Median Price', '$' || format('{{:,.2f}}', mean_regional_median) FROM l
  UNION ALL SELECT 7, 'Listings', format('{{:,}}', listing_count) FROM l)
ORDER BY line
"""
