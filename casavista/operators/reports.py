"""Price reports over the listings table.

Each function takes the listings DataFrame (schema ``schemas.LISTINGS``) and
returns a lazily planned report.  "Priced" means ``price IS NOT NULL``;
averages are ``sum(price) / count(price)`` as double, medians are exact and
interpolated (``operators.quantiles.grouped_median``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casavista.functions.columns import pearson, percent_change, share_percent
from casavista.operators.quantiles import _constant_join, grouped_approx_median, grouped_median, materialized
from casavista.schemas import CORE_PROPERTY_TYPES

# Reports that look at the modern series start here.
SERIES_START = dt.date(2000, 1, 1)


def avg_double(c: str) -> Column:
    """Mean of the non-null values as double: exact sum, then one division."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def priced(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("price").isNotNull())


def for_region(listings: DataFrame, region: str | None) -> DataFrame:
    """Optional exact, case-sensitive region filter; empty or None keeps all."""
    if region:
        return listings.where(F.col("region") == F.lit(region))
    return listings


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date"))


def attach_total(df: DataFrame, value: str, out: str = "__total") -> DataFrame:
    """Attach the sum of ``value`` over all rows of an aggregated frame.

    The total is a one-row frame joined through a constant key, so no
    window collapses the frame into one partition.
    """
    total = df.agg(F.sum(value).alias(out))
    return _constant_join(df, total)


# --- grouped statistics ---------------------------------------------------

def rent_vs_own(listings: DataFrame, region: str | None = None) -> DataFrame:
    """Count, mean and median price per region, year and sale type.

    Counts include unpriced rows; NULL sale types form their own group.
    """
    df = with_year(for_region(listings, region))
    keys = ["region", "year", "sale_type"]
    out = grouped_median(df, keys, "price",
                         aggs=[F.count("*").alias("count"), avg_double("price").alias("avg_price")])
    return out.orderBy(*[F.asc_nulls_last(k) for k in keys])


def property_type_comparison(listings: DataFrame, region: str | None = None) -> DataFrame:
    """Price statistics of the core property types within each region."""
    df = for_region(listings, region).where(F.col("property_type").isin(CORE_PROPERTY_TYPES))
    ppsf = F.when(F.col("price").isNotNull() & (F.col("sqft") > 0),
                  F.col("price").cast("double") / F.col("sqft"))
    out = grouped_median(
        df, ["region", "property_type"], "price",
        aggs=[F.count("*").alias("count"), F.min("price").alias("min_price"),
              F.max("price").alias("max_price"), avg_double("price").alias("avg_price"),
              F.avg(ppsf).alias("price_per_sqft")])
    out = out.select("region", "property_type", "count", "min_price", "max_price",
                     "avg_price", "median_price", "price_per_sqft")
    return out.orderBy(F.asc_nulls_last("region"), F.desc("count"), "property_type")


def property_type_stats(listings: DataFrame) -> DataFrame:
    """Price and size per region and property type over rows with sqft > 0."""
    df = listings.where(F.col("sqft") > 0)
    ppsf = F.when(F.col("price").isNotNull(), F.col("price").cast("double") / F.col("sqft"))
    return (df.groupBy("region", "property_type")
            .agg(F.count("*").alias("count"), avg_double("price").alias("avg_price"),
                 F.avg(F.col("sqft").cast("double")).alias("avg_sqft"),
                 F.avg(ppsf).alias("price_per_sqft")))


def yearly_price_trends(listings: DataFrame, region: str | None = None) -> DataFrame:
    """Yearly price statistics per region over priced listings."""
    df = with_year(priced(for_region(listings, region)))
    out = grouped_median(
        df, ["region", "year"], "price",
        aggs=[F.count("*").alias("listing_count"), avg_double("price").alias("avg_price"),
              F.min("price").alias("min_price"), F.max("price").alias("max_price"),
              F.stddev_samp(F.col("price").cast("double")).alias("price_stddev")])
    return out.select("region", "year", "listing_count", "avg_price", "median_price",
                      "min_price", "max_price", "price_stddev").orderBy("region", "year")


def monthly_time_series(listings: DataFrame, region: str | None = None,
                        start: dt.date = SERIES_START) -> DataFrame:
    """Monthly count, mean and median per region since ``start``; gaps stay absent."""
    df = (priced(for_region(listings, region)).where(F.col("date") >= F.lit(start))
          .withColumn("month", F.trunc("date", "month")))
    out = grouped_median(df, ["month", "region"], "price",
                         aggs=[F.count("*").alias("count"), avg_double("price").alias("avg_price")])
    return out.orderBy("month", "region")


def standard_statistics(listings: DataFrame, region: str | None = None, start: dt.date = SERIES_START) -> dict[str, DataFrame]:
    """The four regional price reports from one pass over the listings, by the names of their functions.

    Each listing is counted into its group of every report that it belongs to, so all medians
    are found together.  The statistics, one row per group, are stored before the reports read them.
    """
    year, month, none = F.year("date"), F.trunc("date", "month"), F.lit(None)
    has_price = F.col("price").isNotNull()

    def group(report: str, when: Column, year: Column = none, kind: Column = none, month: Column = none) -> Column:
        return F.when(when, F.struct(F.lit(report).alias("report"), year.cast("int").alias("year"),
                                     kind.cast("string").alias("kind"), month.cast("date").alias("month")))

    groups = F.array_compact(F.array(
        group("rent_vs_own", F.lit(True), year=year, kind=F.col("sale_type")),
        group("property_type_comparison", F.col("property_type").isin(CORE_PROPERTY_TYPES), kind=F.col("property_type")),
        group("yearly_price_trends", has_price, year=year),
        group("monthly_time_series", has_price & (F.col("date") >= F.lit(start)), month=month)))
    rows = for_region(listings, region).select("region", "price", "sqft", F.explode(groups).alias("group")) \
        .select("region", "price", "sqft", "group.*")
    ppsf = F.when(has_price & (F.col("sqft") > 0), F.col("price").cast("double") / F.col("sqft"))
    stats, _ = materialized(grouped_median(
        rows, ["report", "region", "year", "kind", "month"], "price",
        aggs=[F.count("*").alias("count"), avg_double("price").alias("avg_price"), F.min("price").alias("min_price"),
              F.max("price").alias("max_price"), F.stddev_samp(F.col("price").cast("double")).alias("price_stddev"),
              F.avg(ppsf).alias("price_per_sqft")]))

    def report(name: str, *columns: str | Column) -> DataFrame:
        return stats.where(F.col("report") == name).select(*columns)

    kinds = [F.asc_nulls_last(k) for k in ("region", "year", "sale_type")]
    return {
        "rent_vs_own": report("rent_vs_own", "region", "year", F.col("kind").alias("sale_type"), "count", "avg_price",
                              "median_price").orderBy(*kinds),
        "property_type_comparison": report(
            "property_type_comparison", "region", F.col("kind").alias("property_type"), "count", "min_price", "max_price",
            "avg_price", "median_price", "price_per_sqft").orderBy(F.asc_nulls_last("region"), F.desc("count"), "property_type"),
        "yearly_price_trends": report(
            "yearly_price_trends", "region", "year", F.col("count").alias("listing_count"), "avg_price", "median_price",
            "min_price", "max_price", "price_stddev").orderBy("region", "year"),
        "monthly_time_series": report("monthly_time_series", "month", "region", "count", "avg_price", "median_price")
        .orderBy("month", "region"),
    }


def overall_yearly_trend(listings: DataFrame, start: dt.date = SERIES_START) -> DataFrame:
    """Mean, median and count of prices per year over all regions."""
    df = with_year(priced(listings).where(F.col("date") >= F.lit(start)))
    out = grouped_median(df, ["year"], "price",
                         aggs=[avg_double("price").alias("avg_price"),
                               F.count("*").alias("listing_count")])
    return out.select("year", "avg_price", "median_price", "listing_count").orderBy("year")


def yearly_median_price(listings: DataFrame, start: dt.date = SERIES_START) -> DataFrame:
    """Median price per year over all regions."""
    df = with_year(priced(listings).where(F.col("date") >= F.lit(start)))
    return grouped_median(df, ["year"], "price").orderBy("year")


def property_type_distribution(listings: DataFrame) -> DataFrame:
    """Listings per property type with its percentage share, one decimal."""
    counts = (listings.where(F.col("property_type").isNotNull())
              .groupBy("property_type").agg(F.count("*").alias("count")))
    return (attach_total(counts, "count")
            .select("property_type", "count",
                    share_percent("count", "__total", 1).alias("share"))
            .orderBy(F.desc("count"), "property_type"))


def core_property_type_counts(listings: DataFrame) -> DataFrame:
    """Priced listings per core property type, most common first."""
    return (priced(listings).where(F.col("property_type").isin(CORE_PROPERTY_TYPES))
            .groupBy("property_type").agg(F.count("*").alias("count"))
            .orderBy(F.desc("count"), "property_type"))


def monthly_seasonality(listings: DataFrame) -> DataFrame:
    """Average price and count per calendar month across all years."""
    out = (priced(listings)
           .groupBy(F.month("date").alias("month"))
           .agg(avg_double("price").alias("avg_price"), F.count("*").alias("listing_count")))
    name = F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMM")
    return (out.select("month", name.alias("month_name"), "avg_price", "listing_count")
            .orderBy("month"))


def region_year_heatmap(listings: DataFrame, floor: dt.date | str = dt.date(2010, 1, 1),
                        min_rows: int = 10) -> DataFrame:
    """Median price per region and year since ``floor`` for cells with >= ``min_rows`` rows."""
    floor_d = dt.date.fromisoformat(floor) if isinstance(floor, str) else floor
    df = with_year(priced(listings).where(F.col("date") >= F.lit(floor_d)))
    out = grouped_median(df, ["region", "year"], "price", aggs=[F.count("*").alias("cell_rows")])
    return (out.where(F.col("cell_rows") >= min_rows)
            .select("region", "year", "median_price").orderBy("region", "year"))


# --- shares ---------------------------------------------------------------

def _ownership_shares(df: DataFrame) -> DataFrame:
    counts = with_year(df).groupBy("region", "year", "ownership").agg(F.count("*").alias("count"))
    w = Window.partitionBy("region", "year")
    return (counts.withColumn("__total", F.sum("count").over(w))
            .select("region", "year", "ownership", "count",
                    share_percent("count", "__total", 2).alias("percentage")))


def known_ownership_share(listings: DataFrame, region: str | None = None) -> DataFrame:
    """Share of each known ownership value per region and year."""
    df = for_region(listings, region).where(
        F.col("ownership").isNotNull() & (F.col("ownership") != F.lit("unknown")))
    return _ownership_shares(df).orderBy("region", "year", "ownership")


def ownership_distribution(listings: DataFrame) -> DataFrame:
    """Share of every ownership value, unknown and NULL included, per region and year."""
    return _ownership_shares(listings)


def sale_type_share(listings: DataFrame) -> DataFrame:
    """Counts of sale and rent listings with their share of the two together."""
    counts = (listings.where(F.col("sale_type").isin("sale", "rent"))
              .groupBy("sale_type").agg(F.count("*").alias("count")))
    return (attach_total(counts, "count")
            .select("sale_type", "count", share_percent("count", "__total", 2).alias("percentage"))
            .orderBy("sale_type"))


# --- growth ---------------------------------------------------------------

def annual_growth_rate(yearly_median: DataFrame) -> DataFrame:
    """Percent change of the yearly median from the previous available year.

    The input has one row per year, so ordering it in a single window is
    bounded by the number of years, not by the data.
    """
    w = Window.orderBy("year")
    return (yearly_median
            .withColumn("prev_year_price", F.lag("median_price").over(w))
            .where(F.col("prev_year_price").isNotNull())
            .withColumn("growth_rate", percent_change("median_price", "prev_year_price"))
            .select("year", "median_price", "prev_year_price", "growth_rate")
            .orderBy("year"))


def yoy_growth(trends: DataFrame) -> DataFrame:
    """Add each region's percent change of the median from its previous available year."""
    w = Window.partitionBy("region").orderBy("year")
    return (trends
            .withColumn("yoy_growth_pct",
                        percent_change("median_price", F.lag("median_price").over(w)))
            .orderBy("region", "year"))


def yearly_means(listings: DataFrame) -> DataFrame:
    """Mean price per region and calendar year over priced rows."""
    return (with_year(priced(listings)).groupBy("region", "year")
            .agg(avg_double("price").alias("avg_price")))


def five_year_pairs(listings: DataFrame, gap: int = 5) -> DataFrame:
    """Each region's yearly mean paired with its mean exactly ``gap`` years earlier."""
    means = yearly_means(listings)
    base = means.select(F.col("region").alias("__base_region"),
                        (F.col("year") + gap).alias("year"), F.col("year").alias("base_year"),
                        F.col("avg_price").alias("base_avg_price"))
    return (means.join(base, (F.col("region") == F.col("__base_region"))
                       & (means["year"] == base["year"]))
            .select("region", means["year"], "avg_price", "base_year", "base_avg_price"))


def of_latest_year(listings: DataFrame) -> DataFrame:
    """The listings of the latest year that has a price, chosen before anything is computed from them."""
    latest = priced(listings).agg(F.max("date")).first()[0]
    return listings if latest is None else listings.where(F.col("date") >= F.lit(dt.date(latest.year, 1, 1)))


def latest_year_rows(trends: DataFrame) -> DataFrame:
    """Rows of the greatest year present anywhere in ``trends``."""
    latest = trends.agg(F.max("year").alias("__latest"))
    return (_constant_join(trends, latest).where(F.col("year") == F.col("__latest"))
            .drop("__latest"))


def latest_year_summary(trends: DataFrame) -> DataFrame:
    """Unweighted mean of regional means and medians in the latest year, and total count."""
    rows = latest_year_rows(trends)
    return (rows.groupBy(F.col("year").alias("latest_year"))
            .agg(F.avg("avg_price").alias("avg_price"),
                 F.avg("median_price").alias("mean_regional_median"),
                 F.sum("listing_count").alias("listing_count")))


def dataset_summary(listings: DataFrame) -> DataFrame:
    """Row count, exact distinct regions and date range of the whole table."""
    return listings.agg(F.count("*").alias("total_rows"),
                        F.count_distinct("region").alias("regions"),
                        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


# --- top-k ----------------------------------------------------------------

def _ranked_top(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based rank (a bounded top-k sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_regions(listings: DataFrame, min_count: int = 100, k: int = 15) -> DataFrame:
    """Regions with the highest median price among those with > ``min_count`` priced rows."""
    stats = grouped_median(priced(listings), ["region"], "price",
                           aggs=[F.count("*").alias("listing_count")])
    stats = stats.where(F.col("listing_count") > min_count)
    top = _ranked_top(stats, [F.desc("median_price"), F.asc("region")], k)
    return top.select("rank", "region", "median_price", "listing_count").orderBy("rank")


def top_cities(listings: DataFrame, region: str = "FL", min_count: int = 10, k: int = 10) -> DataFrame:
    """Cities of one region with the highest median price among those with > ``min_count`` rows."""
    df = priced(listings).where((F.col("region") == F.lit(region)) & F.col("city").isNotNull())
    stats = grouped_median(df, ["city"], "price", aggs=[F.count("*").alias("listing_count")])
    stats = stats.where(F.col("listing_count") > min_count)
    top = _ranked_top(stats, [F.desc("median_price"), F.asc("city")], k)
    return top.select("rank", "city", "median_price", "listing_count").orderBy("rank")


def five_year_growth(listings: DataFrame, gap: int = 5, k: int = 15) -> DataFrame:
    """Regions with the highest growth of mean price over the ``gap`` years to the latest year."""
    latest = yearly_means(listings).agg(F.max("year").alias("__latest"))
    pairs = _constant_join(five_year_pairs(listings, gap), latest)
    pairs = pairs.where(F.col("year") == F.col("__latest"))
    growth = F.round(percent_change("avg_price", "base_avg_price"), 2)
    rated = pairs.select("region", F.col("year").alias("latest_year"), growth.alias("growth_rate"))
    top = _ranked_top(rated, [F.desc_nulls_last("growth_rate"), F.asc("region")], k)
    return (top.select("rank", "region", "latest_year", "growth_rate",
                       F.when(F.col("growth_rate") > 0, "positive").otherwise("negative")
                       .alias("direction"))
            .orderBy("rank"))


# --- macro join and correlation -------------------------------------------

CORRELATION_VARIABLES = ["price", "tax", "mortgage_rate", "population"]


def join_macro_by_month(listings: DataFrame, macro: DataFrame, region: str | None = None) -> DataFrame:
    """Attach every macro row of the same region and calendar month to each listing.

    Only listings with both price and tax take part.  A listing with no
    macro row in its month keeps one row with NULL indicators; several macro
    rows in a month repeat the listing.  ``region`` is a region code.
    """
    left = listings.where(F.col("price").isNotNull() & F.col("tax").isNotNull())
    right = macro.where(F.col("region").isNotNull())
    if region is not None:
        left = left.where(F.col("region") == F.lit(region))
        right = right.where(F.col("region") == F.lit(region))
    left = left.select("listing_id", "region", "date", F.col("price").cast("double").alias("price"),
                       F.col("tax").cast("double").alias("tax"),
                       F.trunc("date", "month").alias("__month"))
    right = right.select(F.col("region").alias("__mregion"),
                         F.trunc("date", "month").alias("__mmonth"), "mortgage_rate", "population")
    joined = left.join(right, (left["region"] == right["__mregion"])
                       & (left["__month"] == right["__mmonth"]), "left")
    return joined.select("listing_id", "region", "date", "price", "tax", "mortgage_rate", "population")


def regional_correlations(joined: DataFrame) -> DataFrame:
    """Pearson matrix of price, tax, mortgage rate and population per region.

    One aggregation per region computes all pairwise cells (each pair over
    its own complete rows); the rows are then unfolded to one per variable.
    """
    names = CORRELATION_VARIABLES
    cells = []
    for i, a in enumerate(names):
        for b in names[i:]:
            cells.append(pearson(a, b, same=(a == b)).alias(f"{a}__{b}"))
    agg = joined.groupBy("region").agg(*cells)

    def cell(a: str, b: str) -> Column:
        i, j = sorted([names.index(a), names.index(b)])
        return F.col(f"{names[i]}__{names[j]}")

    rows = F.array(*[F.struct(F.lit(a).alias("variable"),
                              *[cell(a, b).alias(b) for b in names]) for a in names])
    return (agg.select("region", F.inline(rows))
            .select("region", "variable", *names))


def variable_position() -> Column:
    """Sorts the rows of a correlation matrix as its columns."""
    return F.array_position(F.array(*map(F.lit, CORRELATION_VARIABLES)), F.col("variable"))


def correlation_matrix(joined: DataFrame) -> DataFrame:
    """The correlation matrix of one region's joined rows (no rows when empty)."""
    return regional_correlations(joined).drop("region")


# --- approximate medians for very large tables ---------------------------------
# One aggregation pass each: the median comes from a mergeable sketch whose
# rank error is at most n / 10000, inside the 1% band these reports allow.

def approx_yearly_price_trends(listings: DataFrame, region: str | None = None) -> DataFrame:
    """Yearly regional statistics with a sketch median; other columns exact."""
    df = with_year(priced(for_region(listings, region)))
    out = grouped_approx_median(
        df, ["region", "year"], "price",
        aggs=[F.count("*").alias("listing_count"), avg_double("price").alias("avg_price"),
              F.min("price").alias("min_price"), F.max("price").alias("max_price"),
              F.stddev_samp(F.col("price").cast("double")).alias("price_stddev")])
    return out.select("region", "year", "listing_count", "avg_price", "median_price",
                      "min_price", "max_price", "price_stddev")


def approx_monthly_time_series(listings: DataFrame, region: str | None = None,
                               start: dt.date = SERIES_START) -> DataFrame:
    """Monthly regional counts, means and sketch medians since ``start``."""
    df = (priced(for_region(listings, region)).where(F.col("date") >= F.lit(start))
          .withColumn("month", F.trunc("date", "month")))
    return grouped_approx_median(df, ["month", "region"], "price",
                                 aggs=[F.count("*").alias("count"),
                                       avg_double("price").alias("avg_price")])


def approx_top_regions(listings: DataFrame, min_count: int = 100, k: int = 15) -> DataFrame:
    """Regions ranked by sketch median price among those with > ``min_count`` priced rows."""
    stats = grouped_approx_median(priced(listings), ["region"], "price",
                                  aggs=[F.count("*").alias("listing_count")])
    stats = stats.where(F.col("listing_count") > min_count)
    top = _ranked_top(stats, [F.desc("median_price"), F.asc("region")], k)
    return top.select("rank", "region", "median_price", "listing_count").orderBy("rank")
