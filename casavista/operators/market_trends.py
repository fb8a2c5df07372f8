"""Supply, seasons and affordability of the housing market, by month.

Every feed is first reduced to one row per area or region and month.  The windows that follow
see the months of one area or region only, however many listings or lines there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casavista.functions.columns import percent_change, plain_decimal
from casavista.operators.quantiles import grouped_median
from casavista.schemas import PRICE_RANGE

#: Type of the tracker lines that cover all homes of an area.
ALL_HOMES = "all residential"
#: Monthly payments of a mortgage.
PAYMENTS = 360


def _month_number(month: str) -> Column:
    return F.year(month) * 12 + F.month(month)


def _tracker_lines(snapshot: DataFrame) -> DataFrame:
    """Tracker lines with their month and their plain type; lines without a valid period are left out."""
    begin = F.when(F.col("period_begin").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date("period_begin", "yyyy-MM-dd"))
    return snapshot.withColumns({"month": F.trunc(begin, "month"), "property_type": F.lower(F.trim("property_type"))}) \
        .where("month is not null")


def _positive(price: Column) -> Column:
    return F.when((price > 0) & (price <= PRICE_RANGE[1]), price)


def market_supply(snapshot: DataFrame) -> DataFrame:
    """Homes sold, inventory and months of supply per state, month and property type of one tracker snapshot.

    Of repeated lines the first counts.  Lines that lack one of the two numbers add to neither sum.
    Periods and numbers are parsed before the lines are moved, because their texts take more room.
    """
    count = {c: F.when(F.col(c).rlike(r"^[0-9]+\z"), F.col(c).try_cast("long")) for c in ("homes_sold", "inventory")}
    first = _tracker_lines(snapshot) \
        .groupBy("region", "property_type", F.try_to_date("period_begin", "yyyy-MM-dd").alias("begin")) \
        .agg(F.min_by(F.struct(F.upper("state_code").alias("state"), *[n.alias(c) for c, n in count.items()]), "row_seq")
             .alias("line"))
    whole = F.col("line.homes_sold").isNotNull() & F.col("line.inventory").isNotNull()
    return first.groupBy("line.state", F.trunc("begin", "month").alias("month"), "property_type").agg(
        F.count_if(whole).alias("area_count"), *[F.sum(F.when(whole, F.col(f"line.{c}"))).alias(c) for c in count]) \
        .withColumn("months_of_supply", F.try_divide(F.col("inventory").cast("double"), F.col("homes_sold")))


def area_prices(snapshot: DataFrame) -> DataFrame:
    """The price of all homes per tracker area and month: region, month, state, price.

    Of an area's lines for a month the first counts, and only if it has a price above 0.
    """
    lines = _tracker_lines(snapshot).where(F.col("property_type") == ALL_HOMES)
    first = lines.groupBy("region", "month").agg(
        F.min_by(F.struct("state_code", "median_sale_price"), "row_seq").alias("line"))
    return first.select("region", "month", F.upper("line.state_code").alias("state"),
                        _positive(plain_decimal("line.median_sale_price")).alias("price")).where("price is not null")


def seasonally_adjusted(prices: DataFrame) -> DataFrame:
    """Prices per region and month without their seasonal pattern.

    ``trend`` is the mean of the year around a month, whose first and last month weigh half.  A
    calendar month's factor is its mean ratio of price to trend, relative to the mean of all twelve.
    Without all months of the year around, or all twelve calendar months, the value is NULL.
    """
    in_time = Window.partitionBy("region").orderBy(_month_number("month"))
    outer, inner = in_time.rangeBetween(-6, 6), in_time.rangeBetween(-5, 5)
    trend = F.when(F.count("price").over(outer) == 13, (F.sum("price").over(outer) + F.sum("price").over(inner)) / 24)
    region = Window.partitionBy("region")
    ratios = [F.avg(F.when(F.month("month") == m, F.col("price") / F.col("trend"))).over(region) for m in range(1, 13)]
    seasons = prices.select("region", "month", "price", trend.alias("trend")).withColumn("ratios", F.array(*ratios))
    # A missing ratio makes the sum NULL, and with it all factors of the region.
    mean = F.aggregate("ratios", F.lit(0.0), lambda total, ratio: total + ratio) / 12
    return seasons.withColumn("seasonal_factor", F.get("ratios", F.month("month") - 1) / mean).drop("ratios") \
        .withColumn("adjusted_price", F.col("price") / F.col("seasonal_factor"))


def compare_feeds(index: DataFrame, tracker: DataFrame) -> DataFrame:
    """Median prices of two feeds side by side per state and month, their gap and their growth over a year.

    Both have the columns state, month and price, with one row per area.
    """
    areas = index.select(F.lit("index").alias("feed"), "state", "month", "price") \
        .unionByName(tracker.select(F.lit("tracker").alias("feed"), "state", "month", "price")) \
        .where(_positive(F.col("price")).isNotNull() & F.col("state").isNotNull())
    medians = grouped_median(areas, ["state", "month", "feed"], "price", out="median")
    both = medians.groupBy("state", "month").agg(*[
        F.max(F.when(F.col("feed") == feed, F.col("median"))).alias(f"{feed}_price") for feed in ("index", "tracker")])
    year_ago = Window.partitionBy("state").orderBy(_month_number("month")).rangeBetween(-12, -12)
    return both.select("*", percent_change("tracker_price", "index_price").alias("gap_pct"), *[
        percent_change(f"{feed}_price", F.max(f"{feed}_price").over(year_ago)).alias(f"{feed}_growth_pct")
        for feed in ("index", "tracker")])


def monthly_payment(price: str, rate: str) -> Column:
    """The equal payment that repays ``price`` at ``rate`` percent a year; NULL for a negative rate."""
    p, r = F.col(price).cast("double"), F.col(rate).cast("double") / 1200
    return F.when(r == 0, p / PAYMENTS).when(r > 0, p * r / (1 - F.pow(1 + r, F.lit(-PAYMENTS))))


def buy_or_rent(listings: DataFrame, macro: DataFrame) -> DataFrame:
    """Mortgage payment on the median home per region and month, against the median rent and income.

    Rate and income are the newest known by the end of the month.  Months without a sale have no row.
    """
    offers = listings.where("price > 0 and sale_type in ('sale', 'rent')") \
        .select("region", F.trunc("date", "month").alias("month"), "sale_type", "price")
    medians = grouped_median(offers, ["region", "month", "sale_type"], "price", out="median")
    months = medians.groupBy("region", "month").agg(*[
        F.max(F.when(F.col("sale_type") == kind, F.col("median"))).alias(name)
        for kind, name in (("sale", "sale_price"), ("rent", "rent"))]).where("sale_price is not null")
    # Months and indicators in one order of time: each month sees the last values before its end.
    timeline = months.withColumn("date", F.last_day("month")) \
        .unionByName(macro.select("region", "date", "mortgage_rate", "median_income"), allowMissingColumns=True)
    so_far = Window.partitionBy("region").orderBy("date", F.col("month").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = timeline.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in ("mortgage_rate", "median_income")})
    payment = F.col("monthly_payment")
    return known.where("month is not null").select(
        "region", "month", "sale_price", "rent", "mortgage_rate", "median_income",
        monthly_payment("sale_price", "mortgage_rate").alias("monthly_payment")).select(
        "*", F.when(F.col("rent") > 0, payment / F.col("rent")).alias("payment_to_rent"),
        F.when(F.col("median_income") > 0, 1200 * payment / F.col("median_income").cast("double"))
        .alias("payment_to_income_pct"))
