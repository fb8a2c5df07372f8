"""Parsing the census and mortgage-rate feeds, and turning rates into macro rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casavista.functions.columns import PLAIN_DECIMAL_PATTERN, plain_decimal
from casavista.operators.joins import join_dimension

# Census housing variables and the output column each one fills.
CENSUS_FIELDS = [
    ("B25001_001E", "housing_units"),
    ("B25002_001E", "occupancy_total"),
    ("B25003_001E", "tenure_total"),
    ("B25003_002E", "owner_occupied"),
    ("B25003_003E", "renter_occupied"),
]

# Rate observations before this day are not loaded.
OBSERVATIONS_START = dt.date(2000, 1, 1)


def _field(header: Column, row: Column, name: str) -> Column:
    idx = F.array_position(header, F.lit(name))
    return F.when(idx > 0, F.try_element_at(row, idx.cast("int")))


def _count(text: Column) -> Column:
    """Non-negative integer text as bigint; JSON null, other text or negatives give NULL."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def parse_census_payloads(payloads: DataFrame) -> DataFrame:
    """One housing-stock row per data row of each census payload.

    A payload is a JSON array of arrays whose first element names the
    fields; later elements are data rows, read by field name.
    """
    arr = F.from_json("payload", "array<array<string>>")
    parsed = payloads.select("year", arr.alias("__a"))
    rows = parsed.select("year", F.col("__a")[0].alias("__h"),
                         F.explode(F.slice("__a", 2, F.greatest(F.size("__a") - 1, F.lit(0))))
                         .alias("__r"))
    h, r = F.col("__h"), F.col("__r")
    return rows.select(
        F.col("year").cast("int").alias("year"),
        _field(h, r, "state").alias("state_fips"),
        _field(h, r, "NAME").alias("name"),
        *[_count(_field(h, r, src)).alias(dst) for src, dst in CENSUS_FIELDS])


def _valid_json(text: Column) -> Column:
    """Whether a whole text is JSON; broken files would otherwise give what stands before the fault."""
    return F.get_json_object(text, "$").isNotNull()


def census_records(answers: DataFrame) -> DataFrame:
    """One record per data row and header name of each census answer, text unchanged.

    ``answers`` has entity, fetched_at, period, text and file.  An answer is an array of arrays
    whose first names the fields.  Answers of another form give one record without a field,
    which names the file.
    """
    table = F.when(_valid_json(F.col("text")), F.from_json("text", "array<array<string>>"))
    parsed = answers.withColumn("__table", table)
    good = F.coalesce(F.size("__table") > 0, F.lit(False)) & F.col("__table")[0].isNotNull()
    header = F.col("__table")[0]
    lines = F.flatten(F.transform(F.slice("__table", 2, F.greatest(F.size("__table") - 1, F.lit(0))), lambda line:
                                  F.transform(header, lambda name, i: F.struct(
                                      name.alias("field"), F.try_element_at(line, i + 1).alias("value")))))
    return _records(parsed, "census", good, lines)


def rate_records(answers: DataFrame, start: dt.date = OBSERVATIONS_START) -> DataFrame:
    """One record per observation from ``start`` on of each rate answer, text unchanged.

    ``answers`` has entity, fetched_at, text and file.  An answer is an object with an array of
    observations.  Answers of another form give one record without a field, which names the file.
    """
    parsed = answers.withColumn("__seen", F.when(_valid_json(F.col("text")), F.from_json(
        "text", "observations array<struct<date string, value string>>"))["observations"])
    wanted = F.filter("__seen", lambda o: F.coalesce(_observation_date(o["date"]) >= F.lit(start), F.lit(False)))
    lines = F.transform(wanted, lambda o: F.struct(F.lit("value").alias("field"), o["value"].alias("value"),
                                                   o["date"].alias("period")))
    return _records(parsed, "rates", F.col("__seen").isNotNull(), lines)


def _records(parsed: DataFrame, source: str, good: Column, lines: Column) -> DataFrame:
    about = [c for c in ("entity", "fetched_at", "period") if c in parsed.columns]
    read = parsed.where(good).select(*about, "file", F.inline(lines))
    broken = parsed.where(~good).select("entity", "fetched_at", "file")
    columns = ["source", "entity", "fetched_at", "period", "field", "value", "file"]
    return read.unionByName(broken, allowMissingColumns=True).withColumn("source", F.lit(source)).select(*columns)


def latest_fetches(rate_feed: DataFrame) -> DataFrame:
    """The newest fetch of every rate series (copies of a fetch collapse to one)."""
    newest = F.max_by(F.struct("region_name", "units", "fetched_at", "observations"), "fetched_at")
    return (rate_feed.groupBy("series_id").agg(newest.alias("__f"))
            .select("series_id", "__f.*"))


def _observation_date(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def explode_observations(fetches: DataFrame, start: dt.date = OBSERVATIONS_START) -> DataFrame:
    """One row per observation dated on or after ``start``; value stays raw text."""
    obs = fetches.select("series_id", "region_name", "fetched_at",
                         F.inline("observations"))
    return (obs.select("series_id", "region_name", "fetched_at",
                       _observation_date(F.col("date")).alias("date"), "value",
                       plain_decimal("value").alias("rate"))
            .where(F.col("date") >= F.lit(start)))


def parse_rate_observations(rate_feed: DataFrame, start: dt.date = OBSERVATIONS_START) -> DataFrame:
    """Observations of the newest fetch of each series, from ``start`` on."""
    return explode_observations(latest_fetches(rate_feed), start).select(
        "series_id", "region_name", "date", "value", "rate")


def rates_to_macro_rows(observations: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Regional observations as macro rows with acceptance and reasons.

    The series' region name is resolved to a state code through the lookup
    (series with no match are dropped).  A number becomes mortgage_rate
    rounded half-up to two decimals; an empty or missing value is an
    accepted NULL; any other text, or a number too large for the column,
    rejects the row.
    """
    lookup = region_lookup.select(F.col("name").alias("__name"), F.col("state").alias("region"))
    j = join_dimension(observations.where(F.col("region_name").isNotNull()), lookup,
                       F.col("region_name") == F.col("__name"))
    v = F.col("value")
    empty = v.isNull() | (v == "")
    number = v.rlike(PLAIN_DECIMAL_PATTERN)
    rate = F.round(v.try_cast("decimal(38,18)"), 2).try_cast("decimal(5,2)")
    reason = (F.when(empty, F.lit(None))
              .when(~number, F.lit("value is not a number"))
              .when(rate.isNull(), F.lit("value does not fit DECIMAL(5,2)")))
    return j.select("series_id", "region", "date", "fetched_at", "value",
                    F.when(number, rate).alias("mortgage_rate"),
                    reason.isNull().alias("accepted"), reason.alias("reason"))
