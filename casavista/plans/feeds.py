"""Jobs over the raw feeds: landing, summaries, census and rate loads."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casavista.operators import feeds as ops
from casavista.operators.upsert import upsert_macro_rates
from casavista.plans.loading import warehouse_for
from casavista.schemas import MACRO_INDICATORS
from casavista.session import new_run_dir
from casavista.sources.answers import land_answers, read_answers
from casavista.sources.tables import (CENSUS_FEED, MACRO_TABLE, RATE_FEED, REGION_LOOKUP_TABLE,
                                      TRACKER_FEED, WIDE_INDEX_FEED, read_table)
from casavista.sources.versioned import VersionedTable

# Feed names and the table each is read from, in reporting order.
FEEDS = [("index", WIDE_INDEX_FEED), ("tracker", TRACKER_FEED), ("rates", RATE_FEED),
         ("census", CENSUS_FEED)]

#: Session setting: how many files a task may write at once before it sorts its rows.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: More days than one task usually holds.
MAX_OPEN_DAYS = 100


def _snapshot_day(source: str, df: DataFrame):
    if source in ("index", "tracker"):
        return F.col("snapshot_date")
    return F.to_date("fetched_at")


def source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and first five column names of every raw feed."""
    parts = []
    for source, table in FEEDS:
        df = read_table(spark, tables_dir, table)
        parts.append(df.agg(F.count("*").alias("row_count")).select(
            F.lit(source).alias("source"), "row_count",
            F.array(*[F.lit(c) for c in df.columns[:5]]).alias("first_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_feed(df: DataFrame, source: str, out_dir: str) -> None:
    """Write one feed under ``out_dir/<source>``, one folder per snapshot day.

    Landing a day again replaces that day's folder only (dynamic partition
    overwrite).  The files keep every column as read; the day folder is an
    extra partition column, so reading a day's folder alone returns exactly
    its rows.  Each task writes its own file per day it holds, so a large
    snapshot is written by many tasks, never funnelled into one.  It keeps the
    files of its days open side by side, so that it need not hold and sort its rows.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, MAX_OPEN_DAYS)
    try:
        (df.withColumn("snapshot_day", _snapshot_day(source, df))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_day").parquet(f"{out_dir}/{source}"))
    finally:
        conf.set(OPEN_FILES, before)


def landed_counts(landed: DataFrame, days: DataFrame) -> DataFrame:
    """Rows landed for each of the ``days`` (column ``d``).

    Rows are counted before their days are looked up, so that the rows of one day never meet in one task.
    """
    counts = landed.groupBy(F.col("snapshot_day").cast("date").alias("snapshot_date")).agg(F.count("*").alias("row_count"))
    return counts.join(days, counts["snapshot_date"] == days["d"].cast("date"), "left_semi")


def land_raw_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land each raw feed as day-stamped snapshot folders and report what landed."""
    out_dir = out_dir or f"{warehouse_for(spark, tables_dir)}/landing"
    parts = []
    for source, table in FEEDS:
        df = read_table(spark, tables_dir, table)
        land_feed(df, source, out_dir)
        days = df.select(_snapshot_day(source, df).alias("d")).distinct()
        landed_schema = df.withColumn("snapshot_day", _snapshot_day(source, df)).schema
        back = spark.read.schema(landed_schema).option("basePath", f"{out_dir}/{source}").parquet(f"{out_dir}/{source}")
        parts.append(landed_counts(back, days).select(F.lit(source).alias("source"), "snapshot_date", "row_count",
                                                      F.array(*[F.lit(c) for c in df.columns[:5]]).alias("first_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("source", "snapshot_date")


def load_census_housing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One housing-stock row per state and year from the census payloads."""
    return ops.parse_census_payloads(read_table(spark, tables_dir, CENSUS_FEED))


def parse_rate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of the newest fetch of each rate series from 2000 on."""
    return ops.parse_rate_observations(read_table(spark, tables_dir, RATE_FEED))


def land_json_answers(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Land each census and rate answer as a JSON file, in the form in which the services send them."""
    census = read_table(spark, tables_dir, CENSUS_FEED)
    land_answers(census.select(F.col("state_fips").alias("entity"), "fetched_at",
                               F.col("year").cast("string").alias("period"), "payload"), "payload", f"{folder}/census")
    rates = read_table(spark, tables_dir, RATE_FEED)
    sent = F.transform("observations", lambda o: F.struct(o["date"].alias("date"), o["value"].alias("value")))
    land_answers(rates.select(F.col("series_id").alias("entity"), "fetched_at",
                              F.to_json(F.struct(sent.alias("observations"))).alias("answer_text")),
                 "answer_text", f"{folder}/rates")


def read_json_answers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The records of all landed answers, and the files that could not be read."""
    census = ops.census_records(read_answers(
        spark, f"{folder}/census", "entity string, fetched_at timestamp_ntz, period string"))
    rates = ops.rate_records(read_answers(spark, f"{folder}/rates", "entity string, fetched_at timestamp_ntz"))
    records = census.unionByName(rates)
    return records.where("field is not null").drop("file"), records.where("field is null").select("source", "file")


def read_landed_json(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Land the census and rate answers as files and read all of them back as raw records.

    Files that hold no such answer are listed in ``folder/unreadable``.
    """
    folder = folder or new_run_dir(spark, "json-answers")
    land_json_answers(spark, tables_dir, folder)
    records, unreadable = read_json_answers(spark, folder)
    unreadable.write.json(f"{folder}/unreadable")
    return records


@dataclass
class MacroLoad:
    table: DataFrame
    loaded: int
    failed: int
    inserted: int
    updated: int
    rejects: DataFrame


def apply_rate_rows(table: VersionedTable, target: DataFrame, rows: DataFrame,
                    run_ts: dt.datetime | None, run_dir: str, note: str = "",
                    ts_col: str | None = None, earlier: DataFrame | None = None) -> MacroLoad:
    """Upsert accepted rate rows into the macro table and publish a new version.

    Per key the row of the latest fetch wins.  Rejected rows are kept with
    their reasons under ``run_dir/rejects``.  ``ts_col`` gives each row its
    own run time (several fetches applied in one pass).  ``earlier`` holds
    the rows of earlier loads: values that they took from a later fetch stay.
    The version's note ends with the number of rejected rows.
    """
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(f"{run_dir}/rates")
    staged = spark.read.parquet(f"{run_dir}/rates")
    staged.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{run_dir}/rejects")
    counts = staged.agg(F.count_if("accepted").alias("loaded"),
                        F.count_if(~F.col("accepted")).alias("failed")).first()
    accepted = staged.where("accepted")
    if earlier is not None:
        later = earlier.where("accepted").groupBy("region", "date").agg(F.max("fetched_at").alias("newest"))
        accepted = accepted.alias("r").join(later.alias("l"), F.expr(
            "r.region = l.region and r.date = l.date and r.fetched_at < l.newest"), "left_anti")
    obs = Observation("macro")
    merged = upsert_macro_rates(target, accepted, run_ts, order="fetched_at",
                                ts_col=ts_col).observe(
        obs, F.count_if(F.col("__action") == "insert").alias("inserted"),
        F.count_if(F.col("__action") == "update").alias("updated"))
    version = table.commit(merged.drop("__action"), note=f"{note} rejected={counts['failed']}")
    m = obs.get
    return MacroLoad(table.read(version), int(counts["loaded"]), int(counts["failed"]),
                     int(m.get("inserted") or 0), int(m.get("updated") or 0),
                     spark.read.parquet(f"{run_dir}/rejects"))


def run_macro_load(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                   warehouse: str | None = None) -> MacroLoad:
    """Load the newest fetch of each regional rate series into the macro table."""
    warehouse = warehouse or warehouse_for(spark, tables_dir)
    fetches = ops.latest_fetches(read_table(spark, tables_dir, RATE_FEED))
    if run_ts is None:
        newest = fetches.where(F.col("region_name").isNotNull()).agg(F.max("fetched_at")).first()[0]
        run_ts = newest or dt.datetime(1970, 1, 1)
    rows = ops.rates_to_macro_rows(ops.explode_observations(fetches),
                                   read_table(spark, tables_dir, REGION_LOOKUP_TABLE))
    table = VersionedTable(spark, f"{warehouse}/macro_indicators")
    target = read_table(spark, tables_dir, MACRO_TABLE).select(*MACRO_INDICATORS.fieldNames())
    run_dir = f"{warehouse}/macro_runs/run-{run_ts:%Y%m%dT%H%M%S}"
    return apply_rate_rows(table, target, rows, run_ts, run_dir, note=f"run_ts={run_ts.isoformat()}")


def load_macro_indicators(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                          warehouse: str | None = None) -> DataFrame:
    """The macro indicators table after upserting the newest regional rate fetches."""
    return run_macro_load(spark, tables_dir, run_ts, warehouse).table


# --- what the parsing jobs return, in SQL ---------------------------------------

PARSE_RATE_OBSERVATIONS_SQL = r"""
WITH f AS (SELECT series_id, region_name, observations AS obs FROM rate_feed
           QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC) = 1),
o AS (SELECT series_id, region_name, unnest(obs) AS ob FROM f),
p AS (SELECT series_id, region_name,
             CASE WHEN regexp_full_match(ob.date, '\d{4}-\d{2}-\d{2}')
                  THEN CAST(try_strptime(ob.date, '%Y-%m-%d') AS DATE) END AS date,
             ob.value AS value
      FROM o)
SELECT series_id, region_name, date, value,
       CASE WHEN regexp_full_match(value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            THEN CAST(value AS DOUBLE) END AS rate
FROM p
WHERE date >= DATE '2000-01-01'
"""


def _census_field(name: str) -> str:
    return f"r[list_position(h, '{name}')]"


def _census_count(src: str, dst: str) -> str:
    v = _census_field(src)
    return f"CASE WHEN regexp_full_match({v}, '[0-9]+') THEN CAST({v} AS BIGINT) END AS {dst}"


LOAD_CENSUS_HOUSING_SQL = f"""
WITH p AS (SELECT year, CAST(CAST(payload AS JSON) AS VARCHAR[][]) AS a FROM census_payload),
d AS (SELECT year, a[1] AS h, unnest(a[2:]) AS r FROM p)
SELECT year, {_census_field('state')} AS state_fips, {_census_field('NAME')} AS name,
       {', '.join(_census_count(s, d) for s, d in ops.CENSUS_FIELDS)}
FROM d
"""

# The first five column names of each feed table, as stored.
_FIRST_COLUMNS = {
    "home_value_wide": ["region_id", "size_rank", "region_name", "region_type", "state_name"],
    "market_tracker_raw": ["row_seq", "snapshot_date", "period_begin", "period_end",
                           "period_duration"],
    "rate_feed": ["series_id", "region_name", "units", "fetched_at", "observations"],
    "census_payload": ["year", "state_fips", "fetched_at", "payload"],
}

SOURCE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{source}' AS source, count(*) AS row_count, "
    f"[{', '.join(repr(c) for c in _FIRST_COLUMNS[table])}] AS first_columns FROM {table}"
    for source, table in FEEDS) + "\n"
