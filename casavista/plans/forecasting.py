"""Forecast jobs: every region's monthly average price, 24 months ahead.

``forecast_region_prices`` is the end-to-end job: it fits all regions in
one grouped pass, stages the one-row-per-region fits as Parquet in the run
folder (so the forecasts, the CSV files and the plotting overlay all reuse
one fit), writes one headed CSV per region and the overlay series, and
returns the forecasts.  The other jobs expose each step on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casavista.operators import forecast as fc
from casavista.operators import model_choice
from casavista.plans.loading import warehouse_for
from casavista.schemas import FORECASTS, PROPERTY_TYPES
from casavista.session import work_root
from casavista.sources.tables import LISTINGS_TABLE, read_table
from casavista.sources.versioned import VersionedTable


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = fc.monthly_avg_series(read_table(spark, tables_dir, LISTINGS_TABLE))
    return fc.chronological_split(fc.forecast_eligible_series(series))


def _stamp(run_stamp: str | None) -> str:
    return run_stamp or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def monthly_avg_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean price per region with positions and series length."""
    return fc.monthly_avg_series(read_table(spark, tables_dir, LISTINGS_TABLE))


def forecast_eligible_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional monthly series with at least 24 observed months."""
    return fc.forecast_eligible_series(monthly_avg_series(spark, tables_dir))


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible series with the first 80% of points labelled 'train'."""
    return _split(spark, tables_dir)


def arima_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ARIMA(1,1,1) fit per region."""
    return fc.arima_fit(_split(spark, tables_dir))


def arima_forecast(spark: SparkSession, tables_dir: str, steps: int = fc.STEPS) -> DataFrame:
    """Monthly point forecasts per region after its training months."""
    return fc.arima_forecast(fc.arima_fit(_split(spark, tables_dir)), steps)


def forecast_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training points followed by forecast points per region, for plotting."""
    split = _split(spark, tables_dir)
    fits = fc.arima_fit(split)
    return fc.forecast_overlay(split, fc.arima_forecast(fits))


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts with 95% prediction intervals in the forecasts table's shape."""
    return fc.forecast_intervals(fc.arima_fit(_split(spark, tables_dir)))


def forecast_holdout_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast errors on each region's held-out test points."""
    split = _split(spark, tables_dir)
    return fc.forecast_holdout_score(split, fc.arima_fit(split))


def seasonal_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts from a seasonal ARIMA with a yearly difference."""
    return fc.seasonal_forecast(_split(spark, tables_dir))


def select_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts after the newest month, by the model that predicts a region's held-out months best."""
    return model_choice.select_forecast_model(_split(spark, tables_dir))


def write_forecast_files(forecasts: DataFrame, run_dir: str) -> DataFrame:
    """One headed CSV (month, predicted_mean) per region under ``run_dir``.

    Returns what the files hold, read back from them: rows and month range
    per region.
    """
    (forecasts.select("region", F.date_format("month", "yyyy-MM-dd").alias("month"),
                      "predicted_mean")
     .repartition("region").sortWithinPartitions("region", "month")
     .write.mode("overwrite").partitionBy("region").option("header", True).csv(run_dir))
    back = (forecasts.sparkSession.read.option("header", True)
            .schema("month date, predicted_mean double, region string").csv(run_dir))
    return back.groupBy("region").agg(F.count("*").alias("row_count"),
                                      F.min("month").alias("first_month"),
                                      F.max("month").alias("last_month"))


def export_forecast(spark: SparkSession, tables_dir: str, run_stamp: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Write every region's forecast as a headed CSV per region and run."""
    out_dir = out_dir or f"{work_root(spark)}/forecasts"
    run_dir = f"{out_dir}/run-{_stamp(run_stamp)}"
    return write_forecast_files(arima_forecast(spark, tables_dir), run_dir).orderBy("region")


def forecast_region_prices(spark: SparkSession, tables_dir: str, run_stamp: str | None = None,
                           out_dir: str | None = None, steps: int = fc.STEPS) -> DataFrame:
    """Fit, forecast, write per-region CSVs and the overlay; return the forecasts."""
    out_dir = out_dir or f"{work_root(spark)}/forecasts"
    run_dir = f"{out_dir}/run-{_stamp(run_stamp)}"
    split = _split(spark, tables_dir)
    fc.arima_fit(split).write.mode("overwrite").parquet(f"{run_dir}/fits")
    fits = spark.read.parquet(f"{run_dir}/fits")
    forecasts = fc.arima_forecast(fits, steps)
    write_forecast_files(forecasts, f"{run_dir}/files")
    fc.forecast_overlay(split, forecasts).write.mode("overwrite").parquet(f"{run_dir}/overlay")
    return forecasts


def stored_forecasts(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """All forecasts stored in a warehouse, or None before the first run."""
    return VersionedTable(spark, f"{warehouse}/forecasts").read()


def store_forecasts(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                    warehouse: str | None = None) -> DataFrame:
    """Forecast each region, overall and per property type, and keep the forecasts; returns this run's rows.

    A repeated ``run_ts`` replaces the rows of that run, and other runs stay.  Without one, the
    time of the newest listing counts, so a run over equal tables replaces itself.  Rows that the
    table can't hold are written to the run's folder with their reasons.
    """
    warehouse = warehouse or warehouse_for(spark, tables_dir)
    listings = read_table(spark, tables_dir, LISTINGS_TABLE)
    run_ts = run_ts or listings.agg(F.max("updated_at")).first()[0] or dt.datetime(1970, 1, 1)
    keys = ("region", "property_type")
    series = fc.monthly_avg_series(fc.with_type_series(listings, PROPERTY_TYPES), keys)
    fits = fc.arima_fit(fc.chronological_split(fc.forecast_eligible_series(series)), keys)
    checked = fc.storable_forecasts(fc.interval_values(fits)) \
        .withColumn("created_at", F.lit(run_ts).cast("timestamp_ntz"))
    run_dir = f"{warehouse}/forecast_runs/run-{run_ts:%Y%m%dT%H%M%S%f}"
    checked.write.mode("overwrite").parquet(f"{run_dir}/checked")
    checked = spark.read.parquet(f"{run_dir}/checked")
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{run_dir}/rejects")
    rows = checked.where(F.size("reasons") == 0).select(*FORECASTS.fieldNames())

    table = VersionedTable(spark, f"{warehouse}/forecasts")
    earlier = table.read()
    if earlier is not None:
        rows = earlier.where(F.col("created_at") != F.lit(run_ts).cast("timestamp_ntz")).unionByName(rows)
    version = table.commit(rows, note=f"forecasts of {run_ts.isoformat()}")
    return table.read(version).where(F.col("created_at") == F.lit(run_ts).cast("timestamp_ntz"))


# --- what the series preparation returns, in SQL ----------------------------------

MONTHLY_AVG_SERIES_SQL = """
WITH m AS (SELECT region, CAST(date_trunc('month', date) AS DATE) AS month,
                  CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
           FROM home_prices WHERE price IS NOT NULL GROUP BY 1, 2)
SELECT region, month, avg_price,
       CAST(row_number() OVER (PARTITION BY region ORDER BY month) AS INTEGER) AS position,
       CAST(count(*) OVER (PARTITION BY region) AS INTEGER) AS n_points
FROM m
"""

FORECAST_ELIGIBLE_SERIES_SQL = f"""
SELECT * FROM ({MONTHLY_AVG_SERIES_SQL}) WHERE n_points >= 24
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT *, CASE WHEN position <= floor(0.8 * n_points) THEN 'train' ELSE 'test' END AS segment
FROM ({FORECAST_ELIGIBLE_SERIES_SQL})
"""
