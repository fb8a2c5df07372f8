"""The tables and reports under SQL names, for users who work in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casavista.plans import reports
from casavista.plans.forecasting import stored_forecasts
from casavista.schemas import FORECASTS
from casavista.sources.tables import LISTINGS_TABLE, MACRO_TABLE, read_table

#: Reports that the catalog offers as views, under their own names.
REPORT_VIEWS = {
    "rent_vs_own": reports.rent_vs_own,
    "property_type_stats": reports.property_type_stats,
    "ownership_distribution": reports.ownership_distribution,
    "yearly_price_trends": reports.yearly_price_trends,
}


def register_catalog(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> dict[str, str]:
    """Register tables and reports as temporary views; returns each name's kind.

    Afterwards ``spark.sql`` answers queries over them, with values bound as
    parameters: ``spark.sql("SELECT * FROM listings WHERE region = :r", args={"r": "FL"})``.
    ``forecasts`` holds what is stored in ``warehouse``; without one, or before the first
    forecasts, it is empty.  Registering again replaces the catalog.
    """
    forecasts = stored_forecasts(spark, warehouse) if warehouse else None
    tables = {"listings": read_table(spark, tables_dir, LISTINGS_TABLE),
              "macro_indicators": read_table(spark, tables_dir, MACRO_TABLE),
              "households": read_table(spark, tables_dir, "households"),
              "forecasts": spark.createDataFrame([], FORECASTS) if forecasts is None else forecasts}
    views = {name: report(spark, tables_dir) for name, report in REPORT_VIEWS.items()}
    for name, rows in (tables | views).items():
        rows.createOrReplaceTempView(name)
    return dict.fromkeys(tables, "table") | dict.fromkeys(views, "view")


def sql_catalog(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the catalog and list it: name, kind, row_count, column_names."""
    listed = None
    for name, kind in register_catalog(spark, tables_dir, warehouse).items():
        rows = spark.sql("SELECT count(*) AS row_count FROM IDENTIFIER(:name)", args={"name": name})
        columns = F.array(*(F.lit(c) for c in spark.table(name).columns))
        row = rows.select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count",
                          columns.alias("column_names"))
        listed = row if listed is None else listed.unionByName(row)
    return listed
