"""Readers of feeds landed as text files.

The wide index arrives as a headed CSV whose month columns are named by
their month-end date (``2000-01-31``); the market tracker arrives as a
gzip-compressed, tab-separated file.  Both are read with every field as
text (no schema inference) and get the column names the cleaning operators
expect.  Each distinct header must be read on its own, because one read
applies a single header to all files.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casavista.operators.cleaning import index_cells, month_columns

# Header names of the wide feed's identifier columns and their stored names.
WIDE_ID_NAMES = {"RegionID": "region_id", "SizeRank": "size_rank", "RegionName": "region_name",
                 "RegionType": "region_type", "StateName": "state_name"}
_MONTH_HEADER = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")
# Quotes are doubled, and spaces and line breaks stay, so that a text comes back as it was written.
_WIDE_CSV = {"header": True, "multiLine": True, "escape": '"',
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_wide_index_csv(spark: SparkSession, path: str, snapshot_date: str | None = None) -> DataFrame:
    """A landed wide-index CSV as a frame with ``m_yyyy_MM_dd`` month columns.

    Id columns are typed; month cells stay text for the unpivot to parse.  An empty
    field is NULL.  All files of a folder must have the same header.
    """
    raw = spark.read.options(**_WIDE_CSV, enforceSchema=False).csv(path)
    cols = []
    for c in raw.columns:
        if c in WIDE_ID_NAMES:
            name = WIDE_ID_NAMES[c]
            typ = {"region_id": "bigint", "size_rank": "int"}.get(name, "string")
            cols.append(F.nullif(F.col(f"`{c}`"), F.lit("")).cast(typ).alias(name))
        elif _MONTH_HEADER.match(c):
            cols.append(F.nullif(F.col(f"`{c}`"), F.lit("")).alias("m_" + c.replace("-", "_")))
        else:
            raise ValueError(f"wide index header {c!r} is neither an id nor a month")
    out = raw.select(*cols)
    if snapshot_date is not None:
        out = out.withColumn("snapshot_date", F.lit(snapshot_date).cast("date"))
    return out


def land_wide_index(wide: DataFrame, folder: str) -> None:
    """Write each snapshot as headed CSV files below ``folder``, with only the months that it has a value for."""
    months = month_columns(wide.columns)
    snapshots = wide.groupBy("snapshot_date").agg(F.count("*").alias("areas"), *[F.count(c).alias(c) for c, _ in months])
    for filled in snapshots.collect():
        day = filled["snapshot_date"]
        header = [F.col(stored).alias(sent) for sent, stored in WIDE_ID_NAMES.items()]
        header += [F.col(c).alias(month.isoformat()) for c, month in months if filled[c]]
        wide.where(F.col("snapshot_date") == F.lit(day)).select(*header) \
            .write.options(**_WIDE_CSV, quoteAll=True).csv(f"{folder}/snapshot_date={day.isoformat()}")


def read_wide_index_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """All snapshots landed below ``folder`` as one long table: a row per area, snapshot and month of its header.

    Each snapshot is read by its own header, so months that only some have make no rows for the
    others.  ``value`` is the text of the cell.  A folder without snapshots gives no rows.
    """
    columns = "region_id long, snapshot_date date, date date, size_rank int, region_name string, " \
              "region_type string, state_name string, value string"
    try:
        # Only the names of the folders are read here, not the files.
        landed = spark.read.format("binaryFile").load(folder).select(F.col("snapshot_date").cast("string")).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)
    parts = [index_cells(read_wide_index_csv(spark, f"{folder}/snapshot_date={day}", day))
             for (day,) in sorted(landed.collect())]
    return reduce(DataFrame.unionByName, parts).select(
        "region_id", "snapshot_date", "date", "size_rank", "region_name", "region_type", "state_name",
        F.col("cell").alias("value"))


def read_market_tracker_tsv(spark: SparkSession, path: str, state_code: str | None = None) -> DataFrame:
    """A landed tracker file (tab-separated, optionally gzip) with text fields.

    With ``state_code`` only that state's rows are kept (exact match).  A
    gzip file is read by a single task, so the rows are spread again before
    any further work.
    """
    df = spark.read.option("header", True).option("sep", "\t").option("inferSchema", False).csv(path)
    if state_code is not None:
        df = df.where(F.col("state_code") == F.lit(state_code))
    parts = spark.sparkContext.defaultParallelism
    return df.repartition(parts) if path.endswith(".gz") else df
