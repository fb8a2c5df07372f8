"""Arrival records: the stream of "this snapshot has fully landed" events.

A landing job writes a snapshot's files first and, only after Spark has
committed them, appends one small JSON record naming the snapshot to an
arrivals folder.  Streaming jobs read that folder with a checkpoint, so each
arrival is handed to them exactly once and always refers to complete data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
])

# Arrival times keep their microseconds so they match the feed exactly.
_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def announced(spark: SparkSession, arrivals_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(ARRIVAL_SCHEMA).options(**_JSON).json(arrivals_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def announce(arrivals_dir: str, records: DataFrame) -> None:
    """Append arrival records, with any of the columns of ``ARRIVAL_SCHEMA``, in one job."""
    records.coalesce(1).write.mode("append").options(**_JSON).json(arrivals_dir)


def arrival_stream(spark: SparkSession, arrivals_dir: str) -> DataFrame:
    """The arrivals folder as a stream; a micro-batch holds every new arrival."""
    return spark.readStream.schema(ARRIVAL_SCHEMA).options(**_JSON).json(arrivals_dir)


def run_available(stream: DataFrame, apply_batch, checkpoint: str) -> None:
    """Process every arrival available now, then stop; progress is checkpointed."""
    q = (stream.writeStream.foreachBatch(apply_batch)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
