"""Answers of web services, landed as one JSON file each.

What is known about an answer beside its text, such as when it was fetched, stands in the
names of its folders, so a file holds the answer and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def land_answers(answers: DataFrame, text_col: str, folder: str) -> None:
    """Write the text of each row to a file of its own below ``folder``.

    The other columns become folder names, and a number tells rows apart that are equal in these.
    """
    about = [c for c in answers.columns if c != text_col]
    answers.select(*about, F.monotonically_increasing_id().alias("answer"),
                   F.coalesce(F.col(text_col), F.lit("")).alias("value")) \
        .write.partitionBy(*about, "answer").text(folder)


def read_answers(spark: SparkSession, folder: str, about: str) -> DataFrame:
    """Landed answers whole: the columns that ``about`` declares, text, and file.

    ``about`` lists the columns with their types in the order in which they were landed.
    """
    rows = spark.read.schema(f"value string, {about}, answer long").option("wholetext", True).text(folder)
    return rows.select("*", F.col("_metadata.file_path").alias("file")).drop("answer") \
        .withColumnRenamed("value", "text")
