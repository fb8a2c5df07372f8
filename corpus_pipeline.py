"""From raw documents to encoded training data, in stages.

Each stage takes a session, the documents that the stage before it left, and the
table folder.  ``run`` writes the result of every stage as Parquet and reads it
again for the next, so a run that loses executors resumes from finished files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casavista.llm import decontamination, jaccard_join, merge_dropout, private_data, quality_model
from casavista.llm.queries import GOOD_SCORE
from casavista.session import bound_batches, new_run_dir
from casavista.sources.tables import read_table


#: Tells rows apart whatever their ids; stored with what the first stage leaves, for the comparison of rows.
#: The name is reserved, so that no column of the documents is taken for it.
ROW_KEY = "casavista_row_key"


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each text with its whole row as its id, so that a decision about a text stays with its row.

    Every text is sent to Python twice that way, so batches are kept small.
    """
    bound_batches(docs.sparkSession)
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects, and give the others a key."""
    model = quality_model.train_quality_model(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "labels"))
    scores = quality_model.score_quality(_whole_rows(docs), model, id_col="row")
    return scores.where(F.col("score") >= GOOD_SCORE).select("row.*") \
        .withColumn(ROW_KEY, F.monotonically_increasing_id())


def _with_stored_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key for each row that stays the same however often they are read."""
    if ROW_KEY in docs.columns:
        return docs
    folder = new_run_dir(spark, "row-keys")
    docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, or any if none has an id."""
    docs = _with_stored_keys(spark, docs)
    groups = jaccard_join.similar_documents(docs, id_col=ROW_KEY)
    kept = groups.join(docs.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("component_id") \
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)).alias("first"))
    return docs.join(kept.select(f"first.{ROW_KEY}"), ROW_KEY, "left_semi").drop(ROW_KEY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    leaks = decontamination.find_leaks(_whole_rows(docs), read_table(spark, tables_dir, "benchmark"), id_col="row")
    return leaks.where(F.size("hits") == 0).select("row.*")


def redact_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind; ``n_chars`` follows the new text."""
    clean = private_data.redact(private_data.find_private_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts with merge dropout; ``merge_dropout.decode_documents`` restores them."""
    return merge_dropout.encode_documents(docs, carry=("lang", "source", "n_chars"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("private_data", redact_private_data),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded documents."""
    folder = new_run_dir(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
