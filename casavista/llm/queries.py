"""The corpus operators applied to the tables of a folder.

Each function takes a session and a table folder and processes the whole
``documents`` table.  The results are digests and counts that are cheap to
compare; the operators themselves return texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casavista.llm import (centroids, decontamination, hard_negatives, jaccard_join, merge_dropout, private_data,
                           quality_model, quality_rules, run_dedup, sharding, substring_dedup, token_counts, token_files)
from casavista.session import new_run_dir
from casavista.sources.tables import read_table

GOOD_SCORE = 0.3


def _covered(ranges: str) -> Column:
    """The number of places in a list of disjoint ranges."""
    return F.aggregate(ranges, F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["begin"])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that earlier documents hold in runs of 50, and a digest of the rest."""
    return substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents")) \
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), _covered("repeats").alias("n_removed"),
                F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as packed token ids, read the files back and digest each document's ids."""
    folder = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder) \
        .select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def token_length_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document and token totals for every context limit."""
    return token_counts.context_totals(token_counts.length_histogram(read_table(spark, tables_dir, "documents")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and the items they come from."""
    leaks = decontamination.find_leaks(read_table(spark, tables_dir, "documents"),
                                       read_table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", F.col("n_words").cast("long").alias("n_words"), _covered("hits").alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, with equally many documents in every shard."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents")) \
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it stays.

    Texts under 20 words, or with three tenths of their words in repeated runs, go;
    the rest stay unless they break a rule.
    """
    docs = quality_rules.with_words(read_table(spark, tables_dir, "documents"))
    judged = quality_rules.measure(quality_rules.first_broken_rule(docs))
    n_words = F.size("words").cast("long")
    failed = (n_words < 20) | (100 * F.col("n_repeat_words") > 30 * n_words)
    return judged.select(F.col("id").alias("doc_id"), n_words.alias("n_words"), "word_chars", "n_symbols",
                         "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & F.col("broken_rule").isNull()).alias("kept"), "broken_rule")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, from a model that never saw a fifth of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_model.train_quality_model(docs, labels.where(~held_out))
    return quality_model.score_quality(docs, model) \
        .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data and secrets of each document as spans of code points."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return private_data.find_private_data(docs).select(
        "doc_id", *map(count, private_data.CHECKED), F.sha2(listed("checked"), 256).alias("base_sha256"),
        listed("spans").alias("spans"))


def piece_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document with merge dropout, decode it again and say whether the text came back."""
    docs = read_table(spark, tables_dir, "documents") \
        .withColumn("text_crc32", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")))
    encoded = merge_dropout.encode_documents(docs, carry=("text_crc32",)) \
        .withColumns({"n_pieces": F.size("piece_ids").cast("long"), "pieces_hash": F.xxhash64("piece_ids")})
    return merge_dropout.decode_documents(encoded) \
        .select("doc_id", "n_pieces", "pieces_hash", "text_crc32",
                (F.crc32(F.encode("text", "UTF-8")) == F.col("text_crc32")).alias("lossless"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with a seventh of the labels moved on by one."""
    rows = read_table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding, with the inertia and a digest of the centroid."""
    assigned, clusters = centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    named = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.col("total_inertia").alias("inertia"),
                            F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
                            .alias("centroid_sha256"))
    return assigned.join(F.broadcast(named), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that earlier documents hold in strings of 50, and a digest of the rest."""
    return run_dedup.remove_repeated_bytes(read_table(spark, tables_dir, "documents")) \
        .select("doc_id", "n_bytes", _covered("repeats").alias("n_removed"),
                F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
