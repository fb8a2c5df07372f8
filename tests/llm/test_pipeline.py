"""The filtering stages on rows whose ids are missing or repeated.  All texts are made up for the tests."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from casavista.llm import jaccard_join
from casavista.llm.components import connected_components
from casavista.session import BATCH_BYTES, MAX_BATCH_BYTES, bound_batches


def test_rows_are_dropped_by_their_own_text(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    good, bad = (table.join(labels.where(f"quality = {q}"), "doc_id", "left_semi").orderBy("doc_id").first().text
                 for q in (1, 0))
    leak = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 100").first().text
    plain = " ".join(f"word{i}" for i in range(80))

    def left(stage, rows):
        docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], table.schema).repartition(3)
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, sf001).collect()), key=str)

    assert left(pipeline.keep_good_documents, [(None, bad), (1, bad), (1, good)]) == [(1, good)]
    assert left(pipeline.drop_benchmark_leaks, [(None, leak), (1, leak), (1, plain)]) == [(1, plain)]
    assert left(pipeline.keep_one_of_near_copies, [
        (None, plain), (5, plain), (5, plain), (5, good), (7, plain + " more")]) == sorted([(5, plain), (5, good)], key=str)


def test_python_workers_get_long_texts_in_small_batches(spark, sf001):
    def largest_batch(session):
        def sizes(batches):
            yield pa.record_batch([pa.array([batch.nbytes for batch in batches])], ["bytes"])

        texts = session.range(0, 4000, 1, 1).select("id", F.expr("repeat('word ', 1000)").alias("text"))
        return max(row.bytes for row in texts.mapInArrow(sizes, "bytes long").collect())

    for stage in (pipeline.keep_good_documents, pipeline.keep_one_of_near_copies):
        session = spark.newSession()
        stage(session, session.read.parquet(f"{sf001}/documents.parquet").limit(20), sf001)
        assert largest_batch(session) < 2 * MAX_BATCH_BYTES

    session.conf.set(BATCH_BYTES, "100000")
    bound_batches(session)
    assert largest_batch(session) < 200_000


def test_counting_ngrams_takes_little_memory_of_the_driver(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    tracemalloc.start()
    try:
        levels = jaccard_join._common_ngrams(docs, 5)
        assert tracemalloc.get_traced_memory()[1] < 8 * len(levels)
    finally:
        tracemalloc.stop()


def test_found_components_are_their_own_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40) if i % 10], "a long, b long")
    found = connected_components(links)
    again = connected_components(found, "node", "component")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, again.collect())) \
        == [(i, (i - 1) // 10 * 10 + 1) for i in range(1, 41)]
