"""Joining documents whose sets of word n-grams are similar.

The overlaps of all documents are the product of the sparse document by n-gram
matrix with its transpose.  Multiplying it whole would touch every pair that
shares any common phrase, so the matrix is cut into two blocks of columns:

1.  Each document's rarest n-grams, exactly as many as its size allows a similar
    partner to lack.  Two similar documents must meet in this block.  The product
    over it gives candidates, and a pair is discarded where its sizes and the
    positions of the n-gram that it shares bound the overlap below what the
    similarity asks for.
2.  The remaining columns, multiplied for the candidates only, which gives exact
    overlap counts.

Documents with equal sets are one row of the matrix.  In a column that many
documents share, the documents are first multiplied with one of them, the one
with the fewest rare n-grams of its own.  Those found similar form components,
and only pairs across different components are multiplied after that, so a large
group of near copies costs as many products as it has members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casavista.llm.components import connected_components
from casavista.llm.words import SLICE_BYTES, SPACED, Words, mix, text_slices
from casavista.operators.joins import join_dimension
from casavista.session import bound_batches, work_root

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SKETCH_BITS = 21
_SHINGLE, _OTHER = 0xC2B2AE3D27D4EB4F, np.uint64(0x2545F4914F6CDD1D)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, repeats included, and how many each text has.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = Words(texts, SPACED, lower=True)
    counts = words.counts
    per_text = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    begin = np.arange(len(text)) - (np.cumsum(per_text) - per_text)[text] + words.first[text]
    end = np.minimum(begin + width, words.first[text + 1])
    return words.running(_SHINGLE).of(begin, end), text


def _common_ngrams(docs: DataFrame, width: int) -> np.ndarray:
    """How common n-grams are, as one small number for each of 2**21 cells of their hashes.

    Each task counts all n-grams of its documents by cell, and the counts of all
    tasks are added up block by block.  Only cells that a task has seen travel, so many small
    tasks send no more than their n-grams.  The numbers only order the n-grams, so
    cells shared by chance cost time, never a link.
    """
    cells, block = 1 << SKETCH_BITS, 1 << 15

    def count(batches):
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for a, b in text_slices(batch, "text"):
                hashes, _ = shingle_sets(batch.column("text")[a:b], width)
                np.add.at(total, (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
        seen = [np.flatnonzero(part) for part in total.reshape(-1, block)]
        yield pa.record_batch([pa.array(np.arange(len(seen))),
                               pa.array([at.astype("<u2").tobytes() for at in seen]),
                               pa.array([part[at].astype("<u4").tobytes() for part, at in zip(total.reshape(-1, block), seen)])],
                              ["block", "cells", "counts"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, at, counts in zip(batch.column("block").to_pylist(), batch.column("cells"), batch.column("counts")):
                # A task names each cell once.
                sums.setdefault(part, np.zeros(block, np.int64))[np.frombuffer(at.as_buffer(), "<u2")] += \
                    np.frombuffer(counts.as_buffer(), "<u4")
        # Most counts are small, and all of them meet on the driver.
        narrow = [s.astype(np.min_scalar_type(s.max())) for s in sums.values()]
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([int(s.sum()) for s in narrow], pa.int64()),
                               pa.array([s.dtype.str for s in narrow], pa.string()),
                               pa.array([s.tobytes() for s in narrow], pa.binary())], ["block", "total", "kind", "counts"])

    blocks = docs.select("text").mapInArrow(count, "block long, cells binary, counts binary").repartition("block") \
        .mapInArrow(add, "block long, total long, kind string, counts binary").toArrow()
    usual = sum(blocks.column("total").to_pylist()) / cells
    levels = np.zeros((cells // block, block), np.uint8)
    for part, kind, counts in zip(blocks.column("block").to_pylist(), blocks.column("kind").to_pylist(), blocks.column("counts")):
        excess = np.maximum(np.frombuffer(counts.as_buffer(), kind) - usual - 3 * np.sqrt(usual), 0)
        levels[part] = np.ceil(np.log2(1 + excess))
    return levels.reshape(-1)


def _rare_first(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: n, two digests of its set, and its leading n-grams in order of rarity."""
    levels = docs.sparkSession.sparkContext.broadcast(_common_ngrams(docs, width))

    def lead(batches):
        for batch in batches:
            for a, b in text_slices(batch, "text"):
                hashes, text = shingle_sets(batch.column("text")[a:b], width)
                level = levels.value[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)].astype(np.uint64)
                keys = (level << np.uint64(57)) | (mix(hashes ^ _OTHER) >> np.uint64(7))
                order = np.lexsort((keys, text))
                keys, text, hashes = keys[order], text[order], hashes[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
                keys, text, hashes = keys[new], text[new], hashes[new]
                n = np.bincount(text, minlength=b - a)
                first = np.cumsum(n) - n
                sums = [np.concatenate(([np.uint64(0)], np.cumsum(h)))
                        for h in (mix(hashes), mix(hashes ^ _OTHER))]
                digests = [(s[first + n] - s[first]).astype(np.int64) for s in sums]
                prefix = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                position = np.arange(len(keys)) - first[text]
                kept = keys[position < prefix[text]].astype(np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(prefix))), pa.int32()), pa.array(kept))
                yield pa.record_batch([batch.column("id")[a:b], pa.array(n, pa.int64()),
                                       *map(pa.array, digests), lists], ["id", "n", "d1", "d2", "lead"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(lead, f"id {kind}, n long, d1 long, d2 long, lead array<long>")


def _distinct(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The set of each text, sorted by text and hash."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def _overlaps(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Of pairs (a, b), those that are similar: the exact product over all columns.

    Texts travel instead of sets, because they are less than half as large.
    """
    def multiply(batches):
        for batch in batches:
            for i, j in text_slices(batch, "text_a", SLICE_BYTES // 2):
                rows = batch.slice(i, j - i)
                left = _distinct(*shingle_sets(rows.column("text_a"), width))
                right = _distinct(*shingle_sets(rows.column("text_b"), width))
                n = np.bincount(left[1], minlength=j - i) + np.bincount(right[1], minlength=j - i)
                _, text = _distinct(*map(np.concatenate, zip(left, right)))
                union = np.bincount(text, minlength=j - i)
                alike = 100 * (n - union) >= percent * union
                yield rows.select(["a", "b"]).filter(pa.array(alike))

    kind = docs.schema["id"].dataType.simpleString()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = join_dimension(docs, needed, "id").select("id", "text")
    return pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b") \
        .mapInArrow(multiply, f"a {kind}, b {kind}")


def _within_bounds(pairs: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Discard pairs (a, b) that meet too seldom in the first block to be similar.

    All n-grams that they share beyond it follow the end of one of the two
    prefixes, so there are at most as many as that document has left.
    """
    lists = shared.groupBy("id").agg(F.collect_list("gram").alias("grams"), F.first("n").alias("n"))
    both = pairs.join(lists.toDF("a", "ga", "na"), "a").join(lists.toDF("b", "gb", "nb"), "b")
    beyond = F.ceil(F.greatest("na", "nb") * percent / 100) - 1
    most = F.size(F.array_intersect("ga", "gb")) + beyond
    return both.where(most * (100 + percent) >= percent * (F.col("na") + F.col("nb"))).select("a", "b")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: id, n_shingles, component_id (the smallest linked id).

    Two documents link when their sets of ``width``-word shingles, ASCII case
    ignored, have at least ``percent`` hundredths of their union in common.
    ``component_id`` is the smallest id that a document reaches by links,
    itself included.

    Only these components are returned, neither the similar pairs nor their number:
    pairs inside a component that is already found are never compared.

    Null and empty texts, and texts without words, have empty sets and link
    with nothing.  Rows that repeat an id are one document if their texts are
    equal, and each row is returned; if their texts differ, the id belongs to the
    component of each.  A row with a null id is compared with none: its component is
    null.  Other columns are not read, whatever their names.
    """
    spark = docs.sparkSession
    work_root(spark)
    bound_batches(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = _rare_first(docs, width, percent)
    sets = rows.where("n > 0 and id is not null").groupBy("n", "d1", "d2")
    cells = sets.agg(F.min(F.struct("id", "lead")).alias("one")) \
        .select("n", F.col("one.id").alias("id"), F.posexplode("one.lead").alias("p", "gram"))
    columns = cells.groupBy("gram").agg(F.count("*").alias("docs")).where("docs > 1").select("gram")
    shared = cells.join(columns, "gram").checkpoint()

    def may_link(p, n, q, m):
        # An n-gram at position p leaves at most n - p to share, and similar sets share
        # at least percent / (100 + percent) of the sum of their sizes.
        room = F.least(n - p, m - q)
        return (room * (100 + percent) >= percent * (n + m)) & (100 * F.least(n, m) >= percent * F.greatest(n, m))

    hubs = shared.groupBy("gram").agg(F.min(F.struct("p", "id", "n")).alias("hub"))
    hub = F.col("hub")
    to_hub = shared.join(hubs, "gram") \
        .where((F.col("id") != hub["id"]) & may_link(F.col("p"), F.col("n"), hub["p"], hub["n"])) \
        .groupBy("id", hub["id"].alias("hub")).count() \
        .groupBy("id").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub")) \
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct().checkpoint()
    links = _overlaps(_within_bounds(to_hub, shared, percent).checkpoint(), docs, width, percent).checkpoint()
    found = connected_components(links)

    # What is left: pairs that meet in a column but lie in different components.
    placed = shared.select("gram", "id", "p", "n").join(found, F.col("id") == F.col("node"), "left") \
        .select("gram", "id", "p", "n", F.coalesce("component", "id").alias("part")).checkpoint()
    parts = placed.groupBy("gram", "part").agg(F.max(F.col("n") - F.col("p")).alias("room"), F.min("n").alias("least"))
    across = parts.join(parts.toDF("gram", "other", "other_room", "other_least"), "gram") \
        .where((F.col("part") < F.col("other")) & (F.least("room", "other_room") * (100 + percent)
                                                  >= percent * (F.col("least") + F.col("other_least"))))
    left = across.select("gram", "part", "other").join(
        placed.select("gram", "part", F.col("id").alias("x"), F.col("p").alias("px"), F.col("n").alias("nx")),
        ["gram", "part"])
    met = left.join(placed.select("gram", F.col("part").alias("other"), F.col("id").alias("y"),
                                  F.col("p").alias("py"), F.col("n").alias("ny")), ["gram", "other"]) \
        .where(may_link(F.col("px"), F.col("nx"), F.col("py"), F.col("ny"))) \
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    new = _within_bounds(met.join(to_hub, ["a", "b"], "left_anti"), shared, percent).checkpoint()
    more = _overlaps(new, docs, width, percent).checkpoint()
    groups = connected_components(found.toDF("a", "b").unionByName(more))

    members = sets.agg(F.min("id").alias("one")) \
        .join(groups, F.col("one") == F.col("node"), "left") \
        .select("n", "d1", "d2", F.coalesce("component", "one").alias("component_id"))
    return rows.select("id", "n", "d1", "d2").join(members, ["n", "d1", "d2"], "left") \
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
