"""Mining hard negatives: rows that look like a positive example but carry another label.

Anchors are compared with all rows, block by block.  A block of anchors goes to every
task, which multiplies it with tiles of its own rows.  The products are those of
Strassen: halves of the tiles are added and subtracted so that seven products take the
place of eight, again and again until the parts are small.  All numbers are integers, so
nothing is lost in the additions.

Each task keeps heaps of what is best so far, first the positives of each anchor, then,
once these are known, the negatives inside the score window of each positive.  The heaps
of different tasks are merged by rank, so how rows are dealt to tasks does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casavista.llm.vectors import SCALE, integer_rows
from casavista.session import new_run_dir

POSITIVES = 5
NEGATIVES = 10
#: Least and greatest score of a negative, in percent of the score of the positive.
WINDOW_PERCENT = (30, 90)
#: Anchors that are sent to all tasks at once.
BLOCK_ANCHORS = 16_384
TILE_ANCHORS = 256
TILE_ROWS = 1024
#: Halving stops when a side of a tile is no longer than this.
SMALL = 32
_NONE = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two integer matrices by Strassen's recursion.

    Odd sides are padded with zeros.  Small parts are multiplied as floating-point numbers
    where no sum can leave the range in which these are exact.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= SMALL:
        if not m * k * n:
            return np.zeros((m, n), np.int64)
        most = int(np.abs(a).max()) * int(np.abs(b).max()) * k
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if 0 <= most < 2**53 else a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class Heaps:
    """The best ``size`` rows of each of many lists: highest score first, then smallest id."""

    def __init__(self, lists: int, size: int):
        self.score = np.full((lists, size), _NONE)
        self.id = np.zeros((lists, size), np.int64)
        self.held = np.zeros(lists, np.int64)

    def offer(self, first: int, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Merge the allowed scores of a tile, whose rows are the lists from ``first`` on."""
        size = self.score.shape[1]
        row, column = np.nonzero(allowed & (scores >= self.score[first:first + len(scores), -1:]))
        if not len(row):
            return
        old = np.unique(row)
        kept, place = np.nonzero(np.arange(size) < self.held[first + old, None])
        where = np.concatenate((old[kept], row)) + first
        score = np.concatenate((self.score[first + old[kept], place], scores[row, column]))
        found = np.concatenate((self.id[first + old[kept], place], ids[column]))
        order = np.lexsort((found, ~score, where))
        where, score, found = where[order], score[order], found[order]
        rank = np.arange(len(where)) - np.searchsorted(where, where)
        best = rank < size
        self.score[where[best], rank[best]] = score[best]
        self.id[where[best], rank[best]] = found[best]
        self.held[first + old] = np.minimum(np.bincount(where - first)[old], size)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, score and id of everything held."""
        at, place = np.nonzero(np.arange(self.score.shape[1]) < self.held[:, None])
        return at, self.score[at, place], self.id[at, place]


def _tiles(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, labels and integer vectors of a task's rows, a tile at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, TILE_ROWS):
            rows = batch.slice(at, TILE_ROWS)
            kept, matrix = integer_rows(rows.column("vector"), scale)
            yield rows.column("id").to_numpy()[kept], rows.column("label").to_numpy()[kept], matrix


def _score_tiles(batches, anchors: np.ndarray, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First anchor, scores, ids and labels of every pair of tiles."""
    for ids, labels, matrix in _tiles(batches, scale):
        width = min(matrix.shape[1], anchors.shape[1])
        for first in range(0, len(anchors), TILE_ANCHORS):
            yield first, multiply(anchors[first:first + TILE_ANCHORS, :width], matrix[:, :width].T), ids, labels


def _best(found: DataFrame, lists: list[str], size: int) -> DataFrame:
    """Merge the heaps of all tasks."""
    order = Window.partitionBy(*lists).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window_percent: tuple[int, int] = WINDOW_PERCENT, scale: int = SCALE,
                        block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Scores are inner products of vectors rounded to integers.  The
    positives of an anchor are the rows of its label with the highest scores.  Negatives
    have another label and a score inside the window, given in percent of that of the
    positive.  Ties go to the smaller id.

    Rows with a null id, label or vector, or with a component that is null or not finite,
    take no part.  Shorter vectors count as ending in zeros.  An anchor without positives,
    or a positive without negatives, gives no rows.  Rows that repeat an id are rows of
    their own, but never positives of an anchor with that id; an anchor that is repeated counts
    once, with any of its vectors.  Other columns are not read.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                       F.col(vector_col).alias("vector"), is_anchor.alias("anchor")) \
        .where("id is not null and label is not null and vector is not null")
    anchors = rows.where("anchor").select("id", "label", "vector")
    candidates = rows.drop("anchor")
    blocks = max(1, -(-anchors.count() // block_anchors))
    folder = new_run_dir(spark, "hard-negatives")
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"])
        _mine_block(candidates, chosen.toArrow(), positives, negatives, window_percent, scale) \
            .write.parquet(f"{folder}/block={block}")
    return spark.read.parquet(folder).drop("block")


def _mine_block(candidates: DataFrame, anchors: pa.Table, positives: int, negatives: int,
                window_percent: tuple[int, int], scale: int) -> DataFrame:
    """Mine the negatives of a bounded number of anchors."""
    spark = candidates.sparkSession
    kept, matrix = integer_rows(anchors.column("vector").combine_chunks(), scale)
    ids, labels = (anchors.column(c).to_numpy()[kept] for c in ("id", "label"))
    shared = spark.sparkContext.broadcast((ids, labels, matrix))

    def find_positives(batches):
        ids, labels, matrix = shared.value
        heaps = Heaps(len(ids), positives)
        for first, scores, row_ids, row_labels in _score_tiles(batches, matrix, scale):
            own = slice(first, first + len(scores))
            heaps.offer(first, scores, (labels[own, None] == row_labels) & (ids[own, None] != row_ids), row_ids)
        at, score, found = heaps.rows()
        yield pa.record_batch([pa.array(at), pa.array(score), pa.array(found)], ["at", "score", "id"])

    best = _best(candidates.mapInArrow(find_positives, "at long, score long, id long"), ["at"], positives).toArrow()
    at, rank, score, positive = (best.column(c).to_numpy() for c in ("at", "rank", "score", "id"))
    low, high = np.ones((2, positives, len(ids)), np.int64) * [[[1]], [[0]]]
    low[rank - 1, at] = -(-window_percent[0] * score // 100)
    high[rank - 1, at] = window_percent[1] * score // 100
    named = np.zeros((2, positives, len(ids)), np.int64)
    named[:, rank - 1, at] = positive, score
    windows = spark.sparkContext.broadcast((low, high, named))

    def find_negatives(batches):
        ids, labels, matrix = shared.value
        low, high, named = windows.value
        heaps = [Heaps(len(ids), negatives) for _ in range(positives)]
        for first, scores, row_ids, row_labels in _score_tiles(batches, matrix, scale):
            own = slice(first, first + len(scores))
            other = labels[own, None] != row_labels
            for heap, least, most in zip(heaps, low[:, own, None], high[:, own, None]):
                heap.offer(first, scores, other & (scores >= least) & (scores <= most), row_ids)
        for place, heap in enumerate(heaps):
            at, score, found = heap.rows()
            columns = ids[at], np.full(len(at), place), *named[:, place, at], score, found
            yield pa.record_batch(list(map(pa.array, columns)), ["anchor_id", "place", "positive_id",
                                                                 "positive_score", "score", "id"])

    found = candidates.mapInArrow(find_negatives, "anchor_id long, place long, positive_id long, "
                                                  "positive_score long, score long, id long")
    return _best(found, ["anchor_id", "place"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
