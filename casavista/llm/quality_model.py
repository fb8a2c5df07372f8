"""Scoring text quality with a factorisation machine.

A document is a sparse vector: its distinct words, hashed to a fixed number of
features and weighted so that their squares sum to one, and one feature for the
range that each structure statistic falls in.  The score has a weight for each
feature and a low-rank vector for each, whose products weigh every pair of
features.  By the sum-of-squares identity the pairs need not be visited: their
weighted sum is half of the squared sum of the vectors less the sum of their
squares, which takes time linear in the number of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casavista.llm.words import SPACED, Words, text_slices

WORD_FEATURES = 1 << 15
RANK = 8
BINS = 16
TRAINING_ROWS = 8_000
STEPS = 1_000
#: Bytes of text that are worked on at once; each takes many times its size in arrays.
TEXT_BYTES = 1 << 20

_CLASSES = {"upper": [(65, 90)], "digit": [(48, 57)], "symbol": [(35, 38), (42, 42), (60, 60), (62, 62), (124, 124)],
            "stop": [(33, 33), (63, 63)], "comma": [(44, 44), (46, 46)], "line": [(10, 10)], "markup": [(91, 96), (123, 126)]}
STATISTICS = ["words", "word_length", "distinct", "echoes", *_CLASSES]


def _in_class(ranges: list[tuple[int, int]]) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for low, high in ranges:
        table[low:high + 1] = 1
    return table


_TABLES = {name: _in_class(ranges) for name, ranges in _CLASSES.items()}


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature indexes and values of all texts in one array each, and where each text begins.

    A text without words has its statistics only.
    """
    words = Words(texts, SPACED, lower=False)
    n = len(texts)
    index = (words.hash % np.uint64(WORD_FEATURES)).astype(np.int64)
    owner = words.owner()
    distinct = np.unique(owner * WORD_FEATURES + index)
    doc, index = distinct // WORD_FEATURES, distinct % WORD_FEATURES
    kinds = np.bincount(doc, minlength=n)
    value = (1 / np.sqrt(np.maximum(kinds, 1)))[doc]

    size = np.maximum(np.diff(words.offsets), 1)
    counts = np.maximum(words.counts, 1)
    stats = [np.log2(words.counts + 1.0), np.diff(np.concatenate(([0], np.cumsum(words.end - words.start)))[words.first])
             / counts, BINS * np.diff(np.searchsorted(doc, np.arange(n + 1))) / counts]
    echo = np.concatenate(([0], np.cumsum(words.hash[1:] == words.hash[:-1]), [0]))[:len(words.hash) + 1]
    last = np.minimum(words.first[1:] - 1, len(echo) - 1)
    echoes = np.where(words.counts > 1, echo[last] - echo[words.first[:-1]], 0)
    stats.append(np.ceil(np.log2(1 + 512 * echoes / counts)))
    for name in _CLASSES:
        marks = np.concatenate(([0], np.cumsum(_TABLES[name][words.data], dtype=np.int64)))
        share = np.diff(marks[words.offsets]) / (counts if name in ("line", "comma", "stop", "upper") else size)
        stats.append(np.ceil(np.log2(1 + 512 * share)))
    bins = np.clip(np.array(stats).T, 0, BINS - 1).astype(np.int64) + WORD_FEATURES + BINS * np.arange(len(stats))

    all_docs = np.concatenate((doc, np.repeat(np.arange(n), bins.shape[1])))
    order = np.argsort(all_docs, kind="stable")
    index = np.concatenate((index, bins.reshape(-1)))[order]
    value = np.concatenate((value, np.full(bins.size, 1 / np.sqrt(bins.shape[1]))))[order]
    return index, value.astype(np.float32), np.searchsorted(all_docs[order], np.arange(n + 1))


class FactorisationMachine:
    """A logistic factorisation machine, trained by adaptive gradient steps."""

    def __init__(self, seed: int = 7):
        size = WORD_FEATURES + BINS * len(STATISTICS)
        self.bias = 0.0
        self.weight = np.zeros(size, np.float32)
        self.vector = np.random.default_rng(seed).normal(0, 0.05, (size, RANK)).astype(np.float32)

    def _sums(self, index, value, first):
        """The linear part, and the sum of the vectors, of each text; every text has features."""
        scaled = self.vector[index] * value[:, None]
        total = np.add.reduceat(scaled, first[:-1], axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), first[:-1])
        linear = np.add.reduceat(self.weight[index] * value, first[:-1])
        return self.bias + linear + 0.5 * ((total * total).sum(axis=1) - squares), total, scaled

    def score(self, index: np.ndarray, value: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each text."""
        if len(first) < 2:
            return np.zeros(0)
        margin = self._sums(index, value, first)[0].astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = STEPS,
            batch: int = 64, rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
        """Minimise the logistic loss over rows of (index, value), ``batch`` rows a step."""
        random = np.random.default_rng(seed)
        seen_w, seen_v, seen_b = np.full(len(self.weight), 1e-2), np.full(self.vector.shape, 1e-2), 1e-2
        order = np.zeros(0, np.int64)
        for _ in range(steps):
            while len(order) < batch:
                order = np.append(order, random.permutation(len(rows)))
            chosen, order = order[:batch], order[batch:]
            index = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen])
            sizes = np.array([len(rows[i][0]) for i in chosen])
            first = np.concatenate(([0], np.cumsum(sizes)))
            margin, total, scaled = self._sums(index, value, first)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
            each = np.repeat(error, sizes) * value
            pull = each[:, None] * (np.repeat(total, sizes, axis=0) - scaled)
            used, back = np.unique(index, return_inverse=True)
            grad_w = np.bincount(back, each, len(used)) + decay * self.weight[used]
            grad_v = np.stack([np.bincount(back, pull[:, f], len(used)) for f in range(RANK)], 1) \
                + decay * self.vector[used]
            seen_w[used] += grad_w ** 2
            seen_v[used] += grad_v ** 2
            seen_b += error.sum() ** 2
            self.weight[used] -= rate * grad_w / np.sqrt(seen_w[used])
            self.vector[used] -= rate * grad_v / np.sqrt(seen_v[used])
            self.bias -= rate * error.sum() / np.sqrt(seen_b)
        return self


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit a model to labelled documents.

    At most ``max_rows`` labelled documents are used, chosen by the hash of
    their id.  Rows without an id or a label are passed over; labels of unknown
    documents, too.  Without any labelled document every score is one half.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")) \
        .where("id is not null and label is not null").orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)

    def extract(batches):
        for batch in batches:
            for a, b in text_slices(batch, "text", TEXT_BYTES):
                index, value, first = features(batch.column("text")[a:b])
                ends = pa.array(first, pa.int32())
                yield pa.record_batch([batch.column("id")[a:b], batch.column("label")[a:b],
                                       pa.ListArray.from_arrays(ends, pa.array(index, pa.int32())),
                                       pa.ListArray.from_arrays(ends, pa.array(value, pa.float32()))],
                                      ["id", "label", "index", "value"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", "text") \
        .mapInArrow(extract, f"id {kind}, label double, index array<int>, value array<float>").toArrow()
    rows = rows.sort_by("id")
    if not rows.num_rows:
        model = FactorisationMachine()
        model.vector[:] = 0
        return model
    pairs = []
    for batch in rows.to_batches():  # the arrays stay where they arrived
        index, value = batch.column("index"), batch.column("value")
        ends, index, value = index.offsets.to_numpy(), index.values.to_numpy(), value.values.to_numpy()
        pairs += [(index[a:b], value[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    order = pc.sort_indices(rows.column("id")).to_numpy()
    return FactorisationMachine().fit([pairs[i] for i in order], rows.column("label").to_numpy()[order])


def score_quality(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: id, score (0 to 1; the chance that its quality is good).

    Only the text counts.  Null and empty texts get the score of an empty text.  Equal
    texts get equal scores, repeated rows are all returned, and other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for a, b in text_slices(batch, "text", TEXT_BYTES):
                yield pa.record_batch([batch.column("id")[a:b],
                                       pa.array(shared.value.score(*features(batch.column("text")[a:b])))],
                                      ["id", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
