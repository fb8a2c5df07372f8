"""Removing passages that an earlier document already holds.

Seed and extend.  Seeds are winnowed anchors: of all short word runs inside a
window of the threshold length, the one with the smallest hash.  Equal windows
choose equal anchors, so every repeat of the threshold length shares one, though
only about every twentieth word starts an anchor.  Neighbouring windows mostly
choose the same anchor; together they are the anchor's reach, the words up to
which a match around it can extend.

Documents are joined on their anchors.  Where an earlier document has the same
words over the whole reach, the match extends over all of it.  Where the words
around an anchor differ, the match is extended step by step: each window of the
reach is looked up by itself.  Matches that touch are united, which leaves the
maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casavista.llm.words import SPACED, Words, spread, text_slices

MIN_WORDS = 50
ANCHOR_WORDS = 10
_ANCHOR, _REACH, _AGAIN = 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span, low = 1, values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def _reaches(words: Words, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that choose the same anchor: document, anchor, first window, number of windows."""
    n = len(words.hash)
    if n < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64))
    begin = np.arange(n - anchor + 1)
    grams = words.running(_ANCHOR).of(begin, begin + anchor)
    chosen = _sliding_minimum(grams, length - anchor + 1)
    doc = words.owner()
    start = np.flatnonzero(doc[:n - length + 1] == doc[length - 1:])
    doc, chosen = doc[start], chosen[start]
    new = np.ones(len(start), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (chosen[1:] != chosen[:-1])
    at = np.flatnonzero(new)
    return doc[at], chosen[at], start[at], np.diff(np.append(at, len(start)))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """One row per document: id, n_words, repeats (word ranges), kept_text.

    A word is removed if it lies in a run of ``min_words`` words that also
    occurs in a document with a smaller id.  ``repeats`` are the removed ranges
    of word positions, disjoint and in order, end exclusive; ``kept_text`` joins
    the remaining words by single spaces.  Repeats inside one document stay.

    A null or empty text has no words and an empty kept text.  Documents
    shorter than ``min_words`` stay whole.  Ids are expected to be unique: rows that repeat
    an id are one document, whose repeats are removed from each of its rows.  Rows
    with a null id are returned whole and compared with nothing.  Other
    columns are not read, whatever their names.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def find_anchors(batches):
        for batch in batches:
            for a, b in text_slices(batch, "text"):
                words = Words(batch.column("text")[a:b], SPACED)
                doc, anchor, first, n = _reaches(words, min_words, anchor_words)
                reach = words.running(_REACH).of(first, first + n + min_words - 1)
                yield pa.record_batch(
                    [batch.column("id")[a:b].take(pa.array(doc)), pa.array(anchor.astype(np.int64)),
                     pa.array(reach.astype(np.int64)), pa.array(first - words.first[doc], pa.int32()),
                     pa.array(n, pa.int32())], ["id", "anchor", "reach", "at", "n"])

    anchors = docs.where("id is not null") \
        .mapInArrow(find_anchors, f"id {kind}, anchor long, reach long, at int, n int")
    reaches = anchors.groupBy("anchor", "reach", "n").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    repeated = reaches.groupBy("anchor") \
        .agg((F.count("*") > 1).alias("varied"), F.min("first").alias("low"), F.max("last").alias("high")) \
        .where("low < high").select("anchor", "varied")
    known = reaches.join(repeated, "anchor").where("varied or first < last")
    matched = anchors.join(known, ["anchor", "reach", "n"]) \
        .where("id > first or varied").select("id", "at", "n", (F.col("id") > F.col("first")).alias("whole"))
    matched = matched.checkpoint()

    def look_up(batches):
        for batch in batches:
            for a, b in text_slices(batch, "text"):
                words = Words(batch.column("text")[a:b], SPACED)
                runs = batch.column("runs")[a:b]
                doc = np.repeat(np.arange(b - a), np.diff(runs.offsets.to_numpy()))
                at, n = (runs.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
                inside = at + n + min_words - 1 <= words.counts[doc]
                doc, at, n = doc[inside], at[inside], n[inside]
                start, run = spread(at + words.first[doc], n)
                doc = doc[run]
                hashes = [pa.array(words.running(base).of(start, start + min_words).astype(np.int64))
                          for base in (_REACH, _AGAIN)]
                yield pa.record_batch([batch.column("id")[a:b].take(pa.array(doc)),
                                       pa.array(start - words.first[doc], pa.int32()), *hashes],
                                      ["id", "at", "w1", "w2"])

    partly = matched.where("not whole").groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    windows = docs.join(partly, "id").mapInArrow(look_up, f"id {kind}, at int, w1 long, w2 long")
    earliest = windows.groupBy("w1", "w2").agg(F.min("id").alias("first"), F.max("id").alias("last")) \
        .where("first < last").select("w1", "w2", "first")
    extended = windows.join(earliest, ["w1", "w2"]).where("id > first").select("id", "at", F.lit(1).alias("n"))

    removed = matched.where("whole").select("id", "at", "n").unionByName(extended) \
        .groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("runs"))

    def cut(batches):
        for batch in batches:
            for a, b in text_slices(batch, "text"):
                yield _cut_slice(batch.slice(a, b - a), min_words)

    ranges = "array<struct<begin:int,end:int>>"
    return docs.join(removed, "id", "left") \
        .mapInArrow(cut, f"id {kind}, n_words int, repeats {ranges}, kept_text string") \
        .withColumnRenamed("id", id_col)


def _cut_slice(rows: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    words = Words(rows.column("text"), SPACED)
    runs = rows.column("runs")
    doc = np.repeat(np.arange(rows.num_rows), runs.value_lengths().fill_null(0).to_numpy())
    at, n = (runs.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
    inside = at + n + min_words - 1 <= words.counts[doc]
    begin = (at + words.first[doc])[inside]
    total = len(words.hash)
    depth = np.bincount(begin, minlength=total + 1) \
        - np.bincount(begin + n[inside] + min_words - 1, minlength=total + 1)
    gone = np.cumsum(depth)[:total] > 0

    owner = words.owner()
    edge = np.ones(total, bool)
    edge[1:] = (gone[1:] != gone[:-1]) | (owner[1:] != owner[:-1])
    edges = np.flatnonzero(edge)
    stops = np.append(edges[1:], total)
    first, last = edges[gone[edges]], stops[gone[edges]] if total else stops[:0]
    base = words.first[owner[first]]
    ranges = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(first, words.first), pa.int32()),
        pa.StructArray.from_arrays([pa.array(first - base, pa.int32()), pa.array(last - base, pa.int32())],
                                   ["begin", "end"]))

    # Each kept word takes the separator after it along as a space, except the last of its document.
    kept = np.flatnonzero(~gone)
    final = np.ones(len(kept), bool)
    final[:-1] = owner[kept][1:] != owner[kept][:-1]
    size = len(words.data)
    data = np.append(words.data, np.uint8(0))
    data[words.end[kept[~final]]] = 0x20
    stop = words.end[kept] + ~final
    take = np.cumsum(np.bincount(words.start[kept], minlength=size + 1)
                     - np.bincount(stop, minlength=size + 1))[:size] > 0
    lengths = np.concatenate(([0], np.cumsum(take)))[words.offsets]
    text = pa.StringArray.from_buffers(rows.num_rows, pa.py_buffer(lengths.astype(np.int32)),
                                       pa.py_buffer(data[:size][take]))
    return pa.record_batch([rows.column("id"), pa.array(words.counts, pa.int32()), ranges, text],
                           ["id", "n_words", "repeats", "kept_text"])
