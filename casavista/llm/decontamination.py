"""Finding benchmark passages in documents.

Each benchmark item is cut into windows of consecutive words.  A document leaks
an item if it contains one of these windows whole.  This is a set join under
containment, so it needs only a prefix of one word of each window: with the
words of a window ordered by how rarely the corpus uses them, the rarest one
must be in the document.  Documents are joined to windows on that word alone.
Its position fixes where the window would begin and end, which must lie inside
the document, and what remains is compared whole.

The windows of a benchmark are far fewer than the corpus, but their number is
not taken for granted: they are dealt into blocks of a fixed size, and every
block is matched with all documents in turn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casavista.llm.words import ALPHANUMERIC, Words, spread, text_slices

WINDOW = 10
BLOCK_BYTES = 16 << 20
_FIRST, _SECOND = 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9

HITS = "array<struct<begin:int,end:int>>"


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text",
               window: int = WINDOW) -> DataFrame:
    """One row per document: id, n_words, hits (ranges of leaked words) and item_ids.

    Words are runs of letters, digits and non-ASCII characters without regard
    to ASCII case.  An item shorter than the window is a window by itself.
    ``hits`` are disjoint ranges of word positions in ascending order, end
    exclusive; ``item_ids`` are the leaked items as strings, sorted.

    Null and empty texts have no words and no hits; null and empty items match
    nothing.  Items with equal texts are all reported.  Every input row gives
    one output row, repeated rows and null ids included.  Other columns are not
    read, whatever their names.
    """
    items = items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("body")) \
        .where(F.col("item").isNotNull() & F.col("body").isNotNull())
    total = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = docs.select("id", "text", F.lit(0).alias("n_words"),
                        F.expr(f"cast(array() as {HITS})").alias("hits"),
                        F.expr("cast(array() as array<string>)").alias("item_ids"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        found = _match_block(docs, found, part, window, last=block == blocks - 1)
    return found.select(F.col("id").alias(id_col), "n_words", "hits",
                        F.array_sort("item_ids").alias("item_ids"))


class _Windows:
    """The windows of a block of items, found by their rarest word."""

    def __init__(self, items: pa.Table, window: int):
        bodies = items.column("body").combine_chunks()
        self.names = np.array(items.column("item").to_pylist(), dtype=object)
        words = Words(bodies, ALPHANUMERIC, lower=True)
        length = np.minimum(words.counts, window)
        begin, item = spread(words.first[:-1], np.where(length > 0, words.counts - length + 1, 0))
        self.words, self.begin, self.item = words.hash, begin, item
        self.length = length[item]
        self.first = words.running(_FIRST).of(begin, begin + self.length)
        self.second = words.running(_SECOND).of(begin, begin + self.length)
        self.vocabulary = np.unique(words.hash)

    def order_by_rarity(self, counts: np.ndarray) -> None:
        """Choose each window's rarest word, the leftmost of equals, as its key."""
        rank = counts[np.searchsorted(self.vocabulary, self.words)]
        at, which = spread(self.begin, self.length)
        order = np.lexsort((at, rank[at], which))
        lead = order[np.flatnonzero(np.diff(which[order], prepend=-1))]
        self.key, self.offset = self.words[at[lead]], at[lead] - self.begin
        by_key = np.argsort(self.key, kind="stable")
        for name in ("key", "offset", "item", "length", "first", "second"):
            setattr(self, name, getattr(self, name)[by_key])
        self.keys, self.key_at, self.key_n = np.unique(self.key, return_index=True, return_counts=True)
        del self.words, self.begin, self.vocabulary


def _known(values: np.ndarray, sorted_keys: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the values that are among the keys, and the keys' indexes."""
    at = np.flatnonzero(maybe[(values >> np.uint64(44)).astype(np.int64)])
    index = np.searchsorted(sorted_keys, values[at])
    index[index == len(sorted_keys)] = 0
    same = sorted_keys[index] == values[at]
    return at[same], index[same]


def _signposts(keys: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 20, dtype=bool)
    table[(keys >> np.uint64(44)).astype(np.int64)] = True
    return table


def _match_block(docs: DataFrame, found: DataFrame, items: pa.Table, window: int,
                 last: bool) -> DataFrame:
    spark = docs.sparkSession
    windows = _Windows(items, window)
    if len(windows.vocabulary) == 0:
        windows.order_by_rarity(np.zeros(0, np.int64))
    else:
        vocabulary = spark.sparkContext.broadcast(windows.vocabulary)

        def count_words(batches):
            keys = vocabulary.value
            maybe, total = _signposts(keys), np.zeros(len(keys), np.int64)
            for batch in batches:
                for a, b in text_slices(batch, "text"):
                    words = Words(batch.column("text")[a:b], ALPHANUMERIC, lower=True)
                    total += np.bincount(_known(words.hash, keys, maybe)[1], minlength=len(keys))
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array(at, pa.int64()), pa.array(total[at], pa.int64())], ["word", "n"])

        counts = np.zeros(len(windows.vocabulary), np.int64)
        used = docs.select("text").mapInArrow(count_words, "word long, n long") \
            .groupBy("word").agg(F.sum("n").alias("n")).toArrow()
        counts[used.column("word").to_numpy()] = used.column("n").to_numpy()
        windows.order_by_rarity(counts)
    index = spark.sparkContext.broadcast(windows)

    def match(batches):
        known = index.value
        maybe = _signposts(known.keys)
        for batch in batches:
            for a, b in text_slices(batch, "text"):
                rows = _match_slice(known, maybe, batch.slice(a, b - a))
                yield rows.drop_columns("text") if last else rows

    return found.mapInArrow(match, found.drop("text").schema if last else found.schema)


def _match_slice(known: _Windows, maybe: np.ndarray, rows: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(rows.column("text"), ALPHANUMERIC, lower=True)
    n = len(words.counts)
    hits, names = rows.column("hits").to_pylist(), rows.column("item_ids").to_pylist()
    if len(known.keys) and len(words.hash):
        at, key = _known(words.hash, known.keys, maybe)
        entry, which = spread(known.key_at[key], known.key_n[key])
        doc = (np.searchsorted(words.first, at, side="right") - 1)[which]
        begin = at[which] - known.offset[entry]
        end = begin + known.length[entry]
        fits = (begin >= words.first[doc]) & (end <= words.first[doc + 1])
        entry, doc, begin, end = entry[fits], doc[fits], begin[fits], end[fits]
        same = words.running(_FIRST).of(begin, end) == known.first[entry]
        same &= words.running(_SECOND).of(begin, end) == known.second[entry]
        entry, doc, begin, end = entry[same], doc[same], begin[same], end[same]
        for d in np.unique(doc):
            mine = doc == d
            ranges = np.stack([begin[mine], end[mine]], 1) - words.first[d]
            hits[d] = merge_ranges([(r["begin"], r["end"]) for r in hits[d]] + ranges.tolist())
            names[d] = sorted({*names[d], *known.names[known.item[entry[mine]]]})
    fields = rows.schema
    return pa.record_batch(
        [rows.column("id"), rows.column("text"), pa.array(words.counts, pa.int32()),
         pa.array(hits, fields.field("hits").type), pa.array(names, fields.field("item_ids").type)],
        schema=fields) if n else rows


def merge_ranges(ranges: list) -> list[dict]:
    """Unite overlapping and adjacent ranges."""
    out: list[dict] = []
    for begin, end in sorted(map(tuple, ranges)):
        if out and begin <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"begin": begin, "end": end})
    return out
