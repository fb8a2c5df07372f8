"""Removing byte strings that an earlier document already holds, with run-length indexes.

Two documents share a string of the threshold length only if they also share its anchor: of
all short strings inside, that with the smallest hash.  So texts are cut into segments, each
the bytes under neighbouring windows with one anchor, and only segments with equal
anchors need comparison.

Anchors are counted first.  Segments whose anchor no other document has are left out.  If all
segments with an anchor are equal, their hashes settle them and their bytes stay where they are.
What remains are segments that have an anchor, but not all bytes, in common.  They
are compared by run-length indexes: the earlier half of the documents of each anchor is
indexed, the later half is streamed against it, and both halves are then halved in turn.  A
match of the threshold length always comes from an earlier document this way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casavista.llm.run_index import RunIndex
from casavista.llm.substring_dedup import _sliding_minimum
from casavista.llm.words import RunningHash, mix, spread, text_bytes, text_slices
from casavista.session import work_root

MIN_BYTES = 50
#: Long enough that few anchors repeat by chance, even in a large corpus.
ANCHOR_BYTES = 24
#: Texts whose segments are looked at together.
SLICE_BYTES = 2 << 20
#: Segment bytes that are compared together.
CHUNK_BYTES = 2 << 20
#: Most bits of the filters that keep most anchors of a single document out of the comparison.
FILTER_BITS = 29
#: The first bits of an anchor name the part of the filters in which it is counted.
PART_BITS = 10
_BASE = 0xC2B2AE3D27D4EB4F
_BYTE_HASH = mix(np.arange(1, 257).astype(np.uint64))


def _segments(texts: pa.Array, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, anchor, first byte in the slice, windows, hash of the bytes.

    A run never has more windows than a window has anchors, not even in periodic texts.
    """
    data, offsets = text_bytes(texts)
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64, np.uint64))
    hashes = RunningHash(_BYTE_HASH[data], _BASE)
    begin = np.arange(len(data) - anchor + 1)
    chosen = _sliding_minimum(hashes.of(begin, begin + anchor), length - anchor + 1)
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
    start = np.flatnonzero(doc[:len(data) - length + 1] == doc[length - 1:])
    doc, chosen = doc[start], chosen[start]
    new = np.ones(len(start), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (chosen[1:] != chosen[:-1])
    at = np.flatnonzero(new)
    n = np.diff(np.append(at, len(start)))
    pieces = -(-n // (length - anchor + 1))
    piece, run = spread(np.zeros(len(n), np.int64), pieces)
    at, n = at[run] + piece * (length - anchor + 1), np.minimum(n[run] - piece * (length - anchor + 1),
                                                                length - anchor + 1)
    first = start[at] if len(at) else at
    # The smallest of many hashes is a small number, so it is spread over all bits again.
    return doc[at], mix(chosen[at]), first, n, hashes.of(first, first + n + length - 1)


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where a sorted sequence of keys changes."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def _group_of(heads: np.ndarray, size: int) -> np.ndarray:
    return np.repeat(np.arange(len(heads)), np.diff(np.append(heads, size)))


def _runs(doc: np.ndarray, at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with those that touch united."""
    order = np.lexsort((at, doc))
    doc, at, n = doc[order], at[order], n[order]
    if not len(doc):
        return doc, at, n
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] > (at + n)[:-1])
    head = np.flatnonzero(new)
    return doc[head], at[head], np.maximum.reduceat(at + n, head) - at[head]


def _held_earlier(data: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray, rank: np.ndarray,
                  min_bytes: int) -> np.ndarray:
    """For each byte of the strings, whether one of lower rank in the same group has the ``min_bytes`` from there.

    One string's answers follow the other's.
    """
    held = np.zeros(int(length.sum()), bool)
    first = np.cumsum(length) - length
    for level in range(int(rank.max(initial=0)).bit_length()):
        # Documents of a group that differ in this bit of their rank, but in no higher one, meet in a node.
        _, node = np.unique(group << 32 | rank >> (level + 1), return_inverse=True)
        late = (rank >> level & 1).astype(bool)
        both = (np.bincount(node[late], minlength=len(node)) > 0) & (np.bincount(node[~late], minlength=len(node)) > 0)
        early, late = np.flatnonzero(both[node] & ~late), np.flatnonzero(both[node] & late)
        block = np.cumsum(length[early]) // CHUNK_BYTES
        for part in np.split(early, np.flatnonzero(np.diff(block)) + 1) if len(early) else []:
            index = RunIndex(data, start[part], length[part], node[part])
            streamed = late[np.isin(node[late], node[part])]
            found = index.match_lengths(data, start[streamed], length[streamed], node[streamed])
            at, _ = spread(first[streamed], length[streamed])
            held[at] |= found >= min_bytes
    return held


def _with_common_windows(data: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray,
                         min_bytes: int) -> np.ndarray:
    """The strings with a window whose hash occurs again in their group; the others match nothing."""
    at, which = spread(start, np.maximum(length - min_bytes + 1, 0))
    if not len(at):
        return which
    window = RunningHash(_BYTE_HASH[data], _BASE).of(at, at + min_bytes) ^ mix(group[which].astype(np.uint64) + np.uint64(1))
    order = np.argsort(window)
    same = np.flatnonzero(window[order][1:] == window[order][:-1])
    return np.unique(which[order[np.concatenate((same, same + 1))]])


def _marks(ids: pa.Array, owner: np.ndarray, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Runs of repeated windows, each with the id of its document."""
    owner, at, n = _runs(owner, at, n)
    return pa.record_batch([ids.take(pa.array(owner)), pa.array(at, pa.int32()), pa.array(n, pa.int32())],
                           ["id", "at", "n"])


class _Group:
    """Segments in order of anchor and id: their groups, and the rank of each document in its group."""

    def __init__(self, rows: pa.Table):
        self.ids = rows.column("id").combine_chunks()
        self.segments = rows.column("segment").combine_chunks()
        anchor, self.at, self.n = (rows.column(c).to_numpy() for c in ("anchor", "at", "n"))
        heads = _heads(anchor)
        self.group = _group_of(heads, len(anchor))
        new = np.ones(len(anchor), bool)
        new[1:] = pc.not_equal(self.ids[1:], self.ids[:-1]).to_numpy(zero_copy_only=False)
        new[heads] = True
        count = np.cumsum(new)
        self.rank = count - count[heads][self.group]

    def variants(self) -> tuple[np.ndarray, np.ndarray]:
        """The first row of each distinct segment of a group, and the variant that each row has."""
        codes = self.segments.dictionary_encode().indices.to_numpy()
        order = np.lexsort((self.rank, codes, self.group))
        heads = _heads(self.group[order], codes[order])
        variant = np.empty(len(order), np.int64)
        variant[order] = _group_of(heads, len(order))
        return order[heads], variant


def _settle_copies(rows: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
    """Mark the segments that an earlier document has as a whole; the others remain."""
    group = _Group(rows)
    first, variant = group.variants()
    copies = group.rank > group.rank[first][variant]
    at = np.flatnonzero(copies)
    return _marks(group.ids, at, group.at[at], group.n[at]), rows.filter(pa.array(~copies))


def _settle_parts(rows: pa.Table, min_bytes: int) -> pa.RecordBatch:
    """Mark the windows that earlier documents have inside other segments; no copies are left."""
    group = _Group(rows)
    one, variant = group.variants()
    one_group = group.group[one]
    compared = np.flatnonzero(np.bincount(one_group)[one_group] > 1)
    data, offsets = text_bytes(group.segments)
    compared = compared[_with_common_windows(data, offsets[one[compared]], np.diff(offsets)[one[compared]],
                                             one_group[compared], min_bytes)]
    chosen = one[compared]
    length = np.diff(offsets)[chosen]
    held = _held_earlier(data, offsets[chosen], length, group.group[chosen], group.rank[chosen], min_bytes)
    first = np.full(len(one), -1)
    first[compared] = np.cumsum(length) - length
    first = first[variant]
    partly = np.flatnonzero(first >= 0)
    byte, row = spread(first[partly], group.n[partly])
    row, byte = partly[row[held[byte]]], byte[held[byte]]
    return _marks(group.ids, row, group.at[row] + byte - first[row], np.ones(len(row), np.int64))


def _settle(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Mark repeated windows; the segments come in order of anchor and id."""
    rows, limit = None, CHUNK_BYTES
    for batch in batches:
        settled = pc.is_null(batch.column("segment"))
        yield batch.filter(settled).select(["id", "at", "n"])
        batch = pa.Table.from_batches([batch.filter(pc.invert(settled))])
        rows = batch if rows is None else pa.concat_tables([rows, batch])
        if rows.num_rows and rows.nbytes > limit:
            marks, rows = _settle_copies(rows)
            yield marks
            anchor = rows.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield _settle_parts(rows.slice(0, whole), min_bytes)
                rows = rows.slice(whole)
            limit = max(CHUNK_BYTES, 2 * rows.nbytes)
    if rows is not None and rows.num_rows:
        marks, rows = _settle_copies(rows)
        yield marks
        yield _settle_parts(rows, min_bytes)


def _anchor_keys(texts: pa.Array, min_bytes: int, anchor_bytes: int) -> pa.RecordBatch:
    """The anchors of a slice of texts by part, each as a number of 22 bits of it and 42 of a hash.

    The hash is that of all segments that a text has with the anchor.  If several texts have
    the anchor, two of them stand for all, with different hashes if there are any.
    """
    doc, anchor, _, _, digest = _segments(texts, min_bytes, anchor_bytes)
    slot = anchor >> np.uint64(32)
    if len(slot):
        order = np.lexsort((digest, slot << np.uint64(32) | doc.astype(np.uint64)))
        doc, slot, digest = doc[order], slot[order], digest[order]
        heads = _heads(slot, doc, digest)
        doc, slot, digest = doc[heads], slot[heads], digest[heads]
        heads = _heads(slot, doc)
        slot, digest = slot[heads], np.add.reduceat(digest, heads) >> np.uint64(22)
        order = np.lexsort((digest, slot))
        slot, digest = slot[order], digest[order]
        heads = _heads(slot)
        ends = np.union1d(heads, np.append(heads[1:], len(slot)) - 1)
        slot, digest = slot[ends], digest[ends]
    part, first = np.unique(slot >> np.uint64(32 - PART_BITS), return_index=True)
    keys = slot << np.uint64(32 + PART_BITS) | digest
    ends = (8 * np.append(first, len(keys))).astype(np.int32)
    return pa.record_batch([pa.array(part.astype(np.int32)), pa.Array.from_buffers(
        pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(keys)])], ["part", "keys"])


def _repeated_anchors(rows: pa.Table) -> pa.Table:
    """One part of two filters: anchors of several texts, and those of them whose segments differ."""
    keys = np.sort(np.frombuffer(b"".join(rows.column("keys").to_pylist()), np.uint64))
    slot = keys >> np.uint64(32 + PART_BITS)
    heads = _heads(slot)
    last = np.append(heads[1:], len(keys)) - 1
    bits = []
    for chosen in (last > heads, keys[last] != keys[heads]):
        part = np.zeros(1 << (FILTER_BITS - PART_BITS), bool)
        part[slot[heads[chosen]] >> np.uint64(32 - FILTER_BITS)] = True
        bits.append(pa.compress(np.packbits(part, bitorder="little"), "zstd", asbytes=True))
    return pa.table({"part": rows.column("part")[:1], "shared": [bits[0]], "varied": [bits[1]]})


def _joined_filter(part: pa.ChunkedArray, bits: pa.ChunkedArray) -> np.ndarray:
    """A filter from its parts, folded as long as a sixteenth of its bits is enough for the anchors."""
    size = 1 << (FILTER_BITS - PART_BITS - 3)
    whole = np.zeros((1 << PART_BITS, size), np.uint8)
    for i, packed in zip(part.to_pylist(), bits):
        whole[i] = np.frombuffer(pa.decompress(packed.as_buffer(), size, "zstd"), np.uint8)
    words = whole.reshape(-1).view(np.uint64)
    anchors = int(np.bitwise_count(words).sum(dtype=np.int64))
    while len(words) > 1 and 32 * anchors <= 64 * len(words):
        words = words[:len(words) // 2] | words[len(words) // 2:]
    return words


def _passes(words: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether the filter holds each anchor."""
    place = anchor >> np.uint64(64 - FILTER_BITS) & np.uint64(64 * len(words) - 1)
    return (words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _open_segments(ids: pa.Array, texts: pa.Array, words: np.ndarray, min_bytes: int,
                   anchor_bytes: int, varied: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The segments of a slice whose anchors pass the filter; those that repeat in the slice are settled.

    With a filter of ``varied`` anchors, the other segments are empty and known by their hash alone.
    """
    doc, anchor, first, n, digest = _segments(texts, min_bytes, anchor_bytes)
    passing = np.flatnonzero(_passes(words, anchor))
    doc, anchor, first, n, digest = (x[passing] for x in (doc, anchor, first, n, digest))
    data, offsets = text_bytes(texts)
    rank = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)[doc]
    order = np.lexsort((rank, digest, anchor))
    heads = _heads(anchor[order], digest[order]) if len(order) else order
    copies = np.zeros(len(order), bool)
    copies[order] = rank[order] > rank[order][heads][_group_of(heads, len(order))]

    owner, at, many = _runs(doc[copies], (first - offsets[doc])[copies], n[copies])
    # The anchors of settled runs only spread them over tasks.
    yield pa.record_batch([ids.take(pa.array(owner)), pa.array(mix(at.astype(np.uint64)).astype(np.int64)),
                           pa.array(at, pa.int32()), pa.array(many, pa.int32()), pa.nulls(len(at), pa.binary())],
                          ["id", "anchor", "at", "n", "segment"])
    left = np.flatnonzero(~copies)
    length = n[left] + min_bytes - 1
    if varied is not None:
        equal = ~_passes(varied, anchor[left])
        length[equal] = 0
        anchor[left[equal]] = mix(anchor[left[equal]] ^ digest[left[equal]])
    place, _ = spread(first[left], length)
    ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
    segments = pa.Array.from_buffers(pa.binary(), len(left), [None, pa.py_buffer(ends), pa.py_buffer(data[place])])
    yield pa.record_batch([ids.take(pa.array(doc[left])), pa.array(anchor[left].astype(np.int64)),
                           pa.array((first - offsets[doc])[left], pa.int32()), pa.array(n[left], pa.int32()), segments],
                          ["id", "anchor", "at", "n", "segment"])


def _pack(texts: pa.Array) -> pa.Array:
    """Each text compressed by itself, after its size, which makes less to shuffle than compressing mixed rows."""
    codec = pa.Codec("zstd")
    raw = ((t or "").encode() for t in texts.to_pylist())
    return pa.array([len(t).to_bytes(4, "little") + codec.compress(t, asbytes=True) for t in raw], pa.binary())


def _unpack(packed: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    return pa.array([codec.decompress(t[4:], int.from_bytes(t[:4], "little"), asbytes=True)
                     for t in packed.to_pylist()], pa.binary())


def _cut(rows: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Remove the bytes under repeated windows."""
    data, offsets = text_bytes(_unpack(rows.column("packed")))
    runs = rows.column("runs")
    doc = np.repeat(np.arange(rows.num_rows), runs.value_lengths().fill_null(0).to_numpy())
    at, n = (runs.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
    inside = at + n + min_bytes - 1 <= np.diff(offsets)[doc]
    doc, begin, size = _runs(doc[inside], (at + offsets[doc])[inside], (n + min_bytes - 1)[inside])
    gone = np.zeros(len(data), bool)
    gone[spread(begin, size)[0]] = True
    base = offsets[doc]
    ranges = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(doc, np.arange(rows.num_rows + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(begin - base, pa.int32()), pa.array(begin - base + size, pa.int32())],
                                   ["begin", "end"]))
    ends = np.concatenate(([0], np.cumsum(~gone)))[offsets].astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
    return pa.record_batch([rows.column("id"), pa.array(np.diff(offsets)), ranges, kept],
                           ["id", "n_bytes", "repeats", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES,
                          anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """One row per document: id, n_bytes, repeats (byte ranges), kept (the remaining bytes).

    A byte of the UTF-8 text is removed if it lies in a string of ``min_bytes`` that also
    occurs in a document with a smaller id.  ``repeats`` are the removed ranges, disjoint
    and in order, end exclusive.  Repeats inside one document stay.  What remains may begin or end
    inside a character.

    A null or empty text has no bytes.  Shorter texts stay whole.  Ids are expected to be
    unique: rows that repeat an id are one document, whose repeats are removed from each of its
    rows.  Rows with a null id are returned whole and compared with nothing.  Other columns are
    not read, whatever their names.
    """
    work_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = docs.where("id is not null")
    kind = docs.schema["id"].dataType.simpleString()

    def find_anchors(batches):
        for batch in batches:
            for a, b in text_slices(batch, "text", SLICE_BYTES):
                yield _anchor_keys(batch.column("text")[a:b], min_bytes, anchor_bytes)

    parts = named.mapInArrow(find_anchors, "part int, keys binary") \
        .groupBy("part").applyInArrow(_repeated_anchors, "part int, shared binary, varied binary").toArrow()
    filters = docs.sparkSession.sparkContext.broadcast(
        [_joined_filter(parts.column("part"), parts.column(c)) for c in ("shared", "varied")])

    def find_segments(batches):
        for batch in batches:
            for a, b in text_slices(batch, "text", SLICE_BYTES):
                shared, varied = filters.value
                yield from _open_segments(batch.column("id")[a:b], batch.column("text")[a:b], shared,
                                          min_bytes, anchor_bytes, varied)

    removed = named.mapInArrow(find_segments, f"id {kind}, anchor long, at int, n int, segment binary") \
        .repartition("anchor").sortWithinPartitions("anchor", "id") \
        .mapInArrow(lambda batches: _settle(batches, min_bytes), f"id {kind}, at int, n int") \
        .groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("runs"))

    def pack(batches):
        for batch in batches:
            for a, b in text_slices(batch, "text", SLICE_BYTES):
                yield pa.record_batch([batch.column("id")[a:b], pc.binary_length(batch.column("text")[a:b]).fill_null(0),
                                       _pack(batch.column("text")[a:b])], ["id", "size", "packed"])

    def cut(batches):
        for batch in batches:
            part = np.cumsum(batch.column("size").to_numpy().astype(np.int64)) // SLICE_BYTES
            for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(part)) + 1):
                yield _cut(batch.slice(int(rows[0]), len(rows)) if len(rows) else batch, min_bytes)

    return docs.mapInArrow(pack, f"id {kind}, size int, packed binary").join(removed, "id", "left") \
        .mapInArrow(cut, f"id {kind}, n_bytes long, repeats array<struct<begin:int,end:int>>, kept binary") \
        .withColumnRenamed("id", id_col)
