"""Token ids in files of patched frame-of-reference blocks.

A file is a Parquet file with one row per segment of whole documents.  A segment
cuts its ids into blocks of 256.  A block stores its minimum, and every id as
the difference to it in as few bits as nine tenths of the differences need.  The
higher bits of the others are patches: their positions and values stand in lists
of their own.  ``block_at`` says at which byte of ``packed`` each block
begins, so a reader can fetch any block without unpacking those before it.

Files are written in ascending order of document ids, one range of ids a file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casavista.llm.tokens import piece_encoder, tokenizer_file
from casavista.llm.words import spread, text_slices
from casavista.operators.joins import join_dimension

BLOCK = 256
SEGMENT_BYTES = 4 << 20
PACKED_SHARE = 0.9
END_ID = 2

SEGMENT = ("file int, start long, n_ids long, doc_ids array<{id}>, doc_lengths array<int>, "
           "minimum binary, width binary, block_at binary, packed binary, "
           "patch_at binary, patch binary")


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Pack uint32 ids into blocks."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.empty(blocks * BLOCK, np.uint32)
    padded[:len(ids)] = ids
    padded[len(ids):] = ids[-1:] if len(ids) else 0
    rows = padded.reshape(blocks, BLOCK)
    low = rows.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = rows - low[:, None]
    common = np.partition(rest, int(BLOCK * PACKED_SHARE), axis=1)[:, int(BLOCK * PACKED_SHARE)] \
        if blocks else low
    width = np.ceil(np.log2(common.astype(np.float64) + 1)).astype(np.uint8)
    over = rest >> np.minimum(width, 31)[:, None].astype(np.uint32)
    over[width == 32] = 0
    at = np.flatnonzero(over)
    sizes = width.astype(np.int64) * (BLOCK // 8)
    begin = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == w)
        lanes = rest[mine].astype("<u4").view(np.uint8).reshape(len(mine), BLOCK, 4)
        bits = np.unpackbits(lanes[:, :, :(int(w) + 7) // 8], axis=2, count=int(w), bitorder="little")
        packed[begin[mine][:, None] + np.arange(int(w) * BLOCK // 8)] = \
            np.packbits(bits.reshape(len(mine), -1), axis=1, bitorder="little")
    return {"minimum": low.astype("<u4").tobytes(), "width": width.tobytes(),
            "block_at": begin.astype("<u4").tobytes(), "packed": packed.tobytes(),
            "patch_at": at.astype("<u4").tobytes(), "patch": over.reshape(-1)[at].astype("<u4").tobytes()}


def unpack(segment: dict[str, bytes], n_ids: int) -> np.ndarray:
    """The uint32 ids of a packed segment."""
    low = np.frombuffer(segment["minimum"], "<u4")
    width = np.frombuffer(segment["width"], np.uint8)
    begin = np.frombuffer(segment["block_at"], "<u4").astype(np.int64)
    packed = np.frombuffer(segment["packed"], np.uint8)
    rest = np.zeros((len(low), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == w)
        raw = packed[begin[mine][:, None] + np.arange(int(w) * BLOCK // 8)]
        bits = np.unpackbits(raw, axis=1, bitorder="little").reshape(len(mine), BLOCK, int(w))
        lanes = np.zeros((len(mine), BLOCK, 4), np.uint8)
        lanes[:, :, :(int(w) + 7) // 8] = np.packbits(bits, axis=2, bitorder="little")
        rest[mine] = lanes.view("<u4")[:, :, 0]
    at = np.frombuffer(segment["patch_at"], "<u4").astype(np.int64)
    rest.reshape(-1)[at] |= np.frombuffer(segment["patch"], "<u4") << width[at // BLOCK].astype(np.uint32)
    return (rest + low[:, None]).reshape(-1)[:n_ids]


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode all documents and write their ids to a new folder.

    Every document ends with ``end_id``; a null or empty text is that id
    alone.  Documents follow each other by ascending id, null ids first; rows that
    repeat an id are all written, in arbitrary order.  An empty table gives files
    without segments.  Other columns are not read, whatever their names.
    """
    path = tokenizer or tokenizer_file()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = SEGMENT.format(id=docs.schema["id"].dataType.simpleString())

    def encode(batches):
        encoder, file, start = piece_encoder(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in text_slices(batch, "text", SEGMENT_BYTES):
                ids, first = encoder.encode(batch.column("text")[a:b])
                out = np.full(len(ids) + b - a, end_id, np.uint32)
                length = np.diff(first)
                at, which = spread(first[:-1] + np.arange(b - a), length)
                out[at] = ids
                names = batch.column("id")[a:b]
                parts = {k: pa.array([v], pa.binary()) for k, v in pack(out).items()}
                yield pa.record_batch(
                    {"file": pa.array([file], pa.int32()), "start": pa.array([start]), "n_ids": pa.array([len(out)]),
                     "doc_ids": pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), names),
                     "doc_lengths": pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()),
                                                             pa.array(length + 1, pa.int32())), **parts})
                start += len(out)

    docs.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, schema).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files: id, start, n_tokens, token_ids.

    ``start`` counts the ids of all documents before it; ``token_ids`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(folder)
    sizes = segments.groupBy("file").agg(F.sum("n_ids").alias("n")).alias("f")
    totals = {r["file"]: r["n"] for r in sizes.toLocalIterator()}
    before, total = [], 0
    for file in sorted(totals):
        before.append((file, total))
        total += totals[file]
    offsets = spark.createDataFrame(before, "file int, before long")
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row, row["n_ids"])
                length = np.array(row["doc_lengths"], np.int64)
                end = np.cumsum(length)
                data = pa.Array.from_buffers(pa.binary(), len(end), [
                    None, pa.py_buffer((4 * np.concatenate(([0], end))).astype(np.int32)),
                    pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                                       pa.array(row["before"] + row["start"] + end - length),
                                       pa.array(length), data], [id_col, "start", "n_tokens", "token_ids"])

    return join_dimension(segments, offsets, "file") \
        .mapInArrow(decode, f"`{id_col}` {kind}, start long, n_tokens long, token_ids binary")
