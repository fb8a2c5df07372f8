"""Finding and hashing words of Arrow text columns with whole-array arithmetic.

Texts stay in their UTF-8 buffers.  Every separator is an ASCII byte, so a word
is a run of bytes, and one pass over the buffer finds and hashes all words of
all texts of a slice.  The hashes are 64-bit polynomial hashes; a hash of
several words is a polynomial over their word hashes, so that any window costs
two look-ups in a running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
#: One less than a power of two, because the tables of powers have one entry more and grow by doubling.
HASH_CHUNK_BYTES = (1 << 18) - 1


def _byte_class(separators: list[tuple[int, int]]) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    for low, high in separators:
        inside[low:high + 1] = False
    return inside


#: Words are separated by the space and the control characters from tab to carriage return.
SPACED = _byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of digits, lower-case letters and non-ASCII characters.
ALPHANUMERIC = _byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

_KEEP_CASE = np.arange(256, dtype=np.uint8)
LOWER_ASCII = _KEEP_CASE.copy()
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C13          # 3 modulo 8, so its powers stay far apart
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. size-1 of an odd number modulo 2**64, and those of its inverse."""
    have = _powers.get(base)
    if have is None or len(have[0]) < size:
        size = 1 << max(12, (size - 1).bit_length())
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, b, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        have = _powers[base] = (tables[0], tables[1])
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def text_slices(batch: pa.RecordBatch, column: int | str,
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch whose texts hold about ``limit`` bytes, one row at least."""
    _, offsets = text_bytes(batch.column(column))
    row, rows = 0, batch.num_rows
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """All words of a slice of texts.

    ``start`` and ``end`` are byte positions, ``first[d] : first[d + 1]`` are the
    words of text ``d``, and ``hash`` holds one 64-bit hash a word.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray = SPACED, lower: bool = False):
        self.data, self.offsets = text_bytes(texts)
        case = LOWER_ASCII if lower else _KEEP_CASE
        member = inside[case][self.data]
        n = len(member)
        begins, stops = member.copy(), member.copy()
        begins[1:] &= ~member[:-1]
        stops[:-1] &= ~member[1:]
        edges = np.unique(self.offsets)
        edges = edges[(edges > 0) & (edges < n)]
        begins[edges] = member[edges]
        stops[edges - 1] = member[edges - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self._values = _BYTE_VALUES[case]
        self.hash = self._hash()

    def _hash(self) -> np.ndarray:
        out = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            base = self.start[at]
            stop = max(at + 1, int(np.searchsorted(self.end, base + HASH_CHUNK_BYTES, side="right")))
            span = self.data[base:self.end[stop - 1]]
            up, down = _power_table(_BASE, len(span) + 1)
            total = np.zeros(len(span) + 1, np.uint64)
            np.cumsum(self._values[span] * up[:len(span)], out=total[1:])
            s, e = self.start[at:stop] - base, self.end[at:stop] - base
            out[at:stop] = (total[e] - total[s]) * down[s]
            at = stop
        return mix(out)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def running(self, base: int) -> RunningHash:
        return RunningHash(self.hash, base)


class RunningHash:
    """Hashes of any runs of consecutive words, from one running sum."""

    def __init__(self, hashes: np.ndarray, base: int):
        up, self._down = _power_table(base, len(hashes) + 1)
        self._total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * up[:len(hashes)], out=self._total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._total[end] - self._total[start]) * self._down[start])


def spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All members of the ranges ``start .. start + length``, and the range of each."""
    which = np.repeat(np.arange(len(starts)), lengths)
    before = np.cumsum(lengths) - lengths
    return np.arange(len(which)) - before[which] + starts[which], which
