"""SentencePiece encoding with seeded merge dropout, and decoding.

A merge-type SentencePiece model starts from characters and always carries out
the best merge on its agenda.  With dropout, a candidate merge is skipped if the
keyed hash of its place and its result falls below the dropout rate.  The key
is that of the document and the place of the word in it, so every occurrence of a
word draws its own skips.  The same seed always gives the same segmentation.  Every
segmentation decodes to the same text.

No piece of such a model continues past a space that follows a visible
character, so texts are cut there.  The segmentation of a word follows from which of
its possible merges are skipped.  So occurrences in a slice of texts that skip the same
ones share it, and each distinct case goes through its merges once, side by side with
the others, one merge of each a step.  Only words that skip nothing are remembered
for later slices.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casavista.llm.tokens import PieceCache, cut, tokenizer_file
from casavista.llm.words import mix, spread, text_bytes, text_slices

DROPOUT = 0.1
SEED = 1
LONG_PIECE = 64
#: Bound of each of a worker's two memories, that of segmentations and that of possible merges.
#: A worker keeps them for as long as it lives, beside whatever it does next.
REMEMBERED_BYTES = 24 << 20
_SPACE = "▁"
_NONE = np.int64(2**62)
_BASE = 0x9E3779B97F4A7C13


def _place(word: np.ndarray) -> np.ndarray:
    """How many of the entries before each one belong to the same word; ``word`` ascends."""
    sizes = np.bincount(word)
    return np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class _Places:
    """Finds numbers in a fixed set: the leading bits of a hash tell where to start, a few steps lead to the number."""

    BITS = 16

    def __init__(self, numbers: np.ndarray):
        spots = self._spots(numbers)
        self._order = np.argsort(spots)
        self._sorted = np.append(spots[self._order], np.uint64(2**64 - 1))
        starts = np.arange(1 << self.BITS, dtype=np.uint64) << np.uint64(64 - self.BITS)
        self._first = np.searchsorted(self._sorted[:-1], starts)

    @staticmethod
    def _spots(numbers: np.ndarray) -> np.ndarray:
        """Hashes that only equal numbers share, since the factor is odd."""
        return numbers.astype(np.uint64) * np.uint64(_BASE)

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``numbers`` are in the set, and where the set has each of those."""
        spots = self._spots(numbers)
        at = self._first[spots >> np.uint64(64 - self.BITS)]
        behind = np.flatnonzero(self._sorted[at] < spots)
        while len(behind):
            at[behind] += 1
            behind = behind[self._sorted[at[behind]] < spots[behind]]
        hit = np.flatnonzero(self._sorted[at] == spots)
        hit = hit[at[hit] < len(self._order)]
        return hit, self._order[at[hit]]


class _PossibleMerges(PieceCache):
    """Hashes of the place and result of every merge that each distinct word could see, remembered like ids."""

    def __init__(self, model: MergeModel):
        super().__init__(REMEMBERED_BYTES)
        self._model = model

    def encode_pieces(self, values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return self._model.possible_merges(values)


class MergeModel(PieceCache):
    """A merge-type SentencePiece model with byte fallback."""

    def __init__(self, path: str, dropout: float = DROPOUT, seed: int = SEED):
        import sentencepiece

        super().__init__(REMEMBERED_BYTES)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ordinary = frozenset(plain)
        piece = {model.id_to_piece(i): i for i in plain}
        scores = np.array([model.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.char = np.full(0x110000, -1, np.int32)
        for text, i in piece.items():
            if len(text) == 1:
                self.char[ord(text)] = i
        self.char[0x20], self.char[ord(_SPACE)] = piece[_SPACE], -1
        self.size, self.dropout, self.seed = size, np.uint64(dropout * 2**63), seed
        pairs = {piece[t[:k]] * size + piece[t[k:]]: i for t, i in piece.items()
                 for k in range(1, len(t)) if t[:k] in piece and t[k:] in piece}
        self.pair = np.array(list(pairs), np.int64)
        self._pairs = _Places(self.pair)
        self.merged = np.array(list(pairs.values()), np.int64)
        self.longest = max(map(len, piece))
        known = [[self.char[ord(c)] if c != _SPACE else piece[_SPACE] for c in t] for t in piece]
        sums = np.array([self._run_hash(np.array(k, np.int64)) for k in known], np.uint64)
        several = np.array([len(k) > 1 for k in known])
        self.run, self.run_id = _Places(sums[several]), np.array(list(piece.values()))[several]
        self.possible = _PossibleMerges(self)
        raw = [bytes([int(np.flatnonzero(self.byte == i)[0])]) if model.is_byte(i)
               else model.id_to_piece(i).replace(_SPACE, " ").encode() if i in ordinary else b""
               for i in range(size)]
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_size = np.array([len(r) for r in raw])
        self.raw_at = np.cumsum(self.raw_size) - self.raw_size

    def encode(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each begins; ``keys`` tell texts apart."""
        texts = texts.fill_null("")
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        space = data == 0x20
        parts, first = cut(data, offsets, space & np.concatenate(([True], ~space[:-1])))
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        place = (np.arange(len(text)) - first[text]).astype(np.uint64)
        own = mix(keys[text] ^ mix(place + np.uint64(self.seed)))
        word, values = parts.indices.to_numpy().astype(np.int64), parts.dictionary.to_pylist()
        skips = self._skips(self.possible.rows(values)[word], own)
        case, one, n_whole = self._cases(word, skips)
        cases = [values[w] for w in word[one].tolist()]
        ids, length = self._encode_cases(cases, n_whole, own[one[n_whole:]])
        at, _ = spread((np.cumsum(length) - length)[case], length[case])
        return ids[at], np.concatenate(([0], np.cumsum(length[case])))[first]

    @staticmethod
    def _cases(word: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The case of each occurrence, one occurrence of each case, and how many cases skip nothing; these come first."""
        case = np.empty(len(word), np.int64)
        whole, dropped = np.flatnonzero(skips == 0), np.flatnonzero(skips)
        example = np.full(word.max() + 1, -1)
        example[word[whole]] = whole
        used = example >= 0
        case[whole] = (np.cumsum(used) - 1)[word[whole]]
        digest = skips[dropped] + mix(word[dropped].astype(np.uint64) + np.uint64(1))
        order = np.argsort(digest)
        new = np.diff(digest[order], prepend=~digest[order[:1]]) != 0
        n_whole = int(used.sum())
        case[dropped[order]] = n_whole + np.cumsum(new) - 1
        return case, np.concatenate((example[used], dropped[order[new]])), n_whole

    def _encode_cases(self, values: list[bytes], n_whole: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words; the first ``n_whole`` skip nothing and are remembered, ``own`` are the keys of the others.

        The others hardly ever come back, so remembering them would only fill the memory.
        """
        kept = self.rows(values[:n_whole])
        ids, ends = self.gather(kept, np.arange(len(kept) + 1))
        dropped, length = self._segment(values[n_whole:], own)
        return np.concatenate((ids, dropped)), np.concatenate((np.diff(ends), length))

    def _skips(self, row: np.ndarray, own: np.ndarray) -> np.ndarray:
        """A digest of the merges that each occurrence of a word skips; 0 if it skips none."""
        merges, ends = self.possible.gather(row, np.arange(len(row) + 1))
        which = np.repeat(np.arange(len(row)), np.diff(ends))
        at = np.flatnonzero(self._skipped(own[which], merges))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(merges[at]))))
        edge = np.searchsorted(at, ends)
        return total[edge[1:]] - total[edge[:-1]]

    def _skipped(self, own: np.ndarray, merges: np.ndarray) -> np.ndarray:
        return mix(own ^ merges) >> np.uint64(1) < self.dropout

    def _merge_hash(self, place: np.ndarray, result: np.ndarray) -> np.ndarray:
        return mix(place.astype(np.uint64) * np.uint64(self.size) + result.astype(np.uint64))

    @staticmethod
    def _run_hash(symbols: np.ndarray) -> np.uint64:
        total = np.uint64(0)
        for s in mix(symbols.astype(np.uint64) + np.uint64(1)):
            total = np.uint64((int(total) * _BASE + int(s)) & 0xFFFFFFFFFFFFFFFF)
        return total

    def possible_merges(self, values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of (place, result) for every run of symbols that is a piece, and how many each word has."""
        symbols, word = self._symbols(values)
        place = _place(word)
        left = np.bincount(word, minlength=len(values))[word] - place
        one = mix(symbols.astype(np.uint64) + np.uint64(1))
        at, total = np.arange(len(word)), one
        found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for size in range(2, self.longest + 1):
            fits = left[at] >= size
            at = at[fits]
            total = total[fits] * np.uint64(_BASE) + one[at + size - 1]
            hit, run = self.run.find(total)
            found.append(self._merge_hash(place[at[hit]], self.run_id[run]))
            owner.append(word[at[hit]])
        owner = np.concatenate(owner)
        return np.concatenate(found)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(values))

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts that the ids stand for."""
        length = self.raw_size[ids]
        at, _ = spread(self.raw_at[ids], length)
        ends = np.concatenate(([0], np.cumsum(length)))[first]
        texts = pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(ends.astype(np.int32)),
                                            pa.py_buffer(self.raw[at]))
        return pc.utf8_slice_codeunits(texts, 1)

    def encode_pieces(self, values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words without skipping a merge."""
        return self._segment(values, None)

    def _segment(self, values: list[bytes], keys: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, each with the skips that its key draws; none without keys."""
        if not values:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        symbols, word = self._symbols(values)
        counts = np.bincount(word, minlength=len(values))
        long = counts > LONG_PIECE
        out, owner = self._merge_all(symbols[~long[word]], word[~long[word]], keys)
        rest = [(i, self._merge_one(symbols[word == i], None if keys is None else keys[i])) for i in np.flatnonzero(long)]
        out = np.concatenate([out, *(ids for _, ids in rest)])
        owner = np.concatenate([owner, *(np.full(len(ids), i) for i, ids in rest)])
        order = np.argsort(owner, kind="stable")
        return out[order].astype(np.uint32), np.bincount(owner, minlength=len(values))

    def _symbols(self, values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The characters of all words as ids, those outside the vocabulary as their bytes."""
        data = b"".join(values)
        raw = np.frombuffer(data, np.uint8)
        at = np.flatnonzero((raw & 0xC0) != 0x80)
        ids = self.char[np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)]
        size = np.where(ids < 0, np.diff(np.append(at, len(raw))), 1)
        byte, char = spread(at, size)
        word = np.repeat(np.arange(len(values)), [len(v) for v in values])
        return np.where(ids[char] < 0, self.byte[raw[byte]], ids[char]).astype(np.int64), word[byte]

    def _candidates(self, left: np.ndarray, right: np.ndarray, place: np.ndarray,
                    keys: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The result of merging pairs of symbols and its rank; no rank if there is none or it is skipped."""
        result, rank = np.zeros(len(left), np.int64), np.full(len(left), _NONE)
        at, pair = self._pairs.find(left.astype(np.int64) * self.size + right)
        merged = self.merged[pair]
        if keys is not None:
            kept = ~self._skipped(keys[at], self._merge_hash(place[at], merged))
            at, merged = at[kept], merged[kept]
        result[at], rank[at] = merged, self.rank[merged]
        return result, rank

    def _merge_all(self, symbols: np.ndarray, word: np.ndarray,
                   keys: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Carry out the best merge of every word until no word has any."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        place = _place(word).astype(np.int32)
        symbols, word = symbols.astype(np.int32), word.astype(np.int32)
        # The rank stands above the lowest 32 bits, which take the position when the best merges are looked for.
        result, rank = np.zeros(len(word), np.int32), np.full(len(word), _NONE)

        def look(at):
            result[at], found = self._candidates(symbols[at], symbols[at + 1], place[at],
                                                 None if keys is None else keys[word[at]])
            rank[at] = np.where(found < _NONE, found << 32, _NONE)

        look(np.flatnonzero(word[1:] == word[:-1]))
        while len(word):
            begin = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank + np.arange(len(rank)), begin)
            idle = np.repeat(best >= _NONE, np.diff(np.append(begin, len(word))))
            at = best[best < _NONE] & 0xFFFFFFFF
            symbols[at] = result[at]
            keep = ~idle
            done.append((symbols[idle], word[idle]))
            keep[at + 1] = False
            moved = (np.cumsum(keep) - 1)[at]
            symbols, word, place, result, rank = (x[keep] for x in (symbols, word, place, result, rank))
            rank[moved] = _NONE
            after = moved[moved + 1 < len(word)]
            before = moved[moved > 0] - 1
            near = np.concatenate((after[word[after] == word[after + 1]], before[word[before] == word[before + 1]]))
            look(near)
        return tuple(map(np.concatenate, zip(*done))) if done else (symbols, word)

    def _merge_one(self, symbols: np.ndarray, key: np.uint64 | None) -> np.ndarray:
        """The same for one long word, with a heap as its agenda."""
        n = len(symbols)
        symbols, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        first = self._candidates(np.array(symbols[:-1]), np.array(symbols[1:]), np.arange(n - 1),
                                 None if key is None else np.full(n - 1, key))
        agenda = [(r, i, symbols[i], symbols[i + 1], m)
                  for i, (m, r) in enumerate(zip(*(x.tolist() for x in first))) if r < _NONE]
        heapq.heapify(agenda)

        def look(i):
            if i >= 0 and after[i] < n:
                left, right = symbols[i], symbols[after[i]]
                m, r = self._candidates(*(np.array([x]) for x in (left, right, i)),
                                        None if key is None else np.array([key]))
                if r[0] < _NONE:
                    heapq.heappush(agenda, (int(r[0]), i, left, right, int(m[0])))

        while agenda:
            _, i, left, right, m = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = m, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            look(before[i])
            look(i)
        return np.array([s for s in symbols if s >= 0], np.int64)


@lru_cache(maxsize=2)
def merge_model(path: str, dropout: float = DROPOUT, seed: int = SEED) -> MergeModel:
    """The model of a worker process, which later tasks find with its memory filled."""
    return MergeModel(path, dropout, seed)


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = (),
                     model: str | None = None, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """One row per document: id, the columns named in ``carry``, and piece_ids.

    Null and empty texts have no pieces.  The segmentation depends on the seed, the
    id and the text, so repeated rows are encoded alike.  Columns that are not
    carried are not read; a carried column named piece_ids is refused.
    """
    if "piece_ids" in carry:
        raise ValueError("piece_ids is the name of the result")
    path = model or tokenizer_file("piece_bpe_32k.model")
    rows = docs.select(F.col(id_col), *carry, F.col(text_col).alias("_text"), F.xxhash64(id_col).alias("_key"))

    def encode(batches):
        pieces = merge_model(path, dropout, seed)
        for batch in batches:
            for a, b in text_slices(batch, "_text", 1 << 20):
                rows = batch.slice(a, b - a)
                ids, first = pieces.encode(rows.column("_text"), rows.column("_key").to_numpy().astype(np.uint64))
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.astype(np.int32)))
                yield rows.drop_columns(["_text", "_key"]).append_column("piece_ids", lists)

    return rows.mapInArrow(encode, rows.drop("_text", "_key").withColumn(
        "piece_ids", F.expr("cast(array() as array<int>)")).schema)


def decode_documents(encoded: DataFrame, text_col: str = "text", model: str | None = None) -> DataFrame:
    """Turn piece_ids back into texts, in a column named ``text_col``; the other columns stay.

    No pieces, or null, give an empty text.
    """
    path = model or tokenizer_file("piece_bpe_32k.model")

    def decode(batches):
        pieces = merge_model(path)
        for batch in batches:
            for a in range(0, batch.num_rows, 512):
                rows = batch.slice(a, 512)
                lists = rows.column("piece_ids")
                first = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())))
                texts = pieces.decode(lists.flatten().to_numpy(), first)
                yield rows.drop_columns("piece_ids").append_column(text_col, texts)

    return encoded.mapInArrow(decode, encoded.drop("piece_ids").withColumn(text_col, F.lit("")).schema)
