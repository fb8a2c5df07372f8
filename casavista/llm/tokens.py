"""Encoding Arrow text columns with a byte-level BPE tokenizer.

The tokenizer never joins a word to the word before the space in front of it, so
a text can be cut there and each distinct piece encoded once.  Corpora repeat
their words, which makes this several times faster than encoding whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casavista.llm.words import spread, text_bytes

CACHED_PIECES = 1_200_000
CACHED_BYTES = 256 << 20
#: What the memory of one piece takes beside its text and ids.
PIECE_BYTES = 160
JOINED_PIECES = 512

#: First bytes of characters that cannot be white space.
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xF5] = True
_VISIBLE[0xE1:0xE4] = False


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Texts cut before each space that a visible character follows, and the pieces of each text."""
    data, offsets = text_bytes(texts)
    return cut(data, offsets, (data[:-1] == 0x20) & _VISIBLE[data[1:]])


def cut(data: np.ndarray, offsets: np.ndarray, before: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Texts cut where they begin and where ``before`` is true, and the first piece of each text."""
    edge = np.zeros(len(data) + 1, bool)
    edge[:len(before)] = before
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    values = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1,
                                   [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
    return values.dictionary_encode(), np.searchsorted(edges, offsets)


class PieceCache:
    """Ids of distinct pieces, remembered up to a bounded number of pieces and of bytes."""

    def __init__(self, limit: int = CACHED_BYTES):
        self._limit = limit
        self._forget()

    def encode_pieces(self, values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each piece has."""
        raise NotImplementedError

    def _forget(self) -> None:
        self._row: dict[bytes, int] = {}
        self._ids, self._start = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self._text_bytes = 0

    def rows(self, values: list[bytes]) -> np.ndarray:
        """Where the ids of each distinct piece are kept."""
        used = self._text_bytes + self._ids.nbytes + PIECE_BYTES * len(self._row)
        if len(self._row) > CACHED_PIECES or used > self._limit:
            self._forget()
        new = [v for v in values if v not in self._row]
        if new:
            ids, lengths = self.encode_pieces(new)
            self._row.update(zip(new, range(len(self._row), len(self._row) + len(new))))
            self._start = np.concatenate((self._start, self._start[-1] + np.cumsum(lengths)))
            self._ids = np.concatenate((self._ids, ids))
            self._text_bytes += sum(map(len, new))
        return np.fromiter(map(self._row.__getitem__, values), np.int64, len(values))

    def gather(self, row: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a sequence of pieces, and where each text begins."""
        length = np.diff(self._start)[row]
        at, _ = spread(self._start[row], length)
        return self._ids[at], np.concatenate(([0], np.cumsum(length)))[first]


class PieceEncoder(PieceCache):
    """A tokenizer of the ``tokenizers`` library.

    As in the library, the name of an added token in a text, such as an end marker, gives
    that token.  White space before it is then cut in another way, so the library encodes such texts whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        # Every character of a byte-level token stands for one byte.
        vocabulary = self._tokenizer.get_vocab()
        self._id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._id_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode_pieces(self, values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode many pieces as one text, and tell them apart again by the bytes that each id stands for.

        Only pieces that begin like a cut, with a space and a visible character, can follow another.
        """
        joins = np.array([len(v) > 1 and v[0] == 0x20 and bool(_VISIBLE[v[1]]) for v in values])
        begin = np.flatnonzero(~joins | (np.arange(len(values)) % JOINED_PIECES == 0)).tolist()
        texts = [b"".join(values[i:j]).decode() for i, j in zip(begin, begin[1:] + [len(values)])]
        made = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in made])
        ends = np.cumsum([len(v) for v in values])
        last = np.searchsorted(np.cumsum(self._id_bytes[ids]), ends, side="right")
        return ids, np.diff(last, prepend=0)

    def _marked(self, texts: pa.Array) -> np.ndarray:
        """The texts that name an added token."""
        found = np.zeros(len(texts), bool)
        for name in self._added:
            found |= pc.match_substring(texts, name).fill_null(False).to_numpy(zero_copy_only=False)
        return np.flatnonzero(found)

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        parts, first = pieces(texts)
        if not len(parts):
            return np.zeros(len(texts), np.int64)
        row = self.rows(parts.dictionary.to_pylist())[parts.indices.to_numpy()]
        total = np.concatenate(([0], np.cumsum(np.diff(self._start)[row])))[first]
        length = np.diff(total)
        for i in self._marked(texts).tolist():
            length[i] = len(self._encode_whole(texts[i].as_py()))
        return length

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins."""
        parts, first = pieces(texts)
        if not len(parts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        row = self.rows(parts.dictionary.to_pylist())[parts.indices.to_numpy()]
        ids, first = self.gather(row, first)
        marked = self._marked(texts).tolist()
        if not marked:
            return ids, first
        runs = np.split(ids, first[1:-1])
        for i in marked:
            runs[i] = self._encode_whole(texts[i].as_py())
        return np.concatenate(runs), np.concatenate(([0], np.cumsum([len(run) for run in runs])))


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a worker process, which later tasks find with its memory filled."""
    return PieceEncoder(path)
