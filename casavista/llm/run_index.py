"""A run-length index of byte strings: which parts of other strings does it hold?

The strings are sorted by all their suffixes.  The bytes before these suffixes, in that
order, are the Burrows-Wheeler transform.  Strings that repeat each other give long runs of
equal bytes there, so only the runs are kept, with the place in the text that the two ends
of each run stand for.

Other strings are streamed against the index from their last byte to their first.  The
search stays at one row of the transform.  If the byte there is the next one, the match grows.
Otherwise it moves to the nearer end of the runs above and below that have the byte, and
as much of the match stays as the two places share.  This gives the matching
statistics: for every byte, the length of the longest match that begins there.

Strings belong to groups and match only strings of their own group.  All strings are streamed
side by side.
"""

from __future__ import annotations

import numpy as np

from casavista.llm.words import spread

_BYTE = 256


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct ones."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    out = np.empty(len(keys), np.int32)
    out[order] = np.cumsum(new) - 1
    return out


class RunIndex:
    """The index of strings ``data[start : start + length]``, each with the number of its group."""

    def __init__(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray):
        at, which = spread(start, length + 1)
        end = np.cumsum(length + 1) - 1
        at[end] = 0
        symbol = group[which] * (_BYTE + 1) + data[at] + 1
        # A string ends with the smallest symbol of its group.
        symbol[end] = group * (_BYTE + 1)
        size = len(symbol)
        # Ends are told apart, so that no two suffixes are equal and every row stands for one place.
        ordered = symbol * len(length)
        ordered[end] += np.arange(len(length))
        self._levels = [_ranks(ordered)]
        step, longest = 1, int(length.max()) + 1
        while step < longest:
            rank = self._levels[-1]
            after = np.full(size, -1)
            after[:-step] = rank[step:]
            self._levels.append(_ranks(rank.astype(np.int64) * (size + 1) + after + 1))
            step *= 2
        suffix = np.argsort(self._levels[-1])
        before = symbol[suffix - 1]

        head = np.flatnonzero(np.diff(before, prepend=-1))
        tail = np.append(head[1:], size) - 1
        order = np.lexsort((head, before[head]))
        head, tail = head[order], tail[order]
        self._size, self._top = size, suffix[0]
        self._symbol, self._head, self._tail = before[head], head, tail
        self._key = self._symbol * size + head
        run = tail - head + 1
        self._leads = np.cumsum(run) - run
        self._head_place, self._tail_place = suffix[head], suffix[tail]

    def _shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes two places of the text have in common, ``most`` at most."""
        total = np.zeros(len(a), np.int64)
        for level in range(len(self._levels) - 1, -1, -1):
            rank = self._levels[level]
            inside = np.maximum(a, b) + total < self._size
            same = np.zeros(len(a), bool)
            same[inside] = rank[(a + total)[inside]] == rank[(b + total)[inside]]
            total += same << level
        return np.minimum(total, most)

    def match_lengths(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The longest match that begins at each byte of the given strings, one string after the other."""
        first = np.cumsum(length) - length
        out = np.zeros(int(length.sum()), np.int64)
        row, matched = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        place = np.full(len(start), self._top)
        for back in range(1, int(length.max(initial=0)) + 1):
            live = np.flatnonzero(length >= back)
            i = length[live] - back
            symbol = group[live] * (_BYTE + 1) + data[start[live] + i] + 1
            near = np.searchsorted(self._key, symbol * self._size + row[live], side="right") - 1
            above = np.maximum(near, 0)
            has_above = (near >= 0) & (self._symbol[above] == symbol)
            below = np.minimum(near + 1, len(self._key) - 1)
            has_below = (near + 1 < len(self._key)) & (self._symbol[below] == symbol)
            stays = has_above & (row[live] <= self._tail[above])

            grown = np.where(stays, matched[live], 0)
            run_row = np.where(stays, row[live] - self._head[above], 0)
            run, new_place = above.copy(), np.where(stays, place[live], 0)
            jumps = np.flatnonzero(~stays & (has_above | has_below))
            j, old = live[jumps], matched[live[jumps]]
            up = np.where(has_above[jumps], self._shared(place[j], self._tail_place[above[jumps]], old), -1)
            down = np.where(has_below[jumps], self._shared(place[j], self._head_place[below[jumps]], old), -1)
            higher = up >= down
            run[jumps] = np.where(higher, above[jumps], below[jumps])
            run_row[jumps] = np.where(higher, self._tail[above[jumps]] - self._head[above[jumps]], 0)
            new_place[jumps] = np.where(higher, self._tail_place[above[jumps]], self._head_place[below[jumps]])
            grown[jumps] = np.maximum(up, down)

            found = has_above | has_below
            row[live] = np.where(found, self._leads[run] + run_row, 0)
            place[live] = np.where(found, new_place - 1, self._top)
            matched[live] = np.where(found, grown + 1, 0)
            out[first[live] + i] = matched[live]
        return out
