"""Vectors of Arrow list columns as matrices of integers.

Components are scaled and rounded down, so that products, sums and distances are
exact and do not depend on the order in which tasks add them up.  They stay exact
while they fit into 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from casavista.llm.words import spread

SCALE = 256


def integer_rows(vectors: pa.Array, scale: int = SCALE, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold a whole vector, and these vectors as integers ``floor(scale * x)``.

    A vector that is null, or has a null, infinite or NaN component, is left out; so is
    one of another length if ``width`` is given.  Otherwise shorter vectors end in zeros.
    """
    length = vectors.value_lengths().fill_null(-1).to_numpy()
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    held = np.maximum(length, 0)
    place, row = spread(np.zeros(len(length), np.int64), held)
    whole = length >= 0 if width is None else length == width
    whole[row[~np.isfinite(values)]] = False
    kept = np.flatnonzero(whole)
    matrix = np.zeros((len(kept), width if width is not None else int(length[kept].max(initial=0))), np.int64)
    inside = whole[row]
    matrix[(np.cumsum(whole) - 1)[row[inside]], place[inside]] = np.floor(scale * values[inside])
    return kept, matrix
