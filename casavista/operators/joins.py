"""Joins with a dimension side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension side, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 100_000


def fits_broadcast(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``side`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the side turns out to be large.
    """
    return side.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dimension: DataFrame, on: Column, how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``fact`` to ``dimension``, broadcasting the dimension only when it is small.

    A dimension within ``max_rows`` rows is broadcast, so the fact side is
    never shuffled; a larger one goes through an ordinary shuffle join that
    adaptive execution may still re-plan at run time.
    """
    if fits_broadcast(dimension, max_rows):
        dimension = F.broadcast(dimension)
    return fact.join(dimension, on, how)
