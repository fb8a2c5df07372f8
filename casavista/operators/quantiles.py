"""Grouped medians that stay distributed when one group is huge.

``F.median`` keeps every distinct value of a group in one hash map on one
task.  With one region holding a third of all rows that map grows with the
data.  ``grouped_median`` instead finds each group's middle ranks in three
bounded steps:

1. A mergeable quantile sketch (``percentile_approx``, rank error at most
   ``n / accuracy``) gives a narrow value band ``[lo, hi]`` that must hold
   the middle ranks.
2. The bounds (one row per group) are checkpointed to the shared
   checkpoint folder and, when their row count is within the broadcast
   bound, broadcast to the scan of the rows; beyond it they take a shuffle
   join.  Every row is counted into (group, below-band | band value |
   above-band) cells: map-side partial aggregation collapses the
   below/above rows, so only band values travel.  With broadcast bounds
   the rows themselves are never shuffled.
3. A window over each group's band cells turns counts into ranks and picks
   the values at ranks ``floor((n+1)/2)`` and ``floor(n/2)+1``.

The band holds about ``6 / accuracy`` of a group's rows, so the per-group
window work is bounded by a fraction of the group, not the whole of it.
Should a band ever miss a middle rank (the sketch's error bound rules it
out) the job fails rather than return a wrong value.
The result is the exact, interpolated median, equal to ``PERCENTILE_CONT(0.5)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from casavista.operators.joins import BROADCAST_MAX_ROWS
from casavista.session import work_root

SKETCH_ACCURACY = 10000
# Half-width of the band in rank fraction: three times the sketch's error.
_BAND = 3.0 / SKETCH_ACCURACY


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
              broadcast_right: bool = False) -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other."""
    if not keys:
        return _constant_join(left, right, how)
    renamed = {k: f"__r_{k}" for k in keys}
    r = right.select(*[F.col(c).alias(renamed.get(c, c)) for c in right.columns])
    if broadcast_right:
        r = F.broadcast(r)
    cond = None
    for k, nk in renamed.items():
        c = left[k].eqNullSafe(r[nk])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*renamed.values())


def _constant_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Attach a frame of at most one row to every row through a constant equi-join key."""
    return (left.withColumn("__one", F.lit(1))
            .join(F.broadcast(right.withColumn("__one", F.lit(1))), "__one", how)
            .drop("__one"))


def materialized(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` computed once and written to the shared checkpoint folder, and its row count.

    The count is observed while the rows are written, so it costs no
    extra job.  Later reads use the written copy, which survives the loss
    of any executor.
    """
    work_root(df.sparkSession)
    obs = Observation("rows")
    written = df.observe(obs, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    return written, int(obs.get["rows"])


def grouped_median(df: DataFrame, keys: Sequence[str], value: str | Column,
                   out: str = "median_price",
                   aggs: Sequence[Column] = ()) -> DataFrame:
    """Exact interpolated median of ``value`` (as double) per group of ``keys``.

    Every group of ``df`` gets a row; NULL values are ignored by the median,
    which is NULL for a group without values.  ``aggs`` are extra aggregate
    columns computed over all of the group's rows in the same first pass.
    Returns ``keys + aggs + [out]``.

    The first aggregation runs once; the band step and the final result
    both read its checkpointed output.
    """
    keys = list(keys)
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    base = df.withColumn("__v", F.when(~F.isnan(v), v))

    qs = F.percentile_approx("__v", [0.5 - _BAND, 0.5 + _BAND], SKETCH_ACCURACY)
    bounds = (base.groupBy(*keys)
              .agg(*aggs, qs.alias("__q"))
              .select("*", F.col("__q")[0].alias("__lo"), F.col("__q")[1].alias("__hi"))
              .drop("__q"))
    bounds, groups = materialized(bounds)
    small = groups <= BROADCAST_MAX_ROWS
    extras = [c for c in bounds.columns if c not in keys and not c.startswith("__")]

    valued = base.where(F.col("__v").isNotNull()).select(*keys, "__v")
    banded = bounds.where(F.col("__lo").isNotNull()).select(*keys, "__lo", "__hi")
    cells = (_key_join(valued, banded, keys, broadcast_right=small)
             .select(*keys,
                     F.when(F.col("__v") < F.col("__lo"), 0)
                     .when(F.col("__v") <= F.col("__hi"), 1)
                     .otherwise(2).alias("__tag"),
                     F.when(F.col("__v").between(F.col("__lo"), F.col("__hi")), F.col("__v"))
                     .alias("__bv"))
             .groupBy(*keys, "__tag", "__bv")
             .agg(F.count("*").alias("__c")))

    w = (Window.partitionBy(*keys).orderBy("__tag", "__bv")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy(*keys)
    n = F.sum("__c").over(w_all)
    ranked = cells.select(*keys, "__tag", "__bv", "__c",
                          F.sum("__c").over(w).alias("__cum"),
                          F.floor((n + 1) / 2).alias("__k1"), (F.floor(n / 2) + 1).alias("__k2"))
    ranked = ranked.withColumn("__first", F.col("__cum") - F.col("__c") + 1)

    def at_rank(k: str) -> Column:
        hit = (F.col("__tag") == 1) & (F.col("__first") <= F.col(k)) & (F.col(k) <= F.col("__cum"))
        return F.max(F.when(hit, F.col("__bv")))

    picked = ranked.groupBy(*keys).agg(at_rank("__k1").alias("__m1"), at_rank("__k2").alias("__m2"))
    # The extra aggregates come back from the bounds, one row per group, so
    # they never travel with the band cells; groups without values keep a
    # NULL median.
    joined = _key_join(bounds, picked, keys, how="left", broadcast_right=small)
    # The band holds both middle ranks by the sketch's error bound; should
    # that ever fail, the job stops instead of returning a wrong median.
    ok = F.col("__m1").isNotNull() & F.col("__m2").isNotNull()
    median = (F.when(F.col("__lo").isNull(), F.lit(None).cast("double"))
              .when(ok, (F.col("__m1") + F.col("__m2")) / 2)
              .otherwise(F.raise_error(F.lit("median band missed a middle rank")).cast("double")))
    return joined.select(*keys, *extras, median.alias(out))


def grouped_approx_median(df: DataFrame, keys: Sequence[str], value: str | Column,
                          out: str = "median_price", aggs: Sequence[Column] = (),
                          accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """The price of the group whose rank is within ``n / accuracy`` of the middle.

    One aggregation pass with map-side partial sketches: the cheapest plan for
    very large tables when a value near the middle rank suffices.  The result is
    always a value of the group; of an even number of values it is the lower
    middle one, give or take the sketch's rank error.
    """
    keys = list(keys)
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    return (df.withColumn("__v", F.when(~F.isnan(v), v)).groupBy(*keys)
            .agg(*aggs, F.percentile_approx("__v", 0.5, accuracy).alias(out)))
