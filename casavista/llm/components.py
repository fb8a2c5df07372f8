"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casavista.session import work_root


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest node near it.

    With ``larger`` every node hands over its larger neighbours, else its
    smaller ones and itself.  Neither changes which nodes are connected.
    """
    ways = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("near")))).alias("w")).select("w.*") \
        if larger else links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = ways.groupBy("node").agg(F.min("near").alias("low")) \
        .withColumn("low", F.least("low", "node"))
    joined = ways.join(least, "node")
    if larger:
        moved = joined.where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.explode(F.array(
            F.struct(F.col("near").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("node").alias("a"), F.col("low").alias("b")))).alias("m")).select("m.*")
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked node: node, component (the smallest node it can reach).

    Large and small star steps alternate until nothing moves, which takes a
    number of steps that grows with the logarithm of the number of nodes.  Each
    step is checkpointed by itself: a step reads its links several times, so two steps in
    one plan would plan the first anew for each time.  Links to oneself and repeated links change nothing;
    nodes without links are not in the result; links with a null end are ignored.
    A result of this function, given as links from node to component, takes one step only.
    """
    work_root(links.sparkSession)
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()

    def state(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    before, now = None, state(links)
    while now != before:
        links = _stars(_stars(links, larger=True).checkpoint(), larger=False).checkpoint()
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
