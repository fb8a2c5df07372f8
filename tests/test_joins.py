"""Dimension joins broadcast only a side whose row count was checked."""

from __future__ import annotations

from pyspark.sql import functions as F

from casavista.operators.joins import fits_broadcast, join_dimension


def test_fits_broadcast_bounds_the_count(spark):
    dim = spark.range(10)
    assert fits_broadcast(dim, 10)
    assert not fits_broadcast(dim, 9)
    assert fits_broadcast(spark.range(0), 0)


def test_join_dimension_same_rows_either_way(spark):
    # Repeated fact keys, a key with no dimension row and a NULL key.
    fact = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], "k int, v string")
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux")], "dk int, name string")
    on = F.col("k") == F.col("dk")
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda t: (t[1], str(t[3])))

    want = rows(fact.join(dim, on, "left"))
    small = join_dimension(fact, dim, on, "left", max_rows=10)
    large = join_dimension(fact, dim, on, "left", max_rows=2)
    assert rows(small) == want and len(want) == 6
    assert rows(large) == want
    assert "BroadcastHashJoin" in small._jdf.queryExecution().sparkPlan().toString()


def test_dimension_over_the_bound_is_not_broadcast(spark):
    fact = spark.range(50).withColumnRenamed("id", "k")
    dim = spark.range(20).select(F.col("id").alias("dk"), (F.col("id") * 2).alias("w"))
    on = F.col("k") == F.col("dk")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # With size-based broadcasts off, only the checked hint can broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        over = join_dimension(fact, dim, on, max_rows=19)
        within = join_dimension(fact, dim, on, max_rows=20)
        assert "BroadcastHashJoin" not in over._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in within._jdf.queryExecution().sparkPlan().toString()
        assert sorted(over.collect()) == sorted(within.collect())
        assert over.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
