"""Upserts of small batches leave the target's rows where they are; versions stay whole."""

from __future__ import annotations

import datetime as dt

from casavista.operators.upsert import upsert_listings
from casavista.plans import loading
from casavista.schemas import LISTINGS
from casavista.sources.tables import LISTINGS_TABLE, read_table
from casavista.sources.versioned import VersionedTable

RUN = dt.datetime(2026, 3, 1)


def _merge(spark, tables: str, **options):
    target = read_table(spark, tables, LISTINGS_TABLE).select(*LISTINGS.fieldNames())
    batch = loading.validate_listings(spark, tables).where("accepted").withColumn("seq", loading.F.xxhash64("listing_id"))
    return upsert_listings(target, batch, RUN, **options)


def test_broadcast_and_joined_merges_are_equal(spark, sf0001):
    small, large = (_merge(spark, sf0001, max_keys=keys) for keys in (10**6, 0))
    assert small.schema.names == large.schema.names
    assert small.exceptAll(large).isEmpty() and large.exceptAll(small).isEmpty()
    assert {r["__action"] for r in small.select("__action").distinct().collect()} == {"insert", "update", "keep"}


def test_a_small_batch_shuffles_nothing(spark, sf0001):
    plan = _merge(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_audit_counts_the_load_without_publishing(spark, sf0001, scratch):
    load = loading.run_listings_load(spark, sf0001, warehouse=f"{scratch}/warehouse")
    audit = loading.load_audit(spark, sf0001).collect()
    assert audit == load.audit.orderBy("source").collect()
    total = {r.source: r for r in audit}["total"]
    assert total.received == total.removed + total.failed + total.loaded > 0
    assert load.inserted + load.updated <= total.loaded


def test_writers_that_meet_do_not_mix(spark, scratch):
    table, other = VersionedTable(spark, f"{scratch}/t"), VersionedTable(spark, f"{scratch}/t")
    table.commit(spark.range(3))
    other.current_version = lambda: None
    other.commit(spark.range(5))
    assert table.current_version() == 1 and table.read().count() == 5
    assert table.superseded() == []
    table.commit(spark.range(7))
    assert table.read().count() == 7
    assert sorted(spark.read.parquet(folder).count() for folder in table.superseded()) == [3, 5]
