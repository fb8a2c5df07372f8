"""Cleaning, validation and upsert on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from casavista.operators import cleaning
from casavista.operators.quality import PRICE_REASON, validate_listings
from casavista.operators.upsert import upsert_listings
from casavista.schemas import LISTINGS

D = dt.date


def test_unpivot_keeps_only_plain_numbers(spark):
    wide = spark.createDataFrame(
        [(1, 1, "A", "city", "FL", D(2024, 1, 1), "100.5", "", "abc", "NaN", None)],
        "region_id long, size_rank int, region_name string, region_type string, state_name string, "
        "snapshot_date date, m_2000_01_31 string, m_2000_02_29 string, m_2000_03_31 string, "
        "m_2000_04_30 string, m_2000_05_31 string")
    rows = cleaning.unpivot_wide_index(wide).collect()
    assert [(r.date, r.price) for r in rows] == [(D(2000, 1, 31), 100.5)]


def test_unpivot_rejects_bad_header(spark):
    wide = spark.createDataFrame([(1, "x")], "region_id long, m_2000_02_30 string")
    with pytest.raises(ValueError):
        cleaning.unpivot_wide_index(wide)
    wide = spark.createDataFrame([(1, "x")], "region_id long, price_jan string")
    with pytest.raises(ValueError):
        cleaning.unpivot_wide_index(wide)


def test_listing_id_hashes(spark):
    df = spark.createDataFrame([(394913, D(2000, 1, 31), "Florida", D(2020, 1, 31))],
                               "rid long, d date, name string, pe date")
    from casavista.functions.columns import listing_id_hash
    r = df.select(listing_id_hash("zillow", "rid", "d").alias("a"),
                  listing_id_hash("redfin", "name", "pe").alias("b")).first()
    assert r.a == "4718e76a2b571af0"
    assert r.b == "abf718f598435d66"


def test_latest_snapshot_and_empty(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1)), (2, D(2024, 2, 1)), (3, D(2024, 2, 1))],
                               "k int, snapshot_date date")
    assert sorted(r.k for r in cleaning.latest_snapshot(df).collect()) == [2, 3]
    assert cleaning.latest_snapshot(df.where("k > 5")).count() == 0


TRACKER_SCHEMA = ("row_seq long, snapshot_date date, period_end string, region string, "
                  "state_code string, property_type string, median_sale_price string")


def test_tracker_keeps_first_row_per_id_and_parses(spark):
    snap = D(2024, 3, 1)
    rows = [
        (5, snap, "2024-01-31", "Area, FL", "FL", "Townhouse", "250000"),
        (3, snap, "2024-01-31", "Area, FL", "FL", "Condo/Co-op", "123400.0"),
        (7, snap, "2024-02-30", "Area, FL", "FL", "Condo/Co-op", "1"),
        (8, snap, "2024-02-29", "Area, FL", None, None, "NaN"),
        (1, D(2024, 2, 1), "2024-01-31", "Old, FL", "FL", "Townhouse", "5"),
    ]
    out = cleaning.clean_market_tracker(spark.createDataFrame(rows, TRACKER_SCHEMA))
    got = {r.date: r for r in out.collect()}
    assert set(got) == {D(2024, 1, 31), D(2024, 2, 29)}
    jan = got[D(2024, 1, 31)]
    assert (jan.row_seq, jan.property_type, jan.price, jan.city) == (3, "condo", 123400.0, "Area, FL")
    feb = got[D(2024, 2, 29)]
    assert feb.price is None and feb.region is None and feb.property_type is None


def test_normalize_property_type(spark):
    rows = [(i, D(2024, 1, 1), "2024-01-31", "A", "FL", pt, "1")
            for i, pt in enumerate(["Condo/Co-op", "Townhouse", "All Residential", None, "Townhouse "])]
    out = {r.raw_value: r for r in cleaning.normalize_property_type(
        spark.createDataFrame(rows, TRACKER_SCHEMA)).collect()}
    assert (out["Condo/Co-op"].normalized, out["Condo/Co-op"].accepted) == ("condo", True)
    assert out["Townhouse"].accepted and not out["Townhouse "].accepted
    assert not out["All Residential"].accepted
    assert out[None].accepted and out[None].normalized is None


BATCH_SCHEMA = ("listing_id string, date date, region string, city string, property_type string, "
                "price double, tax double, sale_type string, ownership string, bedrooms int, "
                "bathrooms double, sqft int, source string, seq long")


def _row(i, **kw):
    base = dict(listing_id=f"id{i}", date=D(2020, 1, 31), region="FL", city="c",
                property_type="condo", price=100.0, tax=None, sale_type="sale",
                ownership="unknown", bedrooms=None, bathrooms=None, sqft=None,
                source="tracker", seq=i)
    base.update(kw)
    return tuple(base.values())


def test_validation_rules(spark):
    rows = [
        _row(1, price=-1.0), _row(2, price=0.0), _row(3, price=100000000.0),
        _row(4, price=100000000.01), _row(5, price=None),
        _row(6, sqft=99), _row(7, sqft=100), _row(8, sqft=50000), _row(9, sqft=50001),
        _row(10, bedrooms=2), _row(11, tax=100000000.0),
        _row(12, region=None), _row(13, city="x" * 101),
        _row(14, property_type="all residential"), _row(15, property_type=None),
        _row(16, price=1.005),
    ]
    out = {r.listing_id: r for r in validate_listings(spark.createDataFrame(rows, BATCH_SCHEMA)).collect()}
    assert not out["id1"].accepted and out["id1"].reasons == [PRICE_REASON]
    assert out["id2"].accepted and out["id3"].accepted
    assert not out["id4"].accepted and not out["id5"].accepted
    assert [out[f"id{i}"].sqft for i in (6, 7, 8, 9)] == [None, 100, 50000, None]
    assert out["id10"].bedrooms == 2
    assert not out["id11"].accepted and "tax" in out["id11"].reasons[0]
    assert not out["id12"].accepted and not out["id13"].accepted
    assert not out["id14"].accepted and out["id15"].accepted
    assert out["id16"].price == Decimal("1.01")
    assert out["id3"].price == Decimal("100000000.00")


def _target(spark, rows):
    return spark.createDataFrame(rows, LISTINGS)


def test_upsert_first_attributes_last_price(spark):
    ts0 = dt.datetime(2020, 1, 1)
    run = dt.datetime(2024, 1, 1)
    target = _target(spark, [
        ("old", D(2019, 1, 31), "TX", "t", "condo", Decimal("5.00"), Decimal("1.00"), "sale",
         "local", 3, Decimal("2.0"), 900, ts0, ts0),
        ("keep", D(2019, 1, 31), "TX", "t", "condo", Decimal("7.00"), None, "sale",
         "local", None, None, None, ts0, ts0),
    ])
    batch = validate_listings(spark.createDataFrame(
        [_row(1, listing_id="new", city="A", price=10.0), _row(2, listing_id="new", city="B", price=20.0),
         _row(3, listing_id="old", city="Z", price=6.0)], BATCH_SCHEMA)).where("accepted")
    out = {r.listing_id: r for r in upsert_listings(target, batch, run).collect()}
    assert (out["new"].city, out["new"].price, out["new"].created_at) == ("A", Decimal("20.00"), run)
    old = out["old"]
    assert (old.city, old.price, old.tax, old.created_at, old.updated_at) == \
        ("t", Decimal("6.00"), Decimal("1.00"), ts0, run)
    assert out["keep"].updated_at == ts0 and out["keep"]["__action"] == "keep"
    again = {r.listing_id: r for r in upsert_listings(
        upsert_listings(target, batch, run).drop("__action"), batch, run).collect()}
    for k in out:
        assert tuple(again[k])[:-1] == tuple(out[k])[:-1]


def test_combine_sources_orders_index_first(spark):
    idx = spark.createDataFrame([_row(1)[:12] + (99,)], BATCH_SCHEMA.rsplit(", source", 1)[0]
                                + ", region_id long")
    trk = spark.createDataFrame([_row(2)[:12] + (0,)], BATCH_SCHEMA.rsplit(", source", 1)[0]
                                + ", row_seq long")
    rows = cleaning.combine_sources(idx, trk).orderBy("seq").collect()
    assert [r.source for r in rows] == ["index", "tracker"]
    assert rows[1].seq == 0
