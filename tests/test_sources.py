"""Text-file readers and the SQL catalog."""

from __future__ import annotations

import os

from casavista.operators.cleaning import unpivot_wide_index
from casavista.plans import catalog, reports
from casavista.sources.files import read_market_tracker_tsv, read_wide_index_csv


def test_wide_csv_round_trip(spark, scratch):
    path = os.path.join(scratch, "wide.csv")
    with open(path, "w") as fh:
        # A tiny landed file made up for the test.
        fh.write("RegionID,SizeRank,RegionName,RegionType,StateName,2000-01-31,2000-02-29\n")
        fh.write("7,1,Town,city,FL,100.5,abc\n")
    wide = read_wide_index_csv(spark, path, snapshot_date="2024-01-01")
    assert wide.columns[:5] == ["region_id", "size_rank", "region_name", "region_type", "state_name"]
    rows = unpivot_wide_index(wide).collect()
    assert [(r.region_id, r.price) for r in rows] == [(7, 100.5)]


def test_tracker_tsv_filter(spark, scratch):
    path = os.path.join(scratch, "tracker.tsv")
    with open(path, "w") as fh:
        fh.write("period_end\tregion\tstate_code\tmedian_sale_price\n")
        fh.write("2024-01-31\tA, FL\tFL\t100\n2024-01-31\tB, TX\tTX\t200\n2024-01-31\tC\tfl\t300\n")
    assert [r.region for r in read_market_tracker_tsv(spark, path, "FL").collect()] == ["A, FL"]
    assert read_market_tracker_tsv(spark, path).count() == 3


def test_catalog_views_equal_their_reports(spark, sf0001):
    listed = {r.name: r for r in catalog.sql_catalog(spark, sf0001).collect()}
    assert {n for n, r in listed.items() if r.kind == "table"} == {
        "listings", "macro_indicators", "households", "forecasts"}
    assert listed["forecasts"].row_count == 0
    for name in catalog.REPORT_VIEWS:
        report = getattr(reports, name)(spark, sf0001)
        assert spark.table(name).exceptAll(report).isEmpty() and listed[name].row_count == report.count()
        assert listed[name].column_names == report.columns


def test_catalog_binds_values_as_parameters(spark, sf0001):
    catalog.register_catalog(spark, sf0001)
    query = "SELECT count(*) AS n FROM listings WHERE region = :r"
    assert spark.sql(query, args={"r": "TX"}).first().n > 0
    assert spark.sql(query, args={"r": "TX' OR '1'='1"}).first().n == 0
