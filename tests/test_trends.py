"""Supply, seasons, affordability and the index's landed history."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from casavista.operators import market_trends as ops
from casavista.plans import trends
from casavista.sources.files import land_wide_index, read_wide_index_snapshots
from tests.compare import assert_same_rows, duckdb_over

JOBS = {
    "read_wide_index": (trends.read_wide_index, trends.READ_WIDE_INDEX_SQL),
    "market_supply": (trends.market_supply, trends.MARKET_SUPPLY_SQL),
    "households_by_region": (trends.households_by_region, trends.HOUSEHOLDS_BY_REGION_SQL),
    "seasonally_adjusted_prices": (trends.seasonally_adjusted_prices, trends.SEASONALLY_ADJUSTED_PRICES_SQL),
    "compare_price_feeds": (trends.compare_price_feeds, trends.COMPARE_PRICE_FEEDS_SQL),
    "buy_or_rent": (trends.buy_or_rent, trends.BUY_OR_RENT_SQL),
}
WIDE = "region_id long, size_rank int, region_name string, region_type string, state_name string, snapshot_date date"
OLD, NEW = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    job, sql = JOBS[name]
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql)


TRACKER = "row_seq long, snapshot_date date, period_begin string, region string, state_code string, " \
          "property_type string, homes_sold string, inventory string"


def test_supply_of_odd_and_repeated_lines(spark):
    # Made-up lines: repeated ones, missing texts, numbers that are none, and one too large to store.
    lines = [(2, "2020-01-01", "A", "tx", " Condo ", "999", "1"), (1, "2020-01-01", "A", "TX", "condo", "2", "8"),
             (3, "2020-01-15", "A", "TX", "condo", "3", "2"), (3, "2020-01-15", "A", "TX", "condo", "3", "2"),
             (4, "2020-01-01", "B", "TX", "condo", "5.0", "7"), (5, "2020-01-01", "C", "TX", "condo", "9" * 20, "7"),
             (6, "2020-02-01", "A", None, None, "0", "4"), (None, "2020-03-01", "A", "TX", None, "1", "1"),
             (7, "2020-13-01", "A", "TX", "condo", "1", "1"), (8, None, "A", "TX", "condo", "1", "1"),
             (9, "2020-04-01", "A", "TX", "", "", None)]
    found = ops.market_supply(spark.createDataFrame([(r[0], NEW, *r[1:]) for r in lines], TRACKER))
    assert {tuple(r) for r in found.collect()} == {
        ("TX", dt.date(2020, 1, 1), "condo", 2, 5, 10, 2.0), (None, dt.date(2020, 2, 1), None, 1, 0, 4, None),
        (None, dt.date(2020, 3, 1), None, 0, None, None, None), ("TX", dt.date(2020, 4, 1), "", 0, None, None, None)}


def test_supply_parses_numbers_before_it_moves_lines(spark):
    plan = ops.market_supply(spark.createDataFrame([], TRACKER))._jdf.queryExecution().sparkPlan().toString()
    before = plan[plan.rindex("partial_min_by"):]
    assert "try_cast(homes_sold" in before and "try_cast(inventory" in before


def test_landed_texts_come_back_unchanged(spark, scratch):
    # Names and cells made up to hold everything that CSV files treat in a special way.
    names = ['a,"b"', " outer ", "two\nlines", "two\r\nlines", "Þorp \\", '"', None, ""]
    rows = [(i, None, name, "#x", "TX", NEW, "1.5", cell) for i, (name, cell) in
            enumerate(zip(names, ["NaN", "abc", None, "", " 7 ", "1,5", "x\\", "\\\""]))]
    older = [(1, 2, "a", "city", None, OLD, "3", None)]
    wide = spark.createDataFrame(rows + older, f"{WIDE}, m_2024_12_31 string, m_2025_01_31 string")
    land_wide_index(wide, scratch)
    found = {(r.region_id, r.snapshot_date, r.date): (r.region_name, r.value)
             for r in read_wide_index_snapshots(spark, scratch).collect()}
    want = {(r[0], r[5], month): (r[2] or None, cell or None) for r in rows
            for month, cell in ((dt.date(2024, 12, 31), r[6]), (dt.date(2025, 1, 31), r[7]))}
    assert found == want | {(1, OLD, dt.date(2024, 12, 31)): ("a", "3")}


def test_snapshots_without_rows_or_with_a_wrong_header(spark, tmp_path):
    land_wide_index(spark.createDataFrame([], f"{WIDE}, m_2024_12_31 string"), str(tmp_path / "none"))
    assert read_wide_index_snapshots(spark, str(tmp_path / "none")).isEmpty()
    for header in ("Price", "2024-13-31"):
        folder = tmp_path / header / "snapshot_date=2025-01-01"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(f"{header},RegionID\n1,2\n")
        with pytest.raises(ValueError):
            read_wide_index_snapshots(spark, str(tmp_path / header))


def test_seasonal_factors_do_not_depend_on_the_price_level(spark):
    months = [dt.date(2015 + m // 12, m % 12 + 1, 1) for m in range(48)]
    season = [1 + 0.2 * math.sin(math.pi * m / 6) for m in range(12)]
    rows = [(region, month, level * season[month.month - 1]) for region, level in (("A", 100.0), ("B", 7000.0))
            for month in months]
    rows += [("short", month, 5.0) for month in months[:14]]
    found = {(r.region, r.month): r for r in ops.seasonally_adjusted(
        spark.createDataFrame(rows, "region string, month date, price double")).collect()}
    for month in months:
        assert found["A", month].seasonal_factor == pytest.approx(season[month.month - 1])
        assert found["A", month].seasonal_factor == pytest.approx(found["B", month].seasonal_factor)
        assert found["B", month].adjusted_price == pytest.approx(7000)
    assert found["A", months[5]].trend is None and found["A", months[6]].trend == pytest.approx(100)
    assert found["short", months[6]].trend == 5 and found["short", months[6]].seasonal_factor is None


def test_payments_repay_the_price(spark):
    rates = [(120000.0, 6.0), (36000.0, 0.0), (1.0, -1.0), (1.0, None)]
    paid = [r[0] for r in spark.createDataFrame(rates, "price double, rate double")
            .select(ops.monthly_payment("price", "rate")).collect()]
    debt = 120000.0
    for _ in range(360):
        debt = debt * 1.005 - paid[0]
    assert debt == pytest.approx(0, abs=1e-4) and paid[1:] == [100, None, None]
