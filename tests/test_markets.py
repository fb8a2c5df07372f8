"""Comparisons of years, snapshots and sources."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from casavista.operators.price_index import constant_quality_index
from casavista.operators.revisions import index_prices, price_revisions, tracker_prices
from casavista.plans import markets
from tests.compare import assert_same_rows, duckdb_over

SALES = "year int, region string, kind string, price double"


@pytest.mark.parametrize("job,sql", [(markets.snapshot_revisions, markets.SNAPSHOT_REVISIONS_SQL),
                                     (markets.region_year_profile, markets.REGION_YEAR_PROFILE_SQL)],
                         ids=["snapshot_revisions", "region_year_profile"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql)


def test_revisions_of_both_feeds(spark):
    old, new = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    lines = [(1, old, "2020-01-01", "A", " Condo ", "100"), (2, old, "2020-02-01", "A", None, "0"),
             (3, old, "2020-03-01", "A", None, "7"), (4, old, "2020-13-01", "A", None, "7"),
             (9, new, "2020-01-01", "A", "condo", "999"), (5, new, "2020-01-01", "A", "condo", "110.0"),
             (6, new, "2020-02-01", "A", None, "5"), (7, new, "2020-03-01", "A", None, "NaN"),
             (8, new, "2020-04-01", "A", None, "3")]
    tracker = spark.createDataFrame(lines, "row_seq long, snapshot_date date, period_begin string, region string, "
                                           "property_type string, median_sale_price string")
    found = {(r.month.month, r.property_type): tuple(r)[3:] for r in
             price_revisions(tracker_prices(tracker), new, old).collect()}
    assert found == {(1, "condo"): ("revised", 100.0, 110.0, 10.0), (2, None): ("revised", 0.0, 5.0, None),
                     (3, None): ("withdrawn", 7.0, None, None), (4, None): ("new", None, 3.0, None)}
    wide = spark.createDataFrame([(7, 1, "x", "city", "TX", new, "12", "13")],
                                 "region_id long, size_rank int, region_name string, region_type string, "
                                 "state_name string, snapshot_date date, m_2020_01_31 string, m_2020_02_29 string")
    assert {tuple(r)[:5] for r in price_revisions(index_prices(wide), new, None).collect()} == {
        ("7", dt.date(2020, month, 1), None, "new", None) for month in (1, 2)}


def _sales(scale=lambda region: 1.0) -> list[tuple]:
    """Prices that follow made-up effects and some noise, with a mix that changes over the years."""
    draw = random.Random(4)
    rows = []
    for _ in range(600):
        year = draw.randint(2000, 2004)
        region = draw.choices("ABC", [1, year - 1999, 3])[0]
        kind = draw.choice(["x", "y", None])
        log = 0.1 * (year - 2000) + "ABC".index(region) + (kind == "x") / 2 + draw.gauss(0, 0.1)
        rows.append((year, region, kind, float(np.exp(log)) * scale(region)))
    return rows


def _index(spark, rows) -> dict[int, float | None]:
    return {r.year: r.index_value for r in constant_quality_index(spark.createDataFrame(rows, SALES), ["region", "kind"])
            .collect()}


def test_index_is_the_least_squares_solution_and_obeys_its_laws(spark):
    rows = _sales()
    columns = [sorted({r[c] for r in rows}, key=str) for c in range(3)]
    design = np.array([[float(r[c] == v) for c in range(3) for v in columns[c]] for r in rows])
    effect = np.linalg.lstsq(design, np.log([r[3] for r in rows]), rcond=None)[0]
    found = _index(spark, rows)
    assert found == pytest.approx({y: 100 * np.exp(effect[i] - effect[0]) for i, y in enumerate(columns[0])})
    assert found[2000] == 100
    assert _index(spark, _sales(lambda _: 7.0)) == pytest.approx(found)
    assert _index(spark, _sales(lambda region: 50.0 if region == "B" else 1.0)) == pytest.approx(found)


def test_years_without_a_link_to_the_first_have_no_index(spark):
    apart = [(2000, "A", "x", 1.0), (2001, "A", "x", 2.0), (2002, "B", "y", 5.0), (2003, "B", "y", 6.0)]
    assert _index(spark, apart) == pytest.approx({2000: 100, 2001: 200, 2002: None, 2003: None})
    linked = apart + [(2003, "A", "y", 6.0), (2001, "A", "y", 2.0)]
    assert all(_index(spark, linked).values())
    assert _index(spark, []) == {}


def test_a_repeated_row_leaves_the_other_sources_alone(spark, sf0001, tmp_path):
    for table in ("home_prices", "census_payload", "region_lookup", "households", "macro_monthly"):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        (rows.unionByName(rows.limit(50)) if table == "households" else rows).write.parquet(f"{tmp_path}/{table}.parquet")
    before, after = (markets.region_year_profile(spark, folder).drop("household_count") for folder in (sf0001, str(tmp_path)))
    assert {tuple(r) for r in before.collect()} == {tuple(r) for r in after.collect()}
