"""Report jobs against their SQL statement over DuckDB."""

from __future__ import annotations

import pytest

from casavista.operators.reports import standard_statistics
from casavista.plans import reports as jobs
from tests.compare import assert_same_rows, duckdb_over

CASES = [
    ("rent_vs_own", jobs.RENT_VS_OWN_SQL),
    ("property_type_comparison", jobs.PROPERTY_TYPE_COMPARISON_SQL),
    ("property_type_stats", jobs.PROPERTY_TYPE_STATS_SQL),
    ("yearly_price_trends", jobs.YEARLY_PRICE_TRENDS_SQL),
    ("monthly_time_series", jobs.MONTHLY_TIME_SERIES_SQL),
    ("overall_yearly_trend", jobs.OVERALL_YEARLY_TREND_SQL),
    ("yearly_median_price", jobs.YEARLY_MEDIAN_PRICE_SQL),
    ("property_type_distribution", jobs.PROPERTY_TYPE_DISTRIBUTION_SQL),
    ("core_property_type_counts", jobs.CORE_PROPERTY_TYPE_COUNTS_SQL),
    ("monthly_seasonality", jobs.MONTHLY_SEASONALITY_SQL),
    ("region_year_heatmap", jobs.REGION_YEAR_HEATMAP_SQL),
    ("known_ownership_share", jobs.KNOWN_OWNERSHIP_SHARE_SQL),
    ("ownership_distribution", jobs.OWNERSHIP_DISTRIBUTION_SQL),
    ("sale_type_share", jobs.SALE_TYPE_SHARE_SQL),
    ("annual_growth_rate", jobs.ANNUAL_GROWTH_RATE_SQL),
    ("yoy_growth", jobs.YOY_GROWTH_SQL),
    ("top_regions", jobs.TOP_REGIONS_SQL),
    ("top_cities", jobs.TOP_CITIES_SQL),
    ("five_year_pairs", jobs.FIVE_YEAR_PAIRS_SQL),
    ("five_year_growth", jobs.FIVE_YEAR_GROWTH_SQL),
    ("latest_year_rows", jobs.LATEST_YEAR_ROWS_SQL),
    ("latest_year_summary", jobs.LATEST_YEAR_SUMMARY_SQL),
    ("dataset_summary", jobs.DATASET_SUMMARY_SQL),
    ("join_macro_by_month", jobs.JOIN_MACRO_BY_MONTH_SQL),
    ("correlation_matrix", jobs.CORRELATION_MATRIX_SQL),
    ("regional_correlations", jobs.REGIONAL_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name, sql):
    tables = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables)
    assert_same_rows(df, duckdb_over(tables), sql, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_shared_pass_gives_the_single_reports(spark, request, folder):
    tables = request.getfixturevalue(folder)
    shared = standard_statistics(spark.read.parquet(f"{tables}/home_prices.parquet"))
    assert len(shared) == 4
    for name, report in shared.items():
        assert_same_rows(report, duckdb_over(tables), getattr(jobs, f"{name.upper()}_SQL"))
