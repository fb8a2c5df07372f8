"""Loading, feed and series-preparation jobs against their SQL statements."""

from __future__ import annotations

import pytest

from casavista.plans import bundles, feeds, forecasting, loading
from tests.compare import assert_same_rows, duckdb_over

CASES = [
    (loading.latest_snapshot_rows, loading.LATEST_SNAPSHOT_ROWS_SQL),
    (loading.read_market_tracker, loading.READ_MARKET_TRACKER_SQL),
    (loading.normalize_property_type, loading.NORMALIZE_PROPERTY_TYPE_SQL),
    (loading.unpivot_wide_index, loading.UNPIVOT_WIDE_INDEX_SQL),
    (loading.clean_wide_index, loading.CLEAN_WIDE_INDEX_SQL),
    (loading.clean_market_tracker, loading.CLEAN_MARKET_TRACKER_SQL),
    (feeds.parse_rate_observations, feeds.PARSE_RATE_OBSERVATIONS_SQL),
    (forecasting.monthly_avg_series, forecasting.MONTHLY_AVG_SERIES_SQL),
    (forecasting.forecast_eligible_series, forecasting.FORECAST_ELIGIBLE_SERIES_SQL),
    (forecasting.chronological_split, forecasting.CHRONOLOGICAL_SPLIT_SQL),
    (bundles.summary_report, bundles.SUMMARY_REPORT_SQL),
    (feeds.load_census_housing, feeds.LOAD_CENSUS_HOUSING_SQL),
    (feeds.source_summary, feeds.SOURCE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql)
