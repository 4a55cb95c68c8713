"""Staging, daily models and the report compared with independent SQL in DuckDB."""

import pytest

from platewise import jobs
from platewise.plans import duckdb_sql as ref
from tests.helpers import assert_same_rows, data_dir, duckdb_query

CASES = [
    ("stg_org", ref.STG_ORG_SQL), ("stg_platform", ref.STG_PLATFORM_SQL), ("stg_outlet", ref.STG_OUTLET_SQL),
    ("stg_listing", ref.STG_LISTING_SQL), ("stg_orders", ref.STG_ORDERS_SQL),
    ("stg_orders_daily", ref.STG_ORDERS_DAILY_SQL), ("stg_rank", ref.STG_RANK_SQL),
    ("stg_ratings_agg", ref.STG_RATINGS_AGG_SQL), ("stg_weather", ref.STG_WEATHER_SQL),
    ("daily_order_counts", ref.DAILY_ORDER_COUNTS_SQL), ("int_daily_orders", ref.INT_DAILY_ORDERS_SQL),
    ("int_daily_rank", ref.INT_DAILY_RANK_SQL), ("int_daily_ratings", ref.INT_DAILY_RATINGS_SQL),
    ("int_daily_weather", ref.INT_DAILY_WEATHER_SQL), ("int_hourly_weather", ref.INT_HOURLY_WEATHER_SQL),
    ("date_spine", ref.DATE_SPINE_SQL), ("listing_date_grid", ref.LISTING_DATE_GRID_SQL),
    ("listing_directory", ref.LISTING_DIRECTORY_SQL), ("daily_reporting", ref.DAILY_REPORTING_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duckdb_query(d, sql))
