"""History, lineage, activity and weather-side models compared with SQL in DuckDB."""

import pytest

from platewise import jobs
from platewise.plans import duckdb_sql as ref
from tests.helpers import assert_same_rows, data_dir, duckdb_query

CASES = [
    ("outlet_history", ref.OUTLET_HISTORY_SQL), ("listing_history", ref.LISTING_HISTORY_SQL),
    ("restatement_log", ref.RESTATEMENT_LOG_SQL), ("report_lag_profile", ref.REPORT_LAG_PROFILE_SQL),
    ("duplicate_order_report", ref.DUPLICATE_ORDER_REPORT_SQL), ("late_snapshot_report", ref.LATE_SNAPSHOT_REPORT_SQL),
    ("data_freshness", ref.DATA_FRESHNESS_SQL), ("backfill_date_range", ref.BACKFILL_DATE_RANGE_SQL),
    ("dropped_fact_rows", ref.DROPPED_FACT_ROWS_SQL), ("ratings_as_of", ref.RATINGS_AS_OF_SQL),
    ("online_streaks", ref.ONLINE_STREAKS_SQL), ("listing_activity_span", ref.LISTING_ACTIVITY_SPAN_SQL),
    ("rating_change_per_listing", ref.RATING_CHANGE_PER_LISTING_SQL), ("cohort_retention", ref.COHORT_RETENTION_SQL),
    ("weather_locations", ref.WEATHER_LOCATIONS_SQL), ("weather_coverage_gaps", ref.WEATHER_COVERAGE_GAPS_SQL),
    ("weather_dedup", ref.WEATHER_DEDUP_SQL), ("orders_with_hourly_weather", ref.ORDERS_WITH_HOURLY_WEATHER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, name, sql):
    d = data_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, d), duckdb_query(d, sql))


def test_outlet_history_current_rows_equal_staged_outlets(spark):
    d = data_dir("odd")
    current = jobs.outlet_history(spark, d).where("is_current").select(
        "outlet_id", "org_id", "outlet_name", "latitude", "longitude", "valid_from")
    staged = jobs.stg_outlet(spark, d).where("created_at IS NOT NULL")
    assert sorted(current.collect()) == sorted(staged.collect())


def test_weather_dedup_keeps_every_key(spark):
    d = data_dir("odd")
    dedup = jobs.weather_dedup(spark, d)
    keys = jobs.stg_weather(spark, d).select("outlet_id", "weather_timestamp").distinct()
    assert dedup.count() == keys.count() == dedup.select("outlet_id", "weather_timestamp").distinct().count()
