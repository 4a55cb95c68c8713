"""Report summaries and data checks compared with independent SQL in DuckDB."""

import datetime as dt

import pytest

from platewise import jobs
from platewise.plans import duckdb_sql as ref, quality
from platewise.plans.models import Models
from platewise.plans.report import build_daily_reporting
from platewise.session import checkpoint
from platewise.sources.raw import RawTables
from tests.helpers import assert_same_rows, data_dir, duckdb_query

CASES = [
    ("platform_daily_summary", ref.PLATFORM_DAILY_SUMMARY_SQL), ("org_monthly_summary", ref.ORG_MONTHLY_SUMMARY_SQL),
    ("weekly_listing_summary", ref.WEEKLY_LISTING_SUMMARY_SQL),
    ("rolling_completion_rate", ref.ROLLING_COMPLETION_RATE_SQL),
    ("top_listings_per_platform", ref.TOP_LISTINGS_PER_PLATFORM_SQL),
    ("totals_reconciliation", ref.TOTALS_RECONCILIATION_SQL), ("order_status_breakdown", ref.ORDER_STATUS_BREAKDOWN_SQL),
    ("order_hour_profile", ref.ORDER_HOUR_PROFILE_SQL), ("orders_rollup", ref.ORDERS_ROLLUP_SQL),
    ("org_platform_mix", ref.ORG_PLATFORM_MIX_SQL), ("orders_by_temperature", ref.ORDERS_BY_TEMPERATURE_SQL),
    ("offline_with_orders", ref.OFFLINE_WITH_ORDERS_SQL),
    ("invalid_outlet_coordinates", ref.INVALID_OUTLET_COORDINATES_SQL),
    ("raw_not_null_violations", ref.RAW_NOT_NULL_VIOLATIONS_SQL), ("duplicate_keys", ref.DUPLICATE_KEYS_SQL),
    ("orphan_keys", ref.ORPHAN_KEYS_SQL), ("order_status_violations", ref.ORDER_STATUS_VIOLATIONS_SQL),
    ("range_violations", ref.RANGE_VIOLATIONS_SQL), ("duplicate_grain", ref.DUPLICATE_GRAIN_SQL),
    ("future_dated_rows", ref.FUTURE_DATED_ROWS_SQL), ("raw_format_violations", ref.RAW_FORMAT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, name, sql):
    d = data_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, d), duckdb_query(d, sql))


def test_future_dated_rows_with_a_fixed_day(spark):
    d = data_dir("odd")
    got = jobs.future_dated_rows(spark, d, dt.date(2024, 3, 20))
    assert got.count() > 0
    assert_same_rows(got, duckdb_query(d, ref.future_dated_rows_sql("DATE '2024-03-20'")))


def test_quality_suite_has_one_row_per_check(spark):
    rows = jobs.quality_suite(spark, data_dir("odd"), dt.date(2024, 3, 20)).collect()
    assert len(rows) == 70
    kinds = {r["check"] for r in rows}
    assert kinds == {"not_null", "unique", "relationship", "accepted_values", "accepted_range",
                     "unique_combination", "no_future_dates", "valid_coordinates"}
    failing = {r["check"] for r in rows if not r["passed"]}
    # The odd tables break at least these kinds of checks.
    assert {"not_null", "unique", "relationship", "accepted_values", "no_future_dates"} <= failing


def test_quality_suite_counts_failures(spark):
    raw = RawTables.from_folder(spark, data_dir("odd"))
    # Made-up orders: id 1 twice, 2 once with and once without a listing, one id missing, two unknown listings, two odd statuses.
    orders = spark.createDataFrame(
        [(1, 1000000, "2024-01-05", " Completed "), (1, 1000000, "2024-01-05", "refunded"), (2, 1000000, "2024-01-05", None), (2, None, None, "x"),
         (None, 5, None, "completed"), (3, -7, "2024-01-05", "lost"), (4, -8, "2024-01-05", "pending"), (5, -8, "2024-01-05", "pending")],
        "order_id long, listing_id long, placed_at string, status string")
    m = Models(raw.with_table("listing_orders", orders))
    found = {(r.check, r.relation, r.columns): r.failures for r in quality.quality_suite(m, checkpoint(build_daily_reporting(m)), dt.date(2024, 3, 20)).collect()}
    assert len(found) == 70
    assert {k: v for k, v in found.items() if k[1] in ("listing_orders", "stg_orders")} == {
        ("not_null", "listing_orders", "order_id"): 1, ("not_null", "listing_orders", "listing_id"): 1, ("unique", "listing_orders", "order_id"): 2,
        ("not_null", "stg_orders", "order_id"): 0, ("not_null", "stg_orders", "listing_id"): 0, ("unique", "stg_orders", "order_id"): 1,
        ("accepted_values", "stg_orders", "status"): 2, ("relationship", "stg_orders", "listing_id -> stg_listing.listing_id"): 3}
    # The other relations as their own checks count them.
    for r in quality.raw_not_null_violations(m).collect():
        assert found["not_null", r.table_name, r.column_name] == r.failures
    repeated = {(r.relation, r.column_name): r["count"] for r in quality.duplicate_keys(m).groupBy("relation", "column_name").count().collect()}
    assert {k[1:]: v for k, v in found.items() if k[0] == "unique" and v} == repeated
