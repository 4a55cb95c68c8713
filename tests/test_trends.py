"""Trend and exposure queries compared with SQL in DuckDB."""

import pytest

from platewise import jobs
from platewise.plans import duckdb_sql as ref
from tests.helpers import assert_same_rows, data_dir, duckdb_query

CASES = [("platform_share_trend", ref.PLATFORM_SHARE_TREND_SQL),
         ("outlet_weather_exposure", ref.OUTLET_WEATHER_EXPOSURE_SQL),
         ("listing_change_impact", ref.LISTING_CHANGE_IMPACT_SQL),
         ("rating_velocity", ref.RATING_VELOCITY_SQL)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duckdb_query(d, sql))


def test_change_without_nearby_orders_keeps_its_row(spark):
    from platewise.plans import trends
    import datetime as dt
    # Made-up versions: listing 1 moves on 2024-03-01; its only counted orders are far away.
    hist = spark.createDataFrame(
        [(1, 10, 1, dt.datetime(2024, 1, 1)), (1, 11, 1, dt.datetime(2024, 3, 1))],
        "listing_id long, outlet_id long, platform_id long, valid_from timestamp")
    counts = spark.createDataFrame([(dt.date(2023, 1, 1), 1, 5, 5, 0)],
                                   "order_date date, listing_id long, actual_orders long, completed_orders long, "
                                   "cancelled_orders long")
    rows = trends.listing_change_impact(hist, counts).collect()
    assert len(rows) == 1 and rows[0]["orders_before"] == 0 and rows[0]["orders_after"] == 0
    assert rows[0]["previous_outlet_id"] == 10 and rows[0]["outlet_id"] == 11


def test_order_density_counts_all_outlets_of_a_group(spark):
    from platewise.plans import trends
    # Made up: outlets 1 and 2 share premises, 3 stands alone, 9 is unknown.
    grid = spark.sql("SELECT DATE '2024-01-01' AS report_date, * FROM VALUES (10L, 1L), (11L, 1L), (12L, 3L), (13L, 9L), "
                     "(14L, NULL) AS t(listing_id, outlet_id)")
    orders = spark.sql("SELECT DATE '2024-01-01' AS order_date, * FROM VALUES (10L, 4L), (11L, 1L), (13L, 8L) "
                       "AS t(listing_id, actual_orders)")
    groups = spark.sql("SELECT * FROM VALUES (1L, 1L, 2L), (2L, 1L, 2L), (3L, 3L, 1L) AS t(outlet_id, group_id, group_size)")
    rows = trends.outlet_order_density(grid, orders, groups).drop("report_date").orderBy("group_id").collect()
    assert [tuple(r) for r in rows] == [(1, 2, 2, 5, 2.5), (3, 1, 1, 0, 0.0)]
