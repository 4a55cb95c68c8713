"""The report on a small hand-worked example, its invariants and the shape of its plan."""

import datetime as dt

from pyspark.sql import functions as F

from platewise import jobs
from platewise.plans import report
from platewise.plans.models import Models
from platewise.schemas import RAW_DDL
from platewise.sources.raw import RawTables
from tests.helpers import assert_same_rows, data_dir

D = dt.datetime


def _example(spark) -> RawTables:
    # Made-up raw rows for one restaurant group, two outlets (one without coordinates), two
    # listings (one re-versioned), orders with repeats and an unreadable time, restated totals,
    # rank snapshots, ratings (one invalid) and weather.
    rows = {
        "org": [(1, " Acme ", "2023-01-01")],
        "platform": [(1, " Delivery ", "App", " us ")],
        "outlet": [(10, 1, "North", 40.5, -74.0, "2023-12-01 00:00:00"),
                   (11, 1, "NoGeo", None, None, "2023-12-01 00:00:00")],
        "listing": [(100, 10, 1, "2024-01-01 00:00:00"), (101, 11, 1, "2024-01-01 00:00:00"),
                    (101, 11, 1, "2024-01-02 06:00:00")],
        "listing_orders": [(1, 100, "2024-01-01 12:00:00", " Completed "), (1, 100, "2024-01-01 12:00:00", "completed"),
                           (2, 100, "2024-01-01 13:00:00", "cancelled"), (3, 100, "2024-01-01 14:00:00", "pending"),
                           (4, 100, "oops", "completed"), (5, 101, "2024-01-01 09:00:00", "completed")],
        "orders_daily": [("2024-01-01", 100, 2, "2024-01-01 12:00:00"), ("2024-01-01", 100, 4, "2024-01-01 23:00:00"),
                         ("2024-01-02", 101, 7, "2024-01-02 23:00:00")],
        "rank_snapshots": [(100, "2024-01-01", "2024-01-01 10:00:00", True, 3),
                           (100, "2024-01-01", "2024-01-01 10:00:00", False, 8),
                           (100, "2024-01-01", "2024-01-01 11:00:00", None, 5),
                           (100, "2024-01-01", "2024-01-01 12:00:00", True, -1)],
        "ratings_agg": [("2024-01-01", 100, 10, 4.25), ("2024-01-04", 100, 13, 4.0), ("2024-01-04", 100, 99, 7.0)],
        "weather": [(10, D(2024, 1, 1, 0), 8.0, 50.0, 10.0), (10, D(2024, 1, 1, 1), 12.0, 70.0, None),
                    (10, D(2024, 1, 3, 0), 30.0, 40.0, 5.0)],
    }
    frames = {t: spark.createDataFrame(r, RAW_DDL[t]) for t, r in rows.items()}
    return RawTables(spark, lambda name: frames[name])


def test_hand_worked_example(spark):
    rep = report.build_daily_reporting(Models(_example(spark)), D(2024, 2, 1))
    got = {(r["report_date"], r["listing_id"]): r for r in rep.collect()}
    def jan(day):
        return dt.date(2024, 1, day)
    assert set(got) == {(jan(1), 100), (jan(2), 100), (jan(4), 100), (jan(2), 101), (jan(4), 101)}
    a = got[(jan(1), 100)]
    assert (a["org_name"], a["country_code"], a["platform_group"]) == ("Acme", "US", "Delivery")
    assert (a["aggregated_orders"], a["actual_orders"], a["completed_orders"], a["cancelled_orders"]) == (4, 3, 1, 1)
    assert a["completion_rate"] == 0.3333
    assert (a["cumulative_rating_count"], a["cumulative_average_rating"], a["daily_new_ratings"]) == (10, 4.25, 10)
    assert a["daily_rating_delta"] is None
    assert (a["avg_daily_rank"], a["best_rank_of_day"], a["worst_rank_of_day"]) == (4.0, 3, 5)
    assert (a["was_online"], a["online_percentage"]) == (True, 0.5)
    assert (a["avg_temperature"], a["avg_wind_speed"], a["avg_humidity"], a["weather_reading_count"]) == (10.0, 10.0,
                                                                                                          60.0, 2)
    assert (a["rating_tier"], a["order_volume_tier"], a["temperature_category"], a["wind_category"]) == (
        "High", "Low Volume", "Moderate", "Moderate Wind")
    b = got[(jan(4), 100)]
    assert (b["cumulative_rating_count"], b["daily_new_ratings"], b["daily_rating_delta"], b["rating_tier"]) == (
        13, 3, -0.25, "Medium")
    c = got[(jan(2), 101)]
    assert (c["org_name"], c["outlet_name"], c["aggregated_orders"], c["actual_orders"]) == (None, None, 7, 0)
    assert (c["completion_rate"], c["rating_tier"], c["order_volume_tier"]) == (None, "Low", "No Orders")
    assert all(r["loaded_at"] == D(2024, 2, 1) for r in got.values())


def test_report_invariants(spark):
    d = data_dir("sf0.01")
    rep = jobs.daily_reporting(spark, d)
    n = rep.count()
    assert n == rep.select("report_date", "listing_id").distinct().count()
    assert n == jobs.listing_date_grid(spark, d).count()
    ratings = jobs.int_daily_ratings(spark, d)
    last = ratings.groupBy("listing_id").agg(F.max_by("cumulative_rating_count", "rating_date").alias("last"),
                                              F.sum("daily_rating_count_delta").alias("total"))
    assert last.where("last != total").count() == 0


def test_report_does_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.daily_reporting(spark, d).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        # Averages may differ in the last bits with the order of additions, hence the tolerance.
        assert_same_rows(jobs.daily_reporting(spark, d), a)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_report_plan_has_no_cartesian_product_or_python(spark):
    rep = report.build_daily_reporting(Models(RawTables.from_folder(spark, data_dir("sf0.001"))))
    plan = rep._jdf.queryExecution().executedPlan().toString()
    for bad in ["CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]:
        assert bad not in plan
    assert "BroadcastNestedLoopJoin" in plan  # the grid's range join against the broadcast spine


def test_grid_without_broadcast_equals_broadcast_grid(spark, monkeypatch):
    d = data_dir("odd")
    m = Models(RawTables.from_folder(spark, d))
    listings = m.stg_listing.select("listing_id", "outlet_id", "platform_id", "created_at")
    spine = report.date_spine(m).checkpoint(eager=True)
    broadcast_grid = report.date_grid(spine, listings).toPandas()
    monkeypatch.setattr(report, "MAX_BROADCAST_DATES", 0)
    expanded = report.date_grid(spine, listings)
    plan = expanded._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan
    assert_same_rows(expanded.select(*broadcast_grid.columns), broadcast_grid)

