"""Joins of many rows with a small table, where one key holds most of the rows."""

import datetime as dt

from pyspark.sql import functions as F

from platewise.operators.lookup import look_up
from platewise.plans.statement import outlet_monthly_statement


def test_a_busy_key_is_dealt_over_many_tasks(spark):
    # Made up: key 1 holds nearly all rows; 8 has no entry, and NULL matches nothing.
    rows = spark.range(8000).select("id", F.when(F.col("id") == 0, 8).when(F.col("id") > 1, 1).alias("key"))
    table = spark.createDataFrame([(1, 0, "low"), (1, 4000, "high"), (None, 0, "none")], "key long, since long, name string")
    found = look_up(rows, table.hint("merge"), "key", "id", (F.col("id") >= F.col("since")) & (F.col("id") < F.col("since") + 4000))
    assert found.columns == ["id", "key", "since", "name"]
    assert {r["name"]: r["count"] for r in found.groupBy("name").count().collect()} == {None: 2, "low": 3998, "high": 4000}
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        tasks = [r["task"] for r in found.where("name IS NOT NULL").select(F.spark_partition_id().alias("task")).collect()]
    finally:
        spark.conf.set(coalesce, before)
    assert max(map(tasks.count, set(tasks))) < 4000


def test_statement_counts_orders_once_under_several_listings_and_statuses(spark):
    # Made up: order 1 is completed and cancelled, and stands under two listings of one outlet; a row is repeated.
    at, start = dt.datetime(2024, 1, 5, 12), dt.datetime(2023, 1, 1)
    orders = spark.createDataFrame([(1, 1, at, at.date(), "completed"), (1, 2, at, at.date(), "cancelled"), (2, 1, at, at.date(), None),
                                    (2, 1, at, at.date(), None), (3, 9, at, at.date(), "completed")],
                                   "order_id long, listing_id long, placed_at timestamp, order_date date, status string")
    listings = spark.createDataFrame([(1, 5, 7, start, None), (2, 5, 7, start, None)],
                                     "listing_id long, outlet_id long, platform_id long, valid_from timestamp, valid_to timestamp")
    outlets = spark.createDataFrame([(5, 3, start, None)], "outlet_id long, org_id long, valid_from timestamp, valid_to timestamp")
    found = sorted(map(tuple, outlet_monthly_statement(orders, listings, outlets).collect()), key=str)
    assert found == [(dt.date(2024, 1, 1), 3, 5, 7, 2, 2, 1, 1), (dt.date(2024, 1, 1), None, None, None, 1, 1, 1, 0)]
