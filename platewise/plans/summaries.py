"""Summaries of the daily report and of the order models.

All of them are aggregations or windows over already daily data; aggregations combine
partially before their shuffle, so a platform or group holding a third of all rows still sends
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from platewise.functions.metrics import ratio_half_up
from platewise.functions.temporal import PLACEHOLDER_TS
from platewise.plans.daily import order_flags


def month_of(col: str) -> F.Column:
    return F.trunc(F.col(col), "month")


def week_start_of(col: str) -> F.Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", F.col(col)).cast("date")


def platform_daily_summary(report: DataFrame) -> DataFrame:
    """Per platform and day: listings reported, active listings, orders, completion, rank."""
    agg = (report.groupBy("report_date", "platform_id")
           .agg(F.count(F.lit(1)).alias("listings"),
                F.count_if(F.col("actual_orders") > 0).alias("active_listings"),
                F.sum("actual_orders").alias("actual_orders"),
                F.sum("completed_orders").alias("completed_orders"),
                F.sum("cancelled_orders").alias("cancelled_orders"),
                F.avg("avg_daily_rank").alias("avg_rank")))
    return agg.select("report_date", "platform_id", "listings", "active_listings", "actual_orders",
                      "completed_orders", "cancelled_orders",
                      ratio_half_up("completed_orders", "actual_orders").alias("completion_rate"), "avg_rank")


def org_monthly_summary(report: DataFrame) -> DataFrame:
    """Per restaurant group and month: listings, orders, completion and new ratings."""
    agg = (report.withColumn("month", month_of("report_date")).groupBy("month", "org_id")
           .agg(F.count_distinct("listing_id").alias("listings"),
                F.sum("actual_orders").alias("actual_orders"),
                F.sum("completed_orders").alias("completed_orders"),
                F.sum("cancelled_orders").alias("cancelled_orders"),
                F.sum("aggregated_orders").alias("aggregated_orders"),
                F.sum("daily_new_ratings").alias("new_ratings")))
    return agg.select("month", "org_id", "listings", "actual_orders", "completed_orders", "cancelled_orders",
                      "aggregated_orders", ratio_half_up("completed_orders", "actual_orders").alias("completion_rate"),
                      "new_ratings")


def weekly_listing_summary(report: DataFrame) -> DataFrame:
    """Per listing and week (Monday start): days reported, orders, online share, best rank."""
    return (report.withColumn("week_start", week_start_of("report_date")).groupBy("listing_id", "week_start")
            .agg(F.count(F.lit(1)).alias("report_days"),
                 F.sum("actual_orders").alias("actual_orders"),
                 F.sum("completed_orders").alias("completed_orders"),
                 F.sum("cancelled_orders").alias("cancelled_orders"),
                 F.sum("aggregated_orders").alias("aggregated_orders"),
                 F.avg("online_percentage").alias("avg_online_percentage"),
                 F.min("best_rank_of_day").alias("best_rank")))


def rolling_completion_rate(report: DataFrame) -> DataFrame:
    """Trailing seven calendar days of completed and counted orders per listing."""
    w = Window.partitionBy("listing_id").orderBy(F.unix_date("report_date")).rangeBetween(-6, 0)
    r = report.select("listing_id", "report_date",
                      F.sum("completed_orders").over(w).alias("completed_7d"),
                      F.sum("actual_orders").over(w).alias("actual_7d"))
    return r.withColumn("rate_7d", ratio_half_up("completed_7d", "actual_7d"))


def top_listings_per_platform(report: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` listings by counted orders per platform and month (ties: smaller id)."""
    per_listing = (report.withColumn("month", month_of("report_date"))
                   .groupBy("platform_id", "month", "listing_id").agg(F.sum("actual_orders").alias("orders")))
    w = Window.partitionBy("platform_id", "month").orderBy(F.col("orders").desc(), F.col("listing_id").asc())
    ranked = per_listing.withColumn("position", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("position") <= top).select("platform_id", "month", "position", "listing_id", "orders")


def totals_reconciliation(int_daily_orders: DataFrame) -> DataFrame:
    """Listing-days whose reported total differs from the counted orders."""
    d = int_daily_orders.where((F.col("aggregated_orders") != F.col("actual_orders"))
                               & (F.col("order_date") != F.lit(PLACEHOLDER_TS.date())))
    diff = F.col("aggregated_orders") - F.col("actual_orders")
    return d.select("order_date", "listing_id", "aggregated_orders", "actual_orders", diff.alias("difference"),
                    F.when(F.col("actual_orders") != 0, diff / F.col("actual_orders")).alias("relative_difference"))


def order_status_breakdown(stg_orders: DataFrame) -> DataFrame:
    """Distinct orders per listing-day in each status, unknown and missing included."""
    flags = order_flags(stg_orders.select("order_date", "listing_id", "order_id", "status"))
    return (flags.groupBy("order_date", "listing_id")
            .agg(*[F.sum(f"is_{s}").cast("long").alias(n) for s, n in
                   [("completed", "completed"), ("cancelled", "cancelled"), ("pending", "pending"),
                    ("processing", "processing"), ("other", "other_status"), ("missing", "missing_status")]],
                 F.count(F.lit(1)).alias("total")))


def placed_orders(stg_orders: DataFrame) -> DataFrame:
    """Orders whose placement time was readable (not the 1970-01-01 placeholder)."""
    return stg_orders.where(F.col("placed_at") != F.lit(PLACEHOLDER_TS).cast("timestamp"))


def order_hour_profile(stg_orders: DataFrame, stg_listing: DataFrame) -> DataFrame:
    """Distinct orders and cancellation share per platform, ISO weekday and UTC hour."""
    orders = (placed_orders(stg_orders)
              .select("listing_id", "order_id", "status",
                      (F.weekday("placed_at") + 1).cast("long").alias("weekday"),
                      F.hour("placed_at").cast("long").alias("hour")))
    # One row per listing, hour slot and order before the join, so the join sees no repeats.
    per_listing = (orders.groupBy("listing_id", "weekday", "hour", "order_id")
                   .agg(F.max(F.when(F.col("status") == "cancelled", 1).otherwise(0)).alias("is_cancelled")))
    with_platform = per_listing.join(stg_listing.select("listing_id", "platform_id"), "listing_id", "left")
    per_order = (with_platform.groupBy("platform_id", "weekday", "hour", "order_id")
                 .agg(F.max("is_cancelled").alias("is_cancelled")))
    agg = (per_order.groupBy("platform_id", "weekday", "hour")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("is_cancelled").cast("long").alias("cancelled")))
    return agg.withColumn("cancel_share", ratio_half_up("cancelled", "orders"))


def orders_rollup(report: DataFrame) -> DataFrame:
    """Order totals per listing, outlet, restaurant group and overall."""
    r = (report.rollup("org_id", "outlet_id", "listing_id")
         .agg(F.sum("actual_orders").alias("actual_orders"), F.sum("completed_orders").alias("completed_orders"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "listing").when(F.col("_gid") == 1, "outlet")
             .when(F.col("_gid") == 3, "org").otherwise("total"))
    return r.select(level.alias("level"), "org_id", "outlet_id", "listing_id", "actual_orders", "completed_orders")


# Platforms that get a column of their own in the order mix; the rest fall into "other".
MIX_PLATFORMS = [1, 2, 3, 4, 5, 6]


def org_platform_mix(report: DataFrame) -> DataFrame:
    """Each group's share of counted orders on each platform, one column per platform."""
    parts = [F.sum(F.when(F.col("platform_id") == p, F.col("actual_orders")).otherwise(0)).alias(f"_p{p}")
             for p in MIX_PLATFORMS]
    agg = report.groupBy("org_id").agg(F.sum("actual_orders").alias("total_orders"), *parts) \
        .where(F.col("total_orders") > 0)
    other = F.col("total_orders") - sum((F.col(f"_p{p}") for p in MIX_PLATFORMS), F.lit(0))
    return agg.select("org_id", "total_orders",
                      *[ratio_half_up(f"_p{p}", "total_orders").alias(f"share_p{p}") for p in MIX_PLATFORMS],
                      ratio_half_up(other, "total_orders").alias("share_other"))


def orders_by_temperature(report: DataFrame) -> DataFrame:
    """Average daily orders and cancellation share per platform and temperature category."""
    agg = (report.groupBy("platform_id", "temperature_category")
           .agg(F.count(F.lit(1)).alias("listing_days"), F.avg("actual_orders").alias("avg_actual_orders"),
                F.sum("cancelled_orders").alias("_c"), F.sum("actual_orders").alias("_a")))
    return agg.select("platform_id", "temperature_category", "listing_days", "avg_actual_orders",
                      F.when(F.col("_a") != 0, F.col("_c") / F.col("_a")).alias("cancel_share"))


def offline_with_orders(report: DataFrame) -> DataFrame:
    """Listing-days with counted orders although every rank snapshot showed it offline."""
    return (report.where((F.col("actual_orders") > 0) & (F.col("was_online") == F.lit(False)))
            .select("report_date", "listing_id", "platform_id", "actual_orders", "online_percentage",
                    "avg_daily_rank"))


def invalid_outlet_coordinates(report: DataFrame) -> DataFrame:
    """Outlets in the report whose coordinates are missing or out of range."""
    lat, lon = F.col("outlet_latitude"), F.col("outlet_longitude")
    bad = lat.isNull() | lon.isNull() | ~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0)
    return report.where(bad).select("outlet_id", "outlet_latitude", "outlet_longitude").distinct()
