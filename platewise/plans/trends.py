"""Trends and exposure: platform share of orders over time, weather exposure of outlets and
order volume around a listing's move to another outlet or platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from platewise.functions.metrics import temperature_category, wind_category
from platewise.functions.temporal import PLACEHOLDER_DATE


def platform_share_trend(report: DataFrame) -> DataFrame:
    """Each platform's daily share of counted orders and its trailing seven-day share.

    The day's total is a window over the platforms of one day (a handful of rows per date);
    the trailing share is a seven-calendar-day window per platform over daily rows.
    """
    daily = report.groupBy("report_date", "platform_id").agg(F.sum("actual_orders").alias("orders"))
    day = Window.partitionBy("report_date")
    daily = daily.withColumn("day_orders", F.sum("orders").over(day))
    trail = Window.partitionBy("platform_id").orderBy(F.unix_date("report_date")).rangeBetween(-6, 0)
    # All platforms' orders of the seven days, also of days on which this platform has no row.
    totals = daily.select(F.col("report_date").alias("_day"), F.col("day_orders").alias("_orders")).distinct()
    week = (totals.select(F.explode(F.sequence("_day", F.date_add("_day", 6))).alias("report_date"), "_orders")
            .groupBy("report_date").agg(F.sum("_orders").alias("_week")))
    daily = daily.join(week, "report_date")
    o7, d7 = F.sum("orders").over(trail), F.col("_week")
    return daily.select("report_date", "platform_id", "orders", "day_orders",
                        F.when(F.col("day_orders") > 0, F.col("orders") / F.col("day_orders")).alias("share"),
                        o7.alias("orders_7d"), d7.alias("day_orders_7d"),
                        F.when(d7 > 0, o7 / d7).alias("share_7d"))


def outlet_weather_exposure(hourly: DataFrame) -> DataFrame:
    """Hours per outlet and month in each temperature and wind category (hourly averages)."""
    h = hourly.select("outlet_id", F.trunc("weather_date", "month").alias("month"),
                      temperature_category("avg_temperature").alias("temperature_category"),
                      wind_category("avg_wind_speed").alias("wind_category"))
    return (h.groupBy("outlet_id", "month", "temperature_category", "wind_category")
            .agg(F.count(F.lit(1)).alias("hours")))


def listing_change_impact(history: DataFrame, order_counts: DataFrame, days: int = 28) -> DataFrame:
    """Counted orders of a listing in the ``days`` days before and after each move to another outlet
    or platform.

    One row per version that changes either: when it started, the outlet and platform before and
    after, and the distinct orders counted on the days before the change day and on the change
    day and after (placeholder dates excluded). Each version meets only its own listing's daily
    counts inside its window, so the cost grows with versions times window days.
    """
    w = Window.partitionBy("listing_id").orderBy("valid_from")
    changes = (history.select("listing_id", "valid_from", "outlet_id", "platform_id",
                              F.lag("outlet_id").over(w).alias("previous_outlet_id"),
                              F.lag("platform_id").over(w).alias("previous_platform_id"),
                              F.lag("valid_from").over(w).alias("_prev"))
               .where(F.col("_prev").isNotNull()
                      & ~(F.col("outlet_id").eqNullSafe(F.col("previous_outlet_id"))
                          & F.col("platform_id").eqNullSafe(F.col("previous_platform_id"))))
               .withColumn("change_date", F.to_date("valid_from")))
    counts = (order_counts.where(F.col("order_date") != F.lit(PLACEHOLDER_DATE))
              .select("listing_id", "order_date", "actual_orders"))
    # Equi-join on the listing with the window as an extra condition of the outer join, so a
    # change with no counted orders nearby still gives its row (with zeros).
    c = counts.withColumnRenamed("listing_id", "_lid")
    near = changes.join(c, (changes["listing_id"] == c["_lid"])
                        & c["order_date"].between(F.date_sub(changes["change_date"], days),
                                                  F.date_add(changes["change_date"], days - 1)), "left")
    before = F.when(F.col("order_date") < F.col("change_date"), F.col("actual_orders")).otherwise(0)
    after = F.when(F.col("order_date") >= F.col("change_date"), F.col("actual_orders")).otherwise(0)
    return (near.groupBy("listing_id", "valid_from", "previous_outlet_id", "outlet_id", "previous_platform_id",
                         "platform_id")
            .agg(F.sum(before).cast("long").alias("orders_before"), F.sum(after).cast("long").alias("orders_after")))


def outlet_order_density(grid: DataFrame, daily_orders: DataFrame, groups: DataFrame) -> DataFrame:
    """Counted orders per day of each group of outlets that share premises.

    ``group_size`` counts all outlets of the group, also those without a listing that day; days
    with listings but no orders give 0. Listings whose outlet is in no group are left out.
    """
    counted = daily_orders.select(F.col("order_date").alias("report_date"), "listing_id", "actual_orders")
    rows = (grid.select("report_date", "listing_id", "outlet_id").join(groups, "outlet_id")
            .join(counted, ["report_date", "listing_id"], "left"))
    return (rows.groupBy("report_date", "group_id")
            .agg(F.max("group_size").alias("group_size"), F.count(F.lit(1)).alias("listings"),
                 F.coalesce(F.sum("actual_orders"), F.lit(0)).cast("long").alias("actual_orders"))
            .withColumn("orders_per_outlet", F.col("actual_orders") / F.col("group_size")))


def rating_velocity(order_counts: DataFrame, daily_ratings: DataFrame) -> DataFrame:
    """New ratings of each listing per week (from Monday) against its counted orders.

    The count a listing starts with is not new, so its first observed day adds nothing. Removed
    ratings can make a week negative. Orders without a readable time are left out.
    """
    orders = (order_counts.where(F.col("order_date") != F.lit(PLACEHOLDER_DATE))
              .select("listing_id", F.trunc("order_date", "week").alias("week_start"), "actual_orders",
                      F.lit(0).cast("long").alias("new_ratings")))
    # Only a listing's first day has no change of its average.
    new = F.when(F.col("daily_rating_delta").isNull(), 0).otherwise(F.col("daily_rating_count_delta"))
    ratings = daily_ratings.select("listing_id", F.trunc("rating_date", "week").alias("week_start"),
                                   F.lit(0).cast("long").alias("actual_orders"), new.cast("long").alias("new_ratings"))
    return (orders.unionByName(ratings).groupBy("listing_id", "week_start")
            .agg(F.sum("actual_orders").alias("actual_orders"), F.sum("new_ratings").alias("new_ratings"))
            .withColumn("ratings_per_order",
                        F.when(F.col("actual_orders") > 0, F.col("new_ratings") / F.col("actual_orders"))))
