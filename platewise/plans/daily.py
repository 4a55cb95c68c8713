"""Daily (and hourly) models built from the staged facts.

Aggregations run in two steps where distinct counts are needed: first per order, then per
listing-day. Both steps aggregate partially before their shuffle, so a listing that receives
a large share of all orders still sends only one row per map task to the reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def _flag(cond):
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def order_flags(stg_orders: DataFrame, keys=("order_date", "listing_id")) -> DataFrame:
    """One row per order and group, flagging whether any of its rows had each status."""
    s = F.col("status")
    return (stg_orders.groupBy(*keys, "order_id")
            .agg(F.max(_flag(s == "completed")).alias("is_completed"),
                 F.max(_flag(s == "cancelled")).alias("is_cancelled"),
                 F.max(_flag(s == "pending")).alias("is_pending"),
                 F.max(_flag(s == "processing")).alias("is_processing"),
                 F.max(_flag(s.isNotNull() & ~s.isin("completed", "cancelled", "pending", "processing")))
                 .alias("is_other"),
                 F.max(_flag(s.isNull())).alias("is_missing")))


def daily_order_counts(stg_orders: DataFrame) -> DataFrame:
    """Distinct orders per listing and day, overall, completed and cancelled."""
    per_order = order_flags(stg_orders.select("order_date", "listing_id", "order_id", "status"))
    return (per_order.groupBy("order_date", "listing_id")
            .agg(F.count(F.lit(1)).alias("actual_orders"),
                 F.sum("is_completed").cast("long").alias("completed_orders"),
                 F.sum("is_cancelled").cast("long").alias("cancelled_orders")))


def int_daily_orders(stg_orders_daily: DataFrame, order_counts: DataFrame) -> DataFrame:
    """Reported totals and counted orders side by side for every listing-day in either.

    Both inputs are unique on (order_date, listing_id), so the full outer match is a union
    followed by one aggregation: a single shuffle and no sort.
    """
    totals = stg_orders_daily.select("order_date", "listing_id", F.col("daily_orders").alias("aggregated_orders"))
    both = totals.unionByName(order_counts, allowMissingColumns=True)
    return (both.groupBy("order_date", "listing_id")
            .agg(F.coalesce(F.max("aggregated_orders"), F.lit(0)).cast("long").alias("aggregated_orders"),
                 F.coalesce(F.max("actual_orders"), F.lit(0)).cast("long").alias("actual_orders"),
                 F.coalesce(F.max("completed_orders"), F.lit(0)).cast("long").alias("completed_orders"),
                 F.coalesce(F.max("cancelled_orders"), F.lit(0)).cast("long").alias("cancelled_orders")))


def int_daily_rank(stg_rank: DataFrame) -> DataFrame:
    """Rank statistics and online snapshot counts per listing and day."""
    online = F.col("is_online")
    agg = (stg_rank.groupBy("rank_date", "listing_id")
           .agg(F.avg("rank").alias("avg_daily_rank"),
                F.min("rank").cast("long").alias("min_daily_rank"),
                F.max("rank").cast("long").alias("max_daily_rank"),
                F.count(F.lit(1)).alias("rank_snapshot_count"),
                F.count_if(online).alias("online_snapshot_count"),
                F.count_if(~online).alias("offline_snapshot_count")))
    return agg.withColumn("was_online_any_time", F.col("online_snapshot_count") > 0)


def int_daily_ratings(stg_ratings: DataFrame) -> DataFrame:
    """Cumulative ratings with the change since the listing's previous observed day."""
    w = Window.partitionBy("listing_id").orderBy("rating_date")
    return stg_ratings.select(
        "rating_date", "listing_id",
        F.col("rating_count").alias("cumulative_rating_count"),
        F.col("average_rating").alias("cumulative_average_rating"),
        (F.col("rating_count") - F.lag("rating_count", 1, 0).over(w)).alias("daily_rating_count_delta"),
        (F.col("average_rating") - F.lag("average_rating").over(w)).alias("daily_rating_delta"),
    )


def int_daily_weather(stg_weather: DataFrame) -> DataFrame:
    """Daily weather statistics per outlet over all readings, repeated ones included."""
    return (stg_weather.groupBy("weather_date", "outlet_id")
            .agg(F.avg("wind_speed_10m").alias("avg_wind_speed"),
                 F.max("wind_speed_10m").alias("max_wind_speed"),
                 F.avg("temperature_2m").alias("avg_temperature"),
                 F.min("temperature_2m").alias("min_temperature"),
                 F.max("temperature_2m").alias("max_temperature"),
                 F.avg("relative_humidity_2m").alias("avg_humidity"),
                 F.max("relative_humidity_2m").alias("max_humidity"),
                 F.count(F.lit(1)).alias("weather_reading_count")))


def int_hourly_weather(stg_weather: DataFrame) -> DataFrame:
    """Hourly averages per outlet and the number of readings in each hour."""
    return (stg_weather.groupBy("weather_date", "weather_hour", "outlet_id")
            .agg(F.avg("wind_speed_10m").alias("avg_wind_speed"),
                 F.avg("temperature_2m").alias("avg_temperature"),
                 F.avg("relative_humidity_2m").alias("avg_humidity"),
                 F.count(F.lit(1)).alias("reading_count")))
