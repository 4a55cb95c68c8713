"""Weather-side models: request locations, coverage gaps, opt-in dedup, orders with weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from platewise.operators.dedup import keep_first
from platewise.operators.lookup import look_up
from platewise.plans.summaries import placed_orders


def weather_locations(outlet: DataFrame) -> DataFrame:
    """One request location per raw outlet row with both coordinates (no range check, no dedup)."""
    return (outlet.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select(F.col("id").alias("outlet_id"), "latitude", "longitude"))


def weather_coverage_gaps(stg_weather: DataFrame) -> DataFrame:
    """Outlet-days with missing hours or more readings than hours."""
    agg = (stg_weather.groupBy("outlet_id", "weather_date")
           .agg(F.count_distinct("weather_hour").alias("distinct_hours"), F.count(F.lit(1)).alias("readings")))
    r = agg.select("outlet_id", "weather_date", "distinct_hours", "readings",
                   (F.lit(24) - F.col("distinct_hours")).cast("long").alias("missing_hours"),
                   (F.col("readings") - F.col("distinct_hours")).alias("extra_readings"))
    return r.where((F.col("missing_hours") > 0) | (F.col("extra_readings") > 0))


def weather_dedup(stg_weather: DataFrame) -> DataFrame:
    """One reading per outlet and hour: the most complete, then the smallest measures."""
    nulls = sum((F.col(c).isNull().cast("int") for c in ["temperature_2m", "relative_humidity_2m", "wind_speed_10m"]),
                F.lit(0))
    return keep_first(stg_weather.withColumn("_nulls", nulls), ["outlet_id", "weather_timestamp"],
                      [F.col("_nulls").asc(), F.col("temperature_2m").asc_nulls_last(),
                       F.col("relative_humidity_2m").asc_nulls_last(), F.col("wind_speed_10m").asc_nulls_last()]) \
        .drop("_nulls")


def orders_with_hourly_weather(stg_orders: DataFrame, stg_listing: DataFrame, hourly: DataFrame) -> DataFrame:
    """Each order (distinct id, listing, time) with the weather at its outlet in that hour."""
    orders = placed_orders(stg_orders).select("order_id", "listing_id", "placed_at").distinct()
    with_outlet = look_up(orders, stg_listing.select("listing_id", "outlet_id"), "listing_id", "order_id") \
        .withColumn("weather_date", F.to_date("placed_at")) \
        .withColumn("weather_hour", F.hour("placed_at").cast("long"))
    h = hourly.select("outlet_id", "weather_date", "weather_hour", "avg_temperature", "avg_wind_speed", "avg_humidity")
    j = with_outlet.join(h, ["outlet_id", "weather_date", "weather_hour"], "left")
    return j.select("order_id", "listing_id", "placed_at", "outlet_id", "avg_temperature", "avg_wind_speed",
                    "avg_humidity")


def weather_refetch_plan(stg_outlet: DataFrame, stg_weather: DataFrame, min_date: str | None, max_date: str | None) -> DataFrame:
    """The requests that complete every outlet's hourly weather from ``min_date`` to ``max_date``.

    One row per outlet and longest run of days that lack at least one hour. Hours that are there
    are marked in a 24-bit mask per outlet-day. Days without any reading have no row anywhere: the
    runs are the gaps between an outlet's complete days, so no outlet-day is made up.
    """
    first, day_after = F.lit(min_date).cast("date"), F.date_add(F.lit(max_date).cast("date"), 1)
    present = (stg_weather.where((F.col("weather_date") >= first) & (F.col("weather_date") < day_after))
               .groupBy("outlet_id", F.col("weather_date").alias("day"))
               .agg(F.bit_count(F.expr("bit_or(shiftleft(1, CAST(weather_hour AS INT)))")).alias("hours")))
    # The day after the range closes an outlet's last run, or its only one.
    days = present.unionByName(stg_outlet.where(day_after.isNotNull())
                               .select("outlet_id", day_after.alias("day"), F.lit(24).alias("hours")))
    earlier = Window.partitionBy("outlet_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    complete = F.last(F.when(F.col("hours") == 24, F.col("day")), ignorenulls=True).over(earlier)
    runs = (days.withColumn("before", F.coalesce(complete, F.date_sub(first, 1))).groupBy("outlet_id", "before")
            .agg(F.max("day").alias("after"), F.sum(F.when(F.col("hours") < 24, F.col("hours")).otherwise(0)).alias("there"))
            .withColumn("missing_hours", 24 * (F.datediff("after", "before") - 1) - F.col("there")).where("missing_hours > 0"))
    return (stg_outlet.select("outlet_id", "latitude", "longitude").join(runs, "outlet_id")
            .select("outlet_id", "latitude", "longitude",
                    F.date_format(F.date_add("before", 1), "yyyy-MM-dd").alias("start_date"),
                    F.date_format(F.date_sub("after", 1), "yyyy-MM-dd").alias("end_date"), "missing_hours"))
