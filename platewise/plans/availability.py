"""Orders that listings lost while they were offline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from platewise.plans.summaries import placed_orders
from platewise.session import checkpoint

#: Earlier weeks that tell what is usual at a time of the week.
PAST_WEEKS = 4


def offline_periods(stg_rank: DataFrame) -> DataFrame:
    """Times during which a listing was offline: ``listing_id``, ``offline_from``, ``offline_to`` (not included).

    At a snapshot a listing is online if any row of that time says so. An offline state lasts until
    the listing's next snapshot of the day, or to midnight UTC; consecutive ones form one period.
    """
    states = (stg_rank.where(F.col("snapshot_at").isNotNull() & F.col("is_online").isNotNull())
              .groupBy("listing_id", "snapshot_at").agg(F.max("is_online").alias("online"))
              .withColumn("day", F.to_date("snapshot_at")))
    along = Window.partitionBy("listing_id", "day").orderBy("snapshot_at")
    midnight = F.date_add("day", 1).cast("timestamp")
    return (states.withColumn("until", F.coalesce(F.lead("snapshot_at").over(along), midnight))
            .withColumn("since_online", F.sum(F.col("online").cast("int")).over(along)).where(~F.col("online"))
            .groupBy("listing_id", "day", "since_online")
            .agg(F.min("snapshot_at").alias("offline_from"), F.max("until").alias("offline_to"))
            .select("listing_id", "offline_from", "offline_to"))


def _weeks_before(time: str, weeks: Column) -> Column:
    return F.col(time) - F.make_dt_interval(days=7 * weeks)


def offline_lost_orders(stg_orders: DataFrame, stg_rank: DataFrame) -> DataFrame:
    """Per offline period the orders placed in it, those usual at that time, and the difference.

    ``usual_orders`` is the mean over the same period in up to four earlier weeks, of which only
    those count that start at or after the listing's first order (``past_weeks``); without any it is
    NULL, as is ``lost_orders``.

    Periods are cut into the hours they touch and meet the orders by listing and hour, so the
    orders of a busy listing are spread over its hours and each meets only what is near it.
    """
    orders = placed_orders(stg_orders).select("listing_id", "order_id", "placed_at")
    begun = orders.groupBy("listing_id").agg(F.min("placed_at").alias("first_order"))
    weeks = F.filter(F.sequence(F.lit(1), F.lit(PAST_WEEKS)), lambda w: _weeks_before("offline_from", w) >= F.col("first_order"))
    periods = checkpoint(offline_periods(stg_rank).join(begun, "listing_id", "left")
                         .select("listing_id", "offline_from", "offline_to", F.coalesce(weeks, F.array().cast("array<int>")).alias("weeks")))
    windows = (periods.select("*", F.explode(F.concat(F.array(F.lit(0)), "weeks")).alias("week"))
               .withColumn("begin", _weeks_before("offline_from", F.col("week"))).withColumn("end", _weeks_before("offline_to", F.col("week")))
               .withColumn("hour", F.explode(F.sequence(F.date_trunc("hour", "begin"), F.date_trunc("hour", "end"), F.expr("INTERVAL 1 HOUR")))))
    placed = orders.distinct().withColumn("hour", F.date_trunc("hour", "placed_at"))
    counted = (windows.join(placed, ["listing_id", "hour"])
               .where((F.col("placed_at") >= F.col("begin")) & (F.col("placed_at") < F.col("end")))
               .groupBy("listing_id", "offline_from", "week").agg(F.count_distinct("order_id").alias("n"))
               .groupBy("listing_id", "offline_from")
               .agg(F.sum(F.when(F.col("week") == 0, F.col("n"))).alias("orders"), F.sum(F.when(F.col("week") > 0, F.col("n"))).alias("earlier")))
    number = F.size("weeks").cast("long")
    usual = F.when(number > 0, F.coalesce("earlier", F.lit(0)) / number)
    return (periods.join(counted, ["listing_id", "offline_from"], "left")
            .select("listing_id", "offline_from", "offline_to", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    number.alias("past_weeks"), usual.alias("usual_orders"))
            .withColumn("lost_orders", F.when(F.col("past_weeks") > 0, F.greatest(F.col("usual_orders") - F.col("orders"), F.lit(0.0)))))
