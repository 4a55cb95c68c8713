"""Monthly standing of listings among those of their platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from platewise.functions.metrics import ratio_half_up
from platewise.operators.standing import shares_beaten
from platewise.session import checkpoint

#: Standing -> its measure, and whether more of it is better.
STANDINGS = {"orders_standing": ("actual_orders", True), "completion_standing": ("completion_rate", True),
             "rank_standing": ("avg_rank", False), "rating_standing": ("rating", True)}


def listing_peer_benchmark(daily_reporting: DataFrame, stg_rank: DataFrame) -> DataFrame:
    """Per month, platform and listing four measures, and the share of peers that the listing beats in each.

    Peers are the other listings of the same month and platform that have the measure; listings
    without a platform are peers of each other. A standing is NULL without the measure or without peers.
    """
    ranks = (stg_rank.groupBy("listing_id", F.col("rank_date").alias("report_date"))
             .agg(F.sum("rank").alias("ranks"), F.count(F.lit(1)).alias("snapshots")))
    measures = checkpoint(
        daily_reporting.join(ranks, ["listing_id", "report_date"], "left")
        .groupBy(F.trunc("report_date", "month").alias("month"), "platform_id", "listing_id")
        .agg(F.sum("actual_orders").alias("actual_orders"), F.sum("completed_orders").alias("completed"),
             (F.sum("ranks") / F.sum("snapshots")).alias("avg_rank"),
             F.max_by("cumulative_average_rating", F.when(F.col("cumulative_average_rating").isNotNull(), F.col("report_date"))).alias("rating"))
        .select("month", "platform_id", "listing_id", "actual_orders",
                ratio_half_up("completed", "actual_orders").alias("completion_rate"), "avg_rank", "rating"))
    # One row per listing and measure; a struct keeps a missing platform a value like any other.
    long = measures.select("month", "platform_id", "listing_id", F.explode(F.array(*(
        F.struct(F.struct("month", "platform_id", F.lit(name).alias("standing_in")).alias("peers"),
                 (F.col(measure).cast("double") if more else -F.col(measure)).alias("value"))
        for name, (measure, more) in STANDINGS.items()))).alias("m")).select("listing_id", "m.peers", "m.value").where("value IS NOT NULL")
    placed = (long.join(shares_beaten(long, "peers", "value"), ["peers", "value"])
              .groupBy("peers.month", "peers.platform_id", "listing_id")
              .agg(*(F.max(F.when(F.col("peers.standing_in") == name, F.col("standing"))).alias(name) for name in STANDINGS)))
    place = F.struct("month", "platform_id", "listing_id").alias("place")
    return (measures.withColumn("place", place).join(placed.select(place, *STANDINGS), "place", "left")
            .select(*measures.columns, *STANDINGS))
