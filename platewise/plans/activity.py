"""Listing activity: rows the report cannot show, ratings as of a day, online streaks,
order spans, rating changes and cohort retention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from platewise.functions.metrics import ratio_half_up
from platewise.functions.temporal import PLACEHOLDER_DATE
from platewise.operators.intervals import as_of, consecutive_day_runs
from platewise.plans.models import Models
from platewise.plans.summaries import placed_orders, week_start_of


def dropped_fact_rows(m: Models) -> DataFrame:
    """Daily fact rows outside the report grid, by source and first applicable reason."""
    sources = [
        m.daily_order_counts.select(F.lit("orders").alias("source"), F.col("order_date").alias("d"), "listing_id"),
        m.stg_orders_daily.select(F.lit("totals").alias("source"), F.col("order_date").alias("d"), "listing_id"),
        m.int_daily_ratings.select(F.lit("ratings").alias("source"), F.col("rating_date").alias("d"), "listing_id"),
        m.int_daily_rank.select(F.lit("ranks").alias("source"), F.col("rank_date").alias("d"), "listing_id"),
    ]
    facts = reduce(lambda a, b: a.unionByName(b), sources)
    listings = m.stg_listing.select("listing_id", F.to_date("created_at").alias("_created"), F.lit(True).alias("_known"))
    j = facts.join(listings, "listing_id", "left")
    in_grid = F.col("_known").isNotNull() & F.col("_created").isNotNull() & (F.col("d") >= F.col("_created"))
    reason = (F.when(F.col("d") == F.lit(PLACEHOLDER_DATE), "placeholder_date")
              .when(F.col("_known").isNull(), "unknown_listing")
              .when(F.col("_created").isNull(), "no_created_at")
              .otherwise("before_created"))
    dropped = j.where(~in_grid).withColumn("reason", reason)
    return (dropped.groupBy("source", "reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("listing_id").alias("listings")))


def ratings_as_of(grid: DataFrame, stg_ratings: DataFrame) -> DataFrame:
    """Each grid row with the latest valid rating of its listing on or before the day."""
    g = grid.select("report_date", "listing_id")
    r = as_of(g, stg_ratings, "listing_id", "report_date", "rating_date", ["rating_count", "average_rating"],
              "as_of_date")
    return r.select("report_date", "listing_id", "as_of_date", "rating_count", "average_rating",
                    F.datediff("report_date", "as_of_date").cast("long").alias("days_stale"))


def online_streaks(int_daily_rank: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a listing was online at some snapshot."""
    online_days = int_daily_rank.where(F.col("was_online_any_time")).select("listing_id", "rank_date")
    return consecutive_day_runs(online_days, "listing_id", "rank_date")


def listing_activity_span(stg_orders: DataFrame) -> DataFrame:
    """First and last order day, active days and distinct orders per listing.

    Days and orders are first made distinct per listing, each partially before its shuffle, so a
    listing with a large share of all orders is counted by many tasks.
    """
    o = placed_orders(stg_orders)
    days = (o.select("listing_id", "order_date").distinct().groupBy("listing_id")
            .agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
                 F.count(F.lit(1)).alias("active_days")))
    completed = F.coalesce(F.col("status") == "completed", F.lit(False))
    orders = (o.groupBy("listing_id", "order_id").agg(F.max(completed).alias("_completed")).groupBy("listing_id")
              .agg(F.count(F.lit(1)).alias("orders"), F.count_if("_completed").alias("completed")))
    return days.join(orders, "listing_id")


def rating_change_per_listing(int_daily_ratings: DataFrame) -> DataFrame:
    """Cumulative rating movement between each listing's first and last observed day."""
    agg = (int_daily_ratings.groupBy("listing_id")
           .agg(F.min("rating_date").alias("first_date"), F.max("rating_date").alias("last_date"),
                F.min_by("cumulative_average_rating", "rating_date").alias("first_average"),
                F.max_by("cumulative_average_rating", "rating_date").alias("last_average"),
                F.min_by("cumulative_rating_count", "rating_date").alias("first_count"),
                F.max_by("cumulative_rating_count", "rating_date").alias("last_count"),
                F.count(F.lit(1)).alias("observed_days")))
    return agg.where(F.col("observed_days") >= 2).select(
        "listing_id", "first_date", "last_date", "first_average", "last_average",
        (F.col("last_average") - F.col("first_average")).alias("average_change"), "first_count", "last_count",
        (F.col("last_count") - F.col("first_count")).alias("count_change"), "observed_days")


def cohort_retention(stg_listing: DataFrame, report: DataFrame) -> DataFrame:
    """Share of each monthly creation cohort with counted orders in each report week.

    Cohorts (months) and weeks are calendar units, so both sides of their pairing are small
    and bounded by the span of the data; the pairing is a range join on the broadcast weeks.
    """
    cohort_of = stg_listing.where(F.col("created_at").isNotNull()).select(
        "listing_id", F.trunc(F.to_date("created_at"), "month").alias("cohort_month"))
    sizes = cohort_of.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks = report.select(week_start_of("report_date").alias("week_start")).distinct()
    frame = sizes.join(F.broadcast(weeks), F.col("cohort_month") <= F.col("week_start"))
    active = (report.where(F.col("actual_orders") > 0)
              .select("listing_id", week_start_of("report_date").alias("week_start")).distinct()
              .join(cohort_of, "listing_id")
              .groupBy("cohort_month", "week_start").agg(F.count(F.lit(1)).alias("active_listings")))
    r = frame.join(active, ["cohort_month", "week_start"], "left") \
        .withColumn("active_listings", F.coalesce("active_listings", F.lit(0).cast("long")))
    return r.select("cohort_month", "week_start", "cohort_size", "active_listings",
                    ratio_half_up("active_listings", "cohort_size").alias("retention"))
