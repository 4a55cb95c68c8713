"""The daily report: one row per listing and observed day since the listing was created.

Plan shape:

1. Dimensions are joined to listings first (listing -> outlet -> group, listing -> platform),
   at dimension size, before anything is multiplied by dates.
2. The four daily fact models are merged into one relation keyed by (date, listing) with a
   union and one aggregation. Weather, which is keyed by outlet, is moved onto its listings
   first, so the large grid is shuffled once, not once per fact.
3. The observed dates (the spine) come from that merged relation, which is materialised once
   in the shared checkpoint folder so that the raw facts are read a single time.
4. The grid pairs each listing with the dates on or after its creation day: a range join
   against the broadcast spine, whose size is checked first (one distinct value per calendar
   day); past the limit it is built by expanding each listing's date range and an equi-join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from platewise.functions.metrics import (order_volume_tier, rating_tier, ratio_half_up,
                                         temperature_category, wind_category)
from platewise.plans.models import Models
from platewise.plans.staging import valid_rank_rows, valid_rating_rows, valid_total_rows
from platewise.session import checkpoint
from platewise.sources.tables import VersionedTable

# Most dates the spine may hold for the broadcast range join (about 550 years of days).
MAX_BROADCAST_DATES = 200_000

REPORT_COLUMNS = [
    "report_date", "listing_id", "outlet_id", "platform_id", "org_id", "org_name", "outlet_name",
    "outlet_latitude", "outlet_longitude", "platform_name", "platform_group", "country_code",
    "aggregated_orders", "actual_orders", "completed_orders", "cancelled_orders", "completion_rate",
    "cumulative_rating_count", "cumulative_average_rating", "daily_new_ratings", "daily_rating_delta",
    "avg_daily_rank", "best_rank_of_day", "worst_rank_of_day", "was_online", "online_percentage",
    "avg_temperature", "min_temperature", "max_temperature", "avg_wind_speed", "max_wind_speed",
    "avg_humidity", "max_humidity", "weather_reading_count", "rating_tier", "order_volume_tier",
    "temperature_category", "wind_category", "loaded_at",
]


def listing_directory(m: Models) -> DataFrame:
    """Each current listing with its outlet, restaurant group and platform attributes."""
    outlets = m.stg_outlet.select("outlet_id", "outlet_name", "latitude", "longitude",
                                  F.col("org_id").alias("_outlet_org_id"))
    orgs = m.stg_org.select(F.col("org_id"), "org_name")
    platforms = m.stg_platform.select("platform_id", "platform_name", "platform_group", "country_code")
    d = (m.stg_listing
         .join(outlets, "outlet_id", "left")
         .join(orgs, F.col("_outlet_org_id") == orgs["org_id"], "left")
         .join(platforms, "platform_id", "left"))
    return d.select("listing_id", "outlet_id", "platform_id", "created_at", "outlet_name", "latitude",
                    "longitude", "org_id", "org_name", "platform_name", "platform_group", "country_code")


def report_facts(m: Models) -> DataFrame:
    """All daily facts of a listing-day in one row; ``_activity`` marks order, rating or
    rank data (weather alone does not make a report day)."""
    orders = m.int_daily_orders.select(
        F.col("order_date").alias("report_date"), "listing_id", "aggregated_orders", "actual_orders",
        "completed_orders", "cancelled_orders", F.lit(1).alias("_activity"))
    ratings = m.int_daily_ratings.select(
        F.col("rating_date").alias("report_date"), "listing_id", "cumulative_rating_count",
        "cumulative_average_rating", F.col("daily_rating_count_delta").alias("daily_new_ratings"),
        "daily_rating_delta", F.lit(1).alias("_activity"))
    ranks = m.int_daily_rank.select(
        F.col("rank_date").alias("report_date"), "listing_id", "avg_daily_rank",
        F.col("min_daily_rank").alias("best_rank_of_day"), F.col("max_daily_rank").alias("worst_rank_of_day"),
        F.col("was_online_any_time").alias("was_online"), F.col("online_snapshot_count").alias("_online"),
        F.col("rank_snapshot_count").alias("_snapshots"), F.lit(1).alias("_activity"))
    listing_outlets = m.stg_listing.where(F.col("outlet_id").isNotNull()).select("listing_id", "outlet_id")
    weather = (m.int_daily_weather.join(listing_outlets, "outlet_id")
               .select(F.col("weather_date").alias("report_date"), "listing_id", "avg_temperature",
                       "min_temperature", "max_temperature", "avg_wind_speed", "max_wind_speed",
                       "avg_humidity", "max_humidity", "weather_reading_count"))
    merged = (orders.unionByName(ratings, allowMissingColumns=True)
              .unionByName(ranks, allowMissingColumns=True)
              .unionByName(weather, allowMissingColumns=True))
    value_cols = [c for c in merged.columns if c not in ("report_date", "listing_id")]
    return merged.groupBy("report_date", "listing_id").agg(*[F.max(c).alias(c) for c in value_cols])


def spine_of(facts: DataFrame) -> DataFrame:
    """The observed report dates among merged facts."""
    return facts.where(F.col("_activity") == 1).select("report_date").distinct()


@dataclass
class SpineStats:
    dates: int
    first: dt.date | None
    last: dt.date | None


def spine_stats(spine: DataFrame) -> SpineStats:
    """Size and range of the spine; one row reaches the driver."""
    row = spine.agg(F.count(F.lit(1)).alias("n"), F.min("report_date").alias("lo"),
                    F.max("report_date").alias("hi")).first()
    return SpineStats(int(row["n"]), row["lo"], row["hi"])


def date_grid(spine: DataFrame, listings: DataFrame, stats: SpineStats | None = None) -> DataFrame:
    """Pair each listing with every spine date on or after the UTC day it was created.

    Listings without a creation time give no rows. Columns of ``listings`` are carried along.
    """
    stats = stats or spine_stats(spine)
    rows = listings.where(F.col("created_at").isNotNull()).withColumn("_created_date", F.to_date("created_at"))
    if stats.dates == 0:
        return rows.limit(0).withColumn("report_date", F.lit(None).cast("date")).drop("_created_date")
    if stats.dates <= MAX_BROADCAST_DATES:
        grid = rows.join(F.broadcast(spine), F.col("report_date") >= F.col("_created_date"), "inner")
    else:
        start = F.greatest(F.col("_created_date"), F.lit(stats.first))
        expanded = (rows.where(F.col("_created_date") <= F.lit(stats.last))
                    .withColumn("report_date", F.explode(F.sequence(start, F.lit(stats.last)))))
        grid = expanded.join(spine, "report_date", "inner")
    return grid.drop("_created_date")


def date_spine(m: Models) -> DataFrame:
    """Every date with orders, daily totals, ratings or rank data for any listing.

    Choosing among versions of a day's rows never removes the day, so the dates are taken from the
    valid rows before that: each task sends its distinct dates and nothing is sorted.
    """
    dates = (m.stg_orders.select(F.col("order_date").alias("report_date"))
             .union(valid_total_rows(m.raw["orders_daily"]).select("order_date"))
             .union(valid_rating_rows(m.raw["ratings_agg"]).select("rating_date"))
             .union(valid_rank_rows(m.raw["rank_snapshots"]).select("rank_date")))
    return dates.distinct()


def listing_date_grid(m: Models) -> DataFrame:
    """Listing-days of the report: listing attributes kept narrow to the grid's columns."""
    listings = m.stg_listing.select("listing_id", "outlet_id", "platform_id", "created_at")
    # The spine is read twice (its size, then the join); it holds one row per day, so it is
    # materialised rather than computed from the facts twice.
    grid = date_grid(checkpoint(date_spine(m)), listings)
    return grid.select("report_date", "listing_id", "outlet_id", "platform_id")


def default_loaded_at(stats: SpineStats) -> dt.datetime | None:
    """When no load time is given: midnight UTC after the last report day, so that rebuilding
    the report over the same input gives the same rows."""
    return None if stats.last is None else dt.datetime.combine(stats.last + dt.timedelta(days=1), dt.time())


def build_daily_reporting(m: Models, loaded_at: dt.datetime | None = None,
                          materialize: bool = True, spine: DataFrame | None = None) -> DataFrame:
    """The flagship report over the models of one set of raw tables.

    The report days are those with any activity in the models, or those of ``spine`` (``report_date``).
    """
    facts = report_facts(m)
    if materialize:
        facts = checkpoint(facts)
    spine = spine_of(facts) if spine is None else spine
    stats = spine_stats(spine)
    loaded = loaded_at if loaded_at is not None else default_loaded_at(stats)
    grid = date_grid(spine, listing_directory(m), stats)
    r = grid.join(facts, ["report_date", "listing_id"], "left")
    zero = F.lit(0).cast("long")
    return r.select(
        "report_date", "listing_id", "outlet_id", "platform_id", "org_id", "org_name", "outlet_name",
        F.col("latitude").alias("outlet_latitude"), F.col("longitude").alias("outlet_longitude"),
        "platform_name", "platform_group", "country_code",
        F.coalesce("aggregated_orders", zero).alias("aggregated_orders"),
        F.coalesce("actual_orders", zero).alias("actual_orders"),
        F.coalesce("completed_orders", zero).alias("completed_orders"),
        F.coalesce("cancelled_orders", zero).alias("cancelled_orders"),
        ratio_half_up(F.coalesce("completed_orders", zero), F.coalesce("actual_orders", zero)).alias("completion_rate"),
        "cumulative_rating_count", "cumulative_average_rating",
        F.coalesce("daily_new_ratings", zero).alias("daily_new_ratings"), "daily_rating_delta",
        "avg_daily_rank", "best_rank_of_day", "worst_rank_of_day", "was_online",
        ratio_half_up("_online", "_snapshots").alias("online_percentage"),
        "avg_temperature", "min_temperature", "max_temperature", "avg_wind_speed", "max_wind_speed",
        "avg_humidity", "max_humidity", "weather_reading_count",
        rating_tier("cumulative_average_rating").alias("rating_tier"),
        order_volume_tier(F.coalesce("actual_orders", zero)).alias("order_volume_tier"),
        temperature_category("avg_temperature").alias("temperature_category"),
        wind_category("avg_wind_speed").alias("wind_category"),
        F.lit(loaded).cast("timestamp").alias("loaded_at"),
    )


def store_report(report_df: DataFrame, path: str) -> DataFrame:
    """Replace the stored report at ``path`` as a whole and return it as stored.

    Rows are sorted by date within each file, so the Parquet statistics let readers of a few
    days skip the other row groups, without one folder (and one small file per task) per day.
    Each report is a new version beside the old one and becomes current once it is complete, so
    a rebuild that fails leaves the previous report readable.
    """
    table = VersionedTable(report_df.sparkSession, path)
    table.commit(report_df.sortWithinPartitions("report_date", "listing_id"), (table.current_version() or 0) + 1)
    return table.read().select(*REPORT_COLUMNS)
