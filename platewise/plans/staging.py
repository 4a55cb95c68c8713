"""Staging models: one cleaned, typed, deduplicated relation per raw table.

Validation always comes before the choice of a version, so an older valid row beats a newer
invalid one. Where two versions tie on the declared order, the remaining columns break the tie
so that the result never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from platewise.functions.temporal import parse_iso_date, parse_placed_at, parse_utc_text
from platewise.functions.text import strip_ws
from platewise.operators.dedup import keep_first

ACCEPTED_STATUSES = ["completed", "cancelled", "pending", "processing"]


def stg_org(org: DataFrame) -> DataFrame:
    """Current version of each restaurant group with its name trimmed."""
    rows = org.where(F.col("id").isNotNull()).withColumn("_ts", parse_utc_text("timestamp"))
    latest = keep_first(rows, ["id"], [F.col("_ts").desc_nulls_last(), F.col("name").asc_nulls_first()])
    return latest.select(F.col("id").alias("org_id"), strip_ws("name").alias("org_name"),
                         F.col("_ts").alias("created_at"))


def stg_platform(platform: DataFrame) -> DataFrame:
    """Platforms with trimmed text and an upper-case country code; repeated ids stay."""
    return platform.where(F.col("id").isNotNull()).select(
        F.col("id").alias("platform_id"),
        strip_ws(F.col("group")).alias("platform_group"),
        strip_ws("name").alias("platform_name"),
        F.upper(strip_ws("country")).alias("country_code"),
    )


def valid_outlet_rows(outlet: DataFrame) -> DataFrame:
    """Outlet rows with an id and both coordinates in range (bounds included)."""
    return outlet.where(F.col("id").isNotNull()
                        & F.col("latitude").between(-90.0, 90.0)
                        & F.col("longitude").between(-180.0, 180.0))


def outlet_version_order() -> list:
    """Latest timestamp first (NULL last), then untrimmed name, org, latitude, longitude."""
    return [F.col("_ts").desc_nulls_last(), F.col("name").asc_nulls_first(),
            F.col("org_id").asc_nulls_first(), F.col("latitude").asc_nulls_first(),
            F.col("longitude").asc_nulls_first()]


def stg_outlet(outlet: DataFrame) -> DataFrame:
    """Current valid version of each outlet."""
    rows = valid_outlet_rows(outlet).withColumn("_ts", parse_utc_text("timestamp"))
    latest = keep_first(rows, ["id"], outlet_version_order())
    return latest.select(F.col("id").alias("outlet_id"), "org_id", strip_ws("name").alias("outlet_name"),
                         "latitude", "longitude", F.col("_ts").alias("created_at"))


def stg_listing(listing: DataFrame) -> DataFrame:
    """Latest version of each listing; its timestamp is the listing's creation time."""
    rows = listing.where(F.col("id").isNotNull()).withColumn("_ts", parse_utc_text("timestamp"))
    latest = keep_first(rows, ["id"], [F.col("_ts").desc_nulls_last(), F.col("outlet_id").asc_nulls_first(),
                                       F.col("platform_id").asc_nulls_first()])
    return latest.select(F.col("id").alias("listing_id"), "outlet_id", "platform_id",
                         F.col("_ts").alias("created_at"))


def stg_orders(listing_orders: DataFrame) -> DataFrame:
    """Order events with a UTC placement time (1970-01-01 when unreadable), its date and a
    trimmed lower-case status. Repeated events are kept."""
    placed = parse_placed_at("placed_at")
    return (listing_orders
            .where(F.col("order_id").isNotNull() & F.col("listing_id").isNotNull())
            .select("order_id", "listing_id", placed.alias("placed_at"),
                    F.lower(strip_ws("status")).alias("status"))
            .select("order_id", "listing_id", "placed_at", F.to_date("placed_at").alias("order_date"), "status"))


def valid_total_rows(orders_daily: DataFrame) -> DataFrame:
    """Reported totals with a listing and a readable day."""
    return (orders_daily.where(F.col("date").isNotNull() & F.col("listing_id").isNotNull())
            .select(parse_iso_date("date").alias("order_date"), "listing_id",
                    F.col("orders").alias("daily_orders"), parse_utc_text("timestamp").alias("snapshot_at"))
            .where(F.col("order_date").isNotNull()))


def stg_orders_daily(orders_daily: DataFrame) -> DataFrame:
    """The last-reported total per listing and day: latest report, then the larger total."""
    return keep_first(valid_total_rows(orders_daily), ["order_date", "listing_id"],
                      [F.col("snapshot_at").desc_nulls_last(), F.col("daily_orders").desc_nulls_last()]) \
        .select("order_date", "listing_id", "daily_orders", "snapshot_at")


def valid_rank_rows(rank_snapshots: DataFrame) -> DataFrame:
    """Snapshots with a listing, a readable day and a rank of at least 0."""
    return (rank_snapshots
            .where(F.col("listing_id").isNotNull() & F.col("date").isNotNull() & (F.col("rank") >= 0))
            .select("listing_id", parse_iso_date("date").alias("rank_date"),
                    parse_utc_text("timestamp").alias("snapshot_at"), "is_online", "rank")
            .where(F.col("rank_date").isNotNull()))


def stg_rank(rank_snapshots: DataFrame) -> DataFrame:
    """One rank snapshot per listing, day and snapshot time: the best rank, online first."""
    return keep_first(valid_rank_rows(rank_snapshots), ["listing_id", "rank_date", "snapshot_at"],
                      [F.col("rank").asc(), F.col("is_online").desc_nulls_last()])


def valid_rating_rows(ratings_agg: DataFrame) -> DataFrame:
    """Ratings with a listing, a readable day, a count of at least 0 and an average from 0 to 5."""
    return (ratings_agg
            .where(F.col("date").isNotNull() & F.col("listing_id").isNotNull()
                   & (F.col("cnt_ratings") >= 0) & F.col("avg_rating").between(0.0, 5.0))
            .select(parse_iso_date("date").alias("rating_date"), "listing_id",
                    F.col("cnt_ratings").alias("rating_count"), F.col("avg_rating").alias("average_rating"))
            .where(F.col("rating_date").isNotNull()))


def stg_ratings_agg(ratings_agg: DataFrame) -> DataFrame:
    """One valid cumulative rating per listing and day: the largest count, then average."""
    return keep_first(valid_rating_rows(ratings_agg), ["rating_date", "listing_id"],
                      [F.col("rating_count").desc(), F.col("average_rating").desc()])


def stg_weather(weather: DataFrame) -> DataFrame:
    """Weather readings with their UTC date and hour; repeated readings are kept."""
    return (weather.where(F.col("outlet_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("outlet_id", F.col("timestamp").alias("weather_timestamp"),
                    F.to_date("timestamp").alias("weather_date"),
                    F.hour("timestamp").cast("long").alias("weather_hour"),
                    "wind_speed_10m", "temperature_2m", "relative_humidity_2m"))
