"""Version history of dimensions, restatements of reported totals and source freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from platewise.functions.temporal import parse_iso_date, parse_utc_text
from platewise.functions.text import strip_ws
from platewise.operators.dedup import keep_first
from platewise.operators.intervals import validity_intervals
from platewise.plans.staging import outlet_version_order, valid_outlet_rows


def outlet_history(outlet: DataFrame) -> DataFrame:
    """Validity intervals of each outlet's valid, timestamped versions."""
    rows = valid_outlet_rows(outlet).withColumn("_ts", parse_utc_text("timestamp")).where(F.col("_ts").isNotNull())
    versions = keep_first(rows, ["id", "_ts"], outlet_version_order()).select(
        F.col("id").alias("outlet_id"), "org_id", strip_ws("name").alias("outlet_name"), "latitude", "longitude",
        F.col("_ts").alias("valid_from"))
    return validity_intervals(versions, "outlet_id", "valid_from")


def listing_history(listing: DataFrame) -> DataFrame:
    """Validity intervals of each listing's versions: its outlet and platform over time."""
    rows = (listing.where(F.col("id").isNotNull()).withColumn("_ts", parse_utc_text("timestamp"))
            .where(F.col("_ts").isNotNull()))
    versions = keep_first(rows, ["id", "_ts"], [F.col("outlet_id").asc_nulls_first(),
                                                F.col("platform_id").asc_nulls_first()]) \
        .select(F.col("id").alias("listing_id"), "outlet_id", "platform_id", F.col("_ts").alias("valid_from"))
    return validity_intervals(versions, "listing_id", "valid_from")


def _reports(orders_daily: DataFrame) -> DataFrame:
    return (orders_daily.where(F.col("date").isNotNull() & F.col("listing_id").isNotNull()
                               & F.col("timestamp").isNotNull())
            .select(parse_iso_date("date").alias("order_date"), "listing_id", "orders",
                    parse_utc_text("timestamp").alias("reported_at"))
            .where(F.col("order_date").isNotNull() & F.col("reported_at").isNotNull()))


def restatement_log(orders_daily: DataFrame) -> DataFrame:
    """Per listing-day: how many reports, first and last report time and total, and how late
    the last one came (whole hours after the end of the day)."""
    r = _reports(orders_daily)
    missing = F.when(F.col("orders").isNull(), 1).otherwise(0)
    first_key = F.struct(F.col("reported_at"), missing.alias("m"), (-F.col("orders")).alias("o"),
                         F.col("orders").alias("v"))
    last_key = F.struct(F.col("reported_at"), (1 - missing).alias("m"), F.col("orders").alias("v"))
    agg = (r.groupBy("order_date", "listing_id")
           .agg(F.count(F.lit(1)).alias("reports"), F.min("reported_at").alias("first_reported_at"),
                F.max("reported_at").alias("last_reported_at"),
                F.min(first_key).getField("v").alias("first_total"),
                F.max(last_key).getField("v").alias("last_total")))
    day_end = F.unix_seconds(F.date_add("order_date", 1).cast("timestamp"))
    return agg.select("order_date", "listing_id", "reports", "first_reported_at", "last_reported_at",
                      "first_total", "last_total", (F.col("last_total") - F.col("first_total")).alias("net_change"),
                      F.floor((F.unix_seconds("last_reported_at") - day_end) / 3600).cast("long").alias("hours_late"))


def report_lag_profile(orders_daily: DataFrame) -> DataFrame:
    """Reports and listings per order day and lag in days."""
    r = _reports(orders_daily).withColumn(
        "lag_days", F.datediff(F.to_date("reported_at"), F.col("order_date")).cast("long"))
    return (r.groupBy("order_date", "lag_days")
            .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("listing_id").alias("listings")))


def duplicate_order_report(listing_orders: DataFrame) -> DataFrame:
    """Order ids on more than one raw row and how their rows differ."""
    rows = listing_orders.where(F.col("order_id").isNotNull())
    # Most ids have one row; they go before anything is counted per column.
    repeated = rows.groupBy("order_id").count().where(F.col("count") >= 2).select("order_id")
    rows = rows.join(repeated, "order_id", "left_semi")
    # Collapse exact repeats first; the remaining distinct rows carry their multiplicity.
    distinct_rows = rows.groupBy("order_id", "listing_id", "placed_at", "status").agg(F.count(F.lit(1)).alias("n"))
    agg = (distinct_rows.groupBy("order_id")
           .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("_distinct"),
                F.count_distinct(F.lower(strip_ws("status"))).alias("statuses"),
                F.count_distinct("listing_id").alias("listings"),
                F.count_distinct("placed_at").alias("placements")))
    return agg.select("order_id", "rows", (F.col("rows") - F.col("_distinct")).alias("exact_repeats"), "statuses",
                      "listings", "placements")


def late_snapshot_report(stg_rank: DataFrame) -> DataFrame:
    """Rank snapshots taken on another UTC day than the one they are filed under."""
    s = stg_rank.where(F.col("snapshot_at").isNotNull() & (F.to_date("snapshot_at") != F.col("rank_date")))
    return s.select("listing_id", "rank_date", "snapshot_at",
                    F.datediff(F.to_date("snapshot_at"), F.col("rank_date")).cast("long").alias("days_late"))


def data_freshness(listing_orders: DataFrame, orders_daily: DataFrame, rank_snapshots: DataFrame,
                   ratings_agg: DataFrame, weather: DataFrame) -> DataFrame:
    """Latest activity time and row count of each raw source."""
    def one(df: DataFrame, source: str, latest) -> DataFrame:
        return df.agg(F.max(latest).alias("latest_at"), F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(source).alias("source"), F.col("latest_at").cast("timestamp").alias("latest_at"), "rows")
    parts = [one(listing_orders, "listing_orders", parse_utc_text("placed_at")),
             one(orders_daily, "orders_daily", parse_utc_text("timestamp")),
             one(rank_snapshots, "rank_snapshots", parse_utc_text("timestamp")),
             one(ratings_agg, "ratings_agg", parse_iso_date("date").cast("timestamp")),
             one(weather, "weather", F.col("timestamp"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backfill_date_range(listing_orders: DataFrame, orders_daily: DataFrame, rank_snapshots: DataFrame,
                        ratings_agg: DataFrame) -> DataFrame:
    """Earliest and latest activity date over every raw fact row, as YYYY-MM-DD text.

    Unreadable placement times are ignored here (never replaced by 1970-01-01)."""
    dates = (listing_orders.select(F.to_date(parse_utc_text("placed_at")).alias("d"))
             .unionByName(orders_daily.select(parse_iso_date("date").alias("d")))
             .unionByName(rank_snapshots.select(parse_iso_date("date").alias("d")))
             .unionByName(ratings_agg.select(parse_iso_date("date").alias("d"))))
    return dates.agg(F.date_format(F.min("d"), "yyyy-MM-dd").alias("min_date"),
                     F.date_format(F.max("d"), "yyyy-MM-dd").alias("max_date"))
