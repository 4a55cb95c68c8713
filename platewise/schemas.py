"""Declared schemas of the raw tables.

Temporal columns of the extracts stay text until staging parses them, so that bad values can
be counted and handled instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_DDL = {
    "org": "id BIGINT, name STRING, timestamp STRING",
    "platform": "id BIGINT, `group` STRING, name STRING, country STRING",
    "outlet": "id BIGINT, org_id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, timestamp STRING",
    "listing": "id BIGINT, outlet_id BIGINT, platform_id BIGINT, timestamp STRING",
    "listing_orders": "order_id BIGINT, listing_id BIGINT, placed_at STRING, status STRING",
    "orders_daily": "date STRING, listing_id BIGINT, orders BIGINT, timestamp STRING",
    "rank_snapshots": "listing_id BIGINT, date STRING, timestamp STRING, is_online BOOLEAN, rank BIGINT",
    "ratings_agg": "date STRING, listing_id BIGINT, cnt_ratings BIGINT, avg_rating DOUBLE",
    "weather": ("outlet_id BIGINT, timestamp TIMESTAMP, temperature_2m DOUBLE, "
                "relative_humidity_2m DOUBLE, wind_speed_10m DOUBLE"),
    "weather_responses": ("request_id BIGINT, outlet_id BIGINT, latitude DOUBLE, longitude DOUBLE, "
                          "start_date STRING, end_date STRING, status_code BIGINT, body STRING, "
                          "error STRING, fetched_at TIMESTAMP"),
}

# The eight tables that arrive as CSV extracts; weather comes from the weather service.
EXTRACT_TABLES = ["org", "platform", "outlet", "listing", "listing_orders", "orders_daily",
                  "rank_snapshots", "ratings_agg"]

# The weather table as stored: the outlet and the hour are required.
WEATHER_TABLE_SCHEMA = T.StructType([
    T.StructField("outlet_id", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("temperature_2m", T.DoubleType(), True),
    T.StructField("relative_humidity_2m", T.DoubleType(), True),
    T.StructField("wind_speed_10m", T.DoubleType(), True),
])

# The part of a weather service answer that is read: parallel hourly arrays.
WEATHER_BODY_SCHEMA = T.StructType([
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
        T.StructField("relative_humidity_2m", T.ArrayType(T.DoubleType())),
        T.StructField("wind_speed_10m", T.ArrayType(T.DoubleType())),
    ])),
])

WEATHER_MEASURES = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m"]
