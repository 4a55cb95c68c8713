"""The staging and daily models as SQL text, for views that read the raw tables at each query.

A view made from a DataFrame keeps the files it was planned on; these are resolved anew whenever
they are queried, so they follow every reload of the raw tables. Each gives the rows of the
function of the same name in ``staging`` or ``daily``.
"""

from __future__ import annotations

from collections.abc import Callable

from platewise.functions.temporal import DATE_TEXT_PATTERN, TIMESTAMP_TEXT_PATTERN
from platewise.functions.text import WHITESPACE_CHARS

_SPACE = "".join(f"\\u{ord(c):04x}" for c in WHITESPACE_CHARS)


def _trim(column: str) -> str:
    return f"trim(BOTH '{_SPACE}' FROM {column})"


def _instant(column: str) -> str:
    return f"CASE WHEN {column} RLIKE r'{TIMESTAMP_TEXT_PATTERN}' THEN try_cast({column} AS TIMESTAMP) END"


def _day(column: str) -> str:
    return f"CASE WHEN {column} RLIKE r'{DATE_TEXT_PATTERN}' THEN try_cast({column} AS DATE) END"


def _first(rows: str, keys: str, order: str, columns: str) -> str:
    """The first row of each key under an order."""
    return (f"SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS pick "
            f"FROM ({rows})) WHERE pick = 1")


def view_texts(raw: Callable[[str], str], view: Callable[[str], str]) -> dict[str, str]:
    """The query of every view in dependency order.

    ``raw`` names a raw table in SQL and ``view`` an earlier view.
    """
    return {
        "stg_org": _first(
            f"SELECT id, name, {_instant('`timestamp`')} AS ts FROM {raw('org')} WHERE id IS NOT NULL",
            "id", "ts DESC NULLS LAST, name ASC NULLS FIRST",
            f"id AS org_id, {_trim('name')} AS org_name, ts AS created_at"),
        "stg_platform": f"""
            SELECT id AS platform_id, {_trim('`group`')} AS platform_group, {_trim('name')} AS platform_name,
                   upper({_trim('country')}) AS country_code
            FROM {raw('platform')} WHERE id IS NOT NULL""",
        "stg_outlet": _first(
            f"""SELECT id, org_id, name, latitude, longitude, {_instant('`timestamp`')} AS ts FROM {raw('outlet')}
                WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180""",
            "id", "ts DESC NULLS LAST, name ASC NULLS FIRST, org_id ASC NULLS FIRST, latitude, longitude",
            f"id AS outlet_id, org_id, {_trim('name')} AS outlet_name, latitude, longitude, ts AS created_at"),
        "stg_listing": _first(
            f"SELECT id, outlet_id, platform_id, {_instant('`timestamp`')} AS ts FROM {raw('listing')} WHERE id IS NOT NULL",
            "id", "ts DESC NULLS LAST, outlet_id ASC NULLS FIRST, platform_id ASC NULLS FIRST",
            "id AS listing_id, outlet_id, platform_id, ts AS created_at"),
        "stg_orders": f"""
            SELECT order_id, listing_id, placed AS placed_at, to_date(placed) AS order_date, status
            FROM (SELECT order_id, listing_id, lower({_trim('status')}) AS status,
                         coalesce({_instant('placed_at')}, TIMESTAMP '1970-01-01 00:00:00') AS placed
                  FROM {raw('listing_orders')} WHERE order_id IS NOT NULL AND listing_id IS NOT NULL)""",
        "stg_orders_daily": _first(
            f"""SELECT {_day('`date`')} AS order_date, listing_id, orders AS daily_orders,
                       {_instant('`timestamp`')} AS snapshot_at
                FROM {raw('orders_daily')} WHERE listing_id IS NOT NULL AND {_day('`date`')} IS NOT NULL""",
            "order_date, listing_id", "snapshot_at DESC NULLS LAST, daily_orders DESC NULLS LAST",
            "order_date, listing_id, daily_orders, snapshot_at"),
        "stg_rank": _first(
            f"""SELECT listing_id, {_day('`date`')} AS rank_date, {_instant('`timestamp`')} AS snapshot_at,
                       is_online, `rank`
                FROM {raw('rank_snapshots')}
                WHERE listing_id IS NOT NULL AND `rank` >= 0 AND {_day('`date`')} IS NOT NULL""",
            "listing_id, rank_date, snapshot_at", "`rank`, is_online DESC NULLS LAST",
            "listing_id, rank_date, snapshot_at, is_online, `rank`"),
        "stg_ratings_agg": _first(
            f"""SELECT {_day('`date`')} AS rating_date, listing_id, cnt_ratings AS rating_count,
                       avg_rating AS average_rating
                FROM {raw('ratings_agg')}
                WHERE listing_id IS NOT NULL AND cnt_ratings >= 0 AND avg_rating BETWEEN 0 AND 5
                  AND {_day('`date`')} IS NOT NULL""",
            "rating_date, listing_id", "rating_count DESC, average_rating DESC",
            "rating_date, listing_id, rating_count, average_rating"),
        "stg_weather": f"""
            SELECT outlet_id, CAST(`timestamp` AS TIMESTAMP) AS weather_timestamp, to_date(`timestamp`) AS weather_date,
                   CAST(hour(`timestamp`) AS BIGINT) AS weather_hour, wind_speed_10m, temperature_2m, relative_humidity_2m
            FROM {raw('weather')} WHERE outlet_id IS NOT NULL AND `timestamp` IS NOT NULL""",
        "int_daily_orders": f"""
            SELECT order_date, listing_id, coalesce(max(reported), 0) AS aggregated_orders,
                   coalesce(max(counted), 0) AS actual_orders, coalesce(max(completed), 0) AS completed_orders,
                   coalesce(max(cancelled), 0) AS cancelled_orders
            FROM (SELECT order_date, listing_id, daily_orders AS reported, NULL AS counted, NULL AS completed,
                         NULL AS cancelled
                  FROM {view('stg_orders_daily')}
                  UNION ALL
                  SELECT order_date, listing_id, NULL, count(*), count_if(completed), count_if(cancelled)
                  FROM (SELECT order_date, listing_id, order_id, bool_or(status = 'completed') AS completed,
                               bool_or(status = 'cancelled') AS cancelled
                        FROM {view('stg_orders')} GROUP BY order_date, listing_id, order_id)
                  GROUP BY order_date, listing_id)
            GROUP BY order_date, listing_id""",
        "int_daily_rank": f"""
            SELECT rank_date, listing_id, avg(`rank`) AS avg_daily_rank, min(`rank`) AS min_daily_rank,
                   max(`rank`) AS max_daily_rank, count(*) AS rank_snapshot_count,
                   count_if(is_online) AS online_snapshot_count, count_if(NOT is_online) AS offline_snapshot_count,
                   count_if(is_online) > 0 AS was_online_any_time
            FROM {view('stg_rank')} GROUP BY rank_date, listing_id""",
        "int_daily_ratings": f"""
            SELECT rating_date, listing_id, rating_count AS cumulative_rating_count,
                   average_rating AS cumulative_average_rating,
                   rating_count - lag(rating_count, 1, 0) OVER days AS daily_rating_count_delta,
                   average_rating - lag(average_rating) OVER days AS daily_rating_delta
            FROM {view('stg_ratings_agg')} WINDOW days AS (PARTITION BY listing_id ORDER BY rating_date)""",
        "int_daily_weather": f"""
            SELECT weather_date, outlet_id, avg(wind_speed_10m) AS avg_wind_speed, max(wind_speed_10m) AS max_wind_speed,
                   avg(temperature_2m) AS avg_temperature, min(temperature_2m) AS min_temperature,
                   max(temperature_2m) AS max_temperature, avg(relative_humidity_2m) AS avg_humidity,
                   max(relative_humidity_2m) AS max_humidity, count(*) AS weather_reading_count
            FROM {view('stg_weather')} GROUP BY weather_date, outlet_id""",
        "int_hourly_weather": f"""
            SELECT weather_date, weather_hour, outlet_id, avg(wind_speed_10m) AS avg_wind_speed,
                   avg(temperature_2m) AS avg_temperature, avg(relative_humidity_2m) AS avg_humidity,
                   count(*) AS reading_count
            FROM {view('stg_weather')} GROUP BY weather_date, weather_hour, outlet_id""",
    }
