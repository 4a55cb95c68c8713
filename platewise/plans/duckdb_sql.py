"""Independent SQL statements, for DuckDB, of what the models and jobs return.

Each constant is one self-contained query over the raw tables registered as views under their
own names (``org``, ``listing_orders``, ...). The tests run them in DuckDB and compare the
result with the Spark jobs. Shared pieces (text parsing, the staging models) are written once
as SQL fragments and spliced into the statements.
"""

from __future__ import annotations

# Characters removed at both ends of text: ASCII white space, NEL and Unicode separators.
_WS_CHARS = ("\t\n\x0b\x0c\r\x85\x20\xa0\u1680"
             "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
             "\u2028\u2029\u202f\u205f\u3000")
_TS_RE = (r"\d{4}-\d{2}-\d{2}(?:[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
          r"(?:Z|[+-](?:0\d|1[0-8]):[0-5]\d)?)?")


def _strip(col: str) -> str:
    return f"trim({col}, " + " || ".join(f"chr({ord(ch)})" for ch in _WS_CHARS) + ")"


def _date(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({col} AS DATE) END)"


def _ts(col: str) -> str:
    d = f"try_cast(substr({col}, 1, 10) AS DATE)"
    h = f"(CASE WHEN length({col}) >= 16 THEN try_cast(substr({col}, 12, 2) AS BIGINT) ELSE 0 END)"
    mi = f"(CASE WHEN length({col}) >= 16 THEN try_cast(substr({col}, 15, 2) AS BIGINT) ELSE 0 END)"
    s = (f"(CASE WHEN length({col}) >= 16 AND substr({col}, 17, 1) = ':' "
         f"THEN try_cast(substr({col}, 18, 2) AS BIGINT) ELSE 0 END)")
    frac = f"regexp_extract({col}, '^[^.]*\\.(\\d+)', 1)"
    us = f"(CASE WHEN {frac} <> '' THEN CAST(rpad(substr({frac}, 1, 6), 6, '0') AS BIGINT) ELSE 0 END)"
    off = f"regexp_extract({col}, '([+-])(\\d{{2}}):(\\d{{2}})$', 0)"
    off_s = (f"(CASE WHEN length({col}) >= 16 AND {off} <> '' THEN "
             f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
             f"(CAST(substr({off}, 2, 2) AS BIGINT) * 3600 + CAST(substr({off}, 5, 2) AS BIGINT) * 60) ELSE 0 END)")
    micros = f"((date_diff('day', DATE '1970-01-01', {d}) * 86400 + {h} * 3600 + {mi} * 60 + {s} - {off_s}) * 1000000 + {us})"
    return (f"(CASE WHEN regexp_full_match({col}, '{_TS_RE}') AND {d} IS NOT NULL "
            f"THEN make_timestamp({micros}) END)")


def _ratio(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) > 0 THEN ((20000 * ({n}) + ({d})) // (2 * ({d})))::DOUBLE / 10000 END)"


STG_ORG_CTE = f"""stg_org AS (
  SELECT id AS org_id, {_strip('name')} AS org_name, ts AS created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, name ASC NULLS FIRST) AS rn
    FROM (SELECT *, {_ts('"timestamp"')} AS ts FROM org WHERE id IS NOT NULL)) WHERE rn = 1)"""

STG_PLATFORM_CTE = f"""stg_platform AS (
  SELECT id AS platform_id, {_strip('"group"')} AS platform_group, {_strip('name')} AS platform_name,
         upper({_strip('country')}) AS country_code
  FROM platform WHERE id IS NOT NULL)"""

STG_OUTLET_CTE = f"""stg_outlet AS (
  SELECT id AS outlet_id, org_id, {_strip('name')} AS outlet_name, latitude, longitude, ts AS created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, name ASC NULLS FIRST,
           org_id ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
    FROM (SELECT *, {_ts('"timestamp"')} AS ts FROM outlet
          WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180))
  WHERE rn = 1)"""

STG_LISTING_CTE = f"""stg_listing AS (
  SELECT id AS listing_id, outlet_id, platform_id, ts AS created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, outlet_id ASC NULLS FIRST,
           platform_id ASC NULLS FIRST) AS rn
    FROM (SELECT *, {_ts('"timestamp"')} AS ts FROM listing WHERE id IS NOT NULL)) WHERE rn = 1)"""

STG_ORDERS_CTE = f"""stg_orders AS (
  SELECT order_id, listing_id, p AS placed_at, CAST(p AS DATE) AS order_date, status FROM (
    SELECT order_id, listing_id, coalesce({_ts('placed_at')}, TIMESTAMP '1970-01-01 00:00:00') AS p,
           lower({_strip('status')}) AS status
    FROM listing_orders WHERE order_id IS NOT NULL AND listing_id IS NOT NULL))"""

STG_ORDERS_DAILY_CTE = f"""stg_orders_daily AS (
  SELECT order_date, listing_id, daily_orders, snapshot_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_date, listing_id
           ORDER BY snapshot_at DESC NULLS LAST, daily_orders DESC NULLS LAST) AS rn
    FROM (SELECT {_date('"date"')} AS order_date, listing_id, orders AS daily_orders,
                 {_ts('"timestamp"')} AS snapshot_at
          FROM orders_daily WHERE "date" IS NOT NULL AND listing_id IS NOT NULL)
    WHERE order_date IS NOT NULL) WHERE rn = 1)"""

STG_RANK_CTE = f"""stg_rank AS (
  SELECT listing_id, rank_date, snapshot_at, is_online, "rank" FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id, rank_date, snapshot_at
           ORDER BY "rank" ASC, is_online DESC NULLS LAST) AS rn
    FROM (SELECT listing_id, {_date('"date"')} AS rank_date, {_ts('"timestamp"')} AS snapshot_at, is_online, "rank"
          FROM rank_snapshots WHERE listing_id IS NOT NULL AND "date" IS NOT NULL AND "rank" >= 0)
    WHERE rank_date IS NOT NULL) WHERE rn = 1)"""

STG_RATINGS_AGG_CTE = f"""stg_ratings_agg AS (
  SELECT rating_date, listing_id, rating_count, average_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY rating_date, listing_id
           ORDER BY rating_count DESC, average_rating DESC) AS rn
    FROM (SELECT {_date('"date"')} AS rating_date, listing_id, cnt_ratings AS rating_count,
                 avg_rating AS average_rating
          FROM ratings_agg WHERE "date" IS NOT NULL AND listing_id IS NOT NULL AND cnt_ratings >= 0
                AND avg_rating BETWEEN 0 AND 5)
    WHERE rating_date IS NOT NULL) WHERE rn = 1)"""

STG_WEATHER_CTE = """stg_weather AS (
  SELECT outlet_id, timezone('UTC', "timestamp") AS weather_timestamp,
         CAST(timezone('UTC', "timestamp") AS DATE) AS weather_date,
         CAST(hour(timezone('UTC', "timestamp")) AS BIGINT) AS weather_hour,
         wind_speed_10m, temperature_2m, relative_humidity_2m
  FROM weather WHERE outlet_id IS NOT NULL AND "timestamp" IS NOT NULL)"""

DAILY_ORDER_COUNTS_CTE = """daily_order_counts AS (
  SELECT order_date, listing_id, count(DISTINCT order_id) AS actual_orders,
         count(DISTINCT CASE WHEN status = 'completed' THEN order_id END) AS completed_orders,
         count(DISTINCT CASE WHEN status = 'cancelled' THEN order_id END) AS cancelled_orders
  FROM stg_orders GROUP BY order_date, listing_id)"""

INT_DAILY_ORDERS_CTE = """int_daily_orders AS (
  SELECT coalesce(t.order_date, c.order_date) AS order_date, coalesce(t.listing_id, c.listing_id) AS listing_id,
         CAST(coalesce(t.daily_orders, 0) AS BIGINT) AS aggregated_orders,
         CAST(coalesce(c.actual_orders, 0) AS BIGINT) AS actual_orders,
         CAST(coalesce(c.completed_orders, 0) AS BIGINT) AS completed_orders,
         CAST(coalesce(c.cancelled_orders, 0) AS BIGINT) AS cancelled_orders
  FROM stg_orders_daily t FULL OUTER JOIN daily_order_counts c
    ON t.order_date = c.order_date AND t.listing_id = c.listing_id)"""

INT_DAILY_RANK_CTE = """int_daily_rank AS (
  SELECT rank_date, listing_id, avg("rank") AS avg_daily_rank, CAST(min("rank") AS BIGINT) AS min_daily_rank,
         CAST(max("rank") AS BIGINT) AS max_daily_rank, count(*) AS rank_snapshot_count,
         count(*) FILTER (WHERE is_online) AS online_snapshot_count,
         count(*) FILTER (WHERE NOT is_online) AS offline_snapshot_count,
         count(*) FILTER (WHERE is_online) > 0 AS was_online_any_time
  FROM stg_rank GROUP BY rank_date, listing_id)"""

INT_DAILY_RATINGS_CTE = """int_daily_ratings AS (
  SELECT rating_date, listing_id, rating_count AS cumulative_rating_count,
         average_rating AS cumulative_average_rating,
         rating_count - lag(rating_count, 1, 0) OVER w AS daily_rating_count_delta,
         average_rating - lag(average_rating) OVER w AS daily_rating_delta
  FROM stg_ratings_agg WINDOW w AS (PARTITION BY listing_id ORDER BY rating_date))"""

INT_DAILY_WEATHER_CTE = """int_daily_weather AS (
  SELECT weather_date, outlet_id, avg(wind_speed_10m) AS avg_wind_speed, max(wind_speed_10m) AS max_wind_speed,
         avg(temperature_2m) AS avg_temperature, min(temperature_2m) AS min_temperature,
         max(temperature_2m) AS max_temperature, avg(relative_humidity_2m) AS avg_humidity,
         max(relative_humidity_2m) AS max_humidity, count(*) AS weather_reading_count
  FROM stg_weather GROUP BY weather_date, outlet_id)"""

INT_HOURLY_WEATHER_CTE = """int_hourly_weather AS (
  SELECT weather_date, weather_hour, outlet_id, avg(wind_speed_10m) AS avg_wind_speed,
         avg(temperature_2m) AS avg_temperature, avg(relative_humidity_2m) AS avg_humidity,
         count(*) AS reading_count
  FROM stg_weather GROUP BY weather_date, weather_hour, outlet_id)"""

DATE_SPINE_CTE = """date_spine AS (
  SELECT DISTINCT report_date FROM (
    SELECT order_date AS report_date FROM int_daily_orders UNION ALL
    SELECT rating_date FROM int_daily_ratings UNION ALL
    SELECT rank_date FROM int_daily_rank))"""

LISTING_DATE_GRID_CTE = """listing_date_grid AS (
  SELECT s.report_date, l.listing_id, l.outlet_id, l.platform_id
  FROM stg_listing l JOIN date_spine s ON s.report_date >= CAST(l.created_at AS DATE)
  WHERE l.created_at IS NOT NULL)"""

DAILY_REPORTING_CTE = f"""daily_reporting AS (
  SELECT g.report_date, g.listing_id, g.outlet_id, g.platform_id, org.org_id, org.org_name,
         o.outlet_name, o.latitude AS outlet_latitude, o.longitude AS outlet_longitude,
         p.platform_name, p.platform_group, p.country_code,
         coalesce(d.aggregated_orders, 0) AS aggregated_orders, coalesce(d.actual_orders, 0) AS actual_orders,
         coalesce(d.completed_orders, 0) AS completed_orders, coalesce(d.cancelled_orders, 0) AS cancelled_orders,
         {_ratio('coalesce(d.completed_orders, 0)', 'coalesce(d.actual_orders, 0)')} AS completion_rate,
         r.cumulative_rating_count, r.cumulative_average_rating,
         CAST(coalesce(r.daily_rating_count_delta, 0) AS BIGINT) AS daily_new_ratings, r.daily_rating_delta,
         k.avg_daily_rank, k.min_daily_rank AS best_rank_of_day, k.max_daily_rank AS worst_rank_of_day,
         k.was_online_any_time AS was_online,
         {_ratio('k.online_snapshot_count', 'k.rank_snapshot_count')} AS online_percentage,
         w.avg_temperature, w.min_temperature, w.max_temperature, w.avg_wind_speed, w.max_wind_speed,
         w.avg_humidity, w.max_humidity, w.weather_reading_count,
         CASE WHEN coalesce(r.cumulative_average_rating, 0) < 3.5 THEN 'Low'
              WHEN coalesce(r.cumulative_average_rating, 0) < 4.2 THEN 'Medium' ELSE 'High' END AS rating_tier,
         CASE WHEN coalesce(d.actual_orders, 0) = 0 THEN 'No Orders' WHEN d.actual_orders < 10 THEN 'Low Volume'
              WHEN d.actual_orders < 50 THEN 'Medium Volume' ELSE 'High Volume' END AS order_volume_tier,
         CASE WHEN w.avg_temperature IS NULL THEN 'No Data' WHEN w.avg_temperature < 10 THEN 'Cold'
              WHEN w.avg_temperature < 25 THEN 'Moderate' ELSE 'Hot' END AS temperature_category,
         CASE WHEN w.avg_wind_speed IS NULL THEN 'No Data' WHEN w.avg_wind_speed < 10 THEN 'Calm'
              WHEN w.avg_wind_speed < 30 THEN 'Moderate Wind' ELSE 'Strong Wind' END AS wind_category,
         CAST((SELECT max(report_date) FROM date_spine) + INTERVAL 1 DAY AS TIMESTAMP) AS loaded_at
  FROM listing_date_grid g
  LEFT JOIN stg_outlet o ON g.outlet_id = o.outlet_id
  LEFT JOIN stg_org org ON o.org_id = org.org_id
  LEFT JOIN stg_platform p ON g.platform_id = p.platform_id
  LEFT JOIN int_daily_orders d ON g.report_date = d.order_date AND g.listing_id = d.listing_id
  LEFT JOIN int_daily_ratings r ON g.report_date = r.rating_date AND g.listing_id = r.listing_id
  LEFT JOIN int_daily_rank k ON g.report_date = k.rank_date AND g.listing_id = k.listing_id
  LEFT JOIN int_daily_weather w ON g.report_date = w.weather_date AND g.outlet_id = w.outlet_id)"""

LISTING_DIRECTORY_CTE = """listing_directory AS (
  SELECT l.listing_id, l.outlet_id, l.platform_id, l.created_at, o.outlet_name, o.latitude, o.longitude,
         org.org_id, org.org_name, p.platform_name, p.platform_group, p.country_code
  FROM stg_listing l
  LEFT JOIN stg_outlet o ON l.outlet_id = o.outlet_id
  LEFT JOIN stg_org org ON o.org_id = org.org_id
  LEFT JOIN stg_platform p ON l.platform_id = p.platform_id)"""

# Which fragments each fragment reads, so a statement includes exactly what it needs.
_CTES = {
    "stg_org": (STG_ORG_CTE, []),
    "stg_platform": (STG_PLATFORM_CTE, []),
    "stg_outlet": (STG_OUTLET_CTE, []),
    "stg_listing": (STG_LISTING_CTE, []),
    "stg_orders": (STG_ORDERS_CTE, []),
    "stg_orders_daily": (STG_ORDERS_DAILY_CTE, []),
    "stg_rank": (STG_RANK_CTE, []),
    "stg_ratings_agg": (STG_RATINGS_AGG_CTE, []),
    "stg_weather": (STG_WEATHER_CTE, []),
    "daily_order_counts": (DAILY_ORDER_COUNTS_CTE, ["stg_orders"]),
    "int_daily_orders": (INT_DAILY_ORDERS_CTE, ["stg_orders_daily", "daily_order_counts"]),
    "int_daily_rank": (INT_DAILY_RANK_CTE, ["stg_rank"]),
    "int_daily_ratings": (INT_DAILY_RATINGS_CTE, ["stg_ratings_agg"]),
    "int_daily_weather": (INT_DAILY_WEATHER_CTE, ["stg_weather"]),
    "int_hourly_weather": (INT_HOURLY_WEATHER_CTE, ["stg_weather"]),
    "date_spine": (DATE_SPINE_CTE, ["int_daily_orders", "int_daily_ratings", "int_daily_rank"]),
    "listing_date_grid": (LISTING_DATE_GRID_CTE, ["stg_listing", "date_spine"]),
    "listing_directory": (LISTING_DIRECTORY_CTE, ["stg_listing", "stg_outlet", "stg_org", "stg_platform"]),
    "daily_reporting": (DAILY_REPORTING_CTE, ["listing_date_grid", "stg_outlet", "stg_org", "stg_platform",
                                              "int_daily_orders", "int_daily_ratings", "int_daily_rank",
                                              "int_daily_weather"]),
}


def with_models(body: str, *models: str) -> str:
    """``WITH <the named models and everything they read> <body>``."""
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in _CTES[name][1]:
            visit(dep)
        order.append(name)

    for name in models:
        visit(name)
    return "WITH " + ",\n".join(_CTES[n][0] for n in order) + "\n" + body


def _model(name: str) -> str:
    return with_models(f"SELECT * FROM {name}", name)


STG_ORG_SQL = _model("stg_org")
STG_PLATFORM_SQL = _model("stg_platform")
STG_OUTLET_SQL = _model("stg_outlet")
STG_LISTING_SQL = _model("stg_listing")
STG_ORDERS_SQL = _model("stg_orders")
STG_ORDERS_DAILY_SQL = _model("stg_orders_daily")
STG_RANK_SQL = _model("stg_rank")
STG_RATINGS_AGG_SQL = _model("stg_ratings_agg")
STG_WEATHER_SQL = _model("stg_weather")
DAILY_ORDER_COUNTS_SQL = _model("daily_order_counts")
INT_DAILY_ORDERS_SQL = _model("int_daily_orders")
INT_DAILY_RANK_SQL = _model("int_daily_rank")
INT_DAILY_RATINGS_SQL = _model("int_daily_ratings")
INT_DAILY_WEATHER_SQL = _model("int_daily_weather")
INT_HOURLY_WEATHER_SQL = _model("int_hourly_weather")
DATE_SPINE_SQL = _model("date_spine")
LISTING_DATE_GRID_SQL = _model("listing_date_grid")
LISTING_DIRECTORY_SQL = _model("listing_directory")
DAILY_REPORTING_SQL = _model("daily_reporting")


# Summaries of the report and of the order models.

PLATFORM_DAILY_SUMMARY_SQL = with_models(f"""
SELECT report_date, platform_id, count(*) AS listings, count(*) FILTER (WHERE actual_orders > 0) AS active_listings,
       CAST(sum(actual_orders) AS BIGINT) AS actual_orders, CAST(sum(completed_orders) AS BIGINT) AS completed_orders,
       CAST(sum(cancelled_orders) AS BIGINT) AS cancelled_orders,
       {_ratio('sum(completed_orders)', 'sum(actual_orders)')} AS completion_rate, avg(avg_daily_rank) AS avg_rank
FROM daily_reporting GROUP BY report_date, platform_id""", "daily_reporting")

ORG_MONTHLY_SUMMARY_SQL = with_models(f"""
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, org_id, count(DISTINCT listing_id) AS listings,
       CAST(sum(actual_orders) AS BIGINT) AS actual_orders, CAST(sum(completed_orders) AS BIGINT) AS completed_orders,
       CAST(sum(cancelled_orders) AS BIGINT) AS cancelled_orders,
       CAST(sum(aggregated_orders) AS BIGINT) AS aggregated_orders,
       {_ratio('sum(completed_orders)', 'sum(actual_orders)')} AS completion_rate,
       CAST(sum(daily_new_ratings) AS BIGINT) AS new_ratings
FROM daily_reporting GROUP BY 1, 2""", "daily_reporting")

WEEKLY_LISTING_SUMMARY_SQL = with_models("""
SELECT listing_id, CAST(date_trunc('week', report_date) AS DATE) AS week_start, count(*) AS report_days,
       CAST(sum(actual_orders) AS BIGINT) AS actual_orders, CAST(sum(completed_orders) AS BIGINT) AS completed_orders,
       CAST(sum(cancelled_orders) AS BIGINT) AS cancelled_orders,
       CAST(sum(aggregated_orders) AS BIGINT) AS aggregated_orders,
       avg(online_percentage) AS avg_online_percentage, min(best_rank_of_day) AS best_rank
FROM daily_reporting GROUP BY 1, 2""", "daily_reporting")

ROLLING_COMPLETION_RATE_SQL = with_models(f"""
SELECT listing_id, report_date, c AS completed_7d, a AS actual_7d, {_ratio('c', 'a')} AS rate_7d FROM (
  SELECT a.listing_id, a.report_date, CAST(sum(b.completed_orders) AS BIGINT) AS c,
         CAST(sum(b.actual_orders) AS BIGINT) AS a
  FROM daily_reporting a JOIN daily_reporting b
    ON a.listing_id = b.listing_id AND b.report_date BETWEEN a.report_date - 6 AND a.report_date
  GROUP BY a.listing_id, a.report_date, a.platform_id, a.platform_name, a.platform_group, a.country_code)""",
                                          "daily_reporting")

TOP_LISTINGS_PER_PLATFORM_SQL = with_models("""
SELECT platform_id, month, position, listing_id, orders FROM (
  SELECT *, row_number() OVER (PARTITION BY platform_id, month ORDER BY orders DESC, listing_id ASC) AS position
  FROM (SELECT platform_id, CAST(date_trunc('month', report_date) AS DATE) AS month, listing_id,
               CAST(sum(actual_orders) AS BIGINT) AS orders
        FROM daily_reporting GROUP BY 1, 2, 3))
WHERE position <= 10""", "daily_reporting")

TOTALS_RECONCILIATION_SQL = with_models("""
SELECT order_date, listing_id, aggregated_orders, actual_orders, aggregated_orders - actual_orders AS difference,
       CASE WHEN actual_orders <> 0 THEN (aggregated_orders - actual_orders) / actual_orders END AS relative_difference
FROM int_daily_orders WHERE aggregated_orders <> actual_orders AND order_date <> DATE '1970-01-01'""",
                                        "int_daily_orders")

ORDER_STATUS_BREAKDOWN_SQL = with_models("""
SELECT order_date, listing_id,
       count(DISTINCT order_id) FILTER (WHERE status = 'completed') AS completed,
       count(DISTINCT order_id) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(DISTINCT order_id) FILTER (WHERE status = 'pending') AS pending,
       count(DISTINCT order_id) FILTER (WHERE status = 'processing') AS processing,
       count(DISTINCT order_id) FILTER (WHERE status NOT IN ('completed', 'cancelled', 'pending', 'processing'))
         AS other_status,
       count(DISTINCT order_id) FILTER (WHERE status IS NULL) AS missing_status,
       count(DISTINCT order_id) AS total
FROM stg_orders GROUP BY order_date, listing_id""", "stg_orders")

ORDER_HOUR_PROFILE_SQL = with_models(f"""
SELECT platform_id, weekday, hour, n AS orders, c AS cancelled, {_ratio('c', 'n')} AS cancel_share FROM (
  SELECT l.platform_id, CAST(isodow(o.placed_at) AS BIGINT) AS weekday, CAST(hour(o.placed_at) AS BIGINT) AS hour,
         count(DISTINCT o.order_id) AS n, count(DISTINCT o.order_id) FILTER (WHERE o.status = 'cancelled') AS c
  FROM stg_orders o LEFT JOIN stg_listing l ON o.listing_id = l.listing_id
  WHERE o.placed_at <> TIMESTAMP '1970-01-01 00:00:00' GROUP BY 1, 2, 3)""", "stg_orders", "stg_listing")

ORDERS_ROLLUP_SQL = with_models("""
SELECT CASE grouping(org_id, outlet_id, listing_id) WHEN 0 THEN 'listing' WHEN 1 THEN 'outlet'
            WHEN 3 THEN 'org' ELSE 'total' END AS level,
       org_id, outlet_id, listing_id, CAST(sum(actual_orders) AS BIGINT) AS actual_orders,
       CAST(sum(completed_orders) AS BIGINT) AS completed_orders
FROM daily_reporting GROUP BY ROLLUP (org_id, outlet_id, listing_id)""", "daily_reporting")

ORG_PLATFORM_MIX_SQL = with_models("SELECT org_id, t AS total_orders, " + ", ".join(
    _ratio(f"p{p}", "t") + f" AS share_p{p}" for p in range(1, 7)) + ", " + _ratio(
    "t - " + " - ".join(f"p{p}" for p in range(1, 7)), "t") + """ AS share_other FROM (
  SELECT org_id, sum(actual_orders) AS t, """ + ", ".join(
    f"sum(CASE WHEN platform_id = {p} THEN actual_orders ELSE 0 END) AS p{p}" for p in range(1, 7)) + """
  FROM daily_reporting GROUP BY org_id) WHERE t > 0""", "daily_reporting")

ORDERS_BY_TEMPERATURE_SQL = with_models("""
SELECT platform_id, temperature_category, count(*) AS listing_days, avg(actual_orders) AS avg_actual_orders,
       CASE WHEN sum(actual_orders) <> 0 THEN sum(cancelled_orders) / sum(actual_orders) END AS cancel_share
FROM daily_reporting GROUP BY 1, 2""", "daily_reporting")

OFFLINE_WITH_ORDERS_SQL = with_models("""
SELECT report_date, listing_id, platform_id, actual_orders, online_percentage, avg_daily_rank
FROM daily_reporting WHERE actual_orders > 0 AND was_online = false""", "daily_reporting")

INVALID_OUTLET_COORDINATES_SQL = with_models("""
SELECT DISTINCT outlet_id, outlet_latitude, outlet_longitude FROM daily_reporting
WHERE outlet_latitude IS NULL OR outlet_longitude IS NULL OR outlet_latitude NOT BETWEEN -90 AND 90
   OR outlet_longitude NOT BETWEEN -180 AND 180""", "daily_reporting")


# Data checks.

RAW_NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS failures FROM {t}"
    for t, c in [("listing", "id"), ("listing_orders", "order_id"), ("listing_orders", "listing_id"),
                 ("orders_daily", "date"), ("orders_daily", "listing_id"), ("org", "id"), ("outlet", "id"),
                 ("outlet", "org_id"), ("platform", "id"), ("rank_snapshots", "listing_id"), ("rank_snapshots", "date"),
                 ("ratings_agg", "date"), ("ratings_agg", "listing_id"), ("weather", "outlet_id"),
                 ("weather", "timestamp")])

DUPLICATE_KEYS_SQL = with_models(" UNION ALL ".join(
    f"SELECT '{r}' AS relation, '{c}' AS column_name, CAST({c} AS BIGINT) AS value, count(*) AS occurrences "
    f"FROM {r} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for r, c in [("listing", "id"), ("listing_orders", "order_id"), ("org", "id"), ("outlet", "id"),
                 ("platform", "id"), ("stg_listing", "listing_id"), ("stg_orders", "order_id"),
                 ("stg_outlet", "outlet_id"), ("stg_org", "org_id"), ("stg_platform", "platform_id")]),
    "stg_listing", "stg_orders", "stg_outlet", "stg_org", "stg_platform")

ORPHAN_KEYS_SQL = with_models(" UNION ALL ".join(
    f"SELECT '{ch}' AS child_model, '{c}' AS child_column, CAST({c} AS BIGINT) AS value, count(*) AS occurrences "
    f"FROM {ch} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {c}"
    for ch, c, p, pc in [("stg_listing", "outlet_id", "stg_outlet", "outlet_id"),
                         ("stg_listing", "platform_id", "stg_platform", "platform_id"),
                         ("stg_orders", "listing_id", "stg_listing", "listing_id"),
                         ("stg_orders_daily", "listing_id", "stg_listing", "listing_id"),
                         ("stg_outlet", "org_id", "stg_org", "org_id")]),
    "stg_listing", "stg_outlet", "stg_platform", "stg_orders", "stg_orders_daily", "stg_org")

ORDER_STATUS_VIOLATIONS_SQL = with_models("""
SELECT status, count(*) AS occurrences FROM stg_orders
WHERE status IS NOT NULL AND status NOT IN ('completed', 'cancelled', 'pending', 'processing') GROUP BY status""",
                                          "stg_orders")

RANGE_VIOLATIONS_SQL = with_models(" UNION ALL ".join(
    f"SELECT '{r}' AS relation, '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS failures FROM {r}"
    for r, c, cond in [("stg_orders_daily", "daily_orders", "daily_orders < 0"),
                       ("stg_outlet", "latitude", "latitude NOT BETWEEN -90 AND 90"),
                       ("stg_outlet", "longitude", "longitude NOT BETWEEN -180 AND 180"),
                       ("stg_ratings_agg", "average_rating", "average_rating NOT BETWEEN 0 AND 5"),
                       ("daily_reporting", "completion_rate", "completion_rate NOT BETWEEN 0 AND 1"),
                       ("daily_reporting", "cumulative_average_rating", "cumulative_average_rating NOT BETWEEN 0 AND 5")]),
    "stg_orders_daily", "stg_outlet", "stg_ratings_agg", "daily_reporting")

DUPLICATE_GRAIN_SQL = with_models(" UNION ALL ".join(
    f"SELECT '{r}' AS relation, {d} AS date_value, CAST({i} AS BIGINT) AS id_value, count(*) AS occurrences "
    f"FROM {r} GROUP BY {d}, {i} HAVING count(*) > 1"
    for r, d, i in [("int_daily_orders", "order_date", "listing_id"), ("int_daily_ratings", "rating_date", "listing_id"),
                    ("int_daily_rank", "rank_date", "listing_id"), ("int_daily_weather", "weather_date", "outlet_id"),
                    ("daily_reporting", "report_date", "listing_id")]),
    "int_daily_orders", "int_daily_ratings", "int_daily_rank", "int_daily_weather", "daily_reporting")


def future_dated_rows_sql(today: str = "current_date") -> str:
    """Rows of the daily models dated after ``today`` (an SQL date expression)."""
    return with_models(" UNION ALL ".join(
        f"SELECT {d} AS date_value, '{s}' AS source FROM {r} WHERE {d} > {today}"
        for r, d, s in [("int_daily_orders", "order_date", "orders"), ("int_daily_ratings", "rating_date", "ratings"),
                        ("int_daily_rank", "rank_date", "ranks"), ("int_daily_weather", "weather_date", "weather")]),
        "int_daily_orders", "int_daily_ratings", "int_daily_rank", "int_daily_weather")


FUTURE_DATED_ROWS_SQL = future_dated_rows_sql()

_STRICT_TS_RE = r"\d{4}-\d{2}-\d{2} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _format_ok_sql(c: str, kind: str) -> str:
    if kind == "date":
        return f"{_date(c)} IS NOT NULL"
    if kind == "timestamp":
        return f"(regexp_full_match({c}, '{_STRICT_TS_RE}') AND try_cast(substr({c}, 1, 10) AS DATE) IS NOT NULL)"
    return f"{_ts(c)} IS NOT NULL"


RAW_FORMAT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(\"{c}\") AS checked, "
    f"count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND NOT coalesce({_format_ok_sql(chr(34) + c + chr(34), k)}, false))"
    f" AS failures FROM {t}"
    for t, c, k in [("org", "timestamp", "date"), ("orders_daily", "date", "date"), ("rank_snapshots", "date", "date"),
                    ("ratings_agg", "date", "date"), ("outlet", "timestamp", "timestamp"),
                    ("listing", "timestamp", "timestamp"), ("orders_daily", "timestamp", "timestamp"),
                    ("rank_snapshots", "timestamp", "timestamp"), ("listing_orders", "placed_at", "placed_at")])


# History, lineage and activity.

OUTLET_HISTORY_SQL = f"""
SELECT outlet_id, org_id, outlet_name, latitude, longitude, valid_from,
       lead(valid_from) OVER (PARTITION BY outlet_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY outlet_id ORDER BY valid_from) IS NULL AS is_current
FROM (SELECT id AS outlet_id, org_id, {_strip('name')} AS outlet_name, latitude, longitude, ts AS valid_from FROM (
        SELECT *, row_number() OVER (PARTITION BY id, ts ORDER BY name ASC NULLS FIRST, org_id ASC NULLS FIRST,
               latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
        FROM (SELECT *, {_ts('"timestamp"')} AS ts FROM outlet
              WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
        WHERE ts IS NOT NULL) WHERE rn = 1)"""

LISTING_HISTORY_SQL = f"""
SELECT listing_id, outlet_id, platform_id, valid_from,
       lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) IS NULL AS is_current
FROM (SELECT id AS listing_id, outlet_id, platform_id, ts AS valid_from FROM (
        SELECT *, row_number() OVER (PARTITION BY id, ts ORDER BY outlet_id ASC NULLS FIRST,
               platform_id ASC NULLS FIRST) AS rn
        FROM (SELECT *, {_ts('"timestamp"')} AS ts FROM listing WHERE id IS NOT NULL) WHERE ts IS NOT NULL)
      WHERE rn = 1)"""

_REPORTS_CTE = f"""WITH reports AS (
  SELECT * FROM (SELECT {_date('"date"')} AS order_date, listing_id, orders, {_ts('"timestamp"')} AS reported_at
                 FROM orders_daily WHERE "date" IS NOT NULL AND listing_id IS NOT NULL AND "timestamp" IS NOT NULL)
  WHERE order_date IS NOT NULL AND reported_at IS NOT NULL)"""

RESTATEMENT_LOG_SQL = _REPORTS_CTE + """
SELECT order_date, listing_id, reports, first_reported_at, last_reported_at, first_total, last_total,
       last_total - first_total AS net_change,
       CAST(floor(date_diff('second', CAST(order_date + 1 AS TIMESTAMP), last_reported_at) / 3600) AS BIGINT) AS hours_late
FROM (SELECT order_date, listing_id, count(*) AS reports, min(reported_at) AS first_reported_at,
             max(reported_at) AS last_reported_at,
             arg_min_null(orders, (reported_at, orders IS NULL, -orders)) AS first_total,
             arg_max_null(orders, (reported_at, orders IS NOT NULL, orders)) AS last_total
      FROM reports GROUP BY order_date, listing_id)"""

REPORT_LAG_PROFILE_SQL = _REPORTS_CTE + """
SELECT order_date, CAST(date_diff('day', order_date, CAST(reported_at AS DATE)) AS BIGINT) AS lag_days,
       count(*) AS reports, count(DISTINCT listing_id) AS listings
FROM reports GROUP BY 1, 2"""

DUPLICATE_ORDER_REPORT_SQL = f"""
SELECT order_id, count(*) AS "rows", count(*) - count(DISTINCT (order_id, listing_id, placed_at, status)) AS exact_repeats,
       count(DISTINCT lower({_strip('status')})) AS statuses, count(DISTINCT listing_id) AS listings,
       count(DISTINCT placed_at) AS placements
FROM listing_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2"""

LATE_SNAPSHOT_REPORT_SQL = with_models("""
SELECT listing_id, rank_date, snapshot_at,
       CAST(date_diff('day', rank_date, CAST(snapshot_at AS DATE)) AS BIGINT) AS days_late
FROM stg_rank WHERE snapshot_at IS NOT NULL AND CAST(snapshot_at AS DATE) <> rank_date""", "stg_rank")

DATA_FRESHNESS_SQL = f"""
SELECT 'listing_orders' AS source, max({_ts('placed_at')}) AS latest_at, count(*) AS "rows" FROM listing_orders
UNION ALL SELECT 'orders_daily', max({_ts('"timestamp"')}), count(*) FROM orders_daily
UNION ALL SELECT 'rank_snapshots', max({_ts('"timestamp"')}), count(*) FROM rank_snapshots
UNION ALL SELECT 'ratings_agg', CAST(max({_date('"date"')}) AS TIMESTAMP), count(*) FROM ratings_agg
UNION ALL SELECT 'weather', max(timezone('UTC', "timestamp")), count(*) FROM weather"""

BACKFILL_DATE_RANGE_SQL = f"""
SELECT strftime(min(d), '%Y-%m-%d') AS min_date, strftime(max(d), '%Y-%m-%d') AS max_date FROM (
  SELECT CAST({_ts('placed_at')} AS DATE) AS d FROM listing_orders
  UNION ALL SELECT {_date('"date"')} FROM orders_daily
  UNION ALL SELECT {_date('"date"')} FROM rank_snapshots
  UNION ALL SELECT {_date('"date"')} FROM ratings_agg)"""

DROPPED_FACT_ROWS_SQL = with_models("""
SELECT source, reason, count(*) AS "rows", count(DISTINCT listing_id) AS listings FROM (
  SELECT f.source, f.listing_id,
         CASE WHEN f.d = DATE '1970-01-01' THEN 'placeholder_date' WHEN l.listing_id IS NULL THEN 'unknown_listing'
              WHEN l.created_at IS NULL THEN 'no_created_at' ELSE 'before_created' END AS reason
  FROM (SELECT 'orders' AS source, order_date AS d, listing_id FROM daily_order_counts
        UNION ALL SELECT 'totals', order_date, listing_id FROM stg_orders_daily
        UNION ALL SELECT 'ratings', rating_date, listing_id FROM int_daily_ratings
        UNION ALL SELECT 'ranks', rank_date, listing_id FROM int_daily_rank) f
  LEFT JOIN stg_listing l ON f.listing_id = l.listing_id
  WHERE l.listing_id IS NULL OR l.created_at IS NULL OR f.d < CAST(l.created_at AS DATE))
GROUP BY source, reason""", "daily_order_counts", "stg_orders_daily", "int_daily_ratings", "int_daily_rank",
                                    "stg_listing")

RATINGS_AS_OF_SQL = with_models("""
SELECT g.report_date, g.listing_id, r.rating_date AS as_of_date, r.rating_count, r.average_rating,
       CAST(date_diff('day', r.rating_date, g.report_date) AS BIGINT) AS days_stale
FROM listing_date_grid g ASOF LEFT JOIN stg_ratings_agg r
  ON g.listing_id = r.listing_id AND g.report_date >= r.rating_date""", "listing_date_grid", "stg_ratings_agg")

ONLINE_STREAKS_SQL = with_models("""
SELECT listing_id, min(rank_date) AS start_date, max(rank_date) AS end_date,
       CAST(date_diff('day', min(rank_date), max(rank_date)) + 1 AS BIGINT) AS days
FROM (SELECT listing_id, rank_date,
             date_diff('day', DATE '1970-01-01', rank_date)
               - row_number() OVER (PARTITION BY listing_id ORDER BY rank_date) AS grp
      FROM int_daily_rank WHERE was_online_any_time)
GROUP BY listing_id, grp""", "int_daily_rank")

LISTING_ACTIVITY_SPAN_SQL = with_models("""
SELECT listing_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_date) AS active_days, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'completed') AS completed
FROM stg_orders WHERE placed_at <> TIMESTAMP '1970-01-01 00:00:00' GROUP BY listing_id""", "stg_orders")

RATING_CHANGE_PER_LISTING_SQL = with_models("""
SELECT listing_id, first_date, last_date, first_average, last_average, last_average - first_average AS average_change,
       first_count, last_count, last_count - first_count AS count_change, observed_days FROM (
  SELECT listing_id, min(rating_date) AS first_date, max(rating_date) AS last_date,
         arg_min(cumulative_average_rating, rating_date) AS first_average,
         arg_max(cumulative_average_rating, rating_date) AS last_average,
         arg_min(cumulative_rating_count, rating_date) AS first_count,
         arg_max(cumulative_rating_count, rating_date) AS last_count, count(*) AS observed_days
  FROM int_daily_ratings GROUP BY listing_id) WHERE observed_days >= 2""", "int_daily_ratings")

COHORT_RETENTION_SQL = with_models(f"""
, cohorts AS (SELECT listing_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month
              FROM stg_listing WHERE created_at IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
weeks AS (SELECT DISTINCT CAST(date_trunc('week', report_date) AS DATE) AS week_start FROM daily_reporting),
active AS (SELECT c.cohort_month, a.week_start, count(*) AS active_listings
           FROM (SELECT DISTINCT listing_id, CAST(date_trunc('week', report_date) AS DATE) AS week_start
                 FROM daily_reporting WHERE actual_orders > 0) a JOIN cohorts c USING (listing_id)
           GROUP BY 1, 2)
SELECT s.cohort_month, w.week_start, s.cohort_size, coalesce(a.active_listings, 0) AS active_listings,
       {_ratio('coalesce(a.active_listings, 0)', 's.cohort_size')} AS retention
FROM sizes s JOIN weeks w ON s.cohort_month <= w.week_start
LEFT JOIN active a ON a.cohort_month = s.cohort_month AND a.week_start = w.week_start""",
                                   "stg_listing", "daily_reporting").replace("\n, cohorts AS", ",\ncohorts AS", 1)


# Weather-side models.

WEATHER_LOCATIONS_SQL = """
SELECT id AS outlet_id, latitude, longitude FROM outlet WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

WEATHER_COVERAGE_GAPS_SQL = with_models("""
SELECT * FROM (SELECT outlet_id, weather_date, count(DISTINCT weather_hour) AS distinct_hours, count(*) AS readings,
                      24 - count(DISTINCT weather_hour) AS missing_hours,
                      count(*) - count(DISTINCT weather_hour) AS extra_readings
               FROM stg_weather GROUP BY 1, 2)
WHERE missing_hours > 0 OR extra_readings > 0""", "stg_weather")

WEATHER_DEDUP_SQL = with_models("""
SELECT outlet_id, weather_timestamp, weather_date, weather_hour, wind_speed_10m, temperature_2m, relative_humidity_2m
FROM (SELECT *, row_number() OVER (PARTITION BY outlet_id, weather_timestamp ORDER BY
        (temperature_2m IS NULL)::INT + (relative_humidity_2m IS NULL)::INT + (wind_speed_10m IS NULL)::INT,
        temperature_2m ASC NULLS LAST, relative_humidity_2m ASC NULLS LAST, wind_speed_10m ASC NULLS LAST) AS rn
      FROM stg_weather) WHERE rn = 1""", "stg_weather")

ORDERS_WITH_HOURLY_WEATHER_SQL = with_models("""
SELECT o.order_id, o.listing_id, o.placed_at, l.outlet_id, h.avg_temperature, h.avg_wind_speed, h.avg_humidity
FROM (SELECT DISTINCT order_id, listing_id, placed_at FROM stg_orders
      WHERE placed_at <> TIMESTAMP '1970-01-01 00:00:00') o
LEFT JOIN stg_listing l ON o.listing_id = l.listing_id
LEFT JOIN int_hourly_weather h ON h.outlet_id = l.outlet_id AND h.weather_date = CAST(o.placed_at AS DATE)
  AND h.weather_hour = hour(o.placed_at)""", "stg_orders", "stg_listing", "int_hourly_weather")


# Analyses with an exact answer.

ORDER_ANOMALIES_SQL = with_models("""
SELECT listing_id, report_date, actual_orders, baseline_rows, baseline_mean, baseline_std,
       (actual_orders - baseline_mean) / baseline_std AS z_score
FROM (SELECT listing_id, report_date, actual_orders,
             count(*) OVER w AS baseline_rows, avg(actual_orders) OVER w AS baseline_mean,
             stddev_pop(actual_orders) OVER w AS baseline_std
      FROM daily_reporting
      WINDOW w AS (PARTITION BY listing_id ORDER BY report_date
                   RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
WHERE baseline_rows >= 14 AND baseline_std > 0 AND abs((actual_orders - baseline_mean) / baseline_std) >= 3""",
                                  "daily_reporting")

RANK_ORDERS_CORRELATION_SQL = with_models("""
SELECT listing_id, n AS n_days, CASE WHEN varied THEN c END AS correlation
FROM (SELECT listing_id, count(*) AS n, corr(avg_daily_rank, actual_orders) AS c,
             min(avg_daily_rank) < max(avg_daily_rank) AND min(actual_orders) < max(actual_orders) AS varied
      FROM daily_reporting WHERE avg_daily_rank IS NOT NULL GROUP BY listing_id)
WHERE n >= 10""", "daily_reporting")


# Loading stored weather answers.

WEATHER_RESPONSE_LOAD_SQL = f"""
WITH parsed AS (
  SELECT request_id, outlet_id, status_code, body,
         CASE WHEN json_valid(body) THEN try_cast(json_extract(body, '$.hourly.time') AS VARCHAR[]) END AS t,
         CASE WHEN json_valid(body) THEN try_cast(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) END AS temp,
         CASE WHEN json_valid(body) THEN try_cast(json_extract(body, '$.hourly.relative_humidity_2m') AS DOUBLE[]) END AS hum,
         CASE WHEN json_valid(body) THEN try_cast(json_extract(body, '$.hourly.wind_speed_10m') AS DOUBLE[]) END AS wind
  FROM weather_responses),
accepted AS (
  SELECT * FROM parsed
  WHERE status_code = 200 AND body IS NOT NULL AND t IS NOT NULL AND temp IS NOT NULL AND hum IS NOT NULL
    AND wind IS NOT NULL AND len(temp) >= len(t) AND len(hum) >= len(t) AND len(wind) >= len(t)),
readings AS (
  SELECT outlet_id, t[i] AS tt, temp[i] AS temperature_2m, hum[i] AS relative_humidity_2m, wind[i] AS wind_speed_10m
  FROM accepted, generate_series(1, len(t)) AS g(i))
SELECT outlet_id, date_trunc('millisecond', {_ts('tt')}) AS "timestamp", temperature_2m, relative_humidity_2m,
       wind_speed_10m
FROM readings WHERE {_ts('tt')} IS NOT NULL"""

# After one run into an empty store, the stored report is the report over the whole input.
DAILY_REPORTING_UPSERT_SQL = DAILY_REPORTING_SQL

# After every row has arrived, each stream equals its batch model.
STREAMING_ORDER_COUNTS_SQL = DAILY_ORDER_COUNTS_SQL
STREAMING_HOURLY_WEATHER_SQL = INT_HOURLY_WEATHER_SQL
STREAMING_RANK_DAILY_SQL = INT_DAILY_RANK_SQL
STREAMING_LATEST_TOTALS_SQL = STG_ORDERS_DAILY_SQL
STREAMING_WEATHER_LOAD_SQL = WEATHER_RESPONSE_LOAD_SQL


# Trends and exposure.

PLATFORM_SHARE_TREND_SQL = with_models("""
, daily AS (SELECT report_date, platform_id, CAST(sum(actual_orders) AS BIGINT) AS orders
            FROM daily_reporting GROUP BY 1, 2),
withday AS (SELECT *, CAST(sum(orders) OVER (PARTITION BY report_date) AS BIGINT) AS day_orders FROM daily),
trail AS (SELECT *, CAST(sum(orders) OVER w AS BIGINT) AS orders_7d,
                 CAST((SELECT sum(d.orders) FROM daily d
                       WHERE d.report_date BETWEEN withday.report_date - 6 AND withday.report_date) AS BIGINT) AS day_orders_7d
          FROM withday WINDOW w AS (PARTITION BY platform_id ORDER BY report_date
                                    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))
SELECT report_date, platform_id, orders, day_orders,
       CASE WHEN day_orders > 0 THEN orders / day_orders END AS share, orders_7d, day_orders_7d,
       CASE WHEN day_orders_7d > 0 THEN orders_7d / day_orders_7d END AS share_7d
FROM trail""", "daily_reporting").replace("\n, daily AS", ",\ndaily AS", 1)

OUTLET_WEATHER_EXPOSURE_SQL = with_models("""
SELECT outlet_id, CAST(date_trunc('month', weather_date) AS DATE) AS month,
       CASE WHEN avg_temperature IS NULL THEN 'No Data' WHEN avg_temperature < 10 THEN 'Cold'
            WHEN avg_temperature < 25 THEN 'Moderate' ELSE 'Hot' END AS temperature_category,
       CASE WHEN avg_wind_speed IS NULL THEN 'No Data' WHEN avg_wind_speed < 10 THEN 'Calm'
            WHEN avg_wind_speed < 30 THEN 'Moderate Wind' ELSE 'Strong Wind' END AS wind_category,
       count(*) AS hours
FROM int_hourly_weather GROUP BY 1, 2, 3, 4""", "int_hourly_weather")

LISTING_CHANGE_IMPACT_SQL = with_models("""
, hist AS (""" + LISTING_HISTORY_SQL + """),
changes AS (SELECT listing_id, valid_from, outlet_id, platform_id,
                   lag(outlet_id) OVER w AS previous_outlet_id, lag(platform_id) OVER w AS previous_platform_id,
                   lag(valid_from) OVER w AS prev, CAST(valid_from AS DATE) AS change_date
            FROM hist WINDOW w AS (PARTITION BY listing_id ORDER BY valid_from))
SELECT c.listing_id, c.valid_from, c.previous_outlet_id, c.outlet_id, c.previous_platform_id, c.platform_id,
       CAST(coalesce(sum(CASE WHEN o.order_date < c.change_date THEN o.actual_orders ELSE 0 END), 0) AS BIGINT)
         AS orders_before,
       CAST(coalesce(sum(CASE WHEN o.order_date >= c.change_date THEN o.actual_orders ELSE 0 END), 0) AS BIGINT)
         AS orders_after
FROM changes c LEFT JOIN daily_order_counts o
  ON o.listing_id = c.listing_id AND o.order_date <> DATE '1970-01-01'
 AND o.order_date BETWEEN c.change_date - 28 AND c.change_date + 27
WHERE c.prev IS NOT NULL
  AND (c.outlet_id IS DISTINCT FROM c.previous_outlet_id OR c.platform_id IS DISTINCT FROM c.previous_platform_id)
GROUP BY 1, 2, 3, 4, 5, 6""", "daily_order_counts").replace("\n, hist AS", ",\nhist AS", 1)

RATING_VELOCITY_SQL = f"""
WITH orders AS (
    SELECT listing_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start, sum(actual_orders) AS n
    FROM ({DAILY_ORDER_COUNTS_SQL}) WHERE order_date <> DATE '1970-01-01' GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY rating_date) AS day_number
    FROM ({INT_DAILY_RATINGS_SQL})),
ratings AS (
    SELECT listing_id, CAST(date_trunc('week', rating_date) AS DATE) AS week_start,
           sum(CASE WHEN day_number > 1 THEN daily_rating_count_delta ELSE 0 END) AS n
    FROM numbered GROUP BY ALL)
SELECT listing_id, week_start, CAST(coalesce(orders.n, 0) AS BIGINT) AS actual_orders,
       CAST(coalesce(ratings.n, 0) AS BIGINT) AS new_ratings,
       CASE WHEN orders.n > 0 THEN coalesce(ratings.n, 0) / orders.n END AS ratings_per_order
FROM orders FULL JOIN ratings USING (listing_id, week_start)
"""


# Gaps, losses and standing.

WEATHER_REFETCH_PLAN_SQL = f"""
WITH days AS (
    SELECT outlet_id, latitude, longitude, CAST(unnest(generate_series(CAST(min_date AS DATE), CAST(max_date AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
    FROM ({STG_OUTLET_SQL}), ({BACKFILL_DATE_RANGE_SQL})),
present AS (SELECT outlet_id, weather_date AS day, count(DISTINCT weather_hour) AS hours FROM ({STG_WEATHER_SQL}) GROUP BY ALL),
incomplete AS (
    SELECT days.*, 24 - coalesce(hours, 0) AS missing, day - CAST(row_number() OVER (PARTITION BY outlet_id ORDER BY day) AS INTEGER) AS run
    FROM days LEFT JOIN present USING (outlet_id, day) WHERE coalesce(hours, 0) < 24)
SELECT outlet_id, latitude, longitude, strftime(min(day), '%Y-%m-%d') AS start_date, strftime(max(day), '%Y-%m-%d') AS end_date,
       CAST(sum(missing) AS BIGINT) AS missing_hours
FROM incomplete GROUP BY outlet_id, latitude, longitude, run"""

OFFLINE_LOST_ORDERS_SQL = f"""
WITH orders AS (SELECT * FROM ({STG_ORDERS_SQL}) WHERE placed_at <> TIMESTAMP '1970-01-01'),
begun AS (SELECT listing_id, min(placed_at) AS first_order FROM orders GROUP BY 1),
states AS (
    SELECT listing_id, snapshot_at, bool_or(is_online) AS is_on, CAST(snapshot_at AS DATE) AS day FROM ({STG_RANK_SQL})
    WHERE snapshot_at IS NOT NULL AND is_online IS NOT NULL GROUP BY 1, 2),
spans AS (
    SELECT *, coalesce(lead(snapshot_at) OVER w, CAST(day + 1 AS TIMESTAMP)) AS until, sum(CAST(is_on AS INTEGER)) OVER w AS island
    FROM states WINDOW w AS (PARTITION BY listing_id, day ORDER BY snapshot_at)),
periods AS (
    SELECT listing_id, min(snapshot_at) AS offline_from, max(until) AS offline_to FROM spans WHERE NOT is_on
    GROUP BY listing_id, day, island),
weeks AS (SELECT periods.*, first_order, unnest([0, 1, 2, 3, 4]) AS week FROM periods LEFT JOIN begun USING (listing_id)),
counted AS (
    SELECT w.listing_id, offline_from, offline_to, week, count(DISTINCT order_id) AS n
    FROM weeks w LEFT JOIN orders o ON o.listing_id = w.listing_id AND placed_at >= offline_from - week * INTERVAL 7 DAY
         AND placed_at < offline_to - week * INTERVAL 7 DAY
    WHERE week = 0 OR offline_from - week * INTERVAL 7 DAY >= first_order GROUP BY ALL)
SELECT listing_id, offline_from, offline_to, CAST(sum(n) FILTER (WHERE week = 0) AS BIGINT) AS orders,
       count(*) FILTER (WHERE week > 0) AS past_weeks, avg(n) FILTER (WHERE week > 0) AS usual_orders,
       CASE WHEN count(*) FILTER (WHERE week > 0) > 0
            THEN greatest(avg(n) FILTER (WHERE week > 0) - sum(n) FILTER (WHERE week = 0), 0) END AS lost_orders
FROM counted GROUP BY ALL"""


def _balance(table: str, missing: str, invalid: str, model: str) -> str:
    return f"""SELECT '{table}' AS table_name, a AS raw_rows, m AS missing_key, i AS invalid_value, a - m - i - s AS superseded, s AS staged_rows
        FROM (SELECT count(*) AS a, count(*) FILTER (WHERE {missing}) AS m, count(*) FILTER (WHERE NOT ({missing}) AND {invalid}) AS i
              FROM {table}), (SELECT count(*) AS s FROM ({model}))"""


STAGING_ROW_BALANCE_SQL = " UNION ALL ".join(_balance(*table) for table in [
    ("org", "id IS NULL", "FALSE", STG_ORG_SQL), ("platform", "id IS NULL", "FALSE", STG_PLATFORM_SQL),
    ("outlet", "id IS NULL", "NOT coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, FALSE)", STG_OUTLET_SQL),
    ("listing", "id IS NULL", "FALSE", STG_LISTING_SQL),
    ("listing_orders", "order_id IS NULL OR listing_id IS NULL", "FALSE", STG_ORDERS_SQL),
    ("orders_daily", '"date" IS NULL OR listing_id IS NULL', "FALSE", STG_ORDERS_DAILY_SQL),
    ("rank_snapshots", '"date" IS NULL OR listing_id IS NULL', 'NOT coalesce("rank" >= 0, FALSE)', STG_RANK_SQL),
    ("ratings_agg", '"date" IS NULL OR listing_id IS NULL',
     "NOT coalesce(cnt_ratings >= 0 AND avg_rating BETWEEN 0 AND 5, FALSE)", STG_RATINGS_AGG_SQL),
    ("weather", 'outlet_id IS NULL OR "timestamp" IS NULL', "FALSE", STG_WEATHER_SQL)])


def _standing(measure: str, better: str) -> str:
    peers = "b.month = a.month AND b.platform_id IS NOT DISTINCT FROM a.platform_id AND b.listing_id <> a.listing_id"
    return (f"CASE WHEN a.{measure} IS NOT NULL THEN (SELECT avg(CASE WHEN a.{measure} {better} b.{measure} THEN 1.0 ELSE 0.0 END) "
            f"FROM monthly b WHERE {peers} AND b.{measure} IS NOT NULL) END")


LISTING_PEER_BENCHMARK_SQL = f"""
WITH report AS (SELECT *, CAST(date_trunc('month', report_date) AS DATE) AS month FROM ({DAILY_REPORTING_SQL})),
ranks AS (
    SELECT month, r.platform_id, r.listing_id, avg("rank") AS avg_rank FROM report r JOIN ({STG_RANK_SQL}) s
    ON s.listing_id = r.listing_id AND s.rank_date = r.report_date GROUP BY 1, 2, 3),
sums AS (
    SELECT month, platform_id, listing_id, CAST(sum(actual_orders) AS BIGINT) AS actual_orders, CAST(sum(completed_orders) AS BIGINT) AS completed,
           arg_max(cumulative_average_rating, report_date) FILTER (WHERE cumulative_average_rating IS NOT NULL) AS rating
    FROM report GROUP BY 1, 2, 3),
monthly AS MATERIALIZED (
    SELECT s.month, s.platform_id, s.listing_id, actual_orders, {_ratio('completed', 'actual_orders')} AS completion_rate, avg_rank, rating
    FROM sums s LEFT JOIN ranks k ON k.month = s.month AND k.listing_id = s.listing_id AND k.platform_id IS NOT DISTINCT FROM s.platform_id)
SELECT a.*, {_standing('actual_orders', '>')} AS orders_standing, {_standing('completion_rate', '>')} AS completion_standing,
       {_standing('avg_rank', '<')} AS rank_standing, {_standing('rating', '>')} AS rating_standing
FROM monthly a"""


def report_as_known_on_sql(days: list[str]) -> str:
    """The report over the rows known by each day; the raw tables are shadowed by filtered ones."""
    stamped, day = _ts('"timestamp"'), f"CAST({_date(chr(34) + 'date' + chr(34))} AS TIMESTAMP)"
    times = {"org": stamped, "outlet": stamped, "listing": stamped, "listing_orders": _ts("placed_at"),
             "orders_daily": f"coalesce({stamped}, {day})", "rank_snapshots": f"coalesce({stamped}, {day})", "ratings_agg": day,
             "weather": "timezone('UTC', \"timestamp\")"}
    return " UNION ALL ".join(
        f"SELECT DATE '{known_on}' AS known_on, * EXCLUDE (loaded_at) FROM (WITH " + ", ".join(
            f"{t} AS (SELECT * FROM main.{t} WHERE coalesce({time} < DATE '{known_on}' + 1, TRUE))" for t, time in times.items())
        + ", " + DAILY_REPORTING_SQL.removeprefix("WITH ") + ")" for known_on in days)


REPORT_AS_KNOWN_ON_SQL = report_as_known_on_sql(["2024-01-31", "2024-02-29", "2024-03-31"])

OUTLET_MONTHLY_STATEMENT_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, o.org_id, l.outlet_id, l.platform_id, count(DISTINCT s.listing_id) AS listings,
       count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (WHERE status = 'completed') AS completed_orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'cancelled') AS cancelled_orders
FROM ({STG_ORDERS_SQL}) s
LEFT JOIN ({LISTING_HISTORY_SQL}) l ON l.listing_id = s.listing_id AND placed_at >= l.valid_from AND (l.valid_to IS NULL OR placed_at < l.valid_to)
LEFT JOIN ({OUTLET_HISTORY_SQL}) o ON o.outlet_id = l.outlet_id AND placed_at >= o.valid_from AND (o.valid_to IS NULL OR placed_at < o.valid_to)
WHERE placed_at <> TIMESTAMP '1970-01-01' GROUP BY 1, 2, 3, 4"""

SCOPED_RANGE_CHECKS_SQL = f"""
WITH report AS MATERIALIZED ({DAILY_REPORTING_SQL})
SELECT 'completion' AS rule, count(completion_rate) AS checked, count(*) FILTER (WHERE completion_rate NOT BETWEEN 0 AND 1) AS failures FROM report
UNION ALL SELECT 'rating', count(cumulative_average_rating), count(*) FILTER (WHERE cumulative_average_rating NOT BETWEEN 0 AND 5) FROM report
UNION ALL SELECT 'reported_total', count(*), count(*) FILTER (WHERE aggregated_orders <= 0) FROM report WHERE actual_orders > 0"""
