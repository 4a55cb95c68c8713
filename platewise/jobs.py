"""Jobs: one function per output, each taking a session and the folder of raw tables.

Every job reads the raw tables it needs from ``source_dir`` (``<source_dir>/<table>.parquet``),
builds its plan from the staging and daily models and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.checks import RangeRule, scoped_range_checks as check_ranges
from platewise.plans import (activity, analytics, as_known, availability, balance, benchmark, history, learning, quality,
                             refresh, report, statement, summaries, trends, upsert, weather)
from platewise.plans.models import Models
from platewise.session import checkpoint, new_work_dir
from platewise.streaming import jobs as streams
from platewise.sources.raw import RawTables
from platewise.sources.tables import ensure_database


def _models(spark: SparkSession, source_dir: str) -> Models:
    return Models(RawTables.from_folder(spark, source_dir))


# Staging models.

def stg_org(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).stg_org


def stg_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).stg_platform


def stg_outlet(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).stg_outlet


def stg_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).stg_listing


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).stg_orders


def stg_orders_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).stg_orders_daily


def stg_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).stg_rank


def stg_ratings_agg(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).stg_ratings_agg


def stg_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).stg_weather


# Daily models.

def daily_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).daily_order_counts


def int_daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).int_daily_orders


def int_daily_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).int_daily_rank


def int_daily_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).int_daily_ratings


def int_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).int_daily_weather


def int_hourly_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).int_hourly_weather


# The report and its building blocks.

def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.date_spine(_models(spark, source_dir))


def listing_date_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.listing_date_grid(_models(spark, source_dir))


def listing_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.listing_directory(_models(spark, source_dir))


def daily_reporting(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None,
                    target: str | None = None) -> DataFrame:
    """The flagship report, stored as a whole at ``target`` (default: a fresh folder under the
    shared work folder) and returned as stored. ``loaded_at`` stamps the rows (default: midnight
    after the last report day)."""
    built = report.build_daily_reporting(_models(spark, source_dir), loaded_at)
    return report.store_report(built, target or f"{new_work_dir(spark, 'daily_reporting')}/report")


# Summaries of the report and the order models.

def _report(spark: SparkSession, source_dir: str) -> tuple[Models, DataFrame]:
    m = _models(spark, source_dir)
    return m, report.build_daily_reporting(m)


def platform_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.platform_daily_summary(_report(spark, source_dir)[1])


def org_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.org_monthly_summary(_report(spark, source_dir)[1])


def weekly_listing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.weekly_listing_summary(_report(spark, source_dir)[1])


def rolling_completion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.rolling_completion_rate(_report(spark, source_dir)[1])


def top_listings_per_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.top_listings_per_platform(_report(spark, source_dir)[1])


def totals_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.totals_reconciliation(_models(spark, source_dir).int_daily_orders)


def order_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.order_status_breakdown(_models(spark, source_dir).stg_orders)


def order_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return summaries.order_hour_profile(m.stg_orders, m.stg_listing)


def orders_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.orders_rollup(_report(spark, source_dir)[1])


def org_platform_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.org_platform_mix(_report(spark, source_dir)[1])


def orders_by_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.orders_by_temperature(_report(spark, source_dir)[1])


def offline_with_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.offline_with_orders(_report(spark, source_dir)[1])


def invalid_outlet_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.invalid_outlet_coordinates(_report(spark, source_dir)[1])


# Data checks.

def raw_not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_not_null_violations(_models(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(_models(spark, source_dir))


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_keys(_models(spark, source_dir))


def order_status_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_status_violations(_models(spark, source_dir))


def range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    m, r = _report(spark, source_dir)
    return quality.range_violations(m, r)


def duplicate_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    m, r = _report(spark, source_dir)
    return quality.duplicate_grain(m, r)


def future_dated_rows(spark: SparkSession, source_dir: str, today: dt.date | None = None) -> DataFrame:
    """Daily model rows dated after ``today`` (default: the current UTC date)."""
    return quality.future_dated_rows(_models(spark, source_dir), today)


def raw_format_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_format_violations(_models(spark, source_dir))


def quality_suite(spark: SparkSession, source_dir: str, today: dt.date | None = None) -> DataFrame:
    m = _models(spark, source_dir)
    m.materialize("int_daily_orders")  # read by the report and by three checks
    return quality.quality_suite(m, checkpoint(report.build_daily_reporting(m)), today)


# History, lineage and activity.

def outlet_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.outlet_history(_models(spark, source_dir).raw["outlet"])


def listing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.listing_history(_models(spark, source_dir).raw["listing"])


def restatement_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.restatement_log(_models(spark, source_dir).raw["orders_daily"])


def report_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.report_lag_profile(_models(spark, source_dir).raw["orders_daily"])


def duplicate_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.duplicate_order_report(_models(spark, source_dir).raw["listing_orders"])


def late_snapshot_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.late_snapshot_report(_models(spark, source_dir).stg_rank)


def data_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _models(spark, source_dir).raw
    return history.data_freshness(raw["listing_orders"], raw["orders_daily"], raw["rank_snapshots"],
                                  raw["ratings_agg"], raw["weather"])


def backfill_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _models(spark, source_dir).raw
    return history.backfill_date_range(raw["listing_orders"], raw["orders_daily"], raw["rank_snapshots"],
                                       raw["ratings_agg"])


def dropped_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.dropped_fact_rows(_models(spark, source_dir))


def ratings_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return activity.ratings_as_of(report.listing_date_grid(m), m.stg_ratings_agg)


def online_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.online_streaks(_models(spark, source_dir).int_daily_rank)


def listing_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.listing_activity_span(_models(spark, source_dir).stg_orders)


def rating_change_per_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.rating_change_per_listing(_models(spark, source_dir).int_daily_ratings)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    m, r = _report(spark, source_dir)
    return activity.cohort_retention(m.stg_listing, r)


# Weather-side models.

def weather_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather.weather_locations(_models(spark, source_dir).raw["outlet"])


def weather_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather.weather_coverage_gaps(_models(spark, source_dir).stg_weather)


def weather_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather.weather_dedup(_models(spark, source_dir).stg_weather)


def orders_with_hourly_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return weather.orders_with_hourly_weather(m.stg_orders, m.stg_listing, m.int_hourly_weather)


# Analyses.

def weather_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.weather_sensitivity(_report(spark, source_dir)[1])


def order_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.order_anomalies(_report(spark, source_dir)[1])


def rank_orders_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rank_orders_correlation(_report(spark, source_dir)[1])


def colocated_outlet_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.colocated_outlet_groups(_models(spark, source_dir).stg_outlet)


def outlet_order_density(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return trends.outlet_order_density(report.listing_date_grid(m), m.int_daily_orders,
                                       analytics.colocated_outlet_groups(m.stg_outlet))


def rating_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return trends.rating_velocity(m.daily_order_counts, m.int_daily_ratings)


def approx_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return analytics.approx_distinct_orders(m.stg_orders, m.stg_listing)


def approx_rank_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return analytics.approx_rank_quantiles(m.stg_rank, m.stg_listing)


def heavy_hitter_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.heavy_hitter_listings(_models(spark, source_dir).stg_orders)


# Operational jobs that write: each run uses a fresh folder under the shared work folder.

def _fresh_database(spark: SparkSession, purpose: str) -> tuple[str, str]:
    path = new_work_dir(spark, purpose)
    return "platewise_" + path.rsplit("/", 1)[-1][:16], path


def weather_response_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten the stored weather answers, export them and append them to a weather table."""
    raw = RawTables.from_folder(spark, source_dir)
    database, path = _fresh_database(spark, "weather_response_load")
    ensure_database(spark, database, f"{path}/{database}.db")
    readings, _ = refresh.load_weather_responses(spark, raw["weather_responses"], f"{path}/exports",
                                                 f"{database}.weather", "responses", f"{database}.weather_rejects")
    return readings


def publish_models(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Register the models as views over the raw tables and store the report as a table."""
    database, path = _fresh_database(spark, "publish_models")
    return refresh.publish_models(spark, _models(spark, source_dir), database, loaded_at, f"{path}/{database}.db")


def daily_reporting_upsert(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                           loaded_at: dt.datetime | None = None) -> DataFrame:
    """Merge the report rows touched since the last run into the stored report."""
    state = state_dir or new_work_dir(spark, "daily_reporting_upsert")
    return upsert.daily_reporting_upsert(spark, _models(spark, source_dir), state, loaded_at)


# Learning jobs.

def listing_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.listing_segments(_report(spark, source_dir)[1])


def order_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.order_volume_forecast(_report(spark, source_dir)[1])


def cancellation_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return learning.cancellation_risk(learning.order_examples(m.stg_orders, m.stg_listing, m.int_hourly_weather))


# Streaming jobs: the raw table's file is read as a stream until no new data is left.

def streaming_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.streaming_order_counts(spark, streams.stream_raw(spark, source_dir, "listing_orders"))


def streaming_hourly_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.streaming_hourly_weather(spark, streams.stream_raw(spark, source_dir, "weather"))


def streaming_rank_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.streaming_rank_daily(spark, streams.stream_raw(spark, source_dir, "rank_snapshots"))


def streaming_latest_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.streaming_latest_totals(spark, streams.stream_raw(spark, source_dir, "orders_daily"))


def streaming_weather_load(spark: SparkSession, source_dir: str) -> DataFrame:
    database, path = _fresh_database(spark, "streaming_weather_load")
    ensure_database(spark, database, f"{path}/{database}.db")
    return streams.streaming_weather_load(spark, streams.stream_raw(spark, source_dir, "weather_responses"),
                                          f"{database}.weather", f"{path}/state")


# Trends and exposure.

def platform_share_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.platform_share_trend(_report(spark, source_dir)[1])


def outlet_weather_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.outlet_weather_exposure(_models(spark, source_dir).int_hourly_weather)


def listing_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return trends.listing_change_impact(history.listing_history(m.raw["listing"]), m.daily_order_counts)


# Gaps, losses and standing.

def weather_refetch_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    days = history.backfill_date_range(m.raw["listing_orders"], m.raw["orders_daily"], m.raw["rank_snapshots"], m.raw["ratings_agg"]).first()
    return weather.weather_refetch_plan(m.stg_outlet, m.stg_weather, days["min_date"], days["max_date"])


def offline_lost_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return availability.offline_lost_orders(m.stg_orders, m.stg_rank)


def staging_row_balance(spark: SparkSession, source_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Account for every raw row and store the rejected ones (default: under the shared work folder)."""
    return balance.staging_row_balance(RawTables.from_folder(spark, source_dir), rejects_path or new_work_dir(spark, "rejected_rows"))


def listing_peer_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    m, built = _report(spark, source_dir)
    return benchmark.listing_peer_benchmark(built, m.stg_rank)


#: Month ends of the quarter, when its figures were closed.
MONTH_CLOSES = (dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31))


def report_as_known_on(spark: SparkSession, source_dir: str, known_on: tuple[dt.date, ...] = MONTH_CLOSES) -> DataFrame:
    return as_known.report_as_known_on(RawTables.from_folder(spark, source_dir), known_on)


def outlet_monthly_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return statement.outlet_monthly_statement(m.stg_orders, history.listing_history(m.raw["listing"]), history.outlet_history(m.raw["outlet"]))


#: Ranges that hold only for some rows of the report.
REPORT_RULES = (
    RangeRule("completion", "daily_reporting", "completion_rate", 0, 1, where="completion_rate IS NOT NULL"),
    RangeRule("rating", "daily_reporting", "cumulative_average_rating", 0, 5, where="cumulative_average_rating IS NOT NULL"),
    RangeRule("reported_total", "daily_reporting", "aggregated_orders", 0, inclusive=False, where="actual_orders > 0"),
)


def scoped_range_checks(spark: SparkSession, source_dir: str, rules: tuple[RangeRule, ...] = REPORT_RULES) -> DataFrame:
    return check_ranges({"daily_reporting": _report(spark, source_dir)[1]}, rules)
