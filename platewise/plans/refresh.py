"""Operational jobs: loading stored weather answers, the weather backfill, publishing the
models and the resumable nightly refresh."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from platewise.plans import quality, report, summaries
from platewise.plans.history import backfill_date_range
from platewise.plans.models import Models
from platewise.plans.views import view_texts
from platewise.plans.weather import weather_locations
from platewise.sources.extracts import load_raw_extracts
from platewise.sources.raw import RawTables
from platewise.sources.tables import (ensure_database, has_marker, overwriting_partitions, replace_table, table_exists,
                                      write_marker)
from platewise.sources.weather_ledger import TRIES, FetchLedger
from platewise.sources.weather_service import (Transport, append_readings, export_readings, flatten_responses,
                                               readings_for_outlets, weather_requests)


def load_weather_responses(spark: SparkSession, responses: DataFrame, export_root: str, weather_table: str,
                           load_id: str, rejects_table: str | None = None) -> tuple[DataFrame, int]:
    """Flatten stored answers, export the readings as Parquet, append them to the weather
    table exactly once and keep the rejected answers with their reason.

    Returns the exported readings (read back from the export) and the number appended.
    """
    readings, rejected = flatten_responses(responses)
    if rejects_table:
        rejected.write.mode("overwrite").saveAsTable(rejects_table)
    rng = responses.agg(F.min("start_date").alias("s"), F.max("end_date").alias("e")).first()
    start, end = rng["s"] or "none", rng["e"] or "none"
    path = export_readings(spark, readings, export_root, start, end)
    exported = spark.read.parquet(path)
    n = append_readings(spark, exported, weather_table, load_id)
    return exported, n


def weather_backfill(spark: SparkSession, raw: RawTables, transport: Transport, responses_path: str,
                     export_root: str, weather_table: str, load_id: str,
                     max_parallel_requests: int | None = None, tries: int = TRIES, pause_s: float = 0) -> DataFrame:
    """Fetch hourly weather for every outlet over the activity range and append it.

    The range comes from the raw facts; each distinct coordinate is requested once, and again if it
    fails, up to ``tries`` times. A ledger beside ``responses_path`` keeps every attempt, so a rerun
    asks only for what has no answer. The last answer of every request is stored before anything
    is derived from it, and the readings are given to every outlet row at that coordinate. Returns
    the appended readings.
    """
    rng = backfill_date_range(raw["listing_orders"], raw["orders_daily"], raw["rank_snapshots"],
                              raw["ratings_agg"]).first()
    if rng["min_date"] is None:
        return spark.createDataFrame([], "outlet_id long, timestamp timestamp, temperature_2m double, "
                                         "relative_humidity_2m double, wind_speed_10m double")
    locations = weather_locations(raw["outlet"])
    requests = weather_requests(locations, rng["min_date"], rng["max_date"])
    ledger = FetchLedger(spark, f"{responses_path.rstrip('/')}_ledger")
    ledger.fetch(requests, transport, load_id, tries, pause_s, max_parallel_requests)
    made = ledger.attempts().join(requests.select("request_id"), "request_id", "left_semi")
    last = Window.partitionBy("request_id").orderBy(F.desc("attempt"))
    made.withColumn("later", F.row_number().over(last)).where("later = 1").drop("later").write.mode("overwrite").parquet(responses_path)
    stored = spark.read.parquet(responses_path).withColumn("outlet_id", F.lit(None).cast("long"))
    point_readings, _ = flatten_responses(stored, keep=("latitude", "longitude"))
    readings = readings_for_outlets(point_readings, locations)
    path = export_readings(spark, readings, export_root, rng["min_date"], rng["max_date"])
    exported = spark.read.parquet(path)
    append_readings(spark, exported, weather_table, load_id)
    return exported


def fetch_weather(spark: SparkSession, requests: DataFrame, transport: Transport, ledger_path: str, weather_table: str,
                  run_id: str, tries: int = TRIES, pause_s: float = 0) -> DataFrame:
    """Ask for every request without an answer and append the readings of those that get one, exactly once.

    ``requests`` has ``request_id``, ``outlet_id`` and what the transport needs. The ledger keeps
    every attempt. A run that stopped is resumed by calling it again with its ``run_id``. Returns
    per request: ``request_id``, ``outlet_id``, ``attempts``, ``answered``, ``last_status`` and
    ``readings``, the rows that its answer added to the weather table.
    """
    ledger = FetchLedger(spark, ledger_path)
    ledger.fetch(requests, transport, run_id, tries, pause_s)
    made = ledger.attempts(run_id)
    if made is not None:
        append_readings(spark, flatten_responses(made.where("accepted"))[0], weather_table, run_id)
    answers = ledger.attempts()
    if answers is None:
        return requests.select("request_id", "outlet_id", F.lit(0).cast("long").alias("attempts"), F.lit(False).alias("answered"),
                               F.lit(None).cast("long").alias("last_status"), F.lit(0).cast("long").alias("readings"))
    added = flatten_responses(answers.where("accepted"), keep=("request_id",))[0].groupBy("request_id").agg(F.count(F.lit(1)).alias("readings"))
    return (requests.select("request_id", "outlet_id").join(ledger.outcomes(), "request_id", "left").join(added, "request_id", "left")
            .select("request_id", "outlet_id", F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.coalesce("answered", F.lit(False)).alias("answered"), "last_status", F.coalesce("readings", F.lit(0)).alias("readings")))


def publish_models(spark: SparkSession, m: Models, database: str, loaded_at: dt.datetime | None = None,
                   location: str | None = None) -> DataFrame:
    """Register the staging and daily models as views of ``database`` and rebuild the report table.

    Views read the raw tables whenever they are queried, so they follow later loads. The report
    table is replaced as a whole, once the new report is complete.
    """
    ensure_database(spark, database, location)
    texts = view_texts(m.raw.sql_name, lambda name: f"{database}.{name}")
    for name, text in texts.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {text}")
    replace_table(report.build_daily_reporting(m, loaded_at), database, "daily_reporting")
    kinds = dict.fromkeys(texts, "view") | {"daily_reporting": "table"}
    # One query for all counts, so that views share the work they have in common. It runs when the
    # counts are read: a caller that only publishes does not compute every view for them.
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS model, '{kind}' AS kind, count(*) AS row_count FROM {database}.{name}"
        for name, kind in kinds.items()))


# The checks recorded by the nightly refresh: name -> function of (models, report, today).
REFRESH_CHECKS: dict[str, Callable[[Models, DataFrame, dt.date | None], DataFrame]] = {
    "raw_not_null_violations": lambda m, r, t: quality.raw_not_null_violations(m),
    "duplicate_keys": lambda m, r, t: quality.duplicate_keys(m),
    "orphan_keys": lambda m, r, t: quality.orphan_keys(m),
    "order_status_violations": lambda m, r, t: quality.order_status_violations(m),
    "range_violations": lambda m, r, t: quality.range_violations(m, r),
    "duplicate_grain": lambda m, r, t: quality.duplicate_grain(m, r),
    "future_dated_rows": lambda m, r, t: quality.future_dated_rows(m, t),
    "invalid_outlet_coordinates": lambda m, r, t: summaries.invalid_outlet_coordinates(r),
}

# Read by the report and by several checks.
DAILY_MODELS = ["int_daily_orders", "int_daily_ratings", "int_daily_rank", "int_daily_weather"]

REFRESH_STAGES = ["raw_extract_load", "weather_response_load", "publish_models", "checks"]


class StopRequested(RuntimeError):
    """Raised on request after a stage commits, to exercise resuming."""


def reporting_refresh(spark: SparkSession, extract_dir: str, weather: DataFrame, responses: DataFrame,
                      state_dir: str, database: str, run_id: str, loaded_at: dt.datetime | None = None,
                      today: dt.date | None = None, stop_after: str | None = None) -> DataFrame:
    """The nightly refresh: load extracts, append stored weather answers, publish the models
    and the report, record every check.

    ``run_id`` names the night. Every night runs all stages anew and adds its own ``responses``
    to the stored weather, which starts as ``weather``. Each stage commits a marker when done; a
    rerun of the same night skips committed stages and adds nothing twice.

    Returns the stored report.
    """
    state = state_dir.rstrip("/")
    location = f"{state}/{database}.db"
    ensure_database(spark, database, location)
    weather_table = f"{database}.weather"

    @cache
    def models() -> Models:
        """The models over this night's tables, first asked for once these are loaded; the daily ones are computed once."""
        m = Models(RawTables.from_catalog(spark, database))
        m.materialize(*DAILY_MODELS)
        return m

    def run(stage: str, body: Callable[[], None]) -> None:
        marker = f"{state}/_stages/{run_id}/{stage}"
        if has_marker(spark, marker):
            return
        body()
        write_marker(spark, marker, stage=stage)
        if stop_after == stage:
            raise StopRequested(stage)

    def load_stage() -> None:
        load_raw_extracts(spark, extract_dir, database, location)
        started = f"{state}/_stages/weather_history"
        if not has_marker(spark, started):
            append_readings(spark, weather, weather_table, "history")
            write_marker(spark, started, run_id=run_id)

    def weather_stage() -> None:
        load_weather_responses(spark, responses, f"{state}/exports/{run_id}", weather_table, f"responses-{run_id}",
                               f"{database}.weather_rejects")

    def publish_stage() -> None:
        publish_models(spark, models(), database, loaded_at, location)

    def checks_stage() -> None:
        m = models()
        stored = spark.table(f"{database}.daily_reporting")
        summary = []
        for name, check in REFRESH_CHECKS.items():
            result = check(m, stored, today)
            result.write.mode("overwrite").saveAsTable(f"{database}.check_{name}")
            summary.append((name, spark.table(f"{database}.check_{name}").count()))
        if not table_exists(spark, f"{database}.check_results"):
            spark.sql(f"CREATE TABLE {database}.check_results (check STRING, result_rows BIGINT, run_id STRING) "
                      "USING parquet PARTITIONED BY (run_id)")
        results = spark.createDataFrame(summary, "check string, result_rows long").withColumn("run_id", F.lit(run_id))
        with overwriting_partitions(spark):
            results.write.insertInto(f"{database}.check_results", overwrite=True)

    run("raw_extract_load", load_stage)
    run("weather_response_load", weather_stage)
    run("publish_models", publish_stage)
    run("checks", checks_stage)
    return spark.table(f"{database}.daily_reporting")
