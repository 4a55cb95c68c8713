"""Jobs that read extracts or stored answers and write tables."""

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from platewise import jobs
from platewise.plans import refresh, report, upsert
from platewise.plans import duckdb_sql as ref
from platewise.plans.models import Models
from platewise.schemas import EXTRACT_TABLES
from platewise.sources.extracts import load_raw_extracts, write_extract
from platewise.sources.raw import RawTables
from platewise.sources.tables import VersionedTable
from platewise.sources.weather_service import body_json, flatten_responses
from tests.helpers import assert_same_rows, data_dir, duckdb_query


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_weather_response_load_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.weather_response_load(spark, d), duckdb_query(d, ref.WEATHER_RESPONSE_LOAD_SQL))


def test_weather_answers_edge_cases(spark):
    t3 = ["2024-03-25T00:00", "2024-03-25T01:00", "2024-03-25T02:00"]
    # Made-up answers of the weather service covering each way an answer can fail.
    rows = [
        (1, 10, 200, body_json(t3, temperature_2m=[1.0, None, 3.0], relative_humidity_2m=[50, 51, 52],
                               wind_speed_10m=[1, 2, 3, 4]), None),
        (2, 11, 200, body_json(t3, temperature_2m=[1.0, 2.0], relative_humidity_2m=[50, 51, 52],
                               wind_speed_10m=[1, 2, 3]), None),
        (3, 12, 500, None, None),
        (4, 13, None, None, "timed out"),
        (5, 14, 400, json.dumps({"error": True, "reason": "bad latitude"}), None),
        (6, 15, 200, json.dumps({"latitude": 1.0}), None),
        (7, 16, 200, body_json([], temperature_2m=[], relative_humidity_2m=[], wind_speed_10m=[]), None),
    ]
    df = spark.createDataFrame(rows, "request_id long, outlet_id long, status_code long, body string, error string")
    readings, rejected = flatten_responses(df)
    got = sorted(readings.collect(), key=lambda r: r["timestamp"])
    assert [r["outlet_id"] for r in got] == [10, 10, 10]
    assert [r["temperature_2m"] for r in got] == [1.0, None, 3.0]
    assert [r["wind_speed_10m"] for r in got] == [1.0, 2.0, 3.0]
    assert got[0]["timestamp"] == dt.datetime(2024, 3, 25, 0, 0)
    reasons = {r["request_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {2: "short_array", 3: "http_error", 4: "no_answer", 5: "http_error", 6: "no_hourly"}


def test_extract_round_trip_and_rerun(spark):
    work = _fresh("extracts-")
    # Made-up raw rows: padding, a tab, an empty text, the text NA and NULLs must survive loading.
    platform = spark.createDataFrame([(1, " Delivery", "A\tB", "NA"), (2, "", 'Joe ""Big"" "Pizza", Inc\nnext', " us "), (None, None, None, None)],
                                     "id long, `group` string, name string, country string")
    tables = {t: spark.read.parquet(os.path.join(data_dir("odd"), f"{t}.parquet")) for t in EXTRACT_TABLES}
    tables["platform"] = platform
    for t, df in tables.items():
        write_extract(df, f"{work}/{t}.csv")
    first = {r[0]: r[1] for r in load_raw_extracts(spark, work, "extract_test", f"{work}/db").collect()}
    second = {r[0]: r[1] for r in load_raw_extracts(spark, work, "extract_test", f"{work}/db").collect()}
    assert first == second == {t: df.count() for t, df in tables.items()}
    for t, df in tables.items():
        stored = spark.table(f"extract_test.{t}")
        assert stored.exceptAll(df).count() == 0 and df.exceptAll(stored).count() == 0, t
    assert spark.table("extract_test.platform").where("country = 'NA' AND name = 'A\tB'").count() == 1


def test_missing_extract_fails(spark):
    work = _fresh("extracts-")
    write_extract(spark.read.parquet(os.path.join(data_dir("odd"), "org.parquet")), f"{work}/org.csv")
    with pytest.raises(FileNotFoundError):
        load_raw_extracts(spark, work, "extract_missing", f"{work}/db")


def test_publishing_leaves_the_counts_to_their_reader(spark):
    counts = refresh.publish_models(spark, Models(RawTables.from_folder(spark, data_dir("sf0.001"))), "counts_test", location=f"{_fresh('counts-')}/db")
    assert counts.columns == ["model", "kind", "row_count"] and counts.inputFiles()


def test_views_equal_their_models_and_follow_reloads(spark):
    raw = RawTables.from_folder(spark, data_dir("odd"))
    spark.sql(f"CREATE DATABASE views_test LOCATION '{_fresh('views-')}/db'")
    for t in [*EXTRACT_TABLES, "weather"]:
        raw[t].write.saveAsTable(f"views_test.{t}")
    m = Models(RawTables.from_catalog(spark, "views_test"))
    published = {r["model"]: (r["kind"], r["row_count"]) for r in refresh.publish_models(spark, m, "views_test").collect()}
    assert published.pop("daily_reporting") == ("table", report.build_daily_reporting(m).count())
    assert len(published) == 14
    for name, (kind, rows) in published.items():
        assert kind == "view"
        expected = getattr(m, name).toPandas()
        assert rows == len(expected), name
        assert_same_rows(spark.table(f"views_test.{name}"), expected)
    raw["org"].where("id IS NOT NULL").limit(1).write.mode("overwrite").saveAsTable("views_test.org")
    assert spark.table("views_test.stg_org").count() == 1


def test_failed_rebuild_leaves_the_stored_report(spark):
    path = f"{_fresh('report-')}/report"
    built = report.build_daily_reporting(Models(RawTables.from_folder(spark, data_dir("odd"))))
    n = report.store_report(built, path).count()
    broken = built.withColumn("org_name", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        report.store_report(broken, path)
    assert VersionedTable(spark, path).read().count() == n > 0


def test_refresh_keeps_the_weather_of_every_night(spark):
    d = data_dir("odd")
    work = _fresh("refresh-")
    raw = RawTables.from_folder(spark, d)
    for t in EXTRACT_TABLES:
        write_extract(raw[t], f"{work}/extracts/{t}.csv")
    first = raw["weather_responses"].where("request_id % 2 = 0")
    second = raw["weather_responses"].where("request_id % 2 <> 0")

    def night(responses, run_id, **options):
        return refresh.reporting_refresh(spark, f"{work}/extracts", raw["weather"], responses, f"{work}/state",
                                         "refresh_test", run_id, **options)

    night(first, "monday")
    with pytest.raises(refresh.StopRequested):
        night(second, "tuesday", stop_after="weather_response_load")
    # The second run of the night resumes at publishing; repeating it changes nothing.
    night(second, "tuesday")
    stored = night(second, "tuesday")
    readings, _ = flatten_responses(raw["weather_responses"])
    assert spark.table("refresh_test.weather").count() == raw["weather"].count() + readings.count()
    extended = raw.with_table("weather", raw["weather"].unionByName(readings))
    assert_same_rows(stored, report.build_daily_reporting(Models(extended)).toPandas())
    assert spark.table("refresh_test.check_results").groupBy("run_id").count().orderBy("run_id").collect() == [
        ("monday", 8), ("tuesday", 8)]


def _arrival(raw: RawTables, cut: str, before: bool) -> RawTables:
    """The raw tables as they stood when only rows dated before ``cut`` had arrived."""
    def keep(col):
        c = F.coalesce(F.substring(F.col(col), 1, 10), F.lit("0000"))
        return c < cut if before else F.lit(True)
    out = raw
    for t, col in [("listing_orders", "placed_at"), ("orders_daily", "timestamp"), ("rank_snapshots", "timestamp"),
                   ("ratings_agg", "date"), ("listing", "timestamp")]:
        out = out.with_table(t, raw[t].where(keep(col)))
    out = out.with_table("weather", raw["weather"].where(
        (F.date_format("timestamp", "yyyy-MM-dd") < cut) if before else F.lit(True)))
    return out


def test_upsert_equals_rebuild_after_split_arrivals(spark):
    d = data_dir("odd")
    raw = RawTables.from_folder(spark, d)
    state = _fresh("upsert-")
    first = upsert.daily_reporting_upsert(spark, Models(_arrival(raw, "2024-02-10", True)), state,
                                           dt.datetime(2024, 2, 10))
    assert first.count() > 0
    final = upsert.daily_reporting_upsert(spark, Models(_arrival(raw, "", False)), state, dt.datetime(2024, 4, 1))
    expected = report.build_daily_reporting(Models(raw), dt.datetime(2024, 4, 1))
    cols = [c for c in expected.columns if c != "loaded_at"]
    assert_same_rows(final.select(cols), expected.select(cols).toPandas())
    # Rows of days untouched by the second arrival keep the first run's load time.
    assert final.where(F.col("loaded_at") == F.lit(dt.datetime(2024, 2, 10))).count() > 0
    # Repeating the run changes nothing.
    again = upsert.daily_reporting_upsert(spark, Models(_arrival(raw, "", False)), state, dt.datetime(2024, 5, 1))
    assert_same_rows(again, final.toPandas())


def test_upsert_rewrites_only_the_touched_day(spark):
    raw = RawTables.from_folder(spark, data_dir("odd"))
    state = _fresh("upsert-")
    upsert.daily_reporting_upsert(spark, Models(raw), state, dt.datetime(2024, 4, 1))
    # Made up: one more order of a known listing, on one day.
    order = spark.sql("SELECT 987654321L, 1000000L, '2024-02-20 12:00:00', 'completed'")
    more = Models(raw.with_table("listing_orders", raw["listing_orders"].union(order)))
    final = upsert.daily_reporting_upsert(spark, more, state, dt.datetime(2024, 4, 2))
    assert [f for f in os.listdir(f"{state}/report/rows/run=2") if f.startswith("report_date")] == ["report_date=2024-02-20"]
    assert_same_rows(final.drop("loaded_at"), report.build_daily_reporting(more).drop("loaded_at").toPandas())
    assert [r[0] for r in final.where("loaded_at > '2024-04-01'").select("report_date").distinct().collect()] == [dt.date(2024, 2, 20)]
    upsert.daily_reporting_upsert(spark, more, state, dt.datetime(2024, 4, 3))
    assert sorted(os.listdir(f"{state}/report/rows")) == ["run=1", "run=2"]


def test_uncommitted_version_is_invisible(spark):
    root = _fresh("versions-")
    table = VersionedTable(spark, root)
    table.commit(spark.range(3), 1)
    spark.range(10).write.parquet(f"{root}/v=2")
    assert table.current_version() == 1 and table.read().count() == 3


def test_weather_backfill_with_a_stub_service(spark):
    work = _fresh("backfill-")
    d = data_dir("odd")
    raw = RawTables.from_folder(spark, d)
    calls = []

    def stub(batch: pd.DataFrame) -> pd.DataFrame:
        # Made-up answers: two hours of constant weather for valid points, an error otherwise.
        out = []
        for r in batch.itertuples(index=False):
            ok = -90 <= r.latitude <= 90 and -180 <= r.longitude <= 180
            body = body_json(["2024-01-01T00:00", "2024-01-01T01:00"], temperature_2m=[1.0, 2.0],
                             relative_humidity_2m=[3.0, 4.0], wind_speed_10m=[5.0, 6.0]) if ok else None
            out.append((200 if ok else 400, body, None))
        return pd.DataFrame(out, columns=["status_code", "body", "error"])

    spark.sql(f"CREATE DATABASE IF NOT EXISTS backfill_test LOCATION '{work}/db'")
    got = refresh.weather_backfill(spark, raw, stub, f"{work}/responses", f"{work}/exports", "backfill_test.weather",
                                   "backfill")
    outlets = raw["outlet"].where("latitude IS NOT NULL AND longitude IS NOT NULL")
    valid = outlets.where("id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").count()
    assert got.count() == 2 * valid
    responses = spark.read.parquet(f"{work}/responses")
    assert responses.count() == outlets.select("latitude", "longitude").distinct().count()
    assert spark.table("backfill_test.weather").count() == 2 * valid


def test_partition_upsert_is_idempotent_and_leaves_other_days_alone(spark):
    from platewise.sources.tables import upsert_partitions
    path = f"{_fresh('partitions-')}/t"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    schema = "day date, k long, v long"
    upsert_partitions(spark.createDataFrame([(d1, 1, 10), (d1, None, 11), (d2, 1, 20)], schema), path, ["day", "k"],
                      "day")
    batch = spark.createDataFrame([(d1, 1, 12), (d1, None, 13), (d1, 2, 14)], schema)
    upsert_partitions(batch, path, ["day", "k"], "day")
    once = [tuple(r) for r in spark.read.parquet(path).select("day", "k", "v").collect()]
    # A replayed batch changes nothing.
    upsert_partitions(batch, path, ["day", "k"], "day")
    twice = [tuple(r) for r in spark.read.parquet(path).select("day", "k", "v").collect()]
    key = lambda r: (r[0], r[1] is None, r[1] or 0)
    assert sorted(once, key=key) == sorted(twice, key=key) == sorted(
        [(d1, 1, 12), (d1, None, 13), (d1, 2, 14), (d2, 1, 20)], key=key)
