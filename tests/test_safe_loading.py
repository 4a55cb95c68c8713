"""Extracts that break never cost a raw table; weather requests are asked again until answered."""

import pandas as pd
import pytest

from platewise.plans.refresh import fetch_weather
from platewise.schemas import EXTRACT_TABLES
from platewise.sources.extracts import BrokenExtract, load_raw_extracts, load_redelivery, write_extract
from platewise.sources.raw import RawTables
from platewise.sources.weather_service import body_json
from tests.helpers import data_dir


def test_a_broken_extract_leaves_its_table(spark, tmp_path):
    raw = RawTables.from_folder(spark, data_dir("odd"))
    for t in EXTRACT_TABLES:
        write_extract(raw[t], f"{tmp_path}/{t}.csv")
    load_raw_extracts(spark, str(tmp_path), "broken_test", f"{tmp_path}/db")
    # Made up: one row more and one less for listing, and an org whose id is no number.
    write_extract(raw["listing"].where("id <> 1000000 OR id IS NULL").union(spark.sql("SELECT 7L, NULL, NULL, NULL")), f"{tmp_path}/listing.csv")
    write_extract(raw["org"].selectExpr("CAST(id AS STRING) AS id", "name", "timestamp").union(spark.sql("SELECT 'x', 'y', 'z'")), f"{tmp_path}/org.csv")
    hot = raw["listing"].where("id = 1000000").count()
    report, broken = load_redelivery(spark, str(tmp_path), "broken_test")
    rows = {r.table_name: r for r in report.collect()}
    assert broken.table == "org" and "org" in str(broken) and len(rows) == len(EXTRACT_TABLES)
    assert (rows["listing"].added, rows["listing"].removed, rows["listing"].replaced) == (1, hot, True)
    for t, r in rows.items():
        assert r.rows_after == r.rows_before + r.added - r.removed == spark.table(f"broken_test.{t}").count()
        assert r.rows_before == raw[t].count() and r.replaced == (t < "org")
    assert spark.table("broken_test.org").exceptAll(raw["org"]).isEmpty()
    with pytest.raises(BrokenExtract, match="org"):
        load_raw_extracts(spark, str(tmp_path), "broken_test")


def test_only_unanswered_requests_are_asked_again(spark, tmp_path):
    log = tmp_path / "asked"
    log.mkdir()
    # Made-up service: request n is answered at its n-th attempt; every call leaves a file.
    answer = body_json(["2024-01-01T00:00", "2024-01-01T01:00"], temperature_2m=[1.0, 2.0], relative_humidity_2m=[3.0, 4.0], wind_speed_10m=[5.0, 6.0])

    def service(batch: pd.DataFrame) -> pd.DataFrame:
        for r in batch.itertuples():
            (log / f"{r.request_id}-{r.attempt}").touch(exist_ok=False)
        ready = batch["attempt"] >= batch["request_id"]
        return pd.DataFrame({"status_code": ready.map({True: 200, False: 503}), "body": ready.map({True: answer, False: None}), "error": None})

    spark.sql(f"CREATE DATABASE fetch_test LOCATION '{tmp_path}/db'")
    requests = spark.sql("SELECT id AS request_id, 10 + id AS outlet_id FROM range(1, 6)")
    fetch = lambda run, tries=3: {tuple(r)[0]: tuple(r)[2:] for r in fetch_weather(
        spark, requests, service, f"{tmp_path}/ledger", "fetch_test.weather", run, tries).collect()}
    # The first run stops after two rounds and is resumed.
    assert fetch("first", 2) == {1: (1, True, 200, 2), 2: (2, True, 200, 2), 3: (2, False, 503, 0), 4: (2, False, 503, 0), 5: (2, False, 503, 0)}
    resumed = fetch("first")
    assert resumed == {1: (1, True, 200, 2), 2: (2, True, 200, 2), 3: (3, True, 200, 2), 4: (3, False, 503, 0), 5: (3, False, 503, 0)}
    assert fetch("first") == resumed
    assert fetch("second") == {n: (n, True, 200, 2) for n in range(1, 6)} == fetch("third")
    assert spark.table("fetch_test.weather").count() == 10 == 2 * spark.table("fetch_test.weather").select("outlet_id").distinct().count()
    assert len(list(log.iterdir())) == 1 + 2 + 3 + 4 + 5
