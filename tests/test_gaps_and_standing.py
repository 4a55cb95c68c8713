"""Refetch plan, offline losses, row balance, peer standing and earlier reports, against SQL and small made-up rows."""

import datetime as dt

import pytest

from platewise import jobs
from platewise.operators.checks import RangeRule, scoped_range_checks
from platewise.operators.standing import shares_beaten
from platewise.plans import duckdb_sql as ref, weather
from platewise.plans.availability import offline_lost_orders
from platewise.plans.balance import rejected_rows
from platewise.sources.raw import RawTables
from tests.helpers import assert_same_rows, data_dir, duckdb_query

CASES = [("weather_refetch_plan", ref.WEATHER_REFETCH_PLAN_SQL), ("offline_lost_orders", ref.OFFLINE_LOST_ORDERS_SQL),
         ("staging_row_balance", ref.STAGING_ROW_BALANCE_SQL), ("listing_peer_benchmark", ref.LISTING_PEER_BENCHMARK_SQL),
         ("report_as_known_on", ref.REPORT_AS_KNOWN_ON_SQL), ("outlet_monthly_statement", ref.OUTLET_MONTHLY_STATEMENT_SQL),
         ("scoped_range_checks", ref.SCOPED_RANGE_CHECKS_SQL)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duckdb_query(d, sql))


def test_answering_the_refetch_plan_empties_it(spark):
    outlets = spark.sql("SELECT * FROM VALUES (1L, 0D, 0D), (2L, 1D, 1D) AS t(outlet_id, latitude, longitude)")
    # Made up: outlet 1 has whole days but for the 3rd, 5th (one hour) and 8th; outlet 2 has nothing.
    there = spark.sql("""SELECT 1L AS outlet_id, CAST(day AS DATE) AS weather_date, hour AS weather_hour
        FROM (SELECT explode(sequence(DATE '2023-12-30', DATE '2024-01-12')) AS day), (SELECT explode(sequence(0L, 23L)) AS hour)
        WHERE day NOT IN ('2024-01-03', '2024-01-08') AND NOT (day = '2024-01-05' AND hour = 7)""")
    there = there.union(there.where("weather_hour = 3"))
    plan = weather.weather_refetch_plan(outlets, there, "2024-01-01", "2024-01-08")
    assert sorted(tuple(r)[0:1] + tuple(r)[3:] for r in plan.collect()) == [
        (1, "2024-01-03", "2024-01-03", 24), (1, "2024-01-05", "2024-01-05", 1), (1, "2024-01-08", "2024-01-08", 24),
        (2, "2024-01-01", "2024-01-08", 192)]
    answered = plan.selectExpr("outlet_id", "explode(sequence(CAST(start_date AS DATE), CAST(end_date AS DATE))) AS weather_date",
                               "sequence(0L, 23L) AS h").selectExpr("outlet_id", "weather_date", "explode(h) AS weather_hour")
    assert weather.weather_refetch_plan(outlets, there.union(answered), "2024-01-01", "2024-01-08").count() == 0
    assert weather.weather_refetch_plan(outlets, there, None, None).count() == 0


def test_orders_lost_offline(spark):
    # Made up: offline from 12:00 to 14:30 on the 29th, with one order then and 3 and 1 in the two weeks before.
    t = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    ranks = [(1, t(29, 10), True), (1, t(29, 12), False), (1, t(29, 13), False), (1, t(29, 13), None), (1, t(29, 14, 30), True),
             (1, t(30, 23), False), (2, t(29, 9), False)]
    orders = [(1, 1, t(29, 13)), (2, 1, t(29, 14, 30)), (3, 1, t(22, 12)), (4, 1, t(22, 14, 29)), (4, 1, t(22, 14, 29)), (5, 1, t(22, 13)),
              (6, 1, t(15, 12)), (7, 1, t(10, 1))]
    found = offline_lost_orders(
        spark.createDataFrame(orders, "order_id long, listing_id long, placed_at timestamp").selectExpr("*", "DATE(placed_at) AS order_date", "'x' AS status"),
        spark.createDataFrame(ranks, "listing_id long, snapshot_at timestamp, is_online boolean"))
    assert sorted(map(tuple, found.collect())) == [
        (1, t(29, 12), t(29, 14, 30), 1, 2, 2.0, 1.0), (1, t(30, 23), dt.datetime(2024, 1, 31), 0, 2, 0.0, 0.0),
        (2, t(29, 9), dt.datetime(2024, 1, 30), 0, 0, None, None)]


def test_rejected_rows_are_stored_as_they_came(spark, tmp_path):
    jobs.staging_row_balance(spark, data_dir("odd"), str(tmp_path)).collect()
    raw = RawTables.from_folder(spark, data_dir("odd"))
    for table in ("outlet", "rank_snapshots"):
        stored = spark.read.parquet(f"{tmp_path}/{table}")
        assert stored.count() > 0 and stored.drop("reason", "table_name").exceptAll(raw[table]).isEmpty()
        assert stored.exceptAll(rejected_rows(raw, table).select(*stored.columns)).isEmpty()


def test_standing_counts_lower_values_only(spark):
    values = [("a", v) for v in [1.0, 1.0, 2.0, 5.0, 5.0]] + [("b", 3.0)] + [("c", float(i % 500)) for i in range(2000)]
    found = {(r.g, r.v): r.standing for r in shares_beaten(spark.createDataFrame(values, "g string, v double"), "g", "v").collect()}
    assert (found["a", 1.0], found["a", 2.0], found["a", 5.0], found["b", 3.0]) == (0, 0.5, 0.75, None)
    assert all(found["c", float(v)] == 4 * v / 1999 for v in range(500)) and len(found) == 504


def test_range_rules_select_their_rows(spark):
    rows = spark.sql("SELECT * FROM VALUES (0, 1), (5, 1), (10, 1), (11, 1), (NULL, 1), (99, 0), (99, NULL) AS t(v, s)")
    rules = [RangeRule("strict", "t", "v", 0, 10, inclusive=False, where="s = 1"), RangeRule("inclusive", "t", "v", 0, 10, where="s = 1"),
             RangeRule("all", "t", "v", minimum=1), RangeRule("none", "t", "v", 0, 1, where="s = 7")]
    assert [tuple(r) for r in scoped_range_checks({"t": rows}, rules).collect()] == [
        ("strict", 5, 3), ("inclusive", 5, 1), ("all", 7, 1), ("none", 0, 0)]
