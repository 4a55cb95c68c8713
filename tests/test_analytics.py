"""Analyses: exact ones against SQL or brute force, approximate ones against their bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from platewise import jobs
from platewise.plans import analytics
from platewise.plans import duckdb_sql as ref
from tests.helpers import assert_same_rows, data_dir, duckdb_query


@pytest.mark.parametrize("name,sql", [("order_anomalies", ref.ORDER_ANOMALIES_SQL),
                                      ("rank_orders_correlation", ref.RANK_ORDERS_CORRELATION_SQL)])
def test_matches_sql(spark, name, sql):
    d = data_dir("sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, d), duckdb_query(d, sql))


def test_rank_correlation_of_unchanging_listings_is_null(spark):
    # Made-up days: listing 1 varies in both, 2 never changes its rank (split over partitions), 3 never its orders, 4 has nine days.
    rows = [(1, float(i), 30 - 2 * i) for i in range(12)] + [(2, 3.7, i) for i in range(40)] + \
           [(3, float(i), 5) for i in range(10)] + [(4, float(i), i) for i in range(9)]
    report = spark.createDataFrame(rows, "listing_id long, avg_daily_rank double, actual_orders long").repartition(7)
    found = {r["listing_id"]: (r["n_days"], r["correlation"]) for r in analytics.rank_orders_correlation(report).collect()}
    assert found == {1: (12, pytest.approx(-1)), 2: (40, None), 3: (10, None)}


def test_weather_sensitivity_equals_least_squares(spark):
    d = data_dir("odd")
    rep = duckdb_query(d, ref.DAILY_REPORTING_SQL)
    rep = rep.dropna(subset=["avg_temperature", "avg_wind_speed", "avg_humidity"])
    got = {r["platform_id"]: r for r in jobs.weather_sensitivity(spark, d).collect()}
    for pid, g in rep.groupby("platform_id", dropna=False):
        key = None if pd.isna(pid) else int(pid)
        row = got[key]
        assert row["n_rows"] == len(g)
        x = np.column_stack([np.ones(len(g)), g["avg_temperature"], g["avg_wind_speed"], g["avg_humidity"]])
        if len(g) < 4 or np.linalg.matrix_rank(x) < 4:
            assert row["intercept"] is None
            continue
        beta = np.linalg.lstsq(x, g["actual_orders"].astype(float), rcond=None)[0]
        got_beta = [row["intercept"], row["temperature_coef"], row["wind_coef"], row["humidity_coef"]]
        assert np.allclose(got_beta, beta, rtol=1e-6, atol=1e-6)


def test_weather_sensitivity_rank_deficient_group(spark):
    # Made-up rows: humidity is constant, so the design lacks full column rank.
    rows = [(1, 10.0 + i, 5.0 + (i % 3), 50.0, i) for i in range(6)] + [(2, 1.0, 2.0, 3.0, 4)]
    df = spark.createDataFrame(rows, "platform_id long, avg_temperature double, avg_wind_speed double, "
                                     "avg_humidity double, actual_orders long")
    out = {r["platform_id"]: r for r in analytics.weather_sensitivity(df).collect()}
    assert out[1]["n_rows"] == 6 and out[1]["intercept"] is None
    assert out[2]["n_rows"] == 1 and out[2]["temperature_coef"] is None


def _brute_force_groups(points):
    ids = [p[0] for p in points]
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    r = 6_371_008.8
    for a in range(len(points)):
        for b in range(a + 1, len(points)):
            (ia, la, oa), (ib, lb, ob) = points[a], points[b]
            p1, p2 = math.radians(la), math.radians(lb)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(ob - oa) / 2) ** 2
            if 2 * r * math.asin(min(1.0, math.sqrt(h))) <= 50.0:
                parent[find(ia)] = find(ib)
    comps = {}
    for i in ids:
        comps.setdefault(find(i), []).append(i)
    return {i: (min(c), len(c)) for c in comps.values() for i in c}


def test_colocated_groups_on_made_up_points(spark):
    # Made-up outlets: a chain of points 40 m apart, three at one address, a pair 60 m apart,
    # and points near the pole and the antimeridian.
    step = 40.0 / 111_195.0
    pts = [(1, 48.0, 11.0), (2, 48.0 + step, 11.0), (3, 48.0 + 2 * step, 11.0),
           (4, 10.0, 10.0), (5, 10.0, 10.0), (6, 10.0, 10.0),
           (7, 20.0, 20.0), (8, 20.0 + 60.0 / 111_195.0, 20.0),
           (9, 89.9999, 0.0), (10, 89.9999, 90.0), (11, 0.0, 179.99999), (12, 0.0, -179.99999)]
    df = spark.createDataFrame(pts, "outlet_id long, latitude double, longitude double")
    got = {r["outlet_id"]: (r["group_id"], r["group_size"]) for r in analytics.colocated_outlet_groups(df).collect()}
    assert got == _brute_force_groups(pts)


def test_colocated_groups_match_brute_force_on_outlets(spark):
    d = data_dir("sf0.1")
    outlets = jobs.stg_outlet(spark, d).select("outlet_id", "latitude", "longitude").collect()
    expected = _brute_force_groups([(r[0], r[1], r[2]) for r in outlets])
    got = {r["outlet_id"]: (r["group_id"], r["group_size"]) for r in jobs.colocated_outlet_groups(spark, d).collect()}
    assert got == expected


def test_approx_distinct_orders_within_bounds(spark):
    d = data_dir("sf0.1")
    exact = duckdb_query(d, ref.with_models("""
        SELECT o.order_date, l.platform_id, count(DISTINCT o.order_id) AS n
        FROM stg_orders o LEFT JOIN stg_listing l ON o.listing_id = l.listing_id GROUP BY 1, 2""",
                                            "stg_orders", "stg_listing"))
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_orders(spark, d).collect()}
    assert len(got) == len(exact)
    for r in exact.itertuples(index=False):
        pid = None if pd.isna(r.platform_id) else int(r.platform_id)
        est = got[(r.order_date.date() if hasattr(r.order_date, "date") else r.order_date, pid)]
        assert abs(est - r.n) <= (0.05 * r.n if r.n >= 100 else 5)


def test_approx_rank_quantiles_within_bounds(spark):
    d = data_dir("sf0.01")
    rows = duckdb_query(d, ref.with_models("""
        SELECT r.rank_date, l.platform_id, list(r."rank" ORDER BY r."rank") AS ranks
        FROM stg_rank r LEFT JOIN stg_listing l ON r.listing_id = l.listing_id GROUP BY 1, 2""",
                                           "stg_rank", "stg_listing"))
    got = {(r[0], r[1]): r for r in jobs.approx_rank_quantiles(spark, d).collect()}
    assert len(got) == len(rows)
    for r in rows.itertuples(index=False):
        pid = None if pd.isna(r.platform_id) else int(r.platform_id)
        g = got[(r.rank_date.date() if hasattr(r.rank_date, "date") else r.rank_date, pid)]
        ranks = list(r.ranks)
        n = len(ranks)
        assert g["snapshots"] == n
        for q, col in [(0.5, "p50_rank"), (0.9, "p90_rank")]:
            lo = ranks.index(g[col]) if g[col] in ranks else None
            assert lo is not None
            hi = n - 1 - ranks[::-1].index(g[col])
            target = q * (n - 1)
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark):
    d = data_dir("sf0.1")
    exact = duckdb_query(d, ref.with_models("SELECT listing_id, count(*) AS n FROM stg_orders GROUP BY 1",
                                            "stg_orders"))
    total = int(exact["n"].sum())
    got = {r[0]: r[1] for r in jobs.heavy_hitter_listings(spark, d).collect()}
    for r in exact.itertuples(index=False):
        share = r.n / total
        if share >= 0.01:
            assert r.listing_id in got
        if share < 0.005:
            assert r.listing_id not in got
        if r.listing_id in got:
            assert abs(got[r.listing_id] - r.n) <= 0.005 * total


def test_heavy_hitters_are_counted_exactly(spark):
    # Made-up skewed rows: item 7 takes a third of them, item 8 a tenth, the rest is spread.
    items = [7] * 3000 + [8] * 1000 + list(range(100, 5100))
    df = spark.createDataFrame([(i,) for i in items], "listing_id long").repartition(4)
    assert {r[0]: r[1] for r in analytics.heavy_hitter_listings(df, share=0.05).collect()} == {7: 3000, 8: 1000}
    assert analytics.heavy_hitter_listings(df.where("false")).count() == 0
