"""Analyses of the report: weather sensitivity, anomalies, rank correlation, co-located
outlets, approximate dashboards and heavy hitters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from platewise.operators.components import connected_components, pairs_within
from platewise.session import checkpoint

WEATHER_FEATURES = ["avg_temperature", "avg_wind_speed", "avg_humidity"]
COEF_NAMES = ["temperature_coef", "wind_coef", "humidity_coef"]


def _solve_ols(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least squares from centred sufficient statistics (one row per platform)."""
    out = []
    for _, r in pdf.iterrows():
        n = int(r["n"])
        res = {"platform_id": r["platform_id"], "n_rows": n, "intercept": None,
               **{c: None for c in COEF_NAMES}}
        if n >= 4:
            mean_x = np.array([r[f"m_{a}"] for a in range(3)], dtype=float)
            mean_y = r["m_y"]
            sxx = np.array([[r[f"c_{a}{b}" if a <= b else f"c_{b}{a}"] for b in range(3)] for a in range(3)], dtype=float)
            sxy = np.array([r[f"c_{a}y"] for a in range(3)], dtype=float)
            scale = np.sqrt(np.clip(np.diag(sxx), 0, None))
            if np.all(scale > 0):
                corr = sxx / np.outer(scale, scale)
                if np.linalg.matrix_rank(corr, tol=1e-10) == 3:
                    beta = np.linalg.solve(sxx, sxy)
                    res["intercept"] = float(mean_y - mean_x @ beta)
                    for c, b in zip(COEF_NAMES, beta):
                        res[c] = float(b)
        out.append(res)
    return pd.DataFrame(out, columns=["platform_id", "n_rows", "intercept", *COEF_NAMES])


def weather_sensitivity(report: DataFrame) -> DataFrame:
    """Per platform, OLS of daily counted orders on temperature, wind and humidity.

    Means and covariances are aggregated by Spark (partially, before the shuffle) around running
    means, so a constant column has a variance of exactly zero; only one row
    of statistics per platform reaches Python, where a 3x3 system is solved.
    """
    rows = report.where(F.col("avg_temperature").isNotNull() & F.col("avg_wind_speed").isNotNull()
                        & F.col("avg_humidity").isNotNull())
    x = [F.col(c).cast("double") for c in WEATHER_FEATURES]
    y = F.col("actual_orders").cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("m_y")]
    aggs += [F.avg(x[a]).alias(f"m_{a}") for a in range(3)]
    aggs += [(F.var_pop(x[a]) if a == b else F.covar_pop(x[a], x[b])).alias(f"c_{a}{b}") for a in range(3) for b in range(a, 3)]
    aggs += [F.covar_pop(x[a], y).alias(f"c_{a}y") for a in range(3)]
    stats = rows.groupBy("platform_id").agg(*aggs)
    schema = ("platform_id long, n_rows long, intercept double, temperature_coef double, wind_coef double, "
              "humidity_coef double")
    return stats.groupBy("platform_id").applyInPandas(_solve_ols, schema)


def order_anomalies(report: DataFrame) -> DataFrame:
    """Listing-days whose counted orders are 3+ standard deviations from the prior 28 days."""
    w = Window.partitionBy("listing_id").orderBy(F.unix_date("report_date")).rangeBetween(-28, -1)
    a = F.col("actual_orders").cast("double")
    r = report.select("listing_id", "report_date", "actual_orders",
                      F.count(F.lit(1)).over(w).alias("baseline_rows"), F.avg(a).over(w).alias("baseline_mean"),
                      F.stddev_pop(a).over(w).alias("baseline_std"))
    r = r.withColumn("z_score", (F.col("actual_orders") - F.col("baseline_mean")) / F.col("baseline_std"))
    return r.where((F.col("baseline_rows") >= 14) & (F.col("baseline_std") > 0) & (F.abs("z_score") >= 3))


def rank_orders_correlation(report: DataFrame, min_days: int = 10) -> DataFrame:
    """Pearson correlation of daily rank and counted orders per listing, NULL where either never changes."""
    rank, orders = F.col("avg_daily_rank"), F.col("actual_orders").cast("double")
    # Not ``corr``: in ANSI mode it fails as a whole when one listing's values never change.
    agg = (report.where(rank.isNotNull()).groupBy("listing_id")
           .agg(F.count(F.lit(1)).alias("n_days"),
                ((F.min(rank) < F.max(rank)) & (F.min(orders) < F.max(orders))).alias("_varied"),
                F.covar_pop(rank, orders).alias("_cov"), F.stddev_pop(rank).alias("_sr"), F.stddev_pop(orders).alias("_so")))
    return agg.where(F.col("n_days") >= min_days).select(
        "listing_id", "n_days", F.when(F.col("_varied"), F.col("_cov") / (F.col("_sr") * F.col("_so"))).alias("correlation"))


def colocated_outlet_groups(stg_outlet: DataFrame, max_m: float = 50.0) -> DataFrame:
    """Outlets chained together by being within ``max_m`` metres of each other.

    Outlets at exactly the same point are first collapsed onto one point (the smallest id), so
    a crowded address costs one vertex, not all pairs; distinct points are linked through the
    cube index of ``pairs_within`` and grouped by connected components.
    """
    outlets = stg_outlet.select("outlet_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    points = outlets.groupBy("lat", "lon").agg(F.min("outlet_id").alias("id"))
    members = outlets.join(points, ["lat", "lon"]).select("outlet_id", F.col("id").alias("point"))
    edges = pairs_within(points, max_m)
    labels = connected_components(points.select("id"), edges)
    grouped = members.join(labels.withColumnRenamed("id", "point"), "point")
    sizes = grouped.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "label").select("outlet_id", F.col("label").alias("group_id"), "group_size")


def approx_distinct_orders(stg_orders: DataFrame, stg_listing: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct orders per day and platform.

    Orders are summarised into one HLL sketch per listing-day first, so only sketches (not
    order rows) meet the listing table; the sketches are then merged per platform.
    """
    per_listing = (stg_orders.groupBy("order_date", "listing_id")
                   .agg(F.hll_sketch_agg("order_id", lg_k).alias("sk")))
    j = per_listing.join(stg_listing.select("listing_id", "platform_id"), "listing_id", "left")
    return (j.groupBy("order_date", "platform_id").agg(F.hll_union_agg("sk").alias("sk"))
            .select("order_date", "platform_id", F.hll_sketch_estimate("sk").alias("approx_orders")))


def approx_rank_quantiles(stg_rank: DataFrame, stg_listing: DataFrame, k: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of rank per day and platform (KLL sketches,
    one per listing-day, merged per platform)."""
    per_listing = (stg_rank.groupBy("rank_date", "listing_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("rank", k).alias("sk")))
    j = per_listing.join(stg_listing.select("listing_id", "platform_id"), "listing_id", "left")
    merged = j.groupBy("rank_date", "platform_id").agg(F.sum("n").alias("snapshots"),
                                                        F.kll_merge_agg_bigint("sk", k).alias("sk"))
    return merged.select("rank_date", "platform_id", "snapshots",
                         F.kll_sketch_get_quantile_bigint("sk", F.lit(0.5)).alias("p50_rank"),
                         F.kll_sketch_get_quantile_bigint("sk", F.lit(0.9)).alias("p90_rank"))


def heavy_hitter_listings(stg_orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Listings with at least ``share`` of all order rows, in one pass over the orders.

    Each task sends one partial count per listing it has seen, so the counts are exact and cheap;
    they are kept, as both the total and the result are taken from them.
    """
    counts = checkpoint(stg_orders.groupBy("listing_id").agg(F.count(F.lit(1)).alias("est_rows")))
    total = counts.agg(F.coalesce(F.sum("est_rows"), F.lit(0))).first()[0]
    return counts.where(F.col("est_rows") >= F.lit(share * total))
