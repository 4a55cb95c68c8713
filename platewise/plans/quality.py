"""The declared data checks on raw tables, staged models and the report.

Rules are plain Python values; each check is a small Spark aggregation, and the whole suite
is one union of them, so a run is one job with one result row per check.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from platewise.functions.temporal import (is_strict_date_text, is_strict_timestamp_text, parse_utc_text)
from platewise.functions.text import strip_ws
from platewise.operators import checks
from platewise.plans.models import Models
from platewise.plans.staging import ACCEPTED_STATUSES
from platewise.session import checkpoint

# Raw columns that must never be NULL, per table.
RAW_REQUIRED = [
    ("listing", ["id"]), ("listing_orders", ["order_id", "listing_id"]), ("orders_daily", ["date", "listing_id"]),
    ("org", ["id"]), ("outlet", ["id", "org_id"]), ("platform", ["id"]), ("rank_snapshots", ["listing_id", "date"]),
    ("ratings_agg", ["date", "listing_id"]), ("weather", ["outlet_id", "timestamp"]),
]

# Staged and report columns that must never be NULL.
MODEL_REQUIRED = [
    ("stg_listing", ["listing_id", "outlet_id", "platform_id"]), ("stg_orders", ["order_id", "listing_id"]),
    ("stg_orders_daily", ["order_date", "listing_id"]),
    ("stg_outlet", ["outlet_id", "org_id", "latitude", "longitude"]), ("stg_ratings_agg", ["average_rating"]),
    ("stg_org", ["org_id"]), ("stg_platform", ["platform_id"]),
    ("int_daily_orders", ["order_date", "listing_id"]), ("int_daily_ratings", ["rating_date", "listing_id"]),
    ("int_daily_rank", ["rank_date", "listing_id"]), ("int_daily_weather", ["weather_date", "outlet_id"]),
    ("daily_reporting", ["report_date", "listing_id", "outlet_id", "platform_id"]),
]

# Columns whose values must be unique: (relation, column, staged?).
UNIQUE_COLUMNS = [
    ("listing", "id", False), ("listing_orders", "order_id", False), ("org", "id", False), ("outlet", "id", False),
    ("platform", "id", False), ("stg_listing", "listing_id", True), ("stg_orders", "order_id", True),
    ("stg_outlet", "outlet_id", True), ("stg_org", "org_id", True), ("stg_platform", "platform_id", True),
]

# Foreign keys: (child model, column, parent model, parent column).
RELATIONSHIPS = [
    ("stg_listing", "outlet_id", "stg_outlet", "outlet_id"),
    ("stg_listing", "platform_id", "stg_platform", "platform_id"),
    ("stg_orders", "listing_id", "stg_listing", "listing_id"),
    ("stg_orders_daily", "listing_id", "stg_listing", "listing_id"),
    ("stg_outlet", "org_id", "stg_org", "org_id"),
]

# Inclusive ranges: (relation, column, low, high).
RANGES = [
    ("stg_orders_daily", "daily_orders", 0, None), ("stg_outlet", "latitude", -90, 90),
    ("stg_outlet", "longitude", -180, 180), ("stg_ratings_agg", "average_rating", 0, 5),
    ("daily_reporting", "completion_rate", 0, 1), ("daily_reporting", "cumulative_average_rating", 0, 5),
]

# Grains that must be unique: (relation, date column, id column).
GRAINS = [
    ("int_daily_orders", "order_date", "listing_id"), ("int_daily_ratings", "rating_date", "listing_id"),
    ("int_daily_rank", "rank_date", "listing_id"), ("int_daily_weather", "weather_date", "outlet_id"),
    ("daily_reporting", "report_date", "listing_id"),
]

# Temporal text columns and the format each must have: "date", "timestamp" or "placed_at".
RAW_FORMATS = [
    ("org", "timestamp", "date"), ("orders_daily", "date", "date"), ("rank_snapshots", "date", "date"),
    ("ratings_agg", "date", "date"), ("outlet", "timestamp", "timestamp"), ("listing", "timestamp", "timestamp"),
    ("orders_daily", "timestamp", "timestamp"), ("rank_snapshots", "timestamp", "timestamp"),
    ("listing_orders", "placed_at", "placed_at"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _relation(m: Models, name: str, report: DataFrame | None = None) -> DataFrame:
    if name == "daily_reporting":
        if report is None:
            raise ValueError("the report is needed for this check")
        return report
    if hasattr(m, name):
        return getattr(m, name)
    return m.raw[name]


def raw_not_null_violations(m: Models) -> DataFrame:
    """NULL counts of every required raw column, 0 included."""
    return _union([checks.null_counts(m.raw[t], t, cols) for t, cols in RAW_REQUIRED])


def duplicate_keys(m: Models) -> DataFrame:
    """Values of declared unique columns found on more than one row."""
    return _union([checks.duplicate_values(_relation(m, rel), rel, col) for rel, col, _ in UNIQUE_COLUMNS])


def orphan_keys(m: Models) -> DataFrame:
    """Foreign-key values of staged models with no parent row."""
    return _union([checks.orphan_values(getattr(m, child), child, col, getattr(m, parent), pcol)
                   for child, col, parent, pcol in RELATIONSHIPS])


def order_status_violations(m: Models) -> DataFrame:
    """Staged statuses outside the accepted set."""
    return checks.unaccepted_values(m.stg_orders, "status", ACCEPTED_STATUSES)


def range_violations(m: Models, report: DataFrame) -> DataFrame:
    """Counts of values outside declared ranges."""
    ranges: dict[str, list] = {}
    for rel, *column_range in RANGES:
        ranges.setdefault(rel, []).append(column_range)
    return _union([checks.out_of_range_counts(_relation(m, rel, report), rel, own) for rel, own in ranges.items()])


def duplicate_grain(m: Models, report: DataFrame) -> DataFrame:
    """Grain pairs found more than once in the daily models and the report."""
    return _union([checks.duplicate_combinations(_relation(m, rel, report), rel, dc, ic) for rel, dc, ic in GRAINS])


def future_dated_rows(m: Models, today: dt.date | None = None) -> DataFrame:
    """Daily model rows dated after ``today`` (default: the current UTC date)."""
    t = F.lit(today) if today is not None else F.current_date()
    return _union([checks.dated_after(m.int_daily_orders, "orders", "order_date", t),
                   checks.dated_after(m.int_daily_ratings, "ratings", "rating_date", t),
                   checks.dated_after(m.int_daily_rank, "ranks", "rank_date", t),
                   checks.dated_after(m.int_daily_weather, "weather", "weather_date", t)])


def _format_ok(kind: str, c):
    if kind == "date":
        return is_strict_date_text(c)
    if kind == "timestamp":
        return is_strict_timestamp_text(c)
    return parse_utc_text(c).isNotNull()


def raw_format_violations(m: Models) -> DataFrame:
    """Per temporal text column: non-NULL values checked and those not in their format."""
    frames = []
    for table in dict.fromkeys(t for t, _, _ in RAW_FORMATS):
        cols = [(c, k) for t, c, k in RAW_FORMATS if t == table]
        df = m.raw[table]
        agg = df.agg(*[e for c, k in cols for e in (
            F.count(F.col(c)).alias(f"{c}__checked"),
            F.count_if(F.col(c).isNotNull() & ~F.coalesce(_format_ok(k, F.col(c)), F.lit(False))).alias(f"{c}__failures"))])
        frames.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"{c}__checked").alias("checked"), F.col(f"{c}__failures").alias("failures"))
            for c, _ in cols])).alias("r")).select("r.*"))
    return _union(frames)


def order_key_checks(m: Models) -> DataFrame:
    """All checks of raw and staged orders, from one count of rows per order and listing.

    Returns ``check``, ``relation``, ``columns`` and ``failures`` like ``quality_suite``. The orders are
    read once; missing keys, repeated ids, orphans and unaccepted statuses all follow from the counts.
    """
    order, listing, rows = F.col("order_id"), F.col("listing_id"), F.col("rows")
    status = F.lower(strip_ws("status"))
    counts = checkpoint(m.raw["listing_orders"].groupBy(order, listing).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(status.isNotNull() & ~status.isin(ACCEPTED_STATUSES)).alias("unaccepted")))
    staged = order.isNotNull() & listing.isNotNull()

    def rows_where(condition, counted=rows):
        return F.coalesce(F.sum(F.when(condition, counted)), F.lit(0))

    by_row = counts.agg(rows_where(order.isNull()).alias("a"), rows_where(listing.isNull()).alias("b"),
                        rows_where(staged & order.isNull()).alias("c"), rows_where(staged & listing.isNull()).alias("d"),
                        rows_where(staged, F.col("unaccepted")).alias("e"))
    by_order = (counts.where(order.isNotNull()).groupBy(order).agg(F.sum("rows").alias("raw"), rows_where(staged).alias("staged"))
                .agg(F.count_if(F.col("raw") > 1).alias("a"), F.count_if(F.col("staged") > 1).alias("b")))
    orphans = (counts.where(staged).groupBy(listing).agg(F.sum("rows").alias("rows"))
               .join(m.stg_listing.select("listing_id"), "listing_id", "left_anti").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("a")))
    return _union([
        found.select(F.explode(F.array(*(
            F.struct(F.lit(check).alias("check"), F.lit(relation).alias("relation"), F.lit(columns).alias("columns"),
                     F.col(name).cast("long").alias("failures")) for name, (check, relation, columns) in zip("abcde", labels)))).alias("r")).select("r.*")
        for found, labels in [
            (by_row, [("not_null", "listing_orders", "order_id"), ("not_null", "listing_orders", "listing_id"),
                      ("not_null", "stg_orders", "order_id"), ("not_null", "stg_orders", "listing_id"),
                      ("accepted_values", "stg_orders", "status")]),
            (by_order, [("unique", "listing_orders", "order_id"), ("unique", "stg_orders", "order_id")]),
            (orphans, [("relationship", "stg_orders", "listing_id -> stg_listing.listing_id")])]])


def quality_suite(m: Models, report: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Every declared check as one result row: check kind, relation, columns, failures, passed.

    ``failures`` counts failing rows for row checks and failing values for key checks. All row
    checks of one relation (required columns, ranges, accepted values) are counted in a single
    aggregation over it; key checks are one grouping each. Those of the orders, by far the largest
    relation, share one count per key.
    """
    rows: list[DataFrame] = [order_key_checks(m)]
    orders = {"listing_orders", "stg_orders"}

    def shaped(df: DataFrame, kind: str, relation: str, columns: str) -> DataFrame:
        return df.select(F.lit(kind).alias("check"), F.lit(relation).alias("relation"),
                         F.lit(columns).alias("columns"), F.col("failures").cast("long").alias("failures"))

    # Row rules per relation: (check kind, columns label, failing condition).
    rules: dict[str, list] = {}
    for t, cols in RAW_REQUIRED + MODEL_REQUIRED:
        rules.setdefault(t, []).extend(("not_null", c, F.col(c).isNull()) for c in cols)
    for rel, col, lo, hi in RANGES:
        rules.setdefault(rel, []).append(("accepted_range", col, checks.is_outside(col, lo, hi)))
    for rel, rel_rules in rules.items():
        if rel in orders:
            continue
        df = m.raw[rel] if rel in dict(RAW_REQUIRED) else _relation(m, rel, report)
        agg = df.agg(*[F.count_if(cond).alias(f"_r{i}") for i, (_, _, cond) in enumerate(rel_rules)])
        rows.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(kind).alias("check"), F.lit(rel).alias("relation"), F.lit(label).alias("columns"),
                     F.col(f"_r{i}").cast("long").alias("failures"))
            for i, (kind, label, _) in enumerate(rel_rules)])).alias("r")).select("r.*"))
    for rel, col, _ in (u for u in UNIQUE_COLUMNS if u[0] not in orders):
        d = checks.duplicate_values(_relation(m, rel), rel, col).agg(F.count(F.lit(1)).alias("failures"))
        rows.append(shaped(d, "unique", rel, col))
    for child, col, parent, pcol in (r for r in RELATIONSHIPS if r[0] not in orders):
        o = checks.orphan_values(getattr(m, child), child, col, getattr(m, parent), pcol) \
            .agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("failures"))
        rows.append(shaped(o, "relationship", child, f"{col} -> {parent}.{pcol}"))
    for rel, dc, ic in GRAINS:
        g = checks.duplicate_combinations(_relation(m, rel, report), rel, dc, ic).agg(F.count(F.lit(1)).alias("failures"))
        rows.append(shaped(g, "unique_combination", rel, f"{dc}, {ic}"))
    rows.append(shaped(future_dated_rows(m, today).agg(F.count(F.lit(1)).alias("failures")),
                       "no_future_dates", "daily models", "date"))
    from platewise.plans.summaries import invalid_outlet_coordinates
    rows.append(shaped(invalid_outlet_coordinates(report).agg(F.count(F.lit(1)).alias("failures")),
                       "valid_coordinates", "daily_reporting", "outlet_latitude, outlet_longitude"))
    return _union(rows).withColumn("passed", F.col("failures") == 0)
