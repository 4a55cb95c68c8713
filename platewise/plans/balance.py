"""What became of every raw row: staged, superseded by another version, or rejected and why."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from platewise.functions.temporal import parse_iso_date, parse_utc_text
from platewise.sources.raw import RawTables

MISSING_KEY, INVALID_VALUE = "missing_key", "invalid_value"


@dataclass(frozen=True)
class StagingRule:
    """What a staging model demands of a raw row."""

    #: Values that must be there, and readable where they are dates.
    required: list[Column]
    #: Whether the other values are acceptable; NULL counts as no.
    valid: Column
    #: The model keeps one row for each combination of these, or all rows.
    one_per: list[Column] | None


def staging_rules() -> dict[str, StagingRule]:
    """The rules of the nine staging models by raw table."""
    every, day, listing = F.lit(True), parse_iso_date("date"), F.col("listing_id")
    place = F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    rating = (F.col("cnt_ratings") >= 0) & F.col("avg_rating").between(0.0, 5.0)
    return {
        "org": StagingRule([F.col("id")], every, [F.col("id")]),
        "platform": StagingRule([F.col("id")], every, None),
        "outlet": StagingRule([F.col("id")], place, [F.col("id")]),
        "listing": StagingRule([F.col("id")], every, [F.col("id")]),
        "listing_orders": StagingRule([F.col("order_id"), listing], every, None),
        "orders_daily": StagingRule([day, listing], every, [day, listing]),
        "rank_snapshots": StagingRule([day, listing], F.col("rank") >= 0, [listing, day, parse_utc_text("timestamp")]),
        "ratings_agg": StagingRule([day, listing], rating, [day, listing]),
        "weather": StagingRule([F.col("outlet_id"), F.col("timestamp")], every, None),
    }


def _reason(rule: StagingRule) -> Column:
    missing = reduce(lambda a, b: a | b, [c.isNull() for c in rule.required])
    return F.when(missing, MISSING_KEY).when(~F.coalesce(rule.valid, F.lit(False)), INVALID_VALUE)


def rejected_rows(raw: RawTables, table: str) -> DataFrame:
    """The raw rows that staging refuses, unchanged, with ``table_name`` and ``reason``."""
    return (raw[table].withColumn("reason", _reason(staging_rules()[table])).where("reason IS NOT NULL")
            .withColumn("table_name", F.lit(table)))


def staging_row_balance(raw: RawTables, rejects_path: str) -> DataFrame:
    """Per raw table how many of its rows are rejected, superseded and staged; these add up to all rows.

    Rejected rows are stored under ``rejects_path``, one folder per table, for repair. A version of
    an entity or a repeated row counts as superseded when the model keeps another row for its key.
    The versions of a key are counted, not ordered, so nothing is sorted and each task sends one
    row per key.
    """
    balances = []
    for table, rule in staging_rules().items():
        rejected_rows(raw, table).write.mode("overwrite").parquet(f"{rejects_path.rstrip('/')}/{table}")
        reason = _reason(rule)
        keys = [F.when(reason.isNull(), c).alias(f"key_{i}") for i, c in enumerate(rule.one_per or [])]
        groups = raw[table].groupBy(reason.alias("reason"), *keys).agg(F.count(F.lit(1)).alias("rows"))
        accepted = F.when(F.col("reason").isNull(), F.col("rows"))
        total = {"raw_rows": F.sum("rows"), MISSING_KEY: F.sum(F.when(F.col("reason") == MISSING_KEY, F.col("rows"))),
                 INVALID_VALUE: F.sum(F.when(F.col("reason") == INVALID_VALUE, F.col("rows"))), "accepted": F.sum(accepted),
                 "staged_rows": F.count(accepted) if rule.one_per else F.sum(accepted)}
        counted = groups.agg(*(F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in total.items()))
        balances.append(counted.select(F.lit(table).alias("table_name"), "raw_rows", MISSING_KEY, INVALID_VALUE,
                                       (F.col("accepted") - F.col("staged_rows")).alias("superseded"), "staged_rows"))
    return reduce(DataFrame.unionByName, balances)
