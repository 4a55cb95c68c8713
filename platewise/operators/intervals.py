"""Time-series operators: validity intervals, runs of consecutive days, as-of lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def validity_intervals(versions: DataFrame, key: str, start: str) -> DataFrame:
    """Add ``valid_to`` (the next version's start, NULL for the last) and ``is_current``."""
    w = Window.partitionBy(key).orderBy(start)
    return (versions.withColumn("valid_to", F.lead(start).over(w))
            .withColumn("is_current", F.col("valid_to").isNull()))


def consecutive_day_runs(days: DataFrame, key: str, day: str) -> DataFrame:
    """Maximal runs of consecutive calendar days per key: ``start_date``, ``end_date``, ``days``.

    Classic gaps-and-islands: within a run, day number minus row number is constant.
    """
    w = Window.partitionBy(key).orderBy(day)
    tagged = days.select(key, day).distinct() \
        .withColumn("_run", F.unix_date(F.col(day)) - F.row_number().over(w))
    runs = tagged.groupBy(key, "_run").agg(F.min(day).alias("start_date"), F.max(day).alias("end_date"))
    return runs.select(key, "start_date", "end_date",
                       (F.datediff("end_date", "start_date") + 1).cast("long").alias("days"))


def as_of(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
          values: Sequence[str], matched_time: str) -> DataFrame:
    """For each left row, the values of the latest right row of the same key with
    ``right_time <= left_time`` (NULL when there is none).

    Both sides are unioned and ordered once per key; a running "last non-NULL" carries the
    latest right row forward. No pairs are formed, so the cost is one shuffle and one sort.
    """
    lcols = left.columns
    tagged_left = left.select(*[F.col(c) for c in lcols], F.col(left_time).alias("_t"), F.lit(1).alias("_side"))
    packed = F.struct(F.col(right_time).alias(matched_time), *[F.col(v) for v in values])
    tagged_right = right.select(F.col(key), F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
                                packed.alias("_match"))
    both = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    w = (Window.partitionBy(key).orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn("_match", F.last("_match", ignorenulls=True).over(w))
    out = carried.where(F.col("_side") == 1)
    return out.select(*lcols, F.col("_match").getField(matched_time).alias(matched_time),
                      *[F.col("_match").getField(v).alias(v) for v in values])
