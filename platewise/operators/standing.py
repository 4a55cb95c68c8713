"""Standing within large groups, from counts per distinct value and running sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from platewise.session import checkpoint


def shares_beaten(values: DataFrame, group: str, value: str) -> DataFrame:
    """For each distinct ``value`` of each ``group``, the share of the group's other rows below it.

    Returns ``group``, ``value`` and ``standing``, which is NULL where a group has one row. Both
    columns must be free of NULLs; a struct may hold some. Equal values don't beat each other.

    Rows are first counted per distinct value. These counts are dealt out by range, so that each
    task sums up a stretch of one or more groups, and a stretch starts from the total of those
    before it. No task needs to sort a whole group.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("rows"))
    # Stored, because the borders of the ranges are drawn from a sample.
    dealt = checkpoint(counts.repartitionByRange(group, value).withColumn("stretch", F.spark_partition_id()))
    totals = dealt.groupBy(group, "stretch").agg(F.sum("rows").alias("rows"))
    before = Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, "stretch", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("below"),
                           F.sum("rows").over(Window.partitionBy(group)).alias("all"))
    within = Window.partitionBy(group, "stretch").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("below") + F.coalesce(F.sum("rows").over(within), F.lit(0))
    return (dealt.join(totals, [group, "stretch"])
            .select(group, value, F.when(F.col("all") > 1, lower / (F.col("all") - 1)).alias("standing")))
