"""Left joins of many rows with a small table, by keys of which a few hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Tasks over which the rows of one key are dealt.
PARTS = 32


def look_up(rows: DataFrame, table: DataFrame, key: str, deal_by: str, condition: Column | None = None) -> DataFrame:
    """``rows`` with the columns of ``table`` that match by ``key`` and, where given, ``condition``.

    A busy key would send all its rows to one task. So the rows are dealt by ``deal_by``, a column
    with many values, and each part meets a copy of the table. Rows without a match keep NULLs.
    """
    copies = table.withColumnRenamed(key, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(deal_by), F.lit(PARTS)).cast("int"))
    matches = (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_copy"))
    return dealt.join(copies, matches if condition is None else matches & condition, "left").drop("_part", "_copy", "_key")
