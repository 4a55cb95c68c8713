"""Stable assignment of documents to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from platewise.llm.storage import stored


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key. A key jumps ahead through ever larger shard numbers, at random
    places that depend on the key alone, and stays at the last one below ``shards``; one more
    shard therefore only takes keys, about one in ``shards + 1``, and moves none between others."""
    key = keys.astype(np.uint64)
    shard, ahead = np.full(len(key), -1, dtype=np.int64), np.zeros(len(key), dtype=np.int64)
    going = np.arange(len(key))
    while len(going):
        shard[going] = ahead[going]
        key[going] = key[going] * np.uint64(2862933555777941757) + np.uint64(1)
        leap = float(1 << 31) / ((key[going] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead[going] = ((shard[going] + 1) * leap).astype(np.int64)
        going = going[ahead[going] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column of shard numbers from 0 for a column of 64-bit keys."""
    @F.pandas_udf("int")
    def assign(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return assign(key)


def assign_shards(documents: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text",
                  block_rows: int = 4096) -> DataFrame:
    """Place every row in a shard that its id and the number of shards decide.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``law`` (always
    ``key``), ``shard``, ``slot`` (place in the shard, without gaps from 0) and ``grown_shard`` (the
    shard if there were one more).

    Slots are numbered in blocks: each shard's rows are hashed into blocks of about
    ``block_rows``, numbered there, and moved up by the sizes of the blocks before, so that no task
    sorts a whole shard. Null texts count as empty. Rows without an id share a key, as do rows that
    repeat one; each still has a slot of its own.
    """
    key = F.xxhash64(id_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(documents.select(
        F.col(id_col), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(key, shards).alias("shard"), shard_of(key, shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("_row")), "shard-rows")
    blocks = max(1, -(-rows.count() // (shards * block_rows)))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("_row"), F.lit(blocks)))
    sizes = rows.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.withColumn("_before", F.sum("_n").over(Window.partitionBy("shard").orderBy("_block")) - F.col("_n"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_row"))
    return (rows.withColumn("_place", place).join(before, ["shard", "_block"])
            .select(id_col, "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("_before") + F.col("_place") - 1).alias("slot"), "grown_shard"))


def write_shards(documents: DataFrame, path: str, shards: int = 40, id_col: str = "doc_id") -> None:
    """Write the documents as Parquet, one folder ``shard=N`` for each shard."""
    documents.withColumn("shard", shard_of(F.xxhash64(id_col), shards)).write.partitionBy("shard").parquet(path)
