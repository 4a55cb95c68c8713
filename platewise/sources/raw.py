"""Access to the raw tables, from a folder of Parquet files or from the catalog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewise.schemas import RAW_DDL
from platewise.session import use_utc


class RawTables:
    """Lazily opened raw tables by name.

    ``RawTables.from_folder(spark, path)`` reads ``<path>/<name>.parquet``;
    ``RawTables.from_catalog(spark, "raw")`` reads ``raw.<name>``. Tables can be replaced with
    ``with_table``, which is how a job feeds newly loaded rows into the same models.
    """

    def __init__(self, spark: SparkSession, opener: Callable[[str], DataFrame],
                 sql_name: Callable[[str], str] | None = None):
        self.spark = use_utc(spark)
        self._opener = opener
        self._sql_name = sql_name
        self._replaced: set[str] = set()
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawTables":
        """Read ``<folder>/<name>.parquet`` with the declared schema of each raw table."""
        folder = folder.rstrip("/")

        def open_table(name: str) -> DataFrame:
            reader = spark.read.schema(RAW_DDL[name]) if name in RAW_DDL else spark.read
            return reader.parquet(f"{folder}/{name}.parquet")

        return cls(spark, open_table, lambda name: f"parquet.`{folder}/{name}.parquet`")

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "RawTables":
        return cls(spark, lambda name: spark.table(f"{database}.{name}"), lambda name: f"{database}.{name}")

    def sql_name(self, name: str) -> str:
        """How SQL text refers to the table; one given as a DataFrame has no such name."""
        if self._sql_name is None or name in self._replaced:
            raise ValueError(f"{name} is a DataFrame, which SQL text cannot name")
        return self._sql_name(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._opener(name)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "RawTables":
        """A copy in which ``name`` reads ``df``."""
        other = RawTables(self.spark, self._opener, self._sql_name)
        other._cache = dict(self._cache)
        other._replaced = self._replaced | {name}
        other._cache[name] = df
        return other
