"""Stored tables: raw namespaces, commit markers and versioned tables.

Everything goes through Spark readers and writers, so the same code works on a local disk and
on the shared storage of a cluster. A write becomes visible only when Spark commits its job;
markers and version pointers are written after the data, so a job stopped halfway leaves the
previous state readable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from platewise.session import checkpoint


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace if it is absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def replace_table(df: DataFrame, database: str, name: str) -> None:
    """Replace a stored table as a whole.

    The rows go to a new folder of the database, and the table is pointed to it once they are
    complete. A run that fails leaves the table as it was; earlier folders are kept.
    """
    spark = df.sparkSession
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    path = f"{root}/{name}_{uuid.uuid4().hex}"
    df.write.parquet(path)
    if table_exists(spark, f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{database}.{name}")
    else:
        spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{path}'")


@contextmanager
def overwriting_partitions(session: SparkSession) -> Iterator[None]:
    """Within the block, an overwrite replaces only the partitions it has rows for."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = session.conf.get(key)
    session.conf.set(key, "dynamic")
    try:
        yield
    finally:
        session.conf.set(key, before)


def write_marker(spark: SparkSession, path: str, **payload) -> None:
    """Record that a step finished; the marker is readable only once fully written."""
    row = {k: (v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else v) for k, v in payload.items()}
    row.setdefault("written_at", dt.datetime.now(dt.timezone.utc).isoformat())
    spark.createDataFrame([row]).coalesce(1).write.mode("overwrite").json(path)


def read_markers(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.json(path)
    except AnalysisException:
        return None


def has_marker(spark: SparkSession, path: str) -> bool:
    m = read_markers(spark, path)
    return m is not None and len(m.take(1)) == 1


class VersionedTable:
    """A Parquet table replaced atomically: each commit writes a new version folder and then
    a pointer; readers see the last version whose pointer exists."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_version(self, before: int | None = None) -> int | None:
        """The last committed version (optionally the last one below ``before``)."""
        m = read_markers(self.spark, f"{self.root}/_commits/*")
        if m is None or "version" not in m.columns:
            return None
        if before is not None:
            m = m.where(F.col("version") < before)
        row = m.agg(F.max("version")).first()
        return None if row[0] is None else int(row[0])

    def read(self, before: int | None = None) -> DataFrame | None:
        v = self.current_version(before)
        return None if v is None else self.spark.read.parquet(f"{self.root}/v={v}")

    def commit(self, df: DataFrame, version: int, **payload) -> None:
        """Write ``df`` as ``version`` and make it current. Repeating a commit of the same
        version rewrites the same folder, so a retried run does not duplicate data."""
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        write_marker(self.spark, f"{self.root}/_commits/{version:08d}", version=version, **payload)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_partitions(updates: DataFrame, path: str, keys: list[str], partition_col: str) -> None:
    """Replace the rows of ``keys`` found in ``updates`` in a Parquet table partitioned by
    ``partition_col``, reading and rewriting only the partitions the updates touch.

    The updates must carry complete rows (not increments): applying the same updates twice
    gives the same table, so a replayed batch is harmless. NULL keys match NULL keys.
    """
    session = updates.sparkSession
    staged = checkpoint(updates)
    touched = [r[0] for r in staged.select(partition_col).distinct().collect()]  # calendar days
    if not touched:
        return
    current = read_partitioned(session, path)
    if current is None:
        merged = staged
    else:
        old = current.where(F.col(partition_col).isin(touched)).select(*staged.columns)
        upd_keys = staged.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
            cond = c if cond is None else cond & c
        merged = old.join(upd_keys, cond, "left_anti").unionByName(staged)
    merged = checkpoint(merged)
    with overwriting_partitions(session):
        merged.write.mode("overwrite").partitionBy(partition_col).parquet(path)
