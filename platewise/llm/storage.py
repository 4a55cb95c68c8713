"""Intermediate tables in the cluster's shared folder, read again from there."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewise.session import new_work_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` as Parquet under the shared checkpoint folder and read them back.

    Later steps then read the table instead of repeating the work behind it, also after an
    executor has been lost.
    """
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
