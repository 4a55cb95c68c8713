"""Session helpers: UTC time zone, adaptive execution and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "platewise",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    On a cluster, pass no master and let the launcher decide; locally, pass ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """All dates in the reports are UTC dates; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stored tables and stream state.

    It is the folder the cluster names in ``spark.checkpoint.dir``. When the setting is
    absent on a local run, a fresh folder is made and registered as the checkpoint folder; on a
    cluster a local folder would lose data, so that is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        # Spark keeps checkpoints in a subfolder of the folder it was given.
        root = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not root and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not root:
        root = tempfile.mkdtemp(prefix="platewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{work_root(spark)}/platewise/{purpose}/{uuid.uuid4().hex}"


def checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable (not local) checkpoints survive the loss of executors; the folder is the one the
    session names, or a fresh one on a local run where none is set.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
