"""A stored ledger of weather requests, so that only those without an answer are asked again."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from platewise.sources.tables import has_marker, read_markers, write_marker
from platewise.sources.weather_service import Transport, fetch_responses, with_acceptance

#: How often a run asks for an answer: once, and twice more.
TRIES = 3


class FetchLedger:
    """Every attempt at every request, with what came of it, under a folder of the shared storage.

    A round of attempts counts once its marker is written. A run that stops goes on, under the same
    ``run_id``, with the first round that doesn't count yet.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def attempts(self, run_id: str | None = None) -> DataFrame | None:
        """All attempts, or those of one run: the request's columns, ``attempt`` (from 1), the answer and ``accepted``."""
        rounds = read_markers(self.spark, f"{self.path}/_rounds/*/*")
        if rounds is None:
            return None
        if run_id is not None:
            rounds = rounds.where(F.col("run_id") == run_id)
        folders = [r["folder"] for r in rounds.select("folder").collect()]  # a few for each run
        return self.spark.read.parquet(*(f"{self.path}/{folder}" for folder in folders)) if folders else None

    def outcomes(self) -> DataFrame | None:
        """Per request its ``attempts``, whether one was ``answered`` and the ``last_status``."""
        made = self.attempts()
        return None if made is None else made.groupBy("request_id").agg(
            F.count(F.lit(1)).alias("attempts"), F.max("accepted").alias("answered"),
            F.max_by("status_code", "attempt").alias("last_status"))

    def fetch(self, requests: DataFrame, transport: Transport, run_id: str, tries: int = TRIES, pause_s: float = 0,
              max_parallel_requests: int | None = None) -> None:
        """Ask for every request that has no accepted answer yet, up to ``tries`` times, ``pause_s`` apart.

        ``requests`` has a unique ``request_id``. The transport also gets ``attempt``, the number of
        the attempt over all runs. One request's failure doesn't stop the others.
        """
        for number in range(1, tries + 1):
            folder = f"attempts/{run_id}/{number}"
            marker = f"{self.path}/_rounds/{run_id}/{number}"
            if has_marker(self.spark, marker):
                continue
            before = self.outcomes()
            if before is None:
                pending = requests.withColumn("attempt", F.lit(1).cast("long"))
            else:
                known = before.select("request_id", "attempts", "answered")
                pending = (requests.join(known, "request_id", "left").where(~F.coalesce("answered", F.lit(False)))
                           .withColumn("attempt", F.coalesce("attempts", F.lit(0)) + 1).drop("attempts", "answered"))
                if pending.isEmpty():
                    return
            if number > 1 and pause_s:
                time.sleep(pause_s)
            answers = fetch_responses(pending, transport, max_parallel_requests)
            with_acceptance(answers).write.mode("overwrite").parquet(f"{self.path}/{folder}")
            write_marker(self.spark, marker, run_id=run_id, folder=folder)
