"""Keeping the stored report current by rewriting only the days that new input touches."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from platewise.plans import report
from platewise.plans.models import Models
from platewise.plans.staging import valid_rank_rows, valid_total_rows
from platewise.session import checkpoint
from platewise.sources.tables import VersionedTable

#: A prime below 2**31, so sums of residues stay exact in a long.
_MODULUS = 2_147_483_647


class DailyReport:
    """A report stored by day. Each run writes the days it changes into a folder of its own; a small
    table says which run each day is read from, and replacing that table commits the run."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.days = VersionedTable(spark, f"{self.path}/days")

    def read(self) -> DataFrame:
        """The rows of all days, each from the run that last wrote it."""
        days = self.days.read()
        folders = [] if days is None else [r["run"] for r in days.select("run").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = (self.spark.read.schema(StructType(self.schema.fields).add("run", "long")).option("basePath", f"{self.path}/rows")
                .parquet(*(f"{self.path}/rows/run={run}" for run in folders)))
        # One row per calendar day, so other days' folders are skipped before they are read.
        return rows.join(F.broadcast(days), ["run", "report_date"], "left_semi").select(*self.schema.names)

    def replace_days(self, rows: DataFrame, days: list[dt.date], run: int) -> None:
        """Replace these days by ``rows``, which holds all their rows; days without rows vanish."""
        folder = f"{self.path}/rows/run={run}"
        rows.hint("rebalance", "report_date").write.mode("overwrite").partitionBy("report_date").parquet(folder)
        written = rows.select("report_date").distinct().withColumn("run", F.lit(run).cast("long"))
        before = self.days.read()
        if before is not None:
            written = written.unionByName(before.where(~F.col("report_date").isin(days)))
        self.days.commit(checkpoint(written), run)


def day_fingerprints(m: Models) -> DataFrame:
    """Per source and day the number of rows and an order-free sum of their hashes.

    Ratings are taken after their daily changes are computed, because a rating that arrives late
    also changes the listing's next observed day. All others are read as they come, without a sort.
    """
    sources = {"orders": (m.stg_orders, "order_date"), "totals": (valid_total_rows(m.raw["orders_daily"]), "order_date"),
               "ranks": (valid_rank_rows(m.raw["rank_snapshots"]), "rank_date"), "ratings": (m.int_daily_ratings, "rating_date"),
               "weather": (m.stg_weather, "weather_date")}
    return reduce(DataFrame.unionByName, (
        rows.groupBy(F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.pmod(F.xxhash64(*rows.columns), F.lit(_MODULUS))).alias("hashes"))
        .select(F.lit(source).alias("source"), "day", "rows", "hashes") for source, (rows, day) in sources.items()))


def _part(m: Models, days: list[dt.date] | None = None, listings: DataFrame | None = None) -> Models:
    """The models over only some days or listings, so that nothing else is grouped or joined."""
    part = Models(m.raw)
    facts = {"stg_orders": "order_date", "stg_orders_daily": "order_date", "stg_rank": "rank_date", "int_daily_ratings": "rating_date",
             "stg_weather": "weather_date"}
    for name, day in facts.items():
        rows = getattr(m, name)
        if days is not None:
            rows = rows.where(F.col(day).isin(days))
        if listings is not None and name != "stg_weather":
            rows = rows.join(listings, "listing_id", "left_semi")
        part.__dict__[name] = rows
    if listings is not None:
        part.__dict__["stg_listing"] = m.stg_listing.join(listings, "listing_id", "left_semi")
    return part


def daily_reporting_upsert(spark: SparkSession, m: Models, state_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Bring the stored report up to date with the input and return it as stored.

    A day is touched if the fingerprint of any of its sources differs from that of the last run; all
    its rows are recomputed. So are, on other days, the rows of listings whose own, outlet, group or
    platform attributes changed; the rest of such a day is copied with its load time. Only these
    days are written. The run counts once its last write, of a small table, is complete; until then
    readers see the report as it was, and a repeated run starts over. A run without changes writes nothing.
    """
    root = state_dir.rstrip("/")
    prints = checkpoint(day_fingerprints(m))
    directory = checkpoint(report.listing_directory(m))
    # One row per calendar day reaches the driver here and below.
    active = sorted(r["day"] for r in prints.where("source <> 'weather'").select("day").distinct().collect())
    if loaded_at is None and active:
        loaded_at = dt.datetime.combine(active[-1] + dt.timedelta(days=1), dt.time())
    schema = report.build_daily_reporting(m, loaded_at, materialize=False, spine=spark.createDataFrame([], "report_date date")).schema
    stored = DailyReport(spark, f"{root}/report", schema)
    last = stored.days.current_version()
    run = (last or 0) + 1

    if last is None:
        touched, changed, moved = active, None, []
    else:
        old = spark.read.parquet(f"{root}/inputs/run={last}/fingerprints")
        touched = sorted(r["day"] for r in prints.exceptAll(old).unionByName(old.exceptAll(prints)).select("day").distinct().collect())
        old = spark.read.parquet(f"{root}/inputs/run={last}/directory")
        differing = checkpoint(directory.exceptAll(old).unionByName(old.exceptAll(directory)))
        since = differing.agg(F.min(F.to_date("created_at"))).first()[0]
        changed = differing.select("listing_id").distinct()
        moved = [] if since is None else [d for d in active if d >= since and d not in set(touched)]
        if not touched and not differing.take(1):
            return stored.read()

    rows = report.build_daily_reporting(_part(m, touched) if last else m, loaded_at)
    if moved:
        spine = spark.createDataFrame([(d,) for d in moved], "report_date date")
        rows = rows.unionByName(report.build_daily_reporting(_part(m, moved, changed), loaded_at, spine=spine))
        rows = rows.unionByName(stored.read().where(F.col("report_date").isin(moved)).join(changed, "listing_id", "left_anti").select(*rows.columns))
    rows = checkpoint(rows)
    prints.write.mode("overwrite").parquet(f"{root}/inputs/run={run}/fingerprints")
    directory.write.mode("overwrite").parquet(f"{root}/inputs/run={run}/directory")
    stored.replace_days(rows, [*touched, *moved], run)
    return stored.read()
