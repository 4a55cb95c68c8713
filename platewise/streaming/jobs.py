"""Streaming jobs over raw tables that grow by appended files.

Each job reads new files as micro-batches, keeps its state in Spark's checkpointed state
store and merges every batch into a stored Parquet table partitioned by date, inside
``foreachBatch``. A batch carries complete rows for the keys it changed (the state store holds
the running values), and only the date partitions it touches are read and rewritten; applying
a batch twice gives the same table, so a batch replayed after a failure is harmless and results
are exactly once across restarts. No watermark is set, because late rows must still count;
state therefore holds every key seen, as the batch models do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from platewise.plans import daily, staging
from platewise.schemas import RAW_DDL, WEATHER_MEASURES
from platewise.session import new_work_dir, use_utc
from platewise.sources.tables import read_partitioned, upsert_partitions
from platewise.sources.weather_service import append_readings, flatten_responses

BatchHook = Callable[[int], None]

#: Keeps the state of every key on local disk, with its changes in the shared checkpoint, instead of on the heap.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_raw(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a stream of its Parquet files, oldest first.

    The table is ``<folder>/<table>.parquet``, one file or a folder of part files; with
    ``file_glob`` it is the files in ``folder`` that match."""
    use_utc(spark)
    r = spark.readStream.schema(RAW_DDL[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        return r.option("pathGlobFilter", file_glob).parquet(folder)
    # As a pattern the path may name a file; Spark takes a plain one for a folder.
    return r.parquet(f"{folder.rstrip('/')}/{table}.parque[t]")


def _run(stream: DataFrame, state_dir: str, output_mode: str, handle: Callable[[DataFrame, int], None],
         on_disk: bool = False) -> None:
    """Run a stream until no new data is left. With ``on_disk`` its state may outgrow the executors' memory."""
    conf, key = stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(key)
    if on_disk:
        conf.set(key, DISK_STATE)
    try:
        # The stream copies the session's settings when it starts.
        q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(handle).trigger(availableNow=True).start())
    finally:
        conf.set(key, before)
    q.awaitTermination()


def _hooked(body: Callable[[DataFrame, int], None], after_commit: BatchHook | None):
    def handle(df: DataFrame, batch_id: int) -> None:
        body(df, batch_id)
        if after_commit:
            after_commit(batch_id)
    return handle


def streaming_order_counts(spark: SparkSession, source: DataFrame, state_dir: str | None = None,
                           after_commit: BatchHook | None = None) -> DataFrame:
    """Daily counted orders per listing, kept current as order events arrive.

    Every event is turned into up to three facts (the order exists; it was completed; it was
    cancelled); the stream's deduplication state lets each fact through once per listing-day,
    and its aggregation state keeps the counts, so each batch stores the full counts of the
    listing-days it changed. The deduplication state grows with the orders, so it is kept on disk.
    """
    state = state_dir or new_work_dir(spark, "streaming_order_counts")
    s = staging.stg_orders(source)
    kinds = F.array_compact(F.array(F.lit("order"), F.when(F.col("status") == "completed", F.lit("completed")),
                                    F.when(F.col("status") == "cancelled", F.lit("cancelled"))))
    facts = (s.select("order_date", "listing_id", "order_id", F.explode(kinds).alias("kind"))
             .dropDuplicates(["order_date", "listing_id", "order_id", "kind"]))
    counts = (facts.groupBy("order_date", "listing_id")
              .agg(F.count_if(F.col("kind") == "order").alias("actual_orders"),
                   F.count_if(F.col("kind") == "completed").alias("completed_orders"),
                   F.count_if(F.col("kind") == "cancelled").alias("cancelled_orders")))
    table = f"{state}/table"
    _run(counts, state, "update", _hooked(
        lambda b, i: upsert_partitions(b, table, ["order_date", "listing_id"], "order_date"), after_commit), on_disk=True)
    return _current(spark, table, "order_date date, listing_id long, actual_orders long, completed_orders long, "
                                  "cancelled_orders long")


def _current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored table with its columns in the declared order (empty before any batch)."""
    df = read_partitioned(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*[f.split()[0] for f in schema.split(", ")])


def streaming_hourly_weather(spark: SparkSession, source: DataFrame, state_dir: str | None = None,
                             after_commit: BatchHook | None = None) -> DataFrame:
    """Hourly weather per outlet, kept current as readings are appended (late ones included)."""
    state = state_dir or new_work_dir(spark, "streaming_hourly_weather")
    table = f"{state}/table"
    hourly = daily.int_hourly_weather(staging.stg_weather(source))
    keys = ["weather_date", "weather_hour", "outlet_id"]
    _run(hourly, state, "update", _hooked(lambda b, i: upsert_partitions(b, table, keys, "weather_date"),
                                          after_commit))
    return _current(spark, table, "weather_date date, weather_hour long, outlet_id long, avg_wind_speed double, "
                                  "avg_temperature double, avg_humidity double, reading_count long")


def streaming_rank_daily(spark: SparkSession, source: DataFrame, state_dir: str | None = None,
                         after_commit: BatchHook | None = None) -> DataFrame:
    """Daily rank statistics per listing, kept current as snapshots arrive.

    The stream keeps the best snapshot per listing, day and snapshot time (a better one
    arriving later replaces it); each batch stores the changed snapshots and recomputes the
    days they belong to.
    """
    state = state_dir or new_work_dir(spark, "streaming_rank_daily")
    snapshots = f"{state}/snapshots"
    days = f"{state}/table"
    rows = (source.where(F.col("listing_id").isNotNull() & F.col("date").isNotNull() & (F.col("rank") >= 0))
            .select("listing_id", staging.parse_iso_date("date").alias("rank_date"),
                    staging.parse_utc_text("timestamp").alias("snapshot_at"), "is_online", "rank")
            .where(F.col("rank_date").isNotNull()))
    flag_order = F.when(F.col("is_online"), 0).when(~F.col("is_online"), 1).otherwise(2)
    best = (rows.groupBy("listing_id", "rank_date", "snapshot_at")
            .agg(F.min(F.struct(F.col("rank").alias("rank"), flag_order.alias("f"),
                                F.col("is_online").alias("is_online"))).alias("b"))
            .select("listing_id", "rank_date", "snapshot_at", F.col("b.is_online").alias("is_online"),
                    F.col("b.rank").alias("rank")))
    keys = ["listing_id", "rank_date", "snapshot_at"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch is used twice; it is staged once (rewritten if the batch is replayed).
        staged_path = f"{state}/batches/{batch_id:08d}"
        batch.write.mode("overwrite").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        upsert_partitions(staged, snapshots, keys, "rank_date")
        touched = staged.select("listing_id", "rank_date").distinct()
        days_touched = [r[0] for r in touched.select("rank_date").distinct().collect()]  # calendar days
        if not days_touched:
            return
        stored = spark.read.parquet(snapshots).where(F.col("rank_date").isin(days_touched))
        recomputed = daily.int_daily_rank(stored.join(touched, ["listing_id", "rank_date"], "left_semi"))
        upsert_partitions(recomputed, days, ["rank_date", "listing_id"], "rank_date")

    _run(best, state, "update", _hooked(merge, after_commit))
    return _current(spark, days, "rank_date date, listing_id long, avg_daily_rank double, min_daily_rank long, "
                                 "max_daily_rank long, rank_snapshot_count long, online_snapshot_count long, "
                                 "offline_snapshot_count long, was_online_any_time boolean")


def streaming_latest_totals(spark: SparkSession, source: DataFrame, state_dir: str | None = None,
                            after_commit: BatchHook | None = None) -> DataFrame:
    """The latest reported total per listing-day, merged into a stored table as restatements
    arrive; an older restatement arriving late never wins."""
    state = state_dir or new_work_dir(spark, "streaming_latest_totals")
    table = f"{state}/table"
    rows = (source.where(F.col("date").isNotNull() & F.col("listing_id").isNotNull())
            .select(staging.parse_iso_date("date").alias("order_date"), "listing_id",
                    F.col("orders").alias("daily_orders"), staging.parse_utc_text("timestamp").alias("snapshot_at"))
            .where(F.col("order_date").isNotNull()))
    choice = F.struct(F.col("snapshot_at").isNotNull().alias("has_ts"), F.col("snapshot_at").alias("ts"),
                      F.col("daily_orders").isNotNull().alias("has_orders"), F.col("daily_orders").alias("orders"))
    latest = (rows.groupBy("order_date", "listing_id").agg(F.max(choice).alias("c"))
              .select("order_date", "listing_id", F.col("c.orders").alias("daily_orders"),
                      F.col("c.ts").alias("snapshot_at")))
    _run(latest, state, "update", _hooked(
        lambda b, i: upsert_partitions(b, table, ["order_date", "listing_id"], "order_date"), after_commit))
    return _current(spark, table, "order_date date, listing_id long, daily_orders long, snapshot_at timestamp")


def streaming_weather_load(spark: SparkSession, source: DataFrame, weather_table: str,
                           state_dir: str | None = None, after_commit: BatchHook | None = None) -> DataFrame:
    """Flatten weather answers as they arrive and append their readings exactly once.

    Each batch writes its readings as its own load of the weather table (replaced, not added
    to, when the batch is replayed) and its rejected answers to a quarantine folder.
    """
    state = state_dir or new_work_dir(spark, "streaming_weather_load")

    def load(batch: DataFrame, batch_id: int) -> None:
        readings, rejected = flatten_responses(batch)
        rejected.write.mode("overwrite").parquet(f"{state}/rejected/batch={batch_id}")
        append_readings(spark, readings, weather_table, f"stream-{batch_id:08d}")

    _run(source, state, "append", _hooked(load, after_commit))
    if not spark.catalog.tableExists(weather_table):
        return spark.createDataFrame([], "outlet_id long, timestamp timestamp, " + ", ".join(f"{m} double" for m in WEATHER_MEASURES))
    return spark.table(weather_table).where(F.col("load_id").startswith("stream-")) \
        .select("outlet_id", "timestamp", *WEATHER_MEASURES)
