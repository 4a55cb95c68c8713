"""The hourly weather service: requests, stored answers, readings, export and loading.

Requests are rows: one per distinct coordinate over the backfill range. Executors call the
service in Arrow batches through an injectable transport, the answers are stored once, and
the JVM flattens them into readings. Loading writes one partition per load, with dynamic
partition overwrite, so a retried load replaces its own rows instead of adding them twice.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from platewise.functions.temporal import parse_utc_text
from platewise.schemas import WEATHER_BODY_SCHEMA, WEATHER_MEASURES
from platewise.sources.tables import ensure_database, overwriting_partitions, table_exists

# The archive endpoint of the public hourly weather service and the variables requested.
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
HOURLY_VARIABLES = "temperature_2m,relative_humidity_2m,wind_speed_10m"
REQUEST_TIMEOUT_S = 60

RESPONSE_SCHEMA = "status_code long, body string, error string"

Transport = Callable[[pd.DataFrame], pd.DataFrame]


def http_transport(base_url: str = ARCHIVE_URL, timeout: float = REQUEST_TIMEOUT_S) -> Transport:
    """Fetch each request of a batch with an HTTP GET; failures become rows, never errors."""
    def fetch(batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in batch.itertuples(index=False):
            query = urllib.parse.urlencode({
                "latitude": r.latitude, "longitude": r.longitude, "start_date": r.start_date,
                "end_date": r.end_date, "hourly": HOURLY_VARIABLES, "timezone": "UTC"})
            try:
                with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as resp:
                    out.append((int(resp.status), resp.read().decode("utf-8"), None))
            except urllib.error.HTTPError as e:
                out.append((int(e.code), e.read().decode("utf-8", "replace") or None, str(e)))
            except Exception as e:
                out.append((None, None, f"{type(e).__name__}: {e}"))
        return pd.DataFrame(out, columns=["status_code", "body", "error"])
    return fetch


def fetch_responses(requests: DataFrame, transport: Transport, max_parallel_requests: int | None = None) -> DataFrame:
    """Answer each request row (latitude, longitude, start_date, end_date, ...) through the
    transport on the executors. ``max_parallel_requests`` is the number of tasks, which caps the
    request rate against the service; by default every core of the cluster has one."""
    cols = requests.columns

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            answers = transport(b.reset_index(drop=True))
            yield pd.concat([b.reset_index(drop=True), answers.reset_index(drop=True)], axis=1)

    src = requests.repartition(max_parallel_requests or requests.sparkSession.sparkContext.defaultParallelism)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema.fields)
    out = src.mapInPandas(call, f"{schema}, {RESPONSE_SCHEMA}")
    return out.withColumn("fetched_at", F.current_timestamp()).select(*cols, "status_code", "body", "error",
                                                                        "fetched_at")


def _checked(responses: DataFrame) -> DataFrame:
    hourly = F.from_json(F.col("body"), WEATHER_BODY_SCHEMA).getField("hourly")
    # As the output of a generator the parsed text is computed once, not in every condition on it.
    r = responses.select("*", F.inline(F.array(F.struct(hourly.alias("_h")))))
    h = F.col("_h")
    n = F.size(h.getField("time"))
    missing = h.isNull() | h.getField("time").isNull()
    for m in WEATHER_MEASURES:
        missing = missing | h.getField(m).isNull()
    short = F.lit(False)
    for m in WEATHER_MEASURES:
        short = short | (F.size(h.getField(m)) < n)
    reason = (F.when(F.col("status_code").isNull(), "no_answer")
              .when(F.col("status_code") != 200, "http_error")
              .when(F.col("body").isNull(), "no_body")
              .when(missing, "no_hourly")
              .when(short, "short_array"))
    return r.withColumn("reject_reason", reason)


def with_acceptance(responses: DataFrame) -> DataFrame:
    """Add ``accepted``: whether an answer can be turned into readings (see ``flatten_responses``)."""
    return _checked(responses).withColumn("accepted", F.col("reject_reason").isNull()).drop("_h", "reject_reason")


def flatten_responses(responses: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Readings of accepted answers, and the rejected answers with their reason.

    An accepted answer has status 200 and hourly arrays ``time`` and the three measures, none
    shorter than ``time``; it gives one reading per element of ``time`` (surplus measure
    values are ignored, JSON nulls become NULL). Readings whose time cannot be read are
    rejected one by one. Columns named in ``keep`` are carried onto the readings.
    """
    checked = _checked(responses)
    rejected = (checked.where(F.col("reject_reason").isNotNull())
                .select("request_id", "outlet_id", F.col("reject_reason").alias("reason")))
    accepted = checked.where(F.col("reject_reason").isNull())
    others = [c for c in keep if c != "request_id"]
    exploded = accepted.select("request_id", "outlet_id", *others, "_h",
                               F.posexplode(F.col("_h").getField("time")).alias("pos", "time"))
    readings = exploded.select(
        "request_id", "outlet_id", *others,
        F.date_trunc("millisecond", parse_utc_text("time")).alias("timestamp"),
        *[F.get(F.col("_h").getField(m), F.col("pos")).alias(m) for m in WEATHER_MEASURES])
    bad = readings.where(F.col("timestamp").isNull()) \
        .select("request_id", "outlet_id", F.lit("unreadable_reading").alias("reason"))
    good = readings.where(F.col("timestamp").isNotNull()) \
        .select("outlet_id", *keep, "timestamp", *WEATHER_MEASURES)
    return good, rejected.unionByName(bad)


def export_readings(spark: SparkSession, readings: DataFrame, export_root: str, start_date: str,
                    end_date: str) -> str:
    """Write readings as Parquet with millisecond timestamps, at a path named after the range."""
    path = f"{export_root.rstrip('/')}/weather_{start_date}_{end_date}.parquet"
    session = readings.sparkSession
    key = "spark.sql.parquet.outputTimestampType"
    before = session.conf.get(key)
    session.conf.set(key, "TIMESTAMP_MILLIS")
    try:
        readings.write.mode("overwrite").parquet(path)
    finally:
        session.conf.set(key, before)
    return path


def ensure_weather_table(spark: SparkSession, table: str) -> None:
    """The weather table, partitioned by the load that wrote each reading."""
    if not table_exists(spark, table):
        database = table.split(".")[0] if "." in table else None
        if database:
            ensure_database(spark, database)
        spark.sql(f"""CREATE TABLE {table} (outlet_id BIGINT, `timestamp` TIMESTAMP, temperature_2m DOUBLE,
                      relative_humidity_2m DOUBLE, wind_speed_10m DOUBLE, load_id STRING)
                      USING parquet PARTITIONED BY (load_id)""")


def append_readings(spark: SparkSession, readings: DataFrame, table: str, load_id: str) -> int:
    """Append readings to the weather table as load ``load_id``, exactly once.

    Rows with a NULL outlet or time are refused (an error). Nothing is written when there are
    no rows. Repeating the same load replaces its partition instead of adding rows twice.
    """
    ensure_weather_table(spark, table)
    rows = readings.select("outlet_id", "timestamp", *WEATHER_MEASURES)
    stats = rows.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("outlet_id").isNull() | F.col("timestamp").isNull()).alias("bad")).first()
    if stats["bad"]:
        raise ValueError(f"{stats['bad']} readings have no outlet or time")
    if stats["n"] == 0:
        return 0
    # Set on the session of the rows, because a streaming batch runs in a session of its own.
    with overwriting_partitions(rows.sparkSession):
        rows.withColumn("load_id", F.lit(load_id)).write.insertInto(table, overwrite=True)
    return int(stats["n"])


def weather_requests(locations: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """One request per distinct coordinate (outlets sharing a point are asked for once)."""
    return (locations.select("latitude", "longitude").distinct()
            .withColumn("start_date", F.lit(start_date)).withColumn("end_date", F.lit(end_date))
            .withColumn("request_id", F.xxhash64("latitude", "longitude", "start_date", "end_date")))


def readings_for_outlets(point_readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Give every outlet row the readings of its coordinate, one copy per outlet row, as if
    each row had been fetched on its own. Rows without an outlet id cannot be stored (the
    weather table requires it) and receive nothing."""
    return (locations.where(F.col("outlet_id").isNotNull())
            .join(point_readings.drop("outlet_id"), ["latitude", "longitude"])
            .select("outlet_id", "timestamp", *WEATHER_MEASURES))


def body_json(times: list[str], **measures: list) -> str:
    """The JSON text of an answer with the given hourly arrays."""
    return json.dumps({"hourly": {"time": times, **measures}})
