"""Streaming jobs: any order, any batch split, restarts and replays give the batch result."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platewise.plans import duckdb_sql as ref
from platewise.streaming import jobs as streams
from tests.helpers import assert_same_rows, data_dir, duckdb_query

SQL = {
    "streaming_order_counts": ("listing_orders", ref.DAILY_ORDER_COUNTS_SQL),
    "streaming_hourly_weather": ("weather", ref.INT_HOURLY_WEATHER_SQL),
    "streaming_rank_daily": ("rank_snapshots", ref.INT_DAILY_RANK_SQL),
    "streaming_latest_totals": ("orders_daily", ref.STG_ORDERS_DAILY_SQL),
}


def _split(table: str, parts: int, seed: int) -> tuple[str, list[pa.Table]]:
    """The raw table's rows in a random order, cut into ``parts`` files-to-be."""
    t = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
    order = np.random.default_rng(seed).permutation(t.num_rows)
    t = t.take(pa.array(order))
    bounds = np.linspace(0, t.num_rows, parts + 1).astype(int)
    return tempfile.mkdtemp(prefix=f"stream-{table}-"), [t.slice(a, b - a) for a, b in zip(bounds, bounds[1:])]


def _write(folder: str, table: str, chunks: list[pa.Table], start: int) -> None:
    for i, c in enumerate(chunks):
        pq.write_table(c, os.path.join(folder, f"{table}-{start + i:04d}.parquet"))


class Crash(RuntimeError):
    pass


@pytest.mark.parametrize("job", sorted(SQL))
def test_stream_equals_batch_across_restarts_and_replays(spark, job):
    table, sql = SQL[job]
    src, chunks = _split(table, 6, seed=len(job))
    state = tempfile.mkdtemp(prefix="stream-state-")
    run = getattr(streams, job)

    def stream():
        return streams.stream_raw(spark, src, table, f"{table}-*.parquet", max_files_per_trigger=1)

    _write(src, table, chunks[:3], 0)
    run(spark, stream(), state)

    def crash_once(batch_id, seen=[]):
        if batch_id == 4 and not seen:
            seen.append(batch_id)
            raise Crash("stopped after the commit of batch 4")

    _write(src, table, chunks[3:], 3)
    with pytest.raises(Exception):
        run(spark, stream(), state, after_commit=crash_once)
    result = run(spark, stream(), state)
    assert_same_rows(result, duckdb_query(data_dir("odd"), sql))


def test_weather_load_appends_each_answer_once(spark):
    src, chunks = _split("weather_responses", 4, seed=3)
    state = tempfile.mkdtemp(prefix="stream-state-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS stream_weather LOCATION '{state}/db'")

    def stream():
        return streams.stream_raw(spark, src, "weather_responses", "weather_responses-*.parquet",
                                  max_files_per_trigger=1)

    _write(src, "weather_responses", chunks[:2], 0)
    streams.streaming_weather_load(spark, stream(), "stream_weather.weather", state)

    def crash_once(batch_id, seen=[]):
        if batch_id == 2 and not seen:
            seen.append(batch_id)
            raise Crash("stopped after the commit of batch 2")

    _write(src, "weather_responses", chunks[2:], 2)
    with pytest.raises(Exception):
        streams.streaming_weather_load(spark, stream(), "stream_weather.weather", state, after_commit=crash_once)
    result = streams.streaming_weather_load(spark, stream(), "stream_weather.weather", state)
    assert_same_rows(result, duckdb_query(data_dir("odd"), ref.WEATHER_RESPONSE_LOAD_SQL))
