"""Streams over folders of part files, long chains and columns without variation."""

import tempfile

from pyspark.sql import functions as F

from platewise import jobs
from platewise.functions.temporal import parse_iso_date
from platewise.operators.components import connected_components
from platewise.plans.analytics import colocated_outlet_groups, weather_sensitivity
from platewise.streaming.jobs import stream_raw, streaming_rank_daily

from .helpers import data_dir


def test_stream_reads_a_folder_of_part_files(spark):
    folder = tempfile.mkdtemp(prefix="platewise-parts-")
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/orders_daily.parquet")
    raw.repartition(5).write.parquet(f"{folder}/orders_daily.parquet")
    streamed = jobs.streaming_latest_totals(spark, folder)
    assert streamed.count() == jobs.streaming_latest_totals(spark, data_dir("sf0.001")).count() > 0


def test_rank_stream_passes_over_a_batch_without_valid_rows(spark):
    folder = tempfile.mkdtemp(prefix="platewise-ranks-")
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/rank_snapshots.parquet")
    raw.limit(5).withColumn("rank", F.lit(-1).cast("long")).write.parquet(f"{folder}/rank_snapshots.parquet")
    assert streaming_rank_daily(spark, stream_raw(spark, folder, "rank_snapshots")).count() == 0


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(500).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = connected_components(spark.range(502), chain)
    assert labels.groupBy("label").count().orderBy("label").collect() == [(0, 501), (501, 1)]


def test_a_street_and_a_crowded_square_are_two_groups(spark):
    # Made-up outlets: 500 in a street, 40 m apart, and 300 within a few metres elsewhere.
    street = spark.range(500).select(F.col("id").alias("outlet_id"), (F.lit(50.0) + F.col("id") * 0.00036).alias("latitude"), F.lit(8.0).alias("longitude"))
    square = spark.range(1000, 1300).select(F.col("id").alias("outlet_id"), (F.lit(10.0) + F.col("id") * 1e-8).alias("latitude"), F.lit(8.0).alias("longitude"))
    groups = colocated_outlet_groups(street.union(square)).select("group_id", "group_size").distinct()
    assert sorted(map(tuple, groups.collect())) == [(0, 500), (1000, 300)]


def test_constant_humidity_has_no_coefficients(spark):
    report = spark.range(50).select(F.lit(1).cast("long").alias("platform_id"), F.col("id").alias("actual_orders"), F.sqrt("id").alias("avg_temperature"),
                                    (F.col("id") % 7).cast("double").alias("avg_wind_speed"), F.lit(61.7).alias("avg_humidity"))
    assert weather_sensitivity(report).first()["humidity_coef"] is None


def test_a_date_with_a_line_break_is_no_date(spark):
    text = spark.createDataFrame([("2024-01-15\n",), ("2024-01-15",)], "t string")
    assert [r[0] is None for r in text.select(parse_iso_date("t")).collect()] == [True, False]
