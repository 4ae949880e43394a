"""Rows that are easy to lose: NULL labels, NULL vectors, a single row, and a video too busy for one task."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from chartpulse.operators.ranks import change_history, with_time_buckets
from chartpulse.sources.thumbnails import http_fetch


def test_busy_video_spreads_over_tasks(spark):
    obs = spark.range(4000).select(F.when(F.col("id") % 4 == 0, F.concat(F.lit("v"), "id")).otherwise("busy").alias("video_id"),
                                   F.timestamp_seconds(F.col("id") * 7200).alias("updated_at"), F.lit(None).cast("timestamp").alias("ingested_at"))
    cut = with_time_buckets(obs, target_rows=200).repartition(8, "video_id", "_bucket").where("video_id = 'busy'")
    assert cut.select("_bucket").distinct().count() >= 10
    assert cut.select(F.spark_partition_id().alias("p")).distinct().count() > 3
    # The window's own plan deals rows by video and slice, not by video alone.
    assert "BroadcastHashJoin" in cut._jdf.queryExecution().executedPlan().toString()


def test_only_web_addresses_are_fetched():
    with pytest.raises(ValueError):
        http_fetch("file:///etc/hostname", 1)


def test_rows_without_rank_count_once_only_if_repeated_whole(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("v", None, None, 1, at), ("v", None, None, 1, at), ("v", None, None, None, at)]
    stats = spark.createDataFrame(rows, "video_id string, current_position int, updated_at timestamp, view_count long, ingested_at timestamp")
    assert change_history(stats).count() == 1  # two different rows, each a run of its own


def test_rows_without_time_are_spread_by_ingest_time(spark):
    rows = [("busy", None, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)) for h in range(1000)]
    cut = with_time_buckets(spark.createDataFrame(rows, "video_id string, updated_at timestamp, ingested_at timestamp"), target_rows=100)
    assert max(r["count"] for r in cut.groupBy("_bucket").count().collect()) <= 101
