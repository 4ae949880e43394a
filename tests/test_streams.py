"""Streaming jobs reach the batch results, also when files arrive late and the query restarts."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from chartpulse.operators import channels as ch
from chartpulse.operators import ranks
from chartpulse.plans import streams
from chartpulse.schemas import POSITION_CHANGES, VIDEO_TARGETS
from chartpulse.streaming import tables as st
from tests.oracle import rows_spark


def test_position_changes_stream_equals_batch(spark, odd_dir):
    got = streams.position_changes_stream(spark, odd_dir)
    stats = spark.read.parquet(f"{odd_dir}/video_stats.parquet")
    videos = spark.read.parquet(f"{odd_dir}/videos.parquet")
    assert rows_spark(got) == rows_spark(ranks.position_changes(stats, videos))


def test_channel_upsert_equals_latest_unique(spark, odd_dir):
    got = streams.channel_snapshot_upsert(spark, odd_dir)
    log = spark.read.parquet(f"{odd_dir}/channel_statistics_log.parquet")
    assert rows_spark(got) == rows_spark(ch.latest_channel_stats_unique(log))


def _split_source(spark, src_dir, parts, folder):
    """Copy video_stats and videos into ``folder`` with observations in ``parts`` ingest-time slices."""
    stats = spark.read.parquet(f"{src_dir}/video_stats.parquet")
    spark.read.parquet(f"{src_dir}/videos.parquet").write.parquet(f"{folder}/videos.parquet")
    ranked = stats.withColumn("_slice", F.ntile(parts).over(Window.orderBy("ingested_at")))
    return [ranked.where(F.col("_slice") == i + 1).drop("_slice") for i in range(parts)]


def test_rank_stream_resumes_and_revises_late_rows(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    slices = _split_source(spark, sf_small, 3, folder)
    store = tempfile.mkdtemp(prefix="stream-store-")
    target = f"{folder}/video_stats.parquet"
    for i, part in enumerate(slices):
        part.coalesce(1).write.mode("append").parquet(target)
        handler = st.run_rank_stream(spark, folder, store, buckets=8)
        assert os.path.isdir(f"{store}/_checkpoint")
    stats = spark.read.parquet(target)
    videos = spark.read.parquet(f"{folder}/videos.parquet")
    got_changes = st.read_rank_table(handler, handler.changes_path, POSITION_CHANGES)
    got_targets = st.read_rank_table(handler, handler.targets_path, VIDEO_TARGETS)
    assert rows_spark(got_changes) == rows_spark(ranks.position_changes(stats, videos))
    assert rows_spark(got_targets) == rows_spark(ranks.video_targets(ranks.change_history(stats)))
