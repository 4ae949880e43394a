"""Declared schemas of the input tables and of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

VIDEO_STATS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("current_position", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

VIDEOS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("thumbnail_maxres", T.StringType()),
])

CHANNELS = T.StructType([
    T.StructField("channel_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("country", T.StringType()),
])

CHANNEL_STATISTICS_LOG = T.StructType([
    T.StructField("channel_id", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("subscriber_count", T.LongType()),
    T.StructField("video_count", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

THUMBNAILS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

THUMBNAIL_EMBEDDINGS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("image_emb", T.ArrayType(T.FloatType())),
])

TITLE_EMBEDDINGS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("title_emb", T.ArrayType(T.FloatType())),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("image", T.BinaryType()),
    T.StructField("subscriber_count", T.LongType()),
    T.StructField("channel_view_count", T.LongType()),
    T.StructField("channel_video_count", T.LongType()),
])

INPUT_SCHEMAS = {
    "video_stats": VIDEO_STATS,
    "videos": VIDEOS,
    "channels": CHANNELS,
    "channel_statistics_log": CHANNEL_STATISTICS_LOG,
    "thumbnails": THUMBNAILS,
    "thumbnail_embeddings": THUMBNAIL_EMBEDDINGS,
    "title_embeddings": TITLE_EMBEDDINGS,
    "score_requests": SCORE_REQUESTS,
}

# Columns a job cannot run without, per input table.
REQUIRED_COLUMNS = {
    "video_stats": ("video_id", "current_position", "updated_at", "ingested_at"),
    "videos": ("video_id", "title"),
    "channels": ("channel_id",),
    "channel_statistics_log": ("channel_id", "view_count", "subscriber_count", "video_count", "timestamp"),
    "thumbnails": ("file_name", "content"),
    "thumbnail_embeddings": ("video_id", "image_emb"),
    "title_embeddings": ("video_id", "title_emb"),
    "score_requests": ("request_id", "title", "filename", "image", "subscriber_count",
                       "channel_view_count", "channel_video_count"),
}

POSITION_CHANGES = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("change_timestamp", T.TimestampType()),
    T.StructField("new_position", T.IntegerType()),
    T.StructField("previous_position", T.IntegerType()),
    T.StructField("previous_timestamp", T.TimestampType()),
    T.StructField("hours_since_last_change", T.DoubleType()),
])

VIDEO_TARGETS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("start_position", T.IntegerType()),
    T.StructField("end_position", T.IntegerType()),
    T.StructField("peak_position", T.IntegerType()),
    T.StructField("trend_duration", T.LongType()),
    T.StructField("time_to_peak", T.LongType()),
    T.StructField("did_it_reach_the_top10", T.IntegerType()),
])

CHANNEL_LATEST = T.StructType([
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_total_view_count", T.LongType()),
    T.StructField("channel_subscriber_count", T.LongType()),
    T.StructField("channel_total_video_count", T.LongType()),
    T.StructField("channel_stats_timestamp", T.TimestampType()),
])

# Channel counter columns in modelling order.
CHANNEL_COUNTS = ("channel_subscriber_count", "channel_total_view_count", "channel_total_video_count")

TOP_ALERTS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("alerted_at", T.TimestampType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("current_position", T.IntegerType()),
])
