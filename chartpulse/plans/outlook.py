"""Jobs that look ahead from what was known at a time, and compare videos with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.operators import entries, ranks, requests, summaries
from chartpulse.operators.drift import feature_drift
from chartpulse.operators.neighbours import nearest_neighbours
from chartpulse.plans.media import WS
from chartpulse.plans.modelling import stored_modelling_table
from chartpulse.plans.ranks import TARGETS_CTE
from chartpulse.session import ensure_utc
from chartpulse.sources.sinks import store
from chartpulse.sources.tables import read_table, read_tables


def chart_entry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each video when it entered the chart, and whether it reached the top 10; written as a table."""
    ensure_utc(spark)
    stats, videos, log = read_tables(spark, data_dir, "video_stats", "videos", "channel_statistics_log")
    return store(entries.chart_entry_features(stats, videos, log), "chart_entry_features")


CHART_ENTRY_FEATURES_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY updated_at, ingested_at, current_position NULLS LAST, view_count,
                               like_count NULLS LAST, comment_count NULLS LAST) AS k
  FROM video_stats WHERE updated_at IS NOT NULL),
entry AS (
  SELECT v.video_id, v.title, v.channel_id, v.category_id, o.updated_at AS entry_at, o.current_position AS entry_position,
         o.view_count AS entry_view_count, o.like_count AS entry_like_count, o.comment_count AS entry_comment_count,
         (epoch_us(o.updated_at) - epoch_us(v.published_at)) / 3600000000.0 AS hours_since_publish
  FROM videos v JOIN ordered o ON o.video_id = v.video_id AND o.k = 1),
snapshot AS (
  SELECT e.video_id, c.view_count, c.subscriber_count, c.video_count,
         row_number() OVER (PARTITION BY e.video_id ORDER BY c.timestamp DESC, c.subscriber_count DESC NULLS LAST, c.view_count DESC,
                            c.video_count DESC) AS k
  FROM entry e JOIN channel_statistics_log c ON c.channel_id = e.channel_id AND c.timestamp <= e.entry_at),
top AS (SELECT video_id, min(updated_at) AS at FROM video_stats WHERE current_position <= 10 GROUP BY 1)
SELECT e.*, s.view_count AS channel_total_view_count, s.subscriber_count AS channel_subscriber_count, s.video_count AS channel_total_video_count,
       (SELECT count(*) FROM entry o WHERE o.channel_id = e.channel_id AND o.entry_at < e.entry_at) AS channel_prior_videos,
       (SELECT count(*) FROM entry o JOIN top t ON t.video_id = o.video_id
        WHERE o.channel_id = e.channel_id AND o.video_id <> e.video_id AND t.at < e.entry_at) AS channel_prior_top10,
       CASE WHEN e.video_id IN (SELECT video_id FROM top) THEN 1 ELSE 0 END AS did_it_reach_the_top10
FROM entry e LEFT JOIN snapshot s ON s.video_id = e.video_id AND s.k = 1
"""


def similar_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten videos with the most similar thumbnails for each video, and whether those reached the top 10."""
    ensure_utc(spark)
    vectors, stats = read_tables(spark, data_dir, "thumbnail_embeddings", "video_stats")
    near = nearest_neighbours(vectors, "video_id", "image_emb", dims=768)
    reached = ranks.video_targets(ranks.change_history(stats)).select(
        F.col("video_id").alias("neighbour_id"), F.col("did_it_reach_the_top10").alias("neighbour_reached_top10"))
    return near.join(reached, "neighbour_id", "left").select(
        F.col("id").alias("video_id"), F.col("rank").cast("int").alias("neighbour_rank"), "neighbour_id", "distance", "neighbour_reached_top10")


def title_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which title words go with reaching the top 10, over all videos that moved."""
    ensure_utc(spark)
    stats, videos = read_tables(spark, data_dir, "video_stats", "videos")
    return summaries.title_word_impact(ranks.video_targets(ranks.change_history(stats)), videos)


TITLE_WORD_IMPACT_SQL = "WITH" + TARGETS_CTE + f""",
titled AS (SELECT t.video_id, did_it_reach_the_top10 AS top,
                  regexp_replace(regexp_replace(lower(coalesce(title, '')), '(?:http|www)[^{WS}]+', '', 'g'), '\\p{{M}}+', '', 'g') AS s
           FROM video_targets t JOIN videos v ON v.video_id = t.video_id),
words AS (SELECT DISTINCT video_id, top, unnest(regexp_split_to_array(s, '[^\\p{{L}}\\p{{Nd}}]+')) AS word FROM titled)
SELECT word, count(*) AS video_count, CAST(sum(top) AS BIGINT) AS top10_count, sum(top) / count(*) AS top10_share,
       sum(top) / count(*) / nullif((SELECT avg(top) FROM titled), 0) AS lift
FROM words WHERE word <> '' GROUP BY word
"""

REQUEST_COUNTS = {"channel_subscriber_count": "subscriber_count", "channel_total_view_count": "channel_view_count",
                  "channel_total_video_count": "channel_video_count"}


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the channel counts of valid scoring requests lie from those of the training table."""
    ensure_utc(spark)
    asked = requests.validate_requests(read_table(spark, data_dir, "score_requests")).where("is_valid")
    return feature_drift(stored_modelling_table(spark, data_dir), asked, REQUEST_COUNTS)
