"""Channel jobs over ``channels`` and ``channel_statistics_log``, and chart-success summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartpulse.operators import channels as ch
from chartpulse.operators import ranks, summaries
from chartpulse.plans.ranks import TARGETS_CTE
from chartpulse.session import ensure_utc
from chartpulse.sources.sinks import store
from chartpulse.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def latest_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's snapshots at its latest time, ties kept."""
    (log,) = _read(spark, data_dir, "channel_statistics_log")
    return ch.latest_channel_stats(log)


def latest_channel_stats_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """One latest snapshot per channel, for joins that must not multiply videos."""
    (log,) = _read(spark, data_dir, "channel_statistics_log")
    return ch.latest_channel_stats_unique(log)


def channel_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's creation text and its age in whole days on 2025-03-01."""
    (channels,) = _read(spark, data_dir, "channels")
    return ch.channel_ages(channels)


def channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel feature table (latest snapshots with ties kept), written as a table."""
    channels, log = _read(spark, data_dir, "channels", "channel_statistics_log")
    return store(ch.channel_features(channels, ch.latest_channel_stats(log)), "channel_features")


def channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each channel's counters between consecutive snapshots, in total and per day."""
    (log,) = _read(spark, data_dir, "channel_statistics_log")
    return ch.channel_growth(log)


def channel_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: charted videos, top-10 videos, best peak and latest subscribers."""
    stats, videos, log = _read(spark, data_dir, "video_stats", "videos", "channel_statistics_log")
    targets = ranks.video_targets(ranks.change_history(stats))
    return summaries.channel_trend_summary(targets, videos, ch.latest_channel_stats_unique(log))


def category_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: charted videos, top-10 count and share, mean peak and changes."""
    stats, videos = _read(spark, data_dir, "video_stats", "videos")
    targets = ranks.video_targets(ranks.change_history(stats))
    return summaries.category_trend_summary(targets, videos)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

LATEST_CTE = """
timed AS (
  SELECT DISTINCT channel_id, view_count, subscriber_count, video_count, "timestamp"
  FROM channel_statistics_log WHERE "timestamp" IS NOT NULL AND channel_id IS NOT NULL
),
latest_all AS (
  SELECT t.* FROM timed t
  JOIN (SELECT channel_id, max("timestamp") AS m FROM timed GROUP BY channel_id) x
    ON x.channel_id = t.channel_id AND t."timestamp" = x.m
),
latest_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY subscriber_count DESC NULLS LAST,
                                 view_count DESC, video_count DESC) AS k
    FROM latest_all) WHERE k = 1
)"""

AGE_CTE = """
aged AS (
  SELECT channel_id, title, published_at, country,
         CASE WHEN regexp_full_match(published_at,
                   '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
                THEN TRY_CAST(published_at AS TIMESTAMPTZ)
              WHEN regexp_full_match(published_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                THEN TRY_CAST(published_at || '+00:00' AS TIMESTAMPTZ) END AS created
  FROM channels
),
ages AS (
  SELECT *, CASE WHEN created <= TIMESTAMPTZ '2025-03-01 00:00:00+00:00'
                 THEN CAST(floor((epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00:00') - epoch_us(created))
                                 / 86400000000) AS BIGINT) END AS channel_age_days
  FROM aged
)"""


def _features_sql(latest: str) -> str:
    return f"""
SELECT a.channel_id, a.title AS channel_main_title, a.published_at AS channel_published_at,
       a.country AS channel_country, l.view_count AS channel_total_view_count,
       l.subscriber_count AS channel_subscriber_count, l.video_count AS channel_total_video_count,
       l."timestamp" AS channel_stats_timestamp, a.channel_age_days,
       CASE WHEN l.subscriber_count <> 0 THEN CAST(l.view_count AS DOUBLE) / l.subscriber_count END
         AS channel_views_per_subscriber,
       CASE WHEN l.subscriber_count <> 0 THEN CAST(l.video_count AS DOUBLE) / l.subscriber_count END
         AS channel_videos_per_subscriber
FROM ages a LEFT JOIN {latest} l ON l.channel_id = a.channel_id"""


LATEST_COLUMNS_SQL = """
SELECT channel_id, view_count AS channel_total_view_count, subscriber_count AS channel_subscriber_count,
       video_count AS channel_total_video_count, "timestamp" AS channel_stats_timestamp
"""

LATEST_CHANNEL_STATS_SQL = "WITH" + LATEST_CTE + LATEST_COLUMNS_SQL + "FROM latest_all\n"
LATEST_CHANNEL_STATS_UNIQUE_SQL = "WITH" + LATEST_CTE + LATEST_COLUMNS_SQL + "FROM latest_one\n"
CHANNEL_AGE_DAYS_SQL = "WITH" + AGE_CTE + "\nSELECT channel_id, published_at, channel_age_days FROM ages\n"
CHANNEL_FEATURES_SQL = "WITH" + LATEST_CTE + "," + AGE_CTE + _features_sql("latest_all") + "\n"

# Channel features from one latest snapshot per channel (used by the merge).
CHANNEL_FEATURES_UNIQUE_CTE = LATEST_CTE + "," + AGE_CTE + """,
channel_features AS (""" + _features_sql("latest_one") + "\n)"

CHANNEL_TREND_SUMMARY_SQL = "WITH" + TARGETS_CTE + "," + LATEST_CTE + """
SELECT v.channel_id, CAST(count(*) AS BIGINT) AS charted_videos,
       CAST(count(*) FILTER (WHERE t.did_it_reach_the_top10 = 1) AS BIGINT) AS top10_videos,
       CAST(min(t.peak_position) AS INTEGER) AS best_peak,
       any_value(l.subscriber_count) AS channel_subscriber_count
FROM video_targets t JOIN videos v ON v.video_id = t.video_id
LEFT JOIN latest_one l ON l.channel_id = v.channel_id
GROUP BY v.channel_id
"""

CATEGORY_TREND_SUMMARY_SQL = "WITH" + TARGETS_CTE + """
SELECT v.category_id, CAST(count(*) AS BIGINT) AS charted_videos,
       CAST(count(*) FILTER (WHERE t.did_it_reach_the_top10 = 1) AS BIGINT) AS top10_videos,
       count(*) FILTER (WHERE t.did_it_reach_the_top10 = 1) / count(*) AS top10_share,
       avg(t.peak_position) AS avg_peak, avg(t.trend_duration) AS avg_trend_duration
FROM video_targets t JOIN videos v ON v.video_id = t.video_id
GROUP BY v.category_id
"""

CHANNEL_GROWTH_SQL = """
WITH timed AS (
  SELECT DISTINCT channel_id, view_count, subscriber_count, video_count, "timestamp"
  FROM channel_statistics_log WHERE "timestamp" IS NOT NULL AND channel_id IS NOT NULL
),
paired AS (
  SELECT *,
         lag("timestamp") OVER w AS previous_timestamp, lag(subscriber_count) OVER w AS ps,
         lag(view_count) OVER w AS pv, lag(video_count) OVER w AS pn
  FROM timed
  WINDOW w AS (PARTITION BY channel_id ORDER BY "timestamp", subscriber_count ASC NULLS FIRST,
               view_count, video_count)
)
SELECT channel_id, "timestamp" AS snapshot_timestamp, previous_timestamp,
       subscriber_count - ps AS subscriber_change, view_count - pv AS view_change, video_count - pn AS video_change,
       CASE WHEN epoch_us("timestamp") - epoch_us(previous_timestamp) > 0
            THEN (subscriber_count - ps) / ((epoch_us("timestamp") - epoch_us(previous_timestamp)) / 86400000000.0) END
         AS subscribers_per_day,
       CASE WHEN epoch_us("timestamp") - epoch_us(previous_timestamp) > 0
            THEN (view_count - pv) / ((epoch_us("timestamp") - epoch_us(previous_timestamp)) / 86400000000.0) END
         AS views_per_day,
       CASE WHEN epoch_us("timestamp") - epoch_us(previous_timestamp) > 0
            THEN (video_count - pn) / ((epoch_us("timestamp") - epoch_us(previous_timestamp)) / 86400000000.0) END
         AS videos_per_day
FROM paired
"""
