"""Per-channel, per-category and per-cluster summaries of chart success."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.functions.text import title_words

LABEL = "did_it_reach_the_top10"

# Trend metrics summarised per thumbnail cluster, in report order.
CLUSTER_METRICS = ("start_position", "end_position", "net_change", "avg_hourly_change", "total_hours",
                   "avg_rise_speed", "avg_fall_speed")


def channel_trend_summary(targets: DataFrame, videos: DataFrame, latest_unique: DataFrame) -> DataFrame:
    """Per channel with charted videos: how many moved, how many reached the top 10, best peak, subscribers."""
    t = targets.join(videos.select("video_id", "channel_id"), "video_id", "inner")
    per = t.groupBy("channel_id").agg(
        F.count(F.lit(1)).cast("long").alias("charted_videos"),
        F.count_if(F.col(LABEL) == 1).cast("long").alias("top10_videos"),
        F.min("peak_position").cast("int").alias("best_peak"))
    subs = latest_unique.select("channel_id", "channel_subscriber_count")
    return per.join(subs, "channel_id", "left")


def category_trend_summary(targets: DataFrame, videos: DataFrame) -> DataFrame:
    """Per video category (NULL its own group): moved videos, top-10 count and share, mean peak and changes."""
    t = targets.join(videos.select("video_id", "category_id"), "video_id", "inner")
    per = t.groupBy("category_id").agg(
        F.count(F.lit(1)).cast("long").alias("charted_videos"),
        F.count_if(F.col(LABEL) == 1).cast("long").alias("top10_videos"),
        F.avg("peak_position").cast("double").alias("avg_peak"),
        F.avg("trend_duration").cast("double").alias("avg_trend_duration"))
    return per.select("category_id", "charted_videos", "top10_videos",
                      (F.col("top10_videos") / F.col("charted_videos")).cast("double").alias("top10_share"),
                      "avg_peak", "avg_trend_duration")


def argmax_cluster(vector: str = "image_emb", width: int = 10):
    """0-based index of the largest of the first ``width`` elements (lowest index on ties)."""
    head = F.slice(F.col(vector), 1, width)
    return (F.array_position(head, F.array_max(head)) - 1).cast("int")


def _metric_means(metrics: Sequence[str], digits: int):
    return [F.bround(F.avg(m), digits).cast("double").alias(f"mean_{m}") for m in metrics]


def cluster_summary(df: DataFrame, cluster: str = "thumbnail_cluster",
                    metrics: Sequence[str] = CLUSTER_METRICS, digits: int = 2) -> DataFrame:
    """Per cluster: video count and the rounded (half-even) mean of each metric present."""
    present = [m for m in metrics if m in df.columns]
    return (df.where(F.col(cluster).isNotNull())
              .groupBy(cluster)
              .agg(F.count(F.lit(1)).cast("long").alias("video_count"), *_metric_means(present, digits)))


def cluster_report(df: DataFrame, cluster: str = "thumbnail_cluster",
                   metrics: Sequence[str] = CLUSTER_METRICS, digits: int = 2) -> DataFrame:
    """``cluster_summary`` plus a grand-total row (cluster NULL) over all rows.

    One ``rollup``: the total row averages rows, not cluster means, and counts
    rows with a NULL cluster too; the NULL-cluster group itself is dropped.
    """
    present = [m for m in metrics if m in df.columns]
    rolled = df.rollup(cluster).agg(F.grouping(cluster).alias("_total"),
                                    F.count(F.lit(1)).cast("long").alias("video_count"),
                                    *_metric_means(present, digits))
    return (rolled.where((F.col("_total") == 1) | F.col(cluster).isNotNull())
                  .select(F.when(F.col("_total") == 0, F.col(cluster)).cast("int").alias(cluster),
                          "video_count", *[f"mean_{m}" for m in present]))


def title_word_impact(targets: DataFrame, videos: DataFrame, label: str = "did_it_reach_the_top10") -> DataFrame:
    """Per title word: how many moving videos have it, how many of those reached the top 10, and how that compares with all.

    A word counts once a video. ``lift`` is the word's share of top-10 videos over
    the share among all videos, wordless ones included; NULL when that is 0.
    """
    titled = targets.join(videos.select("video_id", "title"), "video_id").select(F.col(label).alias("top"), "title")
    n, top = titled.agg(F.count("*"), F.sum("top")).first()
    words = titled.select("top", F.explode(F.array_distinct(title_words(F.col("title")))).alias("word")).groupBy("word").agg(
        F.count("*").alias("video_count"), F.sum("top").cast("long").alias("top10_count"))
    share = F.col("top10_count") / F.col("video_count")
    return words.withColumn("top10_share", share).withColumn("lift", F.col("top10_share") / F.lit(top / n) if top else F.lit(None).cast("double"))
