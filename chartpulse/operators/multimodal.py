"""Assembling the per-video modelling table from ranks, vectors and channels."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chartpulse.operators import channels as ch
from chartpulse.operators import ranks

MERGED_COLUMNS = [
    "video_id", "title", "start_position", "end_position", "image_emb", "title_emb", "channel_id",
    "category_id", "video_published_at", "channel_main_title", "channel_published_at", "channel_country",
    "channel_total_view_count", "channel_subscriber_count", "channel_total_video_count",
    "channel_stats_timestamp", "channel_age_days", "channel_views_per_subscriber",
    "channel_videos_per_subscriber",
]
TARGET_COLUMNS = ["peak_position", "trend_duration", "time_to_peak", "did_it_reach_the_top10"]
MODELLING_COLUMNS = MERGED_COLUMNS + TARGET_COLUMNS


def visual_table(endpoints: DataFrame, image_embeddings: DataFrame) -> DataFrame:
    """Trend endpoints of videos that have a stored image vector, with that vector."""
    return (endpoints.join(image_embeddings.select("video_id", "image_emb"), "video_id", "inner")
                     .select("video_id", "title", "start_position", "end_position", "image_emb"))


def multimodal_merge(visual: DataFrame, title_embeddings: DataFrame, videos: DataFrame,
                     channels: DataFrame, log_table: DataFrame, as_of: dt.datetime | None = None,
                     counts: dict[str, Observation] | None = None) -> DataFrame:
    """One row per (video, distinct title vector): visual + title vector + video metadata + channel.

    Inner join with the de-duplicated title vectors, inner join with the video
    metadata, then a left join with channel features built from one latest
    snapshot per channel, so the channel join never multiplies videos.
    ``counts`` (name -> Observation) receives the row count after each join
    without an extra pass over the data.
    """
    def observed(df: DataFrame, name: str) -> DataFrame:
        if counts is None:
            return df
        obs = Observation(name)
        counts[name] = obs
        return df.observe(obs, F.count(F.lit(1)).alias("rows"))

    titles = title_embeddings.select("video_id", "title_emb").distinct()
    meta = videos.select("video_id", "channel_id", "category_id",
                         F.col("published_at").alias("video_published_at"))
    features = ch.channel_features(channels, ch.latest_channel_stats_unique(log_table), as_of)
    step1 = observed(visual.join(titles, "video_id", "inner"), "with_title_vectors")
    step2 = observed(step1.join(meta, "video_id", "inner"), "with_video_metadata")
    step3 = observed(step2.join(features, "channel_id", "left"), "with_channel_features")
    return step3.select(*MERGED_COLUMNS)


def modelling_table(merged: DataFrame, targets: DataFrame) -> DataFrame:
    """The merged table with each video's targets and top-10 label."""
    t = targets.select("video_id", *TARGET_COLUMNS)
    return merged.join(t, "video_id", "left").select(*MODELLING_COLUMNS)


def build_modelling_table(stats: DataFrame, videos: DataFrame, image_embeddings: DataFrame,
                          title_embeddings: DataFrame, channels: DataFrame, log_table: DataFrame,
                          threshold: int = 10, as_of: dt.datetime | None = None,
                          counts: dict[str, Observation] | None = None) -> DataFrame:
    """From the raw tables to the modelling table in one lazy plan.

    The endpoints come from the same per-video aggregate as the targets, so the
    rank history is aggregated once.
    """
    targets = ranks.video_targets(ranks.change_history(stats), threshold)
    endpoints = ranks.attach_titles(targets.select("video_id", "start_position", "end_position"), videos)
    visual = visual_table(endpoints, image_embeddings)
    merged = multimodal_merge(visual, title_embeddings, videos, channels, log_table, as_of, counts)
    return modelling_table(merged, targets)
