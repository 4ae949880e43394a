"""Channel operators: latest counter snapshots and the channel feature table.

The snapshot log can hold many rows for one channel, so "latest per channel" is
computed as an aggregate (partial-aggregated map-side) rather than a window over
the channel, and the tie-keeping variant joins back on (channel_id, timestamp),
which spreads even the busiest channel over its many snapshot times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.functions.times import channel_age_days
from chartpulse.operators.sequences import with_previous

_RENAMES = [("view_count", "channel_total_view_count"), ("subscriber_count", "channel_subscriber_count"),
            ("video_count", "channel_total_video_count"), ("timestamp", "channel_stats_timestamp")]


def _renamed(df: DataFrame) -> DataFrame:
    return df.select("channel_id", *[F.col(a).alias(b) for a, b in _RENAMES])


def _timed(log: DataFrame) -> DataFrame:
    return (log.select("channel_id", "view_count", "subscriber_count", "video_count", "timestamp")
               .where(F.col("timestamp").isNotNull() & F.col("channel_id").isNotNull()))


def latest_channel_stats(log: DataFrame) -> DataFrame:
    """Every distinct snapshot at each channel's greatest timestamp (ties kept)."""
    timed = _timed(log)
    latest = timed.groupBy("channel_id").agg(F.max("timestamp").alias("timestamp"))
    return _renamed(timed.join(latest, ["channel_id", "timestamp"], "left_semi").distinct())


def latest_channel_stats_unique(log: DataFrame) -> DataFrame:
    """Exactly one latest snapshot per channel.

    Among snapshots tied at the latest time the one with the most subscribers
    (NULL lowest), then the most views, then the most videos wins. A struct
    maximum expresses that order in a single partial-aggregated ``groupBy``.
    """
    best = F.max(F.struct("timestamp", "subscriber_count", "view_count", "video_count")).alias("s")
    agg = _timed(log).groupBy("channel_id").agg(best)
    return agg.select("channel_id", *[F.col(f"s.{a}").alias(b) for a, b in _RENAMES])


def channel_ages(channels: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each channel's creation text and age in whole days on ``as_of``."""
    return channels.select("channel_id", "published_at",
                           channel_age_days(F.col("published_at"), as_of).alias("channel_age_days"))


def per_subscriber(count_col: str, subscribers: str = "channel_subscriber_count"):
    """count / subscribers as a double; NULL when subscribers is 0 or NULL."""
    subs = F.col(subscribers)
    return F.when(subs != 0, F.col(count_col).cast("double") / subs.cast("double"))


def channel_features(channels: DataFrame, latest: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Channel rows joined to their latest snapshot(s), with age and per-subscriber ratios.

    ``latest`` is ``latest_channel_stats`` (ties kept: a channel can give several
    rows) or ``latest_channel_stats_unique`` (at most one row per channel).
    """
    base = channels.select("channel_id", F.col("title").alias("channel_main_title"),
                           F.col("published_at").alias("channel_published_at"),
                           F.col("country").alias("channel_country"))
    joined = base.join(latest, "channel_id", "left")
    return joined.select(
        "channel_id", "channel_main_title", "channel_published_at", "channel_country",
        "channel_total_view_count", "channel_subscriber_count", "channel_total_video_count",
        "channel_stats_timestamp",
        channel_age_days(F.col("channel_published_at"), as_of).alias("channel_age_days"),
        per_subscriber("channel_total_view_count").alias("channel_views_per_subscriber"),
        per_subscriber("channel_total_video_count").alias("channel_videos_per_subscriber"))


DAY_SECONDS = 86_400.0


def channel_growth(log: DataFrame) -> DataFrame:
    """Per channel and snapshot: change since the previous snapshot and the change per day.

    Snapshots without a time are ignored and whole-row repeats count once.
    Snapshots are ordered by time, then by subscribers, views and videos (NULL
    first), so ties at one time are ordered the same way on every run. The first
    snapshot of a channel has NULL changes; a per-day rate is NULL when no time
    passed between the two snapshots.
    """
    timed = _timed(log).distinct()
    order = [F.col("timestamp").asc(), F.col("subscriber_count").asc_nulls_first(),
             F.col("view_count").asc(), F.col("video_count").asc()]
    paired = with_previous(timed, "channel_id", "timestamp", order,
                           ["timestamp", "subscriber_count", "view_count", "video_count"])
    days = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("previous_timestamp"))) / F.lit(DAY_SECONDS * 1e6)

    def per_day(delta):
        return F.when(days > 0, delta.cast("double") / days)

    d_subs = F.col("subscriber_count") - F.col("previous_subscriber_count")
    d_views = F.col("view_count") - F.col("previous_view_count")
    d_videos = F.col("video_count") - F.col("previous_video_count")
    return paired.select(
        "channel_id", F.col("timestamp").alias("snapshot_timestamp"), "previous_timestamp",
        d_subs.alias("subscriber_change"), d_views.alias("view_change"), d_videos.alias("video_change"),
        per_day(d_subs).alias("subscribers_per_day"), per_day(d_views).alias("views_per_day"),
        per_day(d_videos).alias("videos_per_day"))
