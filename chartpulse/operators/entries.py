"""What was known about a video when it first appeared on the chart.

Everything dated before a moment comes from running maxima and sums over each
channel's events in time order. A busy channel is cut into time slices, and a
small table of slice totals carries what earlier slices held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartpulse.operators.sequences import time_slices

ENTRY = ("updated_at", "ingested_at", "current_position", "view_count", "like_count", "comment_count")


def nulls_last(*columns: str) -> Column:
    """A struct that sorts by the columns, ascending, NULL last."""
    return F.struct(*(c for name in columns for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))))


def chart_entries(stats: DataFrame, threshold: int = 10) -> DataFrame:
    """Per video: its first timed observation, when it first stood in the top ranks, and whether it ever did."""
    on_top = F.col("current_position") <= threshold
    return stats.groupBy("video_id").agg(
        F.min(F.when(F.col("updated_at").isNotNull(), nulls_last(*ENTRY))).alias("entry"),
        F.min(F.when(on_top, F.col("updated_at"))).alias("first_top_at"),
        F.coalesce(F.max(on_top.cast("int")), F.lit(0)).alias("did_it_reach_the_top10")).where("entry is not null")


def channel_before_entry(entries: DataFrame, log: DataFrame, target_rows: int = 1_000_000) -> DataFrame:
    """Per entry (``video_id, channel_id, entry_at, first_top_at``): the channel's newest snapshot so far and its earlier successes.

    ``snapshot`` may be as new as the entry itself; the counted videos entered, or
    first reached the top, strictly before it.
    """
    counts = F.struct("timestamp", "subscriber_count", "view_count", "video_count")
    none = F.lit(None)
    events = log.where("timestamp is not null").select("channel_id", F.col("timestamp").alias("at"), none.cast("string").alias("video_id"),
                                                        counts.alias("snapshot"), F.lit(0).alias("entered"), F.lit(0).alias("topped"))
    events = events.unionByName(entries.select("channel_id", F.col("entry_at").alias("at"), "video_id", F.lit(1).alias("entered"), F.lit(0).alias("topped")), True) \
        .unionByName(entries.where("first_top_at is not null").select("channel_id", F.col("first_top_at").alias("at"), F.lit(0).alias("entered"),
                                                                     F.lit(1).alias("topped")), True)
    sliced = time_slices(events.where("channel_id is not null"), "channel_id", "at", target_rows).withColumn("micros", F.unix_micros("at"))
    so_far = Window.partitionBy("channel_id", "_slice").orderBy("micros").rangeBetween(Window.unboundedPreceding, 0)
    earlier = so_far.rangeBetween(Window.unboundedPreceding, -1)
    inside = sliced.withColumns({"snapshot_here": F.max("snapshot").over(so_far), "videos_here": F.sum("entered").over(earlier),
                                 "top_here": F.sum("topped").over(earlier)}).where("video_id is not null")
    slices = Window.partitionBy("channel_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy("channel_id", "_slice").agg(F.max("snapshot").alias("s"), F.sum("entered").alias("v"), F.sum("topped").alias("t")) \
        .select("channel_id", "_slice", F.max("s").over(slices).alias("snapshot_before"), F.sum("v").over(slices).alias("videos_before"),
                F.sum("t").over(slices).alias("top_before"))
    zero = F.lit(0)
    return inside.join(carried, ["channel_id", "_slice"]).select(
        "video_id", F.coalesce("snapshot_here", "snapshot_before").alias("snapshot"),
        (F.coalesce("videos_here", zero) + F.coalesce("videos_before", zero)).alias("channel_prior_videos"),
        (F.coalesce("top_here", zero) + F.coalesce("top_before", zero)).alias("channel_prior_top10"))


def chart_entry_features(stats: DataFrame, videos: DataFrame, log: DataFrame, target_rows: int = 1_000_000) -> DataFrame:
    """One row per video with a timed observation: what was known at its entry, and the label.

    Observations and snapshots after an entry change only ``did_it_reach_the_top10``.
    """
    entered = videos.join(chart_entries(stats), "video_id").withColumn("entry_at", F.col("entry.updated_at"))
    known = channel_before_entry(entered.select("video_id", "channel_id", "entry_at", "first_top_at"), log, target_rows)
    hours = (F.unix_micros("entry_at") - F.unix_micros("published_at")) / F.lit(3.6e9)
    zero = F.lit(0).cast("long")
    return entered.join(known, "video_id", "left").select(
        "video_id", "title", "channel_id", "category_id", "entry_at", F.col("entry.current_position").alias("entry_position"),
        *(F.col(f"entry.{c}").alias(f"entry_{c}") for c in ENTRY[3:]), hours.alias("hours_since_publish"),
        F.col("snapshot.view_count").alias("channel_total_view_count"), F.col("snapshot.subscriber_count").alias("channel_subscriber_count"),
        F.col("snapshot.video_count").alias("channel_total_video_count"), F.coalesce("channel_prior_videos", zero).alias("channel_prior_videos"),
        F.coalesce("channel_prior_top10", zero).alias("channel_prior_top10"), "did_it_reach_the_top10")
