"""Thumbnail bookkeeping: which URLs to fetch, which images exist, which are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.functions.text import has_text


def downloadable_thumbnails(videos: DataFrame) -> DataFrame:
    """Videos whose thumbnail URL is present and not blank (the URL is kept as stored)."""
    return videos.where(has_text(F.col("thumbnail_maxres"))).select("video_id", "thumbnail_maxres")


def image_table(files: DataFrame, extension: str = ".jpg") -> DataFrame:
    """Image table keyed by video id from downloaded files.

    Keeps files whose name ends with ``extension`` (case-sensitive, so ``.png``,
    ``.JPG`` and unfinished ``.jpg.part`` are skipped); the id is the name up to
    its first dot. The bytes are kept unchanged, even when empty or not an image.
    """
    return (files.where(F.col("file_name").endswith(extension))
                 .select(F.substring_index(F.col("file_name"), ".", 1).alias("video_id"), "content"))


def thumbnails_missing(stats: DataFrame, images: DataFrame) -> DataFrame:
    """Distinct observed video ids with no image."""
    seen = stats.where(F.col("video_id").isNotNull()).select("video_id").distinct()
    return seen.join(images.select("video_id"), "video_id", "left_anti")


def thumbnails_extra(stats: DataFrame, images: DataFrame) -> DataFrame:
    """Image video ids never observed on the chart."""
    ids = images.where(F.col("video_id").isNotNull()).select("video_id").distinct()
    seen = stats.select("video_id").distinct()
    return ids.join(seen, "video_id", "left_anti")
