"""Checks on scoring requests before they are scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.functions.text import has_text

# Image file types the scorer accepts, by file-name ending (any case).
SUPPORTED_IMAGE_SUFFIXES = (".jpg", ".jpeg", ".png")

COUNT_COLUMNS = ("subscriber_count", "channel_view_count", "channel_video_count")


def request_problems(df: DataFrame):
    """(condition, message) pairs; a request is invalid when any condition holds."""
    name = F.lower(F.col("filename"))
    supported = F.lit(False)
    for suffix in SUPPORTED_IMAGE_SUFFIXES:
        supported = supported | F.coalesce(name.endswith(suffix), F.lit(False))
    problems = [
        (~has_text(F.col("title")), "title is missing or blank"),
        (F.col("filename").isNull(), "file name is missing"),
        (F.col("filename").isNotNull() & ~supported, "image type is not jpg, jpeg or png"),
        (F.col("image").isNull() | (F.length(F.col("image")) == 0), "image bytes are missing"),
    ]
    for c in COUNT_COLUMNS:
        problems.append((F.col(c).isNull(), f"{c} is missing"))
        problems.append((F.coalesce(F.col(c) < 0, F.lit(False)), f"{c} is negative"))
    return problems


def validate_requests(df: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``reason`` (NULL when valid, else the problems joined by '; ')."""
    messages = [F.when(cond, F.lit(msg)) for cond, msg in request_problems(df)]
    reason = F.concat_ws("; ", *messages)
    return (df.withColumn("_reason", reason)
              .withColumn("is_valid", F.col("_reason") == F.lit(""))
              .withColumn("reason", F.when(~F.col("is_valid"), F.col("_reason")))
              .drop("_reason"))


def request_validation(requests: DataFrame) -> DataFrame:
    """One row per request: request_id, is_valid, reason."""
    return validate_requests(requests).select("request_id", "is_valid", "reason")
