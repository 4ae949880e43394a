"""Jobs over titles, thumbnails and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.functions.text import clean_title
from chartpulse.ml.encoders import ByteHistogramImageEncoder, HashingTitleEncoder
from chartpulse.operators import requests as rq
from chartpulse.operators import thumbnails as th
from chartpulse.session import ensure_utc, run_folder
from chartpulse.sources.sinks import store
from chartpulse.sources.thumbnails import fetch_thumbnails, stored_images
from chartpulse.sources.tables import read_table, spread


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's title normalised for text encoding."""
    videos = read_table(spark, data_dir, "videos")
    return videos.select("video_id", clean_title(F.col("title")).alias("clean_title"))


def downloadable_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos whose thumbnail URL is present and not blank."""
    return th.downloadable_thumbnails(read_table(spark, data_dir, "videos"))


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return th.image_table(read_table(spark, data_dir, "thumbnails"))


def thumbnail_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The downloaded files as an image table keyed by video id, stored as Parquet."""
    ensure_utc(spark)
    return store(_images(spark, data_dir), "thumbnail_images")


def thumbnails_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed videos without an image; written, with the count logged."""
    stats = read_table(spark, data_dir, "video_stats")
    return store(th.thumbnails_missing(stats, _images(spark, data_dir)), "thumbnails_missing")


def thumbnails_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images of videos never observed; written, with the count logged."""
    stats = read_table(spark, data_dir, "video_stats")
    return store(th.thumbnails_extra(stats, _images(spark, data_dir)), "thumbnails_extra")


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and reason per request; invalid requests are also written to a quarantine table."""
    checked = store(rq.request_validation(read_table(spark, data_dir, "score_requests")), "request_validation")
    bad = checked.where(~F.col("is_valid")).select("request_id", "reason")
    store(read_table(spark, data_dir, "score_requests").join(bad, "request_id"), "quarantined_requests")
    return checked


# ---------------------------------------------------------------------------
# DuckDB statements of the same results. RE2 has no Unicode \s, so the
# whitespace class is spelled out: Unicode White_Space plus U+001C..U+001F.

WS = ("\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
      "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}")

CLEAN_TITLES_SQL = f"""
WITH l AS (
  SELECT video_id, regexp_replace(lower(coalesce(title, '')), '^[{WS}]+|[{WS}]+$', '', 'g') AS s FROM videos
),
u AS (SELECT video_id, regexp_replace(s, '(?:http|www)[^{WS}]+', '', 'g') AS s FROM l),
a AS (SELECT video_id, regexp_replace(s, '[^\\x00-\\x7f]', '', 'g') AS s FROM u),
b AS (SELECT video_id, regexp_replace(s, '[^a-z0-9{WS}]', '', 'g') AS s FROM a),
c AS (SELECT video_id, regexp_replace(s, '[{WS}]+', ' ', 'g') AS s FROM b)
SELECT video_id, regexp_replace(s, '^[{WS}]+|[{WS}]+$', '', 'g') AS clean_title FROM c
"""

DOWNLOADABLE_THUMBNAILS_SQL = f"""
SELECT video_id, thumbnail_maxres FROM videos
WHERE thumbnail_maxres IS NOT NULL AND regexp_matches(thumbnail_maxres, '[^{WS}]')
"""

IMAGES_CTE = """
images AS (
  SELECT split_part(file_name, '.', 1) AS video_id, content FROM thumbnails WHERE ends_with(file_name, '.jpg')
)"""

THUMBNAIL_IMPORT_SQL = "WITH" + IMAGES_CTE + "\nSELECT video_id, content FROM images\n"

THUMBNAILS_MISSING_SQL = "WITH" + IMAGES_CTE + """
SELECT DISTINCT s.video_id FROM video_stats s
WHERE s.video_id IS NOT NULL AND s.video_id NOT IN (SELECT video_id FROM images WHERE video_id IS NOT NULL)
"""

THUMBNAILS_EXTRA_SQL = "WITH" + IMAGES_CTE + """
SELECT DISTINCT i.video_id FROM images i
WHERE i.video_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM video_stats s WHERE s.video_id = i.video_id)
"""

REQUEST_VALIDATION_SQL = f"""
WITH checks AS (
  SELECT request_id,
    concat_ws('; ',
      CASE WHEN title IS NULL OR NOT regexp_matches(title, '[^{WS}]') THEN 'title is missing or blank' END,
      CASE WHEN filename IS NULL THEN 'file name is missing' END,
      CASE WHEN filename IS NOT NULL AND NOT (ends_with(lower(filename), '.jpg')
           OR ends_with(lower(filename), '.jpeg') OR ends_with(lower(filename), '.png'))
           THEN 'image type is not jpg, jpeg or png' END,
      CASE WHEN image IS NULL OR octet_length(image) = 0 THEN 'image bytes are missing' END,
      CASE WHEN subscriber_count IS NULL THEN 'subscriber_count is missing' END,
      CASE WHEN subscriber_count < 0 THEN 'subscriber_count is negative' END,
      CASE WHEN channel_view_count IS NULL THEN 'channel_view_count is missing' END,
      CASE WHEN channel_view_count < 0 THEN 'channel_view_count is negative' END,
      CASE WHEN channel_video_count IS NULL THEN 'channel_video_count is missing' END,
      CASE WHEN channel_video_count < 0 THEN 'channel_video_count is negative' END) AS r
  FROM score_requests
)
SELECT request_id, r = '' AS is_valid, CASE WHEN r <> '' THEN r END AS reason FROM checks
"""


# ---------------------------------------------------------------------------
# Downloads and encoders


def thumbnail_fetch(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Download the thumbnails not yet in ``folder`` (default: a new one) and return all images stored there."""
    urls = th.downloadable_thumbnails(read_table(spark, data_dir, "videos"))
    folder = folder or run_folder(spark, "thumbnail_store")
    fetch_thumbnails(spark, urls, folder)
    return stored_images(spark, folder).select("video_id", "content")


def embed_titles(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """Title vectors of every video by ``encoder`` (by default hashed words; zeros for blank titles)."""
    videos = spread(read_table(spark, data_dir, "videos"))
    return (encoder or HashingTitleEncoder()).encode(videos.select("video_id", "title")).select("video_id", "title_emb")


def embed_thumbnails(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """Image vectors of charted videos' thumbnails by ``encoder`` (by default byte histograms); unreadable files are dropped."""
    stats = read_table(spark, data_dir, "video_stats")
    charted = stats.select("video_id").distinct()
    images = _images(spark, data_dir).join(charted, "video_id", "left_semi")
    encoded = (encoder or ByteHistogramImageEncoder()).encode(images, "content", "image_emb")
    return encoded.where(F.col("image_emb").isNotNull()).select("video_id", "image_emb")
