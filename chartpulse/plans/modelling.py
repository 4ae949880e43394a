"""Jobs that build the per-video modelling table and describe it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from chartpulse.operators import multimodal as mm
from chartpulse.operators import quality, ranks, summaries
from chartpulse.plans.channels import CHANNEL_FEATURES_UNIQUE_CTE
from chartpulse.plans.ranks import TARGETS_CTE, TREND_DYNAMICS_CTE
from chartpulse.session import ensure_utc
from chartpulse.sources.sinks import store
from chartpulse.sources.tables import read_table, require_columns

log = logging.getLogger(__name__)

MODEL_INPUTS = ("video_stats", "videos", "thumbnail_embeddings", "title_embeddings", "channels",
                "channel_statistics_log")


def modelling_frame(spark: SparkSession, data_dir: str, counts: dict[str, Observation] | None = None,
                    vectors: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The modelling table as one lazy plan over the raw tables.

    ``vectors`` (title vectors, image vectors) replaces the stored vector tables.
    """
    ensure_utc(spark)
    stats, videos, images, titles, channels, snapshots = (read_table(spark, data_dir, n) for n in MODEL_INPUTS)
    if vectors:
        titles, images = vectors
    return mm.build_modelling_table(stats, videos, images, titles, channels, snapshots, counts=counts)


def stored_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table written once to the checkpoint folder and read back.

    Jobs that make several passes (splits, exact medians, fitting) read this
    copy, so the raw observations are scanned and windowed once per job.
    """
    return store(modelling_frame(spark, data_dir), "modelling_table")


def _visual(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The visual table and the rank history it came from."""
    ensure_utc(spark)
    stats, videos, images = (read_table(spark, data_dir, n) for n in MODEL_INPUTS[:3])
    history = ranks.change_history(stats)
    return mm.visual_table(ranks.trend_endpoints(history, videos), images), history


def visual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoints and image vector of each video that moved and has a vector, written as a table."""
    visual, _ = _visual(spark, data_dir)
    return store(visual, "visual_table")


def multimodal_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table, written with the row count after each join logged."""
    counts: dict[str, Observation] = {}
    merged = modelling_frame(spark, data_dir, counts).select(*mm.MERGED_COLUMNS)
    return store(merged, "multimodal_merge", counts=counts)


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table, written; required columns checked and the label distribution logged."""
    table = modelling_frame(spark, data_dir)
    require_columns(table, mm.MODELLING_COLUMNS, "modelling table")
    written = store(table, "modelling_table")
    for row in quality.label_distribution(written).collect():
        log.info("label %s: %s rows (%.4f)", row[0], row["row_count"], row["share"])
    return written


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every modelling-table column."""
    return quality.null_profile(modelling_frame(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per top-10 label value of the modelling table."""
    return quality.label_distribution(modelling_frame(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """'pos' and 'balanced' class weights of the modelling table."""
    return quality.class_weights(modelling_frame(spark, data_dir))


def feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of the numeric features and the most frequent category, kept for scoring."""
    return quality.feature_defaults(stored_modelling_table(spark, data_dir))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based medians of the numeric features for very large tables."""
    return quality.approx_feature_medians(stored_modelling_table(spark, data_dir))


def _cluster_input(spark: SparkSession, data_dir: str) -> DataFrame:
    visual, history = _visual(spark, data_dir)
    dyn = ranks.trend_dynamics(history)
    return (visual.join(dyn, "video_id")
                  .withColumn("thumbnail_cluster", summaries.argmax_cluster("image_emb")))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend metrics per thumbnail style, the style being the strongest of the first ten vector elements."""
    return summaries.cluster_summary(_cluster_input(spark, data_dir))


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster summary plus a grand-total row over all videos."""
    return summaries.cluster_report(_cluster_input(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

MODELLING_CTE = TARGETS_CTE + "," + CHANNEL_FEATURES_UNIQUE_CTE + """,
visual AS (
  SELECT t.video_id, coalesce(v.title, 'Başlık Yok') AS title, t.start_position, t.end_position, e.image_emb
  FROM video_targets t
  LEFT JOIN videos v ON v.video_id = t.video_id
  JOIN thumbnail_embeddings e ON e.video_id = t.video_id
),
merged AS (
  SELECT vi.video_id, vi.title, vi.start_position, vi.end_position, vi.image_emb, te.title_emb,
         m.channel_id, m.category_id, m.published_at AS video_published_at,
         cf.channel_main_title, cf.channel_published_at, cf.channel_country, cf.channel_total_view_count,
         cf.channel_subscriber_count, cf.channel_total_video_count, cf.channel_stats_timestamp,
         cf.channel_age_days, cf.channel_views_per_subscriber, cf.channel_videos_per_subscriber
  FROM visual vi
  JOIN (SELECT DISTINCT video_id, title_emb FROM title_embeddings) te ON te.video_id = vi.video_id
  JOIN videos m ON m.video_id = vi.video_id
  LEFT JOIN channel_features cf ON cf.channel_id = m.channel_id
),
modelling AS (
  SELECT mg.*, t.peak_position, t.trend_duration, t.time_to_peak, t.did_it_reach_the_top10
  FROM merged mg LEFT JOIN video_targets t ON t.video_id = mg.video_id
)"""

VISUAL_TABLE_SQL = "WITH" + MODELLING_CTE + "\nSELECT * FROM visual\n"
MULTIMODAL_MERGE_SQL = "WITH" + MODELLING_CTE + "\nSELECT * FROM merged\n"
MODELLING_TABLE_SQL = "WITH" + MODELLING_CTE + "\nSELECT * FROM modelling\n"

NULL_PROFILE_SQL = "WITH" + MODELLING_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM modelling"
    for c in mm.MODELLING_COLUMNS) + "\n"

LABEL_DISTRIBUTION_SQL = "WITH" + MODELLING_CTE + """
SELECT did_it_reach_the_top10, CAST(count(*) AS BIGINT) AS row_count,
       count(*) / (SELECT count(*) FROM modelling) AS share
FROM modelling GROUP BY did_it_reach_the_top10
"""

CLASS_WEIGHTS_SQL = "WITH" + MODELLING_CTE + """,
n AS (SELECT count(*) FILTER (WHERE did_it_reach_the_top10 = 0) AS n0,
             count(*) FILTER (WHERE did_it_reach_the_top10 = 1) AS n1 FROM modelling)
SELECT 'pos' AS scheme, 0 AS label, 1.0::DOUBLE AS weight FROM n
UNION ALL SELECT 'pos', 1, CASE WHEN n0 > 0 AND n1 > 0 THEN n0 / n1 ELSE 1.0 END FROM n
UNION ALL SELECT 'balanced', 0, (n0 + n1) / (2.0 * n0) FROM n WHERE n0 > 0
UNION ALL SELECT 'balanced', 1, (n0 + n1) / (2.0 * n1) FROM n WHERE n1 > 0
"""

FEATURE_DEFAULTS_SQL = "WITH" + MODELLING_CTE + """,
long AS (
  SELECT 'channel_subscriber_count' AS feature, CAST(channel_subscriber_count AS DOUBLE) AS v FROM modelling
  UNION ALL SELECT 'channel_total_view_count', CAST(channel_total_view_count AS DOUBLE) FROM modelling
  UNION ALL SELECT 'channel_total_video_count', CAST(channel_total_video_count AS DOUBLE) FROM modelling
  UNION ALL
  SELECT 'title_emb_' || CAST(i - 1 AS VARCHAR), CAST(title_emb[i] AS DOUBLE)
  FROM (SELECT title_emb, generate_subscripts(title_emb, 1) AS i FROM modelling)
),
cat AS (
  SELECT category_id FROM modelling WHERE category_id IS NOT NULL
  GROUP BY category_id ORDER BY count(*) DESC, category_id LIMIT 1
)
SELECT feature, median(v) AS numeric_default, NULL::VARCHAR AS categorical_default FROM long GROUP BY feature
UNION ALL
SELECT 'category_id', NULL::DOUBLE, (SELECT category_id FROM cat)
"""

_CLUSTER_CTE = TREND_DYNAMICS_CTE + """,
ends AS (
  SELECT video_id, arg_min_null(previous_position, rn) AS start_position,
         arg_max_null(new_position, rn) AS end_position
  FROM changes GROUP BY video_id
),
clustered AS (
  SELECT d.*, x.start_position, x.end_position,
         CAST(list_position(e.image_emb[1:10], list_max(e.image_emb[1:10])) - 1 AS INTEGER) AS thumbnail_cluster
  FROM trend_dynamics d
  JOIN ends x ON x.video_id = d.video_id
  JOIN thumbnail_embeddings e ON e.video_id = d.video_id
)"""

_MEANS = ",\n       ".join(
    f"round_even(avg({m}), 2) AS mean_{m}" for m in summaries.CLUSTER_METRICS)

CLUSTER_SUMMARY_SQL = "WITH" + _CLUSTER_CTE + f"""
SELECT thumbnail_cluster, CAST(count(*) AS BIGINT) AS video_count,
       {_MEANS}
FROM clustered WHERE thumbnail_cluster IS NOT NULL GROUP BY thumbnail_cluster
"""

CLUSTER_REPORT_SQL = CLUSTER_SUMMARY_SQL + f"""
UNION ALL
SELECT NULL::INTEGER, CAST(count(*) AS BIGINT),
       {_MEANS}
FROM clustered
"""
