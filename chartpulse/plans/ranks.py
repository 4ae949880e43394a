"""Rank-history jobs over ``video_stats`` and ``videos``.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over views named like the
tables; the rank-change SQL numbers runs by a running sum of run starts, a
different method from the Spark job, so the two cannot share one mistake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartpulse.operators import evaluation as ev
from chartpulse.operators import ranks
from chartpulse.session import ensure_utc
from chartpulse.sources.sinks import store
from chartpulse.sources.tables import read_table, refuse_empty


def _stats_videos(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_table(spark, data_dir, "video_stats"), read_table(spark, data_dir, "videos")


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank changes of every video, written as the changes table."""
    stats, videos = _stats_videos(spark, data_dir)
    refuse_empty(stats.select("video_id"), "video_stats")
    return store(ranks.position_changes(stats, videos), "position_changes")


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with its video's title."""
    stats, videos = _stats_videos(spark, data_dir)
    return ranks.rank_history(stats, videos)


def video_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end and best rank, changes, days to peak and top-10 label per video that moved."""
    stats, _ = _stats_videos(spark, data_dir)
    return ranks.video_targets(ranks.change_history(stats))


def trend_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and first and last rank of each video that moved."""
    stats, videos = _stats_videos(spark, data_dir)
    return ranks.trend_endpoints(ranks.change_history(stats), videos)


def trend_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climb, hours, hourly change, rise and fall steps and speeds per video that moved."""
    stats, _ = _stats_videos(spark, data_dir)
    return ranks.trend_dynamics(ranks.change_history(stats))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered rank series of each video observed at least twice."""
    stats, videos = _stats_videos(spark, data_dir)
    return ranks.trend_series(stats, videos)


def trend_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with its 0-based index in its video's observation order."""
    stats, _ = _stats_videos(spark, data_dir)
    return ranks.trend_series_points(stats)


def series_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart caption and file-safe stem per observed video."""
    stats, videos = _stats_videos(spark, data_dir)
    return ranks.series_labels(stats, videos)


def rank_band_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each video held ranks in the top 10, 11-50, 51-200 or unranked, over completed runs."""
    stats, _ = _stats_videos(spark, data_dir)
    return ranks.rank_band_hours(ranks.change_history(stats))


def observation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health report of the raw observations."""
    stats, _ = _stats_videos(spark, data_dir)
    return ranks.observation_quality(stats)


def _baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    stats, _ = _stats_videos(spark, data_dir)
    return ev.baseline_scores(ranks.video_targets(ranks.change_history(stats)))


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the entry-rank baseline score at predicting the top-10 label."""
    return ev.accuracy(_baseline(spark, data_dir))


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual versus predicted counts of the entry-rank baseline."""
    return ev.confusion_matrix(_baseline(spark, data_dir))


def baseline_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the entry-rank baseline."""
    return ev.classification_report(_baseline(spark, data_dir))


def baseline_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the entry-rank baseline at every score."""
    return ev.roc_curve(_baseline(spark, data_dir))


def baseline_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the entry-rank baseline."""
    return ev.roc_auc(_baseline(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

CHANGES_CTE = """
obs AS (
  SELECT DISTINCT * FROM video_stats WHERE video_id IS NOT NULL
),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY video_id
      ORDER BY updated_at ASC NULLS LAST, ingested_at ASC NULLS LAST, current_position ASC NULLS LAST) AS rn
  FROM obs
),
flagged AS (
  SELECT *, CASE WHEN current_position IS NOT NULL
                  AND current_position = lag(current_position) OVER (PARTITION BY video_id ORDER BY rn)
                 THEN 0 ELSE 1 END AS starts_run
  FROM seq
),
numbered AS (
  SELECT *, sum(starts_run) OVER (PARTITION BY video_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run_id
  FROM flagged
),
heads AS (
  SELECT video_id, run_id, rn, current_position AS pos, updated_at AS at FROM numbered WHERE starts_run = 1
),
changes AS (
  SELECT h.video_id, h.rn, h.at AS change_timestamp, h.pos AS new_position,
         p.pos AS previous_position, p.at AS previous_timestamp
  FROM heads h JOIN heads p ON p.video_id = h.video_id AND p.run_id = h.run_id - 1
)"""

TARGETS_CTE = CHANGES_CTE + """,
ends AS (
  SELECT video_id,
         arg_min_null(previous_position, rn) AS start_position,
         arg_max_null(new_position, rn) AS end_position,
         min(new_position) AS best_new,
         count(DISTINCT previous_timestamp) AS trend_duration,
         min(previous_timestamp) AS first_seen
  FROM changes GROUP BY video_id
),
peak_times AS (
  SELECT c.video_id, min(c.previous_timestamp) AS peak_at
  FROM changes c JOIN ends e ON e.video_id = c.video_id AND c.new_position = e.best_new
  GROUP BY c.video_id
),
targets AS (
  SELECT e.video_id, e.start_position, e.end_position,
         CASE WHEN e.best_new IS NULL THEN e.start_position
              WHEN e.start_position IS NULL THEN e.best_new
              ELSE least(e.best_new, e.start_position) END AS peak_position,
         e.trend_duration,
         CASE WHEN t.peak_at IS NOT NULL AND e.first_seen IS NOT NULL
              THEN CAST(floor((epoch_us(t.peak_at) - epoch_us(e.first_seen)) / 86400000000) AS BIGINT) END
           AS time_to_peak
  FROM ends e LEFT JOIN peak_times t ON t.video_id = e.video_id
),
video_targets AS (
  SELECT video_id, start_position, end_position, CAST(peak_position AS INTEGER) AS peak_position,
         CAST(trend_duration AS BIGINT) AS trend_duration, time_to_peak,
         CASE WHEN peak_position <= 10 THEN 1 ELSE 0 END AS did_it_reach_the_top10
  FROM targets
)"""

POSITION_CHANGES_SQL = "WITH" + CHANGES_CTE + """
SELECT c.video_id, coalesce(v.title, 'Başlık Yok') AS title, c.change_timestamp, c.new_position,
       c.previous_position, c.previous_timestamp,
       floor((epoch_us(c.change_timestamp) - epoch_us(c.previous_timestamp) + 18000000) / 36000000) / 100.0
         AS hours_since_last_change
FROM changes c LEFT JOIN videos v ON v.video_id = c.video_id
"""

RANK_HISTORY_SQL = """
SELECT s.video_id, coalesce(v.title, 'Başlık Yok') AS title, s.current_position, s.updated_at, s.ingested_at
FROM video_stats s LEFT JOIN videos v ON v.video_id = s.video_id
"""

VIDEO_TARGETS_SQL = "WITH" + TARGETS_CTE + "\nSELECT * FROM video_targets\n"

TREND_ENDPOINTS_SQL = "WITH" + TARGETS_CTE + """
SELECT t.video_id, coalesce(v.title, 'Başlık Yok') AS title, t.start_position, t.end_position
FROM video_targets t LEFT JOIN videos v ON v.video_id = t.video_id
"""

TREND_DYNAMICS_CTE = CHANGES_CTE + """,
dyn AS (
  SELECT video_id,
         arg_min_null(previous_position, rn) AS s, arg_max_null(new_position, rn) AS e,
         max(change_timestamp) AS last_change, min(previous_timestamp) AS first_seen,
         sum(CASE WHEN previous_position - new_position > 0 THEN previous_position - new_position END) AS rise,
         sum(CASE WHEN previous_position - new_position < 0 THEN new_position - previous_position END) AS fall,
         sum(CASE WHEN previous_position - new_position > 0
                  THEN epoch_us(change_timestamp) - epoch_us(previous_timestamp) END) AS rise_us,
         sum(CASE WHEN previous_position - new_position < 0
                  THEN epoch_us(change_timestamp) - epoch_us(previous_timestamp) END) AS fall_us
  FROM changes GROUP BY video_id
),
trend_dynamics AS (
  SELECT video_id, CAST(s - e AS INTEGER) AS net_change,
         (epoch_us(last_change) - epoch_us(first_seen)) / 3600000000.0 AS total_hours,
         CASE WHEN epoch_us(last_change) - epoch_us(first_seen) <> 0
              THEN CAST(s - e AS DOUBLE) / ((epoch_us(last_change) - epoch_us(first_seen)) / 3600000000.0)
         END AS avg_hourly_change,
         CAST(coalesce(rise, 0) AS BIGINT) AS total_rise_steps,
         CAST(coalesce(fall, 0) AS BIGINT) AS total_fall_steps,
         CASE WHEN rise_us <> 0 THEN CAST(rise AS DOUBLE) / (rise_us / 3600000000.0) END AS avg_rise_speed,
         CASE WHEN fall_us <> 0 THEN CAST(fall AS DOUBLE) / (fall_us / 3600000000.0) END AS avg_fall_speed
  FROM dyn
)"""

TREND_DYNAMICS_SQL = "WITH" + TREND_DYNAMICS_CTE + "\nSELECT * FROM trend_dynamics\n"

TREND_SERIES_SQL = """
WITH ordered AS (
  SELECT video_id, updated_at, current_position,
         row_number() OVER (PARTITION BY video_id ORDER BY updated_at ASC NULLS LAST,
                            ingested_at ASC NULLS LAST, current_position ASC NULLS LAST) AS k
  FROM video_stats WHERE video_id IS NOT NULL
),
series AS (
  SELECT video_id, count(*) AS n_points,
         list({'updated_at': updated_at, 'current_position': current_position} ORDER BY k) AS points
  FROM ordered GROUP BY video_id HAVING count(*) >= 2
)
SELECT s.video_id, coalesce(v.title, 'Başlık Yok') AS title, CAST(s.n_points AS BIGINT) AS n_points, s.points
FROM series s LEFT JOIN videos v ON v.video_id = s.video_id
"""

SERIES_LABELS_SQL = """
WITH ids AS (SELECT DISTINCT video_id FROM video_stats WHERE video_id IS NOT NULL),
titled AS (
  SELECT i.video_id, coalesce(v.title, 'Başlık Yok') AS title
  FROM ids i LEFT JOIN videos v ON v.video_id = i.video_id
)
SELECT video_id,
       CASE WHEN length(title) > 80 THEN substring(title, 1, 80) || '...' ELSE title END AS caption,
       regexp_replace(video_id, '[^\\p{L}\\p{N}]', '_', 'g') || '_trend' AS file_stem
FROM titled
"""

OBSERVATION_QUALITY_SQL = """
WITH pairs AS (
  SELECT video_id, updated_at
  FROM video_stats WHERE updated_at IS NOT NULL
  GROUP BY video_id, updated_at
  HAVING count(DISTINCT current_position) + max(CASE WHEN current_position IS NULL THEN 1 ELSE 0 END) >= 2
)
SELECT CAST((SELECT count(*) FROM video_stats) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM video_stats)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(DISTINCT video_id) FROM video_stats) AS BIGINT) AS distinct_videos,
       CAST((SELECT count(*) FROM video_stats WHERE current_position IS NULL) AS BIGINT) AS null_position_rows,
       CAST((SELECT count(*) FROM video_stats WHERE updated_at IS NULL) AS BIGINT) AS null_time_rows,
       CAST((SELECT count(*) FROM pairs) AS BIGINT) AS conflicting_time_pairs
"""

BASELINE_CTE = TARGETS_CTE + """,
scored AS (
  SELECT did_it_reach_the_top10 AS label, (201 - start_position) / 200 AS score,
         CASE WHEN (201 - start_position) / 200 > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM video_targets WHERE start_position IS NOT NULL
),
cells AS (
  SELECT count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn
  FROM scored
)"""

BASELINE_ACCURACY_SQL = "WITH" + BASELINE_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n, avg(CASE WHEN label = predicted THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored
"""

BASELINE_CONFUSION_MATRIX_SQL = "WITH" + BASELINE_CTE + """
SELECT a.actual, p.predicted,
       CAST((SELECT count(*) FROM scored s WHERE s.label = a.actual AND s.predicted = p.predicted) AS BIGINT)
         AS row_count
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
"""

BASELINE_CLASSIFICATION_REPORT_SQL = "WITH" + BASELINE_CTE + """,
per AS (
  SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         tp + fn AS s1, tn + fp AS s0
  FROM cells
),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            s0 + s1 AS n
  FROM per
)
SELECT '0' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg',
       CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
       CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
       CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, CAST(n AS BIGINT) FROM f
"""

BASELINE_ROC_CURVE_SQL = "WITH" + BASELINE_CTE + """,
totals AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM scored),
thresholds AS (SELECT DISTINCT score AS threshold FROM scored)
SELECT NULL::DOUBLE AS threshold,
       CASE WHEN N = 0 THEN NULL ELSE 0.0 END AS fpr, CASE WHEN P = 0 THEN NULL ELSE 0.0 END AS tpr
FROM totals
UNION ALL
SELECT t.threshold,
       CASE WHEN N = 0 THEN NULL ELSE
         (SELECT count(*) FROM scored s WHERE s.label = 0 AND s.score >= t.threshold) / N END,
       CASE WHEN P = 0 THEN NULL ELSE
         (SELECT count(*) FROM scored s WHERE s.label = 1 AND s.score >= t.threshold) / P END
FROM thresholds t, totals
"""

BASELINE_ROC_AUC_SQL = "WITH" + BASELINE_CTE + """,
totals AS (SELECT count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
           FROM scored),
pair_wins AS (
  SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM scored p JOIN scored n ON p.label = 1 AND n.label = 0
)
SELECT CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc
FROM totals, pair_wins
"""

TREND_SERIES_POINTS_SQL = """
SELECT video_id,
       CAST(row_number() OVER (PARTITION BY video_id ORDER BY updated_at ASC NULLS LAST,
                               ingested_at ASC NULLS LAST, current_position ASC NULLS LAST) - 1 AS BIGINT)
         AS point_index,
       updated_at, current_position
FROM video_stats WHERE video_id IS NOT NULL
"""

RANK_BAND_HOURS_SQL = "WITH" + CHANGES_CTE + """
SELECT video_id,
       CASE WHEN previous_position IS NULL THEN 'unranked'
            WHEN previous_position BETWEEN 1 AND 10 THEN 'top_10'
            WHEN previous_position BETWEEN 11 AND 50 THEN '11_50'
            WHEN previous_position BETWEEN 51 AND 200 THEN '51_200'
            ELSE 'other' END AS band,
       sum(epoch_us(change_timestamp) - epoch_us(previous_timestamp)) / 3600000000.0 AS hours,
       CAST(count(*) AS BIGINT) AS runs
FROM changes GROUP BY 1, 2
"""
