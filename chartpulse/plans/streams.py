"""Streaming jobs: each consumes the available input as a stream, then returns the maintained table.

``folder`` names the job's own store. Called again with the same folder, a job
resumes where it stopped and reads only what arrived since; without one it
starts in a new folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.plans.training import new_request_model, score_requests
from chartpulse.schemas import POSITION_CHANGES, SCORE_REQUESTS, VIDEO_TARGETS
from chartpulse.session import ensure_utc, run_folder
from chartpulse.sources.tables import spread
from chartpulse.streaming import tables as st
from chartpulse.streaming.alerts import run_alert_stream
from chartpulse.streaming.daily import run_daily_chart


def position_changes_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rank changes maintained from a stream of observations (late rows revise earlier changes)."""
    ensure_utc(spark)
    handler = st.run_rank_stream(spark, data_dir, folder or run_folder(spark, "changes_stream"), targets=False)
    return st.read_rank_table(handler, handler.changes_path, POSITION_CHANGES)


def video_targets_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-video targets maintained by replacing the rows of videos whose history changed."""
    ensure_utc(spark)
    handler = st.run_rank_stream(spark, data_dir, folder or run_folder(spark, "targets_stream"), changes=False)
    return st.read_rank_table(handler, handler.targets_path, VIDEO_TARGETS)


def channel_snapshot_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One row per channel with its latest counters, maintained from a stream of snapshots."""
    ensure_utc(spark)
    writer = st.run_channel_stream(spark, data_dir, folder or run_folder(spark, "channel_stream"))
    return st.read_channel_table(spark, writer)


def top10_alerts_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One alert per video when it is first seen in the top 10; restarts, repeats and re-entries raise no second one."""
    ensure_utc(spark)
    return run_alert_stream(spark, data_dir, folder or run_folder(spark, "alert_stream"))


TOP10_ALERTS_SQL = """
SELECT s.video_id, coalesce(v.title, 'Başlık Yok') AS title, s.ingested_at AS alerted_at, s.updated_at AS observed_at, s.current_position
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY ingested_at, updated_at NULLS LAST, current_position) AS k
      FROM video_stats WHERE current_position <= 10) s
LEFT JOIN videos v USING (video_id) WHERE k = 1
"""


def daily_chart(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per video and day: first, best and last rank and views gained; days are corrected as late observations arrive."""
    ensure_utc(spark)
    return run_daily_chart(spark, data_dir, folder or run_folder(spark, "daily_chart")).select(
        "video_id", "chart_date", "observations", "first_position", "best_position", "last_position", "view_count", "views_gained")


DAILY_CHART_SQL = """
WITH o AS (SELECT DISTINCT *, CAST(updated_at AS DATE) AS chart_date FROM video_stats WHERE updated_at IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY video_id, chart_date ORDER BY updated_at, ingested_at, current_position) AS k,
                  row_number() OVER (PARTITION BY video_id, chart_date ORDER BY updated_at DESC, ingested_at DESC, current_position DESC) AS back
           FROM o WHERE current_position IS NOT NULL),
ends AS (SELECT video_id, chart_date, max(current_position) FILTER (WHERE k = 1) AS first_position, min(current_position) AS best_position,
                max(current_position) FILTER (WHERE back = 1) AS last_position FROM ranked GROUP BY 1, 2),
days AS (SELECT video_id, chart_date, count(*) AS observations, max(view_count) AS view_count FROM o GROUP BY 1, 2)
SELECT d.*, first_position, best_position, last_position,
       view_count - lag(view_count) OVER (PARTITION BY d.video_id ORDER BY d.chart_date) AS views_gained
FROM days d LEFT JOIN ends e ON e.video_id = d.video_id AND e.chart_date = d.chart_date
"""


class ScoredRequestWriter:
    """foreachBatch handler: score a batch and overwrite its own batch_id partition (replays are harmless)."""

    def __init__(self, model_path: str, out_path: str):
        self.model_path, self.out_path = model_path, out_path
        self._model = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._model is None:
            self._model = PipelineModel.load(self.model_path)
        scored = score_requests(spread(batch), self._model).withColumn("batch_id", F.lit(int(batch_id)))
        (scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("batch_id").parquet(self.out_path))


def score_requests_stream(spark: SparkSession, data_dir: str, folder: str | None = None,
                          model_folder: str | None = None) -> DataFrame:
    """Score requests as they arrive, each once, with the model saved in ``model_folder``.

    Without ``model_folder`` a model with the recorded settings is fitted and saved first; a resumed
    stream should be given the folder of the model that it started with.
    """
    ensure_utc(spark)
    folder = folder or run_folder(spark, "request_stream")
    writer = ScoredRequestWriter(f"{model_folder or new_request_model(spark, data_dir, grid=None)}/model", f"{folder}/scored")
    stream = spark.readStream.schema(SCORE_REQUESTS).parquet(st.stream_path(data_dir, "score_requests"))
    query = (stream.writeStream.foreachBatch(writer).option("checkpointLocation", f"{folder}/_checkpoint")
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(writer.out_path).drop("batch_id")
