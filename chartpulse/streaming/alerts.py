"""One alert per video when it first stands in the top ranks, while observations keep arriving."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.operators.entries import nulls_last
from chartpulse.operators.ranks import attach_titles
from chartpulse.schemas import TOP_ALERTS, VIDEO_STATS
from chartpulse.sources.tables import read_table
from chartpulse.streaming.tables import stream_path


class AlertWriter:
    """foreachBatch handler: write the alerts of videos that no earlier batch raised.

    A batch replaces only its own partition and looks only at earlier ones, so a
    batch that is run again after a stop raises the same alerts.
    """

    def __init__(self, store: str, videos: DataFrame, threshold: int = 10):
        self.path, self.videos, self.threshold = f"{store.rstrip('/')}/alerts", videos, threshold

    def read(self, spark: SparkSession) -> DataFrame:
        """All alerts so far, with the batch that raised them."""
        schema = TOP_ALERTS.simpleString()[len("struct<"):-1] + ",batch_id:bigint"
        try:
            return spark.read.schema(schema.replace(":", " ")).parquet(self.path)
        except AnalysisException:  # none yet
            return spark.createDataFrame([], schema.replace(":", " "))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.where(F.col("video_id").isNotNull() & (F.col("current_position") <= self.threshold)).groupBy("video_id") \
            .agg(F.min(nulls_last("ingested_at", "updated_at", "current_position")).alias("seen"))
        known = self.read(spark).where(F.col("batch_id") < int(batch_id)).select("video_id")
        alerts = attach_titles(first.join(known, "video_id", "left_anti"), self.videos).select(
            "video_id", "title", F.col("seen.ingested_at").alias("alerted_at"), F.col("seen.updated_at").alias("observed_at"), "seen.current_position",
            F.lit(int(batch_id)).cast("long").alias("batch_id"))
        alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path)


def run_alert_stream(spark: SparkSession, data_dir: str, store: str, threshold: int = 10, files_per_trigger: int | None = None) -> DataFrame:
    """Consume all observations that arrived since the last run with the same ``store``; return all alerts so far."""
    source = spark.readStream.schema(VIDEO_STATS)
    if files_per_trigger:
        source = source.option("maxFilesPerTrigger", files_per_trigger)
    writer = AlertWriter(store, read_table(spark, data_dir, "videos"), threshold)
    source.parquet(stream_path(data_dir, "video_stats")).writeStream.foreachBatch(writer) \
        .option("checkpointLocation", f"{store.rstrip('/')}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return writer.read(spark).drop("batch_id")
