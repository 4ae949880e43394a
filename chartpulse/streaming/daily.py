"""The chart's history by day, corrected as late observations arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartpulse.operators.entries import nulls_last
from chartpulse.schemas import VIDEO_STATS
from chartpulse.streaming.tables import stream_path

DAY = "chart_date date, video_id string, observations bigint, first_position int, best_position int, last_position int, view_count bigint"


def day_rows(observations: DataFrame) -> DataFrame:
    """One row per video and day of observations that carry ``chart_date``; rows repeated whole count once."""
    place = F.when(F.col("current_position").isNotNull(), nulls_last("updated_at", "ingested_at", "current_position"))
    return observations.distinct().groupBy("chart_date", "video_id").agg(
        F.count("*").alias("observations"), F.min(place)["current_position"].alias("first_position"), F.min("current_position").alias("best_position"),
        F.max(place)["current_position"].alias("last_position"), F.max("view_count").alias("view_count"))


def with_views_gained(days: DataFrame) -> DataFrame:
    """Add the change of ``view_count`` since the video's row before; a video has one row a day, so its window is small."""
    before = F.lag("view_count").over(Window.partitionBy("video_id").orderBy("chart_date"))
    return days.withColumn("views_gained", F.col("view_count") - before)


class DailyChartWriter:
    """foreachBatch handler: store a batch's observations by day, then write anew the days it touched.

    Both tables are partitioned by day. A batch replaces its own observations and
    whole days derived from all stored observations, so running it again changes
    nothing. Views gained are taken when the table is read: a late day also
    corrects the row after it.
    """

    def __init__(self, store: str):
        self.observations, self.days = f"{store.rstrip('/')}/observations", f"{store.rstrip('/')}/days"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        dated = batch.where("updated_at is not null and video_id is not null").withColumn("chart_date", F.to_date("updated_at"))
        self._replace(dated.withColumn("batch_id", F.lit(int(batch_id))), self.observations, "chart_date", "batch_id")
        spark = batch.sparkSession
        stored = spark.read.schema(dated.schema.add("batch_id", "integer")).parquet(self.observations)
        touched = [r.chart_date for r in stored.where(F.col("batch_id") == int(batch_id)).select("chart_date").distinct().collect()]
        if touched:
            self._replace(day_rows(stored.where(F.col("chart_date").isin(touched)).drop("batch_id")), self.days, "chart_date")

    @staticmethod
    def _replace(rows: DataFrame, path: str, *by: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def run_daily_chart(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Take in all observations that arrived since the last run with the same ``store``; return the whole daily chart.

    ``store`` is the job's own folder; days in it are replaced as they are corrected.
    """
    writer = DailyChartWriter(store)
    spark.readStream.schema(VIDEO_STATS).parquet(stream_path(data_dir, "video_stats")).writeStream.foreachBatch(writer) \
        .option("checkpointLocation", f"{store.rstrip('/')}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return with_views_gained(spark.read.schema(DAY).parquet(writer.days))
