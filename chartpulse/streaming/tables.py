"""Keeping the rank-change, target and channel tables current as rows stream in.

Rank tables. Each micro-batch of observations is stored in an observation
store partitioned by (bucket, batch_id), where the bucket is a hash of the
video id. Writing a batch overwrites exactly its own (bucket, batch_id)
partitions, so replaying a batch after a failure writes the same files again.
The batch's videos, and no others, are then recomputed from all their stored
observations (late rows included, so earlier changes are revised, not only
appended to) and written under the batch's id. A reader takes each video's
rows from the newest batch that observed it. No step reads the partitions it
overwrites.

Channel table. The latest snapshot per channel is kept by Spark's own
streaming state (a per-channel maximum), so an older snapshot arriving later
never wins. Each batch's updated channels go to a log partitioned by
batch_id; the current table is the newest log row of each channel.

Restarting a stopped query with the same folder resumes from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chartpulse.operators import ranks
from chartpulse.schemas import CHANNEL_STATISTICS_LOG, VIDEO_STATS
from chartpulse.sources.tables import read_table

DEFAULT_BUCKETS = 64


def stream_path(data_dir: str, name: str) -> str:
    """Stream-source path of ``<data_dir>/<name>.parquet``.

    A folder of Parquet files is watched as is; a single file is matched by a
    glob that names exactly that file (file sources need a folder or a glob).
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    local = path.replace("file:", "", 1)
    if "://" not in path or path.startswith("file:"):
        if os.path.isdir(local):
            return path
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def bucket_of(col: str, buckets: int) -> F.Column:
    """Hash bucket of a key column, 0..buckets-1."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


class RankTableMaintainer:
    """foreachBatch handler that maintains ``position_changes`` and/or ``video_targets`` tables."""

    def __init__(self, store: str, videos: DataFrame, buckets: int = DEFAULT_BUCKETS,
                 changes: bool = True, targets: bool = True, threshold: int = 10):
        self.store, self.videos, self.buckets = store.rstrip("/"), videos, buckets
        self.changes, self.targets, self.threshold = changes, targets, threshold

    @property
    def observations_path(self) -> str:
        return f"{self.store}/observations"

    @property
    def changes_path(self) -> str:
        return f"{self.store}/position_changes"

    @property
    def targets_path(self) -> str:
        return f"{self.store}/video_targets"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        obs = (batch.where(F.col("video_id").isNotNull())
                    .withColumn("bucket", bucket_of("video_id", self.buckets))
                    .withColumn("batch_id", F.lit(int(batch_id))))
        _overwrite_partitions(obs, self.observations_path, "bucket", "batch_id")
        try:
            stored = spark.read.parquet(self.observations_path)
        except AnalysisException:  # nothing observed yet
            return
        own = stored.where(F.col("batch_id") == int(batch_id))
        touched = [r["bucket"] for r in own.select("bucket").distinct().collect()]
        history = (stored.where(F.col("bucket").isin(touched))
                         .join(own.select("video_id").distinct(), "video_id", "left_semi").drop("bucket", "batch_id"))
        if self.changes:
            self._write(ranks.position_changes(history, self.videos), self.changes_path, batch_id)
        if self.targets:
            self._write(ranks.video_targets(ranks.change_history(history), self.threshold), self.targets_path, batch_id)

    def _write(self, rows: DataFrame, path: str, batch_id: int) -> None:
        _overwrite_partitions(rows.withColumn("batch_id", F.lit(int(batch_id))), path, "batch_id")


def run_rank_stream(spark: SparkSession, data_dir: str, store: str, buckets: int = DEFAULT_BUCKETS,
                    changes: bool = True, targets: bool = True, files_per_trigger: int | None = None):
    """Consume every available observation file into the rank tables, then stop.

    Calling it again with the same ``store`` resumes from the checkpoint and
    processes only files that arrived since. ``store`` is the maintainer's own
    folder: partitions it wrote earlier are replaced as the tables are revised,
    so give it a folder used for nothing else.
    """
    videos = read_table(spark, data_dir, "videos")
    source = spark.readStream.schema(VIDEO_STATS)
    if files_per_trigger:
        source = source.option("maxFilesPerTrigger", files_per_trigger)
    stream = source.parquet(stream_path(data_dir, "video_stats"))
    handler = RankTableMaintainer(store, videos, buckets, changes, targets)
    query = (stream.writeStream.foreachBatch(handler)
                   .option("checkpointLocation", f"{store.rstrip('/')}/_checkpoint")
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    return handler


def read_rank_table(handler: RankTableMaintainer, path: str, schema) -> DataFrame:
    """The maintained table under ``path``: each video's rows of its newest batch (no rows when nothing was written)."""
    spark = handler.videos.sparkSession
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    newest = spark.read.parquet(handler.observations_path).groupBy("video_id").agg(F.max("batch_id").alias("batch_id"))
    return table.join(newest, ["video_id", "batch_id"], "left_semi").select(*[f.name for f in schema.fields])


class ChannelLogWriter:
    """foreachBatch handler appending each batch's updated channels under its own batch_id partition."""

    def __init__(self, store: str):
        self.log_path = f"{store.rstrip('/')}/channel_log"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(int(batch_id)))
        _overwrite_partitions(out, self.log_path, "batch_id")


def run_channel_stream(spark: SparkSession, data_dir: str, store: str, files_per_trigger: int | None = None):
    """Stream snapshots into the per-channel latest table (state kept by the streaming aggregate)."""
    source = spark.readStream.schema(CHANNEL_STATISTICS_LOG)
    if files_per_trigger:
        source = source.option("maxFilesPerTrigger", files_per_trigger)
    snaps = (source.parquet(stream_path(data_dir, "channel_statistics_log"))
                   .where(F.col("timestamp").isNotNull() & F.col("channel_id").isNotNull()))
    best = snaps.groupBy("channel_id").agg(
        F.max(F.struct("timestamp", "subscriber_count", "view_count", "video_count")).alias("s"))
    writer = ChannelLogWriter(store)
    query = (best.writeStream.outputMode("update").foreachBatch(writer)
                 .option("checkpointLocation", f"{store.rstrip('/')}/_checkpoint")
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    return writer


def read_channel_table(spark: SparkSession, writer: ChannelLogWriter) -> DataFrame:
    """Current table: the newest logged row of each channel."""
    logged = spark.read.parquet(writer.log_path)
    newest = logged.groupBy("channel_id").agg(F.max_by("s", "batch_id").alias("s"))
    return newest.select("channel_id", F.col("s.view_count").alias("channel_total_view_count"),
                         F.col("s.subscriber_count").alias("channel_subscriber_count"),
                         F.col("s.video_count").alias("channel_total_video_count"),
                         F.col("s.timestamp").alias("channel_stats_timestamp"))
