"""Rows that come in one piece are spread over tasks."""

from pyspark.sql import functions as F

from chartpulse.sources.tables import read_table, spread


def test_vector_table_in_one_file_is_spread_over_tasks(spark, tmp_path):
    rows = spark.range(5_000).select(F.col("id").cast("string").alias("video_id"), F.array(F.col("id").cast("float")).alias("image_emb"))
    rows.coalesce(1).write.parquet(str(tmp_path / "thumbnail_embeddings.parquet"))
    table = read_table(spark, str(tmp_path), "thumbnail_embeddings")
    sizes = [r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5_000 and max(sizes) <= 2_001
    assert table.distinct().count() == 5_000


def test_small_pieces_are_left_as_they_are(spark):
    assert spread(spark.range(100, numPartitions=3)).rdd.getNumPartitions() == 3
