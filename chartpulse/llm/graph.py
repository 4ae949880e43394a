"""Connected components of an edge table, without gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it reaches: ``node, component``.

    Alternates the large-star and small-star steps until the edges no longer
    change; each step is written under ``folder``, so lost executors cost one
    step. A hub's edges are joined, not collected.
    """
    spark = edges.sparkSession
    edges.write.parquet(f"{folder}/edges")  # they are read several times
    edges = spark.read.schema("a bigint, b bigint").parquet(f"{folder}/edges")
    digest = None
    for step in range(64):
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.greatest("b", "low").alias("a"), F.col("low").alias("b")).union(
            low.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        small.write.parquet(f"{folder}/step-{step}")
        edges = spark.read.schema("a bigint, b bigint").parquet(f"{folder}/step-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == digest:
            break
        digest = now
    # Now every node but a component's smallest has one edge, to that smallest.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
