"""Jobs that turn the modelling table and the image vectors into model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.ml import features as fx
from chartpulse.operators import multimodal as mm
from chartpulse.operators import ranks
from chartpulse.plans.modelling import MODEL_INPUTS, modelling_frame, stored_modelling_table
from chartpulse.schemas import CHANNEL_COUNTS
from chartpulse.session import ensure_utc
from chartpulse.sources.sinks import store
from chartpulse.sources.tables import read_table

DYNAMICS_FOR_SCORING = ("total_hours", "total_rise_steps", "total_fall_steps")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the modelling table, exact per label value."""
    return fx.stratified_split(stored_modelling_table(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled, standardised counts and title elements plus the one-hot category, fitted on all rows."""
    table = stored_modelling_table(spark, data_dir)
    prep = fx.FeaturePreprocessor(scalarCols=list(CHANNEL_COUNTS), vectorCols=["title_emb"],
                                  categoricalCol="category_id").fit(table)
    out = table.select("video_id", prep.feature_array().alias("features"))
    return store(out, "feature_matrix")


def title_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top min(50, rows) principal components of the standardised title vectors."""
    table = stored_modelling_table(spark, data_dir)
    prep = fx.FeaturePreprocessor(vectorCols=["title_emb"]).fit(table)
    scaled = table.select("video_id", prep.feature_array().alias("title_std")).cache()
    n = scaled.count()
    pca = fx.OrientedPCA("title_std", min(50, n), center=False).fit(scaled)
    return store(pca.transform(scaled, "title_pcs").select("video_id", "title_pcs"), "title_pca")


def _image_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "thumbnail_embeddings")


def thumbnail_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """pca1 and pca2 of the centred image vectors, axes oriented by their largest loading."""
    images = _image_vectors(spark, data_dir).cache()
    pca = fx.OrientedPCA("image_emb", 2, center=True).fit(images)
    pcs = pca.transform(images, "_p")
    return pcs.select("video_id", F.col("_p")[0].alias("pca1"),
                      F.coalesce(F.col("_p")[1], F.lit(0.0)).alias("pca2"))


def thumbnail_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten visual styles of the raw image vectors (k-means, refined to a stable partition)."""
    images = _image_vectors(spark, data_dir).cache()
    centres = fx.stable_kmeans(images, "image_emb", k=10, seed=42)
    return images.select("video_id", fx.nearest_centre(F.col("image_emb"), centres).alias("thumbnail_cluster"))


def image_features(spark: SparkSession, data_dir: str) -> fx.ImageFeatures:
    """Image-feature model fitted on every stored image vector."""
    return fx.ImageFeatures.fit_from(_image_vectors(spark, data_dir).cache(), "image_emb")


def thumbnail_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video that moved and has an image vector: its thumbnail cluster, trend endpoints and dynamics."""
    ensure_utc(spark)
    stats, videos, images = (read_table(spark, data_dir, n) for n in MODEL_INPUTS[:3])
    model = image_features(spark, data_dir)
    history = ranks.change_history(stats)
    visual = mm.visual_table(ranks.trend_endpoints(history, videos), images)
    dyn = ranks.trend_dynamics(history)
    out = (visual.join(dyn, "video_id")
                 .select("video_id", model.cluster().alias("thumbnail_cluster"), "start_position", "end_position",
                         "net_change", "avg_hourly_change", "total_hours", "avg_rise_speed", "avg_fall_speed"))
    return store(out, "thumbnail_trend_table")


def scoring_training_frame(spark: SparkSession, data_dir: str, model: fx.ImageFeatures | None = None,
                           vectors: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The modelling table plus thumbnail cluster, pca1, pca2 and three trend-dynamics columns."""
    model = model or image_features(spark, data_dir)
    table = modelling_frame(spark, data_dir, vectors=vectors)
    stats = read_table(spark, data_dir, "video_stats")
    dyn = ranks.trend_dynamics(ranks.change_history(stats)).select("video_id", *DYNAMICS_FOR_SCORING)
    p1, p2 = model.components()
    return (table.withColumn("thumbnail_cluster", model.cluster())
                 .withColumn("pca1", p1).withColumn("pca2", p2)
                 .join(dyn, "video_id", "left")
                 .select(*mm.MODELLING_COLUMNS, "thumbnail_cluster", "pca1", "pca2", *DYNAMICS_FOR_SCORING))


def scoring_training_table(spark: SparkSession, data_dir: str, model: fx.ImageFeatures | None = None,
                           vectors: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The scoring training table, written once and read back."""
    return store(scoring_training_frame(spark, data_dir, model, vectors), "scoring_training_table")

