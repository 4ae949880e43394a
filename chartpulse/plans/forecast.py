"""How well reaching the top 10 could have been forecast when a video entered the chart.

Training windows move forward in time. For each calendar month a model learns
from the videos that entered before it, labelled by what had been seen until
then, and is tested on the videos that entered in the month.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.ml import features as fx
from chartpulse.ml import training as tr
from chartpulse.operators import entries
from chartpulse.operators import evaluation as ev
from chartpulse.session import ensure_utc
from chartpulse.sources.sinks import store
from chartpulse.sources.tables import read_tables

NUMERIC = ["entry_position", "entry_view_count", "entry_like_count", "entry_comment_count", "hours_since_publish", "channel_total_view_count",
           "channel_subscriber_count", "channel_total_video_count", "channel_prior_videos", "channel_prior_top10"]
VECTORS = ["title_emb", "image_emb"]
RESULT_SCHEMA = ("test_month date, n_train bigint, n_train_positive bigint, n_test bigint, n_test_positive bigint, "
                 "test_accuracy double, test_auc double")


def one_per_video(df: DataFrame, *columns: str) -> DataFrame:
    """The smallest row of each video, so that repeated rows count once."""
    return df.groupBy("video_id").agg(F.min(F.struct(*columns)).alias("row")).select("video_id", "row.*")


def entry_rows(stats: DataFrame, videos: DataFrame, log: DataFrame, titles: DataFrame, images: DataFrame, threshold: int = 10) -> DataFrame:
    """Videos that entered below the top ranks: entry features, stored vectors, label, and when they first stood in the top (``first_top_at``)."""
    entered = entries.chart_entry_features(stats, videos, log).where(F.col("entry_position") > threshold)
    known = one_per_video(entered, "entry_at", *NUMERIC, "category_id", tr.LABEL)
    return known.join(entries.chart_entries(stats, threshold).select("video_id", "first_top_at"), "video_id") \
        .join(one_per_video(titles, "title_emb"), "video_id", "left").join(one_per_video(images, "image_emb"), "video_id", "left")


def window_of(rows: DataFrame, month: dt.date) -> tuple[DataFrame, DataFrame]:
    """Training and test rows for a month, with ``label``; training labels use only what was seen before it began."""
    start, after = (F.lit(day).cast("timestamp") for day in (month, (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)))
    seen = F.coalesce((F.col("first_top_at") < start).cast("double"), F.lit(0.0))
    test = rows.where((F.col("entry_at") >= start) & (F.col("entry_at") < after))
    return rows.where(F.col("entry_at") < start).withColumn("label", seen), test.withColumn("label", F.col(tr.LABEL).cast("double"))


def month_features(rows: DataFrame, month: dt.date, components: int) -> tuple[tuple, DataFrame | None, DataFrame | None]:
    """Counts of a month's window, and its training and test rows as model input (None where training rows hold one class).

    Filling, scaling and the main axes of both vectors come from the training rows.
    """
    train, test = window_of(rows, month)
    positive = F.count_if(F.col("label") == 1)
    n_test, test_positive = test.agg(F.count("*"), positive).first()
    n, n_positive, *stored = train.agg(F.count("*"), positive, *(F.count(v) for v in VECTORS)).first()
    counts = (month, n, n_positive, n_test, test_positive)
    if n_positive in (0, n):
        return counts, None, None
    train = tr.compact(train)
    parts = [fx.FeaturePreprocessor(scalarCols=NUMERIC, categoricalCol="category_id").fit(train).feature_array()]
    reducers = []
    for vector in (v for v, known in zip(VECTORS, stored) if known):
        scaled, name = fx.FeaturePreprocessor(vectorCols=[vector]).fit(train).feature_array(), f"scaled_{vector}"
        reducers.append((name, scaled, fx.OrientedPCA(name, min(components, n), center=False).fit(train.select(scaled.alias(name)))))
        parts.append(F.col(f"{name}_axes"))

    def featurize(df: DataFrame) -> DataFrame:
        for name, scaled, pca in reducers:
            df = pca.transform(df.withColumn(name, scaled), f"{name}_axes")
        return tr.compact(df.withColumn("features", array_to_vector(F.concat(*parts)))
                            .select("features", "label", tr.weight_column("pos", n - n_positive, n_positive).alias("weight")), narrow=True)

    inputs = featurize(train), featurize(test)
    train.unpersist()
    return counts, *inputs


def measure_month(counts: tuple, train: DataFrame | None, test: DataFrame | None, trees: int) -> tuple:
    """The result row of one month: boosted trees fitted on ``train``, measured on ``test``."""
    if train is None:
        return *counts, None, None
    scored = tr.scores_of(tr.gbt(trees, 3, 0.05).fit(train), test).select(F.col("label").cast("int"), "score").cache()
    result = *counts, ev.accuracy(scored).first()["accuracy"], ev.roc_auc(scored).first()["auc"]
    for cached in (train, test, scored):
        cached.unpersist()
    return result


def backtest(rows: DataFrame, trees: int = 100, components: int = 45) -> DataFrame:
    """One row per calendar month of ``entry_at`` but the earliest.

    Both metrics are NULL where the training rows hold one class, and the AUC
    also where the test rows do. Only the months and one result row for each reach
    the driver.
    """
    months = sorted(r[0] for r in rows.select(F.trunc("entry_at", "MM")).distinct().collect())[1:]
    with ThreadPoolExecutor(max_workers=max(1, min(len(months), tr.fit_concurrency(rows)))) as pool:
        # Features are made one month after the other (the principal components of MLlib fail in parallel threads); fits run side by side.
        fits = [pool.submit(measure_month, *month_features(rows, month, components), trees) for month in months]
        found = [fit.result() for fit in fits]
    return rows.sparkSession.createDataFrame(found, RESULT_SCHEMA)


def forecast_backtest(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """Month-by-month test of forecasting the top 10 from what was known at entry."""
    ensure_utc(spark)
    tables = read_tables(spark, data_dir, "video_stats", "videos", "channel_statistics_log", "title_embeddings", "thumbnail_embeddings")
    return backtest(store(entry_rows(*tables), "forecast_rows"), trees)


FORECAST_COUNTS_SQL = """
WITH first_seen AS (
  SELECT video_id, updated_at AS entry_at, current_position AS rank,
         row_number() OVER (PARTITION BY video_id ORDER BY updated_at, ingested_at, current_position NULLS LAST) AS k
  FROM video_stats WHERE updated_at IS NOT NULL),
entry AS (SELECT video_id, entry_at, date_trunc('month', entry_at) AS month FROM first_seen
          WHERE k = 1 AND rank > 10 AND video_id IN (SELECT video_id FROM videos)),
top AS (SELECT video_id, min(updated_at) AS at FROM video_stats WHERE current_position <= 10 GROUP BY 1),
months AS (SELECT DISTINCT month FROM entry WHERE month > (SELECT min(month) FROM entry))
SELECT CAST(m.month AS DATE) AS test_month, count(*) FILTER (WHERE e.month < m.month) AS n_train,
       count(*) FILTER (WHERE e.month < m.month AND t.at < m.month) AS n_train_positive,
       count(*) FILTER (WHERE e.month = m.month) AS n_test,
       count(*) FILTER (WHERE e.month = m.month AND t.video_id IS NOT NULL) AS n_test_positive
FROM months m CROSS JOIN entry e LEFT JOIN top t USING (video_id) GROUP BY 1
"""
