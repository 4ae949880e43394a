"""Forecast windows: counts against SQL, and no training label from the test month or later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartpulse.plans import forecast
from chartpulse.sources.tables import read_tables
from tests.oracle import assert_same, rows_spark

TABLES = ("video_stats", "videos", "channel_statistics_log", "title_embeddings", "thumbnail_embeddings")


@pytest.mark.parametrize("which", ["odd_dir"])
def test_counts_match_sql_and_metrics_are_shares(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = forecast.forecast_backtest(spark, data_dir, trees=2)
    counts = got.drop("test_accuracy", "test_auc")
    assert assert_same(counts, data_dir, forecast.FORECAST_COUNTS_SQL) > 3
    for r in got.collect():
        one_class = r.n_train_positive in (0, r.n_train)
        assert (r.test_accuracy is None) == one_class and (r.test_auc is None) == (one_class or r.n_test_positive in (0, r.n_test))
        assert all(m is None or 0 <= m <= 1 for m in (r.test_accuracy, r.test_auc))


def test_training_rows_do_not_see_the_future(spark, sf_mid):
    stats, videos, log, titles, images = read_tables(spark, sf_mid, *TABLES)
    month = dt.date(2024, 12, 1)
    begins = F.lit(month).cast("timestamp")
    columns = ["video_id", "label", *forecast.NUMERIC, "category_id"]
    whole, _ = forecast.window_of(forecast.entry_rows(stats, videos, log, titles, images), month)
    past, _ = forecast.window_of(forecast.entry_rows(stats.where(F.col("updated_at") < begins), videos, log.where(F.col("timestamp") < begins),
                                                     titles, images), month)
    assert rows_spark(whole.select(columns)) == rows_spark(past.select(columns)) != []
