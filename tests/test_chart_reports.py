"""Daily chart, title words and request drift against SQL, hand cases and their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartpulse.functions.text import title_words
from chartpulse.operators.drift import feature_drift
from chartpulse.plans import outlook, streams
from chartpulse.sources.tables import read_table
from tests.oracle import assert_same, rows_spark


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_jobs_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same(streams.daily_chart(spark, data_dir), data_dir, streams.DAILY_CHART_SQL) > 0
    assert assert_same(outlook.title_word_impact(spark, data_dir), data_dir, outlook.TITLE_WORD_IMPACT_SQL) > 0


def test_late_observations_correct_written_days(spark, sf_small, tmp_path):
    stats = read_table(spark, sf_small, "video_stats")
    for part in (stats.where("hash(updated_at) % 3 <> 0"), stats.where("hash(updated_at) % 3 = 0")):  # the second is late on every day
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/video_stats.parquet")
        got = streams.daily_chart(spark, str(tmp_path), f"{tmp_path}/store")
    assert rows_spark(got) == rows_spark(streams.daily_chart(spark, sf_small)) != []


def test_title_words(spark):
    df = spark.createDataFrame([("İSTANBUL'da Işık ışık 4K! www.a.test/b",), (None,), ("  ",), ("Café x_y",)], "t string")
    assert [r[0] for r in df.select(title_words(F.col("t"))).collect()] == [["istanbul", "da", "işık", "ışık", "4k"], [], [], ["cafe", "x", "y"]]


def test_drift_against_all_shares(spark):
    rnd = np.random.default_rng(2)
    a, b = rnd.integers(0, 500, 700).astype(float), rnd.integers(100, 700, 300).astype(float)
    frame = lambda **c: spark.createDataFrame([tuple(None if np.isnan(x) else float(x) for x in r) for r in zip(*c.values())], ", ".join(f"{k} double" for k in c))
    training = frame(x=a, y=np.resize([1.0, 2, 3, 4], 700), z=np.full(700, np.nan))
    got = {r.feature: r for r in feature_drift(training, frame(p=b, q=np.resize([3.0, 4, 5, 6], 300), r=b), {"x": "p", "y": "q", "z": "r"}, buckets=7).collect()}
    want = max(abs((a <= x).mean() - (b <= x).mean()) for x in np.concatenate([a, b]))
    assert got["x"].max_distance == pytest.approx(want) and got["y"].max_distance == pytest.approx(0.5)
    assert (got["x"].training_median, got["x"].request_median, got["x"].n_requests) == (np.median(a), np.median(b), 300)
    assert (got["z"].max_distance, got["z"].training_median, got["z"].n_training) == (None, None, 0)


def test_request_drift_has_a_row_per_count(spark, sf_small):
    rows = outlook.request_drift(spark, sf_small).collect()
    assert len(rows) == 3 and all(r.n_training > 0 and r.n_requests > 0 and 0 <= r.max_distance <= 1 for r in rows)
