"""Entry features against SQL and their time laws; neighbours against exact search; alerts across restarts."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartpulse.operators.entries import chart_entry_features
from chartpulse.operators.neighbours import nearest_neighbours
from chartpulse.plans import outlook, streams
from chartpulse.sources.tables import read_tables
from chartpulse.streaming.alerts import run_alert_stream
from tests.oracle import assert_same, rows_spark


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_jobs_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same(outlook.chart_entry_features(spark, data_dir), data_dir, outlook.CHART_ENTRY_FEATURES_SQL) > 0
    assert assert_same(streams.top10_alerts_stream(spark, data_dir), data_dir, streams.TOP10_ALERTS_SQL) > 0


def test_later_rows_change_only_the_label(spark, sf_small):
    stats, videos, log = read_tables(spark, sf_small, "video_stats", "videos", "channel_statistics_log")
    cut = F.lit(dt.datetime(2024, 12, 1)).cast("timestamp")
    early = chart_entry_features(stats.where(F.col("updated_at") < cut), videos, log.where(F.col("timestamp") < cut)).drop("did_it_reach_the_top10")
    whole = chart_entry_features(stats, videos, log, target_rows=20)  # channels cut into many slices
    assert rows_spark(early) == rows_spark(whole.where(F.col("entry_at") < cut).drop("did_it_reach_the_top10")) != []


def test_neighbours_against_exact_search(spark):
    rnd = np.random.default_rng(4)
    middle = rnd.normal(0, 3, (12, 24))
    v = middle[rnd.integers(0, 12, 3000)] + rnd.normal(0, 1, (3000, 24))
    v[:40] = v[0]  # a group of equal vectors, larger than the list
    rows = [(f"v{i}", x.tolist()) for i, x in enumerate(v)] + [("short", [1.0]), ("none", None), ("nan", [float("nan")] * 24)]
    df = spark.createDataFrame(rows, "video_id string, image_emb array<double>")
    exact = np.sqrt(np.maximum((v * v).sum(1)[:, None] + (v * v).sum(1) - 2 * v @ v.T, 0))
    np.fill_diagonal(exact, np.inf)
    best = np.sort(exact, axis=1)[:, :10]
    for candidates in (10_000, 600):  # all vectors, and a fifth of them
        got = nearest_neighbours(df, "video_id", "image_emb", 24, candidates=candidates).collect()
        assert len(got) == 30_000 == len({(r.id, r.neighbour_id) for r in got}) == len({(r.id, r["rank"]) for r in got})
        assert all(r.id != r.neighbour_id for r in got)
        near = np.mean([r.distance <= 1.05 * best[int(r.id[1:]), r["rank"] - 1] + 0.001 for r in got])
        assert near == 1 if candidates > 3000 else near >= 0.99
        assert all(abs(r.distance - exact[int(r.id[1:]), int(r.neighbour_id[1:])]) < 1e-4 for r in got[:2000])
    assert nearest_neighbours(df.limit(0), "video_id", "image_emb", 24).count() == 0
    assert nearest_neighbours(df.limit(3), "video_id", "image_emb", 24).count() == 6


def test_similar_thumbnails_columns(spark, sf_small):
    got = outlook.similar_thumbnails(spark, sf_small)
    n = spark.read.parquet(f"{sf_small}/thumbnail_embeddings.parquet").count()
    assert got.columns == ["video_id", "neighbour_rank", "neighbour_id", "distance", "neighbour_reached_top10"]
    assert got.count() == n * min(10, n - 1)


def test_alerts_are_raised_once_across_restarts(spark, sf_small, tmp_path):
    stats, videos = read_tables(spark, sf_small, "video_stats", "videos")
    videos.write.parquet(f"{tmp_path}/videos.parquet")
    cuts = [dt.datetime(2000, 1, 1), dt.datetime(2024, 10, 15), dt.datetime(2024, 12, 20), dt.datetime(2100, 1, 1)]
    seen = []
    for lo, hi in zip(cuts, cuts[1:]):
        part = stats.where((F.col("ingested_at") >= F.lit(lo)) & (F.col("ingested_at") < F.lit(hi)))
        part.union(part.limit(50)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/video_stats.parquet")
        now = rows_spark(run_alert_stream(spark, str(tmp_path), f"{tmp_path}/store"))
        assert set(seen) <= set(now)  # an alert never changes
        seen = now
    assert seen == rows_spark(streams.top10_alerts_stream(spark, sf_small))
    assert len({r[0] for r in seen}) == len(seen) > 0
