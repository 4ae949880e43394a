"""Feature jobs checked against brute-force numpy versions and their stated laws."""

import numpy as np
import pyarrow as pa
import pytest
from chartpulse.plans import features as jobs
from chartpulse.plans.modelling import modelling_frame


@pytest.fixture(scope="module")
def table(spark, sf_mid):
    return modelling_frame(spark, sf_mid).cache()


def test_feature_matrix_matches_numpy(spark, sf_mid, table):
    got = {r["video_id"]: np.array(r["features"]) for r in jobs.feature_matrix(spark, sf_mid).collect()}
    pdf = table.select("video_id", "channel_subscriber_count", "channel_total_view_count",
                       "channel_total_video_count", "title_emb", "category_id").toPandas()
    counts = pdf[["channel_subscriber_count", "channel_total_view_count", "channel_total_video_count"]]
    x = np.hstack([counts.to_numpy(dtype=float), np.vstack(pdf["title_emb"].to_numpy()).astype(float)])
    med = np.nanmedian(x, axis=0)
    x = np.where(np.isnan(x), med, x)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    cats = pdf["category_id"]
    mode = sorted(cats.dropna().value_counts().items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    cats = cats.fillna(mode)
    levels = sorted(cats.unique())
    onehot = np.array([[1.0 if c == lvl else 0.0 for lvl in levels[1:]] for c in cats])
    want = np.hstack([z, onehot]) if len(levels) > 1 else z
    for i, vid in enumerate(pdf["video_id"]):
        assert np.allclose(got[vid], want[i], atol=1e-6)


def test_title_pca_laws(spark, sf_mid):
    rows = jobs.title_pca(spark, sf_mid).collect()
    m = np.array([r["title_pcs"] for r in rows])
    assert m.shape[1] == min(50, len(rows))
    var = m.var(axis=0)
    assert np.all(np.diff(var) <= 1e-6 * max(1.0, var[0]))


def test_thumbnail_pca_laws(spark, sf_mid):
    rows = jobs.thumbnail_pca(spark, sf_mid).collect()
    p = np.array([[r["pca1"], r["pca2"]] for r in rows])
    assert np.allclose(p.mean(axis=0), 0, atol=1e-6)
    assert p[:, 0].var() >= p[:, 1].var()


def test_clusters_are_stable(spark, sf_mid):
    out = jobs.thumbnail_clusters(spark, sf_mid).toPandas()
    emb = spark.read.parquet(f"{sf_mid}/thumbnail_embeddings.parquet").toPandas()
    df = out.merge(emb, on="video_id")
    x = np.vstack(df["image_emb"].to_numpy()).astype(float)
    c = df["thumbnail_cluster"].to_numpy()
    assert set(c) == set(range(10))
    means = np.vstack([x[c == j].mean(axis=0) for j in range(10)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), c]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)
