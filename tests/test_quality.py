"""Median operators against brute force, and the approximate medians' stated rank-error law."""

import math

import numpy as np
import pytest

from chartpulse.operators import quality
from chartpulse.plans import modelling


def test_exact_medians_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for k in range(12):
        n = int(rng.integers(1, 60))
        vals = rng.integers(-5, 6, size=n).astype(float) if k % 3 == 0 else rng.normal(size=n)
        rows += [(f"k{k}", float(v)) for v in vals]
        rows += [(f"k{k}", None), (f"k{k}", float("nan"))]
    rows += [("empty", None), ("empty", float("nan"))]
    df = spark.createDataFrame(rows, "feature string, value double")
    got = {r["feature"]: r["median"] for r in quality.exact_medians(df).collect()}
    for k in {r[0] for r in rows}:
        vals = [v for f, v in rows if f == k and v is not None and not math.isnan(v)]
        if vals:
            assert got[k] == pytest.approx(float(np.median(vals)), abs=1e-12), k
        else:
            assert got[k] is None


def test_exact_medians_small_sketch_still_exact(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(size=2001).tolist()
    df = spark.createDataFrame([("x", v) for v in vals], "feature string, value double")
    got = quality.exact_medians(df, accuracy=10, margin=0.0).first()["median"]
    assert got == pytest.approx(float(np.median(vals)), abs=1e-12)


def test_approx_medians_rank_error(spark, sf_mid):
    out = {r["feature"]: r["approx_median"] for r in modelling.approx_feature_medians(spark, sf_mid).collect()}
    table = modelling.stored_modelling_table(spark, sf_mid).toPandas()
    assert len(out) == 3 + 768
    cols = {"channel_subscriber_count": table["channel_subscriber_count"],
            "title_emb_5": table["title_emb"].map(lambda a: float(a[5]))}
    for name, series in cols.items():
        v = series.dropna().astype(float).to_numpy()
        m = out[name]
        assert m in set(v.tolist())
        assert (v <= m).sum() >= 0.49 * len(v) and (v >= m).sum() >= 0.49 * len(v)
