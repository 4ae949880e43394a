"""Stand-in encoders: shapes, zeros for blank titles, unit length otherwise, NULL for unreadable images."""

import numpy as np

from chartpulse.ml.encoders import ByteHistogramImageEncoder, HashingTitleEncoder


def test_title_encoder(spark):
    df = spark.createDataFrame([("a", "Pazar komik sokak (Canlı)!!"), ("b", "   "), ("c", None), ("d", "🔥🔥")],
                               "video_id string, title string")
    out = {r["video_id"]: np.array(r["title_emb"]) for r in HashingTitleEncoder().encode(df).collect()}
    assert all(v.shape == (768,) for v in out.values())
    assert abs(np.linalg.norm(out["a"]) - 1.0) < 1e-6
    for k in ("b", "c", "d"):
        assert not out[k].any()


def test_image_encoder(spark):
    # Made-up file bytes: a JPEG and a PNG signature around filler, an HTML error page, an empty file.
    jpeg = b"\xff\xd8\xff\xe0" + bytes(range(256)) * 4
    png = b"\x89PNG\r\n\x1a\n" + b"\x00" * 100
    df = spark.createDataFrame([("j", jpeg), ("p", png), ("h", b"<html>error</html>"), ("e", b"")],
                               "video_id string, content binary")
    out = {r["video_id"]: r["image_emb"] for r in ByteHistogramImageEncoder().encode(df).collect()}
    assert len(out["j"]) == 768 and abs(np.linalg.norm(out["j"]) - 1.0) < 1e-5
    assert len(out["p"]) == 768
    assert out["h"] is None and out["e"] is None
