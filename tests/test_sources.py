"""Sources and sinks: round trips through fresh folders, with quotes, line breaks and '_' ids."""

import datetime as dt
import os
import sqlite3
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartpulse.functions.vectors import align_features, narrow_embedding, select_features, widen_embedding
from chartpulse.ml.encoders import pool_tokens
from chartpulse.sources.csv import scan_csv
from chartpulse.sources.sinks import sink_csv
from chartpulse.sources.sqlite import scan_sqlite
from chartpulse.sources.thumbnails import export_folder, fetch_thumbnails, import_folder, stored_images

SCHEMA = T.StructType([T.StructField("video_id", T.StringType()), T.StructField("title", T.StringType()),
                       T.StructField("current_position", T.IntegerType()),
                       T.StructField("updated_at", T.TimestampType())])


def test_sqlite_scan_in_rowid_ranges(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sqlite-"), "chart.db")
    rows = [(f"_v{i}" if i % 3 == 0 else f"v{i}", f'say "hi" {i}', i % 7 or None,
             "2025-01-02 03:04:05" if i % 5 else "not a time") for i in range(50)]
    with sqlite3.connect(path) as con:
        con.execute("CREATE TABLE video_stats (video_id TEXT, title TEXT, current_position INTEGER, updated_at TEXT)")
        con.executemany("INSERT INTO video_stats VALUES (?, ?, ?, ?)", rows)
    df = scan_sqlite(spark, path, "video_stats", SCHEMA, partitions=4)
    assert df.rdd.getNumPartitions() == 4
    got = sorted((r["video_id"], r["title"], r["current_position"], r["updated_at"]) for r in df.collect())
    want = sorted((v, t, p, dt.datetime(2025, 1, 2, 3, 4, 5) if u != "not a time" else None) for v, t, p, u in rows)
    assert got == want


def test_csv_round_trip(spark):
    rows = [("_a", 'quote " and, comma', 1, dt.datetime(2025, 1, 1)), ("b", "line\nbreak", None, None),
            ("-c", None, 3, dt.datetime(2025, 2, 1, 12))]
    df = spark.createDataFrame(rows, SCHEMA)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    sink_csv(df, out)
    back = scan_csv(spark, out, SCHEMA, required=["video_id"])
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(ValueError):
        scan_csv(spark, out, SCHEMA, required=["missing_column"])


def test_image_folder_round_trip_keeps_underscore_ids(spark):
    images = spark.createDataFrame([("_abc", b"\xff\xd8\xffdata"), ("-x", b""), ("plain", b"\x89PNG")],
                                   "video_id string, content binary")
    folder = tempfile.mkdtemp(prefix="imgs-")
    with open(os.path.join(folder, "keep.jpg"), "wb") as fh:
        fh.write(b"already here")
    export_folder(images, folder)
    export_folder(images.limit(1).withColumn("content", F.lit(b"changed")), folder)
    with open(os.path.join(folder, "keep.jpg"), "rb") as fh:
        assert fh.read() == b"already here"
    back = import_folder(spark, folder).where(F.col("video_id") != "keep")
    assert sorted((r[0], bytes(r[1])) for r in back.collect()) == sorted((r[0], bytes(r[1])) for r in images.collect())


def test_fetch_keeps_successes_and_resumes(spark):
    calls = []

    def fake_fetch(url, timeout):
        calls.append(url)
        if "missing" in url:
            return 404, b"not found"
        if "broken" in url:
            raise OSError("connection reset")
        return 200, url.encode()

    urls = spark.createDataFrame([("a", "http://img.test/a"), ("b", "http://img.test/missing"),
                                  ("c", "http://img.test/broken"), ("_d", " http://img.test/d ")],
                                 "video_id string, thumbnail_maxres string")
    store = tempfile.mkdtemp(prefix="fetch-")
    first = {r["video_id"]: r for r in fetch_thumbnails(spark, urls, store, 0, fake_fetch).collect()}
    assert first["a"]["status"] == 200 and first["b"]["status"] == 404 and first["c"]["error"]
    stored = {r["video_id"] for r in spark.read.parquet(f"{store}/images").collect()}
    assert stored == {"a", "_d"}
    second = {r["video_id"] for r in fetch_thumbnails(spark, urls, store, 1, fake_fetch).collect()}
    assert second == {"b", "c"}
    with pytest.raises(ValueError):
        fetch_thumbnails(spark, urls, store, 1, fake_fetch)


def test_widen_narrow_align_select(spark):
    df = spark.createDataFrame([("v", [1.0, 2.0, 3.0], 5, "x")], "video_id string, e array<float>, n int, c string")
    wide = widen_embedding(df, "e", 3)
    assert wide.columns == ["video_id", "n", "c", "e_0", "e_1", "e_2"]
    back = narrow_embedding(wide, "e")
    assert back.first()["e"] == [1.0, 2.0, 3.0]
    aligned = align_features(wide, ["e_2", "n", "absent"], {"absent": 7})
    assert aligned.columns == ["e_2", "n", "absent"] and aligned.first()["absent"] == 7
    numeric, cats = select_features(wide.withColumn("k", F.lit(3)), ["n", "c", "nope"], ["e_"], categorical=["k"])
    assert numeric == ["n", "e_0", "e_1", "e_2"] and cats == ["c"]


def test_pool_tokens(spark):
    df = spark.createDataFrame([([[1.0, 2.0], [3.0, 4.0], [9.0, 9.0]], [1, 1, 0])],
                               "s array<array<double>>, m array<int>")
    row = df.select(pool_tokens(F.col("s"), F.col("m"), "mean").alias("mean"),
                    pool_tokens(F.col("s"), F.col("m"), "cls").alias("cls")).first()
    assert row["mean"] == [2.0, 3.0] and row["cls"] == [1.0, 2.0]
    with pytest.raises(ValueError):
        pool_tokens(F.col("s"), F.col("m"), "max")


def test_stopped_download_loses_one_portion(spark, tmp_path):
    store, calls = str(tmp_path / "images"), tmp_path / "calls"
    urls = spark.createDataFrame([(f"v{i}", f"https://img.test/{i}.jpg") for i in range(40)] * 2, "video_id string, thumbnail_maxres string")

    def fetcher_that_stops(limit):
        class Stopped(BaseException):
            """Ends the task, as a lost machine would."""

        def fetch(url, timeout):
            with open(calls, "a+") as seen:
                seen.seek(0)
                if len(seen.read().split()) >= limit:
                    raise Stopped
                seen.write(url + "\n")
            return 200, url.encode()
        return fetch

    with pytest.raises(Exception, match="Stopped"):
        fetch_thumbnails(spark, urls.coalesce(1), store, fetcher=fetcher_that_stops(30), portion_rows=8)
    kept = {r.video_id for r in stored_images(spark, store).collect()}
    before = calls.read_text().split()
    assert len(before) == 30 and 10 <= len(kept) < 30
    fetch_thumbnails(spark, urls, store, fetcher=fetcher_that_stops(1000), portion_rows=8)
    again = calls.read_text().split()[30:]
    assert sorted(again) == sorted(f"https://img.test/{i}.jpg" for i in range(40) if f"v{i}" not in kept)
    assert sorted(r.video_id for r in stored_images(spark, store).collect()) == sorted(f"v{i}" for i in range(40))
