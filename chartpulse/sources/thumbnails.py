"""Downloading thumbnails and moving image files in and out of the image table.

Images are kept as a Parquet table (video_id, content) rather than as files:
file listings skip names starting with ``_``, and video ids can start with
one. ``import_folder`` and ``export_folder`` convert to and from a folder of
``<video_id>.jpg`` files, listing names directly.
"""

from __future__ import annotations

import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartpulse.session import ship_package

FETCH_SCHEMA = "video_id string, url string, status int, content binary, error string"
IMAGE_SCHEMA = "video_id string, content binary, run int"

# A fetcher takes a URL and a timeout in seconds and returns (status, body).
Fetcher = Callable[[str, float], tuple[int, bytes]]


def http_fetch(url: str, timeout: float) -> tuple[int, bytes]:
    """GET an http or https ``url``; the status and body, also of a refusal (raises on network errors)."""
    if not url.strip().lower().startswith(("http://", "https://")):
        raise ValueError("only http and https addresses are fetched")
    try:
        with urllib.request.urlopen(url.strip(), timeout=timeout) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as refusal:
        return refusal.code, refusal.read()


def fetch_images(urls: DataFrame, fetcher: Fetcher = http_fetch, timeout: float = 10.0) -> DataFrame:
    """One fetch attempt per (video_id, thumbnail_maxres) row, in Arrow batches on the executors.

    A failed request records its error and the job carries on.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for vid, url in zip(pdf["video_id"], pdf["thumbnail_maxres"]):
                try:
                    status, body = fetcher(url, timeout)
                    rows.append((vid, url, int(status), bytes(body), None))
                except Exception as exc:  # any failure of one download is recorded, not raised
                    rows.append((vid, url, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["video_id", "url", "status", "content", "error"])

    ship_package(urls.sparkSession)
    return urls.select("video_id", "thumbnail_maxres").mapInPandas(run, FETCH_SCHEMA)


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows written to ``path`` so far; none if nothing was."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stored_images(spark: SparkSession, store: str) -> DataFrame:
    """The images already stored under ``store``, one per video."""
    return _table(spark, f"{store}/images", IMAGE_SCHEMA)


def fetch_thumbnails(spark: SparkSession, urls: DataFrame, store: str, run_id: int | None = None,
                     fetcher: Fetcher = http_fetch, timeout: float = 10.0, portion_rows: int = 20_000) -> DataFrame:
    """Download thumbnails not yet stored, keep HTTP 200 bodies, and record every attempt.

    Videos are taken in portions of about ``portion_rows``. The images of a
    portion are in ``<store>/images`` before the next one starts, so a stopped
    run loses at most one portion; running again fetches only what is missing.
    Of several URLs for a video the first in text order is used. ``run_id``
    (default: the next free one) marks a run's rows; one already used is
    refused, so nothing stored earlier is replaced. Returns the attempts of this run.
    """
    log_schema = f"{FETCH_SCHEMA}, portion int, run int"
    last = _table(spark, f"{store}/attempts", log_schema).agg(F.max("run")).first()[0]
    if run_id is None:
        run_id = 0 if last is None else last + 1
    elif _table(spark, f"{store}/attempts", log_schema).where(F.col("run") == int(run_id)).take(1):
        raise ValueError(f"run id {run_id} was already used in {store}")
    todo = urls.where("video_id is not null").groupBy("video_id").agg(F.min("thumbnail_maxres").alias("thumbnail_maxres")) \
        .join(stored_images(spark, store), "video_id", "left_anti")
    portions = max(1, -(-todo.count() // portion_rows))
    portion_of = F.pmod(F.xxhash64("video_id"), F.lit(portions))
    for portion in range(portions):
        tried = fetch_images(todo.where(portion_of == portion), fetcher, timeout)
        tried.withColumns({"portion": F.lit(portion), "run": F.lit(int(run_id))}).write.mode("append").partitionBy("run").parquet(f"{store}/attempts")
        logged = _table(spark, f"{store}/attempts", log_schema).where((F.col("run") == int(run_id)) & (F.col("portion") == portion))
        logged.where(F.col("status") == 200).select("video_id", "content", "run").write.mode("append").partitionBy("run").parquet(f"{store}/images")
    return _table(spark, f"{store}/attempts", log_schema).where(F.col("run") == int(run_id)).drop("run", "portion")


def import_folder(spark: SparkSession, folder: str, extension: str = ".jpg") -> DataFrame:
    """Image table from a folder of ``<video_id><extension>`` files (names starting with '_' included)."""
    names = sorted(n for n in os.listdir(folder) if n.endswith(extension))
    paths = spark.createDataFrame([(n,) for n in names], "file_name string")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            data = []
            for name in pdf["file_name"]:
                with open(os.path.join(folder, name), "rb") as fh:
                    data.append(fh.read())
            yield pd.DataFrame({"video_id": [n.split(".", 1)[0] for n in pdf["file_name"]], "content": data})

    ship_package(spark)
    return paths.mapInPandas(read, "video_id string, content binary")


def export_folder(images: DataFrame, folder: str, extension: str = ".jpg") -> None:
    """Write each image as ``<folder>/<video_id><extension>``; files already there are left as they are."""
    def write(rows):
        os.makedirs(folder, exist_ok=True)
        for row in rows:
            try:
                with open(os.path.join(folder, f"{row['video_id']}{extension}"), "xb") as fh:
                    fh.write(bytes(row["content"] or b""))
            except FileExistsError:
                continue

    ship_package(images.sparkSession)
    images.foreachPartition(write)
