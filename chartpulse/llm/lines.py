"""Removal of repeated line runs by prefix doubling over line ids.

Every line is a suffix start in the sequence of line ids. A step names each
suffix by its first ``h`` lines, from the names of its two halves; suffixes
with equal names are an interval of the suffix array whose common prefix has at
least ``h`` lines. Suffixes whose name is unique leave, so a step handles only
what is still repeated, and doubling ends when nothing is. The intervals of all
steps, laid over each other, give the maximal repeated runs. Runs too short in
lines count if they have enough words, so long single lines go and short stock
lines stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartpulse.session import run_folder, ship_package


def repeated_lines(lines: DataFrame, least: int, least_words: int, folder: str) -> DataFrame:
    """Later copies of repeated line runs: ``doc, start, n, first_doc, first_start``.

    ``lines`` has ``doc`` (orderable), ``at`` (position), ``name`` (line id) and ``words`` (their number).
    ``n`` doubles from ``least``; a longer run appears as overlapping rows.
    Runs of fewer than ``least`` lines are included if they have ``least_words`` words.
    """
    spark = lines.sparkSession
    place = F.struct("doc", "at")

    def shared(rows: DataFrame) -> DataFrame:
        """Only the rows whose name occurs more than once, with the name's first place."""
        groups = rows.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
        return rows.join(groups.drop("times"), "name")

    own = Window.partitionBy("doc").orderBy("at")
    ahead = lambda k, column="name": F.first(column).over(own.rangeBetween(k, k))
    # The first names cover up to ``least`` lines at once.
    rows = shared(lines).select("doc", "at", "name", "words", *[ahead(k, c).alias(f"{c}{k}") for k in range(1, least) for c in ("name", "words")])
    names, words, runs = [F.col("name")], F.col("words"), []
    for n in range(1, least + 1):
        if n > 1:
            names.append(F.col(f"name{n - 1}"))
            words = words + F.col(f"words{n - 1}")
        enough = words.isNotNull() if n == least else words >= least_words  # null if a line of the run is not repeated
        runs.append(F.when(enough, F.struct(F.lit(n).alias("n"), F.xxhash64(F.lit(n), *names).alias("name"))))
    rows = shared(rows.select("doc", "at", F.explode(F.array_compact(F.array(*runs))).alias("run")).select("doc", "at", "run.*"))
    found, h = None, least
    while True:
        rows.write.parquet(f"{folder}/prefix-{h}")
        rows = spark.read.parquet(f"{folder}/prefix-{h}")
        later = rows.where(place != F.col("first")).select(
            "doc", F.col("at").alias("start"), "n", F.col("first.doc").alias("first_doc"), F.col("first.at").alias("first_start"))
        found = later if found is None else found.union(later)
        if rows.isEmpty():
            return found
        doubled = rows.where(F.col("n") == h).select("doc", "at", "name", ahead(h).alias("next")).where("next is not null")
        rows = shared(doubled.select("doc", "at", F.lit(2 * h).alias("n"), F.xxhash64("name", "next").alias("name")))
        h *= 2


def drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row columns..., text, runs) -> the same columns with the runs' lines cut out, and the number of lines removed."""
    for batch in batches:
        texts, removed = [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            text = text.as_py()
            if runs.is_valid:
                lines = text.split("\n")
                change = np.zeros(len(lines) + 1, np.int64)
                for run in runs.as_py():
                    change[run["start"]] += 1
                    change[run["start"] + run["n"]] -= 1
                gone = np.cumsum(change)[:-1] > 0
                text = "\n".join(line for line, cut in zip(lines, gone) if not cut)
                removed.append(int(gone.sum()))
            else:
                removed.append(0)
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64()), batch.column("runs")],
                                         ["doc_id", "text", "lines_removed", "runs"])


def remove_repeated_lines(docs: DataFrame, least: int = 3, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Delete runs of at least ``least`` lines or ``least_words`` words that also occur earlier, in order of id, text hash and line.

    The first copy of a run stays. Returns ``doc_id, text, lines_removed, runs``
    for every input row; ``runs`` holds the repeated stretches found, each with
    its first copy's document and line (null if none). Lines are compared whole,
    blank ones included. Null texts stay null. Rows with the
    same id and text are one document, so repeats of a row do not delete it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "repeated-lines")
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("hash", F.xxhash64("text"))
    lines = keyed.where("text is not null").select(
        F.struct("doc_id", "hash").alias("doc"), F.posexplode(F.split("text", "\n", -1)).alias("at", "line")) \
        .select("doc", "at", F.xxhash64("line").alias("name"), F.regexp_count("line", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    runs = repeated_lines(lines, least, least_words, folder).distinct().groupBy("doc").agg(
        F.collect_list(F.struct("start", "n", F.col("first_doc.doc_id").alias("first_id"), "first_start")).alias("runs")) \
        .select(F.col("doc.doc_id").alias("own_id"), F.col("doc.hash").alias("hash"), "runs")
    kind = docs.schema[id_col].dataType.simpleString()
    run = f"array<struct<start: int, n: int, first_id: {kind}, first_start: int>>"
    joined = keyed.alias("k").join(runs.alias("r"), (F.col("k.hash") == F.col("r.hash")) & F.col("k.doc_id").eqNullSafe(F.col("r.own_id")), "left")
    return joined.select("doc_id", "text", "runs").mapInArrow(drop_lines, f"doc_id {kind}, text string, lines_removed bigint, runs {run}")


def unique_lines(spark, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs: removed lines and the kept text."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "lines_removed", "text")
