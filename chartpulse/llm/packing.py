"""Packing of documents into fixed-length training sequences by cutting-stock column generation.

Documents are cut into full sequences and a rest, which is cut once more if it
is over half a sequence, so that padding stays small for any lengths. A linear
program over the histogram of piece lengths chooses patterns (which lengths share
a sequence); a knapsack prices new patterns until none improves it. The rounded
patterns claim pieces by their rank within a length class, so assignment is a
join with a small table, whatever the number of documents.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartpulse.llm.tokens import read_special_tokens, read_vocabulary, shared_encoder
from chartpulse.session import run_folder, ship_package

CLASSES = 128
GAP = 0.002
RANK_PARTS = 1024


def best_pattern(worth: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Knapsack by dynamic programming: the multiset of sizes within ``room`` that is worth most."""
    value, last = np.zeros(room + 1), np.full(room + 1, -2)
    fits = np.searchsorted(sizes, np.arange(room + 1), "right")  # sizes are sorted
    for r in range(1, room + 1):
        value[r] = value[r - 1]  # leave one unit empty
        n = fits[r]
        if n:
            with_item = value[r - sizes[:n]] + worth[:n]
            k = with_item.argmax()
            if with_item[k] > value[r] + 1e-12:
                value[r], last[r] = with_item[k], k
    pattern, r = np.zeros(len(sizes), np.int64), room
    while r > 0:
        if last[r] == -2:
            r -= 1
        else:
            pattern[last[r]] += 1
            r -= sizes[last[r]]
    return float(value[room]), pattern


def invert(matrix: np.ndarray) -> np.ndarray:
    """Gauss-Jordan inverse in plain array operations.

    Threaded linear algebra can wait forever in a process that also runs Spark's
    driver, and the matrices here are small.
    """
    n = len(matrix)
    both = np.hstack([matrix, np.eye(n)])
    for k in range(n):
        top = k + int(np.abs(both[k:, k]).argmax())
        both[[k, top]] = both[[top, k]]
        both[k] /= both[k, k]
        rest = both[:, k].copy()
        rest[k] = 0
        both -= rest[:, None] * both[k]
    return both[:, n:]


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """Patterns and how often to use each, so that every piece of the histogram is placed once.

    Solves the linear program by column generation until no pattern improves it
    by more than ``GAP`` or it gains less in two rounds of all sizes, rounds the uses down and places what is
    left (a few pieces for each pattern) by best fit.
    """
    m = len(sizes)
    basis = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    wanted = demand * (1 + 1e-3 * np.random.default_rng(5).random(m))  # no ties between leaving patterns
    fresh, before = True, np.inf
    for step in range(1, 200 * m):
        worth = inverse.sum(0)
        value, pattern = best_pattern(worth, sizes, room)
        if value <= 1 + GAP:  # no pattern improves the program by more than that share
            if fresh:
                break
            inverse, fresh = invert(basis), True
            continue
        use, change = (inverse * wanted).sum(1), (inverse * pattern).sum(1)
        if step % (2 * m) == 0:
            if use.sum() > before * (1 - GAP):
                break
            before = use.sum()
        ratio = np.where(change > 1e-6, use / np.where(change > 1e-6, change, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = pattern
        if step % 100:
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
            fresh = False
        else:
            inverse, fresh = invert(basis), True
    uses = np.floor(np.maximum((invert(basis) * demand).sum(1), 0) + 1e-6).astype(np.int64)
    plans, left = [], demand.copy()
    for k in np.flatnonzero(uses):
        pattern = basis[:, k].astype(np.int64)
        use = int(min(uses[k], (left[pattern > 0] // pattern[pattern > 0]).min()))
        if use:
            plans.append((use, pattern))
            left -= use * pattern
    free, rest = [], []
    for k in np.argsort(-sizes, kind="stable"):
        for _ in range(left[k]):
            fits = [(f - sizes[k], i) for i, f in enumerate(free) if f >= sizes[k]]
            if fits:
                free[min(fits)[1]] -= sizes[k]
                rest[min(fits)[1]][k] += 1
            else:
                free.append(room - sizes[k])
                rest.append(np.eye(m, dtype=np.int64)[k])
    return plans + [(1, p) for p in rest]


def cut_pieces(name: str, vocabulary, special: dict[str, int], length: int, end_id: int, keep_ids: bool):
    """Arrow function: (doc_id, text) -> pieces of at most ``length`` ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(name, vocabulary, special)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for k, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [*range(0, n, length), n]
                if length // 2 < cuts[-1] - cuts[-2] < length:  # rests over half a sequence can't share one with each other
                    cuts.insert(-1, cuts[-2] + length // 2)
                for at, to in zip(cuts, cuts[1:]):
                    piece = ids[4 * at: 4 * to]
                    rows.append((k, at, to - at, zlib.crc32(piece), n, piece if keep_ids else None))
                    held += len(piece) if keep_ids else 0
                if held > 8 << 20:
                    yield _pieces(batch, rows)
                    rows, held = [], 0
            if rows:
                yield _pieces(batch, rows)
    return run


def _pieces(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    owner, *columns = zip(*rows)
    kinds = [pa.int64()] * 4 + [pa.binary()]
    return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                                      ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, keep_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens with little padding.

    A document is its text's ids (null text: none) followed by ``end_id``. Every
    id lies in one piece. Returns one row per piece: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset`` and, with ``keep_ids``, ``ids``
    as little-endian unsigned 32-bit integers. Rows repeated whole are packed
    each; null ids are kept. Names of special tokens in a text become their ids,
    as in the tokenizer library. ``tokenizer_file`` is read on Spark's driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "packing")
    unit = -(-length // CLASSES)
    room = length // unit
    kind = docs.schema[id_col].dataType.simpleString()
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    pieces = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut_pieces(tokenizer_file, vocabulary, read_special_tokens(tokenizer_file), length, end_id, keep_ids),
        f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary")
    # A piece counts as the next multiple of ``unit``; rows of a class are ranked in parts, so no class meets in one task.
    size = F.least(F.ceil(F.col("length") / unit), F.lit(room)).cast("int")
    part = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(RANK_PARTS)).cast("int")
    pieces.withColumns({"size": size, "part": part}).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    counts = pieces.groupBy("size", "part").agg(F.count("*").alias("n"))
    histogram = sorted((r["size"], r.n) for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect())
    claims, sequence = [], 0
    if histogram:
        sizes, demand = (np.array(x, np.int64) for x in zip(*histogram))
        taken = np.zeros(len(sizes), np.int64)
        for use, pattern in cutting_patterns(sizes, demand, room):
            for k in np.flatnonzero(pattern):
                stop = taken[k] + use * pattern[k]
                claims.append({"size": int(sizes[k]), "low": int(taken[k]), "high": int(stop), "each": int(pattern[k]), "first": sequence})
                taken[k] = stop
            sequence += use
    claimed = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(claims)), "array<struct<size: int, low: bigint, high: bigint, each: bigint, first: bigint>>")))
    before = counts.withColumn("before", F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n")).drop("n")
    in_part = Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32")
    # Both small tables are bounded: RANK_PARTS rows for each class, and a few claims for each pattern.
    ranked = pieces.withColumn("own", F.row_number().over(in_part) - 1).join(F.broadcast(before), ["size", "part"]) \
        .withColumn("rank", F.col("own") + F.col("before"))
    placed = ranked.join(F.broadcast(claimed), "size").where("rank >= low and rank < high") \
        .withColumn("sequence_id", F.expr("first + (rank - low) div each"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, 0)
    out = placed.withColumn("offset", F.sum("length").over(order) - F.col("length"))
    return out.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *(["ids"] if keep_ids else []))


def default_tokenizer() -> str:
    """The 50,000-token byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; one row per piece."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
