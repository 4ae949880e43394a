"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item covers little of a long document, so their sets are hardly alike.
Items are therefore partitioned by size, and an item of ``u`` to ``2u``
shingles is compared with document windows of ``4u`` shingles that start every
``2u``: an item copied into a document lies wholly in one of them and makes up
enough of it for MinHash. A window that shares a coordinate with an item makes
the pair a candidate; candidates are confirmed by exact containment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.llm import words as W
from chartpulse.llm.near import shingle_sets
from chartpulse.session import ship_package

COORDINATES = 64
SMALLEST = 8
ITEMS_PER_PASS = 20_000
FACTORS = W.mix(np.arange(1009, 1009 + COORDINATES, dtype=np.uint64)) | np.uint64(1)


class Lookup:
    """Values of the items and whom they belong to; most absent values are refused by their low 16 bits."""

    def __init__(self, values: np.ndarray, owner: np.ndarray):
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], owner[order]
        self.low = np.zeros(1 << 16, bool)
        self.low[(values & np.uint64(0xFFFF)).astype(np.int64)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` and the items that have them."""
        at = np.flatnonzero(self.low[(values & np.uint64(0xFFFF)).astype(np.uint16)])
        lo, hi = (np.searchsorted(self.values, values[at], side) for side in ("left", "right"))
        n = hi - lo
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(at, n), self.owner[np.repeat(lo, n) + step]


def item_index(texts: list[str], width: int) -> dict:
    """Shingle sets of the items, and lookups of their signatures for each size class."""
    raw, offsets = W.text_buffer(pa.array(texts, pa.string()))
    words = W.split_words(raw, offsets, hashed=False)
    codes, at = shingle_sets(raw, offsets, width)
    sizes = np.where(words.counts >= width, np.diff(at), 0)
    small = np.flatnonzero((sizes > 0) & (sizes < SMALLEST))
    tiny = Lookup(np.concatenate([codes[at[i]: at[i + 1]] for i in small] or [codes[:0]]), np.repeat(small, sizes[small]))
    classes = {}
    for size in sorted({1 << (int(n).bit_length() - 1) for n in sizes if n >= SMALLEST}):
        own = np.flatnonzero((sizes >= size) & (sizes < 2 * size))
        classes[size] = [Lookup(np.array([(codes[at[i]: at[i + 1]] * f).min() for i in own]), own) for f in FACTORS]
    return {"sets": [codes[at[i]: at[i + 1]] for i in range(len(texts))], "tiny": tiny, "classes": classes}


def find_items(index: dict, width: int, share: float):
    """Arrow function: (doc_id, text) -> the items of which a document holds at least ``share`` of the shingles."""
    def candidates(codes: np.ndarray, at: np.ndarray) -> set[tuple[int, int]]:
        doc_of = lambda starts, where: np.searchsorted(starts, where, "right") - 1
        where, item = index["tiny"].find(codes)
        pairs = {*zip(doc_of(at, where).tolist(), item.tolist())}
        for k, factor in enumerate(FACTORS if index["classes"] else []):
            values, starts = codes * factor, at
            size, step = SMALLEST, 2 * SMALLEST
            while size <= max(index["classes"]):
                blocks = -(-np.diff(starts) // step)
                ends = np.concatenate([[0], np.cumsum(blocks)])
                begin = np.arange(ends[-1]) - np.repeat(ends[:-1], blocks)
                values = np.minimum.reduceat(values, np.repeat(starts[:-1], blocks) + begin * step)
                starts = ends
                if size in index["classes"]:
                    window = values.copy()
                    np.minimum(window[:-1], values[1:], out=window[:-1])
                    last = starts[1:][blocks > 0] - 1
                    window[last] = values[last]  # a document's last window ends with it
                    where, item = index["classes"][size][k].find(window)
                    pairs.update(zip(doc_of(starts, where).tolist(), item.tolist()))
                size, step = size * 2, 2
        return pairs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = W.text_buffer(batch.column(1))
            for lo, hi in W.slices(offsets):
                words = W.split_words(raw[offsets[lo]: offsets[hi]], offsets[lo: hi + 1] - offsets[lo], lower=True)
                codes = W.windows(words.codes, width)
                if not len(codes):
                    continue
                codes = codes[W.inside(words.at, width, len(codes))]
                at = np.concatenate([[0], np.cumsum(np.maximum(words.counts - width + 1, 0))])
                if not len(codes):
                    continue
                found = []
                for doc, item in sorted(candidates(codes, at)):
                    own = index["sets"][item]
                    shared = int(np.isin(own, codes[at[doc]: at[doc + 1]]).sum())
                    if shared >= share * len(own):
                        found.append((lo + doc, item, shared, len(own)))
                doc, item, shared, n = (np.array(x, np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), pa.array(item), pa.array(shared), pa.array(n)],
                                                 ["doc_id", "item", "shared", "item_shingles"])
    return run


def contaminated_documents(docs: DataFrame, items: DataFrame, width: int = 5, share: float = 0.8, id_col: str = "doc_id",
                           text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find the documents that hold a passage with at least ``share`` of an item's ``width``-word shingles.

    Returns ``doc_id, item_id, shared, item_shingles, containment``, one row
    per document row and item. Words are compared in lower case (A-Z). Items or
    documents of fewer than ``width`` words, null and empty ones match nothing.
    Items are the query set: they are taken in passes of ``ITEMS_PER_PASS``,
    each of which reads all documents once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    queries = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    passes = max(1, -(-queries.count() // ITEMS_PER_PASS))
    out = None
    for k in range(passes):
        own = queries.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(passes)) == k).collect()
        index = item_index([r.text for r in own], width)
        found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
            find_items(index, width, share), f"doc_id {kind}, item bigint, shared bigint, item_shingles bigint")
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(own)],
                                      f"item bigint, item_id {items.schema[item_col].dataType.simpleString()}")
        found = found.join(F.broadcast(names), "item").select(
            "doc_id", "item_id", "shared", "item_shingles", (F.col("shared") / F.col("item_shingles")).alias("containment"))
        out = found if out is None else out.union(found)
    return out


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of its shingles found."""
    return contaminated_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
