"""Hard negatives for embedding training: rows of another label that score just below an anchor's true partners.

Scores are inner products of vectors rounded to integers, so they are exact.
Vectors are scanned by columns (BOND): an anchor reads the dimensions in which it
is largest first. What the dimensions still unread can add at least and at most
follows from each column's smallest and largest value, and rows that can't reach
the wanted scores any more leave the candidate set before the rest is read.

Anchors are taken in groups and rows in chunks; Spark brings every group together
with every chunk, keeps each chunk's best, and merges those.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartpulse.session import run_folder, ship_package

ANCHOR_GROUP = 16384
CHUNK_ROWS = 32768
LEAST_CHUNK = 4096
STEPS = (0.5, 0.7, 0.85, 1.0)  # shares of the dimensions after which candidates are weeded out


def matrix(vectors: pa.ChunkedArray, dims: int = 0) -> np.ndarray:
    """Vectors as columns (dimension x row); missing trailing dimensions are 0."""
    lists = vectors.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    dims = max(dims, int(size.max(initial=0)))
    flat = lists.flatten().to_numpy()
    if (size == dims).all():
        return np.ascontiguousarray(flat.reshape(len(size), dims).T)
    out = np.zeros((dims, len(size)), np.int64)
    out[np.concatenate([np.arange(n) for n in size]), np.repeat(np.arange(len(size)), size)] = flat
    return out


@dataclass
class Columns:
    """Rows of a chunk in label order: ids, labels and one array per dimension."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dims: int) -> Columns:
        ids, labels, values = table["id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"], dims)
        order = np.lexsort((ids, labels))
        if len(np.unique(ids)) < len(ids):  # a repeated id counts once, with its smallest label and vector
            order = np.lexsort((*values[::-1], labels, ids))
            order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
            order = order[np.lexsort((ids[order], labels[order]))]
        return cls(ids[order], labels[order], values[:, order])

    def parts(self, label: int, same: bool) -> list[slice]:
        """Where the rows with that label lie, or all others."""
        lo, hi = np.searchsorted(self.labels, [label, label + 1])
        both = [slice(lo, hi)] if same else [slice(0, lo), slice(hi, len(self.ids))]
        return [s for s in both if s.stop > s.start]


def scan(anchor: np.ndarray, values: np.ndarray, low: np.ndarray, high: np.ndarray, floor: int, ceiling: int,
         best: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all rows scoring from ``floor`` to ``ceiling``; with ``best``, at least those among the best."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    weight = anchor[order]
    ends = np.sort([weight * low[order], weight * high[order]], axis=0)
    rest = ends.sum(axis=1)[:, None] - np.cumsum(ends, axis=1)
    alive, score, at = None, np.zeros(values.shape[1], values.dtype), 0
    for share in STEPS:
        to = max(at + 1, round(share * len(order)))
        read = order[at:to]
        score = score + weight[at:to] @ (values[read] if alive is None else values[read[:, None], alive])
        least, most = rest[:, to - 1]
        if best is not None and len(score) > best:
            floor = max(floor, np.partition(score, len(score) - best)[len(score) - best] + least)
        keep = np.flatnonzero((score + most >= floor) & (score + least <= ceiling))
        alive, score, at = keep if alive is None else alive[keep], score[keep], to
        if at >= len(order) or not len(keep):
            break
    return alive, score


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type that holds every inner product of two sets of integer columns exactly."""
    bound = len(a) * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def first_best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` best scores, smaller ids first among equals."""
    return np.lexsort((ids, -scores))[:n]


def prepared(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, Columns, np.ndarray, np.ndarray]:
    """Anchor vectors (one per row) and the chunk's columns in one exact type, with each column's least and greatest value."""
    own = matrix(anchors["vector"])
    chunk = Columns.of(rows, len(own))
    if len(own) < len(chunk.values):
        own = np.pad(own, ((0, len(chunk.values) - len(own)), (0, 0)))
    kind = exact_type(own, chunk.values)
    chunk.values = chunk.values.astype(kind)
    return own.T.astype(kind), chunk, chunk.values.min(axis=1), chunk.values.max(axis=1)


def nearest_of_label(most: int):
    """Cogroup function: for each anchor the chunk's ``most`` best rows of its label."""
    def run(key, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            vectors, chunk, low, high = prepared(anchors, rows)
            for me, label, vector in zip(anchors["id"].to_numpy(), anchors["label"].to_numpy(), vectors):
                for part in chunk.parts(label, same=True):
                    ids = chunk.ids[part]
                    # One more than asked for, as the anchor itself may be among them.
                    place, score = scan(vector, chunk.values[:, part], low, high, -np.inf, np.inf, most + 1)
                    place, score = place[ids[place] != me], score[ids[place] != me]
                    first = first_best(ids[place], score, most)
                    out.append((np.full(len(first), me), ids[place[first]], score[first]))
        return as_table(out, ["id", "positive_id", "positive_score"])
    return run


def highest_in_windows(most: int, least_percent: int, most_percent: int):
    """Cogroup function: for each anchor and positive the chunk's ``most`` best rows of other labels within the score window."""
    def run(key, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            vectors, chunk, low, high = prepared(anchors, rows)
            for me, label, vector, partners in zip(anchors["id"].to_numpy(), anchors["label"].to_numpy(), vectors, anchors["partners"].to_pylist()):
                windows = [(-(-least_percent * p["positive_score"] // 100), most_percent * p["positive_score"] // 100, p) for p in partners]
                windows = [w for w in windows if w[0] <= w[1]]
                if not windows:
                    continue
                found = [scan(vector, chunk.values[:, part], low, high, min(w[0] for w in windows), max(w[1] for w in windows))
                         for part in chunk.parts(label, same=False)]
                if not found:
                    continue
                ids = np.concatenate([chunk.ids[part][place] for part, (place, _) in zip(chunk.parts(label, same=False), found)])
                score = np.concatenate([s for _, s in found])
                for floor, ceiling, p in windows:
                    inside = np.flatnonzero((score >= floor) & (score <= ceiling))
                    first = inside[first_best(ids[inside], score[inside], most)]
                    n = len(first)
                    out.append((np.full(n, me), np.full(n, p["positive_id"]), np.full(n, p["positive_score"]), ids[first], score[first]))
        return as_table(out, ["id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return run


def as_table(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0)] * len(names)
    return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(names, columns)})


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels within a score window.

    Components become ``floor(scale * x)`` and a score is the integer inner
    product with the anchor; higher scores come first, then smaller ids. A
    negative scores from ``least_percent`` to ``most_percent`` of the positive's
    score. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; positives without such a negative give no row.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part. Shorter vectors count as padded with zeros. A repeated id
    counts once, with its smallest label and vector. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "hard-negatives")
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    groups = -(-n_anchors // ANCHOR_GROUP)
    chunks = max(-(-n // CHUNK_ROWS), min(spark.sparkContext.defaultParallelism, -(-n // LEAST_CHUNK)))

    def each(k: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(k, 1) - 1)))

    def meet(anchors: DataFrame, function, schema: str) -> DataFrame:
        """Apply ``function`` to every group of anchors with every chunk of rows."""
        size = max(groups * chunks, 1)
        left = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(max(groups, 1))).cast("int")).withColumn("chunk", each(chunks))
        right = rows.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(max(chunks, 1))).cast("int").alias("chunk")) \
            .withColumn("group", each(groups))
        return left.repartition(size, "group", "chunk").groupBy("group", "chunk").cogroup(
            right.repartition(size, "group", "chunk").groupBy("group", "chunk")).applyInArrow(function, schema)

    def ranked(found: DataFrame, within: list[str], other: str, score: str, most: int) -> DataFrame:
        order = Window.partitionBy(*within).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*")
    near = meet(anchors, nearest_of_label(positives), "id bigint, positive_id bigint, positive_score bigint")
    partners = ranked(near, ["id"], "positive_id", "positive_score", positives) \
        .groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("partners"))
    anchors.join(partners, "id").write.parquet(f"{folder}/anchors")
    found = meet(spark.read.parquet(f"{folder}/anchors"), highest_in_windows(negatives, least_percent, most_percent),
                 "id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return ranked(found, ["id", "positive_id"], "negative_id", "negative_score", negatives) \
        .select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
