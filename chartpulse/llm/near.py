"""Near-duplicate documents by a signature-coordinate inverted join.

Documents with equal shingle sets form one class; only classes are compared.
A class's MinHash signature has ``COORDINATES`` values, and an inverted index
posts classes under each coordinate-value pair. Two classes whose sets are 80%
alike agree in at least ``MATCHES`` coordinates but for one pair in a million,
so each class is posted only under its rarest values (the prefix) and its
``MATCHES - 1`` longest lists are skipped. Collisions are counted within each
list, and the clusters found so are compared on their full shingle sets.
Neither step emits more than one link per member of a list or cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.llm import words as W
from chartpulse.llm.graph import components
from chartpulse.session import run_folder, ship_package

COORDINATES = 32
MATCHES = 14
LIST_BLOCK = 20_000
SHINGLE_BLOCK = 4_000_000
FACTORS = W.mix(np.arange(7, 7 + COORDINATES, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one after the other, and their n + 1 offsets.

    Words are lower-cased (A-Z). A text of fewer than ``width`` words has its
    whole word sequence as its one shingle; a text without words has none.
    """
    words = W.split_words(raw, offsets, lower=True)
    codes = W.windows(words.codes, width)
    at = np.flatnonzero(W.inside(words.at, width, len(codes))) if len(codes) else np.zeros(0, np.int64)
    codes, doc = codes[at], np.searchsorted(words.at, at, "right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        whole = np.full(len(short), len(W.CODES), np.uint64)
        for k in range(width - 1):
            has = words.counts[short] > k
            whole[has] = W.mix(whole[has] * W.BASE + words.codes[words.at[short[has]] + k])
        codes, doc = np.concatenate([codes, whole]), np.concatenate([doc, short])
    order = np.lexsort((codes, doc))
    codes, doc = codes[order], doc[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (doc[1:] != doc[:-1])
    codes, doc = codes[new], doc[new]
    return codes, np.searchsorted(doc, np.arange(len(offsets)))


def set_sums(codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set: equal for equal sets in any order."""
    out = []
    for mixed in (codes, W.mix(codes)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
        out.append((sums[at[1:]] - sums[at[:-1]]).view(np.int64))
    return out[0], out[1]


def signatures(width: int):
    """Arrow function: (doc_id, text) -> set size, the set's two sums and its MinHash signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = W.text_buffer(batch.column(1))
            for lo, hi in W.slices(offsets):
                codes, at = shingle_sets(raw[offsets[lo]: offsets[hi]], offsets[lo: hi + 1] - offsets[lo], width)
                n = np.diff(at)
                full = np.flatnonzero(n)
                values = np.zeros((hi - lo, COORDINATES), np.int32)
                for k, factor in enumerate(FACTORS):
                    if len(full):
                        values[full, k] = np.minimum.reduceat(codes * factor, at[:-1][full]).astype(np.uint32).view(np.int32)
                s1, s2 = set_sums(codes, at)
                ends = pa.array(np.arange(hi - lo + 1, dtype=np.int32) * COORDINATES)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(n.astype(np.int64)), pa.array(s1), pa.array(s2),
                     pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["doc_id", "n", "s1", "s2", "signature"])
    return run


def _link(neighbours, n: int) -> list[tuple[int, int]]:
    """Star links of the connected components of 0..n-1; ``neighbours(i, left)`` picks i's links among ``left``."""
    links, left = [], np.arange(1, n)
    root, queue = 0, [0]
    while len(left):
        if not queue:
            root, left = int(left[0]), left[1:]
            queue = [root]
            continue
        near = neighbours(queue.pop(), left)
        if near.any():
            found = left[near]
            links += [(root, int(x)) for x in found]
            queue += found.tolist()
            left = left[~near]
    return links


def _edges(a: list, b: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def list_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Posting lists sorted by ``list`` -> links between members with at least ``MATCHES`` equal coordinates."""
    for table in W.whole_groups(batches, "list", 50_000):
        node = table["node"].to_numpy()
        values = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        key = table["list"].to_numpy()
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.concatenate([first, [len(key)]]))
        head = np.repeat(first, size)
        near = (values == values[head]).sum(1) >= MATCHES
        done = np.logical_and.reduceat(near, first) | (size <= 2)
        mine = near & np.repeat(done, size) & (node != node[head])
        a, b = node[head[mine]].tolist(), node[mine].tolist()
        for begin, n in zip(first[~done], size[~done]):
            own = values[begin: begin + n]
            for i, j in _link(lambda i, left: (own[left] == own[i]).sum(1) >= MATCHES, n):
                if node[begin + i] != node[begin + j]:
                    a.append(node[begin + i])
                    b.append(node[begin + j])
        yield _edges(a, b)


def exact_links(width: int, percent: int):
    """Arrow function: cluster members with texts, sorted by ``cluster`` -> links confirmed on the full shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in W.whole_groups(batches, "cluster", SHINGLE_BLOCK // 4, "n"):
            raw, offsets = W.text_buffer(table["text"])
            codes, at = shingle_sets(raw, offsets, width)
            s1, s2 = set_sums(codes, at)
            true = (s1 == table["s1"].to_numpy()) & (s2 == table["s2"].to_numpy())
            node, key = table["node"].to_numpy(), table["cluster"].to_numpy()
            a, b = [], []
            for begin, end in zip(*_bounds(key)):
                rows = begin + np.flatnonzero(true[begin:end])
                rows = rows[np.unique(node[rows], return_index=True)[1]]
                if len(rows) > 1:
                    for i, j in _alike([codes[at[r]: at[r + 1]] for r in rows], percent):
                        a.append(node[rows[i]])
                        b.append(node[rows[j]])
            yield _edges(a, b)
    return run


def _bounds(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return first, np.concatenate([first[1:], [len(key)]])


def _alike(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets with 100 * intersection >= percent * union, counted through an inverted index."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, ids, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    posts, post_at = owner[np.argsort(ids, kind="stable")], np.concatenate([[0], np.cumsum(count)])
    at = np.concatenate([[0], np.cumsum(sizes)])

    def neighbours(i: int, left: np.ndarray) -> np.ndarray:
        own = ids[at[i]: at[i + 1]]
        own = own[count[own] > 1]
        if not len(own):
            return np.zeros(len(left), bool)
        common = np.bincount(np.concatenate([posts[post_at[x]: post_at[x + 1]] for x in own]), minlength=len(sets))[left]
        return 100 * common >= percent * (sizes[left] + sizes[i] - common)
    return _link(neighbours, len(sets))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose ``width``-word shingle sets are at least ``percent`` per cent alike, directly or in a chain.

    Returns ``doc_id, n_shingles, component_id, kept, group_key`` for every
    input row. ``component_id`` is the group's smallest doc_id and ``kept`` marks
    its row. Texts without words (null, empty) link with nothing and stay.
    Rows repeated whole share a doc_id, so all of them are marked; ``group_key``
    (null without words) tells groups apart where ids are null or repeated.
    ``percent`` must be at least 80: the signature is laid out for that.
    """
    if percent < 80:
        raise ValueError("the signature finds sets that are at least 80 per cent alike")
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "near-duplicates")
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows.mapInArrow(signatures(width), f"doc_id {kind}, n bigint, s1 bigint, s2 bigint, signature array<int>") \
        .write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    sets.where("n > 0").groupBy("s1", "s2", "n", "signature").agg(F.min("doc_id").alias("first_id")) \
        .withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    posts = classes.select("node", F.posexplode("signature")).select("node", F.xxhash64("pos", "col").alias("list"))
    sizes = posts.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    # A value that no other class has can't collide; of the rest, the longest lists are skipped.
    prefix = posts.join(sizes, "list").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("size", "list"))).alias("lists")) \
        .where(F.size("lists") >= MATCHES) \
        .select("node", F.explode(F.slice("lists", F.lit(1), F.size("lists") - MATCHES + 1)).alias("l")).select("node", "l.*")
    listed = prefix.join(classes.select("node", "signature"), "node")
    loose = _in_blocks(listed, "list", F.ceil(F.col("size") / LIST_BLOCK), ["node", "signature"]) \
        .mapInArrow(list_links, "a bigint, b bigint").distinct()
    clusters = components(loose, f"{folder}/loose")

    members = clusters.join(classes.select("node", "first_id", "s1", "s2", "n"), "node")
    total = members.groupBy("component").agg(F.sum("n").alias("total"))
    texts = members.join(total, "component").alias("m").join(rows.alias("d"), F.col("m.first_id").eqNullSafe(F.col("d.doc_id"))) \
        .select("m.*", "d.text")
    links = _in_blocks(texts.withColumnRenamed("component", "cluster"), "cluster", F.ceil(F.col("total") / SHINGLE_BLOCK),
                       ["node", "s1", "s2", "n", "text"]).mapInArrow(exact_links(width, percent), "a bigint, b bigint").distinct()
    groups = components(links, f"{folder}/exact")

    named = classes.join(groups, "node", "left").withColumn("group_key", F.coalesce("component", "node"))
    smallest = named.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    named = named.select("s1", "s2", "n", "group_key").join(smallest, "group_key")
    out = sets.select("doc_id", "n", "s1", "s2").join(named, ["s1", "s2", "n"], "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"), "group_key")


def _in_blocks(rows: DataFrame, key: str, blocks, columns: list[str]) -> DataFrame:
    """Bring groups together, a group beyond one block as one task's load for each pair of its blocks."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cut = rows.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    name = F.when(F.col("blocks") == 1, F.col(key)).otherwise(F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
    return cut.select(name.alias(key), *columns).repartition(key).sortWithinPartitions(key)


def document_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents on 4-word shingles; one row per document with its group's smallest id."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 4, 80).drop("group_key")
