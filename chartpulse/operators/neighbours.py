"""Nearest neighbours among vectors without comparing all pairs.

Equal vectors are searched once. Some vectors serve as pivots, every vector
belongs to the cell of its nearest pivot, and a vector is compared with the
nearest cells until they hold a stated number of vectors. Tables of up to that
many different vectors are searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartpulse.session import run_folder, ship_package

MOST_PIVOTS = 8192  # with 768 dimensions they take 25 MB
PART_ROWS = 8192


def matrix(column, dims: int) -> np.ndarray:
    """Vectors of ``dims`` numbers as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def own_cell(pivots: np.ndarray):
    """Arrow function: add the nearest pivot's number to every vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = squared_distances(matrix(batch.column("vector"), pivots.shape[1]), pivots).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32))], [*batch.schema.names, "cell"])
    return run


def cells_to_search(pivots: np.ndarray, sizes: np.ndarray, candidates: int):
    """Arrow function: one row per vector and cell, nearest cells first until they hold ``candidates`` vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = squared_distances(matrix(batch.column("vector"), pivots.shape[1]), pivots).argsort(axis=1)
            held = np.cumsum(sizes[order], axis=1)
            row, rank = np.nonzero(held - sizes[order] < candidates)
            for at in range(0, len(row), 4096):
                part = slice(at, at + 4096)
                cells = pa.array(order[row[part], rank[part]].astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("same").take(pa.array(row[part])), batch.column("vector").take(pa.array(row[part])), cells],
                                                 ["same", "vector", "cell"])
    return run


def nearest_in_cell(dims: int, most: int):
    """Cogroup function: the ``most`` nearest other vectors of a cell for everything searched there."""
    def run(key, asked: pa.Table, members: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and members.num_rows:
            rows, names = matrix(members["vector"], dims), members["same"].to_numpy()
            own, vectors = asked["same"].to_numpy(), matrix(asked["vector"], dims)
            for at in range(0, len(own), 512):
                far = squared_distances(vectors[at: at + 512], rows)
                far[own[at: at + 512, None] == names] = np.inf
                near = far.argpartition(min(most, len(names)) - 1, axis=1)[:, :most]
                exact = np.sqrt(((vectors[at: at + 512, None, :] - rows[near]) ** 2).sum(axis=2))
                exact[np.isinf(np.take_along_axis(far, near, axis=1))] = np.inf
                row, rank = np.nonzero(np.isfinite(exact))
                out.append((own[at + row], names[near[row, rank]], exact[row, rank]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("same", "other", "distance"), columns)))
    return run


def nearest_neighbours(vectors: DataFrame, id_col: str, vector_col: str, dims: int, most: int = 10, candidates: int = 4096) -> DataFrame:
    """For every vector the ``most`` nearest others by Euclidean distance: ``id, rank, neighbour_id, distance``.

    Vectors that aren't ``dims`` finite numbers and rows without an id are left
    out. A vector is compared with at least ``candidates`` others, or with all of
    a smaller table. Rows with equal vectors are neighbours at distance 0. Ids
    are taken as unique.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "neighbours")
    v = F.col(vector_col)
    sound = (F.size(v) == dims) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    plain = F.transform(v, lambda x: x.cast("double") + 0.0)  # -0.0 equals 0.0
    rows = vectors.where(F.col(id_col).isNotNull() & sound).select(F.col(id_col).alias("id"), plain.alias("vector"))
    rows = rows.select("id", F.xxhash64("vector").alias("same"), "vector")
    first = Window.partitionBy("same").orderBy("id")
    # Of equal vectors no more than ``most`` others are ever needed.
    ids = rows.select("id", "same").withColumn("k", F.row_number().over(first)).where(F.col("k") <= most + 1) \
        .groupBy("same").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    rows.groupBy("same").agg(F.min_by("vector", "id").alias("vector")).write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")
    n = different.count()
    if not n:
        return rows.select("id", F.lit(0).alias("rank"), F.col("id").alias("neighbour_id"), F.lit(0.0).alias("distance")).limit(0)
    n_pivots = min(MOST_PIVOTS, max(1, 4 * n // candidates))
    pivots = np.array([r.vector for r in different.orderBy(F.xxhash64("same")).limit(n_pivots).select("vector").collect()])
    different.mapInArrow(own_cell(pivots), "same bigint, vector array<double>, cell int").write.parquet(f"{folder}/cells")
    members = spark.read.parquet(f"{folder}/cells")
    sizes = np.zeros(len(pivots), np.int64)
    for r in members.groupBy("cell").count().collect():
        sizes[r.cell] = r["count"]
    # Both sides of a cell are cut into parts of bounded size that all meet.
    parts = int(-(-sizes.max() // PART_ROWS))
    part, every = F.pmod("same", F.lit(parts)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = different.mapInArrow(cells_to_search(pivots, sizes, candidates), "same bigint, vector array<double>, cell int") \
        .withColumn("asked", part).withColumn("part", every)
    found = asked.groupBy("cell", "asked", "part").cogroup(members.withColumn("part", part).withColumn("asked", every).groupBy("cell", "asked", "part")) \
        .applyInArrow(nearest_in_cell(dims, most), "same bigint, other bigint, distance double")
    near = found.withColumn("k", F.row_number().over(Window.partitionBy("same").orderBy("distance", "other"))).where(F.col("k") <= most)
    listed = near.join(ids.select(F.col("same").alias("other"), "ids"), "other").select("same", F.explode("ids").alias("neighbour_id"), "distance") \
        .unionByName(ids.select("same", F.explode("ids").alias("neighbour_id"), F.lit(0.0).alias("distance")))
    lists = listed.groupBy("same").agg(F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias("near"))  # at most (most + 1) ** 2
    others = F.slice(F.filter("near", lambda x: x["neighbour_id"] != F.col("id")), 1, most)
    return rows.select("id", "same").join(lists, "same").select("id", F.posexplode(others).alias("at", "n")) \
        .select("id", (F.col("at") + 1).alias("rank"), "n.neighbour_id", "n.distance")
