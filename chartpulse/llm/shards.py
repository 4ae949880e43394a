"""Equal-sized shards by histogram sort.

Documents are ordered by a 62-bit place: 31 bits of the text's hash, then 31
bits of the row's hash, so equal texts lie side by side and even a huge group
of copies can be cut between two of its rows. Candidate boundaries cut the
place range into cells whose exact bytes and rows are counted in one grouped
pass; only cells that hold a shard boundary too coarsely, or too many rows for
one task, are cut finer in the next pass. Then one exchange moves every
document to its cell, where its slot is the cell's offset plus its position.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartpulse.session import run_folder

PLACE_BITS = 62
FIRST_BITS = 12
NEXT_BITS = 8


def _count(places: DataFrame, bits: int) -> list[tuple[int, int, int, int]]:
    """Exact (start, bits, bytes, rows) of every cell of 2**bits places that holds rows."""
    cell = F.shiftright("place", bits)
    rows = places.groupBy(cell.alias("cell")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    return [(r["cell"] << bits, bits, r["bytes"], r["rows"]) for r in rows]


def split_cells(places: DataFrame, shards: int, tolerance: float, most_rows: int) -> list[tuple[int, int, int, int]]:
    """Cells fine enough to cut ``shards`` equal parts between them, in order of place.

    A cell is cut further while a boundary falls into it and it holds more than
    ``tolerance`` of a shard's bytes, or while it holds more than ``most_rows``
    rows and a 1024th of all rows. At most 1024 + ``shards`` cells are cut in a pass.
    """
    bits = PLACE_BITS - FIRST_BITS
    cells = sorted(_count(places, bits))
    total, rows = sum(c[2] for c in cells), sum(c[3] for c in cells)
    while bits > 0:
        coarse, before = [], 0
        for cell in cells:
            cut = before * shards // max(total, 1) != (before + cell[2]) * shards // max(total, 1)
            if cell[1] == bits and (cut and cell[2] * shards > tolerance * total or cell[3] > max(most_rows, rows / 1024)):
                coarse.append(cell)
            before += cell[2]
        if not coarse:
            break
        finer = max(bits - NEXT_BITS, 0)
        inside = places.where(F.shiftright("place", bits).isin([c[0] >> bits for c in coarse]))
        cells = sorted(set(cells) - set(coarse) | set(_count(inside, finer)))
        bits = finer
    return cells


def shard_by_bytes(docs: DataFrame, shards: int = 16, tolerance: float = 0.001, most_rows: int = 100_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into ``shards`` parts of near-equal size.

    Returns ``doc_id, text, size, shard, slot``: ``size`` is the text's UTF-8
    bytes plus one (null text: one), ``slot`` counts from 0 in each shard
    without gaps. Every row is returned, repeated rows and null ids included;
    other input columns are not carried. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    low = F.lit((1 << 31) - 1)
    place = F.shiftleft(F.xxhash64("text").bitwiseAND(low), 31).bitwiseOR(F.xxhash64("doc_id", "text").bitwiseAND(low))
    rows = rows.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).withColumn("place", place)
    folder = run_folder(spark, "shard-places")
    rows.select("place", "size").write.mode("overwrite").parquet(f"{folder}/places")
    cells = split_cells(spark.read.parquet(f"{folder}/places"), shards, tolerance, most_rows)
    total = sum(c[2] for c in cells)
    table, before, offsets = [], 0, [0] * shards
    for start, bits, size, count in cells:
        shard = min(shards - 1, (2 * before + size) * shards // (2 * total))
        table.append({"top": start >> (PLACE_BITS - FIRST_BITS), "start": start, "stop": start + (1 << bits),
                      "shard": shard, "offset": offsets[shard]})
        before += size
        offsets[shard] += count
    kind = "array<struct<top: bigint, start: bigint, stop: bigint, shard: int, offset: bigint>>"
    dealt = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(table)), kind)))
    # The cell table has a few thousand rows however large the input is.
    placed = rows.withColumn("top", F.shiftright("place", PLACE_BITS - FIRST_BITS)).join(
        F.broadcast(dealt), "top").where((F.col("place") >= F.col("start")) & (F.col("place") < F.col("stop")))
    order = Window.partitionBy("start").orderBy("place", "doc_id", "text")
    return placed.withColumn("slot", F.col("offset") + F.row_number().over(order) - 1).select(
        "doc_id", "text", "size", "shard", "slot")


def document_shards(spark, data_dir: str) -> DataFrame:
    """Deal the documents into 16 shards of near-equal bytes; one row per document with its shard and slot."""
    out = shard_by_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"), 16)
    return out.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
                      "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
