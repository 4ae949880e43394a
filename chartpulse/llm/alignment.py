"""Which tokens of one vocabulary stand for which tokens of another.

Every text is encoded by a byte-level BPE vocabulary (A) and by a sentence-piece
vocabulary (B). Byte offsets where a token of each ends cut both sequences into
groups; tokens of one group are linked. Counted over the corpus, the links are a
dictionary from A to B.

Texts are handled in Arrow columns: flattened token lists with parent indices,
running sums of token lengths within each text, and hash joins on (text, end).
Texts are taken in blocks. A block counts its own id pairs, so Spark adds up one
row per pair and block, and hands the totals back the same way: a pair that is in
every text never meets all of them in one task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartpulse.llm import words as W
from chartpulse.llm.tokens import read_vocabulary, shared_encoder
from chartpulse.session import run_folder, ship_package

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
TEXT_COLUMNS = ", ".join(f"{c} bigint" for c in COUNTS) + ", groups string, links array<int>, times array<bigint>"
PART_LIMIT = 150_000  # parts kept for each vocabulary; two encoders share a worker's memory
_DOUBLE, _CUT = re.compile(r"  |\0"), re.compile(r"(?<=[^ ])(?= )")
_PIECES: dict[str, tuple] = {}


class PieceEncoder(dict):
    """Little-endian 32-bit sentence-piece ids of texts.

    A piece has spaces only at its front, so a text can be cut before a space
    that follows another character. Parts repeat a lot; each is encoded once.
    """

    def __init__(self, coder):
        super().__init__()
        self.coder = coder

    def __missing__(self, part: str) -> bytes:
        if len(self) >= PART_LIMIT:
            self.clear()
        # The encoder puts a space before every text but an empty one.
        ids = np.array(self.coder.encode(part[1:]) if len(part) > 1 else [self.coder.piece_to_id("▁")], "<i4").tobytes()
        if len(part) < 64:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text that begins with a space."""
        parts = _CUT.split(text) if _DOUBLE.search(text) else text.replace(" ", "\0 ").split("\0")[1:]
        return b"".join(map(self.__getitem__, parts))


def shared_pieces(name: str, model):
    """This process's sentence-piece encoder for a broadcast model, and the bytes of each of its ids."""
    if name not in _PIECES:
        import sentencepiece
        coder = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        pieces = [coder.id_to_piece(k) for k in range(coder.get_piece_size())]
        _PIECES.clear()
        _PIECES[name] = PieceEncoder(coder), pa.array([bytes([int(p[3:5], 16)]) if coder.is_byte(k) else p.replace("▁", " ").encode()
                                         for k, p in enumerate(pieces)], pa.binary())
    return _PIECES[name]


def id_lists(parts: list) -> pa.ListArray:
    """One list of ids per text."""
    at = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate([np.zeros(0), *parts]).astype(np.int32)))


def joined(ids: pa.ListArray, entries: pa.Array, between: str | bytes) -> pa.Array:
    """The entries of each list's ids as one value."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, entries.take(ids.flatten())), between)


def token_ends(ids: pa.ListArray, entries: pa.Array, place: str) -> pa.Table:
    """For every token its text, the byte offset in that text where it ends, and its place among all tokens."""
    text = pc.list_parent_indices(ids)
    length = pc.cast(pc.binary_length(entries), pa.int64()).take(pc.list_flatten(ids))
    total = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(length)])
    end = pc.subtract(total[1:], total.take(ids.offsets[:-1]).take(text))
    return pa.table({"text": text, "end": end, place: pa.array(np.arange(len(text), dtype=np.int32))})


def cut_after(places: pa.Array, ids: pa.ListArray) -> pa.ListArray:
    """The tokens of all texts as groups that end at ``places``."""
    return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), pc.add(places, pa.scalar(1, pa.int32()))]), ids.flatten())


def ids_of_groups(groups: pa.ListArray, name: str) -> pa.Table:
    """Distinct ids of every group and how often each is there (``n_`` and the name)."""
    table = pa.table({"group": pc.list_parent_indices(groups), name: groups.flatten()})
    return table.group_by(["group", name], use_threads=False).aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"])


@dataclass
class Vocabularies:
    """Both encoders, and the bytes and decimal names of their ids."""

    bpe: object
    pieces: object
    bytes_a: pa.Array
    bytes_b: pa.Array

    def __post_init__(self):
        self.names = pa.array([str(k) for k in range(max(len(self.bytes_a), len(self.bytes_b)))])


def align(texts: pa.Array, v: Vocabularies, digest: bool) -> tuple[list[pa.Array], pa.Array, pa.Array]:
    """Columns of ``TEXT_COLUMNS`` for a block of texts, its distinct id pairs, and in how many of its texts each is linked."""
    strings = texts.to_pylist()
    a = id_lists([np.frombuffer(v.bpe.encode(f" {t}"), "<u4") for t in strings])
    b = id_lists([np.frombuffer(v.pieces.encode(f" {t}"), "<i4") for t in strings])
    wanted = pc.cast(pc.binary_join_element_wise(" ", texts, ""), pa.binary())
    whole = pc.and_(pc.and_(pc.equal(joined(a, v.bytes_a, b""), wanted), pc.equal(joined(b, v.bytes_b, b""), wanted)),
                    pc.greater(pc.binary_length(texts), 0))
    a, b, n = a.filter(whole), b.filter(whole), pc.sum(whole).as_py() or 0

    ends = token_ends(a, v.bytes_a, "a").join(token_ends(b, v.bytes_b, "b"), ["text", "end"], join_type="inner",
                                              use_threads=False).sort_by("a").combine_chunks()
    text_of, place_a, place_b = (ends[c].combine_chunks() for c in ("text", "a", "b"))
    groups_a, groups_b = cut_after(place_a, a), cut_after(place_b, b)
    n_groups = np.bincount(text_of, minlength=n)
    group = pc.binary_join_element_wise(joined(groups_a, v.names, ","), joined(groups_b, v.names, ","), "|")
    spelled = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *n_groups], dtype=np.int32)), group), ";")
    if digest:
        spelled = pa.array([hashlib.sha256(s.encode()).hexdigest() for s in spelled.to_pylist()], pa.string())

    links = ids_of_groups(groups_a, "a").join(ids_of_groups(groups_b, "b"), "group", join_type="inner", use_threads=False)
    pair = pc.bit_wise_or(pc.shift_left(pc.cast(links["a"], pa.int64()), 32), pc.cast(links["b"], pa.int64()))
    links = pa.table({"text": text_of.take(links["group"].combine_chunks()), "pair": pair, "times": pc.multiply(links["n_a"], links["n_b"])}) \
        .group_by(["text", "pair"], use_threads=False).aggregate([("times", "sum")]).sort_by("text").combine_chunks()
    coded = pc.dictionary_encode(links["pair"].combine_chunks())
    times = links["times_sum"].combine_chunks()
    text = links["text"].to_numpy()
    at = pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32))
    n_links = np.zeros(n, np.int64)
    np.add.at(n_links, text, times.to_numpy())
    columns = [pa.array(np.asarray(c, np.int64)) for c in (pc.list_value_length(a), pc.list_value_length(b), n_groups, n_links)]
    columns += [spelled, pa.ListArray.from_arrays(at, coded.indices), pa.ListArray.from_arrays(at, times)]
    own = pc.if_else(whole, pc.subtract(pc.cumulative_sum(pc.cast(whole, pa.int32())), pa.scalar(1, pa.int32())), pa.scalar(None, pa.int32()))
    return [c.take(own) for c in columns], coded.dictionary, pa.array(np.bincount(coded.indices, minlength=len(coded.dictionary)))


def align_texts(vocabulary, model, name: str, digest: bool, block_bytes: int):
    """Arrow function: (id, text) -> id, block, ``TEXT_COLUMNS`` and, on a block's first row, its pairs and their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, bytes_b = shared_pieces(name, model)
        entries = vocabulary.value
        ids = np.fromiter(entries.values(), np.int64)
        spelling = [b""] * (int(ids.max()) + 1)
        for token, k in entries.items():
            spelling[k] = token
        encoder = shared_encoder(name, vocabulary)
        encoder.part_limit = PART_LIMIT
        v = Vocabularies(encoder, coder, pa.array(spelling, pa.binary()), bytes_b)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            _, offsets = W.text_buffer(texts)
            for lo, hi in W.slices(offsets, block_bytes):
                columns, pairs, counts = align(texts[lo:hi], v, digest)
                once = [pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c),
                                          pa.nulls(hi - lo - 1, pa.list_(c.type))]) for c in (pairs, counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], pa.array(np.full(hi - lo, block)), *columns, *once],
                    ["id", "block", *COUNTS, "groups", "links", "times", "pairs", "counts"])
                block += 1
                del columns, pairs, counts, once
                pa.default_memory_pool().release_unused()  # the JVM beside this worker needs the memory too
    return run


def add_totals(key, texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum up the corpus-wide counts of one block's links per text."""
    order = np.argsort(pairs["link"].to_numpy())
    total, best = pairs["total"].to_numpy()[order], pairs["best"].to_numpy(zero_copy_only=False)[order]
    links, times = texts["links"].combine_chunks(), texts["times"].combine_chunks().flatten().to_numpy()
    text, link = pc.list_parent_indices(links).to_numpy(), links.flatten().to_numpy()
    sums = []
    for value in (np.where(best, 1, 0), total):
        out = np.zeros(texts.num_rows, np.int64)
        np.add.at(out, text, value[link] * times if len(link) else 0)
        sums.append(pa.array(out))
    kept = texts.select(["id", *COUNTS, "groups"])
    return kept.append_column("n_best", sums[0]).append_column("count_sum", sums[1])


@dataclass
class Alignment:
    """``texts``: one row per text; ``pairs``: linked ids ``a, b``, their number of texts ``total``, and if that is the ``best`` of ``a``."""

    texts: DataFrame
    pairs: DataFrame


def align_vocabularies(docs: DataFrame, bpe_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                       digest: bool = False, block_bytes: int = 1 << 20) -> Alignment:
    """Link the tokens that two vocabularies give to the same bytes of every text.

    Each text is read with a space before it; names of special tokens in it are
    plain text. ``texts`` has ``id``, the numbers of tokens, groups and links,
    ``groups`` (``a1,a2|b1;a3|b2,b3``, or its SHA-256 with ``digest``, which
    spares storing it), ``n_best`` (links whose pair is linked in more texts than
    any other pair of its A id, or in as many) and ``count_sum`` (texts of the
    pair, added up over links). Null and empty texts, and texts that a vocabulary
    can't spell byte by byte, have no tokens: zeros and empty ``groups``. Every
    input row counts as a text, repeated rows and null ids too; other columns are
    not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "alignment")
    with open(piece_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(bpe_file))
    kind = docs.schema[id_col].dataType.simpleString()
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        align_texts(vocabulary, model, folder, digest, block_bytes),
        f"id {kind}, block bigint, {TEXT_COLUMNS}, pairs array<bigint>, counts array<bigint>").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    in_block = texts.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("link", "p")) \
        .select("block", "link", "p.pairs", "p.counts")
    # An A id has at most as many partners as vocabulary B has ids, so its window is small.
    of_a = Window.partitionBy("a")
    totals = in_block.groupBy("pairs").agg(F.sum("counts").alias("total")).withColumn("a", F.shiftright("pairs", 32).cast("int")) \
        .withColumn("best", F.col("total") == F.max("total").over(of_a))
    totals.write.parquet(f"{folder}/pairs")
    totals = spark.read.parquet(f"{folder}/pairs")
    known = in_block.join(totals, "pairs").select(F.col("block").alias("of_block"), "link", "total", "best")
    summed = texts.select("id", "block", *COUNTS, "groups", "links", "times").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(
        add_totals, f"id {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, groups string, n_best bigint, count_sum bigint")
    filled = summed.na.fill(0, [*COUNTS, "n_best", "count_sum"]).na.fill("", ["groups"])
    return Alignment(filled, totals.select("a", F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b"), "total", "best"))


def document_alignment(spark, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token links of every document between the two vocabularies in ``tokenizers`` (default: the folder TOKENIZER_DIR names)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_vocabularies(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json",
                               f"{folder}/piece_bpe_32k.model", digest=True).texts
    return found.select(F.col("id").alias("doc_id"), *COUNTS, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
