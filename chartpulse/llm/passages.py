"""Removal of passages that occur more than once.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. Equal
windows contain the same smallest 5-word hash, so all windows under that hash
travel together as one row, and one shuffle of them is enough to count every window.
Copies inside one Arrow slice are counted there first: a passage that fills a
third of the corpus reaches the shuffle once per slice. Where one 5-word hash
is the smallest of very many windows, as with a common phrase in differing
surroundings, its windows travel under their own hashes instead, so no task
gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.llm import words as W
from chartpulse.session import ship_package

GRAM = 5
CODE_BYTES = 6
GROUP_WINDOWS = 1_000_000
SPREAD_WINDOWS = 100_000
SLICE_BYTES = 6 << 20
RUNS = "k1 bigint, k2 bigint, start int, n int"


def _runs(mark: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs of true values in ``mark``, also cut before every true value of ``breaks``."""
    before = np.concatenate([[False], mark[:-1]]) & ~breaks
    after = np.concatenate([mark[1:] & ~breaks[1:], [False]])
    return np.flatnonzero(mark & ~before), np.flatnonzero(mark & ~after) + 1


def _smallest(grams: np.ndarray, span: int) -> np.ndarray:
    """Minimum of every ``span`` consecutive values."""
    low, have = grams, 1
    while have * 2 <= span:
        low, have = np.minimum(low[:-have], low[have:]), have * 2
    rest = span - have
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def gram_counts(width: int):
    """Arrow function: (text) -> (gram, n), the number of windows whose smallest gram it is."""
    gram = min(GRAM, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = W.text_buffer(batch.column(0))
            for lo, hi in W.slices(offsets, SLICE_BYTES):
                words = W.split_words(raw[offsets[lo]: offsets[hi]], offsets[lo: hi + 1] - offsets[lo])
                n = len(words.codes) - width + 1
                if n > 0:
                    small = _smallest(W.windows(words.codes, gram), width - gram + 1)[W.inside(words.at, width, n)]
                    grams, count = np.unique(small, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(count.astype(np.int64))], ["gram", "n"])
    return run


def window_rows(width: int, spread: np.ndarray):
    """Arrow function: (k1, k2, text) -> runs of window hashes under their smallest gram; null codes mark settled runs.

    Windows whose smallest gram is in ``spread`` go under their own hash.
    """
    gram = min(GRAM, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = W.text_buffer(batch.column(2))
            keys = [batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)]
            for lo, hi in W.slices(offsets, SLICE_BYTES):
                words = W.split_words(raw[offsets[lo]: offsets[hi]], offsets[lo: hi + 1] - offsets[lo])
                codes = W.windows(words.codes, width)
                if not len(codes):
                    continue
                ok = W.inside(words.at, width, len(codes))
                small = _smallest(W.windows(words.codes, gram), width - gram + 1)
                at = np.flatnonzero(ok)
                codes, small = codes[at], small[at]
                small = np.where(np.isin(small, spread), codes, small)
                if not len(at):
                    continue
                doc = np.searchsorted(words.at, at, "right") - 1
                new = np.concatenate([[True], doc[1:] != doc[:-1]])
                _, first, back, count = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
                settled = count[back] > 1
                sent = ~settled
                sent[first] = True
                begin, end = _runs(settled, new)
                pick = doc[begin] + lo
                if len(begin):
                    yield _rows(keys, pick, at[begin] - words.at[doc[begin]], end - begin,
                                W.mix(keys[0][pick].astype(np.uint64)), None)
                begin, end = _runs(sent, new | np.concatenate([[True], small[1:] != small[:-1]]))
                raw_codes = np.ascontiguousarray(codes[sent]).view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]
                yield _rows(keys, doc[begin] + lo, at[begin] - words.at[doc[begin]], end - begin, small[begin], raw_codes)
    return run


def _rows(keys, pick, start, n, gram, codes) -> pa.RecordBatch:
    if codes is None:
        data = pa.nulls(len(n), pa.binary())
    else:
        at = np.concatenate([[0], np.cumsum(n)]) * CODE_BYTES
        data = pa.BinaryArray.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(at.astype(np.int32)),
                                                                pa.py_buffer(np.ascontiguousarray(codes))])
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[0][pick]), pa.array(keys[1][pick]), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
         pa.array(gram.view(np.int64)), data], ["k1", "k2", "start", "n", "gram", "codes"])


def repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by gram -> the runs of windows that occur more than once; whole grams are counted at a time."""
    for whole in W.whole_groups(batches, "gram", GROUP_WINDOWS, "n"):
        yield from _count_runs(whole)


def _count_runs(table: pa.Table) -> Iterator[pa.RecordBatch]:
    done = table["codes"].is_null().to_numpy()
    columns = [table[c].to_numpy() for c in ("k1", "k2", "start", "n")]
    if done.any():
        yield pa.RecordBatch.from_arrays([pa.array(c[done]) for c in columns], ["k1", "k2", "start", "n"])
    if done.all():
        return
    k1, k2, start, n = (c[~done] for c in columns)
    raw, _ = W.text_buffer(table["codes"].filter(pa.array(~done)))
    codes = np.zeros((len(raw) // CODE_BYTES, 8), np.uint8)
    codes[:, :CODE_BYTES] = raw.reshape(-1, CODE_BYTES)
    owner = np.repeat(np.arange(len(n)), n)
    ids = codes.view(np.uint64).ravel() * W.BASE + table["gram"].to_numpy()[~done].view(np.uint64)[owner]
    _, back, count = np.unique(ids, return_inverse=True, return_counts=True)
    begin, end = _runs(count[back] > 1, np.concatenate([[True], owner[1:] != owner[:-1]]))
    row = owner[begin]
    shift = begin - (np.cumsum(n) - n)[row]
    yield pa.RecordBatch.from_arrays([pa.array(k1[row]), pa.array(k2[row]), pa.array((start[row] + shift).astype(np.int32)),
                                      pa.array((end - begin).astype(np.int32))], ["k1", "k2", "start", "n"])


def cut_texts(width: int):
    """Arrow function: (doc_id, text, runs) -> kept text, word counts and the removed word intervals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = W.text_buffer(batch.column(1))
            for lo, hi in W.slices(offsets):
                part = batch.slice(lo, hi - lo)
                bytes_ = raw[offsets[lo]: offsets[hi]]
                words = W.split_words(bytes_, offsets[lo: hi + 1] - offsets[lo], hashed=False)
                runs = part.column(2)
                doc = np.repeat(np.arange(hi - lo), np.asarray(runs.value_lengths().fill_null(0)))
                flat = runs.flatten()
                start = flat.field("start").to_numpy() + words.at[doc]
                change = np.zeros(len(words.begin) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + flat.field("n").to_numpy() + width - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                begin, end = _runs(gone, np.isin(np.arange(len(gone)), words.at)) if len(gone) else (gone, gone)
                owner = np.searchsorted(words.at, begin, "right") - 1
                spans = pa.StructArray.from_arrays([pa.array((begin - words.at[owner]).astype(np.int32)),
                                                    pa.array((end - words.at[owner]).astype(np.int32))], ["from", "to"])
                at = np.searchsorted(owner, np.arange(hi - lo + 1)).astype(np.int32)
                total = np.concatenate([[0], np.cumsum(gone)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), W.text_array(*W.join_words(bytes_, words, ~gone)), pa.array(words.counts.astype(np.int64)),
                     pa.array(np.diff(total[words.at]).astype(np.int64)), pa.ListArray.from_arrays(pa.array(at), spans)],
                    ["doc_id", "text", "n_words", "n_removed", "removed"])
    return run


def shuffle_rows(keyed: DataFrame, width: int) -> DataFrame:
    """Runs of window hashes of ``k1, k2, text`` and the ``gram`` under which equal windows meet."""
    counts = keyed.select("text").mapInArrow(gram_counts(width), "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    spread = np.array([r.gram for r in counts.where(F.col("n") > SPREAD_WINDOWS).collect()], np.int64).view(np.uint64)
    return keyed.select("k1", "k2", "text").mapInArrow(window_rows(width, spread), f"{RUNS}, gram bigint, codes binary")


def remove_repeated_passages(docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a ``width``-word window that also starts anywhere else.

    Returns ``doc_id, text, n_words, n_removed, removed`` for every input row:
    the kept words joined by one space, word counts, and the removed intervals
    as ``[from, to)`` word positions. Windows are judged on the input, so all
    copies go, the first included. A null text counts as empty; rows repeated
    whole are copies of each other; other input columns are not carried.
    """
    ship_package(docs.sparkSession)
    # Rows with the same text share their repeated runs, so the text's own hashes are the key.
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")) \
        .withColumns({"k1": F.xxhash64("text"), "k2": F.xxhash64(F.lit(width), "text")})
    runs = shuffle_rows(keyed, width).repartition("gram").sortWithinPartitions("gram").mapInArrow(repeated_runs, RUNS)
    found = runs.groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    kind = docs.schema[id_col].dataType.simpleString()
    return keyed.join(found, ["k1", "k2"], "left").select("doc_id", "text", "runs").mapInArrow(
        cut_texts(width), f"doc_id {kind}, text string, n_words bigint, n_removed bigint, removed array<struct<`from`: int, `to`: int>>")


def unique_passages(spark, data_dir: str) -> DataFrame:
    """Documents without the 35-word passages that occur more than once: word counts and the kept text's digest."""
    out = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), 35)
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
