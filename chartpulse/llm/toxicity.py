"""Toxic text by a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Features are the distinct byte n-grams of a lower-cased text. Each counts with
its log-count ratio between toxic and clean texts, and logistic regression
learns the weights. Texts left out of a fit then show where to draw the line
between toxic and clean. Training runs in one task on a sample whose size is a
parameter; scoring is a single pass over all texts without a shuffle.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.llm import words as W
from chartpulse.session import ship_package

ORDERS = (5, 6)
BUCKET_BITS = 22
FEATURES = 3000
FOLDS = 5
SMOOTH = W.SPACE.copy()
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
LETTERS[SMOOTH] = 32


def grams(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: the bucket of the n-gram at every byte, and the text starts; every text gets a space before it."""
    padded = np.insert(LETTERS[raw], offsets, 32).astype(np.uint64)  # one more space ends the last text
    starts = offsets + np.arange(len(offsets))
    for order in ORDERS:
        n = len(padded) - order + 1
        if n <= 0:
            continue
        code = padded[:n].copy()
        for k in range(1, order):
            code |= padded[k: k + n] << np.uint64(8 * k)
        code *= W.BASE + np.uint64(2 * order)
        code >>= np.uint64(64 - BUCKET_BITS)
        cross = starts[1:-1, None] - np.arange(1, order - 1)[None, :]  # n-grams that reach into the next text's letters
        code[cross[(cross >= 0) & (cross < n)]] = 0
        yield code.astype(np.int32), np.minimum(starts, n)


def bucket_sets(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Distinct buckets of every text."""
    parts = [(c, at) for c, at in grams(raw, offsets)]
    return [np.unique(np.concatenate([c[at[i]: at[i + 1]] for c, at in parts] or [np.zeros(0, np.int32)])) for i in range(len(offsets) - 1)]


def fit(sets: list[np.ndarray], label: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, np.ndarray, float]:
    """Buckets, their weights (regression weight times log-count ratio) and the intercept, both classes weighing the same."""
    both = [np.bincount(np.concatenate([s for s, y in zip(sets, label) if y == k]), minlength=1 << BUCKET_BITS) for k in (0, 1)]
    rows = np.bincount(label, minlength=2)
    ratio = np.log((both[1] + 1) / (rows[1] + 2)) - np.log((both[0] + 1) / (rows[0] + 2))
    spread = np.abs(ratio) / np.sqrt(1 / (both[1] + 1) + 1 / (both[0] + 1))
    chosen = np.sort(np.argsort(-spread, kind="stable")[:FEATURES])
    slot = np.full(1 << BUCKET_BITS, -1, np.int32)
    slot[chosen] = np.arange(len(chosen))
    x = np.zeros((len(sets), len(chosen)), np.float32)
    for i, own in enumerate(sets):
        at = slot[own]
        x[i, at[at >= 0]] = 1
    x *= ratio[chosen].astype(np.float32)
    weight, bias = np.zeros(len(chosen), np.float32), 0.0
    speed, move, goal = np.zeros_like(weight), 0.0, label.astype(np.float32)
    each = (0.5 / np.maximum(rows, 1))[label].astype(np.float32)  # both classes weigh the same
    step = 4.0 / max(float((each @ (x * x)).sum()), 1e-6)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weight + bias, -30, 30)))
        error = (p - goal) * each
        speed = 0.9 * speed - step * (x.T @ error + 1e-4 * weight)
        move = 0.9 * move - step * float(error.sum())
        weight, bias = weight + speed, bias + move
    return chosen.astype(np.int32), weight * ratio[chosen].astype(np.float32), float(bias)


def left_out_scores(sets: list[np.ndarray], label: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Each text's log-odds by a model that learnt from the other folds (NaN where those hold one class)."""
    scores = np.full(len(sets), np.nan)
    for k in np.unique(fold):
        rest = np.flatnonzero(fold != k)
        if len(np.unique(label[rest])) < 2:
            continue
        buckets, weights, bias = fit([sets[i] for i in rest], label[rest])
        weight = np.zeros(1 << BUCKET_BITS, np.float32)
        weight[buckets] = weights
        weight[0] = 0
        for i in np.flatnonzero(fold == k):
            scores[i] = weight[sets[i]].sum() + bias
    return scores


def best_cut(scores: np.ndarray, label: np.ndarray, toxic_share: float, recall_weight: float) -> float:
    """The log-odds from which on texts count as toxic: the best F-measure in a corpus with that toxic share."""
    known = np.isfinite(scores)
    scores, label = scores[known], label[known]
    if len(np.unique(label)) < 2:
        return 0.0
    order = np.argsort(-scores, kind="stable")
    scores, toxic = scores[order], label[order] == 1
    caught = np.cumsum(toxic) / toxic.sum() * toxic_share
    wrong = np.cumsum(~toxic) / (~toxic).sum() * (1 - toxic_share)
    quality = caught / (recall_weight ** 2 * toxic_share + caught + wrong)
    quality[:-1][scores[:-1] == scores[1:]] = -1  # equal scores fall on one side
    at = int(quality.argmax())
    return float(scores[at: at + 2].mean())


def fit_sample(toxic_share: float, threshold: float, recall_weight: float):
    """Arrow function over the whole sample (text, toxic, fold) -> one row with the model, its cut at ``threshold``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, label, fold = [], [], []
        for batch in batches:
            raw, offsets = W.text_buffer(batch.column(0))
            for lo, hi in W.slices(offsets):
                sets += bucket_sets(raw[offsets[lo]: offsets[hi]], offsets[lo: hi + 1] - offsets[lo])
            label += batch.column(1).to_pylist()
            fold += batch.column(2).to_pylist()
        label = np.array(label, np.int64)
        if len(set(label.tolist())) == 2:
            cut = best_cut(left_out_scores(sets, label, np.array(fold)), label, toxic_share, recall_weight)
            buckets, weights, bias = fit(sets, label)
            out = io.BytesIO()
            np.savez(out, buckets, weights, bias - cut + np.log(threshold / (1 - threshold)))
            yield pa.RecordBatch.from_arrays([pa.array([out.getvalue()], pa.binary())], ["model"])
    return run


def score_texts(model: bytes | None, otherwise: float):
    """Arrow function: (doc_id, text, held_out) -> scores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, bias = np.zeros(1 << BUCKET_BITS, np.float32), 0.0
        if model:
            with np.load(io.BytesIO(model)) as z:
                weight[z["arr_0"]], bias = z["arr_1"], float(z["arr_2"])
            weight[0] = 0
        for batch in batches:
            raw, offsets = W.text_buffer(batch.column(1))
            total = np.full(batch.num_rows, bias)
            for lo, hi in W.slices(offsets) if model else []:
                docs, buckets = [], []
                for code, at in grams(raw[offsets[lo]: offsets[hi]], offsets[lo: hi + 1] - offsets[lo]):
                    hit = np.flatnonzero(weight[code])
                    docs.append(np.searchsorted(at, hit, "right") - 1)
                    buckets.append(code[hit])
                if docs:
                    pairs = np.unique(np.concatenate(docs) << BUCKET_BITS | np.concatenate(buckets))
                    own = pairs >> BUCKET_BITS
                    total[lo:hi] += np.bincount(own, weight[pairs & ((1 << BUCKET_BITS) - 1)], hi - lo + 1)[: hi - lo]
            score = 1 / (1 + np.exp(-np.clip(total, -50, 50))) if model else np.full(batch.num_rows, otherwise)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(score)], ["doc_id", "held_out", "score"])
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample_rows: int = 3000,
                    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", recall_weight: float = 2.0) -> DataFrame:
    """Score every text between 0 and 1; a quarter of the ids (crc32 of the id modulo 4 is 2) is never learnt from.

    About ``sample_rows`` labelled texts of each class are learnt from, chosen
    by a hash of their id. A score of ``threshold`` stands where learnt texts,
    scored by models that had not seen them, split best; there, recall counts
    ``recall_weight`` times as much as precision. Returns ``doc_id, held_out,
    score, predicted`` for every input row. Null texts count as empty and get the score of a text
    without known n-grams. Rows with a null id are not learnt from, and null
    labels are left out. If only one class is labelled, its label is every
    score; without labels scores are 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("held_out", held)
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")) \
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held)
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    model = None
    if len(counts) == 2:
        part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
        most = F.when(F.col("toxic") == 1, (1 << 20) * sample_rows / counts[1]).otherwise((1 << 20) * sample_rows / counts[0])
        # About 2 * sample_rows small rows, whatever the size of the corpus.
        sample = rows.join(F.broadcast(known.where(part < most)), "doc_id") \
            .select(F.coalesce("text", F.lit("")).alias("text"), "toxic").withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
        fitted = sample.repartition(1).mapInArrow(fit_sample(share, threshold, recall_weight), "model binary").collect()
        model = bytes(fitted[0].model) if fitted else None
    kind = docs.schema[id_col].dataType.simpleString()
    scored = rows.select("doc_id", "text", "held_out").mapInArrow(score_texts(model, share), f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return toxicity_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
