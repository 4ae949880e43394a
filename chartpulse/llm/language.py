"""Language of documents by a bidirectional gated recurrent network over bytes.

The network reads 64-byte segments, labels every byte position, and a document's
probabilities are the mean over its positions. Gates are piecewise linear, which
keeps a position to a few array operations for thousands of segments at once.
It is trained by backpropagation through time in one task, on a sample whose
size is a parameter; prediction is one pass over all texts without a shuffle.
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

HIDDEN = 8
SEGMENT = 64
TOGETHER = 4096
UNKNOWN = "und"


def start_weights(classes: int, seed: int = 7) -> dict[str, np.ndarray]:
    """Input tables (256 bytes in each direction), recurrent and output weights."""
    rnd = np.random.default_rng(seed)
    draw = lambda *shape: rnd.normal(0, 0.3, shape).astype(np.float32)
    w = {"bytes": draw(512, 3 * HIDDEN), "state": draw(2, HIDDEN, 3 * HIDDEN), "out": draw(2, HIDDEN, classes),
         "bias": np.zeros(classes, np.float32)}
    w["bytes"][:, : 2 * HIDDEN] += 0.5
    return w


def forward(w: dict[str, np.ndarray], text: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of both directions, (steps, 2, segments, hidden); the second direction reads from the end."""
    n, steps = text.shape
    both = np.stack([text.T.astype(np.int64), text.T[::-1].astype(np.int64) + 256], 1)  # steps, 2, n
    states = np.zeros((steps + 1, 2, n, HIDDEN), np.float32)
    for t in range(steps):
        h = states[t]
        given = w["bytes"].take(both[t], 0)
        own = h @ w["state"]
        gate = np.clip(given[..., : 2 * HIDDEN] + own[..., : 2 * HIDDEN], 0, 1)
        keep, reset = gate[..., :HIDDEN], gate[..., HIDDEN:]
        new = np.clip(given[..., 2 * HIDDEN:] + reset * own[..., 2 * HIDDEN:], -1, 1)
        states[t + 1] = h + keep * (new - h)
        if trace is not None:
            trace.append((both[t], own, gate, new))
    return states


def probabilities(w: dict[str, np.ndarray], states: np.ndarray) -> np.ndarray:
    """Class probabilities at every position: (steps, segments, classes)."""
    score = states[1:, 0] @ w["out"][0] + states[:0:-1, 1] @ w["out"][1] + w["bias"]
    score -= score.max(-1, keepdims=True)
    np.exp(score, out=score)
    score /= score.sum(-1, keepdims=True)
    return score


def pooled(w: dict[str, np.ndarray], text: np.ndarray) -> np.ndarray:
    """Class probabilities summed over each segment's filled positions: (segments, classes).

    The same network as ``forward``, laid out feature by feature in reused
    buffers, which takes less than half the time.
    """
    n, steps = text.shape
    read = np.ascontiguousarray(text.T).astype(np.intp)
    table = np.ascontiguousarray(w["bytes"].reshape(2, 256, -1).transpose(0, 2, 1))
    state, out = (np.ascontiguousarray(w[k].transpose(0, 2, 1)) for k in ("state", "out"))
    h = np.zeros((2, HIDDEN, n), np.float32)
    given = np.empty((2, 3 * HIDDEN, n), np.float32)
    own = np.empty_like(given)
    score = np.empty((2, steps, len(w["bias"]), n), np.float32)
    gate, new = own[:, : 2 * HIDDEN], own[:, 2 * HIDDEN:]
    for t in range(steps):
        for way, at in ((0, t), (1, steps - 1 - t)):
            np.take(table[way], read[at], 1, out=given[way], mode="clip")
        np.matmul(state, h, out=own)
        gate += given[:, : 2 * HIDDEN]
        np.clip(gate, 0, 1, out=gate)
        new *= gate[:, HIDDEN:]
        new += given[:, 2 * HIDDEN:]
        np.clip(new, -1, 1, out=new)
        new -= h
        new *= gate[:, :HIDDEN]
        h += new
        np.matmul(out[0], h[0], out=score[0, t])
        np.matmul(out[1], h[1], out=score[1, steps - 1 - t])
    p = score[0]
    p += score[1]
    p += w["bias"][:, None]
    p -= p.max(1, keepdims=True)
    np.exp(p, out=p)
    p /= p.sum(1, keepdims=True)
    p *= (read > 0)[:, None]
    return p.sum(0).T


def gradients(w: dict[str, np.ndarray], text: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss over all filled positions and its gradients, by backpropagation through time."""
    trace: list = []
    states = forward(w, text, trace)
    p = probabilities(w, states)
    filled = (text.T > 0).astype(np.float32)
    total = max(float(filled.sum()), 1.0)
    loss = float(-(np.log(np.take_along_axis(p, np.broadcast_to(label[None, :, None], (*p.shape[:2], 1)), 2)[..., 0] + 1e-9) * filled).sum() / total)
    p[:, np.arange(len(label)), label] -= 1
    p *= filled[..., None] / total
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["bias"] = p.sum((0, 1))
    g["out"][0] = np.tensordot(states[1:, 0], p, ((0, 1), (0, 1)))
    g["out"][1] = np.tensordot(states[:0:-1, 1], p, ((0, 1), (0, 1)))
    from_out = np.stack([p @ w["out"][0].T, p[::-1] @ w["out"][1].T], 1)
    back = np.zeros_like(states[0])
    for t in range(len(trace) - 1, -1, -1):
        read, own, gate, new = trace[t]
        h = states[t]
        back = back + from_out[t]
        keep, reset = gate[..., :HIDDEN], gate[..., HIDDEN:]
        d_new = back * keep * ((new > -1) & (new < 1))
        d_gate = np.concatenate([back * (new - h), d_new * own[..., 2 * HIDDEN:]], -1) * ((gate > 0) & (gate < 1))
        d_own = np.concatenate([d_gate, d_new * reset], -1)
        d_given = np.concatenate([d_gate, d_new], -1)
        g["state"] += h.transpose(0, 2, 1) @ d_own
        order = np.argsort(read, None, kind="stable")
        seen, first = np.unique(read.ravel()[order], return_index=True)
        g["bytes"][seen] += np.add.reduceat(d_given.reshape(-1, 3 * HIDDEN)[order], first)
        back = back * (1 - keep) + d_own @ w["state"].transpose(0, 2, 1)
    return loss, g


def train(text: np.ndarray, label: np.ndarray, classes: int, rounds: int = 500, batch: int = 384, rate: float = 0.02) -> dict[str, np.ndarray]:
    """Fit the network to labelled segments with Adam."""
    rnd = np.random.default_rng(11)
    w = start_weights(classes)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, rounds + 1):
        pick = rnd.integers(0, len(text), batch)
        _, g = gradients(w, text[pick], label[pick])
        size = np.sqrt(sum(float((x * x).sum()) for x in g.values()))
        for k in w:
            own = g[k] / max(1.0, size)
            mean[k] += 0.1 * (own - mean[k])
            square[k] += 0.01 * (own * own - square[k])
            w[k] -= rate * min(1.0, 2 * (1 - step / (rounds + 1))) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return w


def segments(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into rows of ``SEGMENT`` bytes (the last one filled up with zeros), and each row's text."""
    count = -(-np.diff(offsets) // SEGMENT)
    owner = np.repeat(np.arange(len(count)), count)
    begin = offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * SEGMENT
    at = begin[:, None] + np.arange(SEGMENT)
    return np.where(at < offsets[owner + 1][:, None], np.append(raw, np.zeros(SEGMENT, np.uint8))[at], np.uint8(0)), owner


def fit_sample(names: list[str], each: int):
    """Arrow function over the whole sample (text, lang) -> one row with the network; ``each`` segments of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            raw, offsets = W.text_buffer(batch.column(0))
            label = np.array([names.index(x) for x in batch.column(1).to_pylist()], np.int64)
            for lo, hi in W.slices(offsets):
                rows, owner = segments(raw[offsets[lo]: offsets[hi]], offsets[lo: hi + 1] - offsets[lo])
                count = np.bincount(owner, minlength=hi - lo)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                evenly = place * each // count[owner] != (place - 1) * each // count[owner]  # spread over the whole text
                texts.append(rows[evenly])
                labels.append(label[lo + owner[evenly]])
        if texts and sum(map(len, texts)):
            out = io.BytesIO()
            np.savez(out, **train(np.concatenate(texts), np.concatenate(labels), len(names)))
            yield pa.RecordBatch.from_arrays([pa.array([out.getvalue()], pa.binary())], ["model"])
    return run


def predict_texts(model: bytes | None, names: list[str]):
    """Arrow function: (doc_id, text, held_out, letters) -> language and pooled probability."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = dict(np.load(io.BytesIO(model))) if model else None
        for batch in batches:
            raw, offsets = W.text_buffer(batch.column(1))
            total = np.zeros((batch.num_rows, len(names)))
            for lo, hi in W.slices(offsets, 2 << 20) if w else []:
                rows, owner = segments(raw[offsets[lo]: offsets[hi]], offsets[lo: hi + 1] - offsets[lo])
                for k in range(0, len(rows), TOGETHER):
                    text, own = rows[k: k + TOGETHER], owner[k: k + TOGETHER]
                    p = pooled(w, text)
                    for c in range(len(names)):
                        total[lo:hi, c] += np.bincount(own, p[:, c], hi - lo)
            share = total / np.maximum(total.sum(1, keepdims=True), 1e-9)
            known = batch.column(3).to_numpy(zero_copy_only=False).astype(bool) & (total.sum(1) > 0)
            best = share.argmax(1) if names else np.zeros(len(share), int)
            lang = np.where(known, np.array([*names, UNKNOWN], object)[np.where(known, best, -1)], UNKNOWN)
            score = np.where(known, share.max(1, initial=0), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(lang, pa.string()), pa.array(np.clip(score, 0, 1))],
                                             ["doc_id", "held_out", "lang_pred", "score"])
    return run


def fit_language_model(docs: DataFrame, sample_rows: int = 1000, each: int = 12, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> tuple[bytes | None, list[str]]:
    """Train on about ``sample_rows`` texts of every language and ``each`` segments of each text.

    Rows whose id's crc32 is divisible by 5, and rows without id, text or
    language, are not learnt from. Returns the network and its languages.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.crc32(F.col("doc_id").cast("string")) % 5 != 0))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    names = sorted(counts)
    if not names:
        return None, []
    most = F.coalesce(*[F.when(F.col("lang") == n, F.lit((1 << 20) * sample_rows / counts[n])) for n in names])
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < most)
    fitted = sample.select("text", "lang").repartition(1).mapInArrow(fit_sample(names, each), "model binary").collect()
    return (bytes(fitted[0].model), names) if fitted else (None, names)


def predict_language(docs: DataFrame, model: bytes | None, names: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every text: ``doc_id, held_out, lang_pred, score``.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything if nothing was learnt. ``held_out`` marks ids never learnt from.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.col(text_col)
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                       F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False)).alias("held_out"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters")) \
        .mapInArrow(predict_texts(model, names), f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents that state theirs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return predict_language(docs, *fit_language_model(docs))
