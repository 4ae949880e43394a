"""Title and image encoders that turn text and image bytes into 768-value vectors.

Pretrained multilingual text and vision networks are not part of this package.
Two kinds of encoder are offered:

* ``HashingTitleEncoder`` and ``ByteHistogramImageEncoder``: deterministic
  stand-ins that run anywhere (feature hashing of title words in MLlib; a
  byte histogram of the image file). They give vectors of the right shape and
  let every job run end to end, but their values are not those of a
  pretrained network.
* ``OnnxTitleEncoder``: runs a user-supplied ONNX text encoder with its
  tokenizer file inside an Arrow-batched pandas UDF, loading the model once per
  Python worker, pooling token states by the ``cls`` or ``mean`` rule and
  averaging over windows of long texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartpulse.functions.text import clean_title
from chartpulse.session import ship_package

DIM = 768

# File signatures of the image types the encoders accept: JPEG and PNG.
JPEG_MAGIC = b"\xff\xd8\xff"
PNG_MAGIC = b"\x89PNG\r\n\x1a\n"


def pool_tokens(states: Column, mask: Column, strategy: str = "mean") -> Column:
    """Pool token vectors (array<array<float>>) into one vector.

    ``cls``: the first token's vector. ``mean``: the mask-weighted sum of token
    vectors divided by max(mask count, 1e-9).
    """
    if strategy == "cls":
        return F.element_at(states, 1)
    if strategy != "mean":
        raise ValueError(f"unknown pooling strategy: {strategy}")
    count = F.greatest(F.aggregate(mask, F.lit(0.0), lambda acc, m: acc + m.cast("double")), F.lit(1e-9))
    width = F.size(F.element_at(states, 1))
    weighted = F.zip_with(states, mask, lambda s, m: F.transform(s, lambda x: x.cast("double") * m.cast("double")))
    summed = F.aggregate(weighted, F.array_repeat(F.lit(0.0), width),
                         lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))
    return F.transform(summed, lambda x: x / count)


class HashingTitleEncoder:
    """Cleaned title words hashed into ``dim`` buckets and L2-normalised; blank titles give zeros."""

    def __init__(self, dim: int = DIM):
        self.dim = dim

    def encode(self, df: DataFrame, title_col: str = "title", out_col: str = "title_emb") -> DataFrame:
        words = F.filter(F.split(clean_title(F.col(title_col)), " "), lambda w: F.length(w) > 0)
        tmp = df.withColumn("_words", words)
        tf = HashingTF(numFeatures=self.dim, inputCol="_words", outputCol="_tf").transform(tmp)
        normed = Normalizer(p=2.0, inputCol="_tf", outputCol="_n").transform(tf)
        return (normed.withColumn(out_col, vector_to_array("_n", "float32"))
                      .drop("_words", "_tf", "_n"))


def readable_image(content: Column) -> Column:
    """True when the bytes start with a JPEG or PNG signature and are longer than it."""
    hexed = F.hex(F.substring(content, 1, 8))
    return (F.length(content) > 8) & (hexed.startswith(JPEG_MAGIC.hex().upper())
                                      | hexed.startswith(PNG_MAGIC.hex().upper()))


def _histogram_batch(blobs: pd.Series) -> pd.Series:
    out = []
    for b in blobs:
        if b is None or len(b) <= 8:
            out.append(None)
            continue
        arr = np.frombuffer(bytes(b), dtype=np.uint8)
        parts = np.array_split(arr, 3)
        vec = np.concatenate([np.bincount(p, minlength=256).astype(np.float64) for p in parts])
        norm = np.linalg.norm(vec)
        out.append((vec / norm if norm > 0 else vec).astype(np.float32))
    return pd.Series(out)


_histogram_udf = F.pandas_udf(_histogram_batch, T.ArrayType(T.FloatType()))


class ByteHistogramImageEncoder:
    """Normalised byte histograms of the file's three thirds (768 values); unreadable files give NULL."""

    def encode(self, df: DataFrame, content_col: str = "content", out_col: str = "image_emb") -> DataFrame:
        ship_package(df.sparkSession)
        ok = F.coalesce(readable_image(F.col(content_col)), F.lit(False))
        return df.withColumn(out_col, F.when(ok, _histogram_udf(F.col(content_col))))


class OnnxTitleEncoder:
    """A user-supplied ONNX text encoder and its ``tokenizers`` JSON file, run in Arrow batches.

    The model is loaded once per Python worker (iterator UDF). Inputs are the
    cleaned titles; a text longer than ``max_tokens`` tokens is encoded in
    windows whose vectors are averaged, so no text is cut. Blank titles give
    zeros.
    """

    def __init__(self, model_path: str, tokenizer_path: str, strategy: str = "mean", max_tokens: int = 512,
                 dim: int = DIM, batch_size: int = 64):
        if strategy not in ("mean", "cls"):
            raise ValueError(f"unknown pooling strategy: {strategy}")
        self.model_path, self.tokenizer_path = model_path, tokenizer_path
        self.strategy, self.max_tokens, self.dim, self.batch_size = strategy, max_tokens, dim, batch_size

    def _udf(self):
        model_path, tok_path = self.model_path, self.tokenizer_path
        strategy, max_tokens, dim, batch = self.strategy, self.max_tokens, self.dim, self.batch_size

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            import onnxruntime as ort
            from tokenizers import Tokenizer
            session = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])
            tok = Tokenizer.from_file(tok_path)
            names = {i.name for i in session.get_inputs()}

            def pooled(windows: list[list[int]]) -> np.ndarray:
                width = max(len(w) for w in windows)
                ids = np.zeros((len(windows), width), dtype=np.int64)
                mask = np.zeros((len(windows), width), dtype=np.int64)
                for j, w in enumerate(windows):
                    ids[j, :len(w)] = w
                    mask[j, :len(w)] = 1
                feed = {"input_ids": ids, "attention_mask": mask, "token_type_ids": np.zeros_like(ids)}
                states = session.run(None, {k: v for k, v in feed.items() if k in names})[0]
                if strategy == "cls":
                    return states[:, 0, :]
                m = mask[..., None].astype(np.float32)
                return (states * m).sum(axis=1) / np.maximum(m.sum(axis=1), 1e-9)

            for texts in batches:
                result = [np.zeros(dim, dtype=np.float32).tolist()] * len(texts)
                todo = [i for i, t in enumerate(texts) if isinstance(t, str) and t.strip()]
                # Long texts are cut into windows of max_tokens; every window is encoded and the
                # window vectors are averaged by token count, so the whole text counts.
                windows, owners, sizes = [], [], []
                for i in todo:
                    ids = tok.encode(texts.iloc[i]).ids
                    for a in range(0, len(ids), max_tokens):
                        windows.append(ids[a:a + max_tokens])
                        owners.append(i)
                        sizes.append(len(ids[a:a + max_tokens]))
                vectors = [pooled(windows[a:a + batch]) for a in range(0, len(windows), batch)]
                flat = np.vstack(vectors) if vectors else np.zeros((0, dim), dtype=np.float32)
                acc: dict[int, tuple[np.ndarray, int]] = {}
                for vec, owner, size in zip(flat, owners, sizes):
                    total, count = acc.get(owner, (np.zeros_like(vec), 0))
                    acc[owner] = (total + vec * size, count + size)
                for owner, (total, count) in acc.items():
                    result[owner] = (total / max(count, 1)).astype(np.float32).tolist()
                yield pd.Series(result)

        return F.pandas_udf(run, T.ArrayType(T.FloatType()))

    def encode(self, df: DataFrame, title_col: str = "title", out_col: str = "title_emb") -> DataFrame:
        ship_package(df.sparkSession)
        return df.withColumn(out_col, self._udf()(clean_title(F.col(title_col))))
