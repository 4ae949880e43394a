"""ONNX title encoder on a tiny made-up model: windows of long texts average to the whole-text mean."""

import tempfile

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from chartpulse.ml.encoders import OnnxTitleEncoder


def _varint(n):
    out = b""
    while True:
        b, n = n & 0x7F, n >> 7
        if n:
            out += bytes([b | 0x80])
        else:
            return out + bytes([b])


def _field(num, wire, payload):
    key = _varint((num << 3) | wire)
    return key + (_varint(payload) if wire == 0 else _varint(len(payload)) + payload)


def _s(num, text):
    return _field(num, 2, text.encode())


def _m(num, body):
    return _field(num, 2, body)


def _i(num, value):
    return _field(num, 0, value)


def _value_info(name, elem, dims):
    shape = b"".join(_m(1, _i(1, d) if isinstance(d, int) else _s(2, d)) for d in dims)
    return _s(1, name) + _m(2, _m(1, _i(1, elem) + _m(2, shape)))


def _gather_model(table: np.ndarray) -> bytes:
    """A one-node ONNX model (protobuf written by hand): states = table[input_ids]. Made up for the test."""
    v, d = table.shape
    init = _i(1, v) + _i(1, d) + _i(2, 1) + _s(8, "emb") + _field(9, 2, table.astype("<f4").tobytes())
    node = _s(1, "emb") + _s(1, "input_ids") + _s(2, "states") + _s(3, "g") + _s(4, "Gather")
    graph = (_m(1, node) + _s(2, "g") + _m(5, init) + _m(11, _value_info("input_ids", 7, ["b", "t"]))
             + _m(11, _value_info("attention_mask", 7, ["b", "t"]))
             + _m(12, _value_info("states", 1, ["b", "t", d])))
    return _i(1, 8) + _m(8, _s(1, "") + _i(2, 13)) + _m(7, graph)


def test_onnx_encoder_windows_and_blanks(spark):
    folder = tempfile.mkdtemp(prefix="onnx-")
    table = np.arange(12, dtype=np.float32).reshape(4, 3)
    with open(f"{folder}/model.onnx", "wb") as fh:
        fh.write(_gather_model(table))
    tok = Tokenizer(WordLevel({"[UNK]": 0, "a": 1, "b": 2, "c": 3}, unk_token="[UNK]"))
    tok.pre_tokenizer = Whitespace()
    tok.save(f"{folder}/tokenizer.json")
    encoder = OnnxTitleEncoder(f"{folder}/model.onnx", f"{folder}/tokenizer.json", "mean", max_tokens=2, dim=3)
    df = spark.createDataFrame([("x", "A b C"), ("y", "  "), ("z", None), ("w", "c")], "video_id string, title string")
    got = {r["video_id"]: r["title_emb"] for r in encoder.encode(df).collect()}
    assert np.allclose(got["x"], table[1:4].mean(axis=0))
    assert got["y"] == [0.0, 0.0, 0.0] and got["z"] == [0.0, 0.0, 0.0]
    assert np.allclose(got["w"], table[3])
