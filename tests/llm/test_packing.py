"""Token ids against the tokenizer library; packing against its laws and a lower bound."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from chartpulse.llm import packing, tokens

DOCS = "doc_id bigint, text string, size int, part int, rank int"


def library_ids(texts: list) -> list[list[int]]:
    coder = Tokenizer.from_file(packing.default_tokenizer())
    return [[*e.ids, 1] for e in coder.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def made_up_texts(n: int) -> list:
    rnd = random.Random(3)
    signs = ["the", "Über", "é", " ", "  ", "\n", "\n\n", "\t", " ", " ", "\r\n", "'s", "12", "...", "日本", "\x1c", "😀", "<|endoftext|>", "I'll", "́"]
    texts = ["".join(rnd.choice(signs) + rnd.choice(["", " "]) for _ in range(rnd.choice([3, 40, 900, 4000]))) for _ in range(n)]
    return texts + [None, "", " ", "a\0 b c", "\n", "word " * 2047, "word"]


def test_ids_match_the_tokenizer_library():
    encoder = tokens.TextEncoder(tokens.read_vocabulary(packing.default_tokenizer()), tokens.read_special_tokens(packing.default_tokenizer()))
    texts = made_up_texts(300)
    for text, want in zip(texts, library_ids(texts)):
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == want[:-1], repr((text or "")[:80])


def test_packing_laws(spark):
    texts = made_up_texts(250)
    df = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in enumerate(texts)], DOCS).repartition(3)
    rows = packing.pack_documents(df, packing.default_tokenizer(), keep_ids=True).collect()
    want, by_doc, by_sequence = library_ids(texts), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id][r.start: r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(want[r.doc_id])
    for doc, own in by_doc.items():
        assert sum(r.length for r in own) == len(want[doc]) and len({r.start for r in own}) == len(own)
    assert len(by_doc) == len(texts)
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert len(by_sequence) <= 1.03 * sum(map(len, want)) / 2048 + 2
    assert packing.pack_documents(spark.createDataFrame([], DOCS), packing.default_tokenizer()).count() == 0


def test_patterns_place_every_piece():
    rnd = np.random.default_rng(1)
    sizes = np.sort(rnd.choice(np.arange(1, 257), 120, replace=False))
    demand = rnd.integers(1, 100_000, 120)
    plans = packing.cutting_patterns(sizes, demand, 256)
    assert (sum(use * p for use, p in plans) == demand).all()
    assert all(p @ sizes <= 256 for _, p in plans)
    # Pieces over half a sequence need one each; smaller ones fill what is left beside them (Martello and Toth's bound).
    large = sizes > 128
    bounds = []
    for low in range(129):
        mid, small = large & (sizes <= 256 - low), ~large & (sizes >= low)
        spare = 256 * demand[mid].sum() - sizes[mid] @ demand[mid]
        bounds.append(demand[large].sum() + max(0, (sizes[small] @ demand[small] - spare) / 256))
    assert sum(use for use, _ in plans) <= 1.02 * max(bounds)
