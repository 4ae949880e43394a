"""Token links against a plain version that walks both token sequences by hand."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartpulse.llm import alignment
from chartpulse.llm.tokens import byte_letters

BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def groups_of(text, a_coder, b_coder, letters) -> list:
    """Groups of token ids of one text, as pairs of lists."""
    if not text:
        return []
    sides = []
    a = a_coder.encode(f" {text}", add_special_tokens=False).ids
    sides.append([(k, bytes(letters[c] for c in a_coder.id_to_token(k))) for k in a])
    sides.append([(k, bytes([int(b_coder.id_to_piece(k)[3:5], 16)]) if b_coder.is_byte(k)
                   else b_coder.id_to_piece(k).replace("▁", " ").encode()) for k in b_coder.encode(text)])
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
        return []
    ends = []
    for side in sides:
        at, own = 0, []
        for _, token in side:
            at += len(token)
            own.append(at)
        ends.append(own)
    shared = sorted(set(ends[0]) & set(ends[1]))
    out = [([], []) for _ in shared]
    for which in (0, 1):
        for (k, _), end in zip(sides[which], ends[which]):
            out[bisect_left(shared, end)][which].append(k)
    return out


def plain_alignment(texts) -> list[tuple]:
    a_coder, b_coder, letters = Tokenizer.from_file(BPE), SentencePieceProcessor(model_file=PIECES), byte_letters()
    a_coder.encode_special_tokens = True
    groups = [groups_of(t, a_coder, b_coder, letters) for t in texts]
    links = [Counter((x, y) for a, b in own for x in a for y in b) for own in groups]
    totals = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (a, _), n in totals.items():
        best[a] = max(best[a], n)
    names = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own) for own in groups]
    return [(sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(link.values()),
             sum(n for p, n in link.items() if totals[p] == best[p[0]]), sum(n * totals[p] for p, n in link.items()), name)
            for own, link, name in zip(groups, links, names)]


def made_up_texts() -> list:
    rnd = random.Random(8)
    signs = ["the", "Über", "é", " ", "  ", "\n", "\r\n", "12345", "日本語", "😀", "<|endoftext|>", "<s>", "<0x41>", "I'll", "́", "\0", "ing", "ß", "﻿"]
    texts = ["".join(rnd.choice(signs) + rnd.choice(["", " "]) for _ in range(rnd.choice([3, 40, 900]))) for _ in range(150)]
    return texts + [None, "", " ", "a▁b", "same words", "same words", "x" * 5000, "word " * 30_000]


def test_links_match_a_plain_version(spark):
    texts = made_up_texts()
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, block int, links string").repartition(5)
    found = alignment.align_vocabularies(docs, BPE, PIECES, block_bytes=5000)
    got = {r.id: tuple(r[c] for c in COLUMNS) for r in found.texts.collect()}
    want = plain_alignment(texts)
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert got[i] == want[i], (i, (t or "")[:60])
    assert found.pairs.where("best").select("a").distinct().count() == found.pairs.select("a").distinct().count()


def test_digest_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], "doc_id bigint, text string")
    plain = alignment.align_vocabularies(docs, BPE, PIECES).texts.collect()
    short = alignment.align_vocabularies(docs, BPE, PIECES, digest=True).texts.collect()
    want = sorted(hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in plain)
    assert sorted(r.groups for r in short) == want and want[0] == "" and want[1] == want[2]
    assert alignment.align_vocabularies(docs.limit(0), BPE, PIECES).texts.count() == 0


def test_document_columns(spark, sf_small):
    got = alignment.document_alignment(spark, sf_small)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = {r.doc_id: r for r in got.collect()}
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    for d, want in zip(docs, plain_alignment([d.text for d in docs])):
        assert tuple(rows[d.doc_id])[1:7] == want[:6]
        assert rows[d.doc_id].groups_sha256 == (hashlib.sha256(want[6].encode()).hexdigest() if want[6] else "")
