"""Passage removal against a plain count of windows; shards against their stated laws."""

import hashlib
import random
import re
from collections import Counter

from chartpulse.llm import passages, shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, place string, start int"


def made_up_texts(seed: int) -> list[tuple]:
    """Invented word sequences with shared passages, whole copies, nulls and odd white space."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice("ab") * rnd.randint(1, 3) if rnd.random() < 0.3 else str(rnd.randint(0, 10**6))
    shared = [[word() for _ in range(rnd.randint(3, 30))] for _ in range(4)]
    texts = []
    for _ in range(120):
        parts = [rnd.choice(shared) if rnd.random() < 0.4 else [word() for _ in range(rnd.randint(0, 25))] for _ in range(rnd.randint(0, 5))]
        texts.append(rnd.choice(["", " "]) + rnd.choice([" ", "\n", "\t  "]).join(w for p in parts for w in p))
    texts += texts[:20] + [None, "", " \n", "x " * 60, "é" * 5000]
    return [(i if i % 17 else None, t, "xx", "clash", 1) for i, t in enumerate(texts)]


def plain_removal(texts: list, width: int) -> list[tuple[int, int, str]]:
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i: i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i: i + width])] > 1 for j in range(i, i + width)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def test_passages_match_plain_count(spark):
    for width, seed in ((8, 1), (5, 2), (3, 3)):
        rows = made_up_texts(seed)
        df = spark.createDataFrame(rows, DOCS).repartition(4)
        got = passages.remove_repeated_passages(df, width).collect()
        found = Counter((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in got)
        want = Counter((r[0], *p) for r, p in zip(rows, plain_removal([r[1] for r in rows], width)))
        assert found == want
        assert all(sum(s["to"] - s["from"] for s in r.removed or []) == r.n_removed for r in got)


def test_common_phrases_do_not_gather_in_one_group(spark, monkeypatch):
    rnd = random.Random(6)
    # Made-up texts: the same few phrases, each time between other words.
    phrases = [[f"p{i}{c}" for c in "abcde"] for i in range(10)]
    own = lambda: [str(rnd.randint(0, 10**9)) for _ in range(4)]
    rows = [(i, " ".join(w for p in phrases for w in own() + p), "", "", 0) for i in range(150)]
    rows += rows[:5]
    df = spark.createDataFrame(rows, DOCS).repartition(3)
    monkeypatch.setattr(passages, "SPREAD_WINDOWS", 100)
    keyed = df.selectExpr("doc_id k1", "doc_id k2", "text")
    groups = passages.shuffle_rows(keyed, 8).where("codes is not null").groupBy("gram").agg({"n": "sum"})
    assert max(r[1] for r in groups.collect()) <= 100
    got = passages.remove_repeated_passages(df, 8).collect()
    found = Counter((r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in got)
    assert found == Counter(plain_removal([r[1] for r in rows], 8))


def test_passages_of_no_rows(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_shards_are_even_and_gapless(spark):
    # A third of the rows are copies of one text.
    rows = made_up_texts(4) * 4 + [(10_000 + i, "same text " * 5, "", "", 0) for i in range(300)]
    df = spark.createDataFrame(rows, DOCS).repartition(3)
    got = shards.shard_by_bytes(df, 4, most_rows=50).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    assert all(r.size == len((r.text or "").encode()) + 1 for r in got)
    by = {s: [r for r in got if r.shard == s] for s in range(4)}
    total, largest = sum(r.size for r in got), max(r.size for r in got)
    for own in by.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 4) <= 2 * 4 * largest
    assert shards.shard_by_bytes(spark.createDataFrame([], DOCS), 4).count() == 0
