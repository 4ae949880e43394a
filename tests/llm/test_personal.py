"""Exact spans against Python's own regular expressions; added spans on made-up texts."""

import hashlib
import random
import re

from chartpulse.llm import personal

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v // 10 + v % 10 for v in values) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    out = [(m.start(), 1, "email", m.end()) for m in EMAIL.finditer(text)]
    out += [(m.start(), 2, "ip", m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
    out += [(m.start(), 3, "card", m.end()) for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    out += [(m.start(), 4, "phone", m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(out)


def made_up_texts() -> list:
    """Invented addresses and numbers, joined in ways that break simple patterns."""
    rnd = random.Random(6)
    parts = ["a.b@c-d.example", "x@y", "@", "me@host.test.", "_z@q.test", "1.2.3.4", "300.1.2.3", "001.02.255.0", "1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "4111111111111111", "+1 (017) 555-7713", "+44 20 7946 0958", "+1", "12", "7", "-", " ", "  ", "\n", ".", "é", "😀", "word", "(", "+", "5555555555554444"]
    texts = ["".join(rnd.choice(parts) + rnd.choice(["", " ", " "]) for _ in range(rnd.choice([2, 9, 60]))) for _ in range(1500)]
    return texts + [None, ""]


def test_exact_spans_match_plain_patterns(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id bigint, text string, kind string, start int").repartition(4)
    got = {r.id: r.spans for r in personal.personal_data(df).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert [(s.start, s.order, s.kind, s.stop) for s in got[i] if s.exact] == plain_spans(t or ""), (t or "")[:200]
        assert all((t or "")[s.start: s.stop] == s.found for s in got[i])
        taken = [(s.start, s.stop) for s in got[i] if s.exact]
        if len(taken) < 100:
            assert not any(s.start < b and a < s.stop for s in got[i] if not s.exact for a, b in taken)


def test_long_runs_take_one_pass(spark):
    texts = [("7" * 300_000, 0), ("a" * 300_000, 0), ("+" + "1." * 100_000, 25_000), ("x@y.test " * 20_000, 20_000)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id bigint, text string")
    got = personal.personal_data(df).selectExpr("id", "size(filter(spans, s -> s.exact)) as n")
    assert {r.id: r.n for r in got.collect()} == {i: n for i, (_, n) in enumerate(texts)}


def test_classifier_adds_spans(spark):
    rnd = random.Random(1)
    number = lambda: f"+1 ({rnd.randint(200, 999)}) 555-{rnd.randint(1000, 9999)}"  # made-up phone numbers
    texts = [f"words call {number()} soon" for _ in range(300)] + [f"order {rnd.randint(10**15, 10**16)} build 1.2.3.4 done" for _ in range(300)]
    texts += ["phone +1 (377) 555-0271 4795522935961213 word", "mail jane.doe (at) example (dot) com please"]  # made up
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.id: [s.found for s in r.spans if not s.exact] for r in personal.personal_data(df).collect()}
    assert "+1 (377) 555-0271" in got[600]
    assert sum(bool(got[i]) for i in range(300, 600)) < 60  # a tenth of random numbers pass the card check


def test_reliabilities_find_the_useless_labeler():
    rnd = random.Random(3)
    counts = {}
    for _ in range(5000):
        truth = rnd.random() < 0.4
        say = lambda right: 1 if truth == (rnd.random() < right) else -1
        pattern = ("card", say(0.95), say(0.9), say(0.5), say(0.85))
        counts[pattern] = counts.get(pattern, 0) + 1
    found = personal.reliabilities(counts)
    assert found["card", 1, 1, -1, 1] > 0.95 and found["card", -1, -1, 1, -1] < 0.05


def test_document_columns(spark, sf_small):
    got = {r.doc_id: r for r in personal.document_personal_data(spark, sf_small).collect()}
    for d in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect():
        want = plain_spans(d.text or "")
        listed = ",".join(f"{k}:{a}:{b}" for a, _, k, b in want)
        assert got[d.doc_id].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert tuple(got[d.doc_id])[1:5] == tuple(sum(k == kind for _, _, k, _ in want) for kind in personal.KINDS)
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert personal.personal_data(empty).count() == 0
