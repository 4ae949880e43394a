"""Near-duplicate groups against a comparison of all pairs of full shingle sets."""

import random
import re

from chartpulse.llm import near

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_groups(rows: list[tuple], width: int) -> list[tuple]:
    sets = []
    for _, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i: i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set())
    label = list(range(len(rows)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                label[find(i)] = find(j)
    ids: dict = {}
    for i, (doc, *_) in enumerate(rows):
        ids.setdefault(find(i), []).append(doc)
    return sorted((doc, len(s), min(ids[find(i)])) for i, ((doc, *_), s) in enumerate(zip(rows, sets)))


def made_up_copies(seed: int) -> list[tuple]:
    """Invented texts: a large family of near copies with chains, a passage most texts share, short texts and nulls."""
    rnd = random.Random(seed)
    text = lambda n: [str(rnd.randint(0, 10**6)) for _ in range(n)]
    passage, base = text(40), text(90)
    rows = [None, "", " \t", "One two", "one TWO", "x", "a b c d", "A b c d ", "É b c d", "é b c d"]
    for k in range(150):
        w = list(base)
        for _ in range(rnd.randint(0, 6)):
            w[rnd.randrange(len(w))] = str(rnd.randint(0, 10**6))
        rows.append(" ".join(w))
    chain = text(100)
    for _ in range(30):
        chain = [*chain[2:], *text(2)]
        rows.append("\n".join(chain))
    rows += [" ".join(text(rnd.randint(5, 200)) + passage) for _ in range(100)]
    rows += rows[20:60]
    rnd.shuffle(rows)
    return [(i, t, "clash", 1) for i, t in enumerate(rows)]


def test_groups_match_all_pairs(spark, monkeypatch):
    rows = made_up_copies(5)
    df = spark.createDataFrame(rows, "doc_id bigint, text string, list string, node int").repartition(3)
    want = plain_groups(rows, 4)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in near.near_duplicates(df, 4).collect()) == want
    # Lists and clusters beyond one block give the same groups.
    monkeypatch.setattr(near, "LIST_BLOCK", 40)
    monkeypatch.setattr(near, "SHINGLE_BLOCK", 4000)
    got = near.near_duplicates(df, 4).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_no_rows_and_null_ids(spark):
    kind = "doc_id bigint, text string"
    assert near.near_duplicates(spark.createDataFrame([], kind)).count() == 0
    rows = near.near_duplicates(spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, None), (3, None)], kind)).collect()
    assert len(rows) == 4 and all(r.kept for r in rows)
