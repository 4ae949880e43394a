"""Repeated line runs against a plain search over all starts."""

import random

from chartpulse.llm import lines


def plain_removal(rows: list[tuple], least: int) -> dict:
    """Text left of every document, by trying every run of ``least`` lines in order."""
    seen, out = set(), {}
    for doc, text in sorted({(r[0], r[1]) for r in rows if r[1] is not None}):
        own = text.split("\n")
        gone = set()
        for i in range(len(own) - least + 1):
            run = tuple(own[i: i + least])
            if run in seen:
                gone |= set(range(i, i + least))
            seen.add(run)
        out[doc] = ("\n".join(x for i, x in enumerate(own) if i not in gone), len(gone))
    return out


def test_runs_match_plain_search(spark):
    rnd = random.Random(2)
    # Made-up lines; few different ones, so runs repeat within and across documents.
    shared = [[f"line {rnd.randint(0, 60)}" for _ in range(rnd.randint(2, 12))] for _ in range(8)]
    texts = ["\n".join(x for _ in range(rnd.randint(0, 4)) for x in (rnd.choice(shared) if rnd.random() < 0.5 else [f"own {rnd.random()}", ""]))
             for _ in range(150)]
    texts += texts[:15] + [None, "", "\n\n\n", "same\n" * 40]
    rows = [(i, t, 5, "clash") for i, t in enumerate(texts)]
    rows += rows[3:6]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, at int, name string").repartition(3)
    for least in (1, 2, 3):
        want = plain_removal(rows, least)
        got = lines.remove_repeated_lines(df, least).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.text, r.lines_removed) == want.get(r.doc_id, (None, 0)), (least, r.doc_id)
    assert lines.remove_repeated_lines(df.limit(0)).count() == 0


def test_short_runs_go_if_they_have_enough_words(spark):
    # Made-up lines: one long, two that are long only together, and a short stock line.
    long, half, rest = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 50), ("b", 30), ("c", 20)))
    rows = [(1, f"{long}\nstock"), (2, long), (3, f"{half}\n{rest}"), (4, f"own\n{half}\n{rest}\nend"), (5, f"{half}\nstock"), (6, f"stock\n{long}\nnew")]
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in got} == {
        1: (rows[0][1], 0), 2: ("", 1), 3: (rows[2][1], 0), 4: ("own\nend", 2), 5: (rows[4][1], 0), 6: ("stock\nnew", 1)}
