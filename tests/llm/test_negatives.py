"""Hard negatives against all inner products, computed at once."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from chartpulse.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, chunk int, rank int"


def plain_negatives(rows, anchors, positives=5, most=3) -> set[tuple]:
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    out = set()
    for a in anchors & rows.keys():
        ranked = sorted((-score(a, b), b) for b in rows if b != a)
        for s, p in [(s, b) for s, b in ranked if rows[b][0] == rows[a][0]][:positives]:
            window = [(n, b) for n, b in ranked if rows[b][0] != rows[a][0] and 50 * -s <= 100 * -n <= 95 * -s]
            out |= {(a, p, k + 1, b, -s, -n) for k, (n, b) in enumerate(window[:most])}
    return out


def test_matches_all_inner_products(spark, monkeypatch):
    for name, value in (("ANCHOR_GROUP", 20), ("CHUNK_ROWS", 90)):  # read on the driver: many groups and chunks
        monkeypatch.setattr(negatives, name, value)
    rnd = random.Random(2)
    middle = [[rnd.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = []
    for i in range(600):
        label = rnd.randrange(4)
        rows.append((i, [float(np.float32(x + rnd.gauss(0, 0.6))) for x in middle[label]], label if i % 7 else (label + 1) % 4))
    rows += [(600 + k, rows[k][1], rows[k][2]) for k in range(30)]  # equal vectors
    rows += [(700, [0.0] * 12, 1), (705, [0.5], 2), (710, [], 2), (715, [3e4] * 12, 3)]
    odd = [(720, None, 1), (725, [1.0, None], 1), (730, [float("nan")] * 12, 1), (735, [float("inf")] * 12, 1), (740, rows[1][1], None), (None, rows[1][1], 1)]
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows + odd + rows[:40]], SCHEMA).repartition(3)
    got = [tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    want = plain_negatives(rows, {i for i, _, _ in rows if i % 5 == 0})
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 300


def test_scan_keeps_every_row_in_range():
    rnd = np.random.default_rng(5)
    values, anchor = rnd.integers(-300, 300, (64, 3000)).astype(np.float64), rnd.integers(-300, 300, 64).astype(np.float64)
    want = anchor @ values
    low, high = values.min(axis=1), values.max(axis=1)
    place, score = negatives.scan(anchor, values, low, high, 500_000, 900_000)
    assert (place == np.flatnonzero((want >= 500_000) & (want <= 900_000))).all() and (score == want[place]).all()
    place, score = negatives.scan(anchor, values, low, high, -np.inf, np.inf, 6)
    assert set(np.argsort(-want)[:6]) <= set(place)


def test_empty_tables_and_lone_rows(spark):
    df = spark.createDataFrame([(0, [1.0], 1, "", 0, 0)], SCHEMA)
    assert negatives.hard_negatives(df, F.lit(True)).count() == 0
    assert negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
