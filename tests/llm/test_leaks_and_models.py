"""Benchmark items against plain containment; the network's gradients; a planted toxic word."""

import random

import numpy as np

from chartpulse.llm import contamination, language, toxicity


def test_leaks_match_plain_containment(spark):
    rnd = random.Random(4)
    text = lambda n: [f"w{rnd.randint(0, 10**6)}" for _ in range(n)]
    items = [text(n) for n in (3, 5, 7, 12, 20, 45, 90, 200)]  # made-up items; the first is too short to search
    docs = [text(rnd.randint(0, 900)) for _ in range(80)]
    for k in range(0, 80, 2):
        at = rnd.randint(0, len(docs[k]))
        docs[k][at:at] = [w.upper() for w in items[k // 2 % 8]]
    grams = lambda w: {tuple(x.lower() for x in w[i: i + 5]) for i in range(len(w) - 4)}
    want = {(d, i) for d, w in enumerate(docs) for i, q in enumerate(items) if grams(q) and len(grams(q) & grams(w)) >= 0.8 * len(grams(q))}
    df = spark.createDataFrame([(i, " ".join(w), 1) for i, w in enumerate(docs)] + [(None, None, 1)], "doc_id bigint, text string, item int")
    asked = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(99, None)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated_documents(df, asked).collect()} == want and want
    assert contamination.contaminated_documents(df.limit(0), asked.limit(0)).count() == 0


def test_network_gradients_and_pooling():
    w, rnd = language.start_weights(3), np.random.default_rng(0)
    text, label = rnd.integers(1, 255, (5, 7)).astype(np.uint8), rnd.integers(0, 3, 5)
    _, found = language.gradients(w, text, label)
    for name, at in (("state", (0, 0, 0)), ("out", (1, 4, 1)), ("bias", (2,))):
        loss = []
        for step in (0.01, -0.01):
            moved = {k: v.copy() for k, v in w.items()}
            moved[name][at] += step
            loss.append(language.gradients(moved, text, label)[0])
        assert abs((loss[0] - loss[1]) / 0.02 - found[name][at]) < 1e-3
    assert np.allclose(language.pooled(w, text), language.probabilities(w, language.forward(w, text)).sum(0), atol=1e-3)


def test_toxic_word_is_learnt(spark):
    rnd = random.Random(1)
    # Made-up texts; one invented word marks the toxic ones.
    rows = [(i, " ".join(str(rnd.randint(0, 999)) for _ in range(40)) + (" Grumblefoo " if i % 3 == 0 else " "), int(i % 3 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    got = toxicity.toxicity_scores(df.select("doc_id", "text"), df.select("doc_id", "toxic")).where("held_out").collect()
    assert got and np.mean([r.predicted == int(r.doc_id % 3 == 0) for r in got]) > 0.97


def test_cut_between_toxic_and_clean():
    label = np.array([1, 1, 1, 0, 1, 0, 0, 0, 0, 0])
    scores = np.array([9, 8, 7, 6, 5, 0, -1, -2, -3, np.nan])
    # One clean text (of four) above the line costs less than a missed toxic one if recall weighs more.
    assert toxicity.best_cut(scores, label, 0.5, 2.0) == 2.5
    assert toxicity.best_cut(scores, label, 0.1, 0.5) == 6.5  # in a mostly clean corpus wrong finds cost more
    assert toxicity.best_cut(np.ones(4), np.array([0, 1, 0, 1]), 0.5, 2.0) == 1.0
    assert toxicity.best_cut(scores[:3], label[:3], 0.5, 2.0) == 0.0


def test_registered_toxicity_on_held_out_labels(spark, sf_mid):
    got = toxicity.document_toxicity(spark, sf_mid)
    assert got.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    rows = got.join(labels, "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows) and np.mean(toxic) >= 0.7
