"""Toxicity scores on made-up texts; the insults are invented words."""

import random

from tablewright.llm import toxicity

PLAIN = "the river runs past old mills and quiet fields where people walk on summer days".split()
INSULTS = ["grobblehead", "snorfwit", "plonkbrain"]


def _texts(n):
    rng = random.Random(1)
    rows = []
    for i in range(n):
        words = rng.choices(PLAIN, k=30)
        if i % 2:
            words[rng.randrange(30)] = rng.choice(INSULTS)
            words[rng.randrange(30)] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), i % 2))
    return rows


def test_held_out_texts_and_misspellings_are_told_apart(spark):
    rows = _texts(400)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    held = [i for i, _, _ in rows if got[i].held_out]
    assert 40 < len(held) < 120
    assert sum(got[i].predicted == i % 2 for i in held) >= 0.95 * len(held)
    clean, misspelt = " ".join(PLAIN), " ".join([*PLAIN, "grobbleheadd", "snorfwitt"])
    odd = spark.createDataFrame([(1, clean, "x"), (2, misspelt, "x"), (3, None, "x"), (4, "", None), (4, "", None)],
                                "doc_id long, text string, score string")
    scores = sorted((r.doc_id, r.score) for r in toxicity.score_toxicity(odd, model).collect())
    assert len(scores) == 5 and all(0 <= s <= 1 for _, s in scores)
    assert scores[1][1] > scores[0][1] and scores[2][1] == scores[3][1] == scores[4][1]


def test_no_rows_and_one_class(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs)
    assert toxicity.score_toxicity(docs, model).count() == 0
    assert toxicity.train(["a b", "c"], [0, 0]).bias < 0
