"""Benchmark leaks: verbatim, reworded and answered passages are found, others are not."""

import random

import numpy as np

from tablewright.llm import decontaminate


def plain_subsequence(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, best[j] = best[j], last + 1 if x == y else max(best[j], best[j - 1])
    return best[-1]


def test_common_subsequence():
    rng = random.Random(8)
    for _ in range(200):
        a, b = ([b"%d" % rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        want = plain_subsequence(a, b)
        assert decontaminate.Sequence(a).common(b) == want
        assert decontaminate.Sequence(a).common(b, want) == want


def test_words_are_hashed_alike_wherever_they_stand():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcé本9", k=rng.randrange(1, 12))) for _ in range(500)] + ["x" * 3_000_000]
    alone = {w: int(decontaminate.hashes_of(w)[0]) for w in words}
    assert len(set(alone.values())) == len(alone)
    text = [rng.choice(words[:-1]) for _ in range(300_000)] + words[-1:] + words[:9]
    assert decontaminate.hashes_of(", ".join(text).upper() + "\n").tolist() == [alone[w] for w in text]
    assert [len(decontaminate.hashes_of(t)) for t in (None, "", " ?! ")] == [0, 0, 0]


def test_latent_space_matches_a_full_decomposition(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(20)) for _ in range(12)]
    idf = np.linspace(1, 2, decontaminate.FEATURES)
    df = spark.createDataFrame([(t.encode(),) for t in texts], "words binary").repartition(3)
    features, vectors = decontaminate.latent_space(df, idf, rank=24)
    matrix = np.zeros((12, decontaminate.FEATURES))
    for i, t in enumerate(texts):
        for f in decontaminate.features_of(decontaminate.hashes_of(t)):
            matrix[i, f] += idf[f]
    small = matrix[:, features]
    assert np.allclose(small @ vectors @ vectors.T, small, atol=1e-3)
    assert vectors.shape[1] == np.linalg.matrix_rank(small)


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(10)
    word = lambda: f"word{int(rng.paretovariate(0.3)) % 5000}"
    items = {i: [word() for _ in range(rng.choice([15, 40, 60, 150]))] for i in range(30)}
    rows, want = [], set()
    for i in range(300):
        words = [word() for _ in range(rng.randrange(300))]
        if i % 10 == 0:
            k = i // 10
            leak = [f"other{j}" if j % 9 == 4 else w.upper() + "," for j, w in enumerate(items[k])]
            at = rng.randrange(len(words) + 1)
            words[at:at] = leak
            want.add((i, k))
        if i % 10 == 5:  # a quarter of an item is no leak
            words += items[i // 10][: len(items[i // 10]) // 4] if len(items[i // 10]) < 100 else []
        rows.append((i, " ".join(words), 0.5))
    rows += [(900, None, 0.5), (901, "", 0.5), (902, " ".join(items[3]), 0.5), (902, " ".join(items[3]), 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, overlap double").repartition(4)
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(77, None), (78, "?!"), (None, "x")],
                                  "item_id int, text string")
    out = decontaminate.find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in out} == want | {(902, 3)}
    assert len(out) == len(want) + 2
    assert decontaminate.find_leaks(docs.limit(0), bench).count() == 0
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


def test_every_passage_of_a_large_benchmark_is_found(spark):
    rng = random.Random(11)
    word = lambda: f"word{rng.randrange(5000)}"
    items = [[word() for _ in range(rng.randrange(25, 60))] for _ in range(1100)]
    rows = [(i, " ".join([word() for _ in range(50)] + item + [word() for _ in range(50)])) for i, item in enumerate(items)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {(i, i) for i in range(1100)}


def test_a_passage_that_a_third_of_the_documents_hold_is_found(spark):
    rng = random.Random(12)
    items = [[f"item{i}word{j}" for j in range(20)] for i in range(5)]
    rows, want = [], set()
    for i in range(300):
        words = [f"rare{rng.randrange(10 ** 6)}" for _ in range(60)]
        if i % 3 == 0:
            at = rng.randrange(60)
            words[at:at] = [f"other{i}" if i % 2 and j % 9 == 4 else w for j, w in enumerate(items[0])]
            want.add((i, 0))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()} == want
