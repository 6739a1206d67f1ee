"""Mixing sources: targets against plain resharing, and the words taken of each document."""

import random

import pytest

from tablewright.llm.mixing import mix_sources, source_targets

SCHEMA = "doc_id long, text string, source string, size int, target int, draw int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, 0, 0, 0) for i, t, s in rows], SCHEMA)


def reshared(sizes, weights, limit=3):
    """Targets by handing the excess on, turn by turn."""
    full, left = {}, dict(enumerate(zip(sizes, weights)))
    while True:
        words = sum(sizes) - sum(full.values())
        share = {i: words * w / sum(w for _, w in left.values()) for i, (_, w) in left.items()}
        above = [i for i in left if share[i] > limit * left[i][0]]
        if not above:
            return [full.get(i, share.get(i)) for i in range(len(sizes))]
        for i in above:
            full[i] = limit * left.pop(i)[0]


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 1000, 10], [5, 5, 5, 4000, 0, 7], [0, 3], [9]])
def test_targets_equal_plain_resharing(spark, sizes):
    weights = [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sizes))]
    rows = spark.createDataFrame(list(zip(range(len(sizes)), sizes, weights)), "i int, source_size long, weight double")
    found = [r.target for r in source_targets(rows).orderBy("i").collect()]
    assert found == pytest.approx(reshared(sizes, weights))


def made_up_corpus():
    rng = random.Random(3)
    return [(i, " ".join(["w"] * rng.randint(0, 30)), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(900)]


def test_each_source_comes_near_its_target(spark):
    rows = made_up_corpus()
    out = mix_sources(table(spark, rows)).collect()
    assert len(out) == len(rows)
    source = {i: s for i, _, s in rows}
    text = {i: t for i, t, _ in rows}
    for name in ("a", "b", "c", None):
        mine = [r for r in out if source[r.doc_id] == name]
        assert {r.source_size for r in mine} == {sum(r.size for r in mine)}
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 15
    for r in out:
        assert r.size == len(text[r.doc_id].split())
        assert r.taken in {k * r.size for k in range(4)}
    assert sum(r.target for r in {source[r.doc_id]: r for r in out}.values()) == pytest.approx(sum(r.size for r in out))


def test_reruns_and_other_partitions_agree(spark):
    docs = table(spark, made_up_corpus())
    first = sorted(map(tuple, mix_sources(docs.repartition(5)).collect()))
    assert first == sorted(map(tuple, mix_sources(docs.coalesce(1)).collect()))
    assert first != sorted(map(tuple, mix_sources(docs, seed=8).collect()))


def test_heavier_documents_are_drawn_more_often(spark):
    docs = table(spark, [(i, "one two", "a" if i < 2000 else "b") for i in range(2600)])
    weights = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "4.0 as weight")
    # Source b's share is 2/7 of the words, so source a is drawn in part on top of one pass or none.
    out = [r for r in mix_sources(docs, weights, source_weights=(1, 1)).collect() if r.doc_id < 2000]
    drawn = [r.doc_id % 2 for r in out if r.taken]
    assert 0.1 < sum(drawn) / len(drawn) < 0.4


def test_nulls_ties_repeated_rows_and_an_empty_table(spark):
    rows = [(None, None, None), (None, "a b", None), (1, "a b", "x"), (1, "a b", "x"), (2, "", "x"), (3, " \t\n", "y")]
    out = mix_sources(table(spark, rows)).collect()
    assert sorted(r.size for r in out) == [0, 0, 0, 2, 2, 2]
    assert all(r.taken <= 3 * r.size for r in out)
    assert mix_sources(table(spark, [])).collect() == []
    assert {r.taken for r in mix_sources(table(spark, [(1, None, "x")])).collect()} == {0}
