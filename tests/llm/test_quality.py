"""Quality rules against plain Python counts, and the likelihood ratio on small corpora."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tablewright.llm import quality

SPACES = " \t\n\v\f\r"


def plain_flaws(text):
    text = text or ""
    words = [w for w in re.split(f"[{SPACES}]+", text) if w]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            repeated.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACES}]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def odd_texts():
    rng = random.Random(1)
    texts = [None, "", " \t\r\n\v\f ", "a", "x y z", " one ", "a\n\na\n \na\r\na ", "# * $ %&|<>##",
             "é𝄞 " * 3, "a b c d e f g h", "a b c d e f g h a b c d e f g h", "w " * 40, "a b c " * 12]
    for _ in range(60):
        texts.append("".join(rng.choice(["a", "b", "bb", "é", "|"]) + rng.choice(" \n \t  ")
                             for _ in range(rng.randrange(60))))
    block = [f"w{i}" for i in range(12)]
    texts.append(" ".join(["x"] * 3 + block + ["y"] * 4 + block + ["z"] * 9 + block[:9]))
    return texts


def test_flaws_match_plain_counts(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: tuple(r.f) for r in docs.select(
        "i", F.struct(*quality.flaws(F.col("text"), quality.words_of(F.col("text")))).alias("f")).collect()}
    assert got == {i: plain_flaws(t) for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=400)), "f", 1.0) for i in range(60)]
    rows += [(i, " ".join(w + "###" for w in rng.choices(words, k=400)), "f", 1.0) for i in range(100, 130)]
    rows += [(500, None, None, None), (501, "", "f", None), (1, rows[1][1], "f", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double").repartition(3)


def test_junk_goes_and_clean_text_stays(spark, corpus):
    trusted = spark.createDataFrame([(i,) for i in [*range(30), 3, None]], "doc_id long")
    out = quality.assess(corpus, trusted).collect()
    assert len(out) == 93
    assert {r.doc_id for r in out if r.kept} == set(range(60))
    assert all(r.base_failed for r in out if r.doc_id >= 500)
    kept = quality.keep_good(corpus, trusted)
    assert kept.columns == corpus.columns and kept.count() == 61


def test_without_trusted_documents_or_rows(spark, corpus):
    nobody = spark.createDataFrame([], "doc_id long")
    assert {r.doc_id for r in quality.assess(corpus, nobody).collect() if not r.kept} == {500, 501}
    assert quality.assess(corpus.limit(0), nobody).count() == 0
