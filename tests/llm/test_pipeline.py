"""The corpus pipeline on a small corpus: each stage's decisions take effect."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    word = lambda: f"word{int(rng.paretovariate(0.9))}x"
    texts = {i: " ".join(word() for _ in range(rng.randrange(150, 400))) for i in range(120)}
    item = " ".join(f"item{i}" for i in range(30))
    texts[200] = texts[3]
    texts[201] = texts[4] + " " + item
    texts[202] = " ".join(word() for _ in range(300)) + " password: made-up-for-this-test"
    texts[203] = "too short"
    texts |= {i: " ".join(word() + "###" for _ in range(200)) for i in range(300, 330)}
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()] + [(900, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    steps = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        steps[name] = {r.doc_id: r for r in docs.collect()}
    clean = set(range(120))
    assert steps["quality rules"].keys() == clean | {200, 201, 202}
    assert steps["near-duplicates"].keys() == clean | {201, 202}
    assert steps["benchmark decontamination"].keys() == clean | {202}
    row = steps["secret scans"][202]
    assert row.text.endswith(" [secret]") and row.n_chars == len(row.text)
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == clean | {202}
