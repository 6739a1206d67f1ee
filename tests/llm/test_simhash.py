"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablewright.llm import simhash
from tablewright.llm.components import connected_components


def brute_groups(prints, max_bits):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and bin(prints[i] ^ prints[j]).count("1") <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def plain_fingerprint(text, n=4):
    words = [w for w in "".join(c if c not in " \t\n\v\f\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    if not words:
        return 0
    parts = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [
    None, "", "  \n", "one", "One two THREE", "a b c d", "a b c d e", "É É x B C D É É x B C D",
    " lead and trail ", "word " * 300,
])
def test_fingerprint_matches_plain_form(text):
    assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "same text here for all of them", "same text here for all of them"]
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    for _ in range(60):  # near copies of one text, some of them chained
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(400)] = f"n{rng.randrange(99)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 30))) for _ in range(80)]
    rows = [(i * 7 % 1009, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5)
    out = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint % 2**64 for i, r in out.items()} == prints
    assert {i: r.component_id for i, r in out.items()} == brute_groups(prints, 4)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 7])
def test_links_join_all_near_fingerprints(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0, 2**64 - 1}
    for _ in range(25):
        center = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 40])):
            v = center
            for _ in range(rng.randrange(max_bits + 3)):
                v ^= 1 << rng.randrange(64)
            values.add(v)
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), max_bits)
    got = {r.node % 2**64: r.root for r in connected_components(links).collect()}
    want = brute_groups({v: v for v in values}, max_bits)
    groups = {}
    for v in values:
        groups.setdefault(want[v], set()).add(v)
    for members in groups.values():
        if len(members) == 1:
            assert not members & got.keys()
        else:
            assert len({got[v] for v in members}) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0


def test_components_of_a_long_path_and_a_self_link(spark):
    path = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = path.union(spark.createDataFrame([(900, 900), (7, 3)], "a long, b long"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 900: 900}
