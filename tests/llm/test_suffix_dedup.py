"""Removal of repeated text against a set of all earlier 100-byte strings."""

import random

import pytest

from tablewright.llm import suffix_dedup


def plain(documents):
    seen, out = set(), {}
    for i, text in sorted(documents.items()):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a:a + 100] in seen:
                covered[a:a + 100] = b"\1" * 100
            seen.add(data[a:a + 100])
        kept = bytes(b for b, c in zip(data, covered) if not c)
        runs = sum(1 for a, c in enumerate(covered) if c and (a == 0 or not covered[a - 1]))
        out[i] = (kept, len(data), len(data) - len(kept), runs)
    return out


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 22])
def test_matches_a_set_of_strings(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    rng = random.Random(13)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [letters(rng.choice([60, 90, 99, 100, 101, 130, 400])) for _ in range(12)]
    documents = {0: None, 1: "", 2: "x" * 99, 3: "x" * 350, 4: "x" * 100, 5: "ab" * 120, 6: "ba" * 70}
    for i in range(10, 70):
        documents[i] = "".join(rng.choice([letters(rng.randrange(50)), rng.choice(passages)]) for _ in range(5))
    documents[80] = documents[81] = documents[20]
    docs = spark.createDataFrame([(i, t, 1) for i, t in documents.items()], "doc_id long, text string, n_spans int")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
           for r in suffix_dedup.remove_repeats(docs.repartition(4)).collect()}
    assert got == plain(documents)


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_are_read_in_chunks(monkeypatch):
    text = random.Random(14).randbytes(6000)
    whole = suffix_dedup.anchors_of(text)
    monkeypatch.setattr(suffix_dedup, "_PLACES", 10)
    parts = suffix_dedup.anchors_of(text)

    def strings(rows):
        return {(start + k, start + lead) for _, lead, start, length in rows.tolist() for k in range(length - 99)}

    assert len(strings(whole)) == len(strings(parts)) == 5901
    assert len(strings(whole) & strings(parts)) > 5800  # the order of hashes is cut at other bits


def test_a_short_line_in_many_surroundings_is_spread_over_tasks(spark, monkeypatch):
    limit = 4000
    merge = suffix_dedup._merge_partition

    def watched(batches):
        held = list(batches)
        sizes = {}
        for batch in held:
            for anchor, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sizes[anchor] = sizes.get(anchor, 0) + len(text)
        assert max(sizes.values(), default=0) <= limit
        yield from merge(iter(held))

    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", limit)
    monkeypatch.setattr(suffix_dedup, "_merge_partition", watched)
    rng = random.Random(15)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    line = letters(80)
    documents = {i: letters(150) + line + letters(150) for i in range(150)}
    documents |= {200 + i: letters(50) + documents[i][100:280] for i in range(0, 150, 10)}
    docs = spark.createDataFrame(list(documents.items()), "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == plain(documents)
