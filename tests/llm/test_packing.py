"""Packing: token ids against the tokenizer itself, gapless sequences, and true lower bounds."""

import os
import random
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
TOKENIZER = Tokenizer.from_file(PATH)
ENCODER = packing.WordEncoder(PATH, max_words=50)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t\r'sStT.,<|>éÉΣσ́\x1c\x85\xa0aAzZ09")),
               max_size=40))
def test_ids_equal_the_tokenizers(text):
    ids = np.frombuffer(ENCODER.encode(text), "<u4").tolist()
    assert ids == TOKENIZER.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["", "It's the end, isn't it?! WE'LL see 1234 <|endoftext|> x<|startoftext|>y",
                                  "á ́b ΑΣ ΣΑ İstanbul", "long" * 60 + " " + "é" * 90])
def test_ids_of_odd_texts(text):
    assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_new_words_of_known_parts_need_no_merging():
    encoder = packing.WordEncoder(PATH)
    encoder.encode("Grün, HAUS")
    encoder.parts.tokenize = None
    text = "haus,GRÜN grün,Haus"
    assert encoder.encode(text) == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_bound_and_best_fit_on_small_cases():
    def fewest(lengths, capacity):
        for n in range(1, len(lengths) + 1):
            for where in product(range(n), repeat=len(lengths)):
                if all(sum(s for s, w in zip(lengths, where) if w == k) <= capacity for k in range(n)):
                    return n

    rng = random.Random(6)
    for _ in range(60):
        lengths = sorted((rng.randrange(1, 13) for _ in range(rng.randrange(1, 7))), reverse=True)
        least = fewest(lengths, 12)
        where, offset, left = packing.best_fit_decreasing(lengths, 12)
        assert packing.lower_bound(np.array(lengths), 12) <= least <= len(left)
        for k in range(len(left)):
            spans = sorted((o, o + s) for s, w, o in zip(lengths, where, offset) if w == k)
            assert [a for a, _ in spans] == [0, *[b for _, b in spans[:-1]]] and spans[-1][1] + left[k] == 12


def check_packed(rows, documents, capacity):
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    for i, text in documents.items():
        ids = TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0]
        mine = sorted(pieces.pop(i), key=lambda r: r.piece)
        want = [ids[a:a + capacity] for a in range(0, len(ids), capacity)]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in mine] == [
            (k, k * capacity, len(p), crc32(np.array(p, "<u4").tobytes())) for k, p in enumerate(want)]
    assert not pieces
    return len(sequences)


def test_documents_are_packed_whole(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 40)
    rng = random.Random(7)
    documents = {0: None, 1: "", 2: "word " * 130}
    documents |= {i: " ".join(rng.choices(["the", "Thing,", "été", "x9"], k=rng.randrange(40))) for i in range(3, 200)}
    docs = spark.createDataFrame([(i, t, 5) for i, t in documents.items()], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, PATH, capacity=64).collect()
    least = packing.lower_bound(np.array([r.length for r in rows]), 64)
    assert least <= check_packed(rows, documents, 64) <= 1.07 * least


def test_ids_are_returned_on_request(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    row = packing.pack_documents(docs, PATH, with_ids=True).first()
    assert row.ids == TOKENIZER.encode("some words here", add_special_tokens=False).ids + [0]
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0
