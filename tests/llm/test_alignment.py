"""Token alignment against a byte-by-byte comparison of every pair of tokens."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tablewright.llm.alignment import align_tokens, merge_cuts, overlaps

SCHEMA = "doc_id long, text string, row int, pair int, n_a string"
# Made up for the tests: accents, characters of several bytes, special tokens as plain text.
TEXTS = ["Hello world, hello  worlds!", "naïve café — 東京タワー 🙂🙂", "<|endoftext|> and <s> </s> <unk>", "a", "\n\n\t x",
         "Hello world, hello  worlds!", "x y 1234567 don't", "aaaaaaaaaaaaaaaaaaaa" * 20, "é" * 50]
UNTOUCHED = [None, "", "a▁b"]


def tokens(text):
    """(A ids, B ids, A ends, B ends) from the other library's form of the same vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = a.encode(" " + text, add_special_tokens=False)
    a_size = [len(a.id_to_token(i)) for i in found.ids]
    b_ids = b.encode(text)
    b_size = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in b_ids]
    return found.ids, b_ids, np.cumsum(a_size).tolist(), np.cumsum(b_size).tolist()


def brute_force(texts):
    rows, counts = [], Counter()
    for text in texts:
        a, b, a_ends, b_ends = tokens(text)
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if max([0, *a_ends][i], [0, *b_ends][j]) < min(a_ends[i], b_ends[j])]
        counts.update(links)
        common = sorted(set(a_ends) & set(b_ends))
        groups = ["|".join(",".join(str(x) for x, e in zip(ids, ends) if s < e <= c)
                           for ids, ends in ((a, a_ends), (b, b_ends))) for s, c in zip([0, *common], common)]
        rows.append((len(a), len(b), links, ";".join(groups)))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, groups.count(";") + 1, len(links), sum(counts[x] == best[x[1]] for x in links),
             sum(counts[x] for x in links), sha256(groups.encode()).hexdigest(), groups) for n_a, n_b, links, groups in rows]


def test_equals_brute_force(spark):
    rows = spark.createDataFrame([(i, t, 0, 0, "") for i, t in enumerate(TEXTS + UNTOUCHED)], SCHEMA).repartition(3)
    expected = brute_force(TEXTS) + [(0, 0, 0, 0, 0, 0, "", "")] * len(UNTOUCHED)
    for most in (1_000_000, 5):
        out = align_tokens(rows, with_groups=True, max_frequent=most).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in out] == expected


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    rows = [(None, "one two", 0, 0, ""), (7, "one two", 0, 0, ""), (7, "one two", 0, 0, "")]
    out = align_tokens(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.doc_id) for r in out) == ["7", "7", "None"]
    assert {r.count_sum for r in out} == {3 * out[0].n_links}
    assert align_tokens(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts(spark):
    texts = ["word " * 200_000, " " * 200_000 + "x", "a" * 100_000]
    out = align_tokens(spark.createDataFrame([(i, t, 0, 0, "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert all(r.n_a and r.n_b and r.n_links >= max(r.n_a, r.n_b) for r in out)


def test_pieces_of_any_size_merge_alike():
    rng = random.Random(5)
    for _ in range(50):
        end = rng.randint(1, 200)
        a, b = (np.array(sorted({end, *rng.choices(range(1, end + 1), k=rng.randint(0, 80))})) for _ in range(2))
        whole = overlaps(a, b, 1 << 20)
        for piece in (1, 2, 7):
            assert all(np.array_equal(np.sort(x, axis=0), np.sort(y, axis=0))
                       for x, y in zip(whole, overlaps(a, b, piece)))
            cuts = merge_cuts(a, b, piece)
            assert cuts[0] == 0 and cuts[-1] == len(a) and (np.diff(cuts) <= piece).all()
