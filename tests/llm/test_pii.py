"""Personal data: patterns against plain regular expressions, and the tagger's gradient.  All data is made up."""

import random
import re

import numpy as np

from tablewright.llm import pii


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def plain(text):
    count = lambda m: re.sub("[^0-9]", "", m[0])
    find = lambda pattern, ok: [m.span() for m in re.finditer(pattern, text) if ok(m)]
    found = [find(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             find(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             find(r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(count(m)) <= 19 and luhn(count(m))),
             find(r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(count(m)) <= 15)]
    return [(k, *s) for k, spans in enumerate(found) for s in spans]


PARTS = ["a.b@c.de", "@x.y", "@", "é@ü.de", "10.0.0.1", "0001.2.3.4", "256.1.1.1", ".", "4111 1111 1111 1111",
         "4111-1111-1111-1112", "+1 (555) 010-9999", "+1", "+44 20.", " ", " ", "-", "word", "7", "\n"]


def test_patterns():
    rng = random.Random(15)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randrange(9)))
        assert pii.base_spans(text) == plain(text), text


def test_gradient_and_decoding():
    rng = np.random.default_rng(0)
    tagger = pii.Tagger()
    codes, labels = rng.integers(0, pii.SYMBOLS, (7, 3)), rng.integers(0, 5, (7, 3))
    _, grad = tagger.gradient(codes, labels)
    for name, value in tagger.p.items():
        for place in [tuple(rng.integers(0, s) for s in value.shape) for _ in range(4)]:
            old = value[place]
            value[place] = old + 1e-5
            up = tagger.gradient(codes, labels)[0]
            value[place] = old - 1e-5
            down = tagger.gradient(codes, labels)[0]
            value[place] = old
            assert abs((up - down) / 2e-5 - grad[name][place]) < 1e-6


def test_tagger_learns_and_base_spans_stay(spark):
    rng = random.Random(16)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 9)))
    phone = lambda: f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    mail = lambda: f"{word()}.{rng.randrange(99)}@{word()}.example.com"
    rows = [(i, " ".join([word() for _ in range(40)] + [rng.choice([phone, mail])()] + [word() for _ in range(30)]), "x")
            for i in range(300)]
    tagger = pii.train([t for _, t, _ in rows[:200]], [pii.base_spans(t) for _, t, _ in rows[:200]], epochs=40)
    exact = [pii.tagged_spans([t], tagger)[0] == pii.base_spans(t) for _, t, _ in rows[200:]]
    assert np.mean(exact) > 0.9
    docs = spark.createDataFrame(rows + [(900, None, "x"), (901, "", "x")], "doc_id int, text string, base string")
    for r in pii.find_pii(docs, tagger).collect():
        assert set(map(tuple, r.base)) <= set(map(tuple, r.spans))
        assert [tuple(s) for s in r.base] == pii.base_spans(dict((i, t) for i, t, _ in rows).get(r.doc_id) or "")
    assert pii.find_pii(docs.limit(0), tagger).count() == 0


def test_other_written_forms_are_found(spark):
    rng = random.Random(17)
    vocabulary = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randrange(2, 10))) for _ in range(400)]
    other = lambda: rng.choice(["2024-03-05 10:22", "page 17", "12,500 people", "room 1204", "at noon", "v1.2.3", "", ""])
    text = lambda n: " ".join(w for _ in range(n) for w in (*rng.choices(vocabulary, k=6), other()) if w)
    tagger = pii.fit(spark.createDataFrame([(i, text(8)) for i in range(400)] + [(None, None)], "doc_id int, text string"))
    # These names and numbers were not in the training text, and two of the forms were not either.
    made = [pii.written_out(rng, ["kelmo", "tarvin", "ushka", "bren"]) for _ in range(200)]
    made += [(3, f"({rng.randrange(100, 999)}) {rng.randrange(100, 999)} {rng.randrange(1000, 9999)}") for _ in range(50)]
    made += [(0, f"kelmo{{at}}{rng.choice(vocabulary)}{{dot}}com") for _ in range(50)]
    rows, want = [], {}
    for i, (kind, span) in enumerate(made):
        before = text(4) + " "
        rows.append((i, before + span + " " + text(4)))
        want[i] = (kind, len(before), len(before) + len(span))
    rows += [(1000 + i, text(12)) for i in range(300)]
    out = {r.doc_id: [tuple(s) for s in r.spans]
           for r in pii.find_pii(spark.createDataFrame(rows, "doc_id int, text string"), tagger).collect()}
    known, new = (np.mean([want[i] in out[i] for i in part]) for part in (range(200), range(200, 300)))
    false = np.mean([bool(out[1000 + i]) for i in range(300)])
    assert known > 0.8 and new > 0.5 and false < 0.03, (known, new, false)
