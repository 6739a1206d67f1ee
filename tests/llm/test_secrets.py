"""Secret scans against plain regular expressions and entropies.  All credentials are made up."""

import math
import random
import re

from pyspark.sql import functions as F

from tablewright.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)


def plain_base(text):
    text = text or ""
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(out)


def texts():
    rng = random.Random(3)
    hexes = "".join(rng.choices("0123456789abcdef", k=40))
    key = "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16))
    random64 = "q7Zk0PxW3mVb9TyR2sLd8HcJ5nFg"
    parts = [hexes, key, "AKIAAKIA", "AKIA", f'token = "{hexes}"', "Password:short", "api_key='abcdefgh'",
             "token=secret: abcdefghijkl", "secret==é", "\U0001d11e", "\n", " words here ", "APIKEY : " + random64]
    rows = [None, "", *parts, random64, f"id {random64}.", "1234567890-1234567890-123",
            "123e4567-e89b-12d3-a456-426614174000", "internationalisationskommission2"]
    rows += ["".join(rng.choices(parts, k=rng.randrange(2, 9))) for _ in range(80)]
    rows.append("é token=abcdefgh12 " * 700)
    return rows, random64


def test_spans_hold_every_plain_match(spark):
    rows, random64 = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id int, text string, start string")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    for i, text in enumerate(rows):
        assert [s for s in got[i] if s[1] < 3] == plain_base(text), text
    alone = rows.index(random64)
    assert got[alone] == [(0, 3, len(random64))]
    assert got[alone + 1] == [(3, 3, 3 + len(random64))]
    assert not any(got[alone + k] for k in (2, 3, 4))


def test_window_entropy(spark):
    rng = random.Random(4)
    values = ["".join(rng.choices("abcdefgh0123456789ABC+/", k=rng.randrange(20, 70))) for _ in range(30)]

    def plain(v):
        windows = [v[i:i + 20] for i in range(len(v) - 19)]
        return max(-sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w)) for w in windows)

    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", secrets.window_entropy(F.col("v")).alias("e")).collect():
        assert abs(r.e - plain(r.v)) < 1e-9


def test_short_random_tokens_are_found_beside_clean_strings(spark):
    rng = random.Random(5)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    rows = []
    for kind, letters in (("lower", lower), ("upper", upper), ("mixed", lower + upper), ("hex", "ABCDEF")):
        for _ in range(300):  # made-up tokens, with a digit inside so that none looks like a numbered word
            token = "".join(rng.choices(letters + digits, k=20))
            token = token[:9] + rng.choice(digits) + "A1"[kind == "lower"] + token[11:]
            rows.append((kind, f"key {token} end"))
    clean = ["internationalisationskommission2", "src/main/resources/templates/page2", "2024-01-15/2024-02-20",
             "123e4567-e89b-12d3-a456-426614174000", "customer_order_history_2023_backup", "Donaudampfschifffahrt1900"]
    rows += [("clean", f"see {c} there") for c in clean]
    df = spark.createDataFrame(rows, "kind string, text string")
    found = df.groupBy("kind").agg(F.avg((F.size(secrets.secret_spans(F.col("text"))) > 0).cast("int")).alias("n"))
    share = {r.kind: r.n for r in found.collect()}
    assert share.pop("clean") == 0
    assert min(share.values()) >= 0.96, share


def test_masking(spark):
    rows = ["a token=abcdefgh12 b", "no secret", None, "", "token=" + "a1" * 20 + " é AKIA" + "B" * 16]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, t string")
    got = [r.m for r in df.select("i", secrets.mask_secrets(F.col("t")).alias("m")).orderBy("i").collect()]
    assert got == ["a [secret] b", "no secret", None, "", "[secret] é [secret]"]


def test_long_joined_strings_are_judged_whole(spark):
    """Made-up strings of a million characters; backtracking over them would exhaust the stack."""
    texts = ["a-b1-" * 200_000, "12_34-" * 200_000, "x9" * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.secrets for r in secrets.find_secrets(docs).collect()}
    assert len(found) == 3 and not found[0] and not found[1]
