"""The prefix tree of conversations against one built from plain dictionaries."""

import random
from hashlib import sha256

from tablewright.llm.prefix_trie import encode_turns, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string, size int"


def brute_force(rows):
    talks = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((r, t) for _, _, r, t in sorted(turns, key=lambda x: x[:2])) for c, turns in talks.items()}
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(talks[c]) == len(node)))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                    len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def built(spark, rows, **sizes):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return sorted((tuple(r) for r in prefix_trie(encode_turns(frame), **sizes).collect()), key=str)


def random_talks(seed):
    """Made-up turns of one or two letters, so that many conversations share openings."""
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(1000), 60):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["a", "bé"])))
    return rows


def test_equals_brute_force_in_one_shard_and_in_many(spark):
    rows = random_talks(1)
    assert built(spark, rows) == brute_force(rows)
    assert built(spark, rows, shard_turns=7, fan=2) == brute_force(rows)


def test_many_equal_conversations_split_over_shards(spark):
    rows = [(c, t, "user", "same") for c in range(2500) for t in (0, 1)] + [(3, 2, "user", "more"), (9999, 0, "x", "y")]
    assert built(spark, rows, shard_turns=500, fan=3) == brute_force(rows)


def test_nulls_empty_texts_and_long_conversations(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, None, "", ""), (2, 0, "user", "a"), (None, 0, "user", "a"),
            (3, 0, "user", None), *[(4, t, "user", str(t)) for t in range(80)], (5, 0, "user", "long " * 50_000)]
    assert built(spark, rows) == brute_force(rows)


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")]
    assert built(spark, rows) == brute_force(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = spark.createDataFrame([(1, None), (2, [])], "conv_id long, turns array<struct<digest:string,size:int>>")
    assert [tuple(r) for r in prefix_trie(rows).collect()] == [
        (1, 0, None, 2, 0, 1, 0, sha256(b"1,2").hexdigest())]


def test_no_conversations_give_no_rows(spark):
    assert built(spark, []) == []
