"""Pairs of items in baskets against itertools."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tablewright.operators.pairs import pair_lift


def brute_force(rows):
    baskets = {}
    for *key, item in rows:
        if None not in key and item is not None:
            baskets.setdefault(tuple(key), set()).add(item)
    met = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    single = Counter(i for items in baskets.values() for i in items)
    return {p: (n, single[p[0]], single[p[1]], pytest.approx(n * len(baskets) / single[p[0]] / single[p[1]]))
            for p, n in met.items()}


def found(spark, rows, **sizes):
    frame = spark.createDataFrame(rows, "customer long, day int, film long")
    return {(r.item_a, r.item_b): tuple(r)[2:] for r in pair_lift(frame, ["customer", "day"], "film", **sizes).collect()}


def test_equals_brute_force_with_whole_and_with_cut_baskets(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 9), rng.randint(1, 3), rng.randint(1, 30)) for _ in range(300)]
    rows += [(1, 1, film) for film in range(60)] + [(None, 1, 1), (1, None, 2), (2, 2, None)]
    assert found(spark, rows) == brute_force(rows)
    assert found(spark, rows, block_items=7) == brute_force(rows)


def test_single_items_and_no_baskets(spark):
    assert found(spark, [(1, 1, 5), (2, 1, 5)]) == {}
    assert found(spark, []) == {}


def test_a_large_basket_is_spread(spark):
    rows = [(1, 1, film) for film in range(900)]
    pairs = found(spark, rows, block_items=100)
    assert len(pairs) == 900 * 899 // 2 and set(pairs.values()) == {(1, 1, 1, 1.0)}
