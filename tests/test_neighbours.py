"""Nearest neighbours: exact over many blocks and folds, with few blocks searched per row."""

from itertools import count

import numpy as np
import pytest

from tablewright.operators import neighbours as nb


def made_up_points(rng, n, step=0.25):
    """Groups of points on a grid, so that many distances are equal and some points repeat."""
    return np.round((rng.integers(0, 4, (n, 3)) * 10 + rng.normal(size=(n, 3))) / step) * step


def frame(spark, first_id, points, labels):
    rows = [(first_id + i, [float(x) for x in p], int(y), i % 3) for i, (p, y) in enumerate(zip(points, labels))]
    return spark.createDataFrame(rows, "id long, vec array<double>, label int, fold int")


@pytest.mark.parametrize("fold", [None, "fold"])
def test_neighbours_are_exact_over_many_blocks_of_both_sides(spark, fold):
    rng = np.random.default_rng(5)
    points, wanted = made_up_points(rng, 700), made_up_points(rng, 9000)
    points[:40] = points[0]
    labels = rng.integers(0, 2, len(points))
    found = {}
    for r in nb.nearest_neighbours(frame(spark, 0, points, labels), frame(spark, 10_000, wanted, wanted[:, 0] > 0).drop("label"),
                                   5, block_rows=40, fold=fold).collect():
        found.setdefault(r.test_id - 10_000, {})[r.place] = r.label
    assert len(found) == len(wanted)
    for i, q in enumerate(wanted):
        dist2 = ((points - q) ** 2).sum(axis=1)
        if fold:
            dist2[np.arange(len(points)) % 3 == i % 3] = np.inf
        assert [found[i][p] for p in range(1, 6)] == labels[np.lexsort((np.arange(len(points)), dist2))[:5]].tolist()


def test_far_blocks_are_ruled_out():
    points = made_up_points(np.random.default_rng(6), 20_000)
    every, numbers = np.arange(len(points)), count()
    cuts = nb.cut_space(points, 200, numbers)
    block = nb._assign(cuts, points, every, np.zeros(len(points), int))
    boxes = nb._bounded(cuts, {b: (points[block == b].min(axis=0), points[block == b].max(axis=0)) for b in set(block.tolist())})
    searched = sum(len(rows) for _, rows in nb._within_reach(boxes, points, np.full(len(points), 0.25), every))
    assert next(numbers) > 100 and searched < 6 * len(points)
