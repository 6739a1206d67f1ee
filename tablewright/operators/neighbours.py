"""Exact nearest neighbours of many rows, without comparing every pair.

Cuts taken from a bounded sample divide the training rows into blocks of close rows.  Each test
row first searches the block it falls into.  The distance to the k-th row found there rules out
every block whose bounding box lies further away, so only the few others are searched too.  A
test row thus travels once to each block it searches.  A task holds the training rows of one
block and takes its test rows in batches, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import stable

# Training rows in one block, and how many rows at most are read to choose the cuts.
BLOCK_ROWS = 4096
MAX_SAMPLE = 1 << 17
SAMPLED_PER_BLOCK = 64
# Distances that a task holds at once.
PAIRS_AT_ONCE = 1 << 20
FOUND = "array<struct<dist2: double, train_id: bigint, label: int>>"


def cut_space(points: np.ndarray, rows: float, numbers: Iterator[int]):
    """Halve the points where they vary most until at most ``rows`` are left together.

    Gives (position, value, part up to the value, part above it), or a block's number.
    """
    if len(points) > rows:
        spread = points.var(axis=0)
        at = int(spread.argmax())
        values, counts = np.unique(points[:, at], return_counts=True)
        if spread[at] > 0 and len(values) > 1:
            value = values[np.abs(2 * np.cumsum(counts)[:-1] - len(points)).argmin()]
            below = points[:, at] <= value
            return (at, value, cut_space(points[below], rows, numbers), cut_space(points[~below], rows, numbers))
    return next(numbers)


def _assign(cuts, points: np.ndarray, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Write the block of each of ``rows`` to ``out``."""
    if not isinstance(cuts, tuple):
        out[rows] = cuts
    elif len(rows):
        at, value, low, high = cuts
        below = points[rows, at] <= value
        _assign(low, points, rows[below], out)
        _assign(high, points, rows[~below], out)
    return out


def _bounded(cuts, boxes: dict[int, tuple[np.ndarray, np.ndarray]]):
    """The cuts as (lowest corner, highest corner, block or pair of parts)."""
    if not isinstance(cuts, tuple):
        return *boxes[cuts], cuts
    low, high = (_bounded(part, boxes) for part in cuts[2:])
    return np.minimum(low[0], high[0]), np.maximum(low[1], high[1]), (low, high)


def _within_reach(box, points: np.ndarray, reach: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(block, rows) for the blocks whose box is no further from those rows than their reach."""
    low, high, inside = box
    near = points[rows]
    gap = np.maximum(low - near, 0) + np.maximum(near - high, 0)
    rows = rows[~(np.einsum("ij,ij->i", gap, gap) > reach[rows])]
    if not isinstance(inside, tuple):
        yield inside, rows
    elif len(rows):
        for part in inside:
            yield from _within_reach(part, points, reach, rows)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _numbers(column: pa.Array) -> np.ndarray:
    """Whole numbers, a null as the smallest."""
    return column.fill_null(np.iinfo(np.int64).min if column.type == pa.int64() else 0).to_numpy()


class _Block:
    """The training rows of one block: of equal points in a fold only the k first can be neighbours."""

    def __init__(self, k: int):
        self.k, self.parts, self.rows, self.thin_at = k, [], 0, 4 * BLOCK_ROWS

    def add(self, vec: np.ndarray, ids: np.ndarray, label: np.ndarray, fold: np.ndarray) -> None:
        self.parts.append((vec, ids, label, fold))
        self.rows += len(ids)
        if self.rows > self.thin_at:
            self.thin()
            self.thin_at = max(4 * BLOCK_ROWS, 2 * self.rows)

    def thin(self) -> None:
        vec, ids, label, fold = (np.concatenate(x) for x in zip(*self.parts))
        order = np.lexsort((ids, fold, *vec.T))
        new = np.ones(len(order), bool)
        new[1:] = (vec[order[1:]] != vec[order[:-1]]).any(axis=1) | (fold[order[1:]] != fold[order[:-1]])
        place = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        kept = order[place < self.k]
        self.parts, self.rows = [(vec[kept], ids[kept], label[kept], fold[kept])], len(kept)

    def outside(self, fold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Points, ids and labels of the rows of all other folds."""
        if len(self.parts) > 1:
            self.thin()
        vec, ids, label, own = self.parts[0]
        other = own != fold
        return vec[other], ids[other], label[other]


def _search(points: np.ndarray, reach: np.ndarray, train: tuple[np.ndarray, np.ndarray, np.ndarray], k: int):
    """(row, dist2, id, label) of the k nearest training rows within reach, by row, distance and id.

    Distances first come from one matrix product (|q|^2 + |x|^2 - 2 q.x).  Rows within a
    tolerance of the cut-off, about a million times that product's rounding error, are then
    measured exactly, so that no neighbour is missed and ties go to the smaller id.
    """
    vec, ids, label = train
    squares = np.einsum("ij,ij->i", vec, vec)
    step = max(1, PAIRS_AT_ONCE // max(1, len(ids)))
    found = []
    for start in range(0, len(points) if len(ids) else 0, step):
        q, cut = points[start:start + step], reach[start:start + step].copy()
        own = np.einsum("ij,ij->i", q, q)
        about = own[:, None] + squares - 2.0 * (q @ vec.T)
        slack = 1e-9 * (own + squares.max() + 1.0)
        crowded = np.flatnonzero(np.count_nonzero(about <= (cut + slack)[:, None], axis=1) > 4 * k)
        if len(crowded):
            cut[crowded] = np.minimum(cut[crowded], np.partition(about[crowded], k - 1, axis=1)[:, k - 1])
        row, near = np.nonzero(about <= (cut + slack)[:, None])
        apart = q[row] - vec[near]
        dist2 = np.einsum("ij,ij->i", apart, apart)
        order = np.lexsort((ids[near], dist2, row))
        place = np.arange(len(order)) - np.searchsorted(row, row)
        order = order[(place < k) & (dist2[order] <= reach[start + row[order]])]
        found.append((start + row[order], dist2[order], ids[near[order]], label[near[order]]))
    if not found:
        return np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0, np.int32)
    return tuple(np.concatenate(x) for x in zip(*found))


def _visit(k: int, boxes=None):
    """Search sorted rows: each block's training rows (part 0), then its test rows (part 1).

    With ``boxes`` the test rows also get the other blocks that may hold closer rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            block, part, fold = (batch[name].to_numpy() for name in ("block", "part", "fold"))
            starts = np.flatnonzero(np.diff(block * 2 + part, prepend=-1))
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                rows = batch.slice(start, end - start)
                points, folds = _matrix(rows["vec"]), fold[start:end]
                if block[start] != current:
                    current, held = block[start], _Block(k)
                if part[start] == 0:
                    held.add(points, _numbers(rows["id"]), _numbers(rows["label"]), folds)
                elif held.parts:
                    yield from answer(rows, points, folds, current, held)

    def answer(rows, points, folds, current, held) -> Iterator[pa.RecordBatch]:
        for fold in np.unique(folds):
            mine = np.flatnonzero(folds == fold)
            q, reach = points[mine], rows["reach"].to_numpy()[mine]
            row, dist2, ids, label = _search(q, reach, held.outside(fold), k)
            ends = np.searchsorted(row, np.arange(len(mine) + 1)).astype(np.int32)
            near = pa.StructArray.from_arrays([pa.array(dist2), pa.array(ids), pa.array(label.astype(np.int32))],
                                              names=["dist2", "train_id", "label"])
            out = {"id": rows["id"].take(pa.array(mine)), "found": pa.ListArray.from_arrays(pa.array(ends), near)}
            if boxes is not None:
                full = np.diff(ends) == k
                reach[full] = dist2[ends[1:][full] - 1]
                others = [(np.full(len(r), b), r) for b, r in
                          _within_reach(boxes, q, reach * (1 + 1e-9), np.arange(len(q))) if b != current]
                number, at = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*others) if others else ((), ())))
                order = np.argsort(at, kind="stable")
                ends = np.searchsorted(at[order], np.arange(len(mine) + 1)).astype(np.int32)
                out |= {"vec": rows["vec"].take(pa.array(mine)), "fold": pa.array(folds[mine]), "reach": pa.array(reach),
                        "others": pa.ListArray.from_arrays(pa.array(ends), pa.array(number[order].astype(np.int32)))}
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))
    return run


def nearest_neighbours(train: DataFrame, test: DataFrame, k: int, block_rows: int = BLOCK_ROWS,
                       fold: str | None = None) -> DataFrame:
    """(test_id, place, label) of each test row's k nearest training rows, exactly.

    Distances are Euclidean; ties go to the smaller training id.  ``train`` and ``test`` have
    columns id (bigint), vec (array<double>), label (int, ``train`` only).  With ``fold``, an int
    column of both, neighbours come from other folds only.  Blocks hold about ``block_rows``
    training rows.
    """
    def columns(df: DataFrame, own_fold: int) -> DataFrame:
        return df.select("id", "vec", (F.col(fold) if fold else F.lit(own_fold)).cast("int").alias("fold"),
                         *[c for c in ("label",) if df is train])

    def blocks(df: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n = batch.num_rows
                if n:
                    found = _assign(cuts, _matrix(batch["vec"]), np.arange(n), np.zeros(n, np.int32))
                    yield batch.append_column("block", pa.array(found))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
        return df.mapInArrow(run, f"{schema}, block int")

    total = train.count()
    wanted = min(MAX_SAMPLE, SAMPLED_PER_BLOCK * -(-total // block_rows))
    sample = train.where(F.pmod(F.xxhash64("id", "vec"), F.lit(max(1, total // max(1, wanted)))) == 0) if total > block_rows \
        else train.limit(0)
    points = sample.select("vec").toArrow()["vec"].combine_chunks()
    points = _matrix(points) if len(points) else np.empty((0, 1))
    numbers = count()
    cuts = cut_space(points, max(block_rows * len(points) / max(1, total), min(SAMPLED_PER_BLOCK / 2, block_rows)), numbers)
    n_blocks = next(numbers)

    placed = stable(blocks(columns(train, 0)))
    size = F.size("vec")
    width = placed.agg(F.max(size)).first()[0] or 0
    corners = [F.array(*[f(F.col("vec")[i]) for i in range(width)]) for f in (F.min, F.max)]
    boxes = _bounded(cuts, {r.block: (np.array(r.low, float), np.array(r.high, float)) for r in placed.groupBy("block").agg(
        corners[0].alias("low"), corners[1].alias("high")).collect()}) if total else None

    def search(rows: DataFrame, boxes, schema: str) -> DataFrame:
        both = placed.select("block", F.lit(0).alias("part"), "id", "vec", "label", "fold", F.lit(0.0).alias("reach")).union(
            rows.select("block", F.lit(1), "id", "vec", F.lit(0), "fold", "reach"))
        return both.repartition(n_blocks, "block").sortWithinPartitions("block", "part").mapInArrow(_visit(k, boxes), schema)

    first = stable(search(blocks(columns(test, -1)).withColumn("reach", F.lit(float("inf"))), boxes,
                          f"id long, found {FOUND}, vec array<double>, fold int, reach double, others array<int>"))
    more = search(first.withColumn("block", F.explode("others")), None, f"id long, found {FOUND}")
    near = first.select("id", "found").union(more).groupBy("id").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return near.select(F.col("id").alias("test_id"), F.posexplode("found").alias("place", "near")).select(
        "test_id", (F.col("place") + 1).alias("place"), "near.label")
