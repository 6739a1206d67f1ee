"""Near-duplicate groups by SimHash fingerprints.

Texts whose fingerprints differ in few bits are linked.  Candidates come from the ring form
of the pigeonhole principle: cut the 64 bits into ``max_bits + 1`` consecutive segments laid
out in a ring; if two fingerprints differ in at most ``max_bits`` bits, then from some segment
on, every chain of l consecutive segments differs in at most l * max_bits / (max_bits + 1)
bits.  The first segment of such a chain is therefore equal and the first two differ in one
bit at most, which makes an exact join key once that one bit is masked.  Longer chains prune
candidates before the full comparison.  No true pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.tables import keep

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
SEED = 42
# Hashes unpacked into bits at once (64 bytes each).
_BLOCK = 1 << 18
# Groups of up to this many fingerprints compare neighbours at each distance in one go.
_SMALL_GROUP = 24


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: lower-cased ASCII letters, shingles split at ASCII white space."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(line, SEED)]
    else:
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        starts = [0, *(gaps[: len(words) - shingle_words] + 1).tolist()]
        ends = [*gaps[shingle_words - 1:].tolist(), len(line)]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], SEED) for a, b in zip(starts, ends)]
    values = np.array(hashes, dtype=np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(values), _BLOCK):
        block = values[at: at + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(values), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint as long) for every row; a null or wordless text has fingerprint zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, f"id {kind}, fingerprint long")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the ring's ``max_bits + 1`` segments, as even as 64 bits allow."""
    edges = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bits(value: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))


def _chain_keys(value: Column, max_bits: int) -> Column:
    """Structs (slot, key): a segment, and the next one with one of its bits masked."""
    ring = segments(max_bits)
    keys = []
    for i, (start, width) in enumerate(ring):
        if max_bits == 0:
            keys.append(F.struct(F.lit(i).alias("slot"), value.alias("key")))
            continue
        after, after_width = ring[(i + 1) % len(ring)]
        first = F.shiftleft(_bits(value, start, width), after_width)
        second = _bits(value, after, after_width)
        for bit in range(after_width):
            masked = second.bitwiseAND(F.lit(~(1 << bit) & ((1 << after_width) - 1)))
            keys.append(F.struct(F.lit(i * BITS + bit).alias("slot"),
                                 first.bitwiseOR(masked).alias("key")))
    return F.array(*keys)


class _Chains:
    """The proportional budgets: from each segment on, bit masks of its growing chains."""

    def __init__(self, max_bits: int):
        ring = segments(max_bits)
        self.max_bits = max_bits
        self.masks = []
        for i in range(len(ring)):
            mask, steps = 0, []
            for length in range(1, len(ring)):
                start, width = ring[(i + length - 1) % len(ring)]
                mask |= ((1 << width) - 1) << start
                steps.append((np.uint64(mask), length * max_bits // len(ring)))
            self.masks.append(steps)

    def linked(self, x: np.ndarray, y: np.ndarray, segment: np.ndarray | int) -> np.ndarray:
        """Indices of the pairs whose chains stay within budget and that differ in few bits."""
        differ = x ^ y
        left = np.arange(len(differ))
        for i, steps in enumerate(self.masks):
            if np.isscalar(segment) and i != segment:
                continue
            mine = None if np.isscalar(segment) else segment[left] == i
            for mask, budget in steps[1:]:
                fits = np.bitwise_count(differ[left] & mask) <= budget
                if mine is not None:
                    fits |= ~mine
                    mine = mine[fits]
                left = left[fits]
        return left[np.bitwise_count(differ[left]) <= self.max_bits]


def _group_links(prints: np.ndarray, segment: int, chains: _Chains) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect one large group: each found fingerprint leaves the group at once.

    Every fingerprint is compared with those not reached yet, so a dense group costs a few
    sweeps and gives at most one link for each member.
    """
    waiting = prints
    a, b = [], []
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            x = frontier.pop()
            near = chains.linked(np.broadcast_to(x, waiting.shape), waiting, segment)
            if len(near):
                found = waiting[near]
                a.append(np.full(len(found), x, np.uint64))
                b.append(found)
                frontier.extend(found)
                waiting = np.delete(waiting, near)
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _links_of_sorted(slot: np.ndarray, key: np.ndarray, prints: np.ndarray,
                     chains: _Chains) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by (slot, key)."""
    first = np.ones(len(key), bool)
    first[1:] = (slot[1:] != slot[:-1]) | (key[1:] != key[:-1])
    starts = np.flatnonzero(first)
    sizes = np.diff(np.append(starts, len(key)))
    a, b = [], []
    for k in np.flatnonzero(sizes > _SMALL_GROUP):
        at = starts[k]
        x, y = _group_links(prints[at: at + sizes[k]], int(slot[at]) // BITS, chains)
        a.append(x)
        b.append(y)
    left = np.repeat(np.where(sizes > _SMALL_GROUP, 0, sizes), sizes)
    left -= np.arange(len(key)) - np.repeat(starts, sizes)  # rows of the group from here on
    for step in range(1, _SMALL_GROUP):
        i = np.flatnonzero(left > step)
        if not len(i):
            break
        i = i[chains.linked(prints[i], prints[i + step], slot[i] // BITS)]
        a.append(prints[i])
        b.append(prints[i + step])
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct values in a column ``fingerprint``.  The links have the same
    connected components as the full set of near pairs, without listing all pairs of a dense
    group.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains = _Chains(max_bits)
        held: list[tuple[np.ndarray, ...]] = []

        def links(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            a, b = _links_of_sorted(*(np.concatenate(c) for c in zip(*parts)), chains)
            pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], axis=1), axis=0)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(pairs[:, i]).view(np.int64)) for i in (0, 1)],
                names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            slot, key, value = (np.asarray(c) for c in batch.columns)
            value = value.view(np.uint64)
            last = len(key) - 1
            cut = int(np.argmax((slot == slot[last]) & (key == key[last])))
            if cut == 0 and held and (held[-1][0][-1], held[-1][1][-1]) == (slot[0], key[0]):
                held.append((slot, key, value))  # the open group goes on
                continue
            held.append((slot[:cut], key[:cut], value[:cut]))
            yield links(held)
            held = [(slot[cut:], key[cut:], value[cut:])]
        if held:
            yield links(held)

    # A fingerprint becomes dozens of rows, so few small partitions would be too few tasks.
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    keyed = (spread.select("fingerprint", F.explode(_chain_keys(F.col("fingerprint"), max_bits)).alias("c"))
             .select("c.slot", "c.key", "fingerprint")
             .repartition("slot", "key").sortWithinPartitions("slot", "key"))
    return keyed.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest id reachable over fingerprints that differ in at most
    ``max_bits`` bits.  Equal fingerprints are one node, so copies cost nothing further.
    Null and empty texts have fingerprint zero and are linked like any other; repeated ids
    keep their rows; an empty table gives an empty result.  Other columns are not read.
    """
    marked = keep(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = connected_components(keep(near_links(prints.select("fingerprint"), max_bits), "near-links"))
    placed = keep(prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                  .withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint-groups")
    smallest = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = placed.join(smallest, "root").select("fingerprint", "component_id")
    return (marked.join(groups, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
