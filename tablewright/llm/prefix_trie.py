"""The prefix tree of all conversations: which openings they share and what storing them once saves.

Conversations are sorted by their turns and dealt to tasks in ranges.  A task grows a ternary
search tree over each shard of its range: turns are numbered by a dictionary of the shard, and
sequences are inserted median first, which keeps the tree balanced.  One pass from the deepest
node up then adds up members, leaves and savings.  Only the nodes on the first and the last
sequence of a range can go on in other ranges; these stay open and are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import md5, sha256
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import keep
from tablewright.operators.joins import BROADCAST_MAX_BYTES, measured_size

# Turns (and conversations) grown into one tree, which bounds a task's memory.
SHARD_TURNS = 200_000
# Ranges whose open nodes are merged in one task.
FAN = 256
IDS_PER_ROW = 1_000
_TURN = 32  # letters of a turn's digest
_NO_ID = (1 << 63) - 1

_SCHEMA = pa.schema([
    ("kind", pa.string()), ("part", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()),
    ("turn", pa.string()), ("size", pa.int64()), ("head", pa.bool_()), ("tail", pa.bool_()),
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.string())])
_COLUMNS = ("kind string, part int, key binary, parent_key binary, turn string, size long, head boolean, "
            "tail boolean, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
            "n_leaves long, saved_tokens long, ends string")


def encode_turns(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as (digest, size) pairs.

    The digest stands for role and text, of which null is the same as empty; size counts the
    text's characters.  Turns are ordered by ``turn_col``, null first, and by digest where that
    ties.  Rows without a conversation id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turns = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), digest.alias("digest"), F.length(text).alias("size")).alias("t"))
    return turns.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list("t")), lambda t: F.struct(t["digest"], t["size"])).alias("turns"))


class _Tree:
    """A ternary search tree; node 0 is the root, and parents come before their children."""

    def __init__(self) -> None:
        self.turn, self.size, self.parent, self.depth = [-1], [0], [0], [0]
        self.low, self.high, self.down = [0], [0], [0]
        self.members, self.first, self.children, self.leaves, self.saved = [0], [_NO_ID], [0], [0], [0]

    def child(self, node: int, turn: int, size: int) -> int:
        """The child of ``node`` for ``turn``, made if it is new."""
        links, owner, at = self.down, node, self.down[node]
        while at:
            here = self.turn[at]
            if turn == here:
                return at
            links, owner = (self.low if turn < here else self.high), at
            at = links[at]
        links[owner] = new = len(self.turn)
        for column, value in ((self.turn, turn), (self.size, size), (self.parent, node),
                              (self.depth, self.depth[node] + 1), (self.low, 0), (self.high, 0), (self.down, 0)):
            column.append(value)
        self.add(new)
        return new

    def add(self, node: int, members: int = 0, first: int = _NO_ID, children: int = 0, leaves: int = 0,
            saved: int = 0) -> None:
        """Add to the totals of a node; a node just made starts with them."""
        if node == len(self.members):
            for column, value in ((self.members, members), (self.first, first), (self.children, children),
                                  (self.leaves, leaves), (self.saved, saved)):
                column.append(value)
            return
        self.members[node] += members
        self.first[node] = min(self.first[node], first)
        self.children[node] += children
        self.leaves[node] += leaves
        self.saved[node] += saved

    def settle(self, still_open: dict[int, object]) -> None:
        """Carry totals from each finished node to its parent, deepest first."""
        for node in range(len(self.turn) - 1, -1, -1):
            if node in still_open:
                continue
            self.leaves[node] = self.leaves[node] or 1
            self.saved[node] += (self.members[node] - 1) * self.size[node]
            if node:
                self.add(self.parent[node], self.members[node], self.first[node], 1, self.leaves[node],
                         self.saved[node])

    def path(self, node: int) -> Iterator[int]:
        """The node and all above it."""
        while node:
            yield node
            node = self.parent[node]
        yield 0


def _medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middles of both halves, and so on."""
    spans = [(0, n)]
    while spans:
        a, b = spans.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            spans += [(middle + 1, b), (a, middle)]


def _joined(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def _grow(opened: list[dict], found: list[tuple[str, list[int], int]], part: int,
          last: bool = False) -> tuple[list[dict], list[dict]]:
    """(finished rows, open nodes) of a tree over open nodes and sorted conversations.

    ``opened`` lists parents before children; ``found`` holds (path, sizes, id).  With ``last``
    no node stays open.
    """
    tree = _Tree()
    runs = [(path, rows := list(same), [r[2] for r in rows]) for path, same in groupby(found, lambda r: r[0])]
    turns = [[path[i: i + _TURN] for i in range(0, len(path), _TURN)] for path, _, _ in runs]
    number = {t: i for i, t in enumerate(sorted({t for ts in turns for t in ts} | {o["turn"] for o in opened}))}
    names = list(number)
    keys: dict[int, bytes] = {}
    places: dict[bytes, int] = {}
    heads, tails = set(), set()
    for o in opened:
        node = tree.child(places[o["parent_key"]], number[o["turn"]], o["size"]) if o["parent_key"] else 0
        places[o["key"]], keys[node] = node, o["key"]
        tree.add(node, o["n_convs"], o["conv_id"], o["n_children"], o["n_leaves"], o["saved_tokens"])
        if o["head"]:
            heads.add(node)
        if o["tail"]:
            tails.add(node)
    shared = set(keys)
    ends = {}
    for m in _medians(len(runs)):
        node = 0
        for turn, size in zip(turns[m], runs[m][1][0][1]):
            node = tree.child(node, number[turn], size)
        ids = runs[m][2]
        tree.add(node, len(ids), ids[0])
        ends[node] = ids
        if m == 0 and not opened:
            heads = set(tree.path(node))
        if m == len(runs) - 1:
            tails = set(tree.path(node))
    still_open = {} if last else dict.fromkeys(sorted(heads | tails))
    for node in still_open:
        if node not in keys:
            keys[node] = md5(keys[tree.parent[node]] + names[tree.turn[node]].encode()).digest() if node else b"root"
    tree.settle(still_open)

    rows = [{"kind": "ends", "key": keys[node], "conv_id": ids[at], "ends": _joined(ids[at: at + IDS_PER_ROW])}
            for node, ids in ends.items() if node in keys for at in range(0, len(ids), IDS_PER_ROW)]
    left = []
    for node, parent in enumerate(tree.parent):
        row = {"key": keys.get(node), "parent_key": keys.get(parent) if node and parent in still_open else None,
               "depth": tree.depth[node], "conv_id": tree.first[node], "n_convs": tree.members[node],
               "n_children": tree.children[node], "n_leaves": tree.leaves[node], "saved_tokens": tree.saved[node]}
        if node in still_open:
            left.append(row | {"kind": "open", "part": part, "turn": names[tree.turn[node]] if node else "",
                               "size": tree.size[node], "head": node in heads, "tail": node in tails})
        else:
            rows.append(row | {
                "kind": "node", "parent_conv_id": tree.first[parent] if node and parent not in still_open else None,
                "ends": None if node in shared else sha256(_joined(ends.get(node, [])).encode()).hexdigest()})
    return rows, left


def _grow_range(batches: Iterable[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """One range's finished nodes, and the nodes on its first and last sequence."""
    part = TaskContext.get().partitionId()
    opened: list[dict] = []
    held: list[tuple] = []
    turns = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            held.append(row)
            turns += len(row[1]) + 1
            if turns >= shard_turns:
                rows, opened = _grow(opened, held, part)
                held, turns = [], 0
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
    if held:
        rows, opened = _grow(opened, held, part)
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
    if opened:
        yield pa.RecordBatch.from_pylist(opened, _SCHEMA)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's id lists; rows come sorted by key and first id."""
    key, digest = None, None
    for batch in batches:
        done = []
        for here, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if here == key:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((key, digest.hexdigest()))
            key, digest = here, sha256(ids.encode())
        yield _digest_rows(done)
    if digest:
        yield _digest_rows([(key, digest.hexdigest())])


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.binary()),
                                       pa.array([d for _, d in rows], pa.string())], names=["key", "digest"])


def _merge_ranges(opened: DataFrame, fan: int) -> tuple[DataFrame, int]:
    """Merge the open nodes of up to ``fan`` neighbouring ranges in a task; and how many are left."""
    parts = (opened.agg(F.max("part")).first()[0] or 0) + 1
    last = parts <= fan

    def merge(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["part"], r["depth"]))
        first, final = rows[0]["part"], rows[-1]["part"]
        for r in rows:
            r["head"], r["tail"] = r["head"] and r["part"] == first, r["tail"] and r["part"] == final
        done, left = _grow(rows, [], first // fan, last)
        return pa.Table.from_pylist(done + left, _SCHEMA)

    merged = opened.groupBy(F.floor(F.col("part") / fan)).applyInArrow(merge, _COLUMNS)
    return keep(merged, "trie-merged"), 0 if last else -(-parts // fan)


def prefix_trie(sequences: DataFrame, shard_turns: int = SHARD_TURNS, fan: int = FAN) -> DataFrame:
    """One row for each distinct opening of the conversations in ``sequences``.

    ``sequences`` has the columns of ``encode_turns``; an id occurs once.  The columns: the
    smallest ``conv_id`` among the conversations that start with the opening (its members);
    ``depth``, its turns, 0 for the root, which all share; ``parent_conv_id``, that of the
    opening one turn shorter; ``n_convs``, members; ``n_children``, openings one turn longer;
    ``n_leaves``, childless nodes in its subtree, itself included; ``saved_tokens``, the
    characters saved in its subtree if each opening's last turn is stored once instead of once
    for each member; ``ends_sha256``, the digest of the ascending, comma-joined ids of the
    members that end here.

    A conversation without turns, or with null ones, ends at the root.  No conversations give
    no rows.  One conversation's digests are held in memory together; copies of a conversation
    are spread over tasks, however many there are.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<digest:string,size:int>>"))
    ordered = sequences.where("conv_id is not null").select(
        F.array_join(turns["digest"], "").alias("path"), turns["size"].alias("sizes"), "conv_id")
    grown = keep(ordered.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                 .mapInArrow(lambda batches: _grow_range(batches, shard_turns), _COLUMNS), "trie")
    nodes = grown.where("kind = 'node'")
    opened, left = grown.where("kind = 'open'"), 1
    while left:
        merged, left = _merge_ranges(opened, fan)
        nodes, opened = nodes.union(merged.where("kind = 'node'")), merged.where("kind = 'open'")

    # Nodes that were open learn their digest last, and their children the parent's id.
    digests = (grown.where("kind = 'ends'").repartition("key").sortWithinPartitions("key", "conv_id")
               .select("key", "ends").mapInArrow(_digests, "key binary, digest string"))
    shared = keep(nodes.where("key is not null").select("key", F.col("conv_id").alias("shared_id"))
                  .join(digests, "key", "left"), "trie-shared")
    if measured_size(shared)[1] <= BROADCAST_MAX_BYTES:
        shared = F.broadcast(shared)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("shared_id").alias("found_parent"))
    return (nodes.join(parents, "parent_key", "left").join(shared.select("key", "digest"), "key", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "found_parent").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends", "digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
