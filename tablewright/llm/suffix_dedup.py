"""Remove every byte of a long string that also starts earlier in the corpus.

Strings of ``LENGTH`` bytes are compared.  Each one is assigned to its anchor, the short string
in it with the smallest hash, so that equal strings meet under one anchor.  Anchors are counted
first, and those that occur once cannot repeat and go.  Of the rest, stretches of text that are
equal as a whole are found by their digests.  Only anchors with different stretches are left; these
are sorted in shards, and the shards' Burrows-Wheeler transforms are merged by refining how they
interleave, a symbol of ``SYMBOL`` bytes a turn, which also tells where the common prefix of
neighbours ends.  After LENGTH / SYMBOL turns, neighbours that are still together are the repeated
strings.  Anchors with more
text than a shard, such as a line that many documents hold in different surroundings, are not merged
in one task: their strings are grouped one by one.

Texts are read several times rather than moved: what is known about a document goes to its text,
by broadcast while that is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import keep
from tablewright.operators.joins import BROADCAST_MAX_BYTES, ROW_OVERHEAD_BYTES, attach_small

LENGTH = 100
ANCHOR = 32
# Symbols are numbered within a batch of shards; LENGTH is a multiple.
SYMBOL = 20
# The most text of one anchor that is merged in a task.
SHARD_BYTES = 1 << 22
# Text merged at once if anchors have less: small enough for 16-bit symbols and the processor's cache.
BATCH_BYTES = 1 << 16
TEXTS_AT_ONCE = 256
_PLACES = 20  # bits of a place in a chunk


def anchors_of(text: bytes) -> np.ndarray:
    """Rows (anchor, lead, start, length): stretches whose strings all have one anchor.

    A stretch starts ``lead`` bytes before its anchor.  Texts are read in overlapping chunks,
    which changes nothing, since a string's anchor depends on the string alone.
    """
    found = [np.zeros((0, 4), np.int64)]
    step = (1 << _PLACES) - LENGTH
    for base in range(0, len(text) - LENGTH + 1, step):
        rolling = np.frombuffer(text[base: base + step + LENGTH - 1], np.uint8).astype(np.uint64) + np.uint64(1)
        width = 1
        while width < ANCHOR:
            rolling = (rolling[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width)) ^ (rolling[width:] >> np.uint64(7)) \
                ^ (rolling[width:] << np.uint64(23))
            width *= 2
        rolling *= np.uint64(0xD6E8FEB86659FD93)
        least = rolling >> np.uint64(_PLACES) << np.uint64(_PLACES) | np.arange(len(rolling), dtype=np.uint64)
        width, span = 1, LENGTH - ANCHOR + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if span > width:
            least = np.minimum(least[: width - span], least[span - width:])
        place = (least & np.uint64((1 << _PLACES) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        place = place[first]
        size = np.diff(np.append(first, len(least))) + LENGTH - 1
        found.append(np.stack([rolling[place].view(np.int64), place - first, first + base, size], axis=1))
    return np.concatenate(found)


def _refine(symbols: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One turn: the stable order by the symbols in front, and the groups equal so far."""
    order = np.argsort(symbols, kind="stable")
    symbols, group = symbols[order], group[order]
    new = np.append(False, (symbols[1:] != symbols[:-1]) | (group[1:] != group[:-1]))
    return order, np.cumsum(new)


def _symbols(shards: list[np.ndarray]) -> list[np.ndarray]:
    """For each place of each shard, the number of the ``SYMBOL`` bytes in front of it.

    Shards are rings, padded so that strings of interest never reach around them.  Equal symbols
    have one number in all shards, and numbers sort like symbols.
    """
    ends = np.cumsum([len(s) for s in shards])[:-1]

    def numbered(keys: list[np.ndarray]) -> list[np.ndarray]:
        found, number = np.unique(np.concatenate(keys), return_inverse=True)
        return np.split(number.astype(np.uint16 if len(found) <= 1 << 16 else np.int64), ends)

    def joined(symbols: list[np.ndarray], step: int) -> list[np.ndarray]:
        return numbered([s.astype(np.int64) << 32 | np.roll(s, -step) for s in symbols])

    eight = []
    for shard in shards:
        key = np.zeros(len(shard), np.uint64)
        for k in range(8):
            key = key << np.uint64(8) | np.roll(shard, -k)
        eight.append(key)
    return [np.roll(s, SYMBOL) for s in joined(joined(numbered(eight), 8), SYMBOL - 16)]


def _transform(front: np.ndarray, turns: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order of their first ``turns`` symbols, the symbol in front of each)."""
    order = np.arange(len(front))
    for _ in range(turns):
        order = order[np.argsort(front[order], kind="stable")] - SYMBOL
        order[order < 0] += len(front)
    return order, front[order]


def repeated_strings(shards: list[np.ndarray], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shard, place, group) of all places of the shards; groups share their first ``length`` bytes.

    Every shard is sorted alone.  The merge starts with the shards one after the other and
    moves only shard numbers and groups; it never compares or sorts suffixes across shards.
    """
    turns = length // SYMBOL
    sorted_shards = [_transform(front, turns) for front in _symbols(shards)]
    interleave = np.repeat(np.arange(len(shards)), [len(s) for s in shards])
    group = np.zeros(len(interleave), np.int64)
    symbols = np.empty(len(interleave), sorted_shards[0][1].dtype)
    for _ in range(turns):
        for k, (_, front) in enumerate(sorted_shards):
            symbols[interleave == k] = front
        order, group = _refine(symbols, group)
        interleave = interleave[order]
    place = np.empty(len(interleave), np.int64)
    for k, (suffixes, _) in enumerate(sorted_shards):
        place[interleave == k] = suffixes
    return interleave, place, group


def later_copies(texts: list[bytes], ids: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Rows (text, place) of the strings that an earlier one, by (id, start), equals."""
    shards, owners, places, size, open_texts = [], [], [], 0, []
    shard_bytes = sum(map(len, texts)) // 4
    for i, text in enumerate([*texts, None]):
        if text is None or size > shard_bytes:
            if open_texts:
                shards.append(np.frombuffer(b"".join(texts[k] for k in open_texts) + bytes(length), np.uint8))
                sizes = np.array([len(texts[k]) for k in open_texts] + [length])
                owners.append(np.repeat(np.array([*open_texts, -1]), sizes))
                places.append(np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes))
            open_texts, size = [], 0
        if text is not None:
            open_texts.append(i)
            size += len(text)
    if not shards:
        return np.zeros((0, 2), np.int64)
    shard, place, group = repeated_strings(shards, length)
    at = np.cumsum([0, *[len(s) for s in shards]])[shard] + place
    owner, inside = np.concatenate(owners)[at], np.concatenate(places)[at]
    sizes = np.array([len(t) for t in texts] + [0])
    whole = inside + length <= sizes[owner]
    owner, inside, group = owner[whole], inside[whole], group[whole]
    order = np.lexsort((starts[owner] + inside, ids[owner], group))
    again = order[1:][group[order[1:]] == group[order[:-1]]]
    return np.stack([owner[again], inside[again]], axis=1)


def _runs(rows: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(text, start, end) covered by neighbouring strings of a text."""
    if not len(rows):
        return []
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    new = np.append(True, (np.diff(rows[:, 0]) != 0) | (np.diff(rows[:, 1]) > 1))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(rows)) - 1
    return list(zip(rows[first, 0].tolist(), rows[first, 1].tolist(), (rows[last, 1] + length).tolist()))


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor; groups are merged in batches, one that is large alone."""
    def spans(held: list[tuple]) -> pa.RecordBatch:
        _, texts, ids, starts = zip(*held)
        runs = _runs(later_copies(list(texts), np.array(ids), np.array(starts)), LENGTH)
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i, _, _ in runs], pa.int64()), pa.array([starts[i] + a for i, a, _ in runs], pa.int64()),
             pa.array([starts[i] + b for i, _, b in runs], pa.int64())], names=["id", "a", "b"])

    done: list[tuple] = []
    group: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if group and row[0] != group[0][0]:
                if len(group) > 1:  # a stretch alone under its anchor repeats nothing
                    done += group
                    size += sum(len(r[1]) for r in group)
                group = []
                if size > BATCH_BYTES // 2:
                    yield spans(done)
                    done, size = [], 0
            group.append(row)
    if len(group) > 1:
        done += group
    if done:
        yield spans(done)


def _beside_texts(source: DataFrame, lists: DataFrame, column: str, item_bytes: int, how: str = "inner") -> DataFrame:
    """Join each document's list in ``column`` to its text; texts stay in place if all lists are small."""
    rows, items = lists.agg(F.count("*"), F.coalesce(F.sum(F.size(column)), F.lit(0))).first()
    small = rows * ROW_OVERHEAD_BYTES + items * item_bytes <= BROADCAST_MAX_BYTES
    return source.join(F.broadcast(lists) if small else lists, "id", how)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _anchor_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's anchors in order."""
    for part in _parts(batches):
        found = [anchors_of(t.as_py())[:, 0] for t in part.column(1)]
        ends = np.cumsum([0, *map(len, found)])
        yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))], names=["id", "anchors"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of those anchors of each text that the places in its list name."""
    for part in _parts(batches):
        tables, digests = [], []
        for text, places in zip(part.column(1), part.column(2)):
            text = text.as_py()
            tables.append(anchors_of(text)[np.asarray(places.values)])
            digests += [int.from_bytes(blake2b(text[at: at + size], digest_size=8).digest(), "big", signed=True)
                        for at, size in tables[-1][:, 2:].tolist()]
        anchor, _, start, length = np.ascontiguousarray(np.concatenate(tables).T)
        ids = np.repeat(np.asarray(part.column(0)), [len(t) for t in tables])
        yield pa.RecordBatch.from_arrays([*map(pa.array, (ids, anchor)), pa.array(digests, pa.int64()),
                                          pa.array(start), pa.array(length)],
                                         names=["id", "anchor", "digest", "start", "length"])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, a, b): byte ranges that strings starting earlier cover; they may overlap.

    Equal stretches are one row before their anchor's group meets in a task, so a passage that a
    large part of the corpus shares does not fill it.  Groups with more than ``SHARD_BYTES`` of
    different text never meet in one.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where(
        F.octet_length("text") >= LENGTH)
    anchors = keep(source.mapInArrow(_anchor_lists, "id long, anchors array<long>"), "anchors").select(
        "id", F.posexplode("anchors").alias("place", "anchor"))
    repeated = keep(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    if repeated.count() * (8 + ROW_OVERHEAD_BYTES) <= BROADCAST_MAX_BYTES:
        repeated = F.broadcast(repeated)
    places = keep(anchors.join(repeated, "anchor").groupBy("id").agg(F.collect_list("place").alias("places")), "anchor-places")
    stretches = keep(_beside_texts(source, places, "places", 4).select("id", "text", "places").mapInArrow(
        _stretches, "id long, anchor long, digest long, start long, length long"), "stretches")

    place = F.struct("id", "start")
    firsts = keep(stretches.groupBy("anchor", "digest").agg(F.min(F.struct("id", "start", "length")).alias("first"))
                  .select("anchor", "digest", "first.*"), "first-stretches")
    first = firsts.select("anchor", "digest", place.alias("first"))
    copies = stretches.join(first, ["anchor", "digest"]).where(place != F.col("first")).select(
        "id", F.col("start").alias("a"), (F.col("start") + F.col("length")).alias("b"))

    mixed = keep(firsts.groupBy("anchor").agg(F.count("*").alias("n"), F.sum("length").alias("n_bytes")).where("n > 1"),
                 "mixed-anchors")
    # Numbers in lists of their own take a third of the room of a list of structs.
    both = F.collect_list(F.struct("anchor", (F.col("start") * 1024 + F.col("length")).alias("cut")))
    cuts = keep(firsts.join(mixed, "anchor").groupBy("id").agg(both.alias("s")).select(
        "id", F.col("s.anchor").alias("anchors"), F.col("s.cut").alias("cuts")), "stretch-cuts")
    texts = _beside_texts(source, cuts, "cuts", 16).select("id", "text", F.inline(F.arrays_zip("anchors", "cuts"))).select(
        "id", F.col("anchors").alias("anchor"), F.shiftright("cuts", 10).alias("start"),
        F.expr("substring(text, int(shiftright(cuts, 10) + 1), int(cuts % 1024))").alias("text"))
    large = mixed.where(F.col("n_bytes") > SHARD_BYTES).select("anchor", F.lit(True).alias("large"))
    texts = keep(attach_small(texts, large, ["anchor"], "left", null_safe=False), "stretch-texts")
    tasks = 1 + (mixed.where(F.col("n_bytes") <= SHARD_BYTES).agg(F.sum("n_bytes")).first()[0] or 0) // SHARD_BYTES
    merged = (texts.where("large is null").select("anchor", "text", "id", "start").repartition(tasks, "anchor")
              .sortWithinPartitions("anchor").mapInArrow(_merge_partition, "id long, a long, b long"))
    return copies.union(merged).union(_later_strings(texts.where("large")))


def _later_strings(stretches: DataFrame) -> DataFrame:
    """(id, a, b) of each string of the stretches that an earlier one equals."""
    def digests(i):
        string = F.substring("text", i, F.lit(LENGTH))
        return F.struct(F.xxhash64(string).alias("h"), F.xxhash64(F.lit(1), string).alias("g"))

    strings = stretches.select("id", "start", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.octet_length("text") - (LENGTH - 1)), digests))).select(
        F.struct("id", (F.col("start") + F.col("pos")).alias("a")).alias("place"), "col.h", "col.g")
    repeated = strings.groupBy("h", "g").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    return strings.join(repeated, ["h", "g"]).where("place <> first").select(
        "place.id", "place.a", (F.col("place.a") + LENGTH).alias("b"))


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's spans as few as they can be, in order."""
    for batch in batches:
        out = []
        for spans in batch.column(1).to_pylist():
            runs: list[dict] = []
            for span in sorted(spans, key=lambda s: s["a"]):
                if runs and span["a"] <= runs[-1]["b"]:
                    runs[-1]["b"] = max(runs[-1]["b"], span["b"])
                else:
                    runs.append(span)
            out.append(runs)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, batch.column(1).type)], names=["id", "spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept binary, n_bytes, n_removed, n_spans) for every row of ``docs``.

    ``id_col`` holds distinct whole numbers.  Texts are UTF-8 bytes, a null one is empty; kept
    bytes are joined, and may start or end inside a character.  Texts under ``LENGTH`` bytes
    stay whole.  An empty table gives no rows; other columns are not read.
    """
    spans = keep(repeated_spans(docs, id_col, text_col).groupBy("id").agg(F.collect_set(F.struct("a", "b")).alias("spans"))
                 .mapInArrow(_merge_spans, "id long, spans array<struct<a: long, b: long>>"), "repeated-spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
                text, found = text.as_py() or b"", found or []
                starts = [0, *(s["b"] for s in found)]
                kept = b"".join(text[a:b] for a, b in zip(starts, [*(s["a"] for s in found), len(text)]))
                out.append((kept, len(text), len(text) - len(kept), len(found)))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return _beside_texts(source, spans, "spans", 16, "left").select("id", "text", "spans").mapInArrow(
        run, "id long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", id_col)
