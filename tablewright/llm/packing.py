"""Pack tokenised documents into sequences of a fixed length, as few as possible.

Documents are placed by best-fit decreasing, partition by partition.  Dual-feasible functions
give a lower bound on the sequences any packing of a partition needs; where best fit reaches
it, the partition is certified and done.  Partitions with a gap put the documents of their
unfilled sequences into a common pool, which is dealt out anew and packed again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.tables import keep

CAPACITY = 2048
END_ID = 0
VOCABULARY = "word_bpe_49k.json"
# Pieces packed in one task: few enough to hold in memory, many enough to fill sequences.
PIECES_PER_TASK = 40_000
MAX_EXCHANGES = 3
PIECE = "piece int, start long, length long, ids_crc32 long"

_SPACE = str.maketrans("\t\n\r", "   ")
# Western European letters have one composed form and one lower-case form, as ASCII letters do.
_ACCENTED = "ß-öø-ÿ"
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{_ACCENTED}]+|[0-9]|[^a-z0-9{_ACCENTED}]+")


class _PartIds(dict):
    """Ids of the parts that words split into, each merged once while it is remembered."""

    def __init__(self, tokenizer: Tokenizer, max_letters: int):
        super().__init__()
        self.tokenize = tokenizer.model.tokenize
        self.max_letters = max_letters
        # The vocabulary writes each byte of an accented letter as a character of its own.
        self.as_bytes = {n: tokenizer.pre_tokenizer.pre_tokenize_str(chr(n))[0][0] for n in range(0xDF, 0x100)}

    def __missing__(self, part: str) -> bytes:
        ids = np.array([t.id for t in self.tokenize(part.translate(self.as_bytes))], "<u4").tobytes()
        if len(part) <= self.max_letters:
            self[part] = ids
        return ids


class WordEncoder:
    """Token ids of texts for vocabularies that drop white space, with a memory of words.

    Such a tokenizer treats each word between spaces alone, so a word met before costs one
    lookup.  Words of ASCII and accented Latin letters go straight to the vocabulary's merge model, part by part:
    most new words are known parts with other punctuation, case or digits.
    """

    def __init__(self, path: str, max_words: int = 600_000, max_letters: int = 64):
        self.tokenizer = Tokenizer.from_file(path)
        self.parts = _PartIds(self.tokenizer, max_letters)
        self.words: dict[str, bytes] = {"": b""}
        self.max_words = max_words
        self.max_letters = max_letters

    def _new(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word) and "<|" not in word:
            return b"".join(map(self.parts.__getitem__, _PARTS.findall(word.lower())))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        known, parts = self.words, text.translate(_SPACE).split(" ") if "\t" in text or "\r" in text \
            else text.replace("\n", " ").split(" ")
        long_words = {}
        for word in set(parts).difference(known):
            if len(word) > self.max_letters:
                long_words[word] = self._new(word)
            else:
                known[word] = self._new(word)
        if long_words:
            out = b"".join(long_words[w] if w in long_words else known[w] for w in parts)
        else:
            out = b"".join(map(known.__getitem__, parts))
        if len(known) > self.max_words:
            self.words = {"": b""}
        if len(self.parts) > self.max_words:
            self.parts.clear()
        return out


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces (id, piece, start, length, ids_crc32) of every document, ``ids`` too if asked for.

    A document is its text's ids followed by ``END_ID``; a null or empty text is that id
    alone.  Documents over ``capacity`` ids are cut into pieces of that length, the last one
    shorter.  ``tokenizer`` is a vocabulary file that every executor can read; it defaults to
    ``VOCABULARY`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            rows, cut, start, length, digest, kept = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at: at + 4 * capacity]
                    rows.append(row)
                    cut.append(k)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    digest.append(crc32(piece))
                    if with_ids:
                        kept.append(np.frombuffer(piece, "<u4").astype(np.int32))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(cut, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, digest))]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, {PIECE}" + ", ids array<int>" * with_ids
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("id", id_col))


def lower_bound(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Sequences that any packing needs, by the best of two families of dual-feasible functions.

    Such a function maps lengths so that whatever fits into one sequence still sums to at most
    ``capacity``; the mapped total over ``capacity`` is then a bound.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    best = -(-int((count * size).sum()) // capacity)
    # Small lengths count nothing, lengths that leave no room for others count in full.
    many, total = np.cumsum(count), np.cumsum(count * size)
    small = np.arange(1, capacity // 2 + 1)
    mapped = total[capacity - small] - total[small - 1] + capacity * (many[-1] - many[capacity - small])
    if len(mapped):
        best = max(best, -(-int(mapped.max()) // capacity))
    # Lengths rounded down to k-ths of a sequence, except where they divide it evenly.
    for k in range(1, 33):
        times = (k + 1) * size
        even = times % capacity == 0
        value = (np.where(even, k * size, times // capacity * capacity) * count).sum()
        best = max(best, -(-int(value) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: Iterable[int], capacity: int = CAPACITY) -> tuple[list[int], list[int], list[int]]:
    """(sequence, offset) of each length, given longest first, and the space left per sequence."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = 0  # bit r is set while some sequence has r places left
    left, where, offset = [], [], []
    for length in lengths:
        fits = filled >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            number = room[space].pop()
            if not room[space]:
                filled ^= 1 << space
        else:
            space, number = capacity, len(left)
            left.append(capacity)
        where.append(number)
        offset.append(capacity - space)
        left[number] = rest = space - length
        if rest:
            room[rest].append(number)
            filled |= 1 << rest
    return where, offset, left


def _pack_once(pieces: DataFrame, turn: int, capacity: int) -> DataFrame:
    """Deal the pieces out by hash and pack each partition; adds sequence_id, offset, free, certified."""
    keys = pieces.columns[:2]
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        # A fixed order makes a rerun of a lost task give the same sequences.
        table = pa.Table.from_batches(held).combine_chunks().sort_by(
            [("length", "descending"), *((k, "ascending") for k in keys), ("start", "ascending"),
             ("ids_crc32", "ascending")])
        lengths = table["length"].to_numpy()
        where, offset, left = best_fit_decreasing(lengths.tolist(), capacity)
        first = (turn << 56) + (TaskContext.get().partitionId() << 32)
        done = len(left) == lower_bound(lengths, capacity)
        where = np.array(where)
        table = (table.append_column("sequence_id", pa.array(first + where))
                 .append_column("offset", pa.array(offset, pa.int64()))
                 .append_column("free", pa.array(np.array(left)[where]))
                 .append_column("certified", pa.array(np.full(len(where), done))))
        yield from table.to_batches()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return keep(pieces.repartition(tasks, *keys).mapInArrow(
        run, f"{schema}, sequence_id long, offset long, free long, certified boolean"), "packed")


def pack(pieces: DataFrame, capacity: int = CAPACITY, max_exchanges: int = MAX_EXCHANGES) -> DataFrame:
    """``pieces`` with sequence_id and offset; sequences are gapless from offset 0.

    The first two columns of ``pieces`` name a piece, ``length`` is 1 to ``capacity``.  A pool
    packed anew replaces the old sequences only if it needs fewer.  No pieces give no rows.
    """
    sequences = F.coalesce(F.sum((F.col("offset") == 0).cast("long")), F.lit(0))
    packed = _pack_once(pieces, 0, capacity)
    done = packed.limit(0)
    for turn in range(1, max_exchanges + 1):
        loose = ~F.col("certified") & (F.col("free") > 0)
        pool = packed.where(loose)
        before = pool.agg(sequences).first()[0]
        if before < 2:
            break
        again = _pack_once(pool.select(pieces.columns), turn, capacity)
        if again.agg(sequences).first()[0] >= before:
            break
        done = done.union(packed.where(~loose))
        packed = again
    return done.union(packed).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its sequence and place there; see the parts above.

    Rows with a repeated or null id are documents of their own.  Other columns are not read.
    """
    return pack(keep(token_pieces(docs, tokenizer, id_col, text_col, capacity, with_ids), "pieces"), capacity)
