"""Align the tokens of two tokenizers over the same texts.

Both token sequences end at increasing byte offsets.  Merging these ends tells which tokens
overlap, and where both end they cut a text into groups.  The merge follows a path through the
grid of A and B tokens; searches along its diagonals cut it into pieces of equal work, each
merged on its own, and groups are stitched over the cuts.  How often the corpus links a pair of
ids is counted over all texts and joined back.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.tables import keep

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Ends merged in one piece, so that it stays in the processor's cache.
PIECE_ENDS = 1 << 15
TEXTS_AT_ONCE = 256
# Id pairs broadcast with their counts; the rarer ones are joined by shuffling their links.
MAX_FREQUENT = 1_000_000


class Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, ranks: str, pieces: str) -> None:
        with open(ranks, "rb") as lines:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a_bytes = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            self.a_bytes[rank] = token
        self.b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.a_size = np.array([len(t) for t in self.a_bytes])
        self.b_size = np.array([len(t) for t in self.b_bytes])
        # How each id is written inside its group and as the last one of its side.
        self.written = [f"{i}{mark}" for n, last in ((len(self.a_bytes), "|"), (len(self.b_bytes), ";"))
                        for i in range(n) for mark in (",", last)]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none where a tokenizer does not give back the text."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        whole = f" {text}".encode()
        b = self.b.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return none, none
        a = self.a.encode_ordinary(f" {text}")
        if b"".join(map(self.a_bytes.__getitem__, a)) != whole:
            return none, none
        return np.array(a, np.int64), np.array(b, np.int64)


@lru_cache(maxsize=2)
def _tokenizers(ranks: str, pieces: str) -> Tokenizers:
    return Tokenizers(ranks, pieces)


def merge_cuts(a: np.ndarray, b: np.ndarray, piece: int) -> np.ndarray:
    """How many ends of ``a`` are among the first 0, piece, 2 * piece, ... ends of both, merged.

    Each count is found by a binary search along one diagonal; of equal ends, that of ``a``
    comes first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        open_ = low < high
        middle = (low + high) // 2
        before = np.zeros(len(diagonal), bool)
        before[open_] = a[middle[open_]] <= b[(diagonal - middle - 1)[open_]]
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(links, places in ``a``, places in ``b``) of two rising lists of token ends.

    Links are the pairs of overlapping tokens, one row each.  The places are those of the
    tokens that end together, and so close a group.
    """
    cuts = merge_cuts(a, b, piece)
    links, a_closing, b_closing = [np.zeros((0, 2), np.int64)], [], []
    for k in range(len(cuts) - 1):
        i, i_end = cuts[k], cuts[k + 1]
        j, j_end = k * piece - i, min((k + 1) * piece, len(a) + len(b)) - i_end
        mine, other = a[i:i_end], b[j:j_end]
        links.append(np.stack([np.arange(i, i_end), j + np.searchsorted(other, mine, "left")], axis=1))
        after = i + np.searchsorted(mine, other, "right")
        # The end before may lie in the piece before.
        together = (after > 0) & (a[after - 1] == other)
        here = np.arange(j, j_end)
        links.append(np.stack([after[~together], here[~together]], axis=1))
        a_closing.append(after[together] - 1)
        b_closing.append(here[together])
    none = np.zeros(0, np.int64)
    return np.concatenate(links), np.concatenate([none, *a_closing]), np.concatenate([none, *b_closing])


def _align(texts: list[str | None], tools: Tokenizers, with_groups: bool) -> dict[str, pa.Array]:
    """The columns of ``align_tokens`` for some texts, with their linked id pairs."""
    encoded = [tools.encode(t) for t in texts]
    n_a, n_b = (np.array([len(e[side]) for e in encoded]) for side in (0, 1))
    a, b = (np.concatenate([e[side] for e in encoded]) for side in (0, 1))
    # Ends run on from text to text, and both tokenizers end together at each text's end.
    links, a_last, b_last = overlaps(np.cumsum(tools.a_size[a]), np.cumsum(tools.b_size[b]))
    a_from, b_from = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b

    # Groups one after the other, in each the tokens of A, then those of B.
    codes = np.empty(len(a) + len(b), np.int64)
    a_group, b_group = (np.searchsorted(last, np.arange(len(x))) for last, x in ((a_last, a), (b_last, b)))
    a_code, b_code = 2 * a, 2 * (b + len(tools.a_bytes))
    a_code[a_last] += 1
    b_code[b_last] += 1
    codes[np.arange(len(a)) + np.append(0, b_last + 1)[a_group]] = a_code
    codes[np.arange(len(b)) + (a_last + 1)[b_group]] = b_code
    groups = []
    for at, size in zip((a_from + b_from).tolist(), (n_a + n_b).tolist()):
        groups.append("".join(map(tools.written.__getitem__, codes[at: at + size].tolist()))[:-1])

    text = np.repeat(np.arange(len(texts)), n_a)[links[:, 0]]
    pairs = len(tools.a_bytes) * len(tools.b_bytes)
    found, times = np.unique(text * pairs + a[links[:, 0]] * len(tools.b_bytes) + b[links[:, 1]], return_counts=True)
    first = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * pairs), pa.int32())
    n_groups = np.diff(np.searchsorted(a_last, np.append(a_from, len(a))))
    out = {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups),
           "n_links": pa.array(np.bincount(text, minlength=len(texts))),
           "groups_sha256": pa.array([sha256(g.encode()).hexdigest() if g else "" for g in groups]),
           "pairs": pa.ListArray.from_arrays(first, pa.array(found % pairs)),
           "times": pa.ListArray.from_arrays(first, pa.array(times, pa.int32()))}
    return out | {"groups": pa.array(groups)} if with_groups else out


def _pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's links, added up by pair."""
    for batch in batches:
        pairs, times = (np.asarray(c.flatten()) for c in batch.columns)
        found, where = np.unique(pairs, return_inverse=True)
        n = np.bincount(where, weights=times, minlength=len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n)], names=["pair", "n"])


def _frequent_from(counts: DataFrame, most: int) -> int:
    """The smallest power of two that no more than ``most`` pairs' counts reach."""
    sizes = {r.power: r.pairs for r in counts.groupBy(F.floor(F.log2("n")).alias("power"))
             .agg(F.count("*").alias("pairs")).collect()}
    total, power = 0, max(sizes, default=0) + 1
    while power > 0 and total + sizes.get(power - 1, 0) <= most:
        power -= 1
        total += sizes.get(power, 0)
    return 1 << power


def align_tokens(docs: DataFrame, ranks: str | None = None, pieces: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", with_groups: bool = False, max_frequent: int = MAX_FREQUENT) -> DataFrame:
    """How the tokens of tokenizers A and B lie over each other, for every row of ``docs``.

    A reads a space and the text by a file of byte-level ``ranks``, B the text by a
    sentencepiece model, which adds that space; special tokens in a text are plain text.  Both
    files must be readable on every executor and default to ``RANKS`` and ``PIECES`` in the
    folder that the environment variable TOKENIZER_DIR names.

    Columns: the id; ``n_a`` and ``n_b`` tokens; ``n_groups``, the stretches between bytes where
    tokens of both end; ``n_links``, overlapping pairs of tokens; ``n_best``, links whose pair of
    ids is linked most often, in the whole corpus, of all pairs with that B id; ``count_sum``, the
    corpus-wide counts of the links' pairs, added up; ``groups_sha256``, the digest of the groups,
    written as ``a1,a2|b1;a3|b2,b3``; with ``with_groups`` also ``groups`` themselves.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros and empty
    strings.  Repeated rows count each.  An empty table gives no rows; other columns are not
    read.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    ranks, pieces = ranks or os.path.join(folder, RANKS), pieces or os.path.join(folder, PIECES)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tokenizers(ranks, pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                columns = _align(part.column(2).to_pylist(), tools, with_groups)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns.values()],
                                                 names=["row", "id", *columns])

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                         F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    aligned = keep(source.mapInArrow(run, (
        f"row long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs array<long>, times array<int>" + (", groups string" if with_groups else ""))), "aligned")

    b_ids = sentencepiece.SentencePieceProcessor(model_file=pieces).vocab_size()
    of_b = Window.partitionBy(F.col("pair") % b_ids)
    counts = keep(aligned.select("pairs", "times").mapInArrow(_pair_counts, "pair long, n long")
                  .groupBy("pair").agg(F.sum("n").alias("n"))
                  .select("pair", "n", (F.col("n") == F.max("n").over(of_b)).alias("best")), "pair-counts")
    frequent = F.col("n") >= _frequent_from(counts, max_frequent)
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    often = F.broadcast(counts.where(frequent))

    def summed(linked: DataFrame) -> DataFrame:
        return linked.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                         F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    sums = summed(links.join(often, "pair"))
    if not counts.where(~frequent).isEmpty():
        rare = links.join(often, "pair", "left_anti").join(counts.where(~frequent), "pair")
        sums = sums.union(summed(rare)).groupBy("row").agg(F.sum("n_best").alias("n_best"),
                                                           F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256",
        *(["groups"] if with_groups else []))
