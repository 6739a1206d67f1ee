"""Find benchmark passages in documents, paraphrased ones included.

Passages of the benchmark are TF-IDF vectors over hashed words.  A distributed randomised
singular value decomposition gives the latent space of every few hundred of them, which holds
them all without loss.  Word windows of every document are projected into it, and windows that
hold enough of a passage's own weight are candidates, whatever other words they have.  Words are
weighted by how many passages hold them, so copies in the documents don't change the weights.  A
candidate is a leak if the longest common subsequence covers nearly the whole passage, or a good
part of it together with its answer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import keep

FEATURES = 1 << 16
# Dimensions of a latent space, and the most passages it serves: with more, it would lose some.
RANK = 256
BLOCK_WORDS = 8
PASSAGE_WORDS = 64
# Share of a passage's squared weight that a window must hold; a whole copy holds all of it.
MIN_SHARE = 0.25
MIN_OVERLAP = 0.8
MIN_OVERLAP_WITH_ANSWER = 0.6
# Passages searched for in one pass over the documents; a larger benchmark takes more passes.
PASSAGES_PER_PASS = 4096
# Words of the longest window.
_GAP = (-(-PASSAGE_WORDS // BLOCK_WORDS) + 1) * BLOCK_WORDS
_CHUNK_WORDS = 1 << 14
_CHUNK_BYTES = 1 << 20

# ASCII punctuation parts words, letters are compared in lower case.
_CLEAN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text, without ASCII punctuation."""
    return (text or "").lower().encode().translate(_CLEAN).split()


_GAPS_AS_ZERO = _CLEAN.replace(b" ", b"\0")


@lru_cache(4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of an odd number and of its inverse, modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    grown = [np.full(size, b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
    for row in grown:
        row[0] = 1
        np.multiply.accumulate(row, out=row)
    return grown[0], grown[1]


def hashes_of(text: str | bytes | None) -> np.ndarray:
    """A 64-bit hash of every word of ``words_of(text)``, in order.

    A word's bytes are the digits of a number, so all words of a text are hashed in a few
    array operations.  The top bits are the best mixed.
    """
    text = text or b""
    clean = (text.lower().encode() if isinstance(text, str) else text).translate(_GAPS_AS_ZERO)
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(clean):
        end = clean.find(b"\0", at + _CHUNK_BYTES) if len(clean) - at > _CHUNK_BYTES else -1
        end = end if end >= 0 else len(clean)
        part = np.frombuffer(clean, np.uint8, end - at, at)
        inside = part != 0
        first = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
        if len(first):
            power, inverse = _powers(1 << (end - at).bit_length())
            value = np.add.reduceat(power[: len(part)] * part, first) * inverse[first]
            value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            found.append((value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93))
        at = end
    return np.concatenate(found)


def features_of(hashes: np.ndarray) -> np.ndarray:
    """Feature numbers of hashed words."""
    return (hashes >> np.uint64(32)).astype(np.int64) % FEATURES


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[int, np.ndarray]:
    """(documents, documents that hold each hashed word), over all rows; ``FEATURES`` numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column(0):
                held = np.zeros(FEATURES, bool)
                held[features_of(hashes_of(text.as_py()))] = True
                count += held
        found = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(count[found], rows))],
                                         names=["feature", "n"])

    counts = (docs.select(text_col).mapInArrow(run, "feature long, n long")
              .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(FEATURES + 1, np.int64)
    out[counts["feature"].to_numpy(np.int64)] = counts["n"]
    return int(out[-1]), out[:-1]


class Passage(NamedTuple):
    """A benchmark passage: its item, words, and the words of its answer."""

    item: object
    words: list[bytes]
    answer: list[bytes]


def passages_of(item: object, text: str | None, answer: str | None) -> list[Passage]:
    """An item's text in even passages of up to ``PASSAGE_WORDS`` words.

    Without an answer of its own, the passage's last quarter stands for it.
    """
    words = words_of(text)
    parts = -(-len(words) // PASSAGE_WORDS)
    cuts = [len(words) * k // parts for k in range(parts + 1)] if parts else []
    return [Passage(item, words[a:b], words_of(answer) or words[b - -(-(b - a) // 4): b])
            for a, b in zip(cuts, cuts[1:])]


def latent_space(passages: DataFrame, idf: np.ndarray, rank: int = RANK, turns: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """(features, vectors): the leading right singular vectors of the passages' TF-IDF matrix.

    Randomised subspace iteration.  Each turn multiplies the matrix and its transpose with the
    current basis where the passages lie and sums the products by feature; the driver only
    makes ``rank`` columns orthogonal, at most ``FEATURES`` x ``rank`` numbers.
    """
    def multiplied(basis: dict[int, np.ndarray] | None) -> pd.DataFrame:
        def direction(feature: int) -> np.ndarray:
            if basis is None:
                return np.random.default_rng(feature).standard_normal(rank)
            return basis[feature]

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = {}
            for batch in batches:
                for text in batch["words"]:
                    numbers, times = np.unique(features_of(hashes_of(text)), return_counts=True)
                    weights = times * idf[numbers]
                    row = sum(w * direction(f) for f, w in zip(numbers.tolist(), weights))
                    for f, w in zip(numbers.tolist(), weights):
                        total[f] = total.get(f, 0) + w * row
            if total:
                yield pd.DataFrame({"feature": list(total), "row": [v.astype(float).tolist() for v in total.values()]})

        def summed(group: pd.DataFrame) -> pd.DataFrame:
            rows = pd.Series(list(map(np.array, group["row"]))).groupby(group["feature"].to_numpy()).sum()
            return pd.DataFrame({"feature": rows.index, "row": [v.tolist() for v in rows]})

        return (passages.select("words").mapInPandas(run, "feature long, row array<double>")
                .groupBy(F.pmod("feature", F.lit(256))).applyInPandas(summed, "feature long, row array<double>")
                .toPandas().sort_values("feature"))

    basis = None
    for _ in range(turns + 1):
        product = multiplied(basis)
        features = product["feature"].to_numpy(np.int64)
        if not len(features):
            return features, np.zeros((0, rank), np.float32)
        columns = np.stack(product["row"].to_numpy())
        if basis is not None:
            last = np.stack([basis[f] for f in features.tolist()])
            strength, turn = np.linalg.eigh(last.T @ columns)
        orthogonal = np.linalg.qr(columns)[0]
        orthogonal = np.pad(orthogonal, ((0, 0), (0, rank - orthogonal.shape[1])))
        if basis is not None:
            result = last @ turn[:, strength > 1e-9 * strength.max()]
        basis = dict(zip(features.tolist(), orthogonal))
    return features, result.astype(np.float32)


class Sequence:
    """Words that other words are held against, with a bit for each place."""

    def __init__(self, words: Iterable):
        self.places: dict = {}
        self.size = 0
        for self.size, word in enumerate(words, 1):
            self.places[word] = self.places.get(word, 0) | 1 << self.size - 1

    def common(self, words: Iterable, least: float = 0) -> int:
        """Length of the longest common subsequence, or 0 if it can't reach ``least``."""
        reached = 0
        for word in self.places.keys() & set(words):
            reached |= self.places[word]
        if reached.bit_count() < least:
            return 0
        shared = [self.places[w] for w in words if w in self.places]
        full = free = (1 << self.size) - 1
        for places in shared:
            met = free & places
            free = (free + met | free - met) & full
        return self.size - free.bit_count()


def groups_of(vectors: np.ndarray, turns: int = 10) -> np.ndarray:
    """A group number for each unit vector; like ones share a group, of about as many as a group has members."""
    centres = vectors[:: max(1, round(len(vectors) ** 0.5))]
    for _ in range(turns):
        group = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, vectors)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
    return group


class _Index:
    """Passages of one latent space, and the search for them in the words of documents."""

    def __init__(self, passages: list[Passage], idf: np.ndarray, features: np.ndarray, vectors: np.ndarray):
        passages = sorted(passages, key=lambda p: len(p.words))
        # Number FEATURES stands for no word.
        self.items, self.idf = [p.item for p in passages], np.append(idf, 0).astype(np.float32)
        self.row = np.full(FEATURES + 1, -1)
        self.row[features] = np.arange(len(features))
        vectors = vectors * self.idf[features][:, None]
        hashed = [hashes_of(b" ".join(p.words)) for p in passages]
        self.texts = [Sequence(h.tolist()) for h in hashed]
        self.answers = [Sequence(hashes_of(b" ".join(p.answer)).tolist()) for p in passages]
        # Every word counts once in a passage's vector, but as often as it stands there in its weight.
        latent = np.stack([vectors[self.row[np.unique(features_of(h))]].sum(0) for h in hashed])
        self.length = np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
        self.weight = np.array([np.sum(self.idf[features_of(h)] ** 2) for h in hashed])
        # The latent space is linear: a window's share of a passage is the sum of its words'.
        self.shares = vectors @ (latent / self.weight[:, None]).T
        # For each word, the most it can add to the share of any passage of a group.
        group = groups_of(latent / self.length[:, None])
        self.most = np.zeros((len(features) + 1, int(group.max()) + 1), np.float32)  # the last row is for other words
        for g in np.unique(group):
            self.most[:-1, g] = np.maximum(self.shares[:, group == g].max(1), 0)
        # Passages of one width, in blocks, stand together.
        blocks = np.array([-(-len(p.words) // BLOCK_WORDS) + 1 for p in passages])
        widths, first = np.unique(blocks, return_index=True)
        self.widths = list(zip(widths.tolist(), first.tolist(), [*first[1:].tolist(), len(passages)]))

    def candidates(self, numbers: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(passage, first word, end, cosine) of all windows that hold enough of a passage."""
        starts = np.arange(0, len(numbers), BLOCK_WORDS)
        norm = np.append(0, np.cumsum(np.add.reduceat(self.idf[numbers] ** 2, starts), dtype=np.float64))
        row = self.row[numbers]
        for lo, hi in self._within_reach(row, starts):
            part = row[lo * BLOCK_WORDS: hi * BLOCK_WORDS]
            known = np.flatnonzero(part >= 0)
            blocks, first = np.unique(known // BLOCK_WORDS, return_index=True)
            held = np.zeros((hi - lo + 1, len(self.items)), np.float32)
            held[blocks + 1] = np.add.reduceat(self.shares[part[known]], first, axis=0)
            np.cumsum(held, axis=0, out=held)
            for width, a, b in self.widths:
                if width > hi - lo:
                    continue
                share = held[width:, a:b] - held[:-width, a:b]
                for i, j in zip(*map(np.ndarray.tolist, np.nonzero(share >= MIN_SHARE))):
                    size = max(norm[lo + i + width] - norm[lo + i], 1e-9) ** 0.5
                    yield (a + j, (lo + i) * BLOCK_WORDS, (lo + i + width) * BLOCK_WORDS,
                           min(1.0, float(share[i, j] * self.weight[a + j] / self.length[a + j] / size)))

    def _within_reach(self, row: np.ndarray, starts: np.ndarray) -> list[list[int]]:
        """Runs (first block, end) of windows that could hold enough of a passage.

        Adding up the most that each word can give bounds a window's share from above, so no
        window that holds enough is lost.
        """
        most = np.zeros((self.most.shape[1], len(starts) + 1))
        np.cumsum(np.add.reduceat(self.most[row], starts, axis=0).T, axis=1, out=most[:, 1:])
        change = np.zeros(len(starts) + 1, np.int64)
        for width, _, _ in self.widths:
            reached = (most[:, width:] - most[:, :-width]).max(0) >= MIN_SHARE - 1e-3
            change[: len(reached)] += reached
            change[width:] -= reached
        inside = np.append(0, np.cumsum(change) > 0)
        return np.flatnonzero(np.diff(inside)).reshape(-1, 2).tolist()


def leaks_of(texts: Iterable[str | None], spaces: list[_Index]) -> dict[int, dict[object, tuple]]:
    """Text number: item: (overlap, cosine, answer found, first word) of its best window.

    Short texts are searched together and long ones in chunks, which overlap by the longest
    window, so no passage is cut.
    """
    found: dict[int, dict[object, tuple]] = {}
    held, size = [], 0
    for at, text in enumerate(texts):
        words = hashes_of(text)
        for base in range(0, len(words), _CHUNK_WORDS):
            held.append((at, base, words[base: base + _CHUNK_WORDS + _GAP]))
            size += len(held[-1][2])
            if size >= _CHUNK_WORDS:
                _search(held, spaces, found)
                held, size = [], 0
    if held:
        _search(held, spaces, found)
    return found


def _search(held: list[tuple[int, int, np.ndarray]], spaces: list[_Index], found: dict[int, dict[object, tuple]]) -> None:
    # Every part starts a block, and no window reaches over the gap behind it.
    starts = np.cumsum([0, *[-(-len(words) // BLOCK_WORDS) * BLOCK_WORDS + _GAP for _, _, words in held]]).tolist()
    numbers = np.full(starts[-1], FEATURES)
    for start, (_, _, words) in zip(starts, held):
        numbers[start: start + len(words)] = features_of(words)
    for space in spaces:
        for k, a, b, cosine in space.candidates(numbers):
            part = bisect_left(starts, b) - 1
            at, base, words = held[part]
            first = max(a - starts[part], 0)
            passage, window = space.texts[k], words[first: b - starts[part]].tolist()
            overlap = passage.common(window, MIN_OVERLAP_WITH_ANSWER * passage.size) / passage.size
            if overlap < MIN_OVERLAP_WITH_ANSWER:
                continue
            answer = space.answers[k].common(window) >= MIN_OVERLAP * space.answers[k].size
            if overlap >= MIN_OVERLAP or answer:
                mine, item = found.setdefault(at, {}), space.items[k]
                mine[item] = max(mine.get(item, (0.0,)), (overlap, cosine, answer, base + first))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """(id, item, overlap, cosine, has_answer, first_word): each benchmark item found in a document.

    One row per document row and item, for its best passage.  Null and empty texts leak
    nothing, nor do null or wordless items; an empty table gives no rows.  Other columns are
    not read.  The cosine is taken over the words that the benchmark holds.
    """
    kind, item_kind = (d.schema[c].dataType.simpleString() for d, c in ((docs, id_col), (benchmark, item_col)))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [p for row in batch.itertuples(index=False) for p in passages_of(*row)]
            yield pd.DataFrame({"item": pd.Series([p.item for p in found], dtype=batch["item"].dtype),
                                "words": [b" ".join(p.words) for p in found],
                                "answer": [b" ".join(p.answer) for p in found]})

    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    queries = keep(benchmark.where(F.col(item_col).isNotNull())
                   .select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"), answer.alias("answer"))
                   .mapInPandas(cut, f"item {item_kind}, words binary, answer binary"), "passages")
    rows, held = document_frequencies(queries, "words")
    idf = np.where(held > 0, np.log((rows + 1) / (held + 1)) + 0.01, 0)
    passes = -(-rows // PASSAGES_PER_PASS)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"`{id_col}` {kind}, `{item_col}` {item_kind}, overlap double, cosine double, "
              "has_answer boolean, first_word long")
    out = docs.sparkSession.createDataFrame([], schema)
    for k in range(passes):
        part = queries.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == k).collect()
        spaces = []
        for at in range(0, len(part), RANK):
            some = part[at: at + RANK]
            features, vectors = latent_space(docs.sparkSession.createDataFrame(some, queries.schema), idf)
            spaces.append(([Passage(r.item, bytes(r.words).split(), bytes(r.answer).split()) for r in some], idf,
                           features, vectors))
        if spaces:
            out = out.union(source.mapInArrow(_searcher(spaces, out), schema))
    return out


def _searcher(spaces: list[tuple], out: DataFrame):
    names = out.columns
    from pyspark.sql.pandas.types import to_arrow_type
    item_type = to_arrow_type(out.schema[1].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [_Index(*space) for space in spaces]
        for batch in batches:
            rows, items, best = [], [], []
            for row, leaks in leaks_of((t.as_py() for t in batch.column(1)), indexes).items():
                rows += [row] * len(leaks)
                items += leaks.keys()
                best += leaks.values()
            kinds = (pa.float64(), pa.float64(), pa.bool_(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, item_type),
                 *(pa.array([b[i] for b in best], t) for i, t in enumerate(kinds))], names=names)

    return run
