"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its character n-grams, a text the mean of its words, and
a linear softmax over that mean gives the score.  Vectors and softmax are trained together, in
numpy, on a bounded sample of labelled texts.  A misspelt word shares most n-grams with the
word it stands for, and so its vector.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import fsum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.decontaminate import words_of

NGRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 17
DIMENSIONS = 8
TURNS = 60
# Rarer words are left out of training, where they would only mark single texts.
MIN_TEXTS = 5
# A text's mean also counts this many neutral words, so a few odd words decide no short text.
PRIOR_WORDS = 20
# Steps of the vectors; the floor keeps n-grams with faint gradients, the rare ones, nearly still.
RATE = 10.0
FLOOR = 1e-5
# Labelled texts per class that the model is fitted on, at most.
MAX_SAMPLE = 1500
FOLDS = 5
_MAX_WORDS = 800_000
_DOCS = 200


class Model(NamedTuple):
    """What scoring needs: each n-gram's vector times the softmax's weights, and the bias."""

    weights: np.ndarray
    bias: float


def word_ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of every n-gram of the words, word by word; ends count as letters."""
    text = np.frombuffer(b"".join(b"<%b>\n" % w for w in words), np.uint8)
    owner = np.cumsum(text == 10) - (text == 10)
    value = text.astype(np.uint64)
    rolling, found = value * np.uint64(0x9E3779B97F4A7C15), []
    for n in range(2, max(NGRAMS) + 1):
        if len(text) < n:
            break
        rolling = (rolling[:-1] ^ value[n - 1:]) * np.uint64(0x100000001B3)
        if n in NGRAMS:
            whole = np.flatnonzero((owner[: len(rolling)] == owner[n - 1:]) & (text[n - 1:] != 10))
            found.append((owner[whole], (rolling[whole] >> np.uint64(40)).astype(np.int64) % BUCKETS))
    owners, buckets = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2
    order = np.argsort(owners, kind="stable")
    return owners[order], buckets[order]


class _Sums:
    """Sums rows by a fixed key, over and over."""

    def __init__(self, keys: np.ndarray, size: int):
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.starts = np.unique(keys[self.order], return_index=True)
        self.size = size

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((self.size, rows.shape[1]), rows.dtype)
        if len(self.keys):
            out[self.keys] = np.add.reduceat(rows[self.order], self.starts, axis=0)
        return out


def train(texts: list[str | None], labels: list[int], odds: float = 1.0, turns: int = TURNS) -> Model:
    """Fit vectors and softmax together by Adam on the cross-entropy of all texts.

    ``odds`` is how many times likelier the positive class is among the texts to be scored
    than among these.  Without texts of both classes every score is the share of positives.
    """
    y = np.array(labels, np.float32)
    share = (y.sum() + 0.5) / (len(y) + 1)
    if len(set(labels)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    bags = [words_of(t) for t in texts]
    held = Counter(w for bag in bags for w in set(bag))
    numbers = {w: i for i, w in enumerate(w for w, n in held.items() if n >= MIN_TEXTS)}
    if not numbers:
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    pairs, times = np.unique(np.array([i * len(numbers) + numbers[w] for i, bag in enumerate(bags)
                                       for w in bag if w in numbers]), return_counts=True)
    doc, word = np.divmod(pairs, len(numbers))
    size = np.array([len(b) + PRIOR_WORDS for b in bags])
    part = (times / size[doc]).astype(np.float32)[:, None]
    owner, bucket = word_ngrams(list(numbers))
    used, bucket = np.unique(bucket, return_inverse=True)
    length = np.bincount(owner, minlength=len(numbers)).astype(np.float32)[:, None]
    by_word, by_bucket = _Sums(owner, len(numbers)), _Sums(bucket, len(used))
    by_doc, by_word_of_doc = _Sums(doc, len(bags)), _Sums(word, len(numbers))

    rng = np.random.default_rng(0)
    # A word in a hundred decides, so vectors start and move at the scale of long texts.
    state = [rng.normal(0, 0.1, (len(used), DIMENSIONS)).astype(np.float32),
             rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)]
    rates = (RATE, 0.05, 0.05)
    moments = [(np.zeros_like(s), np.zeros_like(s)) for s in state]
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())).astype(np.float32)[:, None]
    target = np.stack([1 - y, y], axis=1)
    for turn in range(1, turns + 1):
        vectors, softmax, bias = state
        words = by_word(vectors[bucket]) / length
        mean = by_doc(words[word] * part)
        logits = mean @ softmax + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - target) * weight
        back = by_word_of_doc((error @ softmax.T)[doc] * part) / length
        steps = [by_bucket(back[owner]), mean.T @ error, error.sum(0)]
        for s, g, (m, v), rate in zip(state, steps, moments, rates):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            s -= rate * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + FLOOR)
    vectors, softmax, bias = state
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    # Training weighs both classes alike; the bias brings back how often each occurs.
    return Model(weights, float(bias[1] - bias[0] + np.log(odds * share / (1 - share)) * 0.5))


class _Scorer:
    """Scores texts, remembering what each word adds."""

    def __init__(self, model: Model):
        self.model, self.words = model, {}

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        bags = [words_of(t) for t in texts]
        if len(self.words) > _MAX_WORDS:
            self.words = {}
        new = list(set().union(*bags).difference(self.words))
        if new:
            owner, bucket = word_ngrams(new)
            total = np.bincount(owner, self.model.weights[bucket], len(new))
            self.words.update(zip(new, (total / np.bincount(owner, minlength=len(new))).tolist()))
        value = self.words.__getitem__
        logits = np.array([fsum(map(value, b)) / (len(b) + PRIOR_WORDS) for b in bags]) + self.model.bias
        return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))


def held_out(id_value: Column) -> Column:
    """Whether a row's label is kept from training: one in ``FOLDS``, by the CRC-32 of its id."""
    return F.crc32(id_value.cast("string").cast("binary")) % FOLDS == 0


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", max_sample: int = MAX_SAMPLE) -> Model:
    """Train on up to ``max_sample`` labelled texts per class, those with the smallest id hashes."""
    known = labels.where(F.col(label_col).isin(0, 1) & ~held_out(F.col(id_col))).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label")).distinct()
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(max_sample)
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").collect())
    rows.sort(key=lambda r: (r.id, r.label, r.text or ""))
    taken = {v: min(n, max_sample) for v, n in counts.items()}
    odds = (counts[1] / taken[1]) / (counts[0] / taken[0]) if len(counts) == 2 else 1.0
    return train([r.text for r in rows], [r.label for r in rows], odds)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, score, predicted) for every row of ``docs``, from its whole text alone.

    Null and wordless texts get the score of the bias.  Repeated rows score alike, an empty
    table gives no rows, and other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in batches:
            texts = batch.column(1)
            scores = [scorer(texts[i: i + _DOCS].to_pylist()) for i in range(0, len(texts), _DOCS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
