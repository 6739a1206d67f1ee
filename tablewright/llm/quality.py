"""Quality rules: counted flaws of a text, then a likelihood-ratio test against the raw corpus.

Two multinomials over hashed n-grams, the words and their endings, are counted, one on trusted documents and one on all
documents.  A text's score is the mean log-likelihood ratio of its n-grams, so long and short
texts compare alike; texts below a fixed score are rejected.  Everything runs as built-in
Spark functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
FLAWS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# A power of two, since windows are hashed by doubling.
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Of each word, this many last characters are an n-gram beside the word itself.
ENDING = 3
# A power of two; hashes are cut to their last bits.
BUCKETS = 1 << 14
MIN_SCORE = -0.5
# Trusted documents that the target multinomial is fitted on, at most (smallest hashes of the id).
MAX_TRUSTED = 20_000


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row, also inside array lambdas."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text as an array; null gives an empty one."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def repeated_window_words(hashes: Column) -> Column:
    """How many words lie in a window of ``WINDOW_WORDS`` words that occurs twice or more.

    ``hashes`` holds a 64-bit hash for each word.  Windows are hashed by doubling: pairs, pairs
    of pairs, and so on.  Most texts repeat no half window and are done then; in others,
    sorting brings equal windows together, so the cost grows with n log n of the words.
    """
    def doubled(h: Column, step: int) -> Column:
        return F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    def starts(h: Column) -> Column:
        def same(s: Column, i: Column) -> Column:
            return F.coalesce(F.get(s, i)["h"] == F.get(s, i + 1)["h"], F.lit(False))

        whole = F.slice(h, F.lit(1), F.size(h) - (WINDOW_WORDS - 1))
        ranked = F.sort_array(F.transform(whole, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(ranked, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: same(s, i) | ((i > 0) & same(s, i - 1))), lambda x: x["i"])))

    def covered(p: Column) -> Column:
        return _total(F.transform(p, lambda x, i: F.least(
            F.lit(WINDOW_WORDS), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW_WORDS))).cast("long")))

    def count(half: Column) -> Column:
        return F.when(F.size(F.array_distinct(half)) == F.size(half), F.lit(0).cast("long")).otherwise(
            let(doubled(half, WINDOW_WORDS // 2), lambda h: let(starts(h), covered)))

    return F.when(F.size(hashes) <= WINDOW_WORDS, F.lit(0).cast("long")).otherwise(
        let(doubled(hashes, 1), lambda pairs: let(doubled(pairs, 2), count)))


def flaws(text: Column, words: Column) -> list[Column]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text and its words."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD))
    return [
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(F.transform(words, lambda x: F.xxhash64(x)), repeated_window_words).alias("n_repeat_words"),
    ]


def _buckets(word: Column, buckets: int) -> tuple[Column, Column]:
    """The buckets of a word and of its ending, which carries inflection and attached signs."""
    return tuple(F.xxhash64(x).bitwiseAND(F.lit(buckets - 1)).cast("int")
                 for x in (word, F.substring(word, -ENDING, ENDING)))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", buckets: int = BUCKETS,
                      max_trusted: int = MAX_TRUSTED) -> list[float]:
    """Per bucket, log P(bucket | trusted documents) - log P(bucket | all documents).

    ``trusted`` lists ids in ``id_col``; the target is fitted on at most ``max_trusted`` of
    them, the raw side on every document.  The result has ``buckets`` numbers, whatever the
    size of the corpus.  Without trusted documents all ratios are zero.
    """
    chosen = (trusted.select(id_col).where(F.col(id_col).isNotNull()).distinct()
              .orderBy(F.xxhash64(id_col), id_col).limit(max_trusted)
              .select(F.col(id_col).alias("id"), F.lit(1).alias("good")))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = (source.join(F.broadcast(chosen), "id", "left")
              .select(F.coalesce("good", F.lit(0)).alias("good"),
                      F.explode(words_of(F.col("text"))).alias("word"))
              .select("good", F.explode(F.array(*_buckets(F.col("word"), buckets))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("good").alias("target")))
    return ratios_from_counts({r.bucket: (r.raw, r.target) for r in counts.collect()}, buckets)


def ratios_from_counts(found: dict[int, tuple[int, int]], buckets: int) -> list[float]:
    """Smoothed log ratios from (raw, target) counts; the prior is the raw distribution."""
    raw = sum(r for r, _ in found.values())
    target = sum(t for _, t in found.values())
    if not target:
        return [0.0] * buckets
    out = [0.0] * buckets
    for b, (r, t) in found.items():
        p = (r + 1) / (raw + buckets)
        out[b] = log((t + p * buckets) / (target + buckets)) - log(p)
    return out


def score(words: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the words' n-grams; zero without words."""
    # One constant, folded when the plan is made.
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    def add(total: Column, word: Column) -> Column:
        whole, ending = _buckets(word, len(ratios))
        return total + F.get(table, whole) + F.get(table, ending)

    return F.coalesce(F.aggregate(words, F.lit(0.0), add) / F.nullif(2 * F.size(words), F.lit(0)), F.lit(0.0))


def verdict(text: Column, ratios: list[float], min_score: float = MIN_SCORE) -> Column:
    """Struct of the flaws with base_failed, score and kept.

    A text fails the base rules with under ``MIN_WORDS`` words (null and empty ones do) or
    with over ``MAX_REPEAT_PERCENT`` percent of its words in repeated windows.  Others are
    kept if their score reaches ``min_score``; a text's verdict depends on nothing but the
    text and the ratios, so copies always share it.
    """
    def judged(v: Column) -> Column:
        failed = (v["n_words"] < MIN_WORDS) | (100 * v["n_repeat_words"] > MAX_REPEAT_PERCENT * v["n_words"])
        return F.struct(*[v[n].alias(n) for n in FLAWS], failed.alias("base_failed"), v["score"].alias("score"),
                        (~failed & (v["score"] >= min_score)).alias("kept"))

    return let(let(words_of(text), lambda w: F.struct(*flaws(text, w), score(w, ratios).alias("score"))), judged)


def assess(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """(id, flaws, base_failed, score, kept) for every row of ``docs``; see ``verdict``.

    Ratios are counted over ``docs`` itself.  Other columns are not read; an empty table
    gives an empty result.
    """
    ratios = likelihood_ratios(docs, trusted, id_col, text_col)
    return docs.select(F.col(id_col), verdict(F.col(text_col), ratios).alias("v")).select(id_col, "v.*")


def keep_good(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose verdict is to keep them."""
    ratios = likelihood_ratios(docs, trusted, id_col, text_col)
    return docs.where(verdict(F.col(text_col), ratios)["kept"])
