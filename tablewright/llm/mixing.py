"""Mix sources to target weights: how many words a training mix takes of each document.

Sources share the corpus's words by weight, but none is read more than ``MAX_EPOCHS`` times.  A
target beyond a source's size reads the source whole first, then draws the rest by weighted
sampling without replacement: every document gets an exponential key, divided by its quality
weight, and those with the smallest keys are taken until the target is met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.quality import WORD
from tablewright.llm.tables import keep
from tablewright.operators.joins import attach_small
from tablewright.operators.ranking import dense_ids, running_sum

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 7


def word_count(text: Column) -> Column:
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD + "+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source_size, weight) with the ``target`` of each source.

    The targets add up to all sizes and are proportional to the weights, except that none is
    over ``max_epochs`` times its source's size; what is cut off there goes to the others by
    weight, until none is above.
    """
    limit = F.col("source_size") * max_epochs
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level, last = 0.0, -1.0
    # The share of one unit of weight only rises, as sources reach their limit.
    while words and level > last:
        full = limit <= F.lit(level) * F.col("weight")
        cut, weight = sources.agg(F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(~full, F.col("weight")))).first()
        last, level = level, max(level, (words - cut) / weight) if weight else level
    return sources.withColumn("target", F.least(limit.cast("double"), F.lit(level) * F.col("weight")))


def sampling_key(identity: Column, weight: Column, seed: int = SEED) -> Column:
    """An exponential variate with rate ``weight``, fixed by ``identity`` and ``seed``.

    A null weight counts as 1; a weight that is not above 0 sorts last.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    weight = F.coalesce(weight.cast("double"), F.lit(1.0))
    return F.when((weight > 0) & ~F.isnan(weight), -F.ln(uniform) / weight).otherwise(F.lit(float("inf")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", source_weights: Sequence[float] = SOURCE_WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """(id, size, source_size, target, taken) for every row of ``docs``.

    Sizes are in words.  Sources, sorted by name with null last, take ``source_weights`` in
    turn.  ``taken`` counts a document's words as often as the mix repeats them: once for each
    complete pass over its source, and once more if it is drawn for the rest of the target.
    Documents are drawn whole, and the last one only if that brings the source nearer to its
    target, which it misses by half a document at most.

    ``weights`` (id, weight) makes documents likelier to be drawn; others weigh 1, as does every
    document without it.  Of several weights for an id the largest counts.  Results depend on
    ids, sizes and ``seed`` alone, so they are the same in every run.  Null texts have size 0.
    Repeated rows are documents of their own.  An empty table gives no rows; other columns are
    not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"))
    if weights is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        known = weights.groupBy(F.col(id_col).alias("id")).agg(F.max("weight").alias("weight"))
        rows = rows.join(known, "id", "left")
    rows = keep(rows.select("id", "source", "size", sampling_key(F.col("id"), F.col("weight"), seed).alias("draw")),
                "mix-sizes")
    sizes = keep(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    turn = F.get(F.array(*[F.lit(float(w)) for w in source_weights]),
                 ((F.col("place") - 1) % len(source_weights)).cast("int"))
    sources = keep(dense_ids(sizes, [F.col("source").asc_nulls_last()], "place").withColumn("weight", turn), "mix-order")
    targets = source_targets(sources, max_epochs).select("source", "source_size", "target", F.coalesce(
        F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).alias("epochs"))
    drawn = running_sum(rows, [F.col("draw"), F.col("id")], "size", "up_to", ["source"])
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    once_more = F.col("up_to") - F.col("size") / 2 <= rest
    return attach_small(drawn, targets, ["source"]).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * (F.col("epochs") + once_more.cast("int"))).cast("long").alias("taken"))
