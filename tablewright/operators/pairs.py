"""Counting pairs of items that occur together in baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import attach_small
from tablewright.session import stable

# Items of one basket that a task pairs at a time; larger baskets are cut into blocks.
BLOCK_ITEMS = 1024


def pair_counts(baskets: DataFrame, keys: Sequence[str], item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item_a, item_b, baskets): in how many baskets each pair of different items meets.

    ``baskets`` holds one row for each basket (``keys``) and item, both without nulls.  A basket
    of more than ``block_items`` items is cut into blocks by the items' hash, and every two blocks
    meet in a group of their own, so a basket of any size spreads over tasks.
    """
    sizes = baskets.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > block_items)
    blocks = F.coalesce(F.ceil(F.col("n") / block_items), F.lit(1)).cast("int")
    placed = (attach_small(baskets.select(*keys, F.col(item).alias("item")), sizes, keys, "left", null_safe=False)
              .select(*keys, "item", F.pmod(F.xxhash64("item"), blocks).cast("int").alias("block"), blocks.alias("blocks")))
    met = placed.select(*keys, "item", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = met.select(*keys, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "item", "block")
    group = [*keys, "low", "high"]
    pairs = met.withColumnsRenamed({"item": "item_a", "block": "block_a"}).join(
        met.withColumnsRenamed({"item": "item_b", "block": "block_b"}), group).where(
        # Items of one block meet in every group of that block, and are paired in its own alone.
        "item_a < item_b and (low = high or block_a <> block_b)")
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))


def pair_lift(baskets: DataFrame, keys: Sequence[str], item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``pair_counts`` with ``baskets_a`` and ``baskets_b``, those that hold either item, and ``lift``.

    Lift compares how often two items meet with how often they would by chance.  Repeated rows
    count once.
    """
    rows = stable(baskets.select(*keys, item).dropna().distinct())
    total = rows.select(*keys).distinct().count()
    single = stable(rows.groupBy(item).agg(F.count("*").alias("n")))
    out = pair_counts(rows, keys, item, block_items)
    for side in ("a", "b"):
        out = out.join(single.select(F.col(item).alias(f"item_{side}"), F.col("n").alias(f"baskets_{side}")),
                       f"item_{side}")
    lift = F.col("baskets") * F.lit(float(total)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return out.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
