"""Totals over everybody below each manager, on all levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import stable

SUMS = ("people", "current", "payroll")


def _subtree_sums(nodes: DataFrame) -> tuple[DataFrame, bool]:
    """``nodes`` (emp_id, above, people, current, payroll) summed over everyone below and themselves.

    Each round adds the sums of those whose link leads here, then doubles the links' length, so
    a hierarchy of n levels takes about log2(n) rounds and no pairs of people are written out.
    The flag tells that links go round in a circle; the state then holds links that lead onto one.
    """
    state, covered, total = stable(nodes), 1, nodes.count()
    while not state.where(F.col("above").isNotNull()).isEmpty():
        if covered > total:
            return state, True
        linked = state.where(F.col("above").isNotNull())
        added = linked.groupBy(F.col("above").alias("emp_id")).agg(*[F.sum(c).alias(f"more_{c}") for c in SUMS])
        further = linked.select("emp_id", F.col("above").alias("via")).join(
            state.select(F.col("emp_id").alias("via"), "above"), "via").select("emp_id", "above")
        state = stable(state.drop("above").join(added, "emp_id", "left").join(further, "emp_id", "left").select(
            "emp_id", "above", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).cast(nodes.schema[c].dataType).alias(c)
                                 for c in SUMS]))
        covered *= 2
    return state, False


def _circles(links: DataFrame, members: DataFrame) -> DataFrame:
    """(emp_id, circle) for the ``members`` of circles; a circle is named by its smallest id."""
    state = stable(links.join(members, "emp_id", "left_semi").withColumn("circle", F.least("emp_id", "above")))
    covered, total = 1, state.count()
    while covered < total:
        ahead = state.select(F.col("emp_id").alias("above"), F.col("above").alias("next"), F.col("circle").alias("other"))
        state = stable(state.join(ahead, "above").select("emp_id", F.col("next").alias("above"),
                                                         F.least("circle", "other").alias("circle")))
        covered *= 2
    return state.select("emp_id", "circle")


def manager_org_totals(emp: DataFrame) -> DataFrame:
    """Each manager's direct reports, and the people and payroll on all levels below.

    People who left still link those under them to those above.  Managers in a circle are all
    below one another, but nobody is below themselves.
    """
    known = emp.select(F.col("emp_id").alias("above"))
    links = (emp.where("manager_id <> emp_id").select("emp_id", F.col("manager_id").alias("above"))
             .join(known, "above").select("emp_id", "above"))
    here = F.col("end_date").isNull()
    own = emp.select("emp_id", F.lit(1).cast("long").alias("people"), here.cast("long").alias("current"),
                     F.when(here & F.col("salary").isNotNull(), F.col("salary")).otherwise(0)
                     .cast("decimal(38,2)").alias("payroll"))
    nodes = stable(own.join(links, "emp_id", "left"))
    sums, circular = _subtree_sums(nodes)
    if circular:
        # Links longer than any chain end on circles, and reach each member from itself.
        circles = stable(_circles(links, sums.select(F.col("above").alias("emp_id")).dropna().distinct()))
        cut = nodes.join(circles, "emp_id", "left").withColumn("above", F.when(F.col("circle").isNull(), F.col("above")))
        sums = _subtree_sums(cut.drop("circle"))[0].join(circles, "emp_id", "left")
        whole = sums.where("circle is not null").groupBy("circle").agg(*[F.sum(c).alias(f"all_{c}") for c in SUMS])
        sums = sums.join(whole, "circle", "left").select("emp_id", *[F.coalesce(f"all_{c}", c).alias(c) for c in SUMS])
    direct = links.groupBy(F.col("above").alias("emp_id")).agg(F.count("*").alias("direct_reports"))
    mine = own.toDF("emp_id", *[f"own_{c}" for c in SUMS])
    below = {c: F.col(c) - F.col(f"own_{c}") for c in SUMS}
    return direct.join(sums, "emp_id").join(mine, "emp_id").select(
        "emp_id", "direct_reports", below["people"].alias("all_reports"), below["current"].alias("current_reports"),
        below["payroll"].cast("decimal(18,2)").alias("current_payroll"))
