"""Cleaning steps for raw tables: deduplicate, standardise, type, audit and backfill.

Text equality in deduplication, lookups and backfill ignores letter case and accents
(collation ``UNICODE_CI_AI``) while spaces stay significant; the strings returned are
always raw values.  Every step is a plain projection, filter or partial aggregation, so a
chain of steps runs as a few stages however many steps it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.dates import parse_mdy
from tablewright.functions.text import ci_ai, starts_with_ci_ai, str_trim, str_trim_trailing
from tablewright.operators.mutation import delete_where, update_from_peers


def _fold(df: DataFrame, c: str) -> Column:
    """Comparison form of a column: collated when it is text, the value otherwise."""
    return ci_ai(c) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)


def remove_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of every set of rows equal in ``columns`` (case/accent-insensitive text).

    One partial aggregation keyed by the folded values keeps the smallest raw row of each
    set, so a set of any size collapses on the map side.
    """
    cols = list(columns or df.columns)
    keys = [_fold(df, c).alias(f"__k{i}") for i, c in enumerate(cols)]
    kept = df.groupBy(*keys).agg(F.min(F.struct(*df.columns)).alias("__row"))
    return kept.select("__row.*")


def number_copies(df: DataFrame, columns: Sequence[str] | None = None, out: str = "row_num",
                  first: int = 1) -> DataFrame:
    """Rows with their number, from ``first`` on, among the rows equal to them in ``columns``.

    Copies are numbered in raw-value order (NULL first).  Rows with identical raw values
    are interchangeable, so they are counted per distinct raw row (partial aggregation),
    offsets are computed over the few distinct spellings of each set, and each distinct
    row is expanded back into its numbered copies -- no set is ever gathered into one
    task, however many copies it has.  Copies before ``first`` are dropped unexpanded.
    """
    cols = list(columns or df.columns)
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    keys = [_fold(df, c).alias(f"__k{i}") for i, c in enumerate(cols)]
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    w = (Window.partitionBy(*[f"__k{i}" for i in range(len(cols))]).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("__n").over(w), F.lit(0))
    offsets = counts.select("*", *keys).withColumn("__before", before)
    skipped = F.greatest("__before", F.lit(first - 1))
    wanted = offsets.select(*df.columns, skipped.alias("__off"),
                            (F.col("__before") + F.col("__n") - skipped).alias("__n")).where("__n > 0")
    return expand_range(wanted, "__off", "__n", out).withColumn(out, F.col(out).cast("int"))


def find_duplicates(df: DataFrame, columns: Sequence[str] | None = None,
                    out: str = "row_num") -> DataFrame:
    """Second and later copies of each duplicate set, with their copy number 2..n."""
    return number_copies(df, columns, out, first=2)


def expand_range(df: DataFrame, offset_col: str, count_col: str, out: str,
                 chunk: int = 100_000) -> DataFrame:
    """Replace each row by ``count`` copies numbered offset+1 .. offset+count.

    Large counts are cut into chunks that are spread over tasks before expanding.
    """
    n = F.col(count_col)
    base_cols = [c for c in df.columns if c not in (offset_col, count_col)]
    chunks = df.withColumn("__c", F.explode(F.sequence(F.lit(0).cast("long"),
                                                       F.floor((n - 1) / chunk).cast("long"))))
    lo = F.col(offset_col) + F.col("__c") * chunk + 1
    hi = F.least(lo + chunk - 1, F.col(offset_col) + n)
    bounded = chunks.select(*base_cols, lo.alias("__lo"), hi.alias("__hi"))
    spread = bounded.repartition("__lo", *base_cols) if chunk else bounded
    return spread.select(*base_cols, F.explode(F.sequence("__lo", "__hi")).alias(out))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces from the listed text columns."""
    return df.withColumns({c: str_trim(c) for c in columns})


def canonicalize_prefix(df: DataFrame, column: str, prefix: str, label: str) -> DataFrame:
    """Values starting with ``prefix``, in any letter case and with any accents, become ``label``."""
    c = F.col(column)
    return df.withColumn(column, F.when(starts_with_ci_ai(c, prefix), F.lit(label)).otherwise(c))


def strip_trailing(df: DataFrame, column: str, char: str, where: Column | None = None) -> DataFrame:
    """Strip every trailing ``char`` (only on rows matching ``where`` when given)."""
    stripped = str_trim_trailing(column, char)
    if where is None:
        return df.withColumn(column, stripped)
    return df.withColumn(column, F.when(F.coalesce(where, F.lit(False)), stripped)
                         .otherwise(F.col(column)))


def parse_date_column(df: DataFrame, column: str) -> DataFrame:
    """Replace M/D/YYYY text with a DATE; other text and impossible dates become NULL."""
    return df.withColumn(column, parse_mdy(column))


def audit_all_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed column is NULL (text 'NULL' is a value)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return df.where(cond)


def missing_text(column: str, blank: str = "space") -> Column:
    """NULL or blank: ``blank='space'`` means exactly one space, ``'any'`` any all-space text."""
    c = F.col(column)
    if blank == "any":
        return c.isNull() | (F.trim(c) == "")
    return c.isNull() | (c == " ")


def audit_missing(df: DataFrame, column: str, blank: str = "space") -> DataFrame:
    """Rows whose ``column`` is missing (NULL or blank, see ``missing_text``)."""
    return df.where(missing_text(column, blank))


def lookup_entity(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` ignoring case and accents (spaces count)."""
    return df.where(ci_ai(column) == F.lit(value))


def backfill_from_peers(df: DataFrame, key: str, column: str, blank: str = "space") -> DataFrame:
    """Fill a missing ``column`` (NULL or blank) from a row with an equal, non-NULL ``key``.

    Donors are rows with a non-NULL value; a value that is not blank after trimming is
    preferred, then the smallest.  NULL keys never match.  Row count is unchanged.
    """
    value = F.col(column)
    blank_pref = F.when(F.trim(value) == "", F.lit(1)).otherwise(F.lit(0))
    return update_from_peers(df, ci_ai(key), missing_text(column, blank), column,
                             donor=value.isNotNull(), preference=blank_pref)


def drop_all_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Delete rows in which every listed column is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return delete_where(df, cond)


def expand_counts(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times (the column is dropped).

    Counts are first cut into chunks of at most ``chunk`` copies and the chunks spread
    over tasks, so a single enormous count is generated in parallel.
    """
    n = F.col(count_col)
    chunks = df.withColumn("__c", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))))
    sized = chunks.withColumn("__size", F.least(F.lit(chunk).cast("long"), n - F.col("__c") * chunk))
    spread = sized.repartition("__c", *[c for c in df.columns if c != count_col])
    return (spread.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__size"))))
            .drop("__c", "__size", "__i", count_col))


def preview_backfill(df: DataFrame, key: str, column: str, blank: str = "space") -> DataFrame:
    """Every (target, donor) pairing the backfill could use: (target_null, source_value).

    Targets are rows with a missing value; donors are rows with a non-NULL value
    (targets included) and an equal non-NULL key.  The output has sum over keys of
    targets x donors rows, but it is produced from per-key value counts -- a join of
    aggregates -- and then expanded, never by pairing rows within a key.
    """
    k = ci_ai(key)
    v = F.col(column)
    keyed = df.where(F.col(key).isNotNull())
    targets = (keyed.where(missing_text(column, blank)).groupBy(k.alias("__k"), v.alias("target_null"))
               .agg(F.count(F.lit(1)).alias("__tn")))
    donors = (keyed.where(v.isNotNull()).groupBy(k.alias("__k"), v.alias("source_value"))
              .agg(F.count(F.lit(1)).alias("__dn")))
    pairs = (targets.join(donors, "__k")
             .groupBy("target_null", "source_value")
             .agg(F.sum(F.col("__tn") * F.col("__dn")).alias("__n")))
    return expand_counts(pairs, "__n")
