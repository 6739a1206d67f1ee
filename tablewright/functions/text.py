"""Text expressions: trimming, null-skipping concatenation, case/accent-insensitive keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Collation for comparisons that ignore letter case and accents but keep spaces significant.
CI_AI = "UNICODE_CI_AI"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_ai(c) -> Column:
    """The value under a case- and accent-insensitive collation.

    Grouping, joining, window partitioning and ``=`` on the result treat 'Dunténelly' and
    'DUNTENELLY' as equal; the string itself is unchanged.
    """
    return F.collate(_col(c), CI_AI)


def starts_with_ci_ai(c, prefix: str) -> Column:
    """Whether a text starts with ``prefix``, ignoring letter case and accents."""
    return ci_ai(c).startswith(ci_ai(F.lit(prefix)))


def str_trim(c) -> Column:
    """Strip spaces (only U+0020) from both ends; tabs and other white space stay."""
    return F.trim(_col(c))


def str_trim_trailing(c, char: str) -> Column:
    """Strip every trailing copy of one character."""
    return F.rtrim(_col(c), F.lit(char))


def str_concat(*cols: Column) -> Column:
    """Concatenate, skipping NULL arguments: (first, ' ', NULL) gives 'first '.

    Unlike ``concat`` the result is never NULL; pass literals as ``F.lit``.
    """
    return F.concat_ws("", *cols)


def _strip_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def fold_key(values: pd.Series) -> pd.Series:
    """Comparison key: white space trimmed, lower-cased, accents removed.

    Accents are removed by canonical decomposition (NFD) and dropping combining marks,
    which Spark's SQL functions cannot express.  Apply it to distinct values after an
    aggregation, not to every row.
    """
    return values.map(lambda v: None if v is None else _strip_accents(v.strip().lower()))
