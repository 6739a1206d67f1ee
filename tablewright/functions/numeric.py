"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(total, count, scale: int = 2, precision: int = 18) -> Column:
    """``round(total / count, scale)`` computed in decimals, halves away from zero.

    Averaging with ``avg`` of a decimal keeps only four extra digits and rounding that
    result again can round twice; dividing the exact sum by the count once cannot.
    NULL when the count is 0 or the total is NULL.
    """
    quotient = F.try_divide(_col(total), _col(count).cast("decimal(20,0)"))
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def math_multiply(c, factor, precision: int = 8, scale: int = 2) -> Column:
    """Exact decimal product cast back to the column type (halves away from zero)."""
    lit = F.lit(Decimal(str(factor)))
    return (_col(c) * lit).cast(f"decimal({precision},{scale})")


def money(c, precision: int = 25) -> Column:
    """Cast a money aggregate to ``decimal(precision, 2)``."""
    return _col(c).cast(f"decimal({precision},2)")


def zero_if_null(c, precision: int = 25) -> Column:
    """The value as a decimal with 2 places, or 0.00 when it is NULL (sums over no rows)."""
    return F.coalesce(_col(c).cast(f"decimal({precision},2)"), F.lit(Decimal("0.00")).cast(f"decimal({precision},2)"))
