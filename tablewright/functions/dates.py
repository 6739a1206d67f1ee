"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year text with one- or two-digit month and day and a four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c) -> Column:
    """Parse 'M/D/YYYY' text to a DATE; anything else, or an impossible date, gives NULL."""
    col = _col(c)
    return F.when(col.rlike(MDY_PATTERN), F.try_to_date(col, "M/d/yyyy"))


def date_of(ts) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def day_of_week(ts) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(_col(ts)) - 1


def month_start(ts) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def date_literal(text: str) -> Column:
    """A DATE literal from ISO text (YYYY-MM-DD)."""
    return F.lit(text).cast("date")
