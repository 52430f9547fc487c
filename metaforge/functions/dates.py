"""Date parsing for the site's text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_before_t(c: str | Column, strict: bool = True) -> Column:
    """Read the text before the first 'T' as a ``YYYY-MM-DD`` date.

    ``strict`` raises on text that is not a date (the staging models keep bad
    data loud); otherwise such text gives NULL. NULL stays NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    head = F.substring_index(col, "T", 1)
    if strict:
        return F.to_date(head, "yyyy-MM-dd")
    return F.try_to_date(head, "yyyy-MM-dd")


def month_start(c: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "month")
