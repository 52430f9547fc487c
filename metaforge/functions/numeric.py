"""Exact rates and rounding.

Rates are computed in integer arithmetic and only turned into a double at the
end, so ``pct(201, 20000)`` is 1.01 on every engine; a double ``round`` would
give 1.0 or 1.01 depending on binary representation. All helpers expect
non-negative numerators and positive denominators and return NULL when the
denominator is zero or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(num: Column, den: Column) -> Column:
    # (num - num mod den) is an exact multiple of den, so the division is exact.
    return ((num - F.pmod(num, den)) / den).cast("long")


def round_ratio_half_up(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, as an exact scaled long.

    The result is the rounded value times ``10**places``.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    scale = 10 ** places
    return F.when(d > 0, _floor_div(n * (2 * scale) + d, d * 2))


def pct_hundredths(num: str | Column, den: str | Column) -> Column:
    """``num * 100 / den`` rounded half up, in hundredths of a percent."""
    return round_ratio_half_up(_col(num).cast("long") * 100, den, 2)


def hundredths_to_double(c: str | Column, places: int = 2) -> Column:
    return _col(c) / float(10 ** places)


def pct(num: str | Column, den: str | Column) -> Column:
    """Percentage ``num * 100 / den`` rounded half up to 2 places, as a double."""
    return hundredths_to_double(pct_hundredths(num, den))
