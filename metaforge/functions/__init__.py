"""Column expressions shared by every layer; all run JVM-side inside codegen."""

from metaforge.functions.keys import surrogate_key
from metaforge.functions.numeric import pct, pct_hundredths, round_ratio_half_up, hundredths_to_double
from metaforge.functions.dates import date_before_t, month_start

__all__ = [
    "surrogate_key",
    "pct",
    "pct_hundredths",
    "round_ratio_half_up",
    "hundredths_to_double",
    "date_before_t",
    "month_start",
]
