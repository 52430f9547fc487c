"""Reusable relational operators, parameterised by column names."""

from metaforge.operators.dedup import latest_per_key, load_order
from metaforge.operators.sizing import broadcast_if_bounded, row_count_at_most
from metaforge.operators.classify import classify_baskets
from metaforge.operators.asof import assign_period, period_intervals
from metaforge.operators.topk import top_k_per_group

__all__ = [
    "latest_per_key",
    "load_order",
    "broadcast_if_bounded",
    "row_count_at_most",
    "classify_baskets",
    "assign_period",
    "period_intervals",
    "top_k_per_group",
]
