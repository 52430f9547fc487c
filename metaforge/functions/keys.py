"""Deterministic surrogate keys.

A key is the lower-case hex md5 of its parts joined by ``-``. Each part is cast
to text and a NULL part is replaced by a fixed sentinel, so ``(a, NULL)`` and
``(NULL, a)`` give different keys. Argument order matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL key part (the convention of the common
# dbt surrogate-key macro, so ids agree with warehouses built that way).
NULL_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: str | Column) -> Column:
    """md5 over the '-'-joined text of ``parts``, NULL-safe."""
    cols = [
        F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(NULL_PART))
        for p in parts
    ]
    return F.md5(F.concat_ws("-", *cols))
