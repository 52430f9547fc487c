"""Top k rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order``; ``order`` must be a total order."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= k).drop("_pos")
