"""Newest load per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def load_order() -> list[Column]:
    """Newest first: greatest load id (text order is time order), then greatest row id."""
    return [F.col("_load_id").desc(), F.col("_row_id").desc()]


def latest_per_key(
    df: DataFrame,
    keys: list[str | Column],
    order: list[Column] | None = None,
    cluster_by: str | None = None,
) -> DataFrame:
    """Keep one row per key: the first by ``order`` (default: newest load).

    NULL is a key value of its own. Whole repeated rows (same row id) collapse
    because only one row per key survives.

    ``cluster_by`` names a column that the key determines (such as a
    participant id derived from part of the key). The rows are then hashed on
    that column alone before the per-key ranking, so the result stays
    clustered by it and later joins and aggregations on it need no shuffle.
    """
    order = order or load_order()
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if cluster_by is not None:
        df = df.repartition(cluster_by)
        key_cols = [F.col(cluster_by)] + key_cols
    w = Window.partitionBy(*key_cols).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
